import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallyhouse.llm import packing, queries
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.llm.test_tokenization import reference_token_ids
from tests.support import rows_of


def sequence_sizes(chunks) -> list[int]:
    """Assert that each sequence's chunks are contiguous and return the token count per sequence."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in map(sorted, sequences.values()):
        assert [offset for offset, _ in spans] == [
            0,
            *accumulate(length for _, length in spans[:-1]),
        ]
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_each_token_is_in_exactly_one_chunk(spark, mixed_corpus, texts):
    chunks = queries.packed_sequences(spark, mixed_corpus).collect()
    expected_rows = [
        (doc_id, start, len(chunk), zlib.crc32(brute_force.packed_ids(chunk)), len(ids))
        for doc_id, ids in enumerate(
            [*ids, 2] for ids in reference_token_ids(queries.TRAINING_TOKENIZER, texts)
        )
        for start in range(0, len(ids), 4096)
        if (chunk := ids[start : start + 4096])
    ]
    assert sorted(chunk[:5] for chunk in chunks) == expected_rows
    assert max(sequence_sizes(chunks)) == 4096


@pytest.mark.parametrize("count", [0, 1, 2, 7, 64, 300])
def test_tournament_tree_first_fit_matches_brute_force(count):
    lengths = random.Random(count).choices(range(101), k=count)
    for case_lengths in (lengths, sorted(lengths, reverse=True), [100] * count):
        assert packing.first_fit(case_lengths, 100) == brute_force.first_fit(
            case_lengths, 100
        )


def test_first_fit_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.first_fit([101], 100)


def test_random_groups_pack_efficiently_with_many_duplicate_rows(spark):
    length_col = when(col("id") % 3 == 0, 700).otherwise(
        pmod(xxhash64("id"), lit(3000)) + 1
    )
    chunks_df = spark.range(9000).select(
        length_col.alias("length"), lit("the caller's").alias("offset")
    )
    packed_df = packing.pack_chunks(chunks_df, group_size=1000)
    sizes = sequence_sizes(packed_df.collect())
    assert (
        sum(sizes)
        == chunks_df.agg(F.sum("length")).first()[0]
        > 0.98 * 4096 * len(sizes)
    )
    assert max(sizes) <= 4096
    assert all(
        800 < size < 1200
        for _, size in packed_df.groupBy(col("sequence_id") % 9).count().collect()
    )
    assert rows_of(packed_df) == rows_of(packed_df.select("*"))


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    texts = ["a b c d e f g h i j k", "l m n o"]
    first_ids, second_ids = (
        [*ids, 2] for ids in reference_token_ids(queries.TRAINING_TOKENIZER, texts)
    )
    docs_df = make_docs_df(spark, enumerate(texts))
    chunks_df = packing.split_into_chunks(
        docs_df, resolve_tokenizer_path(queries.TRAINING_TOKENIZER), 2, capacity=8
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_chunks(chunks_df, capacity=8), pad_id=7, capacity=8
    )
    expected_sequences = [first_ids[:8], first_ids[8:], [*second_ids, 7, 7, 7]]
    assert sorted(row.ids for row in sequences_df.collect()) == sorted(
        map(brute_force.packed_ids, expected_sequences)
    )
