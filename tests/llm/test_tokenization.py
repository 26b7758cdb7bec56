import json
import random
import string
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.automaton import TokenAutomaton
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhouse.llm.token_counts import count_tokens, token_count
from tallyhouse.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.brute_force import packed_ids, sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df
from tests.support import rows_of

TOKENIZERS = [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_texts() -> list[str]:
    """Generate fuzz inputs: edge-case fragments, each Latin character in several contexts, and a broad Unicode sample."""
    rng = random.Random(4)
    fragments = [
        text[start : start + size]
        for text in filter(None, EDGE_CASE_TEXTS)
        for start in range(90)
        for size in (1, 3, 14)
    ]
    unicode_chars = [
        chr(code) for code in range(0, 0x32000, 7) if not 0xD800 <= code < 0xE000
    ]
    return [
        *("".join(rng.choices(fragments, k=20)) for _ in range(1500)),
        *(
            f"a{char}b {char} {char}{char}1 .{char}\n"
            for char in map(chr, range(0x250))
        ),
        *(
            "x ".join(unicode_chars[start : start + 50])
            for start in range(0, len(unicode_chars), 50)
        ),
    ]


def test_token_counts_match_reference(spark, mixed_corpus, texts):
    counts = map(len, reference_token_ids(queries.COUNTING_TOKENIZER, texts))
    expected = [
        (n, len((texts[n] or "").encode()), count, count > 1024)
        for n, count in enumerate(counts)
    ]
    assert rows_of(queries.document_token_counts(spark, mixed_corpus)) == expected


def test_token_ids_and_decoded_texts_match_reference(spark, mixed_corpus, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = [
        (
            n,
            len(ids),
            sha256(packed_ids(ids)),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for n, ids in enumerate(reference_token_ids(queries.TRAINING_TOKENIZER, texts))
    ]
    assert rows_of(queries.token_round_trips(spark, mixed_corpus)) == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_count_tokens_match_reference_on_fuzz_texts(spark, name):
    texts = generate_fuzz_texts()
    docs = make_docs_df(spark, enumerate(texts))
    expected = reference_token_ids(name, texts)
    encoded_df = docs.select("doc_id", bpe.encode("text", resolve_tokenizer_path(name)))
    assert rows_of(encoded_df) == list(enumerate(map(packed_ids, expected)))
    assert rows_of(
        count_tokens(docs, resolve_tokenizer_path(name)).drop("n_bytes")
    ) == list(enumerate(map(len, expected)))


def test_encodes_and_counts_very_long_words(spark):
    texts = ["a" * 200_001, "".join(random.Random(8).choices("etaoinsü", k=30_000))]
    docs = make_docs_df(spark, enumerate(texts))
    path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    actual_df = docs.select(
        "doc_id", bpe.encode("text", path), token_count("text", path)
    )
    expected = reference_token_ids(queries.TRAINING_TOKENIZER, texts)
    assert rows_of(actual_df) == [
        (n, packed_ids(ids), len(ids)) for n, ids in enumerate(expected)
    ]


def test_token_count_is_exact_for_million_character_word(spark):
    texts = ["".join(random.Random(9).choices(string.ascii_lowercase, k=1_000_000))]
    counts_df = count_tokens(
        make_docs_df(spark, enumerate(texts)),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
    )
    assert rows_of(counts_df) == [
        (0, 1_000_000, len(reference_token_ids(queries.COUNTING_TOKENIZER, texts)[0]))
    ]


def test_byte_level_round_trip_is_lossless(spark, texts):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    decoded_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", bpe.decode(bpe.encode("text", path), path)
    )
    assert rows_of(decoded_df) == [(n, text or "") for n, text in enumerate(texts)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decoding_random_ids_matches_reference(spark, name):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    sequences = [
        [],
        *(
            [rng.randrange(rng.choice([300, 52_000])) for _ in range(12)]
            for _ in range(300)
        ),
    ]
    ids_df = spark.createDataFrame(
        pa.table(
            {"n": range(len(sequences)), "ids": [None, *map(packed_ids, sequences[1:])]}
        )
    )
    expected = [
        tokenizer.decode(sequence, skip_special_tokens=False) for sequence in sequences
    ]
    assert rows_of(
        ids_df.select("n", bpe.decode(col("ids"), resolve_tokenizer_path(name)))
    ) == list(enumerate(expected))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)

    def apply_merges(word: bytes) -> list[int]:
        for left, right, token in merges:
            word = word.replace(bytes([left, right]), bytes([token]))
        return list(word)

    words = [
        bytes(word)
        for length in range(1, 11)
        for word in product(range(2), repeat=length)
    ]
    symbols = RaggedArray(
        np.array(list(b"".join(words)), np.int32),
        lengths_to_offsets(list(map(len, words))),
    )
    encoded = TokenAutomaton.compile(np.array(merges), len(vocab)).encode(symbols)
    actual = [row.tolist() for row in np.split(encoded.values, encoded.offsets[1:-1])]
    assert actual == list(map(apply_merges, words))


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_TOKENIZER)).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.read(str(tmp_path / "other.json"))
