from collections import Counter

import duckdb
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.llm import expected, queries
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support import assert_tables_equal, rows_of, sample_archive


def test_maps_each_document_to_its_canonical_copy(spark, mixed_corpus, texts):
    normalised_texts = list(map(brute_force.normalised, texts))
    group_sizes = Counter(normalised_texts)
    expected_rows = [
        (
            doc_id,
            normalised_texts.index(text),
            group_sizes[text],
            normalised_texts.index(text) == doc_id,
            brute_force.sha256(text),
        )
        for doc_id, text in enumerate(normalised_texts)
    ]
    assert max(group_sizes.values()) == 3
    assert rows_of(queries.exact_duplicate_groups(spark, mixed_corpus)) == expected_rows


def test_sample_corpus_groups_match_reference_sql(spark):
    corpus_dir = sample_archive("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected_table = connection.sql(expected.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, corpus_dir), expected_table
    )


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    duplicates = [(2, "a b"), (1, "a\n b"), (1, "a\n b"), (None, "a b")]
    rows = [*duplicates, (3, " a b"), (3, "A b"), (None, "c"), (5, None), (6, "")]
    expected_rows = [(None, "c"), (1, "a\n b"), (3, " a b"), (3, "A b"), (5, None)]
    assert rows_of(drop_exact_duplicates(make_docs_df(spark, rows))) == expected_rows
    group_df = (
        find_exact_duplicates(make_docs_df(spark, rows))
        .filter("keep_id = 1")
        .drop("text_sha256")
    )
    assert rows_of(group_df) == [
        (None, 1, 4, False),
        (1, 1, 4, True),
        (1, 1, 4, True),
        (2, 1, 4, False),
    ]


def test_result_is_exact_with_hot_key_and_saturated_bloom_filter(spark):
    text_col = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 45_000).cast("string")
    )
    docs_df = spark.range(75_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    group_sizes_df = (
        find_exact_duplicates(docs_df, max_filter_bytes=1)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"))
    )
    assert rows_of(group_sizes_df) == [
        (1, 10_000, 10_000),
        (2, 40_000, 20_000),
        (25_000, 25_000, 1),
    ]


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    keys_df = spark.range(50_000).select((col("id") % 45_000).alias("key"))
    candidates_df, unique_df = BloomFilter.of(keys_df, col("key"), min_count=2).split(
        keys_df, col("key")
    )
    assert candidates_df.filter("key < 5000").count() == 10_000
    assert unique_df.count() == 50_000 - candidates_df.count() > 39_800
    plan = unique_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
