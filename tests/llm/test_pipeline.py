import random

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import MASK
from tallyhouse.llm.url_filter import UrlModel, classify_urls
from tallyhouse.storage.scratch import materialize
from tests.llm import brute_force, corpus
from tests.support import computed_ahead, rows_of, sample_archive

QUERIES = [
    queries.near_duplicate_groups,
    queries.document_token_counts,
    queries.repeated_passage_removal,
    queries.quality_rule_verdicts,
    queries.exact_duplicate_groups,
    queries.secret_findings,
    queries.quality_scores,
    queries.packed_sequences,
    queries.token_round_trips,
]
STAGES = dict(corpus_pipeline.STAGES)
# The password is a dummy value.
EDGE_CASE_ROWS = [
    (1, "once"),
    (2, "twice"),
    (2, "twice"),
    (2, "password=made_up_for_tests"),
    (None, "no id"),
    (3, None),
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_stage_affects_only_its_target_documents(spark, rated, tmp_path):
    rng = random.Random(7)
    long_text = corpus.generate_prose(rng, 5000)
    near_duplicate = corpus.replace_random_words(rng, long_text, edits=3)
    assert (
        brute_force.simhash(long_text) ^ brute_force.simhash(near_duplicate)
    ).bit_count() <= 3
    # The password is a dummy value.
    secret_text = f"{corpus.generate_prose(rng, 90)} password=made_up_for_tests {corpus.generate_prose(rng, 90)}"
    injected_texts = [
        long_text,
        long_text.replace("\n", " "),
        near_duplicate,
        secret_text,
    ]
    original_id, exact_dup_id, near_dup_id, secret_doc_id = range(
        len(rated), len(rated) + 4
    )
    corpus_dir = corpus.write_corpus(
        tmp_path, [*rated, *((text, None) for text in injected_texts)]
    )

    docs_df, stage_outputs = queries.read_table(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_schema = (
            materialize(stage(spark, docs_df, corpus_dir)),
            docs_df.schema,
        )
        assert docs_df.schema == input_schema
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    retained_ids = {doc_id for doc_id, (_, quality) in enumerate(rated) if quality} | {
        original_id,
        secret_doc_id,
    }
    assert list(map(set, stage_outputs)) == [
        retained_ids | {exact_dup_id, near_dup_id},
        retained_ids | {near_dup_id},
        retained_ids,
        retained_ids,
    ]
    masked_row = stage_outputs[3].pop(secret_doc_id)
    assert (masked_row.text, masked_row.n_chars) == (
        secret_text.replace("password=made_up_for_tests", MASK),
        len(masked_row.text),
    )
    assert all(
        stage_outputs[0][doc_id] == row for doc_id, row in stage_outputs[3].items()
    )

    chunk_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    pipeline_df = corpus_pipeline.run(spark, corpus_dir)
    last_stage_df = queries.packing_plan(docs_df)
    assert rows_of(pipeline_df.select(chunk_columns)) == rows_of(
        last_stage_df.select(chunk_columns)
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    corpus_dir = corpus.write_corpus(tmp_path_factory.mktemp("empty"), [])
    with computed_ahead(
        lambda query: query(spark, corpus_dir).collect(),
        [*QUERIES, corpus_pipeline.run],
    ) as results:
        yield results


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(on_empty_tables, query):
    assert on_empty_tables(query) == []


@pytest.fixture(scope="module")
def on_awkward_rows(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("awkward_rows"))
    docs_df = corpus.with_conflicting_columns(
        corpus.make_docs_df(spark, EDGE_CASE_ROWS)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(doc_id % 2) AS quality", "text").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    with computed_ahead(
        lambda query: query(spark, corpus_dir).toArrow(), QUERIES
    ) as results:
        yield results


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_row_with_null_ids_duplicates_and_conflicting_columns(
    spark, on_awkward_rows, query
):
    assert rows_of(on_awkward_rows(query).select(["doc_id"])) == [
        (None,),
        (1,),
        (2,),
        (2,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_preserve_input_columns(spark, mixed_corpus, name):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_docs_df(spark, EDGE_CASE_ROWS)
    )
    result_df = STAGES[name](spark, docs_df, mixed_corpus)
    assert result_df.columns == docs_df.columns
    assert [list(row[2:]) for row in result_df.collect()] == [
        corpus.CONFLICTING_COLUMNS
    ] * (5 if "dedup" in name else 6)


def test_expression_only_operators_use_no_python_udfs(spark):
    corpus_dir = sample_archive("sf0.001")
    docs_df = queries.read_table(spark, corpus_dir)
    shuffle_free_dfs = [
        queries.secret_findings(spark, corpus_dir),
        corpus_pipeline.hide_secrets(spark, docs_df, corpus_dir),
        classify_urls(
            queries.read_table(spark, corpus_dir, "pages"),
            queries.URL_RULES,
            UrlModel([0.5, -0.5], 0.0),
        ),
    ]
    assert not any("Exchange" in get_executed_plan(df) for df in shuffle_free_dfs)
    dedup_dfs = [
        queries.exact_duplicate_groups(spark, corpus_dir),
        corpus_pipeline.keep_one_copy(spark, docs_df, corpus_dir),
    ]
    for df in [*shuffle_free_dfs, *dedup_dfs]:
        assert not any(
            keyword in get_executed_plan(df)
            for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )
