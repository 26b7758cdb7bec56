from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from tallyhouse.llm.stages import run_stages, read_stage_result
from tallyhouse.storage.scratch import materialize
from tests.llm.corpus import make_docs_df
from tests.support import rows_of

ROWS = [(1, "one"), (2, "two"), (3, None)]


def keep_filled(spark, docs, corpus):
    return docs.dropna()


def shout(spark, docs, corpus):
    return docs.withColumn("text", upper("text"))


def fail_while_writing(spark, docs, corpus):
    return docs.withColumn(
        "text", when(col("doc_id") == 2, raise_error("stopped")).otherwise(col("text"))
    )


def test_run_resumes_from_failed_stage(spark, tmp_path):
    docs = make_docs_df(spark, ROWS)
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            [("first", keep_filled), ("second", fail_while_writing)],
            docs,
            "corpus",
            output_dir,
        )
    resumed_df = run_stages(
        [("first", fail_while_writing), ("second", shout)], docs, "corpus", output_dir
    )
    assert rows_of(resumed_df) == [(1, "ONE"), (2, "TWO")]
    assert rows_of(read_stage_result(spark, output_dir, "first")) == ROWS[:2]


def test_rejects_existing_results_from_another_corpus(spark, tmp_path):
    run_stages([("first", shout)], make_docs_df(spark, ROWS), "corpus", str(tmp_path))
    with pytest.raises(ValueError, match="holds the results of"):
        run_stages(
            [("first", shout)], make_docs_df(spark, ROWS), "other", str(tmp_path)
        )


def test_scratch_tables_are_deleted_after_stage(spark, tmp_path):
    scratch_files = []

    def materialize_docs(spark, docs, corpus):
        materialized_df = materialize(docs)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        return materialized_df

    assert (
        rows_of(
            run_stages(
                [("only", materialize_docs)],
                make_docs_df(spark, ROWS),
                "corpus",
                str(tmp_path),
            )
        )
        == ROWS
    )
    assert scratch_files and not any(path.exists() for path in scratch_files)
