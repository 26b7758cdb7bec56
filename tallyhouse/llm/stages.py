"""Run pipeline stages sequentially with checkpoints, so an interrupted job resumes at its first incomplete stage.

Each stage has its own directory. An attempt writes Parquet to a new subdirectory, then commits by writing a
completion marker with the attempt id. Output from failed attempts is never read, and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import scratch_scope

# Takes the Spark session, the documents from the previous stage, and the corpus path.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED, _CORPUS = "_finished", "_corpus"


def run_stages(
    stages: Iterable[tuple[str, Stage]],
    docs: DataFrame,
    corpus_path: str,
    output_path: str,
) -> DataFrame:
    """Run and checkpoint each stage not yet completed in ``output_path``, and return the last stage's result.

    A stage's scratch tables are released as soon as its result is written.

    Raises:
        ValueError: If ``output_path`` contains results for a different corpus.
    """
    spark = docs.sparkSession
    _claim_output_dir(
        Folder(spark, output_path), Folder(spark, corpus_path).full_path()
    )
    for stage_name, stage in stages:
        stage_dir = Folder(spark, f"{output_path}/{stage_name}")
        if not stage_dir.has(_FINISHED):
            attempt_id = uuid4().hex
            with scratch_scope(spark):
                stage(spark, docs, corpus_path).write.parquet(
                    f"{output_path}/{stage_name}/{attempt_id}"
                )
            stage_dir.write_new_text(_FINISHED, attempt_id)
        docs = read_stage_result(spark, output_path, stage_name)
    return docs


def read_stage_result(
    spark: SparkSession, output_path: str, stage_name: str
) -> DataFrame:
    """Read the output of a completed stage."""
    attempt_id = Folder(spark, f"{output_path}/{stage_name}").read_text(_FINISHED)
    return spark.read.parquet(f"{output_path}/{stage_name}/{attempt_id}")


def _claim_output_dir(output_dir: Folder, corpus_path: str) -> None:
    if not output_dir.has(_CORPUS):
        output_dir.write_new_text(_CORPUS, corpus_path)
    if (recorded_corpus_path := output_dir.read_text(_CORPUS)) != corpus_path:
        raise ValueError(
            f"{output_dir.full_path()} holds the results of {recorded_corpus_path}, not of {corpus_path}"
        )
