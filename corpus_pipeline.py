"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. See :mod:`tallyhouse.llm` and each stage's operator for the handling of nulls,
duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.llm.quality_classifier import drop_low_quality
from tallyhouse.llm.queries import packing_plan, fit_quality_model, read_table
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.llm.simhash import SimHashSettings, drop_near_duplicates
from tallyhouse.llm.stages import run_stages, read_stage_result
from tallyhouse.session import start_session
from tallyhouse.storage.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping documents. If ``n_chars`` is present, recompute it where the text changed."""
    if "n_chars" not in docs.columns:
        return mask_secrets(docs)
    original_text_col = unique_column_name(docs, "original")
    masked_df = mask_secrets(docs.withColumn(original_text_col, col("text")))
    masked_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col(original_text_col), masked_length).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence of at most 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output for the next stage to read.

    Args:
        output: Directory for stage outputs. The run resumes from any existing outputs, so use a new directory when
            the documents or stages change. If omitted, outputs are discarded when the application exits.
    """
    return run_stages(
        STAGES,
        read_table(spark, sf_dir),
        sf_dir,
        output or create_scratch_folder(spark),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the results; name it again to resume",
    )
    options = parser.parse_args(argv)
    spark = start_session()
    run(spark, options.corpus, options.output)
    for name, _ in STAGES:
        print(name, read_stage_result(spark, options.output, name).count())


if __name__ == "__main__":
    main()
