"""Document quality filtering with two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from tallyhouse.llm.decision_list import DecisionList
from tallyhouse.llm.examples import collect_labelled_sample
from tallyhouse.llm.text_statistics import COUNT_FIELDS, text_statistics

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Ratio features available to rules in addition to n_words, as name -> (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject bad documents. If either class has no examples, the list is empty and rejects nothing.

    Args:
        labels: ``doc_id`` and ``label``, which is 1 for good and 0 for bad. Nulls are ignored.
        max_examples: Maximum number of labelled documents to randomly sample for training.
        min_precision: Minimum fraction of the examples rejected by a rule that must be labelled bad.
    """

    def extract_features(text: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for name, value in _build_features(text_statistics(text)).items()
            )
        )

    sample = collect_labelled_sample(docs, labels, extract_features, max_examples)
    features = pa.Table.from_struct_array(
        sample["features"].combine_chunks()
    ).to_pandas()
    # Scale the minimum support with the sample size to avoid overfitting to mislabelled examples.
    min_support = max(2, math.ceil(len(sample) / 1000))
    return DecisionList.learn(
        features, sample["label"].to_numpy() == 0, min_support, min_precision
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the fixed and learned rules on each document.

    Returns:
        ``doc_id``; the counts from :func:`~tallyhouse.llm.text_statistics.text_statistics`; ``base_failed``, true
        for fewer than 10 words (including null or empty text) or over 20% of words in repeats; ``rejected_by``, the
        first matching learned rule; and ``kept``, true if the document passes both checks.
    """
    counts = col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    results = docs.select("doc_id", text_statistics("text").alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in COUNT_FIELDS),
        ((counts["n_words"] < MIN_WORDS) | too_repetitive).alias("base_failed"),
        rules.first_match(_build_features(counts)).alias("rejected_by"),
    )
    return results.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}
