"""Bounded sampling of labelled documents for model training."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[Column], Column],
    max_examples: int,
) -> pa.Table:
    """Collect ``features`` and ``label`` for up to ``max_examples`` documents, in deterministic pseudorandom order.

    Args:
        labels: Columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicting labels
            resolve to the minimum.
        extract_features: Maps a text column to a features column. The features must be bounded in size.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_features = examples.withColumns(
        {"tie": F.hash("text"), "features": extract_features(col("text"))}
    )
    # Limit again because duplicate document ids can fan out the join.
    return (
        with_features.orderBy(*sort_keys, "tie")
        .limit(max_examples)
        .select("features", "label")
        .toArrow()
    )
