"""Topic modeling of time entry activity descriptions.

A single description is too short to cluster and mixes the activity with its subject, so entries are grouped
by task for context. Words that occur in nearly all of a task's entries are treated as subject words and
filtered out. The remaining words describe activities, and those that often co-occur in tasks form a topic.
Tasks are clustered by their activity words. A word is a keyword of a cluster if it scores higher there than
in all other clusters combined, and each entry is assigned to the cluster with the most keyword matches.

Feature hashing is used only for clustering. The word-to-cluster mapping is a table, so the vocabulary is not capped.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.functions.text import extract_distinct_words
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import with_percent_of_total
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, open_tables

UNCLASSIFIED = "unclassified"

_HASH_BUCKETS = 1 << 14
_LABEL_WORDS = 6
# A word is a subject word if it recurs in another entry of the same task with at least this probability.
_SUBJECT_PERSISTENCE = 0.6
# A word's weight is the fraction of the task's entries that contain it, quantized to this many levels.
_WEIGHT_STEPS = 10
# K-means may produce more clusters than real topics. Merge those whose centroids reach this cosine similarity.
_CLUSTER_MERGE_SIMILARITY = 0.6


def hours_by_topic(entries: DataFrame, topics: int = 12, seed: int = 1) -> DataFrame:
    """Aggregate entry count, hours and share of hours by ``project_id`` and topic, for at most ``topics`` topics.

    Each topic is labeled with its top keywords. Entries that match no keyword are labeled
    ``UNCLASSIFIED``, so each project's rows sum to its total hours.
    """
    tokenized = entries.select(
        "project_id",
        "task_id",
        "hours_worked",
        extract_distinct_words("activity_description").alias("words"),
    )
    tokenized = materialize(
        tokenized.withColumn("entry", monotonically_increasing_id())
    )
    keywords = _find_cluster_keywords(
        materialize(_extract_activity_words(materialize(_count_word_usage(tokenized)))),
        topics,
        seed,
    )
    totals = (
        _with_topic(tokenized, keywords)
        .groupBy("project_id", "topic")
        .agg(count("*").alias("entries"), total("hours_worked").alias("hours"))
    )
    return with_percent_of_total(
        materialize(totals), ["project_id"], "hours", "share_pct"
    )


def activity_topic_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours logged by project ID and activity topic, including IDs that match no known project."""
    return hours_by_topic(open_tables(spark, source)["silver_timetracking"])


def _count_word_usage(tokenized: DataFrame) -> DataFrame:
    """Count, per task and word, the entries containing the word (``uses``) and the task's total entries (``size``)."""
    tokens = tokenized.select("task_id", explode("words").alias("word"))
    filtered_tokens = tokens.filter(
        ~col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    word_counts = filtered_tokens.groupBy("task_id", "word").agg(
        count("*").alias("uses")
    )
    return join_lookup(
        word_counts,
        tokenized.groupBy("task_id").agg(count("*").alias("size")),
        "task_id",
    )


def _extract_activity_words(word_counts: DataFrame) -> DataFrame:
    """Return each task's non-subject words with their ``weight``. If every word is a subject word, keep them all."""
    word_count = col("uses")
    entry_count = col("size")
    recurrence_rate = try_divide(
        F.sum(try_divide(word_count * (word_count - 1), entry_count - 1)),
        F.sum(when(entry_count > 1, word_count)),
    )
    flagged_words = word_counts.groupBy("word").agg(
        (zero_if_null(recurrence_rate) >= _SUBJECT_PERSISTENCE).alias("subject")
    )
    vocabulary = flagged_words.filter(
        col("subject") == flagged_words.agg(F.min("subject")).scalar()
    )
    weight = ceil(word_count * _WEIGHT_STEPS / entry_count).cast("int")
    return join_lookup(word_counts, vocabulary, "word", "left_semi").select(
        "task_id", "word", weight.alias("weight")
    )


def _cluster_tasks(
    activity_words: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Run k-means and return each task's cluster ID (``kind``) and the L2 norm of its weights (``length``)."""
    # Hash words before collecting them to bound the array size per task, regardless of how much text it has.
    bucket = pmod(F.hash("word"), lit(_HASH_BUCKETS)).alias("bucket")
    buckets = activity_words.groupBy("task_id", bucket).agg(
        F.max("weight").alias("weight")
    )
    tasks = buckets.groupBy("task_id").agg(
        flatten(collect_list(array_repeat("bucket", "weight"))).alias("terms"),
        sqrt(F.sum(col("weight") ** 2)).alias("length"),
    )
    term_counts = HashingTF(
        numFeatures=_HASH_BUCKETS, inputCol="terms", outputCol="counts"
    ).transform(tasks)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts.sortWithinPartitions("task_id")
    )
    vectors = materialize(vectors.select("task_id", "length", "features"))
    if vectors.isEmpty():
        return vectors.select("task_id", "length", lit(0).alias("kind"))

    model = KMeans(k=num_clusters, seed=seed, maxIter=10, tol=0.02).fit(vectors)
    centroids = np.array(model.clusterCenters())
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    reachability = np.linalg.matrix_power(
        unit_centroids @ unit_centroids.T >= _CLUSTER_MERGE_SIMILARITY, len(centroids)
    )
    cluster_id = get(lit(reachability.argmax(axis=1).tolist()), "prediction")
    return model.transform(vectors).select(
        "task_id", "length", cluster_id.alias("kind")
    )


def _find_cluster_keywords(
    activity_words: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Map each ``word`` to the cluster (``kind``) with more than half of its total score, if there is one.

    The score (``use``) is the word's normalized weight averaged over the cluster's tasks.
    """
    task_clusters = materialize(_cluster_tasks(activity_words, num_clusters, seed))
    grouped = join_lookup(activity_words, task_clusters, "task_id", "inner").groupBy(
        "word", "kind"
    )
    weight_sums = grouped.agg(F.sum(col("weight") / col("length")).alias("summed"))
    # Safe to broadcast: one row per cluster.
    mean_weights = weight_sums.join(
        broadcast(task_clusters.groupBy("kind").count()), "kind"
    ).withColumn("use", expr("summed / count"))
    top_clusters = mean_weights.groupBy("word").agg(
        F.max(struct("use", "kind")).alias("top"), F.sum("use").alias("all")
    )
    return materialize(top_clusters.filter("top.use * 2 > all").select("word", "top.*"))


def _with_topic(tokenized: DataFrame, keywords: DataFrame) -> DataFrame:
    """Label each entry with the topic that has the most keyword matches."""
    keyword_rank = row_number().over(
        Window.partitionBy("kind").orderBy(desc("use"), "word")
    )
    label_words = defaultdict(list)
    for row in (
        keywords.withColumn("place", keyword_rank)
        .filter(col("place") <= _LABEL_WORDS)
        .sort("place")
        .collect()
    ):
        label_words[row.kind].append(row.word)

    # Score UNCLASSIFIED at 0.5 so it is selected only when no keyword matches.
    scores = {UNCLASSIFIED: lit(0.5)} | {
        ", ".join(label_words[cluster_id]): count_if(col("kind") == cluster_id)
        for cluster_id in label_words
    }
    candidates = [
        struct(score.cast("double").alias("votes"), lit(label).alias("label"))
        for label, score in scores.items()
    ]
    entry_cols = ["entry", "project_id", "hours_worked"]
    tokens = tokenized.select(*entry_cols, explode_outer("words").alias("word"))
    return (
        join_lookup(tokens, keywords, "word")
        .groupBy(*entry_cols)
        .agg(array_max(array(*candidates))["label"].alias("topic"))
    )
