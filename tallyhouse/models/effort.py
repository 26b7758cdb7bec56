"""Effort and overrun risk models trained on finished tasks.

The target is a task's *drift*, defined as log(actual hours / estimated hours). The log scale fits the typical
case and is robust to outliers, such as a task that takes a hundred times its estimate. The model has two parts:

* A ridge regression on all features known at planning time: words in the task name, priority, estimate size
  and the assignee's department and role. Features are hashed, so their cardinality is unlimited.
* A per-assignee bias, which is the assignee's smoothed mean residual from the regression. The number of
  assignees is unbounded, so the biases are joined as a table rather than stored as coefficients.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    lower,
    size,
    stddev_pop,
    when,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import extract_distinct_words
from tallyhouse.models.holdout import TRAIN, in_split, split
from tallyhouse.operators.joins import join_rollups, join_lookup
from tallyhouse.plans.marts import is_finished, aggregate_task_progress
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, Tables, open_tables

_HASH_BUCKETS = 1 << 17
# Prior strength: the effect of a feature or assignee seen in about this many tasks is shrunk by half.
_PRIOR_TASKS = 8
# Cap on a task's total feature weight, so that a name with thousands of words cannot produce unbounded drift.
_FULL_WEIGHT_TRAIT_COUNT = 16
# Lower bound on the residual standard deviation, however well the model fits the training rows.
_MIN_SPREAD = 0.05


def build_task_examples(tables: Tables) -> DataFrame:
    """Return each task's ``split``, ``assignee`` if known, features (``traits``) and ``actual_hours`` if finished."""
    assignees = tables["dim_user"].select(
        col("user_id").alias("assigned_user_id"), "user_id", "department", "role"
    )
    tasks = tables["dim_task"].withColumnRenamed("status", "task_status")
    tasks_with_progress = join_rollups(
        tasks, aggregate_task_progress(tables["silver_timetracking"], ["task_id"])
    )
    feature_cols = {
        "priority": lower("priority"),
        "size": floor(log2("estimated_hours")),
        "department": col("department"),
        "role": lower("role"),
    }
    categorical_features = array(
        *(concat_ws("=", lit(name), value) for name, value in feature_cols.items())
    )
    return join_lookup(tasks_with_progress, assignees, "assigned_user_id").select(
        "task_id",
        split(is_finished(), col("task_key")),
        "estimated_hours",
        when(is_finished(), col("actual_hours_logged")).alias("actual_hours"),
        col("user_id").alias("assignee"),
        concat(extract_distinct_words("task_name"), categorical_features).alias(
            "traits"
        ),
    )


def forecast_effort(examples: DataFrame) -> DataFrame:
    """Add ``predicted_hours``: the estimate times a learned correction factor (1 if there are no training rows)."""
    predicted_hours = col("estimated_hours") * exp("expected_drift")
    return _with_expected_drift(examples).select(
        *examples.columns, predicted_hours.alias("predicted_hours")
    )


def assess_overrun(examples: DataFrame) -> DataFrame:
    """Add ``overrun_probability``: the probability of exceeding the estimate, or 0.5 if there are no training rows.

    Assumes that residuals follow a logistic distribution with the standard deviation seen in the training rows.
    """
    predictions = _with_expected_drift(examples)
    (residual_std,) = (
        predictions.filter(in_split(TRAIN))
        .agg(stddev_pop(_log_effort_ratio() - col("expected_drift")))
        .first()
    )
    inverse_scale = math.pi / math.sqrt(3) / max(residual_std or 0, _MIN_SPREAD)
    probability = 1 / (1 + exp(col("expected_drift") * -inverse_scale))
    return predictions.select(
        *examples.columns, probability.alias("overrun_probability")
    )


def task_effort_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the actual hours for each task. Test rows are held out to measure forecast accuracy."""
    examples = materialize(build_task_examples(open_tables(spark, source)))
    return forecast_effort(examples).select(
        "task_id", "split", "estimated_hours", "actual_hours", "predicted_hours"
    )


def task_overrun_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each task's probability of exceeding its estimate. Test rows are held out to measure ranking quality."""
    examples = materialize(build_task_examples(open_tables(spark, source)))
    overran = col("actual_hours") > col("estimated_hours")
    return assess_overrun(examples).select(
        "task_id", "split", overran.alias("overran"), "overrun_probability"
    )


def _log_effort_ratio() -> Column:
    return log(col("actual_hours") / col("estimated_hours"))


def _with_expected_drift(examples: DataFrame) -> DataFrame:
    predictions = _predict_drift_from_traits(examples)
    bias = F.sum(_log_effort_ratio() - col("explained")) / (count("*") + _PRIOR_TASKS)
    assignee_biases = (
        predictions.filter(in_split(TRAIN)).groupBy("assignee").agg(bias.alias("habit"))
    )
    return join_lookup(predictions, assignee_biases, "assignee").withColumn(
        "expected_drift", col("explained") + zero_if_null("habit")
    )


def _predict_drift_from_traits(examples: DataFrame) -> DataFrame:
    hasher = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="traits", outputCol="features"
    )
    featurized = hasher.transform(examples)
    scale = _FULL_WEIGHT_TRAIT_COUNT / greatest(
        size("traits"), lit(_FULL_WEIGHT_TRAIT_COUNT)
    )
    # Fitting drift / scale with sample weight scale**2 is equivalent to fitting drift on the scaled features.
    train = featurized.filter(in_split(TRAIN)).withColumns(
        {"label": _log_effort_ratio() / scale, "weight": scale**2}
    )
    total_weight, label_std = train.agg(F.sum("weight"), stddev_pop("label")).first()
    if not total_weight:
        return examples.withColumn("explained", lit(0.0))
    # Spark divides the regularization parameter by the label standard deviation.
    reg_param = _PRIOR_TASKS * label_std / total_weight
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=40,
        regParam=reg_param,
        standardization=False,
        weightCol="weight",
    )
    predictions = ridge.fit(train).transform(featurized)
    return predictions.withColumn("explained", col("prediction") * scale).drop(
        "features", "prediction"
    )
