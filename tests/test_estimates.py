"""Compare sketches with exact values and evaluate models on held-out data. Hand-built rows are synthetic."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array_contains, lit

from tallyhouse.catalog import ESTIMATES, REPORTS
from tallyhouse.models import categories, effort, rebalancing, topics
from tests.feeds import TODAY
from tests.support import (
    assert_tables_equal,
    computed_ahead,
    run_reference_query,
    rows_of,
    sample_archive,
    run_reference_statement,
)


@pytest.fixture(scope="module")
def sample():
    return sample_archive("sf0.1")


@pytest.fixture(scope="module")
def estimate(spark, sample):
    names = [report.__name__ for report in ESTIMATES]
    with computed_ahead(
        lambda name: REPORTS[name](spark, sample).toArrow(), names
    ) as get_result:
        yield get_result


@pytest.mark.parametrize(
    ("name", "statement", "quantiles"),
    [
        ("approx_reporting_lag_quantiles", "reporting_lags", (0.5, 0.9, 0.99)),
        ("approx_estimate_accuracy", "effort_ratios", (0.1, 0.5, 0.9)),
    ],
)
def test_quantile_rank_error_is_within_one_percent(
    estimate, sample, name, statement, quantiles
):
    for actual, (*group_key, values) in zip(
        rows_of(estimate(name)),
        rows_of(run_reference_statement(sample, statement)),
        strict=True,
    ):
        count, *approx_values = actual[len(group_key) :]
        assert (list(actual[: len(group_key)]), count) == (group_key, len(values))
        for quantile, value in zip(quantiles, approx_values):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert value in values[max(min_rank - 1, 0) : max_rank]


def test_approx_project_reach_is_within_five_percent(estimate, sample):
    exact_rows = rows_of(run_reference_statement(sample, "exact_project_reach"))
    for actual, expected in zip(
        rows_of(estimate("approx_project_reach")), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_effort_forecast_has_lower_mae_than_task_estimates(estimate, sample):
    forecast = estimate("task_effort_forecast")
    assert_tables_equal(
        forecast.drop_columns("predicted_hours"),
        run_reference_statement(sample, "labelled_tasks").drop_columns("overran"),
    )
    predictions = forecast.to_pandas()
    assert predictions.predicted_hours.between(0, math.inf, inclusive="left").all()
    held_out = predictions[predictions.split == "test"]
    mae = (
        held_out[["predicted_hours", "estimated_hours"]]
        .sub(held_out.actual_hours, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_hours <= 0.9 * mae.estimated_hours


def test_overrun_risk_meets_auc_and_calibration_thresholds(estimate):
    predictions = estimate("task_overrun_risk").to_pandas()
    assert predictions.overrun_probability.between(0, 1).all()
    held_out = predictions[predictions.split == "test"]
    overran = held_out.overran.astype(bool)
    mean_rank = held_out.overrun_probability.rank()[overran].mean()
    assert (mean_rank - (overran.sum() + 1) / 2) / (~overran).sum() >= 0.75
    assert held_out.overrun_probability.mean() == pytest.approx(
        overran.mean(), abs=0.05
    )


def test_category_suggestions_meet_accuracy_threshold(estimate, sample):
    suggestions = estimate("expense_category_suggestions")
    assert_tables_equal(
        suggestions.drop_columns("suggested_category"),
        run_reference_statement(sample, "labelled_invoices"),
    )
    predictions = suggestions.to_pandas()
    assert predictions.suggested_category.isin(
        predictions[predictions.split == "train"].category
    ).all()
    assert (predictions.category == predictions.suggested_category)[
        predictions.split == "test"
    ].mean() >= 0.7


def test_topic_hours_sum_to_project_totals(estimate, sample):
    actual = (
        estimate("activity_topic_hours")
        .group_by("project_id")
        .aggregate([("hours", "sum")])
    )
    expected = run_reference_query(
        sample,
        "SELECT project_id, sum(hours_worked) FROM silver_timetracking GROUP BY project_id",
    )
    assert dict(rows_of(actual)) == pytest.approx(dict(rows_of(expected)))


def test_rebalancing_reduces_peak_workload_and_late_tasks(estimate):
    moves = estimate("workload_rebalancing").to_pandas()
    assert moves.task_id.is_unique and (moves.from_user_id != moves.to_user_id).all()
    assert moves.to_hours_after.max() < moves.from_hours_before.max()
    assert moves.on_time_after.sum() > moves.on_time_before.sum()
    assert not (moves.to_hours_after > moves.from_hours_before).any()


def test_rebalancing_lists_all_open_tasks_without_active_assignee(estimate, sample):
    moves = estimate("workload_rebalancing").to_pandas()
    active_users_sql = (
        "(SELECT user_id AS assigned_user_id FROM dim_user WHERE is_active)"
    )
    unassigned_sql = f"SELECT task_id FROM dim_task ANTI JOIN {active_users_sql} USING (assigned_user_id)"
    unassigned_tasks = run_reference_query(
        sample, f"{unassigned_sql} WHERE status <> 'Done'"
    )
    assert set(moves[moves.reason != rebalancing.OVERLOADED].task_id) == set(
        unassigned_tasks["task_id"].to_pylist()
    )
    assert (
        moves.to_user_id.notna()
        == moves.reason.isin([rebalancing.OVERLOADED, rebalancing.UNSTAFFED])
    ).all()


def make_examples_df(spark, held_out_hours):
    train_rows = [
        (f"t{n}", "train", 10, 30.0 if n % 2 else 5.0, ["hard" if n % 2 else "easy"])
        for n in range(40)
    ]
    inference_rows = [
        ("x1", "test", 10, held_out_hours, ["hard"]),
        ("x2", "score", 10, None, ["easy", "unseen"]),
    ]
    schema = "task_id string, split string, estimated_hours int, actual_hours double, traits array<string>"
    return spark.createDataFrame([*train_rows, *inference_rows], schema).withColumn(
        "assignee", lit(1)
    )


@pytest.mark.parametrize("predict", [effort.forecast_effort, effort.assess_overrun])
def test_held_out_hours_do_not_leak_into_predictions(spark, predict):
    preds_low, preds_high = (
        [row[-1] for row in rows_of(predict(make_examples_df(spark, hours)))]
        for hours in (1.0, 900.0)
    )
    assert preds_low == pytest.approx(preds_high)
    assert preds_low[-2] > preds_low[-1]


def test_forecast_learns_assignee_effect_from_few_tasks(spark):
    examples_df = make_examples_df(spark, 1.0)
    same_traits_df = examples_df.withColumns(
        {
            "assignee": array_contains("traits", "hard").cast("int"),
            "traits": lit(["same"]),
        }
    )
    *_, slow_assignee_row, fast_assignee_row = rows_of(
        effort.forecast_effort(same_traits_df)
    )
    assert slow_assignee_row[-1] > 20 and fast_assignee_row[-1] < 10
    single_example_forecast_df = effort.forecast_effort(
        examples_df.where("task_id IN ('t1', 'x2')")
    )
    assert [row[-1] for row in rows_of(single_example_forecast_df)] == pytest.approx(
        [30, 30]
    )


def test_forecast_uses_rare_traits_and_stays_bounded_for_long_names(spark):
    common_rows = [
        (f"t{n}", "train", 10, 10.0 + n % 1200 % 2, [f"word{n % 1200}"])
        for n in range(7200)
    ]
    rare_rows = [(f"r{n}", "train", 10, 200.0, ["rare"]) for n in range(5)]
    scoring_traits = {
        "x1": ["rare"],
        "x2": ["unseen"],
        "x3": [f"word{n}" for n in range(1, 1200, 2)],
    }
    rows = [
        *common_rows,
        *rare_rows,
        *(
            (task_id, "score", 10, None, traits)
            for task_id, traits in scoring_traits.items()
        ),
    ]
    tasks_df = spark.createDataFrame(
        rows, make_examples_df(spark, 1.0).drop("assignee").schema
    ).withColumn("assignee", lit(1))
    *_, rare_hours, baseline_hours, long_name_hours = (
        row[-1] for row in rows_of(effort.forecast_effort(tasks_df))
    )
    assert (
        rare_hours > 2 * baseline_hours
        and baseline_hours < long_name_hours < 2 * baseline_hours
    )


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    inference_df = make_examples_df(spark, 1.0).where("split <> 'train'")
    assert {
        row.predicted_hours for row in effort.forecast_effort(inference_df).collect()
    } == {10}
    assert {
        row.overrun_probability for row in effort.assess_overrun(inference_df).collect()
    } == {0.5}


def test_held_out_categories_do_not_leak_into_suggestions(spark):
    rows = [
        ("a", "train", "Travel", "Rail"),
        ("b", "test", "Food", "Deli"),
        ("c", "score", None, None),
    ]
    invoices_df = spark.createDataFrame(
        rows, "expense_id string, split string, category string, vendor_name string"
    )
    invoices_df = invoices_df.withColumns({"amount": lit(5.0), "project_id": lit("P1")})
    assert {
        row.suggested_category
        for row in categories.suggest_categories(invoices_df).collect()
    } == {"Travel"}


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    topic_words = {
        "studio": ["drew", "painted", "sketched", "inked"],
        "plant": ["welded", "drilled", "bolted", "milled"],
    }
    rows = [
        (
            project,
            f"{project}{task}",
            f"{' and '.join(rng.sample(verbs, 2))} the {['gate', 'roof'][task % 2]}",
            1.0,
        )
        for project, verbs in topic_words.items()
        for task in range(20)
        for _ in range(6)
    ]
    schema = "project_id string, task_id string, activity_description string, hours_worked double"
    entries_df = spark.createDataFrame([*rows, ("silent", "t", None, 2.0)], schema)
    actual = {
        (row.project_id, frozenset(row.topic.split(", ")))
        for row in topics.hours_by_topic(entries_df, 2).collect()
    }
    assert actual == {
        (project, frozenset(words))
        for project, words in {**topic_words, "silent": [topics.UNCLASSIFIED]}.items()
    }


def test_word_outside_top_five_thousand_determines_topic(spark):
    suffixes = [
        "".join(letters) for letters in product("bcdfghjklmnpqrstvwxz", repeat=3)
    ]
    descriptions = {
        "studio": "drew painted sketched inked",
        "plant": "welded drilled bolted milled",
    }
    rows = [
        (project, f"{project}{task}", text, 1.0)
        for project, verbs in descriptions.items()
        for task in range(1400)
        for text in (
            verbs,
            verbs,
            None,
            *(project + suffixes[(4 * task + offset) % 2800] for offset in range(4)),
        )
    ]
    schema = "project_id string, task_id string, activity_description string, hours_worked double"
    entries_df = spark.createDataFrame(
        [*rows, ("asked", "plant0", "zinced", 1.0)], schema
    )
    assert (
        "welded"
        in topics.hours_by_topic(entries_df, 2)
        .where("project_id = 'asked'")
        .first()
        .topic
    )


def test_entries_with_empty_descriptions_are_unclassified(spark):
    entries_df = spark.sql(
        "SELECT 'P1' AS project_id, 'T1' AS task_id, '' AS activity_description, 2D AS hours_worked"
    )
    assert rows_of(topics.hours_by_topic(entries_df)) == [
        ("P1", topics.UNCLASSIFIED, 1, 2, 100)
    ]


def test_reassignments_balance_workload_across_active_users_in_department(spark):
    owners = [*[1] * 8, None]
    due_date = TODAY + timedelta(7)
    rows = [
        (f"t{n}", "P1", due_date, "To Do", owner, "Works", owner, Decimal(10))
        for n, owner in enumerate(owners)
    ]
    tasks_df = spark.createDataFrame(
        rows,
        "task_id string, project_id string, due_date date, status string, assigned_user_id bigint, "
        "department string, owner bigint, remaining decimal(38,6)",
    )
    users_df = spark.createDataFrame(
        [(1, "Works"), (2, "Works"), (3, "Works"), (4, "Studio")],
        ["user_id", "department"],
    )
    moves = rebalancing.propose_reassignments(tasks_df, users_df, TODAY).collect()
    assert Counter(move.to_user_id for move in moves) == {2: 3, 3: 3}
    assert Counter(move.reason for move in moves) == {
        rebalancing.OVERLOADED: 5,
        rebalancing.UNSTAFFED: 1,
    }
    assert all(move.on_time_after and not move.on_time_before for move in moves)
