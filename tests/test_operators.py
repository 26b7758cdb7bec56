"""Tests for generic operators against pure Python results. Malformed inputs are synthetic."""

import json
import random
import statistics
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list

from tallyhouse.operators import dedup, nested, ordered, quality
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import join_lookup, join_lookup_null_safe
from tests.support import configured


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that groups span multiple blocks even on small inputs."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def groups():
    """Return values by group, covering a hot key, a null key and a single-row group."""
    rng = random.Random(5)
    return {
        group: [rng.randrange(30) for _ in range(size)]
        for group, size in (("hot", 150), (None, 21), ("one", 1))
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [
        (group, pos, value)
        for group, values in groups.items()
        for pos, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "g string, at int, v int")


def collect_by_position(df, column):
    return {(row.g, row.at): row[column] for row in df.collect()}


def compute_expected_by_position(groups, compute):
    return {
        (group, pos): result
        for group, values in groups.items()
        for pos, result in enumerate(compute(values))
    }


@pytest.mark.parametrize("choose", [dedup.latest_per_key, dedup.group_to_latest])
def test_dedup_keeps_latest_record_and_breaks_ties_on_other_columns(spark, choose):
    rows = [
        ("a", 1, "z"),
        ("a", 2, "b"),
        ("a", 2, "c"),
        ("a", None, "z"),
        (None, None, None),
        (None, None, "x"),
    ]
    deduped_df = choose(
        spark.createDataFrame(rows, "k string, age int, v string"), ["k"], ["age"]
    )
    assert {tuple(row) for row in deduped_df.collect()} == {
        ("a", 2, "c"),
        (None, None, "x"),
    }


def test_snapshots_use_highest_version_received_as_of_each_day(spark):
    days = [date(2026, 9, 1), date(2026, 9, 8), date(2026, 9, 15)]
    arrivals = [("a", -30, 5), ("a", 7, 3), ("a", 8, 9), ("b", 1, 1), ("c", 15, 1)]
    df = spark.createDataFrame(
        [(k, days[0] + timedelta(n), v) for k, n, v in arrivals],
        "k string, came date, v int",
    )
    indexed_df = df.select(
        "k", "v", dedup.first_day_position(col("came"), days).alias(dedup.SINCE)
    )
    snapshots_df = dedup.explode_by_day(
        dedup.with_validity_interval(indexed_df, "k", ["v"]), days, "day"
    )
    expected = [("a", 5, 1), ("a", 5, 8), ("a", 9, 15), ("b", 1, 8), ("b", 1, 15)]
    assert (
        sorted((row.k, row.v, row.day.day) for row in snapshots_df.collect())
        == expected
    )


def test_skewed_group_is_split_into_blocks(grouped, many_blocks):
    blocks = (
        ordered.with_range_blocks(grouped, ["g"], ["at"])
        .filter("g = 'hot'")
        .groupBy(ordered.BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) < 50


def test_running_totals_carry_across_blocks(grouped, groups, many_blocks):
    df = ordered.with_running_totals(
        ordered.with_range_blocks(grouped, ["g"], ["at"]),
        ["g"],
        ["at"],
        {"sum": col("v")},
    )
    assert collect_by_position(df, "sum") == compute_expected_by_position(
        groups, accumulate
    )


def test_previous_row_is_found_across_blocks(grouped, groups, many_blocks):
    df = ordered.with_previous(grouped, ["g"], ["at"], "before").withColumn(
        "before", col("before.at")
    )
    assert collect_by_position(df, "before") == compute_expected_by_position(
        groups, lambda values: [None, *range(len(values) - 1)]
    )


def test_ties_share_a_rank(grouped, groups, many_blocks):
    expected = compute_expected_by_position(
        groups,
        lambda values: [1 + sum(other > value for other in values) for value in values],
    )
    assert (
        collect_by_position(ordered.with_rank(grouped, ["g"], "v", "rank"), "rank")
        == expected
    )


def test_medians_are_exact(grouped, groups, many_blocks):
    actual = {
        row.g: row.middle
        for row in ordered.compute_exact_medians(
            grouped, ["g"], col("v"), "middle"
        ).collect()
    }
    assert actual == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_percent_of_total_is_computed_per_group(grouped, groups):
    expected = compute_expected_by_position(
        groups, lambda values: [value / sum(values) * 100 for value in values]
    )
    assert collect_by_position(
        ordered.with_percent_of_total(grouped, ["g"], "v", "share"), "share"
    ) == pytest.approx(expected)


def test_null_keys_match_only_in_null_safe_lookup(spark):
    df = spark.createDataFrame([(None,)], "k string")
    lookup_df = spark.createDataFrame([(None, 1)], "k string, v int")
    assert join_lookup(df, lookup_df, "k").first().v is None
    assert join_lookup_null_safe(df, lookup_df, ["k"]).first().v == 1


def test_connected_components_handle_long_chains_and_large_stars(spark):
    node_ids = random.Random(7).sample(range(1000), 200)
    chain = node_ids[:60]
    star = node_ids[60:190]
    isolated = node_ids[190:]
    edges = [
        (node, f"link {pos + offset}")
        for pos, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [*((node, "hub") for node in star), *((node, None) for node in isolated)]
    nodes_df = spark.createDataFrame([(node,) for node in node_ids], "item int")
    components_df = with_component(
        nodes_df, spark.createDataFrame(edges, "item int, link string"), "item", "label"
    )
    actual = {
        frozenset(row[1])
        for row in components_df.groupBy("label").agg(collect_list("item")).collect()
    }
    assert actual == {
        frozenset(chain),
        frozenset(star),
        *(frozenset([node]) for node in isolated),
    }


def test_flatten_json_array_skips_malformed_arrays(spark):
    payloads = [
        None,
        "",
        "[]",
        '[{"n": 1}',
        '[{"n": 1}] x',
        '{"n": 1}',
        "[{'n': 1}]",
        '[{"n": "2", "s": 3}, 4, {"n": 5}]',
    ]
    raw_df = spark.createDataFrame([(payload,) for payload in payloads], "logs string")
    rows = nested.flatten_json_array(
        raw_df, "logs", "struct<n:int,s:string>", "at"
    ).collect()
    assert [tuple(row) for row in rows] == [
        (0, None, "3"),
        (1, None, None),
        (2, 5, None),
    ]


def test_flatten_json_object_adds_new_fields_as_string_columns(spark):
    rows = [
        (1, '{"Owner": "x", "ID": 9, "a.b": [1,2]}'),
        (2, '{"owner": null}'),
        (3, '{"cut": 1'),
        (4, None),
    ]
    df = nested.flatten_json_object(
        spark.createDataFrame(rows, "id int, more string"), "more"
    )
    assert df.columns == ["id", "a.b", "owner"]
    assert [tuple(row) for row in df.collect()] == [
        (1, "[1,2]", "x"),
        *((n, None, None) for n in (2, 3, 4)),
    ]


def test_flatten_json_object_keeps_all_fields_of_wide_objects(spark):
    fields = {f"field{i:04}": str(i) for i in range(1005)}
    df = nested.flatten_json_object(
        spark.createDataFrame([(json.dumps(fields),)], "more string"), "more"
    )
    assert df.first().asDict() == fields


def test_json_with_trailing_content_is_rejected(spark):
    suffixes = [
        ',"record_count":1',
        ',"whole":true}',
        "}",
        "]",
        ",[]",
        '],"more":[[]',
        '],"value":[[]',
    ]
    arrays_df = spark.createDataFrame(
        [('[{"n": 1}]' + suffix,) for suffix in suffixes], "logs string"
    )
    assert (
        nested.parse_json_array(arrays_df, "logs", "struct<n:int>").dropna().isEmpty()
    )
    objects_df = spark.createDataFrame(
        [(1, '{"n": 1}' + suffix) for suffix in suffixes], "id int, more string"
    )
    assert nested.flatten_json_object(objects_df, "more").columns == ["id"]


def test_unquoted_values_in_string_fields_preserve_raw_json(spark):
    unquoted = [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.10",
        "1E999",
        "17",
        "true",
        '[1.50,{"a":2e0,"1.0":"3.0"}]',
    ]
    quoted = ["1.50", 'said "2.50", 3', "\\ 4.0"]
    payloads = [
        f'{{"s": {value}, "x": 2.50, "n": "7"}}'
        for value in [*unquoted, *map(json.dumps, quoted)]
    ]
    raw_df = spark.createDataFrame(
        [(f"[{payload}]",) for payload in payloads], "logs string"
    )
    rows = nested.flatten_json_array(
        raw_df, "logs", "struct<s:string,x:double,n:int>", "at"
    ).collect()
    assert [row[1:] for row in rows] == [
        (value, 2.5, None) for value in [*unquoted, *quoted]
    ]
    objects_df = nested.flatten_json_object(
        spark.createDataFrame([(payload,) for payload in payloads], "more string"),
        "more",
    )
    assert [tuple(row) for row in objects_df.collect()] == [
        ("7", value, "2.50") for value in [*unquoted, *quoted]
    ]


def test_preserving_numeric_literals_does_not_make_malformed_json_valid(spark):
    payloads = [
        f'[{{"s": {fragment}}}]'
        for fragment in ("01.5", "1.", "1.5, 2: 3", "1.5e", "+1.5", '1.5, "t": tru')
    ]
    raw_df = spark.createDataFrame([(payload,) for payload in payloads], "logs string")
    assert nested.flatten_json_array(raw_df, "logs", "struct<s:string>", "at").isEmpty()


@pytest.mark.parametrize(
    ("keep_undecided", "undecided"),
    [(False, ("dropped", None)), (True, ("quarantined", quality.UNDECIDED_REASON))],
)
def test_false_rule_quarantines_row_and_null_rule_leaves_it_undecided(
    spark, keep_undecided, undecided
):
    rules = [quality.Rule(col("a"), "first"), quality.Rule(col("b"), "second")]
    df = spark.createDataFrame(
        [(True, True), (False, False), (None, False), (True, None)],
        "a boolean, b boolean",
    )
    outcomes = [
        row[2:]
        for row in df.withColumns(quality.verdict(rules, keep_undecided)).collect()
    ]
    assert outcomes == [
        ("passed", None),
        ("quarantined", "first; second"),
        ("quarantined", "second"),
        undecided,
    ]
