"""Edge case tests for column expressions. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tallyhouse import RateCard
from tallyhouse.functions import dates, keys, numbers, text


def assert_expression_results(spark, expression, data_type, cases):
    """Assert that ``expression`` over column ``x`` maps each key of ``cases`` to its value."""
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_parse_date_accepts_only_complete_valid_dates(spark):
    invalid_dates = [
        None,
        "",
        "2026",
        "2026-1-5",
        "2026-02-30",
        "2026-03-01T",
        "2026-03-01\n",
        "0000-01-01",
    ]
    assert_expression_results(
        spark,
        dates.parse_date("x"),
        "string",
        {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_iso_timestamp_defaults_to_utc(spark):
    noon_millis = int(datetime(2026, 9, 1, 12, tzinfo=timezone.utc).timestamp() * 1000)
    cases = {
        "2026-09-01 12:00:00": noon_millis,
        " 2026-09-01T12:00:00.25Z": noon_millis + 250,
        "2026-09-01T14:00:00+02:00": noon_millis,
        "2026-09-01": None,
        "2026-09-01 25:00:00": None,
    }
    assert_expression_results(
        spark, unix_millis(dates.parse_iso_timestamp("x")), "string", cases
    )


def test_date_keys_round_trip_and_weeks_start_on_monday(spark):
    days = [date(1999, 12, 31), date(2026, 1, 1), date(2028, 2, 29), None]
    assert_expression_results(
        spark,
        dates.date_from_key(dates.date_key("x")),
        "date",
        {day: day for day in days},
    )
    week_starts = {
        date(2026, 1, 4): date(2025, 12, 29),
        date(2026, 1, 5): date(2026, 1, 5),
    }
    assert_expression_results(spark, dates.week_start("x"), "date", week_starts)


def test_hourly_rate_uses_first_matching_tier(spark):
    rates = {
        "QA Lead": 95,
        "QA Engineer": 80,
        "Designer": 75,
        "QA Tester": 65,
        "senior": 70,
        None: 70,
    }
    assert_expression_results(
        spark, keys.lookup_hourly_rate(col("x"), RateCard()), "string", rates
    )


def test_ties_round_away_from_zero(spark):
    assert_expression_results(
        spark,
        numbers.round_half_up("x", 2),
        "double",
        {1.005: 1.01, -1.005: -1.01, 2.674999: 2.67, None: None},
    )


def test_round_half_up_matches_spark_round_at_and_near_ties(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 19)
        for _ in range(300)
    ]
    products = [
        round(rng.uniform(0, 24), 3) * rng.choice([65, 75, 95]) for _ in range(5000)
    ]
    values = [
        math.nextafter(value, towards)
        for value in ties + products
        for towards in (value, 0, 2 * value)
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*values, -0.001, 1e300, math.inf, math.nan]], "x double"
    )
    for scale in (1, 2):
        actual = numbers.round_half_up("x", scale).cast("string")
        expected = F.round("x", scale).cast("string")
        assert df.filter(~actual.eqNullSafe(expected)).collect() == []


def test_finite_returns_null_for_non_finite_and_non_numeric_values(spark):
    assert_expression_results(
        spark,
        numbers.finite("x"),
        "string",
        {"1.5": 1.5, "NaN": None, "-Infinity": None, "much": None},
    )


def test_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 8), rng.randint(0, 6))
        for _ in range(3000)
    ]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    expected = sum(Decimal(repr(value)) for value in values)
    for num_partitions in (1, 7):
        sums_df = df.repartition(num_partitions).agg(
            numbers.exact_sum("x"), numbers.total("x")
        )
        assert tuple(sums_df.first()) == (expected, float(expected))


def test_totals_match_decimal_sums_for_seventh_decimal_ties_and_large_values(spark):
    rng = random.Random(4)
    ties = [
        [
            float(f"{rng.randint(-999, 999)}.{rng.randrange(10**6):06}5")
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    large_values = [
        [rng.uniform(0, 10**digits) for _ in range(4)]
        for digits in range(6, 15)
        for _ in range(100)
    ]
    groups = [[2.0000025] * 4, *ties, *large_values]
    df = spark.createDataFrame(
        [(n, value) for n, group in enumerate(groups) for value in group],
        "n int, x double",
    )

    def round_decimal(value: Decimal, scale: int) -> Decimal:
        return value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)

    sums = [
        sum(round_decimal(Decimal(repr(value)), 6) for value in group)
        for group in groups
    ]
    actual = (
        df.groupBy("n")
        .agg(numbers.exact_sum("x"), numbers.total("x"), numbers.total("x", 2))
        .sort("n")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        (exact, float(exact), float(round_decimal(exact, 2))) for exact in sums
    ]


def test_total_tolerates_decimal_overflow(spark):
    df = spark.createDataFrame([(1e300,), (1.5,)], "x double")
    assert tuple(df.agg(numbers.total("x", 2), numbers.exact_sum("x")).first()) == (
        1e300,
        None,
    )


def test_title_case_capitalizes_each_word(spark):
    cases = {
        "ada  O'LOVEL-ACE ": "Ada  O'lovel-ace ",
        "ßa ǆb ﬁc 😀d": "SSa Ǆb FIc 😀d",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_case(col("x")), "string", cases)


def test_asset_path_strips_sidecar_suffix(spark):
    cases = {
        "d/a.pdf.json": "d/a.pdf",
        "d/a.pdf_20260920_185522.json": "d/a.pdf",
        "d/a_2026_1.json": "d/a_2026_1",
    }
    assert_expression_results(
        spark, text.asset_path(text.raw_uri("x")), "string", cases
    )


def test_file_extension_ignores_directory_names(spark):
    cases = {"a/b.tar.GZ": "GZ", "a.d/plain": None, "end.": ""}
    assert_expression_results(
        spark, text.file_extension(text.file_name("x")), "string", cases
    )


def test_extract_distinct_words_scans_full_text(spark):
    cases = {
        "Fixed BUG-12, fixed größe v2": ["fixed", "bug", "größe"],
        "so " * 5000 + "last": ["so", "last"],
        None: [],
    }
    assert_expression_results(spark, text.extract_distinct_words("x"), "string", cases)
