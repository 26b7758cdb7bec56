"""Finance reports: budgets, labor cost and vendor invoices. Currencies are converted only where documented."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    grouping_id,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from tallyhouse.functions.dates import date_from_key, month_start
from tallyhouse.functions.keys import lookup_hourly_rate, is_known_key
from tallyhouse.functions.numbers import (
    SplitSum,
    to_exact_decimal,
    finite,
    zero_if_null,
    percent,
    ratio,
    round_half_up,
    total,
)
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import join_rollups, join_lookup, union_all
from tallyhouse.operators.ordered import (
    compute_exact_medians,
    with_previous,
    with_rank,
    with_percent_of_total,
)
from tallyhouse.plans.dimensions import DIM_PROJECT, DIM_USER
from tallyhouse.plans.facts import labor_cost
from tallyhouse.plans.marts import cost_figures
from tallyhouse.reports.common import aggregate_daily_spend, filter_to_calendar
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, open_archive, open_tables

_BUDGET_MILESTONES_PCT = (50, 80, 100)
# Two more decimal places than monetary amounts, so the median and the median absolute deviation (MAD) stay exact.
_HIGH_PRECISION_DECIMAL = "decimal(34,8)"
# A median this large would bring derived values close to overflowing that type.
_LARGE_AMOUNT_THRESHOLD = 1e22
_BASE_CURRENCY = "EUR"


def budget_exhaustion_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates on which each funded project's spend reached 50%, 80% and 100% of its current budget."""
    tables = open_tables(spark, source)
    funded = tables["dim_project"].filter(col("budget_amount") > 0)
    running_window = Window.partitionBy("project_key").orderBy("date_key")
    spend = SplitSum.named("spent")
    cumulative_spend = SplitSum.named("so_far")
    running_sum = spend.each(lambda part: F.sum(part).over(running_window))
    daily_spend = join_rollups(funded, aggregate_daily_spend(tables)).select(
        "*", *running_sum.columns("so_far")
    )

    def get_milestone_date(pct: int) -> Column:
        # Fall back to doubles only when a value overflows the decimal type and becomes null.
        is_reached_exact = (
            cumulative_spend.decimal() * 100
            >= col("budget_amount").try_cast("decimal(34,6)") * pct
        )
        is_reached = coalesce(
            is_reached_exact, cumulative_spend.units >= col("budget_amount") / 100 * pct
        )
        return date_from_key(F.min(when(is_reached, col("date_key")))).alias(
            f"reached_{pct}_date"
        )

    return (
        daily_spend.groupBy("project_key", "project_id", "budget_amount", "due_date")
        .agg(
            spend.each(F.sum).double().alias("dated_spend"),
            *map(get_milestone_date, _BUDGET_MILESTONES_PCT),
        )
        .withColumn("days_before_due", datediff("due_date", "reached_100_date"))
        .drop("project_key", "due_date")
    )


def project_plan_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each change to a project's budget or due date between consecutive valid extracts.

    The dimension keeps only the latest plan, so a budget increase there hides any earlier overrun.
    """
    tables = open_archive(spark, source)
    plan = struct("budget_hours", "budget_amount", "due_date")
    versions = DIM_PROJECT.versions(
        tables.archive.extracts("projects"), tables.settings
    )
    compared = versions.withColumn(
        "old", lag(plan).over(Window.partitionBy("project_id").orderBy("extract_date"))
    )
    return compared.filter(col("old") != plan).select(
        "project_id",
        col("extract_date").alias("revised_on"),
        *("budget_hours", "budget_amount", "due_date"),
        round_half_up(col("budget_hours") - col("old.budget_hours"), 2).alias(
            "hours_change"
        ),
        round_half_up(col("budget_amount") - col("old.budget_amount"), 2).alias(
            "amount_change"
        ),
        datediff("due_date", "old.due_date").alias("days_slipped"),
    )


def project_earned_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's earned value, cost and schedule performance indices, and estimate at completion.

    Completion is task progress weighted by estimated hours. Planned value spreads the budget evenly by day.
    """
    tables = open_tables(spark, source)
    weighted_progress = F.sum(
        to_exact_decimal("latest_progress_pct") * col("estimated_hours")
    )
    progress = (
        tables["agg_task_overview"]
        .groupBy("project_id")
        .agg(
            ratio(weighted_progress, F.sum("estimated_hours") * 100).alias("completion")
        )
    )
    costs = tables["agg_project_overview"].select(
        "project_id", col("total_actual_cost").alias("actual_cost")
    )
    duration = datediff("due_date", "start_date") + 1
    elapsed = least(
        greatest(datediff(lit(tables.settings.today), "start_date") + 1, lit(0)),
        duration,
    )
    earned_value = col("budget_amount") * zero_if_null("completion")
    planned_value = col("budget_amount") * (elapsed / duration)
    return join_rollups(tables["dim_project"], progress, costs).select(
        "project_id",
        earned_value.alias("earned_value"),
        planned_value.alias("planned_value"),
        "actual_cost",
        ratio(earned_value, "actual_cost").alias("cost_performance_index"),
        ratio(earned_value, planned_value).alias("schedule_performance_index"),
        ratio("actual_cost", "completion").alias("estimate_at_completion"),
    )


def project_spend_forecast(
    spark: SparkSession, source: Source, trend_days: int = 56
) -> DataFrame:
    """Forecast each project's cost at its due date from the least-squares trend of the last ``trend_days`` days.

    The line is fitted to cumulative spend, including days with no spend. An amount spent ``k`` days after the
    first of ``n`` days raises all later points, so it contributes to the slope with weight ``6k(n - k) / (n^3 - n)``.
    This reduces the fit to a weighted sum and avoids generating a row for every project and day.
    """
    tables = open_tables(spark, source)
    today = lit(tables.settings.today)
    age_days = datediff(today, date_from_key(col("date_key")))
    day_index = greatest(trend_days - 1 - age_days, lit(0))
    spend = SplitSum.named("spent")
    weighted_sum = spend.each(
        lambda part: F.sum(part * (6 * day_index * (trend_days - day_index)))
    ).double()
    trends = (
        aggregate_daily_spend(tables)
        .filter(age_days >= 0)
        .groupBy("project_key")
        .agg(
            spend.each(F.sum).double().alias("to_date"),
            (weighted_sum / (trend_days**3 - trend_days)).alias("slope"),
        )
    )
    forecast = zero_if_null("to_date") + zero_if_null("slope") * greatest(
        datediff("due_date", today), lit(0)
    )
    return join_rollups(tables["dim_project"], trends).select(
        "project_id",
        zero_if_null("to_date").alias("spend_to_date"),
        zero_if_null("slope").alias("daily_trend"),
        forecast.alias("forecast_at_due"),
        percent(forecast, "budget_amount").alias("forecast_burn_pct"),
    )


def labor_cost_at_historic_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's labor cost at current card rates, and at card and source rates as of the work date.

    Each user version is effective from its extract date until the next valid one; the first also covers earlier work.
    """
    tables = open_archive(spark, source)
    rate_card = tables.settings.rate_card
    user_window = Window.partitionBy("user_id").orderBy("extract_date")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rates = DIM_USER.versions(tables.archive.extracts("users"), tables.settings).select(
        col("user_id").alias("rated_user"),
        when(row_number().over(user_window) > 1, col("extract_date")).alias("since"),
        lead("extract_date").over(user_window).alias("until"),
        lookup_hourly_rate(last("role").over(unbounded_window), rate_card).alias(
            "current_cost"
        ),
        lookup_hourly_rate(col("role"), rate_card).alias("historic_card_cost"),
        col("hourly_rate").alias("historic_source_cost"),
    )
    work_date = col("work_date")
    join_condition = (
        (col("user_id") == col("rated_user"))
        & (col("since").isNull() | (col("since") <= work_date))
        & (col("until").isNull() | (work_date < col("until")))
    )
    cost_cols = ("current_cost", "historic_card_cost", "historic_source_cost")
    return (
        join_lookup(tables["silver_timetracking"], rates, join_condition)
        .withColumns({name: labor_cost(name, rate_card) for name in cost_cols})
        .groupBy("project_id")
        .agg(*(total(name).alias(name) for name in cost_cols))
        .join(tables["dim_project"], "project_id", "left_semi")
    )


def department_cost_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours, labor cost and headcount by department and calendar month, with subtotals and a grand total."""
    tables = open_tables(spark, source)
    user_months = (
        filter_to_calendar(
            tables["fact_timesheet"].filter(is_known_key("user_key")), tables
        )
        .groupBy("user_key", month_start("calendar_date").alias("work_month"))
        .agg(total("hours_worked").alias("worked"), total("labor_cost").alias("cost"))
        .join(tables["dim_user"].select("user_key", "department"), "user_key")
    )
    levels = lit(["department_month", "department", "month", "total"])
    return (
        user_months.cube("department", "work_month")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            total("worked").alias("hours"),
            total("cost").alias("labor_cost"),
            count_distinct("user_key").alias("people"),
        )
        .select("level", "department", "work_month", "hours", "labor_cost", "people")
    )


def vendor_monthly_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly spend per vendor with its share of the monthly total and its rank. Ties get the same rank."""
    monthly = materialize(
        open_tables(spark, source)["silver_expenses"]
        .filter(col("expense_date").isNotNull())
        .groupBy("vendor_name", month_start("expense_date").alias("spend_month"))
        .agg(
            count("*").alias("invoices"),
            count_distinct(nullif("project_id", lit(""))).alias("projects"),
            total("amount").alias("spend"),
        )
    )
    keys = ["spend_month"]
    return with_percent_of_total(
        with_rank(monthly, keys, "spend", "spend_rank"), keys, "spend", "share_pct"
    ).select(
        "vendor_name",
        "spend_month",
        "invoices",
        "projects",
        "spend",
        "share_pct",
        col("spend_rank").cast("int"),
    )


def project_currency_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each known project's invoices by currency, with their share of the project mart's unconverted total."""
    tables = open_tables(spark, source)
    by_currency = (
        tables["silver_expenses"]
        .groupBy("project_id", "currency")
        .agg(count("*").alias("invoices"), total("amount").alias("amount"))
    )
    matched = materialize(
        join_lookup(by_currency, tables["dim_project"], "project_id", "left_semi")
    )
    return with_percent_of_total(matched, ["project_id"], "amount", "share_pct")


def project_cost_in_one_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each project's cost with its budget in EUR, converting invoices at the rate as of the invoice date.

    A missing currency defaults to EUR. Foreign-currency invoices without a date or rate are excluded from the cost
    and counted as unconverted.
    """
    tables = open_archive(spark, source)
    invoices = materialize(
        tables["silver_expenses"].select(
            "project_id", "currency", "expense_date", "amount"
        )
    )
    is_foreign = coalesce("currency", lit(_BASE_CURRENCY)) != _BASE_CURRENCY
    foreign_invoices = with_exchange_rate(
        invoices.filter(is_foreign), tables.archive.exchange_rates, "expense_date"
    )
    cost = when(
        is_foreign, round_half_up(col("amount") * col("eur_per_unit"), 2)
    ).otherwise(col("amount"))
    aggregations = {
        "non_labor_cost": total("cost", 2),
        "converted_invoices": count("eur_per_unit"),
        "unconverted_invoices": count_if(col("cost").isNull()),
    }
    converted = union_all([foreign_invoices, invoices.filter(~is_foreign)]).withColumn(
        "cost", cost
    )
    invoice_totals = converted.groupBy("project_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    project_cols = ("project_id", "budget_amount", "labor_cost")
    return (
        join_rollups(
            tables["agg_project_overview"].select(*project_cols), invoice_totals
        )
        .withColumns({name: zero_if_null(name) for name in aggregations})
        .withColumns(cost_figures())
        .select(
            *project_cols,
            "non_labor_cost",
            *cost_figures(),
            "converted_invoices",
            "unconverted_invoices",
        )
    )


def with_exchange_rate(df: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add ``eur_per_unit``: the latest valid rate for the row's ``currency`` on or before ``date_col``, however old.

    Multiple rates for one day are deduplicated to the last delivered. Rates are forward-filled per currency over the
    distinct requested dates, so the window is bounded by the date range and the as-of join does not fan out.
    """
    join_keys = ["currency", date_col]
    daily_rates = (
        rates.filter(finite("eur_per_unit") > 0)
        .groupBy(
            upper(trim("currency")).alias("currency"), col("rate_date").alias(date_col)
        )
        .agg(max_by("eur_per_unit", "rate_id").alias("quoted"))
    )
    timeline = daily_rates.join(
        df.select(*join_keys).distinct(), join_keys, "full"
    ).dropna(subset=join_keys)
    effective_rate = last("quoted", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy(date_col)
    )
    return join_lookup(
        df, timeline.select(*join_keys, effective_rate.alias("eur_per_unit")), join_keys
    )


def duplicate_invoice_suspects(
    spark: SparkSession, source: Source, within_days: int = 7
) -> DataFrame:
    """Return invoices dated at most ``within_days`` after the previous one with the same project, vendor and amount."""
    match_keys = ("project_id", "vendor_name", "amount")
    order_cols = ("expense_date", "expense_id")
    is_comparable = (
        col("expense_date").isNotNull()
        & is_non_empty(col("vendor_name"))
        & is_non_empty(col("project_id"))
    )
    invoices = (
        open_tables(spark, source)["silver_expenses"]
        .filter(is_comparable)
        .select(*match_keys, *order_cols)
    )
    return (
        with_previous(invoices, match_keys, order_cols, "previous")
        .select(
            "expense_id",
            col("previous.expense_id").alias("previous_expense_id"),
            *match_keys,
            "expense_date",
            datediff("expense_date", "previous.expense_date").alias("days_apart"),
        )
        .filter(col("days_apart") <= within_days)
    )


def invoice_amount_outliers(
    spark: SparkSession, source: Source, cutoff: int = 5, min_invoices: int = 5
) -> DataFrame:
    """Return invoices more than ``cutoff`` median absolute deviations (MAD) from their vendor's median amount.

    Vendors with fewer than ``min_invoices`` invoices or a MAD of zero are skipped.
    """
    invoices = open_tables(spark, source)["silver_expenses"].filter(
        col("vendor_name").isNotNull()
    )
    invoices = materialize(invoices.select("expense_id", "vendor_name", "amount"))
    # If large amounts are a minority for a vendor, capping leaves the medians unchanged and they remain outliers.
    capped_amount = to_exact_decimal(
        least("amount", lit(1000 * _LARGE_AMOUNT_THRESHOLD))
    )
    is_large = col("amount") >= _LARGE_AMOUNT_THRESHOLD
    if invoices.filter(is_large).isEmpty():
        return _find_outliers(
            invoices, capped_amount, _HIGH_PRECISION_DECIMAL, cutoff, min_invoices
        )
    overflow_vendors = (
        invoices.groupBy("vendor_name")
        .agg(avg(is_large.cast("int")).alias("share"))
        .filter("share >= 0.5")
    )
    in_range, overflow = (
        join_lookup(invoices, overflow_vendors, "vendor_name", how)
        for how in ("left_anti", "left_semi")
    )
    overflow_outliers = _find_outliers(
        overflow, col("amount"), "double", cutoff, min_invoices
    )
    return _find_outliers(
        in_range, capped_amount, _HIGH_PRECISION_DECIMAL, cutoff, min_invoices
    ).union(overflow_outliers)


def _find_outliers(
    invoices: DataFrame, amount: Column, data_type: str, cutoff: int, min_invoices: int
) -> DataFrame:
    """Find outlier invoices per vendor, computing the median and MAD in ``data_type``."""
    keys = ["vendor_name"]
    amount = amount.cast(data_type)
    medians = compute_exact_medians(invoices, keys, amount, "median").filter(
        col("observations") >= min_invoices
    )
    invoices_with_median = materialize(
        join_lookup(invoices, medians.drop("observations"), keys, "inner")
    )
    abs_deviation = F.abs(amount - col("median").cast(data_type))
    vendor_mads = compute_exact_medians(
        invoices_with_median, keys, abs_deviation, "mad"
    ).filter(col("mad") > 0)
    median = col("median").cast("double")
    mad = col("mad").cast("double")
    return (
        join_lookup(invoices_with_median, vendor_mads, keys, "inner")
        .filter(abs_deviation > col("mad").cast(data_type) * cutoff)
        .select(
            *("expense_id", *keys, "amount"),
            median.alias("vendor_median"),
            mad.alias("vendor_mad"),
            ((col("amount") - median) / mad).alias("deviation"),
        )
    )
