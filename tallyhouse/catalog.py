"""Registry of reports and rebuild jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import rebuild
from tallyhouse.models import categories, effort, rebalancing, topics
from tallyhouse.reports import audits, delivery, documents, finance, people
from tallyhouse.reports.dashboards import DASHBOARDS
from tallyhouse.streaming import entries, monitor, sidecars
from tallyhouse.tables import Source

Report = Callable[[SparkSession, Source], DataFrame]

# Reports with exact, deterministic results.
EXACT_REPORTS: tuple[Report, ...] = (
    *DASHBOARDS,
    audits.flatten_time_exports,
    audits.undecided_records,
    audits.rule_failure_rates,
    audits.dimension_merge_counts,
    audits.orphan_reference_audit,
    audits.questionable_bookings,
    audits.export_count_reconciliation,
    audits.conflicting_entry_copies,
    audits.quarantine_releases,
    audits.late_entry_restatement,
    delivery.task_effort,
    delivery.recent_task_entries,
    delivery.scope_change_breakdown,
    delivery.task_health_transitions,
    delivery.cumulative_flow,
    delivery.project_burndown_velocity,
    delivery.project_cycle_times,
    delivery.stale_task_streaks,
    delivery.task_progress_regressions,
    delivery.project_task_hours_reconciliation,
    finance.budget_exhaustion_dates,
    finance.project_plan_revisions,
    finance.project_earned_value,
    finance.project_spend_forecast,
    finance.labor_cost_at_historic_rates,
    finance.department_cost_subtotals,
    finance.vendor_monthly_spend,
    finance.project_currency_mix,
    finance.project_cost_in_one_currency,
    finance.duplicate_invoice_suspects,
    finance.invoice_amount_outliers,
    people.daily_hours_overload,
    people.billable_utilization,
    people.project_key_person_risk,
    people.staffing_clusters,
    documents.file_manifest,
    documents.asset_checksum_audit,
    documents.duplicate_document_storage,
    documents.document_families,
)
# Approximate aggregates, forecasts and recommendations.
ESTIMATES: tuple[Report, ...] = (
    audits.approx_reporting_lag_quantiles,
    delivery.approx_project_reach,
    delivery.approx_estimate_accuracy,
    effort.task_effort_forecast,
    effort.task_overrun_risk,
    categories.expense_category_suggestions,
    topics.activity_topic_hours,
    rebalancing.workload_rebalancing,
)
REPORTS = {report.__name__: report for report in (*EXACT_REPORTS, *ESTIMATES)}
# Reports that need historical extracts, exchange rates or binary files, which the warehouse does not store.
ARCHIVE_REPORTS: tuple[Report, ...] = (
    audits.dimension_merge_counts,
    audits.quarantine_releases,
    finance.project_plan_revisions,
    finance.labor_cost_at_historic_rates,
    finance.project_cost_in_one_currency,
    documents.file_manifest,
    documents.asset_checksum_audit,
)

# Jobs that populate a warehouse from a feed archive. They take the warehouse as a third argument.
REBUILDS = {
    job.__name__: job
    for job in (
        rebuild.bronze_timetracking,
        rebuild.bronze_documents_manifest,
        rebuild.silver_refresh,
        rebuild.silver_users,
        rebuild.silver_projects,
        rebuild.silver_tasks,
        rebuild.silver_timetracking,
        rebuild.silver_documents,
        rebuild.silver_expenses,
        rebuild.quarantine_master,
        rebuild.gold_refresh,
        rebuild.dim_user,
        rebuild.dim_project,
        rebuild.dim_task,
        rebuild.fact_timesheet,
        rebuild.fact_expenses,
        rebuild.fact_project_documents,
        rebuild.agg_task_overview,
        rebuild.agg_project_overview,
        rebuild.fact_task_snapshot,
        rebuild.fact_project_snapshot,
        entries.stream_silver_timetracking,
        entries.stream_project_weekly_labor,
        entries.stream_task_overrun_alerts,
        monitor.stream_ingest_monitor,
        sidecars.stream_manifest_routing,
        sidecars.stream_asset_sidecar_pairs,
    )
}
