"""Compare every job and report that has an exact result against its reference SQL."""

import pytest

from tallyhouse.catalog import EXACT_REPORTS, REBUILDS
from tests.support import (
    assert_tables_equal,
    computed_ahead,
    sample_archive,
    run_reference_statement,
)

QUERIES = {query.__name__: query for query in (*REBUILDS.values(), *EXACT_REPORTS)}
# Results with a run timestamp, mapped to (timestamp column, reference SQL name for the remaining columns).
TIMESTAMPED_TABLES = {
    "bronze_timetracking": ("_ingested_at", "stored_time_exports"),
    "bronze_documents_manifest": ("_ingested_at", "stored_sidecars"),
    "quarantine_master": ("quarantined_at", "rejected_records"),
    "quarantine_audit": ("last_occurrence", "rejection_counts"),
}
SORTED_BY = {
    "project_task_execution": [("actual_hours_logged", "descending")],
    "project_expenses": [("invoice_date", "descending")],
    "project_storage": [("storage_mb", "descending")],
    "project_weekly_burn_trend": [
        ("project_name", "ascending"),
        ("work_week", "ascending"),
    ],
    "resource_project_allocation": [("hours_on_project", "descending")],
    "resource_weekly_pacing": [("work_week", "ascending")],
    "resource_task_ledger": [("actual_hours_logged", "descending")],
    "scope_creep_tracking": [("snapshot_date", "ascending")],
    "stale_tasks": [("stalled_since_date", "ascending")],
    "quarantine_audit": [("rejected_records_count", "descending")],
}


@pytest.fixture(scope="module")
def result_of(spark, awkward):
    with computed_ahead(
        lambda name: QUERIES[name](spark, awkward).toArrow(), QUERIES
    ) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def dashboard_of(spark):
    with computed_ahead(
        lambda name: QUERIES[name](spark, sample_archive("sf0.01")).toArrow(), SORTED_BY
    ) as get_result:
        yield get_result


def assert_matches_reference(result, archive, name):
    if name in TIMESTAMPED_TABLES:
        timestamp_column, name = TIMESTAMPED_TABLES[name]
        assert result[timestamp_column].null_count == 0
        result = result.drop_columns(timestamp_column)
    assert result.num_rows > 0
    assert_tables_equal(result, run_reference_statement(archive, name))


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_reference_sql(result_of, awkward, name):
    assert_matches_reference(result_of(name), awkward, name)


@pytest.mark.parametrize(("name", "order"), SORTED_BY.items())
def test_dashboard_on_sample_data_matches_reference_sql_and_is_sorted(
    dashboard_of, name, order
):
    result = dashboard_of(name)
    assert_matches_reference(result, sample_archive("sf0.01"), name)
    assert result.equals(result.sort_by(order, null_placement="at_start"))
