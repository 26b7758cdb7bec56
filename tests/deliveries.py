"""Simulate daily source system deliveries by writing synthetic archive tables to a landing directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.csv as csv

from tests.feeds import to_arrow_table, write_rows

EXTRACTS = {
    "users": "user_extracts",
    "projects": "project_extracts",
    "tasks": "task_extracts",
}
FILES = {"timetracking": "time_exports", "documents_raw": "document_manifests"}


def run_dates(tables: dict[str, list[dict]]) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        {row["extract_date"] for table in EXTRACTS.values() for row in tables[table]}
    )


def filter_landed_files(
    files: list[dict], start_date: date, end_date: date
) -> list[dict]:
    """Return the files that landed between ``start_date`` (exclusive) and ``end_date`` (inclusive)."""
    return [file for file in files if start_date < file["landed_at"].date() <= end_date]


def deliver(
    tables: dict[str, list[dict]], root: Path, previous_run_date: date, run_date: date
) -> None:
    """Write the latest extracts as of ``run_date``, plus bundles of the files that landed since the previous run."""
    (root / "rdbms").mkdir(parents=True, exist_ok=True)
    for name, table in EXTRACTS.items():
        latest_date = max(
            (
                row["extract_date"]
                for row in tables[table]
                if row["extract_date"] <= run_date
            ),
            default=None,
        )
        extract = to_arrow_table(
            table, [row for row in tables[table] if row["extract_date"] == latest_date]
        )
        csv.write_csv(
            extract.drop_columns("extract_date"), root / "rdbms" / f"{name}.csv"
        )
    for folder, table in FILES.items():
        write_rows(
            root / folder / f"{run_date}.parquet",
            table,
            filter_landed_files(tables[table], previous_run_date, run_date),
        )
