"""End-to-end CLI test that runs each layer on plain files, as an operator would. All records are synthetic."""

import hashlib
import json

from tallyhouse import cli
from tallyhouse.streaming.entries import OVERRUN_ALERTS
from tallyhouse.streaming.sidecars import ASSET_PAIRS
from tests.feeds import make_entry
from tests.support import rows_of

USERS_CSV = "user_id,full_name,email,department,role,is_active\n1,ada lane,ada@example.test,Works,Designer,True\n2,,,,,\n"
PROJECTS_CSV = "project_id,project_name,status,start_date,due_date,budget_hours\nP1,Dock,Planning,2026-01-01,2026-12-01,20"
TASKS_CSV_TEMPLATE = "task_id,project_id,assigned_user_id,task_name,priority,status,estimated_hours\nT1,P1,1,Paint,Low,To Do,{}\n"
RECEIPT = b"%PDF receipt"
INVOICE = {
    "document_category": "vendor_invoice",
    "expense_id": "E1",
    "project_id": "P1",
    "amount": 150,
}


def test_cli_builds_marts_and_live_alerts_from_plain_files(warehouse, tmp_path):
    def write_landing_file(name, content):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )

    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root, "--date", "2026-09-20"])

    write_landing_file("rdbms/users.csv", USERS_CSV)
    write_landing_file("rdbms/projects.csv", PROJECTS_CSV)
    write_landing_file("rdbms/tasks.csv", TASKS_CSV_TEMPLATE.format(5))
    write_landing_file(
        "timetracking/first.json",
        json.dumps({"logs": [make_entry("LOG-1", hours_worked=8)]}, indent=2),
    )
    write_landing_file("documents_raw/a receipt.pdf", RECEIPT)
    sidecar = {**INVOICE, "sha256_checksum": hashlib.sha256(RECEIPT).hexdigest()}
    write_landing_file(
        "documents_raw/a receipt.pdf_20260920_101500.json",
        json.dumps(sidecar, indent=2),
    )

    run_cli(
        "bronze", "--landing", str(tmp_path), "--one-line-csv", "--files-per-batch", "1"
    )
    run_cli("silver", "--quarantine-undecided")
    run_cli("gold")
    run_cli("live", "--landing", str(tmp_path))
    costs_df = warehouse.read("agg_project_overview").select(
        "budget_amount", "total_actual_cost", "cost_burn_rate_pct"
    )
    assert rows_of(costs_df) == [(1500, 750, 50)]
    assert rows_of(warehouse.read("quarantine_master").select("record_id")) == [("2",)]
    assert rows_of(warehouse.read(ASSET_PAIRS).select("checksum_matches")) == [(True,)]
    assert rows_of(warehouse.read(OVERRUN_ALERTS).select("task_id")) == [("T1",)]

    write_landing_file("rdbms/tasks.csv", TASKS_CSV_TEMPLATE.format(25))
    run_cli("run", "--landing", str(tmp_path))
    assert warehouse.read(OVERRUN_ALERTS).isEmpty()
