"""Source schemas, as mappings from known field names to Spark data types."""

from __future__ import annotations

from collections.abc import Mapping

USER = {
    "user_id": "bigint",
    "full_name": "string",
    "email": "string",
    "department": "string",
    "role": "string",
    "hourly_rate": "double",
    "is_active": "boolean",
}

PROJECT = {
    "project_id": "string",
    "project_name": "string",
    "status": "string",
    "start_date": "string",
    "due_date": "string",
    "budget_hours": "double",
    "budget_amount": "double",
}

TASK = {
    "task_id": "string",
    "project_id": "string",
    "assigned_user_id": "bigint",
    "task_name": "string",
    "priority": "string",
    "status": "string",
    "estimated_hours": "double",
}

# `logs` stays a JSON string until Silver, so schema drift in the entries cannot break ingestion.
TIME_EXPORT = {
    "system_name": "string",
    "export_version": "string",
    "extracted_at": "string",
    "record_count": "int",
    "logs": "string",
}

TIME_ENTRY = {
    "entry_id": "string",
    "project_id": "string",
    "task_id": "string",
    "user_id": "bigint",
    "date": "string",
    "hours_worked": "double",
    "progress_pct": "double",
    "activity_description": "string",
    "is_billable": "boolean",
}

# The last six fields are populated for invoices only.
SIDECAR = {
    "document_id": "string",
    "project_id": "string",
    "task_id": "string",
    "document_category": "string",
    "file_name": "string",
    "file_extension": "string",
    "file_size_bytes": "bigint",
    "sha256_checksum": "string",
    "created_at": "string",
    "tags": "array<string>",
    "expense_id": "string",
    "vendor_name": "string",
    "category": "string",
    "expense_date": "string",
    "amount": "double",
    "currency": "string",
}

# CSV extract schemas, keyed by file name without ".csv".
EXTRACTS = {"users": USER, "projects": PROJECT, "tasks": TASK}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a field mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
