"""Builders for small feed archives. All people, vendors and corrupted text are synthetic test data."""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources import schemas

TODAY = date(2026, 9, 20)
NOON = datetime(2026, 9, 20, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_LINEAGE_FIELDS = {"source_file": "string", "landed_at": "timestamp"}
_TABLE_SCHEMAS = {
    "user_extracts": {**schemas.USER, "extract_date": "date"},
    "project_extracts": {**schemas.PROJECT, "extract_date": "date"},
    "task_extracts": {**schemas.TASK, "extract_date": "date"},
    "time_exports": {**_LINEAGE_FIELDS, **schemas.TIME_EXPORT},
    "document_manifests": {
        **_LINEAGE_FIELDS,
        **schemas.SIDECAR,
        "extra_fields": "string",
    },
    "asset_files": {
        "file_path": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
    "exchange_rates": {
        "rate_id": "bigint",
        "rate_date": "date",
        "currency": "string",
        "eur_per_unit": "double",
    },
}


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named archive table."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            [
                (name, _ARROW_TYPES[dtype])
                for name, dtype in _TABLE_SCHEMAS[table_name].items()
            ]
        ),
    )


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows of one archive table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)


def write_archive(archive_dir: Path, **tables: Sequence[dict]) -> str:
    """Write an archive and return its path. Omitted tables are written with no rows."""
    for table_name in _TABLE_SCHEMAS:
        write_rows(
            archive_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, ()),
        )
    return str(archive_dir)


def make_user(user_id: int | None, **overrides) -> dict:
    """Build a user extract row from valid defaults and ``overrides``. The other builders follow the same pattern."""
    defaults = {
        "full_name": f"person {user_id}",
        "email": "someone@example.test",
        "department": "Works",
    }
    defaults |= {
        "role": "Developer",
        "hourly_rate": 85.0,
        "is_active": True,
        "extract_date": TODAY,
    }
    return {"user_id": user_id, **defaults, **overrides}


def make_project(project_id: str | None, **overrides) -> dict:
    defaults = {"project_name": f"Project {project_id}", "status": "In Progress"}
    defaults |= {
        "start_date": "2026-05-01",
        "due_date": "2026-11-30",
        "budget_hours": 100.0,
        "budget_amount": 8000.0,
    }
    return {"project_id": project_id, **defaults, "extract_date": TODAY, **overrides}


def make_task(task_id: str | None, **overrides) -> dict:
    defaults = {
        "project_id": "P1",
        "assigned_user_id": 1,
        "task_name": f"Task {task_id}",
        "priority": "High",
    }
    defaults |= {
        "status": "In Progress",
        "estimated_hours": 10.0,
        "extract_date": TODAY,
    }
    return {"task_id": task_id, **defaults, **overrides}


def make_entry(entry_id: str | None, **overrides) -> dict:
    defaults = {
        "project_id": "P1",
        "task_id": "T1",
        "user_id": 1,
        "date": "2026-09-01",
        "hours_worked": 2.0,
    }
    defaults |= {
        "progress_pct": 50,
        "activity_description": "worked",
        "is_billable": True,
    }
    return {"entry_id": entry_id, **defaults, **overrides}


def make_export(name: str, entries: Sequence[object] = (), **overrides) -> dict:
    defaults = {
        "landed_at": NOON,
        "system_name": "clock",
        "export_version": "1",
        "extracted_at": "2026-09-20 10:00:00",
    }
    return {
        "source_file": name,
        **defaults,
        "record_count": len(entries),
        "logs": json.dumps(list(entries)),
        **overrides,
    }


def make_document(document_id: str | None, **overrides) -> dict:
    defaults = {
        "source_file": f"docs/{document_id}.zip.json",
        "landed_at": NOON,
        "project_id": "P1",
        "task_id": "T1",
    }
    defaults |= {
        "document_category": "backup",
        "file_name": f"{document_id}.zip",
        "file_extension": "zip",
    }
    defaults |= {"file_size_bytes": 1 << 20, "created_at": "2026-09-20 09:00:00"}
    return {"document_id": document_id, **defaults, **overrides}


def make_invoice(expense_id: str | None, **overrides) -> dict:
    defaults = {
        "document_category": "vendor_invoice",
        "expense_id": expense_id,
        "vendor_name": "acme cloud",
    }
    defaults |= {
        "category": "Hosting",
        "expense_date": "2026-09-01",
        "amount": 100.0,
        "currency": "EUR",
        "task_id": None,
    }
    return make_document(f"I-{expense_id}", **{**defaults, **overrides})


class _DirtyDataGenerator(random.Random):
    """Generates low-cardinality random values, so ties, duplicates and name collisions are common."""

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def text(self, value: str) -> str | None:
        return self.mostly(
            value,
            None,
            "",
            f"  {value} ",
            value.upper(),
            f"{value}\u00a0",
            f"{value}\n",
        )

    def id(self, prefix: str, count: int) -> str | None:
        """Return a random ID. The first ID is a hot key, and the last few do not appear in any extract."""
        return self.text(
            f"{prefix}{0 if self.random() < 0.35 else self.randrange(count + 2)}"
        )

    def day(self, days_back: int, days_ahead: int = 0) -> str | None:
        iso_date = (TODAY + timedelta(self.randint(-days_back, days_ahead))).isoformat()
        edge_cases = (
            None,
            f" {iso_date} ",
            f"{iso_date}T",
            f"{iso_date}\n",
            "2026-02-30",
            "2026-1-5",
        )
        return self.mostly(
            iso_date, *edge_cases, "2025-12-30", "2027-01-01", "soon", "2026-01-01"
        )

    def instant(self) -> str | None:
        timestamp = f"2026-09-0{self.randint(1, 2)}{self.choice('T ')}1{self.randint(0, 2)}:00:00"
        suffix = self.choice(["", "Z", ".5", "+01:00", ".000-01:00"])
        return self.mostly(timestamp + suffix, None, "2026-09-09", f" {timestamp} ")

    def arrival(self) -> datetime:
        midnight = datetime(2026, 9, 20) - timedelta(
            self.choice([-2, 0, 6, 7, 13, 14, 30, 60])
        )
        return midnight + self.choice(
            [timedelta(0), timedelta(hours=12), timedelta(days=1, microseconds=-1)]
        )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with every kind of data quality issue. The three extracts' dates only partly overlap."""
    rng = _DirtyDataGenerator(seed)
    extract_dates = [TODAY - timedelta(7 * weeks) for weeks in (3, 2, 1, 0)]
    sidecars = _generate_dirty_sidecars(rng)
    return {
        "user_extracts": [
            _generate_dirty_user(rng, day)
            for day in extract_dates[1:]
            for _ in range(16)
        ],
        "project_extracts": [
            _generate_dirty_project(rng, day)
            for day in extract_dates[:3]
            for _ in range(20)
        ],
        "task_extracts": [
            _generate_dirty_task(rng, index, day)
            for day in extract_dates
            for index in range(50)
        ],
        "time_exports": _generate_dirty_exports(rng),
        "document_manifests": sidecars,
        "asset_files": _generate_dirty_assets(rng),
        "exchange_rates": [_generate_dirty_rate(rng, index) for index in range(40)],
    }


def _generate_dirty_user(rng: _DirtyDataGenerator, extract_date: date) -> dict:
    return make_user(
        rng.mostly(rng.randrange(10), None, 1 << 40),
        full_name=rng.text(
            rng.choice(["ada  o'lovel", "émile van-der berg", "Łucja 😀", 'a "b", c\\'])
        ),
        email=rng.mostly(" A@Example.Test", None, "nobody"),
        department=rng.text(rng.choice(["Works", "Studio"])),
        role=rng.text(
            rng.choice(
                ["QA Lead", "QA Engineer", "Designer", "QA Tester", "senior developer"]
            )
        ),
        hourly_rate=rng.mostly(
            rng.choice([61.5, 80.25]), None, 0.0, -3.0, float("nan"), float("inf")
        ),
        is_active=rng.mostly(True, False, None),
        extract_date=extract_date,
    )


def _generate_dirty_project(rng: _DirtyDataGenerator, extract_date: date) -> dict:
    return make_project(
        rng.id("P", 9),
        project_name=rng.text(rng.choice(["Alpha", 'Beta, "the"\r\nsecond', "Ωmega"])),
        status=rng.text("Delayed"),
        start_date=rng.day(120, 10),
        due_date=rng.day(10, 60),
        budget_hours=rng.mostly(
            rng.choice([40.0, 160.0]), None, 0.0, -1.0, float("-inf")
        ),
        budget_amount=rng.mostly(
            rng.choice([800.0, 4000.0, 16000.0]), None, 0.0, -1.0, float("nan")
        ),
        extract_date=extract_date,
    )


def _generate_dirty_task(
    rng: _DirtyDataGenerator, index: int, extract_date: date
) -> dict:
    return make_task(
        rng.text(f"T{index % 45}"),
        project_id=rng.mostly(f"P{index % 8}", rng.id("P", 9), rng.id("P", 9), None),
        assigned_user_id=rng.mostly(index % 11, None, 1 << 40),
        task_name=rng.text("Mend C:\\tmp\\"),
        priority=rng.text("Low"),
        status=rng.mostly(
            ["To Do", "In Progress", "Blocked", "Done"][index % 4],
            None,
            "In QA",
            " Done",
            "Blocked",
        ),
        estimated_hours=rng.mostly(
            10.0 + index % 3 * 15, None, 0.9, 12.9, 70.0, -4.0, 3e9, float("nan")
        ),
        extract_date=extract_date,
    )


def _generate_dirty_exports(rng: _DirtyDataGenerator) -> list[dict]:
    def generate_entry() -> object:
        entry = make_entry(
            rng.mostly(
                f"LOG-{rng.randrange(500)}",
                None,
                "",
                " LOG-7 ",
                "LOG-007",
                "LOG-1",
                17,
                "LOG-" + "9" * 19,
            ),
            project_id=rng.id("P", 9),
            task_id=rng.id("T", 45),
            user_id=rng.mostly(rng.randrange(11), None, "3", 1 << 40, 2.5, True, [1]),
            date=rng.mostly(rng.day(25, 2), rng.day(200)),
            hours_worked=rng.mostly(
                rng.choice([0.05, 1.005, 2.25, 8, 24]), None, "4", 0, 24.1, -1, {"h": 1}
            ),
            progress_pct=rng.mostly(
                rng.choice([0, 10, 29.9, 30, 66.6]), None, 100, 100.5, -1, "50"
            ),
            activity_description=rng.text(
                rng.choice(["drew icons", "mended pipes ✓", 'said "no"'])
            ),
            is_billable=rng.mostly(rng.random() < 0.5, None, "true", 1),
        )
        partial_entry = {
            name: value for name, value in entry.items() if rng.random() < 0.8
        }
        return (
            entry
            if rng.random() < 0.97
            else rng.choice(
                [partial_entry, {**partial_entry, "Entry_ID": "x"}, None, 5, [entry]]
            )
        )

    exports = []
    for index in range(70):
        entries = [generate_entry() for _ in range(rng.randrange(22))]
        payload = json.dumps(
            entries, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        dirty_payloads = (
            None,
            "",
            payload[:-1],
            f"{payload}]",
            f" {payload}\n",
            json.dumps(make_entry("LOG-3")),
            "null",
        )
        exports.append(
            make_export(
                f"time/{rng.choice('aZé')}{index}.json",
                logs=rng.mostly(payload, *dirty_payloads),
                record_count=rng.mostly(len(entries), None, 0, 99),
                system_name=rng.text("clock"),
                extracted_at=rng.instant(),
                landed_at=rng.arrival(),
            )
        )
    return exports


def _make_asset_content(asset_id: int) -> bytes:
    return bytes([asset_id % 256]) * (asset_id % 4 * 6000)


def _generate_dirty_sidecars(rng: _DirtyDataGenerator) -> list[dict]:
    extra_fields = ['{"Owner": "x", "pages": 2}', '{"owner": null, "a.b `c`": [1,2]}']
    extra_fields += ['{"late": true', "[1]", '{"Amount": 1}']
    sidecars = []
    for index in range(260):
        asset_id = rng.randrange(40)
        digest = hashlib.sha256(
            _make_asset_content(rng.mostly(asset_id, 1, 2, 3, 5, 6))
        ).hexdigest()
        suffix = rng.mostly(".json", ".json.bak", ".JSON", ".json ")
        common_fields = {
            "source_file": f"docs/a {asset_id}.pdf_20260101_{index:06}{suffix}",
            "landed_at": rng.arrival(),
            "project_id": rng.id("P", 9),
            "created_at": rng.instant(),
            "file_size_bytes": rng.mostly(
                len(_make_asset_content(asset_id)), None, 5242, 5243, -1, 6 << 30
            ),
            "sha256_checksum": rng.text(digest),
            "tags": rng.choice([None, [], ["b", None, "a"]]),
            "extra_fields": rng.choice([None, *extra_fields]),
        }
        if index % 2:
            sidecar = make_document(
                rng.text(f"D{rng.randrange(110)}"),
                document_category=rng.mostly(
                    "backup", None, "", " vendor_invoice", "VENDOR_INVOICE"
                ),
                task_id=rng.id("T", 45),
                file_name=rng.text(f"f{rng.randrange(60)}"),
                file_extension=rng.text("zip"),
            )
        else:
            sidecar = make_invoice(
                rng.text(f"E{rng.randrange(140)}"),
                vendor_name=rng.text(
                    rng.choice(["acme cloud", "acme cloud", "börse & co", "zed"])
                ),
                category=rng.text(rng.choice(["Hosting", "Travel"])),
                expense_date=rng.day(40, 5),
                currency=["EUR", " eur", "CHF", "", None][index % 5],
                amount=rng.mostly(
                    rng.choice([100.0, 100.0, 100.01, 99.995]),
                    None,
                    0.0,
                    -5.0,
                    9e6,
                    float("inf"),
                ),
            )
        sidecars.append(sidecar | common_fields)
    return sidecars


def _generate_dirty_assets(rng: _DirtyDataGenerator) -> list[dict]:
    paths = [
        *(f"docs/a {i}.pdf" for i in range(36)),
        "bare",
        "dir.d/plain",
        "docs/.hidden",
        "docs/end.",
    ]
    return [
        {
            "file_path": path,
            "landed_at": rng.arrival(),
            "content": _make_asset_content(i),
        }
        for i, path in enumerate(paths)
    ]


def _generate_dirty_rate(rng: _DirtyDataGenerator, index: int) -> dict:
    return {
        "rate_id": (1 << 40) + index,
        "rate_date": rng.mostly(TODAY - timedelta(3 * rng.randrange(10)), None),
        "currency": rng.text(rng.choice(["chf", "chf", "EUR", "USD"])),
        "eur_per_unit": rng.mostly(
            rng.choice([1.005, 0.9, 1.23456]),
            None,
            0.0,
            -1.0,
            float("nan"),
            float("inf"),
        ),
    }
