"""Helpers for creating the test Spark session and comparing results with the reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.expected import get_expected_sql, build_standalone_query
from tallyhouse.session import start_session

ARCHIVE_TABLES = (
    "user_extracts",
    "project_extracts",
    "task_extracts",
    "time_exports",
    "document_manifests",
    "asset_files",
    "exchange_rates",
)


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session that writes under ``base_dir``. Its time zone is far from UTC, which must not affect results."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return start_session("local[*]", config)


@contextmanager
def computed_ahead(
    compute: Callable[[Hashable], object], cases: Iterable[Hashable]
) -> Iterator[Callable]:
    """Precompute cases concurrently, since small queries leave most cores idle. Yield a function to get a case's result."""
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(compute, case) for case in cases}
    try:
        yield lambda case: (
            compute(case) if futures[case].cancel() else futures[case].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def shuffled_rows(column: str) -> Iterator[list[int]]:
    """Record the number of shuffled rows that include ``column`` for each Parquet write in the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        df = writer._df.select("*")
        df.collect()
        counts.append(_count_shuffled(df._jdf.queryExecution().executedPlan(), column))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts


def _count_shuffled(plan: JavaObject, column: str) -> int:
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled(plan.executedPlan(), column)
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled(plan.plan(), column)
    shuffles_column = (
        node_type == "ShuffleExchangeExec" and column in plan.schema().catalogString()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return records_written + sum(
        _count_shuffled(children.apply(i), column) for i in range(children.size())
    )


def sample_archive(scale: str) -> str:
    """Return the path of the sample archive for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample archives sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(archive: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in ARCHIVE_TABLES:
        connection.read_parquet(f"{archive}/{table}.parquet").create_view(table)
    return connection


def run_reference_statement(archive: str, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB."""
    return connect(archive).sql(get_expected_sql(name)).to_arrow_table()


def run_reference_query(archive: str, sql: str, **overrides: str) -> pa.Table:
    """Run a DuckDB query that can select from the reference statements by name."""
    return (
        connect(archive).sql(build_standalone_query(sql, **overrides)).to_arrow_table()
    )


def rows_of(frame: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = frame.toArrow() if isinstance(frame, DataFrame) else frame
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ only by rounding error."""
    actual, expected = (
        frame.toArrow() if isinstance(frame, DataFrame) else frame
        for frame in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, want in zip(rows_of(actual), rows_of(expected)):
        assert all(map(_values_equal, got, want)), f"{got} != {want}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(value: object) -> object:
    if isinstance(value, list) or (isinstance(value, float) and math.isnan(value)):
        return repr(value) if isinstance(value, list) else math.inf
    return value


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-14) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
