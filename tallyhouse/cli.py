"""Command-line interface for daily runs, single-layer loads, live table refreshes, backfills and reports."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import ARCHIVE_REPORTS, REBUILDS, REPORTS
from tallyhouse.jobs import (
    backfill,
    bronze,
    daily,
    gold,
    incremental,
    live,
    serving,
    silver,
)
from tallyhouse.plans.silver import ENTITIES
from tallyhouse.session import start_session
from tallyhouse.settings import FIRST_CALENDAR_DAY, Settings
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.landing import Landing
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import ArchiveTables, StoredTables

CommandHandler = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(start_session(), options)


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    """Run the daily pipeline: ingest, validate, load the star schema and write the snapshots."""
    warehouse = Warehouse(spark, options.warehouse)
    routing_counts = daily.run_daily_pipeline(
        _build_landing(options),
        warehouse,
        options.database,
        _build_settings(options),
        options.incremental,
    )
    _print_routing_counts(routing_counts)


def _cmd_bronze(spark: SparkSession, options: Namespace) -> None:
    """Ingest the CSV extracts and all new files into Bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    bronze.ingest(_build_landing(options), warehouse, _build_settings(options))
    bronze.bronze_summary(warehouse).show(truncate=False)


def _cmd_silver(spark: SparkSession, options: Namespace) -> None:
    """Refresh Silver and the quarantine from Bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    entities = [
        entity for entity in ENTITIES if not options.only or entity.name in options.only
    ]
    tables = StoredTables(warehouse, _build_settings(options))
    _print_routing_counts(
        silver.refresh_silver(tables, warehouse, entities, options.anew)
    )


def _cmd_gold(spark: SparkSession, options: Namespace) -> None:
    """Load the star schema from Silver and write the snapshots."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh = (
        incremental.refresh_gold_incrementally
        if options.incremental
        else gold.refresh_gold
    )
    refresh(warehouse, _build_settings(options))
    gold.control_totals(warehouse).show(truncate=False)


def _cmd_live(spark: SparkSession, options: Namespace) -> None:
    """Refresh the live tables from newly landed files."""
    live.refresh_live_tables(
        _build_landing(options),
        Warehouse(spark, options.warehouse),
        _build_settings(options),
    )


def _cmd_rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a table or layer from a feed archive and show its first rows."""
    tables = ArchiveTables(
        Archive(spark, options.archive, options.date), _build_settings(options)
    )
    REBUILDS[options.name](spark, tables, Warehouse(spark, options.warehouse)).show(
        truncate=False
    )


def _cmd_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing snapshots from --first through the run date, using point-in-time data."""
    tables = ArchiveTables(Archive(spark, options.archive), _build_settings(options))
    warehouse = Warehouse(spark, options.warehouse)
    backfilled_dates = backfill.backfill_snapshots(
        tables, warehouse, options.first, tables.settings.today
    )
    for table, dates in backfilled_dates.items():
        print(f"{table}: {len(dates)} days added")


def _cmd_report(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a report, or write the full result as Parquet."""
    settings = Settings(today=options.date) if options.date else None
    if options.warehouse:
        if REPORTS[options.name] in ARCHIVE_REPORTS:
            raise SystemExit(
                f"{options.name} reads past extracts, exchange rates or binaries; give it --archive"
            )
        tables = StoredTables(Warehouse(spark, options.warehouse), settings)
    else:
        tables = ArchiveTables(Archive(spark, options.archive, options.date), settings)
    _write_or_show(REPORTS[options.name](spark, tables), options)


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables or dashboards."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.register(options.database)
    serving.define_dashboards(warehouse)
    spark.catalog.setCurrentDatabase(options.database)
    _write_or_show(spark.sql(options.query), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_landing(options: Namespace) -> Landing:
    stream_options = (
        {"maxFilesPerTrigger": str(options.files_per_batch)}
        if options.files_per_batch
        else {}
    )
    landing = Landing.under(options.landing, options.bundled, **stream_options)
    return replace(landing, csv_line_breaks=not options.one_line_csv)


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        today=options.date or datetime.now(timezone.utc).date(),
        first_calendar_day=options.calendar_start,
        quarantine_undecided=options.quarantine_undecided,
    )


def _print_routing_counts(routing_counts: Sequence[silver.RoutingCounts]) -> None:
    for counts in routing_counts:
        print(
            f"{counts.entity}: {counts.passed} passed, {counts.quarantined} quarantined, {counts.dropped} dropped"
        )


def _build_parser() -> ArgumentParser:
    job_args = ArgumentParser(add_help=False)
    job_args.add_argument("--warehouse", required=True, help="folder of the tables")
    job_args.add_argument(
        "--date", type=date.fromisoformat, help="the run date; by default today in UTC"
    )
    job_args.add_argument(
        "--calendar-start",
        type=date.fromisoformat,
        default=FIRST_CALENDAR_DAY,
        help="first day reported",
    )
    job_args.add_argument(
        "--quarantine-undecided",
        action="store_true",
        help="keep records that a null left undecided",
    )
    landing_args = ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing",
        required=True,
        help="folder that holds rdbms, timetracking and documents_raw",
    )
    landing_args.add_argument(
        "--bundled",
        action="store_true",
        help="exports and sidecars come as Parquet, a row per file",
    )
    landing_args.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    landing_args.add_argument(
        "--one-line-csv",
        action="store_true",
        help="split CSV files; no value may have a line break",
    )
    incremental_args = ArgumentParser(add_help=False)
    incremental_args.add_argument(
        "--incremental",
        action="store_true",
        help="work out only the Gold rows that have changed",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("run", _cmd_run, job_args, landing_args, incremental_args).add_argument(
        "--database", help="publish the tables under this database"
    )
    add_command("bronze", _cmd_bronze, job_args, landing_args)
    silver_parser = add_command("silver", _cmd_silver, job_args)
    silver_parser.add_argument(
        "--only", nargs="+", choices=[entity.name for entity in ENTITIES]
    )
    silver_parser.add_argument(
        "--anew",
        action="store_true",
        help="parse all time exports again, not only the new ones",
    )
    add_command("gold", _cmd_gold, job_args, incremental_args)
    add_command("live", _cmd_live, job_args, landing_args)
    rebuild_parser = add_command("rebuild", _cmd_rebuild, job_args)
    rebuild_parser.add_argument(
        "name", choices=sorted(REBUILDS), metavar="name", help="one of: %(choices)s"
    )
    rebuild_parser.add_argument(
        "--archive", required=True, help="folder of the feed archive"
    )
    backfill_parser = add_command("backfill", _cmd_backfill, job_args)
    backfill_parser.add_argument(
        "--archive", required=True, help="folder of the feed archive"
    )
    backfill_parser.add_argument(
        "--first",
        required=True,
        type=date.fromisoformat,
        help="the first day to look at",
    )
    report_parser = add_command("report", _cmd_report, output_args)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--warehouse", help="read the stored tables in this folder"
    )
    source_group.add_argument(
        "--archive", help="derive the tables from the feed archive in this folder"
    )
    report_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="today; of an archive, nothing later is read",
    )
    sql_parser = add_command("sql", _cmd_sql, output_args)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--warehouse", required=True, help="folder of the tables")
    sql_parser.add_argument(
        "--database",
        default="tallyhouse",
        help="register the tables under this database",
    )
    return parser
