"""Incrementally refresh the live tables from files that land between daily runs."""

from __future__ import annotations

from functools import partial

from tallyhouse.session import side_by_side
from tallyhouse.settings import Settings
from tallyhouse.sources.landing import Landing, stream_assets
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.entries import OVERRUN_ALERTS, WEEKLY_LABOR, follow_exports
from tallyhouse.streaming.monitor import monitor_ingest
from tallyhouse.streaming.sidecars import pair_assets, route_sidecars
from tallyhouse.tables import StoredTables


def refresh_live_tables(
    landing: Landing, warehouse: Warehouse, settings: Settings
) -> None:
    """Refresh the Silver time entries, their weekly totals and alerts, the ingest monitor and the sidecar routing.

    Totals and alerts use the dimensions stored by the last daily run. When sidecars are not bundled, they are
    also validated against their binary assets.
    """
    spark = warehouse.spark
    tables = StoredTables(warehouse, settings)
    streaming_jobs = [
        partial(
            follow_exports,
            landing.stream_time_exports(spark),
            tables,
            warehouse,
            [WEEKLY_LABOR, OVERRUN_ALERTS],
        ),
        partial(monitor_ingest, landing.stream_time_exports(spark), warehouse),
        partial(route_sidecars, landing.stream_sidecars(spark), warehouse, settings),
    ]
    if not landing.bundled:
        assets_df = stream_assets(spark, landing.sidecars, **landing.stream_options)
        streaming_jobs.append(
            partial(pair_assets, assets_df, landing.stream_sidecars(spark), warehouse)
        )
    side_by_side(spark, streaming_jobs)
