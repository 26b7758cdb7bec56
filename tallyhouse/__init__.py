"""Project controlling on Spark: builds a star schema and reports from raw project, time and expense feeds."""

from tallyhouse.settings import RateCard, Settings
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import ArchiveTables, StoredTables

__all__ = ["ArchiveTables", "RateCard", "Settings", "StoredTables", "Warehouse"]
