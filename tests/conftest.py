from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse import Warehouse
from tests import feeds
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with create_local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive covering every kind of data quality issue and return its path."""
    return feeds.write_archive(
        tmp_path_factory.mktemp("awkward"), **feeds.generate_dirty_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
