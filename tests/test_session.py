"""Tests for Spark session defaults and concurrent step execution."""

from threading import Event

import pytest

from tallyhouse.session import side_by_side, start_session


def test_session_defaults_do_not_override_startup_config(spark):
    session = start_session()
    assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_failure_is_raised_only_after_concurrent_steps_finish(spark):
    failure_event, results = Event(), []

    def fail():
        failure_event.set()
        raise OSError

    with pytest.raises(OSError):
        side_by_side(
            spark,
            [
                fail,
                lambda: results.append(failure_event.wait() and spark.range(3).count()),
            ],
        )
    assert results == [3]
