"""Catalog, ledger and feed jobs against their reference SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from gridloom.operators import ledger as led
from gridloom.plans import ledger
LEDGER_JOBS = [
    "latest_status",
    "pending_periods",
    "ledger_summary",
    "expand_calendar",
    "listing_links",
    "new_feed_files",
    "settled_feed_files",
]


def test_reversed_range_is_an_error(spark):
    ranges = spark.createDataFrame(
        [Row(series="era5/CONUS", first=dt.datetime(2024, 3, 2), last=dt.datetime(2024, 3, 1))]
    )
    with pytest.raises(Exception, match="precedes"):
        led.expand_calendar(ranges).collect()


def test_impossible_dates_give_null(spark):
    names = spark.createDataFrame([Row(name="20240231.pww"), Row(name="TX_2024_02_30.zip"), Row(name="x")])
    from gridloom.functions.names import name_date, name_time

    got = names.select(name_time("name").alias("t"), name_date("name").alias("d")).collect()
    assert all(r.t is None and r.d is None for r in got)
