"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from gridloom.plans import archive, forecast, reanalysis


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Show whole filter and schema lists in plan text while these tests run."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_scan(spark, sf_mid):
    text = plan(reanalysis.scan_period(spark, sf_mid, "2024-03-01", "2024-03-02"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "GreaterThanOrEqual(valid_time" in pushed and "LessThan(valid_time" in pushed


def test_only_needed_columns_are_read(spark, sf_mid):
    text = plan(reanalysis.station_daily_range(spark, sf_mid))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("d2m" not in s and "tcc" not in s and "z:" not in s for s in schemas)


def test_forecast_pivot_aggregates_partially(spark, sf_mid):
    text = plan(forecast.gfs_run_products(spark, sf_mid))
    assert "partial_max" in text
    assert "SinglePartition" not in text


def test_median_gathers_only_the_histogram(spark, sf_mid):
    text = plan(archive.overall_stats(spark, sf_mid))
    single = text.split("Exchange SinglePartition")
    assert len(single) == 2
    # below the single-partition exchange there is a keyed histogram aggregate, not raw cells
    assert re.search(r"HashAggregate\(keys=\[temp_f", single[1])


def cells_broadcast(df) -> list[str]:
    """The broadcast parts of a plan that hold codes of single cells."""
    lines = plan(df).splitlines()
    depth = [len(re.match(r"[\s:|+*-]*", line).group()) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found += [x for x in lines[i:end] if "c102" in x]
    return found
