"""Day ranges are UTC days, whatever the time zone of the machine that plans the job."""

from __future__ import annotations

import os
import time

import pytest

from gridloom.plans import ledger, reanalysis


@pytest.fixture
def elsewhere():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/Chicago"
    time.tzset()
    yield
    os.environ["TZ"] = before or "UTC"
    time.tzset()


def _ranges(spark, root):
    hours = reanalysis.scan_period(spark, root, "2024-03-01", "2024-03-01").selectExpr("date_format(valid_time, 'dd HH') h").distinct()
    return (
        sorted(r.h for r in hours.collect()),
        ledger.pending_periods(spark, root).count(),
        reanalysis.midpoint_quarter(spark, root),
        [r[0] for r in reanalysis.era5_custom_range_pack(spark, root).select("product").distinct().collect()],
    )


def test_same_rows_from_another_time_zone(spark, sf_small, elsewhere):
    away = _ranges(spark, sf_small)
    os.environ["TZ"] = "UTC"
    time.tzset()
    assert away == _ranges(spark, sf_small)
    assert away[0] == [f"01 {h:02d}" for h in range(24)]
