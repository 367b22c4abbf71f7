"""Reanalysis jobs against their reference SQL, on the small and odd tables."""

from __future__ import annotations

import pytest

from gridloom.plans import reanalysis


def test_serial_time_round_trips(spark, sf_mid):
    df = reanalysis.serial_time(spark, sf_mid)
    assert df.filter("back <> valid_time").count() == 0


def test_scan_period_rejects_reversed_range(spark, sf_small):
    with pytest.raises(ValueError):
        reanalysis.scan_period(spark, sf_small, "2024-03-02", "2024-03-01")
