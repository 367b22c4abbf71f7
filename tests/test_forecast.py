"""Forecast jobs against their reference SQL, plus product-membership edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridloom.operators import forecast as fc
from gridloom.plans import forecast, reference_sql
from oracle import assert_matches

JOBS = [
    "gfs_run_extent",
    "run_completeness",
    "hrrr_monthly_products",
    "gfs_run_products",
    "hrrr_forecast_products",
    "hrrr_history_products",
    "expand_leads",
    "canonical_order",
]


def test_write_landing_reads_back_every_message_once(spark, sf_small, tmp_path):
    df = forecast.write_landing(spark, sf_small, str(tmp_path / "landing"))
    assert_matches(df, sf_small, reference_sql("write_landing"))


def test_month_products_share_the_first_hour(spark):
    times = [dt.datetime(2024, 3, 1, 0), dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 2, 29, 23)]
    df = spark.createDataFrame([Row(t=t) for t in times])
    got = {
        r.t: sorted(r.p)
        for r in df.select("t", fc.history_products(F.col("t"), "month", "TX").alias("p")).collect()
    }
    assert got[dt.datetime(2024, 3, 1, 0)] == ["TX2024_02", "TX2024_03"]
    assert got[dt.datetime(2024, 3, 1, 1)] == ["TX2024_03"]
    assert got[dt.datetime(2024, 2, 29, 23)] == ["TX2024_02"]
    days = {
        r.t: r.p
        for r in df.select("t", fc.history_products(F.col("t"), "day", "TX").alias("p")).collect()
    }
    assert days[dt.datetime(2024, 3, 1, 0)] == ["TX_2024_02_29"]
    assert days[dt.datetime(2024, 3, 1, 1)] == ["TX_2024_03_01"]


def test_gfs_leads_count():
    assert len(fc.GFS_LEADS) == 209


def test_select_fields_keeps_only_wanted_messages(spark, sf_mid):
    from gridloom.session import read_table

    messages = read_table(spark, sf_mid, "grib_messages")
    kept = fc.select_fields(messages.filter("source = 'gfs'"), fc.GFS_FIELDS)
    pairs = {(r.variable, r.level_type, r.level, r.step_type) for r in kept.select("variable", "level_type", "level", "step_type").distinct().collect()}
    wanted = {(v, t, lv) for v, t, lv, _ in fc.GFS_FIELDS.values()}
    assert {(v, t, lv) for v, t, lv, _ in pairs} == wanted
    assert ("TCDC", "atmosphere", 0, "avg") not in pairs


def test_conformed_messages_use_canonical_names(spark, sf_mid):
    from gridloom.session import read_table

    messages = read_table(spark, sf_mid, "grib_messages")
    gfs = fc.conform_messages(messages, "gfs")
    assert gfs.columns == ["source", "run_time", "valid_time", "latitude", "longitude", "t2m", "d2m", "u10", "v10", "u100", "v100", "tcc"]
    assert gfs.filter("longitude > 180 OR isnan(t2m)").count() == 0
    hrrr = fc.conform_messages(messages, "hrrr")
    assert {"y", "x", "u", "v", "gust", "sdswrf", "prate", "cpofp", "colmd"} <= set(hrrr.columns)
    keys = messages.filter("source = 'hrrr'").select("run_time", "valid_time", "y", "x").distinct().count()
    assert hrrr.count() == keys


def test_sort_canonical_orders_gfs_by_station_id(spark, sf_mid):
    from gridloom.session import read_table

    gfs = fc.gfs_products(read_table(spark, sf_mid, "grib_messages"))
    rows = fc.sort_canonical(gfs, "gfs").select("valid_time", "who_am_i").collect()
    keys = [(r.valid_time, r.who_am_i) for r in rows]
    assert keys == sorted(keys)
    era5 = spark.createDataFrame([(1, 30.5, -100.0), (1, 30.0, -99.0), (0, 31.0, -98.0)], "valid_time int, latitude double, longitude double")
    assert [tuple(r) for r in fc.sort_canonical(era5, "era5").collect()] == [(0, 31.0, -98.0), (1, 30.0, -99.0), (1, 30.5, -100.0)]
