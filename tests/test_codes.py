"""Literal vectors for the one-byte codes, names and serial times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridloom.functions import codes as C
from gridloom.functions import names as N


def one(spark, expr, **cols):
    schema = ", ".join(f"{k} double" for k in cols) or "z double"
    df = spark.createDataFrame([tuple(cols.values()) or (0.0,)], schema)
    return df.select(expr.alias("v")).collect()[0].v


@pytest.mark.parametrize("kelvin, code", [(273.15, 147), (300.0, 195), (333.15, None), (190.0, None)])
def test_temperature_code(spark, kelvin, code):
    assert one(spark, C.code_r(C.fahrenheit(F.col("k")) + F.lit(115.0)), k=kelvin) == code


def test_wind_speed_code(spark):
    assert one(spark, C.code_r(C.speed(F.col("u"), F.col("v")) * F.lit(C.MPS_TO_MPH)), u=3.0, v=4.0) == 11


@pytest.mark.parametrize("u, v, code", [(0, -5, 72), (-5, 0, 18), (0, 5, 36), (5, 0, 54), (3, 4, 43), (0, 0, 36)])
def test_direction_code(spark, u, v, code):
    assert one(spark, C.direction_code(F.col("u"), F.col("v")), u=float(u), v=float(v)) == code


def test_reanalysis_irradiance_code_and_decode(spark):
    code = one(spark, C.code_t(F.col("j") / F.lit(C.ERA5_IRRADIANCE_DIVISOR)), j=2_890_000.0)
    assert code == 160
    assert one(spark, C.decode(120, F.lit(code)), z=0.0) == 800.0


def test_precipitation_frozen_and_smoke_codes(spark):
    assert one(spark, C.code_r(F.col("p") * F.lit(C.SECONDS_PER_HOUR)), p=0.001) == 4
    for share, code in [(-50.0, 0), (0.0, 33), (100.0, 100)]:
        assert one(spark, C.code_r((F.col("c") + F.lit(50.0)) / F.lit(1.5)), c=share) == code
    # 1e-7 gives 40 * log10(0.1) = -40, outside the code range: missing, not clamped to 0
    for colmd, code in [(1e-7, None), (1e-5, 40), (1e-4, 80), (0.0, 0), (-1e-6, 0)]:
        assert one(spark, C.smoke_code(F.col("s")), s=colmd) == code
    assert one(spark, C.smoke_code(F.col("s")), s=None) is None


def test_decode_rules(spark):
    assert one(spark, C.decode(102, F.lit(147)), z=0.0) == 32.0
    assert one(spark, C.decode(101, F.lit(100)), z=0.0) == 0.0
    assert one(spark, C.decode(107, F.lit(72)), z=0.0) == 360.0
    assert one(spark, C.decode(122, F.lit(40)), z=0.0) == pytest.approx(10.0)
    assert one(spark, C.decode(1101, F.lit(2550)), z=0.0) == 25.5
    assert one(spark, C.decode(102, F.lit(255)), z=0.0) is None
    assert one(spark, C.decode(1120, F.lit(255)), z=0.0) == 255.0


def test_station_ids(spark):
    df = spark.createDataFrame([(30.25, -97.25), (30.0, -100.5)], "lat double, lon double")
    got = [r.w for r in df.select(N.who_am_i("lat", "lon").alias("w")).collect()]
    assert got == ["+30.25-097.25/", "+30.00-100.50/"]
    names = [r.n for r in df.select(N.station_name("lat", "lon").alias("n")).collect()]
    assert names == ["-097.25_30.25", "-100.50_30.00"]


def test_serial_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp")
    row = df.select(N.to_serial("t").alias("s")).select("s", N.from_serial("s").alias("back")).collect()[0]
    assert row.s == 45292.0 and row.back == dt.datetime(2024, 1, 1)


def test_january_history_month_has_745_hours(spark):
    from gridloom.operators.forecast import history_products

    hours = spark.range(0, 24 * 40).select(
        (F.lit(dt.datetime(2023, 12, 31)) + F.make_interval(hours=F.col("id").cast("int"))).alias("t")
    )
    products = hours.select(F.explode(history_products(F.col("t"), "month", "TX")).alias("p"))
    assert products.filter(F.col("p") == "TX2024_01").count() == 745


def test_serial_day_shift_round_trips(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp")
    row = df.select(N.to_serial("t", -1).alias("s")).select("s", N.from_serial("s", -1).alias("back")).collect()[0]
    assert row.s == 45291.0 and row.back == dt.datetime(2024, 1, 1)
