"""Reanalysis jobs over the landed ERA5 tables under a root folder.

Each job takes ``(spark, root, ...)``, reads ``era5_instant``, ``era5_accum``,
``era5_max`` (and ``grid_points``) from ``root`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.codes import (
    MPS_TO_MPH_ERA5,
    STANDARD_GRAVITY,
    code_r,
    fahrenheit,
    finite,
    speed,
)
from gridloom.functions.names import ascii_text, from_serial, station_name, to_serial, who_am_i
from gridloom.operators import reanalysis as ra
from gridloom.operators import stations
from gridloom.operators.products import with_product
from gridloom.session import read_table, stored


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _midnight(day: dt.date) -> dt.datetime:
    """Start of a UTC day, whatever the time zone of this machine."""
    return dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)


def _days_between(first: str | dt.date | None, last: str | dt.date | None) -> F.Column:
    """valid_time on a UTC date in [first, last]; half-open timestamps so Parquet can prune."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("valid_time") >= F.lit(_midnight(_day(first))))
    if last is not None:
        cond = cond & (F.col("valid_time") < F.lit(_midnight(_day(last) + dt.timedelta(days=1))))
    return cond


def _check_range(first, last) -> None:
    if first is not None and last is not None and _day(first) > _day(last):
        raise ValueError(f"range end {last} precedes its start {first}")


def scan_period(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Landed reanalysis rows whose valid time falls on a UTC day in [first, last].

    The range filter reaches the Parquet scan.  Repeated deliveries stay.
    """
    _check_range(first, last)
    return read_table(spark, root, "era5_instant").filter(_days_between(first, last))


def conform_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw reanalysis rows in the canonical observation schema, NaN as NULL."""
    return ra.conform(read_table(spark, root, "era5_instant"))


def station_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Per grid point and UTC day: stored temperature range and peak 10 m wind.

    Values go through coding and decoding, so they are what a product holds.
    """
    instant = read_table(spark, root, "era5_instant")
    winners = ra.first_delivery(instant)
    rows = ra.keep_first_delivery(instant.select("delivery", "valid_time", "latitude", "longitude", "t2m", "u10", "v10"), winners)
    t2m, u10, v10 = finite("t2m"), finite("u10"), finite("v10")
    temp_code = code_r(fahrenheit(t2m) + F.lit(115.0))
    wind_code = code_r(speed(u10, v10) * F.lit(MPS_TO_MPH_ERA5))
    decoded = rows.select(
        "latitude",
        "longitude",
        F.to_date("valid_time").alias("day"),
        (temp_code.cast("double") - F.lit(115.0)).alias("temp_f"),
        wind_code.cast("double").alias("wind_mph"),
    )
    return decoded.groupBy("latitude", "longitude", "day").agg(
        F.min("temp_f").alias("t_min"),
        F.max("temp_f").alias("t_max"),
        (F.max("temp_f") - F.min("temp_f")).alias("t_range"),
        F.max("wind_mph").alias("wind_max"),
        F.count("*").alias("hours"),
    )


def build_stations(spark: SparkSession, root: str) -> DataFrame:
    """One station record per reanalysis grid point with elevation and identifiers."""
    points = read_table(spark, root, "grid_points").filter(F.col("grid") == "era5")
    z = (
        read_table(spark, root, "era5_instant")
        .select("latitude", "longitude", finite("z").alias("z"))
        .groupBy("latitude", "longitude")
        .agg(F.max("z").alias("z"))
    )
    joined = points.join(z, ["latitude", "longitude"], "left")
    return joined.select(
        "location_id",
        station_name("latitude", "longitude").alias("name"),
        who_am_i("latitude", "longitude").alias("who_am_i"),
        "latitude",
        "longitude",
        F.when(
            (F.col("z") / F.lit(STANDARD_GRAVITY) > -32769) & (F.col("z") / F.lit(STANDARD_GRAVITY) < 32768),
            (F.col("z") / F.lit(STANDARD_GRAVITY)).cast("smallint"),
        ).alias("elevation"),
        F.lit("").alias("icao"),
        F.lit(0).alias("wmo"),
        ascii_text("region").alias("region"),
        ascii_text("country2").alias("country2"),
    )


def serial_time(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid time as serial days since 1899-12-30, and back."""
    times = read_table(spark, root, "era5_instant").select("valid_time").distinct()
    serial = times.select("valid_time", to_serial("valid_time").alias("serial"))
    return serial.select("valid_time", "serial", from_serial("serial").alias("back"))


def concat_time(spark: SparkSession, root: str, first="2024-02-26", last="2024-03-16") -> DataFrame:
    """Instant rows of [first, last] appended to all gust rows, by column name.

    Columns missing on one side are NULL; repeats are kept.
    """
    instant = scan_period(spark, root, first, last).select("delivery", "valid_time", "latitude", "longitude", "t2m")
    gusts = read_table(spark, root, "era5_max").select("delivery", "valid_time", "latitude", "longitude", "fg10")
    return stations.concat_time(instant, gusts).select(
        "delivery", "valid_time", "latitude", "longitude", "t2m", "fg10"
    )


def dataset_extent(spark: SparkSession, root: str) -> DataFrame:
    """Time range, box, distinct times and locations per delivery plus an overall row.

    Raw rows are first reduced to the times and the places of each delivery, so that
    distinct counts multiply only these few.
    """
    df = read_table(spark, root, "era5_instant")
    times = df.groupBy("delivery", "valid_time").agg(F.count("*").alias("n"))
    places = df.groupBy("delivery", "latitude", "longitude").agg(F.lit(0).cast("bigint").alias("n"))
    return times.unionByName(places, allowMissingColumns=True).rollup("delivery").agg(
        F.sum("n").alias("rows"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.count_distinct("valid_time").alias("times"),
        F.count_distinct("latitude", "longitude").alias("locations"),
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per value column: rows, present, missing (NULL or NaN), min and max, in one pass."""
    df = read_table(spark, root, "era5_instant")
    aggs = []
    for c in ra.INSTANT_VALUES:
        v = finite(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__missing"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(F.count("*").alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in ra.INSTANT_VALUES
        ]
    )
    long = wide.select("rows", F.inline(entries))
    return long.select(
        "column_name",
        "rows",
        (F.col("rows") - F.col("missing")).alias("present"),
        "missing",
        "min_value",
        "max_value",
    )


def _merged(spark: SparkSession, root: str, first, last, box) -> DataFrame:
    when = _days_between(first, last)
    tables = [read_table(spark, root, n).filter(when) for n in ("era5_instant", "era5_accum", "era5_max")]
    return ra.merge_groups(*tables, box=box)


def era5_daily_gate(spark: SparkSession, root: str, first=None, last=None, box="CONUS") -> DataFrame:
    """Per UTC day with data in [first, last] (default: all days): cells, cells with a
    missing raw value, expected cells (24 x points of the box) and whether the day passes."""
    return gated_days(spark, root, first, last, box, keep=True)[1]


def daily_range(as_of="2024-04-06", first=None, last=None) -> tuple[dt.date, dt.date]:
    """The day range of a daily run: by default 19 to 5 days before ``as_of``."""
    as_of = _day(as_of)
    first = _day(first) if first is not None else as_of - dt.timedelta(days=19)
    last = _day(last) if last is not None else as_of - dt.timedelta(days=5)
    _check_range(first, last)
    return first, last


def gated_days(spark: SparkSession, root: str, first, last, box="CONUS", keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """The merged cells of the range, with ``keep`` stored for further use, and the completeness gate of each day."""
    merged = _merged(spark, root, first, last, box)
    merged = stored(merged, "merged-range") if keep else merged
    return merged, ra.complete_days(merged, ra.RAW_VALUES)


def passing_products(merged: DataFrame, gate: DataFrame) -> DataFrame:
    """Coded rows of the days that pass the gate, one product ``yyyyMMdd`` per day."""
    passed = gate.filter("passed").select("day")
    passing = merged.join(passed, F.to_date(merged["valid_time"]) == passed["day"], "left_semi")
    return ra.quantize(with_product(passing, "day"), F.col("product"))


def quarter_products(merged: DataFrame) -> DataFrame:
    """Coded rows of every calendar quarter with data, one product ``NorthAmerican{year}_Q{n}`` each."""
    return ra.quantize(with_product(ra.drop_empty_times(merged, ra.RAW_VALUES), "quarter"), F.col("product"))


def era5_daily_products(
    spark: SparkSession,
    root: str,
    as_of="2024-04-06",
    first=None,
    last=None,
    box="CONUS",
) -> DataFrame:
    """Coded daily products for every day in range whose raw cells are all present in the box.

    Defaults: 19 to 5 days before ``as_of``.  One row per passing day, hour and point.
    """
    first, last = daily_range(as_of, first, last)
    return passing_products(*gated_days(spark, root, first, last, box))


def era5_revised_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose later delivery changes the stored product, so that an operator knows what to rebuild."""
    return ra.revised_days(*(read_table(spark, root, n) for n in ("era5_instant", "era5_accum", "era5_max")))


def era5_custom_range_pack(
    spark: SparkSession, root: str, first="2024-03-01", last="2024-03-10", region: str = "Texas"
) -> DataFrame:
    """A custom day range packed for a named region box, without the completeness gate.

    The product is named ``{region}_{first}_to_{last}`` from the first and last
    dates present.
    """
    return era5_period_pack(spark, root, first=first, last=last, region=region, box=region)


def quarter_bounds(year: int, quarter: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar quarter."""
    start = dt.date(year, 3 * (quarter - 1) + 1, 1)
    nxt = dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)
    return start, nxt - dt.timedelta(days=1)


def midpoint_quarter(spark: SparkSession, root: str) -> tuple[int, int]:
    """The quarter holding the midpoint of the landed time range (one scalar aggregate)."""
    low, high = (F.unix_micros(f("valid_time")) for f in (F.min, F.max))
    middle = F.timestamp_micros(low + F.floor((high - low) / 2))
    return tuple(read_table(spark, root, "era5_instant").agg(F.year(middle), F.quarter(middle)).first())


def era5_period_pack(
    spark: SparkSession,
    root: str,
    quarter: tuple[int, int] | None = None,
    first=None,
    last=None,
    region: str | None = None,
    box="CONUS",
) -> DataFrame:
    """Coded rows of a quarter, or of a custom day range with a region name, with no gate.

    A valid time is dropped only when every variable at every location is missing.
    Quarter products are named NorthAmerican{year}_Q{n}; custom ranges
    {region}_{first}_to_{last} from the dates present.  With no arguments the
    quarter holding the midpoint of the landed data is packed.
    """
    custom = first is not None or last is not None
    if custom:
        if first is None or last is None or region is None:
            raise ValueError("a custom range needs first, last and region")
        _check_range(first, last)
        lo, hi = _day(first), _day(last)
    else:
        year, q = quarter if quarter is not None else midpoint_quarter(spark, root)
        lo, hi = quarter_bounds(year, q)
    # The merged rows tell which times are empty and, for a custom range, its dates.
    merged = stored(_merged(spark, root, lo, hi, box), "merged-range")
    if not custom:
        return quarter_products(merged)
    return ra.quantize(with_product(ra.drop_empty_times(merged, ra.RAW_VALUES), "range", region), F.col("product"))
