"""Jobs over product archives (``pww_archive``, ``b3d_archive``): catalogs, ingest,
grid shapes, conversion to physical units and the quality and climate checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import VARIABLES, decode, decode_any, finite
from gridloom.operators import stats
from gridloom.operators.reanalysis import named_box
from gridloom.session import fresh_folder, read_table
from gridloom.sources import b3d, pww

TEMPERATURE = 102
GLOBAL_IRRADIANCE = 120
DIRECT_IRRADIANCE = 121
# Variables of a converted archive, in output order.
CONVERTED_CODES = [102, 104, 106, 107, 119, 110, 120, 121]


def _pww(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pww_archive")


def _b3d(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "b3d_archive")


def catalog_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per PWW and B3D file, read from headers."""
    return pww.catalog(_pww(spark, root)).unionByName(b3d.catalog(_b3d(spark, root)))


def ingest_pww_cells(spark: SparkSession, root: str) -> DataFrame:
    """Coded rows by file, time, variable and station."""
    return pww.cells(_pww(spark, root))


def ingest_pww_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station table of every valid PWW file."""
    return pww.stations(_pww(spark, root))


def pww_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per valid PWW file: the end time its header states against its last time step."""
    return pww.header_audit(_pww(spark, root))


def ingest_b3d_cells(spark: SparkSession, root: str) -> DataFrame:
    """Field cells of every valid B3D file."""
    return b3d.cells(_b3d(spark, root))


def grid_shape(stations: DataFrame, jump: float = 10.0) -> DataFrame:
    """Grid row and column of each station from stored order.

    A row starts at station 0 and wherever longitude moves by more than
    ``jump`` degrees from the previous station.  One window per file: a
    running count of row starts gives the row, the latest start the column.
    """
    by_file = Window.partitionBy("path").orderBy("station")
    running = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("longitude").over(by_file)
    starts = stations.select(
        "path",
        "station",
        (prev.isNull() | (F.abs(F.col("longitude") - prev) > jump)).alias("starts_row"),
    )
    return starts.select(
        "path",
        "station",
        (F.count_if("starts_row").over(running) - 1).cast("int").alias("grid_row"),
        (F.col("station") - F.max(F.when(F.col("starts_row"), F.col("station"))).over(running))
        .cast("int")
        .alias("grid_col"),
    )


def infer_grid_shape(spark: SparkSession, root: str, jump: float = 10.0) -> DataFrame:
    """Grid row and column of every station of every valid PWW file."""
    return grid_shape(pww.stations(_pww(spark, root)), jump)


def temperatures(archive: DataFrame) -> DataFrame:
    """Decoded 2 m temperature (deg F) of every cell of every valid file, missing ones dropped."""
    obs = pww.observations(archive, [TEMPERATURE])
    return obs.select(
        "path", "valid_time", "station", "latitude", "longitude", decode(TEMPERATURE, "c102").alias("temp_f")
    ).filter(F.col("temp_f").isNotNull())


def irradiances(archive: DataFrame) -> DataFrame:
    """Decoded global (``ghi``) and direct (``dhi``) irradiance of every cell, W/m2."""
    obs = pww.observations(archive, [GLOBAL_IRRADIANCE, DIRECT_IRRADIANCE])
    return obs.select(
        "path",
        "valid_time",
        "station",
        "latitude",
        "longitude",
        decode(GLOBAL_IRRADIANCE, "c120").alias("ghi"),
        decode(DIRECT_IRRADIANCE, "c121").alias("dhi"),
    )


def overall_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, min, max, mean and exact median of decoded temperature over the whole archive."""
    temps = temperatures(_pww(spark, root))
    return stats.summary_from_histogram(stats.histogram(temps, "temp_f"), "temp_f", "f")


def location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per location: n, min, max, mean and population deviation of decoded temperature."""
    return stats.location_stats(temperatures(_pww(spark, root)), "temp_f")


def climate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Coastal and mountain zones from per-location mean temperature."""
    return stats.climate_zones(location_stats(spark, root))


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Decoded temperature per calendar year."""
    return stats.yearly_stats(temperatures(_pww(spark, root)), "temp_f")


def seasonal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Decoded temperature per meteorological season, pooled over years."""
    return stats.seasonal_stats(temperatures(_pww(spark, root)), "temp_f")


def extreme_locations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` coldest and hottest locations."""
    return stats.extreme_locations(location_stats(spark, root), k)


def irradiance_violations(spark: SparkSession, root: str) -> DataFrame:
    return stats.irradiance_violations(irradiances(_pww(spark, root)))


def irradiance_difference(spark: SparkSession, root: str) -> DataFrame:
    return stats.irradiance_difference(irradiances(_pww(spark, root)))


def irradiance_patterns(spark: SparkSession, root: str) -> DataFrame:
    return stats.irradiance_patterns(irradiances(_pww(spark, root)))


def daytime_ratio(spark: SparkSession, root: str) -> DataFrame:
    return stats.daytime_ratio(irradiances(_pww(spark, root)))


def worst_violation(spark: SparkSession, root: str) -> DataFrame:
    return stats.worst_violation(irradiances(_pww(spark, root)))


def efield_station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per B3D file and point: Ex and Ey statistics and the count of valid Ex."""
    return stats.efield_point_summary(b3d.cells(_b3d(spark, root)))


def efield_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per valid B3D file: dimensions, ranges, means and missing shares."""
    archive = _b3d(spark, root)
    return stats.efield_file_profile(b3d.catalog(archive), b3d.cells(archive))


def _micros(moment: str | dt.datetime) -> int:
    """Unix microseconds of a time, taken as UTC unless it names another zone."""
    moment = dt.datetime.fromisoformat(str(moment))
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def archive_event_window(
    spark: SparkSession, root: str, first="2024-02-26 12:00:00", last="2024-02-27 12:00:00", box="Texas"
) -> DataFrame:
    """All that the weather and field archives hold between two times inside a box, in physical units.

    One row per file, time, location and variable: weather variables are named by
    their code, field components ``ex`` and ``ey``.  Missing values stay as NULL.
    """
    window = pww.Window(_micros(first), _micros(last), named_box(box))
    place = ("valid_time", "latitude", "longitude")
    weather = pww.cells(_pww(spark, root), window=window, placed=True).select(
        "path",
        "time_index",
        F.col("station").alias("location"),
        F.col("variable").cast("string").alias("variable"),
        *place,
        decode_any("variable", "code").alias("value"),
    )
    components = F.array(*(F.struct(F.lit(c).alias("variable"), finite(c).alias("value")) for c in ("ex", "ey")))
    fields = b3d.cells(_b3d(spark, root), window=window).select(
        "path", "time_index", F.col("point").alias("location"), *place, F.inline(components)
    )
    return weather.unionByName(fields)


def decoded_archive(archive: DataFrame, box="CONUS") -> DataFrame:
    """Valid PWW files decoded to physical units, cropped to ``box`` (edges included)."""
    obs = pww.observations(archive, CONVERTED_CODES, with_names=True, window=pww.Window(box=named_box(box)))
    return obs.select(
        "path",
        "valid_time",
        "station",
        "latitude",
        "longitude",
        "name",
        *[decode(code, f"c{code}").alias(VARIABLES[code][0]) for code in CONVERTED_CODES],
    )


def convert_pww_archive(spark: SparkSession, root: str, box="CONUS", out_path: str | None = None) -> DataFrame:
    """Convert the archive: store the decoded, cropped rows by day, list the failed files
    beside them (``<out_path>_failed``), and return the stored rows.

    ``out_path`` defaults to a new folder under the shared checkpoint folder.
    """
    out_path = out_path or fresh_folder(spark, "decoded-archive")
    convert_archive(_pww(spark, root), out_path, box).write.mode("overwrite").parquet(f"{out_path}_failed")
    # A box without stations leaves no file to take the columns from.
    return spark.read.schema(decoded_archive(_pww(spark, root), box).schema).parquet(out_path)


def convert_archive(archive: DataFrame, out_path: str, box="CONUS") -> DataFrame:
    """Write the decoded archive as Parquet partitioned by UTC day; return the failed files.

    Rerunning replaces only the days the archive holds (dynamic partition
    overwrite), so converting a new batch of files leaves earlier days alone.
    """
    decoded = decoded_archive(archive, box).withColumn("day", F.to_date("valid_time"))
    (
        decoded.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(out_path)
    )
    return pww.catalog(archive).filter(~F.col("valid")).select("path", "reason")
