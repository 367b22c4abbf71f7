"""Jobs over decoded forecast messages (``grib_messages``): coded GFS and HRRR
products, expected leads, product order and the landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.functions.codes import finite
from gridloom.operators import forecast as fc
from gridloom.session import fresh_folder, read_table
from gridloom.sources import landing, messages


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grib_messages")


def gfs_run_products(spark: SparkSession, root: str) -> DataFrame:
    """Coded global forecast product of every 6-hourly run."""
    return fc.gfs_products(_messages(spark, root))


def hrrr_forecast_products(spark: SparkSession, root: str, region: str = "CONUS") -> DataFrame:
    """Coded regional forecast product of every 12Z run, leads 1 to 48."""
    return fc.hrrr_forecast_products(_messages(spark, root), region)


def hrrr_history_products(
    spark: SparkSession, root: str, period: str = "day", region: str = "CONUS", label: str | None = None
) -> DataFrame:
    """Lead 1 of hourly runs stitched into daily or monthly products for a region (named by ``label``)."""
    points = read_table(spark, root, "grid_points")
    return fc.hrrr_history_products(_messages(spark, root), points, period, region, label)


def hrrr_monthly_products(spark: SparkSession, root: str, region: str = "CONUS") -> DataFrame:
    """Lead 1 of hourly runs stitched into monthly products; the first hour of a month is in both."""
    return hrrr_history_products(spark, root, period="month", region=region)


def gfs_run_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per GFS run product: time range, time and location counts and box on signed longitudes."""
    return fc.product_extent(fc.gfs_products(_messages(spark, root)), ["latitude", "longitude"])


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast run: expected, present and missing leads, and whether the run is complete."""
    return fc.run_completeness(_messages(spark, root))


def expand_leads(spark: SparkSession, root: str) -> DataFrame:
    """Expected valid times of every run, flagged present or missing."""
    return fc.expand_leads(_messages(spark, root))


def canonical_order(spark: SparkSession, root: str) -> DataFrame:
    """Product order of every run's valid times and points."""
    return fc.canonical_order(_messages(spark, root))


LANDING_KEYS = ["source", "run_day"]


def landing_schema(messages: DataFrame) -> T.StructType:
    return T.StructType(messages.schema.fields + [T.StructField("run_day", T.DateType())])


def land_messages(messages: DataFrame, path: str) -> None:
    """Store messages partitioned by source and UTC run day; reruns replace their own partitions."""
    landing.write_landing(messages.withColumn("run_day", F.to_date("run_time")), path, LANDING_KEYS)


def write_landing(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land all messages, then land the latest run day again, and read the table back.

    The second write replaces only that day's partitions, so the table read back
    holds every message once.  ``path`` defaults to a new folder under the
    session's shared checkpoint folder.
    """
    messages = _messages(spark, root)
    path = path or fresh_folder(spark, "landing")
    land_messages(messages, path)
    last_day = messages.agg(F.max(F.to_date("run_time"))).first()[0]
    if last_day is not None:
        land_messages(messages.filter(F.to_date("run_time") == F.lit(last_day)), path)
    return landing.read_landing(spark, path, landing_schema(messages))


def message_figures(inventory: DataFrame, decoder: messages.Decoder) -> DataFrame:
    """Points, present values and range of every message that forecast products need.

    Only these messages' byte ranges are read from the files that ``inventory``
    lists; ``decoder(bytes)`` gives a message's latitude, longitude and value.
    """
    values = T.StructType([T.StructField(c, T.DoubleType()) for c in ("latitude", "longitude", "value")])
    read = messages.read_messages(fc.wanted_messages(inventory), decoder, values)
    value = finite("value")
    return read.groupBy("file_name", "source", "variable", "level_type", "level", "step_type").agg(
        F.count("*").alias("points"),
        F.count(value).alias("present"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.first("first_byte").alias("first_byte"),
        F.first("byte_count").alias("byte_count"),
    )
