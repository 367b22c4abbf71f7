"""Jobs that find what was never produced, build and write it, and report every expected product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import efield as ef
from gridloom.operators import forecast as fc
from gridloom.operators import ledger as led
from gridloom.plans.exports import HRRR_CODES, grid_stations
from gridloom.session import fresh_folder, read_table, stored
from gridloom.sources import b3d, export

FORECAST_SERIES = "hrrr_forecast/CONUS"


def _noon(day: str | dt.date) -> dt.datetime:
    return dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time(12), tzinfo=dt.timezone.utc)


def backfill_forecasts(
    messages: DataFrame, ledger: DataFrame, out_dir: str, records_path: str, stations: DataFrame, start="2024-02-26", as_of="2024-04-06"
) -> DataFrame:
    """Build every 12Z regional run that ``ledger`` holds no success for, and report all expected runs.

    Runs are expected for each day from ``start`` to two days before ``as_of``.  A
    run succeeds if it has any row; it is written as one zipped PWW under
    ``out_dir``.  Every attempt appends a record to ``records_path``; give those
    records as part of ``ledger`` next time, and only failed runs are tried again.
    """
    spark = messages.sparkSession
    last = _noon(as_of) - dt.timedelta(days=2)
    expected = spark.range(1).select(F.explode(F.sequence(F.lit(_noon(start)), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("period"))
    done = ledger.where((F.col("series") == FORECAST_SERIES) & F.col("status")).select("period").distinct().withColumn("done", F.lit(True))
    runs = stored(expected.join(done, "period", "left").select("period", F.col("done").isNull().alias("attempted")), "expected-runs")
    tried = runs.where("attempted").select(F.col("period").alias("run_time"))
    coded = stored(fc.hrrr_forecast_products(messages.join(tried, "run_time", "left_semi")), "forecast-rows")
    written = stored(export.export_pww(coded, out_dir, HRRR_CODES, stations, ["y", "x"], zipped=True), "manifest")
    built = coded.select("product", F.col("run_time").alias("period")).distinct().join(written.where("path IS NOT NULL"), "product")
    report = runs.join(built, "period", "left").select(
        "period",
        "attempted",
        (~F.col("attempted") | F.col("product").isNotNull()).alias("status"),
        "product",
        F.col("times").cast("bigint").alias("leads"),
        F.col("locations").cast("bigint").alias("points"),
    )
    newest = ledger.agg(F.coalesce(F.max("attempt"), F.lit(0))).first()[0]
    number = F.datediff("period", F.lit(_noon(start))) + 1 + F.lit(newest)
    records = report.where("attempted").select(
        F.lit(FORECAST_SERIES).alias("series"), "period", "status", number.cast("bigint").alias("attempt"), F.current_timestamp().alias("recorded_at")
    )
    led.append_records(records_path, records)
    return report


def hrrr_forecast_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the 12Z regional forecasts that the ledger lacks; returns every expected run.

    Files and new ledger records go under ``out_dir``; records of earlier runs there count.
    """
    out_dir = out_dir or fresh_folder(spark, "forecast-backfill")
    ledger = read_table(spark, root, "fetch_ledger").select(*led.LEDGER_COLUMNS)
    # An empty append makes the folder readable before the first run.
    led.append_records(f"{out_dir}/ledger", ledger.limit(0))
    earlier = stored(spark.read.schema(ledger.schema).parquet(f"{out_dir}/ledger"), "earlier-records")
    return backfill_forecasts(
        read_table(spark, root, "grib_messages"), ledger.unionByName(earlier), f"{out_dir}/products", f"{out_dir}/ledger", grid_stations(spark, root, "hrrr")
    )


def backfill_fields(rows: DataFrame, files: DataFrame, out_dir: str, as_of="2024-04-06") -> DataFrame:
    """Build and write the daily field of every landed day without a published file.

    ``files`` lists published products (folder, filename); a day is published if a
    name in its model's folder has its date.  The day of ``as_of`` is still open.
    Returns every landed day as published, built or empty (nothing left after
    cleaning), with figures of the built files as read back.
    """
    placed = ef.with_position(rows).where(F.col("valid_time") < F.lit(_noon(as_of) - dt.timedelta(hours=12)))
    landed = placed.select("product", "model", F.to_date("valid_time").alias("day")).distinct()
    names = files.select("folder", "filename").distinct()
    is_published = (names["folder"] == F.concat(F.lit("Efield_"), F.col("model"))) & F.contains("filename", F.date_format("day", "yyyyMMdd"))
    published = landed.join(names, is_published, "left_semi").select("product", F.lit(True).alias("published"))
    days = stored(landed.join(published, "product", "left"), "landed-days")
    missing = ef.clean(rows).join(days.where("published IS NULL"), "product", "left_semi")
    fields = stored(ef.dense_fields(missing), "missing-fields")
    written = stored(export.export_b3d(fields, out_dir), "manifest").where("path IS NOT NULL").select("product", "path")
    strength = F.sqrt(F.pow(F.col("ex").cast("double"), 2) + F.pow(F.col("ey").cast("double"), 2))
    held = b3d.cells(written).groupBy("path").agg(F.count(strength).alias("filled"), F.max(strength).alias("peak"))
    sizes = b3d.catalog(written).select("path", F.col("times").cast("bigint").alias("times"), F.col("locations").cast("bigint").alias("points"))
    built = written.join(sizes, "path").join(held, "path").drop("path")
    action = F.when(F.col("published"), "published").when(F.col("times").isNotNull(), "built").otherwise("empty")
    return days.join(built, "product", "left").select("product", "model", "day", action.alias("action"), "times", "points", "filled", "peak")


def efield_backfill_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily field files that were never published; returns every landed day."""
    out_dir = out_dir or fresh_folder(spark, "field-backfill")
    return backfill_fields(read_table(spark, root, "efield_rows"), read_table(spark, root, "drive_files"), out_dir)
