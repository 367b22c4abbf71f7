"""Reanalysis products written, read back and listed as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import catalog as ct
from gridloom.plans import reanalysis
from gridloom.plans.exports import ERA5_CODES
from gridloom.session import fresh_folder, read_table, stored
from gridloom.sources import export, pww

DAILY, QUARTERLY = "ERA5_Daily", "ERA5_Quarterly"


def upload(coded: DataFrame, stations: DataFrame, out_dir: str, folder: str) -> DataFrame:
    """Write the products of ``coded`` below the URI ``out_dir`` and read them back.

    Returns ``folder, filename, times, stations`` of the files that are valid as read;
    any other isn't taken for published, so the next run writes it again.
    """
    written = export.export_pww(stored(coded, "product-rows"), f"{out_dir}/{folder}", ERA5_CODES, stations, times_per_task=24 * 7, in_parts=True)
    return pww.catalog(written.select("path")).where("valid").select(
        F.lit(folder).alias("folder"),
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.col("times").cast("bigint").alias("times"),
        F.col("locations").cast("bigint").alias("stations"),
    )


def publish(spark: SparkSession, root: str, listing: DataFrame, out_dir: str, as_of="2024-04-06", box="CONUS") -> DataFrame:
    """Bring the published products up to date with the landed tables; returns the new listing.

    Daily products of complete days are written unless either shelf has them.
    Quarterly products are always written, since late data changes them, and replace
    those of their name.  Daily files past their retention age are archived.
    """
    listing = listing.where(F.col("folder").isin(DAILY, QUARTERLY))
    merged, gate = reanalysis.gated_days(spark, root, None, None, box, keep=True)
    listed = listing.where(F.col("folder") == DAILY).select("filename")
    absent = gate.withColumn("filename", F.date_format("day", "yyyyMMdd'.pww'")).join(listed, "filename", "left_anti")
    stations = reanalysis.build_stations(spark, root).withColumnRenamed("country2", "country")
    daily = upload(reanalysis.passing_products(merged, absent), stations, out_dir, DAILY)
    quarterly = upload(reanalysis.quarter_products(merged), stations, out_dir, QUARTERLY)
    return ct.publish(listing, stored(daily.unionByName(quarterly), "uploads"), DAILY, as_of)


def publish_products(spark: SparkSession, root: str, as_of="2024-04-06", out_dir: str | None = None) -> DataFrame:
    """Publish reanalysis products against the listing ``drive_files``, into a new shared folder by default."""
    out_dir = out_dir or fresh_folder(spark, "published")
    out_dir = out_dir if "://" in out_dir else f"file://{out_dir}"
    listing = publish(spark, root, read_table(spark, root, "drive_files"), out_dir, as_of)
    return listing.select("folder", "filename", "file_id", "old_shelf", "shelf", "times", "stations")
