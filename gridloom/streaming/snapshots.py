"""Structured Streaming jobs over geoelectric snapshot rows as they land.

The source is a folder into which flattened snapshot rows arrive as Parquet
files (``SNAPSHOT_SCHEMA``).  Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off and never lands a file
twice.  Folders must be on storage shared by all executors (for example under
``spark.checkpoint.dir``).

- ``land_snapshots``: each row once into a table partitioned by model and day.
- ``dedup_snapshots``: drops redelivered rows with bounded state (watermark).
- ``close_days``: emits each finished UTC day of a model once, after a delay.
- ``refresh_products``: late rows rebuild only the daily products they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.names import snapshot_time
from gridloom.operators import efield as ef

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("ex", T.FloatType()),
        T.StructField("ey", T.FloatType()),
        T.StructField("distance_nearest_station", T.DoubleType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [T.StructField("valid_time", T.TimestampType()), T.StructField("day", T.DateType())]
)


def snapshot_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def with_snapshot_day(rows: DataFrame) -> DataFrame:
    t = snapshot_time("url")
    return rows.withColumn("valid_time", t).withColumn("day", F.to_date(t))


def land_snapshots(stream: DataFrame, landing_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every row, with its snapshot time and day, to a table partitioned by model and day.

    The file sink commits each micro-batch in its own log, so a restart from
    the checkpoint neither loses nor repeats rows; repeats present in the input
    are kept.  Runs until the files present at start are processed.
    """
    return (
        with_snapshot_day(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("model", "day")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(landing_dir)
    )


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table in its declared column order (committed files only)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landing_dir).select(*LANDED_SCHEMA.fieldNames())


def dedup_snapshots(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Drops rows equal in every column to an earlier row.

    Redelivered rows share ``landed_at``, which is part of the key, so the
    watermark lets Spark forget keys older than ``delay`` and state stays bounded.
    """
    return stream.withWatermark("landed_at", delay).dropDuplicates(SNAPSHOT_SCHEMA.fieldNames())


def write_append(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append a stream to a Parquet table until the files present at start are processed."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def close_days(stream: DataFrame, delay: str = "4 days") -> DataFrame:
    """One row per model and finished UTC day of snapshot time, emitted once.

    A day is final when the watermark (latest snapshot time seen minus
    ``delay``) passes its end.  ``delay`` must exceed the lateness of files, about
    three days here: rows arriving later than that are dropped.  ``revisions``
    reports days sooner and corrects them.  Two chained aggregations give exact
    counts: rows per snapshot file, then files and rows per day.
    """
    timed = stream.withColumn("valid_time", snapshot_time("url")).filter(F.col("valid_time").isNotNull())
    per_file = (
        timed.withWatermark("valid_time", delay)
        .groupBy("model", F.window("valid_time", "1 day").alias("day"), "url")
        .agg(F.count("*").alias("rows"), F.max("landed_at").alias("last_landed"))
    )
    per_day = per_file.groupBy("model", "day").agg(
        F.count("*").alias("snapshots"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max("last_landed").alias("last_landed"),
    )
    return per_day.select(
        "model",
        F.to_date(F.col("day.start")).alias("day"),
        "snapshots",
        "rows",
        "last_landed",
    )


def refresh_products(
    stream: DataFrame, landed_dir: str, products_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Rebuild the daily product figures touched by each micro-batch, with no watermark.

    Each batch first stores its rows under ``landed_dir`` (partitioned by
    product and batch id, so a retried batch overwrites its own rows), then
    recomputes only the touched products from everything landed so far and
    overwrites just those product partitions of ``products_dir``.
    """

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = ef.with_position(batch).filter(F.col("product").isNotNull())
        rows = rows.select(*SNAPSHOT_SCHEMA.fieldNames(), "product", F.lit(batch_id).cast("bigint").alias("batch"))
        rows.persist()
        try:
            touched = rows.select("product").distinct()
            if touched.isEmpty():
                return
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("product", "batch")
                .parquet(landed_dir)
            )
            # A semi join on the partition column: dynamic partition pruning reads only touched products.
            landed = spark.read.parquet(landed_dir).join(touched, "product", "left_semi")
            figures = ef.product_figures(landed.select(*SNAPSHOT_SCHEMA.fieldNames()))
            (
                figures.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("product")
                .parquet(products_dir)
            )
        finally:
            rows.unpersist()

    return (
        stream.writeStream.foreachBatch(rebuild)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


PRODUCT_FIGURES = ["product", "times", "points", "filled", "last_landed"]


def read_products(spark: SparkSession, products_dir: str) -> DataFrame:
    return spark.read.parquet(products_dir).select(*PRODUCT_FIGURES)
