"""Jobs over flattened geoelectric-field snapshots (``efield_rows``): daily dense
fields and their axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.names import signed_longitude
from gridloom.operators import efield as ef
from gridloom.session import fresh_folder, read_table, stored
from gridloom.sources import export


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "efield_rows")


def daily_fields(spark: SparkSession, root: str) -> DataFrame:
    """Dense field per model and UTC day, holes NULL (not stored)."""
    return ef.dense_fields(ef.clean(_rows(spark, root)))


def efield_daily_fields(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily field job: store the dense fields, write one B3D file per model and day
    from them (manifest beside the files), and return the stored fields.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or fresh_folder(spark, "daily-fields")
    # The axes and cells of a field are all taken from the cleaned rows, so these are stored once.
    ef.dense_fields(stored(ef.clean(_rows(spark, root)), "clean-fields")).write.parquet(f"{out_dir}/fields")
    fields = spark.read.parquet(f"{out_dir}/fields")
    export.export_b3d(fields, f"{out_dir}/b3d").write.parquet(f"{out_dir}/manifest")
    return fields


def efield_at_grid_points(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """The field of every snapshot at listed points, by default those of the global forecast grid,
    so that it lines up with the weather there."""
    if points is None:
        grid = read_table(spark, root, "grid_points").where(F.col("grid") == "gfs")
        points = grid.select("latitude", signed_longitude("longitude").alias("longitude"))
    return ef.fields_at_points(ef.clean(_rows(spark, root)), points)


def efield_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How far the 1D and 3D field models differ at each point over the snapshots they share."""
    return ef.compare_models(ef.clean(_rows(spark, root)))


def index_axes(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based time and point positions of every daily field product."""
    return ef.index_axes(_rows(spark, root))


def efield_missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour snapshot slots of each model's covered days with no snapshot at all."""
    return ef.missing_snapshots(_rows(spark, root))


def efield_storms(spark: SparkSession, root: str, threshold: float = 200.0, pause_hours: float = 2.0) -> DataFrame:
    """When the geoelectric field was strong anywhere, how long and widely, and where it peaked."""
    return ef.storms(ef.clean(_rows(spark, root)), threshold, pause_hours)
