"""CSV interchange of station tables, summaries and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.session import fresh_folder, read_table
from gridloom.sources import landing


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with ``df``'s own schema."""
    landing.export_csv(df, path)
    return landing.scan_csv(df.sparkSession, path, df.schema)


def csv_interchange(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The grid point table exported to CSV and read back (a new shared folder by default)."""
    points = read_table(spark, root, "grid_points")
    return csv_round_trip(points, path or fresh_folder(spark, "grid-points-csv"))
