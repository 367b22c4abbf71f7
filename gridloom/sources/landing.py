"""The landing store: Parquet tables partitioned by source and day or run, and
CSV interchange with a declared schema.

A rerun overwrites only the partitions its own rows touch (dynamic partition
overwrite), so backfilling one day never disturbs the others, and a failed task
retried by Spark rewrites only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_landing(df: DataFrame, path: str, keys: list[str], max_records_per_file: int = 5_000_000) -> None:
    """Store ``df`` under ``path`` partitioned by ``keys``, replacing only the partitions it holds.

    Rows are brought together by key, small keys in one task and a large one
    spread over several, so a day has few files and none is left to one task.
    ``max_records_per_file`` bounds the size of each file.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*keys)
        .parquet(path)
    )


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The landing table at ``path`` with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quoteAll": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row.

    NULL is written as ``\\N``, an empty string as ``""`` and the text ``\\N``
    with one more backslash, so the three stay apart.  Blanks around text are
    kept, and values with separators, quotes or line breaks are quoted, so the
    folder reads back to the same rows.
    """
    marked = _each_text(df, r"^(\\+N)$", r"\\$1")
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` (header row) with a declared schema."""
    options = {**CSV_OPTIONS, "emptyValue": "", "enforceSchema": "false", "mode": "FAILFAST"}
    return _each_text(spark.read.schema(schema).options(**options).csv(path), r"^\\(\\+N)$", "$1")


def _each_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """``df`` with ``pattern`` replaced in all its text columns."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})
