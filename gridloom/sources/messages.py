"""Single messages read from model files by their byte ranges.

Model files hold hundreds of variables, of which a product needs about ten.  An
inventory says where each message lies, so that only the wanted ranges are read.
Ranges are dealt to tasks by their place in the file: one large file is decoded by
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.session import ship_library
from gridloom.sources.pww import _arrow
from gridloom.sources.stores import open_file

Decoder = Callable[[bytes], pa.Table]

# Level texts of inventories, the level type they stand for, and whether a number precedes them.
LEVELS = {
    r"^([0-9.]+) m above ground$": "heightAboveGround",
    r"^([0-9.]+) mb$": "isobaricInhPa",
    r"^surface$": "surface",
    r"^entire atmosphere.*$": "atmosphere",
}


def read_inventory(spark: SparkSession, paths: str | list[str], suffix: str = ".idx") -> DataFrame:
    """``(path, variable, level_type, level, step_type, first_byte, byte_count)`` from inventory texts.

    The texts lie beside their model files, with ``suffix`` added to the name, and
    have one line per message: number, first byte, run, variable, level and forecast,
    parted by colons.  A message ends where the next one begins; ``byte_count`` is
    null for the last.  Levels of other kinds keep their text as ``level_type``.
    """
    lines = spark.read.text(paths).select(F.expr(f"left(_metadata.file_path, length(_metadata.file_path) - {len(suffix)})").alias("path"), F.split("value", ":").alias("part"))
    level_type, level = F.col("part")[4], F.lit(None)
    for pattern, name in LEVELS.items():
        found = F.col("part")[4].rlike(pattern)
        level_type = F.when(found, name).otherwise(level_type)
        level = F.when(found, F.regexp_extract(F.col("part")[4], pattern, 1) if "(" in pattern else "0").otherwise(level)
    start = F.col("part")[1].cast("bigint")
    # Messages that share their bytes with another one, such as wind components, start at the same byte.
    following = F.min("start").over(Window.partitionBy("path").orderBy("start").rangeBetween(1, Window.unboundedFollowing))
    read = lines.where(F.size("part") > 5).select(
        "path",
        F.col("part")[3].alias("variable"),
        level_type.alias("level_type"),
        level.cast("double").cast("int").alias("level"),
        F.when(F.col("part")[5].rlike(r"\bave\b"), "avg").when(F.col("part")[5].rlike(r"\b(acc|max|min)\b"), F.regexp_extract(F.col("part")[5], r"\b(acc|max|min)\b", 1)).otherwise("instant").alias("step_type"),
        start.alias("start"),
    )
    return read.withColumn("byte_count", following - F.col("start")).withColumnRenamed("start", "first_byte")


def _decoded(decoder: Decoder, out: T.StructType, values: T.StructType):
    schema, value_schema = _arrow(out), _arrow(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for i, (name, start, count) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "first_byte", "byte_count")))):
                error = None
                try:
                    if name != path:
                        path, file = None, open_file(name)
                        path = name
                    content = file.read_at(file.size() - start if count is None else count, start)
                    if count is not None and len(content) < count:
                        raise EOFError(f"the file ends inside the message at byte {start}")
                    table = decoder(content).select(values.fieldNames()).cast(value_schema)
                except Exception as exc:  # a bad message is reported as a row; the others still decode
                    error = f"{type(exc).__name__}: {exc}"
                    table = pa.table([pa.nulls(1, f.type) for f in value_schema], schema=value_schema)
                for part in table.to_batches(max_chunksize=1 << 16):
                    n = part.num_rows
                    facts = batch.take(pa.array(np.full(n, i)))
                    yield pa.RecordBatch.from_arrays([*facts.columns, pa.array([error] * n, pa.string()), *part.columns], schema=schema)

    return run


def read_messages(inventory: DataFrame, decoder: Decoder, schema: T.StructType, task_bytes: int = 64 << 20) -> DataFrame:
    """Decode the messages that ``inventory`` lists, reading nothing else of their files.

    ``inventory`` has ``path`` (or URI), ``first_byte``, ``byte_count`` (null: to the
    end of the file) and any further columns, which are repeated beside the rows of
    ``schema`` that ``decoder(bytes)`` gives.  A message that can't be read or decoded
    gives one row with its ``error``.  A task reads about ``task_bytes``.
    """
    spark = inventory.sparkSession
    ship_library(spark)
    out = T.StructType([*inventory.schema.fields, T.StructField("error", T.StringType()), *schema.fields])
    total = inventory.agg(F.sum("byte_count")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    near = F.floor(F.col("first_byte") / task_bytes)
    dealt = inventory.repartition(int(parts), "path", near).sortWithinPartitions("path", "first_byte")
    return dealt.mapInArrow(_decoded(decoder, out, schema), out)
