"""Messages read by byte ranges: wanted bytes only, many tasks, errors as rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridloom.operators import forecast as fc
from gridloom.sources import messages


def decoder():
    def decode(content: bytes) -> pa.Table:
        if content.startswith(b"?"):
            raise ValueError("an unwanted message was read")
        return pa.table({"value": np.frombuffer(content, "<f8")})

    return decode


def test_inventory_texts_lead_to_the_wanted_messages(spark, tmp_path):
    # made-up messages in the layout of an inventory text
    names = ["TMP:2 m above ground:3 hour fcst", "HGT:500 mb:3 hour fcst", "TCDC:entire atmosphere:0-3 hour ave fcst", "TCDC:entire atmosphere:3 hour fcst", "GUST:surface:3 hour fcst"]
    values = [[1.0, 2.0], None, None, [3.0], [4.0, 5.0, 6.0]]
    parts = [b"?" * 50 if v is None else np.array(v, "<f8").tobytes() for v in values]
    starts = np.cumsum([0, *map(len, parts)])
    for name in ("a", "b"):
        (tmp_path / name).write_bytes(b"".join(parts))
        (tmp_path / f"{name}.idx").write_text("".join(f"{i + 1}:{starts[i]}:d=2024030100:{n}:\n" for i, n in enumerate(names)))
    inventory = messages.read_inventory(spark, f"{tmp_path}/*.idx").withColumn("source", F.lit("hrrr"))
    assert inventory.where("byte_count is null").select("variable").distinct().collect() == [("GUST",)]
    read = messages.read_messages(fc.wanted_messages(inventory), decoder(), spark.createDataFrame([], "value double").schema, task_bytes=16)
    rows = read.collect()
    assert all(r.error is None for r in rows)
    found = {(r.path.rsplit("/", 1)[1], r.variable, r.level, r.value) for r in rows}
    assert found == {(f, v, n, x) for f in "ab" for v, n, xs in (("TMP", 2, (1.0, 2.0)), ("TCDC", 0, (3.0,)), ("GUST", 0, (4.0, 5.0, 6.0))) for x in xs}


def test_bad_messages_give_error_rows(spark, tmp_path):
    good = np.array([7.0], "<f8").tobytes()
    (tmp_path / "x").write_bytes(good + b"?" * 8)
    ranges = [(f"file:{tmp_path}/x", 0, 8), (f"{tmp_path}/x", 8, 8), (f"{tmp_path}/x", 8, 99), (f"{tmp_path}/absent", 0, 8)]
    inventory = spark.createDataFrame(ranges, "path string, first_byte bigint, byte_count bigint")
    rows = messages.read_messages(inventory, decoder(), spark.createDataFrame([], "value double").schema).collect()
    assert sorted((r.error or "").split(":")[0] for r in rows) == ["", "EOFError", "FileNotFoundError", "ValueError"]
    assert [r.value for r in rows if r.error is None] == [7.0]
    assert messages.read_messages(inventory.where("false"), decoder(), spark.createDataFrame([], "value double").schema).collect() == []
