"""Caller-decoder ingest and zip expansion on files the test builds."""

from __future__ import annotations

import io
import json
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import types as T

from gridloom.sources import ingest

SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("value", T.DoubleType())])
FILES = "path string, content binary"


def test_good_rows_and_one_error_row_per_bad_file(spark):
    def decode_json_lines(path: str, content: bytes) -> pa.Table:
        rows = [json.loads(line) for line in content.decode().splitlines() if line]
        return pa.Table.from_pylist(rows)

    good = b'{"station": "a", "value": 1.5}\n{"station": "b", "value": null}\n'
    # made up for the test: a file that is not JSON
    files = spark.createDataFrame([("good.jsonl", bytearray(good)), ("bad.jsonl", bytearray(b"{oops"))], FILES)
    out = ingest.ingest_files(files, decode_json_lines, SCHEMA)
    rows = sorted(tuple(r) for r in ingest.decoded_rows(out).collect())
    assert rows == [("good.jsonl", "a", 1.5), ("good.jsonl", "b", None)]
    (bad,) = ingest.failed_files(out).collect()
    assert bad.path == "bad.jsonl" and bad.error


def test_zip_members_are_tagged_by_step_type(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for kind in ("instant", "accum", "max"):
            z.writestr(f"data_stream-oper_stepType-{kind}.nc", kind.encode())
        z.writestr("readme.txt", b"x")
    files = spark.createDataFrame(
        [("d.zip", bytearray(buf.getvalue())), ("broken.zip", bytearray(b"PK\x03\x04 cut"))], FILES
    )
    got = {(r.path, r.member): r for r in ingest.expand_archives(files).collect()}
    assert got[("d.zip", "data_stream-oper_stepType-accum.nc")].kind == "accum"
    assert got[("d.zip", "data_stream-oper_stepType-max.nc")].content == b"max"
    assert got[("d.zip", "readme.txt")].kind is None
    assert got[("broken.zip", None)].error
    only = ingest.expand_archives(files, "*.nc").filter("error IS NULL").count()
    assert only == 3


def test_a_damaged_member_is_one_error_row_and_long_errors_stay_whole(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("good.nc", b"x" * 1000)
        z.writestr("bad.nc", b"y" * 1000)
    data = bytearray(buf.getvalue())
    # made up for the test: the second member's compressed bytes are overwritten
    at = data.index(b"bad.nc") + len("bad.nc")
    data[at : at + 4] = b"\xff\xff\xff\xff"
    got = {r.member: r for r in ingest.expand_archives(spark.createDataFrame([("d.zip", data)], FILES)).collect()}
    assert got["good.nc"].content == b"x" * 1000 and got["good.nc"].error is None
    assert got["bad.nc"].content is None and got["bad.nc"].error

    def fail(path: str, content: bytes) -> pa.Table:
        raise ValueError("e" * 2000)

    (row,) = ingest.failed_files(ingest.ingest_files(spark.createDataFrame([("a", bytearray(b"a"))], FILES), fail, SCHEMA)).collect()
    assert row.error == "ValueError: " + "e" * 2000


def test_members_are_unpacked_to_files_that_decode(spark, tmp_path):
    archives = tmp_path / "in"
    archives.mkdir()
    with zipfile.ZipFile(archives / "a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("x/stepType-max.nc", b"one")
        z.writestr("../stepType-max.nc", b"two")
        z.writestr("bad.nc", b"y" * 1000)
    data = bytearray((archives / "a.zip").read_bytes())
    # made up for the test: the last member's compressed bytes are overwritten
    at = data.index(b"bad.nc") + len("bad.nc")
    data[at : at + 4] = b"\xff\xff\xff\xff"
    (archives / "a.zip").write_bytes(data)
    files = spark.createDataFrame([(f"{archives}/a.zip",), (f"file://{archives}/a.zip",), (f"{archives}/none.zip",)], "path string")
    out = tmp_path / "out"
    rows = ingest.unpack_archives(files, f"file://{out}").collect()
    good = [r for r in rows if r.error is None]
    assert sorted(r.kind for r in good) == ["max"] * 4 and len(rows) == 7
    assert sorted(str(p) for p in out.rglob("*") if p.is_file()) == sorted(r.file.removeprefix("file://") for r in good)

    def decode(path: str, content: bytes) -> pa.Table:
        return pa.table({"station": [content.decode()], "value": [1.0]})

    members = spark.createDataFrame([(r.file,) for r in good], "path string")
    assert sorted(r.station for r in ingest.ingest_files(members, decode, SCHEMA).collect()) == ["one", "one", "two", "two"]


def test_memory_does_not_grow_with_a_member(tmp_path):
    with zipfile.ZipFile(tmp_path / "big.zip", "w", zipfile.ZIP_DEFLATED) as z, z.open("big.nc", "w") as member:
        for _ in range(200):
            member.write(bytes(1 << 20))
    batch = pa.RecordBatch.from_pylist([{"path": str(tmp_path / "big.zip")}])
    tracemalloc.start()
    (row,) = ingest._members("*", ingest.UNPACKED, str(tmp_path / "out"))([batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row["size"][0].as_py() == 200 << 20 and peak < 20 << 20
