"""B3D geoelectric-field archives: header catalog and cells.

A B3D version 4 file (little-endian) holds a magic number and version, NUL
terminated metadata strings (a comment and the grid shape), the channel
layout, one ``(longitude, latitude, distance)`` triple of doubles per point,
the time origin in Unix seconds with a unit code (0 milliseconds, 1 seconds),
one ``uint32`` offset per time, and then ``times x points`` records of float
channels (Ex, Ey first) followed by byte channels.

As for PWW archives, one ``mapInArrow`` pass parses the files of each
partition with NumPy on the executors, from a ``content`` column or from
memory-mapped files given by ``path``; invalid files give no cells.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.sources.pww import (
    CATALOG_SCHEMA,
    EVERYTHING,
    TS,
    Window,
    _arrow,
    _files,
    _files_of,
    _sources,
    StoredFile,
    blocks,
    must_open,
    shift_times,
)

MAGIC = 34280
VERSION = 4
UNIT_MICROS = {0: 1_000, 1: 1_000_000}  # offset unit code -> microseconds per unit
CELLS_PER_SPLIT = 1 << 24  # about 128 MB of records per task when reading by path


@dataclass
class B3dFile:
    reason: str | None = None
    comment: str = ""
    shape: str = ""
    float_channels: int = 0
    byte_channels: int = 0
    points: int = 0
    longitude: np.ndarray | None = None
    latitude: np.ndarray | None = None
    distance: np.ndarray | None = None
    time_0: int = 0
    units: int = 0
    times: int = 0
    micros: np.ndarray | None = None  # Unix microseconds of each time index
    data_offset: int = 0

    @property
    def valid(self) -> bool:
        return self.reason is None

    @property
    def record_size(self) -> int:
        return 4 * self.float_channels + self.byte_channels


def _u32(buf: bytes, pos: int, count: int) -> tuple[int, ...]:
    return struct.unpack_from(f"<{count}I", buf, pos)


def parse(buf: bytes) -> B3dFile:
    """Parse and validate one B3D file; the first failed check, in file order, is the reason."""
    n = len(buf)
    if n == 0:
        return B3dFile("empty")
    if n < 12:
        return B3dFile("truncated")
    magic, version, nmeta = _u32(buf, 0, 3)
    if magic != MAGIC:
        return B3dFile("magic")
    if version != VERSION:
        return B3dFile("version")
    pos = 12
    meta = []
    for _ in range(nmeta):
        end = buf.find(b"\x00", pos)
        if end < 0:
            return B3dFile("unterminated")
        meta.append(buf[pos:end].decode("ascii", errors="replace"))
        pos = end + 1
    if n < pos + 16:
        return B3dFile("truncated")
    fc, bc, loc_format, points = _u32(buf, pos, 4)
    pos += 16
    if fc < 2:
        return B3dFile("channels")
    if loc_format != 1:
        return B3dFile("location_format")
    if n < pos + 24 * points:
        return B3dFile("truncated")
    loc = np.frombuffer(buf, dtype="<f8", count=3 * points, offset=pos).reshape(points, 3)
    pos += 24 * points
    if n < pos + 20:
        return B3dFile("truncated")
    time_0, units, _offset, step, times = _u32(buf, pos, 5)
    pos += 20
    if step != 0:
        return B3dFile("step")
    if units not in UNIT_MICROS:
        return B3dFile("units")
    if n < pos + 4 * times:
        return B3dFile("truncated")
    offsets = np.frombuffer(buf, dtype="<u4", count=times, offset=pos).astype(np.int64)
    pos += 4 * times
    f = B3dFile(
        None,
        meta[0] if meta else "",
        meta[1] if len(meta) > 1 else "",
        fc,
        bc,
        points,
        loc[:, 0].copy(),
        loc[:, 1].copy(),
        loc[:, 2].copy(),
        time_0,
        units,
        times,
        time_0 * 1_000_000 + offsets * UNIT_MICROS[units],
        pos,
    )
    data = times * points * f.record_size
    if n - pos < data:
        return B3dFile("truncated")
    if n - pos != data:
        return B3dFile("length")
    return f


def components(buf: bytes, f: B3dFile) -> tuple[np.ndarray, np.ndarray]:
    """Ex and Ey as ``[time, point]`` float32 arrays (NaN kept)."""
    rec = np.dtype({"names": ["ex", "ey"], "formats": ["<f4", "<f4"], "offsets": [0, 4], "itemsize": f.record_size})
    cells = np.frombuffer(buf, dtype=rec, count=f.times * f.points, offset=f.data_offset)
    return cells["ex"].reshape(f.times, f.points), cells["ey"].reshape(f.times, f.points)


CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("time_index", T.IntegerType()),
        T.StructField("valid_time", T.TimestampType()),
        T.StructField("point", T.IntegerType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("ex", T.FloatType()),
        T.StructField("ey", T.FloatType()),
    ]
)


def _floats(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=np.isnan(values), type=pa.float32())


def _catalog_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for path, buf in _files(batches):
        f = parse(buf) if buf is not None else B3dFile("unreadable")
        row = {"path": path, "kind": "b3d", "valid": f.valid, "reason": f.reason}
        if f.valid:
            row.update(
                times=f.times,
                locations=f.points,
                variables=[],
                first_time=int(f.micros[0]) if f.times else None,
                last_time=int(f.micros[-1]) if f.times else None,
                min_latitude=float(f.latitude.min()) if f.points else None,
                max_latitude=float(f.latitude.max()) if f.points else None,
                min_longitude=float(f.longitude.min()) if f.points else None,
                max_longitude=float(f.longitude.max()) if f.points else None,
            )
        rows.append(row)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(CATALOG_SCHEMA))


def _cell_rows(window: Window):
    schema = _arrow(CELL_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, buf, start, stop in _sources(batches):
            if isinstance(buf, StoredFile):
                buf = buf.file.read()  # a day of one model
            if buf is None:
                raise OSError(f"cannot open {path}")
            f = parse(buf)
            if not f.valid or f.times * f.points == 0:
                continue
            ex, ey = components(buf, f)
            for times, points in blocks(window, f.micros, f.latitude, f.longitude, 1, start, stop):
                t_idx = np.repeat(times, len(points))
                pt = np.tile(points, len(times))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(t_idx.size, path, dtype=object), type=pa.string()),
                        pa.array(t_idx),
                        pa.array(f.micros[t_idx], type=TS),
                        pa.array(pt),
                        pa.array(f.longitude[pt]),
                        pa.array(f.latitude[pt]),
                        pa.array(f.distance[pt]),
                        _floats(ex[times][:, points].reshape(-1)),
                        _floats(ey[times][:, points].reshape(-1)),
                    ],
                    schema=schema,
                )

    return run


def catalog(archive: DataFrame, day_shift: int = 0) -> DataFrame:
    """One row per file: validity, first failed check, counts, time range and point box."""
    return shift_times(_files_of(archive).mapInArrow(_catalog_rows, CATALOG_SCHEMA), day_shift, ("first_time", "last_time"))


def file_splits(archive: DataFrame, cells_per_split: int = CELLS_PER_SPLIT, window: Window = EVERYTHING) -> DataFrame:
    """Time ranges ``path, t0, t1`` of every valid file listed by path, each about
    ``cells_per_split`` cells, spread over a fixed number of partitions."""
    cat = catalog(archive.select("path")).filter(must_open(F.col("valid") & (F.col("times") > 0))).filter(window.reaches())
    per_split = F.greatest(F.floor(F.lit(cells_per_split) / F.greatest(F.col("locations"), F.lit(1))), F.lit(1)).cast("int")
    starts = cat.select("path", "times", per_split.alias("n"), F.explode(F.sequence(F.lit(0), F.col("times") - 1, per_split)).alias("t0"))
    splits = starts.select("path", "t0", F.least(F.col("t0") + F.col("n"), F.col("times")).alias("t1"))
    return splits.repartition(max(archive.sparkSession.sparkContext.defaultParallelism, 1), "path", "t0")


def cells(archive: DataFrame, day_shift: int = 0, window: Window = EVERYTHING) -> DataFrame:
    """Cells of every valid file inside ``window``: time, point, position, station distance, Ex and Ey
    (NaN as NULL).

    Files given by ``path`` only are read in time-range splits spread over many tasks.
    ``day_shift`` undoes a whole-day shift of the stored time origin.
    """
    window = window.moved(day_shift)
    files = _files_of(archive)
    readable = files if "content" in files.columns else file_splits(files, window=window)
    return shift_times(readable.mapInArrow(_cell_rows(window), CELL_SCHEMA), day_shift)
