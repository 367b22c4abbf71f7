"""PWW product archives: header catalog, coded cells, stations and wide observations.

A PWW file (little-endian) holds a header, an optional explicit time list, a
station table and a one-byte payload ``T x V x L`` in time, variable, station
order (cell ``(t*V + v)*L + l``).  255 marks a missing byte.

The archive is a table of files: either ``path, content`` (a ``binaryFile``
listing or a table with the same columns), or just ``path`` for files on
storage every executor can open.  Each function runs one ``mapInArrow`` pass in
which an executor parses its files with NumPy and emits Arrow batches of
bounded size; no file content moves through a shuffle or the driver.  Files
given by path are memory-mapped, or read by ranges from an object store, so only
what a task needs is loaded, and their cells are read in time-range splits spread over many tasks: one file of
any size (beyond the 2 GiB of a binary column) decodes in parallel.  Invalid
files give no cells; ``catalog`` says why they failed.
"""

from __future__ import annotations

import mmap
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridloom.functions.codes import BYTE_CODES, MISSING_BYTE
from gridloom.session import plain_path, ship_library
from gridloom.sources import stores

MAGIC = (2001, 8065)
VERSION = 1
SERIAL_EPOCH_OFFSET = 2209161600  # seconds from 1899-12-30 to 1970-01-01
HEADER = struct.Struct("<hhhddddddh")  # magic, magic, version, start, end, 4 bounds, metadata flag
COUNTS = struct.Struct("<iiihh")  # times, step, locations, extra fields, variables
STATION_FIXED = struct.Struct("<ddh")  # latitude, longitude, elevation
ROWS_PER_BATCH = 1 << 20
CELLS_PER_SPLIT = 1 << 26  # about 64 MB of payload per task when reading by path


@dataclass
class PwwFile:
    """What a PWW header says, or why the file is invalid (``reason``)."""

    reason: str | None = None
    times: int = 0
    step: int = 0
    locations: int = 0
    codes: list[int] = field(default_factory=list)
    seconds: np.ndarray | None = None  # Unix seconds of each time index
    latitude: np.ndarray | None = None
    longitude: np.ndarray | None = None
    elevation: np.ndarray | None = None
    names: list[str] = field(default_factory=list)
    countries: list[str] = field(default_factory=list)
    regions: list[str] = field(default_factory=list)
    payload_offset: int = 0
    stated_end: int | None = None  # header end time, Unix seconds

    @property
    def valid(self) -> bool:
        return self.reason is None


def serial_to_seconds(serial: np.ndarray) -> np.ndarray:
    """Serial days since 1899-12-30 -> Unix seconds, rounded half to even."""
    return np.round(np.asarray(serial, dtype=np.float64) * 86400.0 - SERIAL_EPOCH_OFFSET).astype(np.int64)


def _c_string(buf: bytes, pos: int) -> tuple[str | None, int]:
    end = buf.find(b"\x00", pos)
    if end < 0:
        return None, pos
    return buf[pos:end].decode("ascii", errors="replace"), end + 1


def parse(buf: bytes, with_stations: bool = True, size: int | None = None) -> PwwFile:
    """Parse and validate one PWW file.  Checks run in file order; the first failure is the reason.

    ``size`` is that of the file if ``buf`` holds only its beginning; 0 leaves the payload unchecked.
    """
    n = len(buf)
    if n == 0:
        return PwwFile("empty")
    if n < HEADER.size:
        return PwwFile("truncated")
    head = HEADER.unpack_from(buf, 0)
    if (head[0], head[1]) != MAGIC:
        return PwwFile("magic")
    if head[2] != VERSION:
        return PwwFile("version")
    pos = HEADER.size
    if head[9]:
        text, pos2 = _c_string(buf, pos)
        if text is None:
            return PwwFile("unterminated")
        pos = pos2
    if n < pos + COUNTS.size:
        return PwwFile("truncated")
    times, step, locations, extra, nvars = COUNTS.unpack_from(buf, pos)
    pos += COUNTS.size
    if times < 0 or locations < 0 or nvars < 0 or step < 0:
        return PwwFile("counts")
    if extra != 0:
        return PwwFile("extra_fields")
    if n < pos + 2 * nvars + 2:
        return PwwFile("truncated")
    codes = list(struct.unpack_from(f"<{nvars}h", buf, pos))
    pos += 2 * nvars
    (byte_count,) = struct.unpack_from("<h", buf, pos)
    pos += 2
    if byte_count != nvars:
        return PwwFile("byte_count")
    if any(c not in BYTE_CODES for c in codes):
        return PwwFile("code")
    if step == 0:
        if n < pos + 8 * times:
            return PwwFile("truncated")
        seconds = serial_to_seconds(np.frombuffer(buf, dtype="<f8", count=times, offset=pos))
        pos += 8 * times
    else:
        start = serial_to_seconds(np.array([head[3]]))[0]
        seconds = start + np.arange(times, dtype=np.int64) * step
    stated_end = int(serial_to_seconds(np.array([head[4]]))[0])
    fast = _walk_stations(buf, pos, locations, with_stations)
    if fast is not None:
        lat, lon, elev, names, countries, regions, pos = fast
        f = _checked_payload(buf, pos, times, step, locations, codes, seconds, lat, lon, elev, names, countries, regions, nvars, size)
        f.stated_end = stated_end
        return f
    lat = np.empty(locations, dtype=np.float64)
    lon = np.empty(locations, dtype=np.float64)
    elev = np.empty(locations, dtype=np.int16)
    names = []
    countries = []
    regions = []
    for i in range(locations):
        if n < pos + STATION_FIXED.size:
            return PwwFile("truncated")
        lat[i], lon[i], elev[i] = STATION_FIXED.unpack_from(buf, pos)
        pos += STATION_FIXED.size
        for out in (names, countries, regions):
            text, pos2 = _c_string(buf, pos)
            if text is None:
                return PwwFile("unterminated")
            pos = pos2
            if with_stations:
                out.append(text)
    f = _checked_payload(buf, pos, times, step, locations, codes, seconds, lat, lon, elev, names, countries, regions, nvars, size)
    f.stated_end = stated_end
    return f


def _checked_payload(buf, pos, times, step, locations, codes, seconds, lat, lon, elev, names, countries, regions, nvars, size=None):
    payload = times * nvars * locations
    held = len(buf) - pos if size is None else size - pos
    if size != 0 and held < payload:
        return PwwFile("truncated")
    if size != 0 and held != payload:
        return PwwFile("length")
    return PwwFile(None, times, step, locations, codes, seconds, lat, lon, elev, names, countries, regions, pos)


# One station record: 18 fixed bytes (latitude, longitude, elevation) and three C strings.
STATION_RECORD = re.compile(rb"(.{18})([^\x00]*)\x00([^\x00]*)\x00([^\x00]*)\x00", re.DOTALL)
FIXED = np.dtype([("lat", "<f8"), ("lon", "<f8"), ("elev", "<i2")])


def _walk_stations(buf, pos: int, locations: int, decode: bool = True):
    """All station records from ``pos`` in one regex pass, or None when they do not
    parse cleanly (the record-by-record walk then finds the exact reason)."""
    if locations == 0:
        return np.empty(0), np.empty(0), np.empty(0, np.int16), [], [], [], pos
    fixed, names, countries, regions = [], [], [], []
    end = pos
    for m in STATION_RECORD.finditer(buf, pos):
        if m.start() != end:
            return None
        fixed.append(m.group(1))
        names.append(m.group(2))
        countries.append(m.group(3))
        regions.append(m.group(4))
        end = m.end()
        if len(fixed) == locations:
            break
    if len(fixed) != locations:
        return None
    table = np.frombuffer(b"".join(fixed), dtype=FIXED)
    cols = (names, countries, regions)
    text = [[x.decode("ascii", errors="replace") for x in col] for col in cols] if decode else [[], [], []]
    return (
        table["lat"].astype(np.float64),
        table["lon"].astype(np.float64),
        table["elev"].astype(np.int16),
        *text,
        end,
    )


# ---------------------------------------------------------------- output schemas

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("times", T.IntegerType()),
        T.StructField("locations", T.IntegerType()),
        T.StructField("variables", T.ArrayType(T.ShortType())),
        T.StructField("first_time", T.TimestampType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("min_latitude", T.DoubleType()),
        T.StructField("max_latitude", T.DoubleType()),
        T.StructField("min_longitude", T.DoubleType()),
        T.StructField("max_longitude", T.DoubleType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("time_index", T.IntegerType()),
        T.StructField("valid_time", T.TimestampType()),
        T.StructField("variable", T.ShortType()),
        T.StructField("station", T.IntegerType()),
        T.StructField("code", T.ShortType()),
    ]
)

PLACED_CELL_SCHEMA = T.StructType(
    [*CELL_SCHEMA.fields, T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("station", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.ShortType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

TS = pa.timestamp("us", tz="UTC")


def _ts(seconds: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(seconds, dtype=np.int64) * 1_000_000, type=TS)


def _codes(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int16), mask=values == MISSING_BYTE, type=pa.int16())


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths pass unchanged."""
    return plain_path(path)


def open_mapped(path: str):
    """The file's bytes, memory-mapped read-only (empty bytes for an empty file)."""
    with open(local_path(path), "rb") as fh:
        if os.fstat(fh.fileno()).st_size == 0:
            return b""
        return mmap.mmap(fh.fileno(), 0, access=mmap.ACCESS_READ)


class StoredFile:
    """A file of an object store, of which only the needed ranges are fetched."""

    HEAD = 1 << 18

    def __init__(self, path: str):
        self.file = stores.open_file(path)
        self.size = self.file.size()

    def parse(self, with_stations: bool) -> PwwFile:
        """``parse`` on as much of the beginning as the header and station table take."""
        held = self.HEAD
        while True:
            found = parse(self.file.read_at(min(held, self.size), 0), with_stations, self.size)
            if held >= self.size or found.reason not in ("truncated", "unterminated"):
                return found
            held *= 8


def open_path(path: str):
    """A file's bytes: memory-mapped where the path is mounted, else fetched from its store as needed."""
    return StoredFile(path) if "://" in local_path(path) else open_mapped(path)


def time_steps(buf, f: PwwFile, times: np.ndarray) -> np.ndarray:
    """Codes of the ascending time positions ``times``, by time, variable and station."""
    step = len(f.codes) * f.locations
    at, count = f.payload_offset + int(times[0]) * step, (int(times[-1]) - int(times[0]) + 1) * step
    if isinstance(buf, StoredFile):
        buf, at = buf.file.read_at(count, at), 0
    held = np.frombuffer(buf, dtype=np.uint8, count=count, offset=at).reshape(-1, len(f.codes), f.locations)
    return held[times - times[0]]


_PARSED: dict[tuple, PwwFile] = {}


def parse_file(path: str, buf, with_stations: bool) -> PwwFile:
    """``parse`` for any source; for a file read by path, remembered per worker while the file is
    unchanged, so the time splits of one file handled by the same worker parse its header once."""
    if isinstance(buf, bytes):
        return parse(buf, with_stations)
    try:
        changed = (buf.size, None) if isinstance(buf, StoredFile) else (len(buf), os.stat(local_path(path)).st_mtime_ns)
    except OSError:
        return parse(buf, with_stations)
    key = (path, *changed, with_stations)
    hit = _PARSED.get(key)
    if hit is None:
        hit = buf.parse(with_stations) if isinstance(buf, StoredFile) else parse(buf, with_stations)
        if len(_PARSED) >= 4:
            _PARSED.clear()
        _PARSED[key] = hit
    return hit


def _sources(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, object, int, int | None]]:
    """(path, bytes, first time, end time) per row: ``content`` when present, else the
    mapped file; ``t0``/``t1`` limit the time range when present (whole file otherwise).
    A file that cannot be opened yields ``None`` as its bytes."""
    for batch in batches:
        names = batch.schema.names
        paths = batch.column("path").to_pylist()
        contents = batch.column("content") if "content" in names else None
        t0s = batch.column("t0").to_pylist() if "t0" in names else None
        t1s = batch.column("t1").to_pylist() if "t1" in names else None
        for i, path in enumerate(paths):
            if contents is not None:
                buf = contents[i].as_py() or b""
            else:
                try:
                    buf = open_path(path)
                except OSError:
                    buf = None
            yield path, buf, (t0s[i] if t0s else 0), (t1s[i] if t1s else None)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, object]]:
    """(path, bytes) of every file; ``None`` bytes for a file that cannot be opened."""
    for path, buf, _, _ in _sources(batches):
        yield path, buf.file.read() if isinstance(buf, StoredFile) else buf


class Window(NamedTuple):
    """The part of an archive to read: times in Unix microseconds and a (north, west, south, east)
    box, all edges included; None sets no bound."""

    first: int | None = None
    last: int | None = None
    box: tuple[float, float, float, float] | None = None

    def moved(self, days: int) -> Window:
        """The window in the times of files that were written ``days`` later than true."""
        return self._replace(**{k: v + days * 86_400_000_000 for k, v in (("first", self.first), ("last", self.last)) if v is not None})

    def reaches(self) -> Column:
        """Whether a catalogued file's stations can lie inside the box (a NaN bound tells nothing)."""
        if self.box is None:
            return F.lit(True)
        north, west, south, east = self.box
        sides = (("latitude", south, north), ("longitude", west, east))
        found = F.lit(True)
        for axis, low, high in sides:
            found &= (F.nanvl(f"min_{axis}", F.lit(low)) <= high) & (F.col(f"max_{axis}") >= low)
        return found


EVERYTHING = Window()


def blocks(
    window: Window, micros: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, per_point: int, start: int = 0, stop: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Time and point positions of one file that lie in ``window``, in batches of bounded size."""
    times = np.arange(start, len(micros) if stop is None else min(stop, len(micros)), dtype=np.int32)
    points = np.arange(len(latitude), dtype=np.int32)
    if window.first is not None:
        times = times[micros[times] >= window.first]
    if window.last is not None:
        times = times[micros[times] <= window.last]
    if window.box is not None:
        north, west, south, east = window.box
        points = points[(latitude >= south) & (latitude <= north) & (longitude >= west) & (longitude <= east)]
    step = max(1, ROWS_PER_BATCH // max(per_point * len(points), 1))
    for i in range(0, len(times) if len(points) else 0, step):
        yield times[i : i + step], points


# ---------------------------------------------------------------- partition functions


def _catalog_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for path, buf, _, _ in _sources(batches):
        f = parse_file(path, buf, False) if buf is not None else PwwFile("unreadable")
        row = {"path": path, "kind": "pww", "valid": f.valid, "reason": f.reason}
        if f.valid:
            row.update(
                times=f.times,
                locations=f.locations,
                variables=f.codes,
                first_time=int(f.seconds[0]) * 1_000_000 if f.times else None,
                last_time=int(f.seconds[-1]) * 1_000_000 if f.times else None,
                min_latitude=float(f.latitude.min()) if f.locations else None,
                max_latitude=float(f.latitude.max()) if f.locations else None,
                min_longitude=float(f.longitude.min()) if f.locations else None,
                max_longitude=float(f.longitude.max()) if f.locations else None,
            )
        rows.append(row)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(CATALOG_SCHEMA))


def _cell_rows(window: Window, placed: bool):
    schema = _arrow(PLACED_CELL_SCHEMA if placed else CELL_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, buf, start, stop in _sources(batches):
            if buf is None:
                raise OSError(f"cannot open {path}")
            f = parse_file(path, buf, False)
            if not f.valid or f.times * f.locations * len(f.codes) == 0:
                continue
            nv = len(f.codes)
            codes = np.asarray(f.codes, dtype=np.int16)
            for times, points in blocks(window, f.seconds * 1_000_000, f.latitude, f.longitude, nv, start, stop):
                block = time_steps(buf, f, times)[:, :, points].reshape(-1)
                t_idx = np.repeat(times, nv * len(points))
                st = np.tile(points, len(times) * nv)
                columns = [
                    pa.array(np.full(block.size, path, dtype=object), type=pa.string()),
                    pa.array(t_idx, type=pa.int32()),
                    _ts(f.seconds[t_idx]),
                    pa.array(np.tile(np.repeat(codes, len(points)), len(times)), type=pa.int16()),
                    pa.array(st, type=pa.int32()),
                    _codes(block),
                ]
                if placed:
                    columns += [pa.array(f.latitude[st]), pa.array(f.longitude[st])]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _station_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow(STATION_SCHEMA)
    for path, buf, _, _ in _sources(batches):
        if buf is None:
            raise OSError(f"cannot open {path}")
        f = parse_file(path, buf, True)
        if not f.valid or f.locations == 0:
            continue
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([path] * f.locations, type=pa.string()),
                pa.array(np.arange(f.locations, dtype=np.int32)),
                pa.array(f.latitude),
                pa.array(f.longitude),
                pa.array(f.elevation, type=pa.int16()),
                pa.array(f.names, type=pa.string()),
                pa.array(f.countries, type=pa.string()),
                pa.array(f.regions, type=pa.string()),
            ],
            schema=schema,
        )


def observation_schema(codes: list[int], with_names: bool) -> T.StructType:
    fields = [
        T.StructField("path", T.StringType()),
        T.StructField("time_index", T.IntegerType()),
        T.StructField("valid_time", T.TimestampType()),
        T.StructField("station", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    if with_names:
        fields.append(T.StructField("name", T.StringType()))
    fields += [T.StructField(f"c{c}", T.ShortType()) for c in codes]
    return T.StructType(fields)


def _observation_rows(codes: list[int], with_names: bool, window: Window):
    schema = _arrow(observation_schema(codes, with_names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, buf, start, stop in _sources(batches):
            if buf is None:
                raise OSError(f"cannot open {path}")
            f = parse_file(path, buf, with_names)
            if not f.valid or f.times * f.locations == 0:
                continue
            names = np.asarray(f.names, dtype=object) if with_names else None
            for times, points in blocks(window, f.seconds * 1_000_000, f.latitude, f.longitude, 1, start, stop):
                cube = time_steps(buf, f, times)
                t_idx = np.repeat(times, len(points))
                st = np.tile(points, len(times))
                cols = [
                    pa.array(np.full(t_idx.size, path, dtype=object), type=pa.string()),
                    pa.array(t_idx, type=pa.int32()),
                    _ts(f.seconds[t_idx]),
                    pa.array(st, type=pa.int32()),
                    pa.array(f.latitude[st]),
                    pa.array(f.longitude[st]),
                ]
                if with_names:
                    cols.append(pa.array(names[st], type=pa.string()))
                for code in codes:
                    if code in f.codes:
                        cols.append(_codes(cube[:, f.codes.index(code)][:, points].reshape(-1)))
                    else:
                        cols.append(pa.nulls(t_idx.size, type=pa.int16()))
                yield pa.RecordBatch.from_arrays(cols, schema=schema)

    return run


def _arrow(schema: T.StructType) -> pa.Schema:
    return to_arrow_schema(schema)


# ---------------------------------------------------------------- DataFrame API


def _files_of(archive: DataFrame) -> DataFrame:
    """The archive's ``path`` and, when it has one, ``content`` column.

    A list of paths is small however much the files hold, so it is spread over
    many tasks instead of keeping the few partitions it came with.
    """
    spark = archive.sparkSession
    ship_library(spark)
    if "content" in archive.columns:
        return archive.select("path", "content")
    return archive.select("path").repartition(4 * max(spark.sparkContext.defaultParallelism, 1), "path")


def must_open(valid: Column) -> Column:
    """``valid``, but a catalogued file that couldn't be opened fails the job: it may hold rows."""
    lost = F.raise_error(F.concat(F.lit("cannot open "), F.col("path")))
    return F.when(F.col("reason") == "unreadable", lost).otherwise(valid)


def file_splits(archive: DataFrame, cells_per_split: int = CELLS_PER_SPLIT, window: Window = EVERYTHING) -> DataFrame:
    """Time ranges ``path, t0, t1`` of every valid file, each about ``cells_per_split`` cells.

    Only headers are read (from the mapped files).  The split rows are spread
    over a fixed number of partitions, so a single large file is decoded by
    many tasks at once.  Files without a station in the box of ``window`` are left out.
    """
    cat = catalog(archive.select("path")).filter(must_open(F.col("valid") & (F.col("times") > 0))).filter(window.reaches())
    per_time = F.greatest(F.col("locations") * F.size("variables"), F.lit(1)).cast("bigint")
    per_split = F.greatest(F.floor(F.lit(cells_per_split) / per_time), F.lit(1)).cast("int")
    starts = cat.select(
        "path", "times", per_split.alias("n"), F.explode(F.sequence(F.lit(0), F.col("times") - 1, per_split)).alias("t0")
    )
    splits = starts.select("path", "t0", F.least(F.col("t0") + F.col("n"), F.col("times")).alias("t1"))
    return splits.repartition(max(archive.sparkSession.sparkContext.defaultParallelism, 1), "path", "t0")


def _readable(archive: DataFrame, window: Window) -> DataFrame:
    """File rows as the cell readers take them: content rows whole, paths as time splits."""
    files = _files_of(archive)
    return files if "content" in files.columns else file_splits(files, window=window)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("stated_end", T.TimestampType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("agrees", T.BooleanType()),
    ]
)


def _audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for path, buf, _, _ in _sources(batches):
        f = parse_file(path, buf, False) if buf is not None else PwwFile("unreadable")
        if not f.valid or not f.times:
            continue
        last = int(f.seconds[-1])
        rows.append(
            {
                "path": path,
                "step": f.step,
                "stated_end": f.stated_end * 1_000_000,
                "last_time": last * 1_000_000,
                "agrees": f.stated_end == last,
            }
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(AUDIT_SCHEMA))


def header_audit(archive: DataFrame) -> DataFrame:
    """Per valid file: the end time its header states against the time of its last step.

    Times are read as start + index x step (or the explicit list); a header
    whose stated end disagrees is flagged rather than trusted.
    """
    return _files_of(archive).mapInArrow(_audit_rows, AUDIT_SCHEMA)


def _time_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, buf, _, _ in _sources(batches):
        if buf is None:
            raise OSError(f"cannot open {path}")
        f = parse_file(path, buf, False)
        if f.valid:
            yield pa.RecordBatch.from_arrays([pa.array([path] * f.times, pa.string()), pa.array(np.arange(f.times, dtype=np.int32)), _ts(f.seconds)], ["path", "time_index", "valid_time"])


def times(archive: DataFrame) -> DataFrame:
    """``(path, time_index, valid_time)``: the time axis of every valid file."""
    return _files_of(archive).mapInArrow(_time_rows, "path string, time_index int, valid_time timestamp")


def shift_times(df: DataFrame, day_shift: int, columns=("valid_time",)) -> DataFrame:
    """Times read from files written with a shifted epoch, moved back by ``day_shift`` whole days."""
    if not day_shift:
        return df
    return df.withColumns({c: F.col(c) - F.make_interval(days=F.lit(day_shift)) for c in columns})


def catalog(archive: DataFrame, day_shift: int = 0) -> DataFrame:
    """One row per file: validity, first failed check, counts, codes, time range and station box."""
    return shift_times(_files_of(archive).mapInArrow(_catalog_rows, CATALOG_SCHEMA), day_shift, ("first_time", "last_time"))


def cells(archive: DataFrame, day_shift: int = 0, window: Window = EVERYTHING, placed: bool = False) -> DataFrame:
    """Coded cells of every valid file: ``path, time_index, valid_time, variable, station, code``,
    with ``placed`` also the station's ``latitude`` and ``longitude``.

    Only cells inside ``window`` are decoded.  ``day_shift`` undoes a whole-day
    epoch shift the files were written with.
    """
    window = window.moved(day_shift)
    schema = PLACED_CELL_SCHEMA if placed else CELL_SCHEMA
    return shift_times(_readable(archive, window).mapInArrow(_cell_rows(window, placed), schema), day_shift)


def stations(archive: DataFrame) -> DataFrame:
    """The station table of every valid file, in stored order."""
    return _files_of(archive).mapInArrow(_station_rows, STATION_SCHEMA)


def observations(
    archive: DataFrame, codes: list[int], with_names: bool = False, day_shift: int = 0, window: Window = EVERYTHING
) -> DataFrame:
    """One row per valid file, time and station, with the station position and one coded
    column ``c<code>`` per requested variable (NULL for 255 or a variable the file lacks).

    Only the requested variables inside ``window`` are materialized, so a
    statistic over one variable reads one byte per cell.
    """
    window = window.moved(day_shift)
    rows = _observation_rows(list(codes), with_names, window)
    return shift_times(_readable(archive, window).mapInArrow(rows, observation_schema(list(codes), with_names)), day_shift)
