"""Archive readers and statistics: hand-built byte fixtures, bad files, and a
brute-force comparison of every archive job on the regular and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from gridloom.operators.reanalysis import in_box
from gridloom.plans import archive
from gridloom.session import read_table
from gridloom.sources import b3d, pww

FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
ERA5_CODES = [102, 104, 106, 107, 119, 110, 120, 121, 136]


def pww_bytes(explicit: bool = False, codes=None, magic=(2001, 8065, 1), byte_count=None) -> bytes:
    """Two times, four stations with 14-character names and empty country and region."""
    codes = ERA5_CODES if codes is None else codes
    start = 45292.0  # 2024-01-01 00:00
    out = struct.pack("<hhh", *magic)
    out += struct.pack("<dd", start, start + 1 / 24)
    out += struct.pack("<dddd", 30.0, 30.25, -100.25, -100.0)
    out += struct.pack("<h", 0)
    out += struct.pack("<iiihh", 2, 0 if explicit else 3600, 4, 0, len(codes))
    out += struct.pack(f"<{len(codes)}h", *codes)
    out += struct.pack("<h", len(codes) if byte_count is None else byte_count)
    if explicit:
        out += struct.pack("<dd", start, start + 1 / 24)
    for lat, lon in [(30.0, -100.25), (30.0, -100.0), (30.25, -100.25), (30.25, -100.0)]:
        out += struct.pack("<ddh", lat, lon, 12) + b"-100.25_30.00x\x00" + b"\x00\x00"
    out += bytes(range(2 * len(codes) * 4))
    return out


def b3d_bytes(units: int = 0, magic: int = 34280, channels: int = 2, fmt: int = 1, step: int = 0) -> bytes:
    """Four points, three times 0, 1000, 2000 ms; every cell holds a different value."""
    lats = [30.5, 30.5, 31.0, 31.0]
    lons = [-84.5, -85.0, -84.5, -85.0]
    out = struct.pack("<III", magic, 4, 2) + b"test\x00[2, 2]\x00"
    out += struct.pack("<IIII", channels, 0, fmt, 4)
    for lon, lat, near in zip(lons, lats, [1.0, 2.0, 3.0, -1.0]):
        out += struct.pack("<ddd", lon, lat, near)
    out += struct.pack("<IIIII", 1_700_000_000, units, 0, step, 3)
    out += struct.pack("<III", 0, 1000, 2000)
    for t in range(3):
        for i in range(4):
            vals = ([10.0 * t + i, -(10.0 * t + i)] + [0.0] * channels)[: max(channels, 2)]
            out += struct.pack(f"<{len(vals)}f", *vals)
    return out


def frame(spark, files):
    return spark.createDataFrame([(p, bytearray(b)) for p, b in files], FILES)


def test_pww_fixture_sizes():
    assert len(pww_bytes()) == 304
    assert len(pww_bytes(explicit=True)) == 320
    assert len(b3d_bytes()) == 264


@pytest.mark.parametrize("explicit", [False, True])
def test_pww_fixture_cells(spark, explicit):
    buf = pww_bytes(explicit)
    df = frame(spark, [("a.pww", buf)])
    cat = pww.catalog(df).collect()[0]
    assert cat.valid and cat.times == 2 and cat.locations == 4 and cat.variables == ERA5_CODES
    assert cat.first_time == dt.datetime(2024, 1, 1) and cat.last_time == dt.datetime(2024, 1, 1, 1)
    rows = pww.cells(df).collect()
    assert len(rows) == 72
    for r in rows:
        v = ERA5_CODES.index(r.variable)
        assert r.code == (r.time_index * 9 + v) * 4 + r.station
        assert r.valid_time == dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.time_index)
    st = pww.stations(df).orderBy("station").collect()
    assert [s.name for s in st] == ["-100.25_30.00x"] * 4 and st[0].country == "" and st[0].elevation == 12


def test_pww_bad_files(spark):
    good = pww_bytes()
    files = [
        ("magic", pww_bytes(magic=(2002, 8065, 1))),
        ("version", pww_bytes(magic=(2001, 8065, 2))),
        ("truncated", good[:-5]),
        ("unterminated", good[:130]),
        ("code", pww_bytes(codes=[102, 1101])),
        ("byte_count", pww_bytes(byte_count=3)),
        ("empty", b""),
        ("length", good + b"\x00"),
    ]
    got = {r.path: r for r in pww.catalog(frame(spark, files)).collect()}
    for name, _ in files:
        assert got[name].valid is False and got[name].reason is not None, name
        assert got[name].times is None
    assert got["magic"].reason == "magic" and got["code"].reason == "code"
    assert pww.cells(frame(spark, files)).count() == 0


@pytest.mark.parametrize("units", [0, 1])
def test_b3d_fixture_cells(spark, units):
    df = frame(spark, [("f.b3d", b3d_bytes(units))])
    rows = sorted(b3d.cells(df).collect(), key=lambda r: (r.time_index, r.point))
    assert len(rows) == 12
    scale = 1 if units == 0 else 1000
    for r in rows:
        assert r.ex == 10.0 * r.time_index + r.point and r.ey == -r.ex
        origin = dt.datetime(2023, 11, 14, 22, 13, 20)
        assert r.valid_time == origin + dt.timedelta(milliseconds=1000 * r.time_index * scale)
    assert [r.latitude for r in rows[:4]] == [30.5, 30.5, 31.0, 31.0]
    assert [r.longitude for r in rows[:4]] == [-84.5, -85.0, -84.5, -85.0]
    assert rows[3].distance == -1.0


def test_b3d_bad_files(spark):
    files = [
        ("magic", b3d_bytes(magic=1)),
        ("channels", b3d_bytes(channels=1)),
        ("location_format", b3d_bytes(fmt=2)),
        ("step", b3d_bytes(step=5)),
        ("truncated", b3d_bytes()[:-3]),
    ]
    got = {r.path: r.reason for r in b3d.catalog(frame(spark, files)).collect()}
    assert got == {name: name for name, _ in files}
    extra = frame(spark, [("wide.b3d", b3d_bytes(channels=3))])
    assert b3d.cells(extra).count() == 12


def archive_files(root, name):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{root}/{name}.parquet", columns=["path", "content"]).to_pylist()
    return [(r["path"], r["content"]) for r in t]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_pww_jobs_match_brute_force(spark, roots):
    for root in roots:
        files = archive_files(root, "pww_archive")
        want_cells = sorted(
            (p, t, w, c, s, None if b == 255 else b) for p, t, w, c, s, b in brute.pww_cells(files)
        )
        got_cells = sorted(tuple(r) for r in archive.ingest_pww_cells(spark, root).collect())
        assert got_cells == want_cells
        valid = {p for p, b in files if brute.read_pww(b) is not None}
        cat = {r.path: r for r in archive.catalog_products(spark, root).collect() if r.kind == "pww"}
        assert {p for p, r in cat.items() if r.valid} == valid

        temps = brute.temperatures(files)
        values = [x[-1] for x in temps]
        o = archive.overall_stats(spark, root).collect()[0]
        assert o.n == len(values)
        if values:
            assert o.min_f == min(values) and o.max_f == max(values)
            assert close(o.mean_f, sum(values) / len(values)) and o.median_f == brute.median(values)

        per_loc = {}
        for _, _, _, la, lo, v in temps:
            per_loc.setdefault((la, lo), []).append(v)
        got = {(r.latitude, r.longitude): r for r in archive.location_stats(spark, root).collect()}
        assert set(got) == set(per_loc)
        for key, vals in per_loc.items():
            r = got[key]
            assert r.n == len(vals) and r.min_f == min(vals) and r.max_f == max(vals)
            assert close(r.std_f, brute.pstdev(vals))

        pairs = brute.irradiance_pairs(files)
        v = archive.irradiance_violations(spark, root).collect()[0]
        excess = [d - g for *_, g, d in pairs if d > g]
        assert v.cells == len(pairs) and v.violations == len(excess)
        assert close(v.max_excess, max(excess) if excess else None)
        diff = [g - d for *_, g, d in pairs]
        dd = archive.irradiance_difference(spark, root).collect()[0]
        assert dd.n == len(diff) and close(dd.median_d, brute.median(diff))
        ratios = [d / g for *_, g, d in pairs if g > 50]
        r = archive.daytime_ratio(spark, root).collect()[0]
        assert r.n == len(ratios) and close(r.median_ratio, brute.median(ratios))
        assert close(r.mean_ratio, sum(ratios) / len(ratios) if ratios else None)
        worst = archive.worst_violation(spark, root).collect()
        if excess:
            best = sorted((-(d - g), w, p, s) for p, w, s, la, lo, g, d in pairs if d > g)[0]
            assert (worst[0].excess, worst[0].valid_time, worst[0].path, worst[0].station) == (
                -best[0],
                best[1],
                best[2],
                best[3],
            )
        else:
            assert worst == []


def test_b3d_jobs_match_brute_force(spark, roots):
    for root in roots:
        files = archive_files(root, "b3d_archive")
        want = []
        for p, b in files:
            f = brute.read_b3d(b)
            if f is None:
                continue
            for t, when, i, (lon, lat, near), ex, ey in f["cells"]:
                want.append((p, t, when, i, lon, lat, near, None if math.isnan(ex) else ex, None if math.isnan(ey) else ey))
        got = [tuple(r) for r in archive.ingest_b3d_cells(spark, root).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        summary = archive.efield_station_summary(spark, root).collect()
        points = {(p, i) for p, _, _, i, *_ in want}
        assert {(r.path, r.point) for r in summary} == points
        prof = {r.path: r for r in archive.efield_profile(spark, root).collect()}
        assert set(prof) == {p for p, b in files if brute.read_b3d(b) is not None}


def test_grid_shape(spark):
    rows = [("f", i, lon) for i, lon in enumerate([-100.0, -99.75, -99.5, -100.0, -99.75, 179.0, -170.0])]
    df = spark.createDataFrame(rows, "path string, station int, longitude double")
    got = [(r.grid_row, r.grid_col) for r in archive.grid_shape(df).orderBy("station").collect()]
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0), (2, 0)]


def test_convert_archive_writes_days_and_lists_failures(spark, sf_mid, tmp_path):
    from gridloom.session import read_table

    out = str(tmp_path / "decoded")
    failed = archive.convert_archive(read_table(spark, sf_mid, "pww_archive"), out).collect()
    assert failed and all(r.reason for r in failed)
    stored = spark.read.parquet(out)
    assert "day" in stored.columns
    assert stored.count() == archive.decoded_archive(read_table(spark, sf_mid, "pww_archive")).count()
    job = archive.convert_pww_archive(spark, sf_mid, out_path=str(tmp_path / "job"))
    assert job.count() == stored.count()
    assert spark.read.parquet(str(tmp_path / "job") + "_failed").count() == len(failed)
    days = {str(r.day) for r in stored.select("day").distinct().collect()}
    assert days == {str(r.d) for r in stored.selectExpr("to_date(valid_time) AS d").distinct().collect()}


def test_climate_statistics_match_brute_force(spark, roots):
    seasons = {12: "DJF", 1: "DJF", 2: "DJF", 3: "MAM", 4: "MAM", 5: "MAM", 6: "JJA", 7: "JJA", 8: "JJA"}
    for root in roots:
        temps = brute.temperatures(archive_files(root, "pww_archive"))
        by_year, by_season, by_loc = {}, {}, {}
        for _, when, _, la, lo, v in temps:
            by_year.setdefault(when.year, []).append(v)
            by_season.setdefault(seasons.get(when.month, "SON"), []).append(v)
            by_loc.setdefault((la, lo), []).append(v)
        got = {r.year: r for r in archive.yearly_stats(spark, root).collect()}
        assert set(got) == set(by_year)
        for y, vals in by_year.items():
            assert (got[y].n, got[y].min_f, got[y].max_f) == (len(vals), min(vals), max(vals))
            assert close(got[y].mean_f, sum(vals) / len(vals))
        got = {r.season: r for r in archive.seasonal_stats(spark, root).collect()}
        assert set(got) == set(by_season)
        for s, vals in by_season.items():
            assert (got[s].n, got[s].min_f, got[s].max_f) == (len(vals), min(vals), max(vals))
        means = {k: sum(v) / len(v) for k, v in by_loc.items()}
        zones = {}
        for k, m in means.items():
            zone = "coastal" if 70 <= m <= 80 else "mountain" if m < 60 else None
            if zone:
                zones.setdefault(zone, []).append(k)
        got = {r.zone: r for r in archive.climate_zones(spark, root).collect()}
        assert set(got) == set(zones)
        for z, keys in zones.items():
            assert got[z].locations == len(keys)
            assert got[z].lowest_min == min(min(by_loc[k]) for k in keys)
            assert got[z].highest_max == max(max(by_loc[k]) for k in keys)
            assert close(got[z].mean_of_means, sum(means[k] for k in keys) / len(keys))
        cold = sorted(by_loc, key=lambda k: (min(by_loc[k]), k))[:5]
        hot = sorted(by_loc, key=lambda k: (-max(by_loc[k]), k))[:5]
        got = archive.extreme_locations(spark, root).collect()
        assert [(r.latitude, r.longitude) for r in sorted((r for r in got if r.kind == "cold"), key=lambda r: r.rank)] == cold
        assert [(r.latitude, r.longitude) for r in sorted((r for r in got if r.kind == "hot"), key=lambda r: r.rank)] == hot


def test_irradiance_patterns_match_brute_force(spark, roots):
    for root in roots:
        pairs = brute.irradiance_pairs(archive_files(root, "pww_archive"))
        want = {
            "near_equal": sum(abs(g - d) < 1 for *_, g, d in pairs),
            "direct_zero": sum(d == 0 and g > 10 for *_, g, d in pairs),
            "both_dark": sum(g < 1 and d < 1 for *_, g, d in pairs),
        }
        got = {r.pattern: r for r in archive.irradiance_patterns(spark, root).collect()}
        for name, count in want.items():
            assert got[name].cells == count
            assert close(got[name].pct, 100.0 * count / len(pairs) if pairs else None)


def test_field_summaries_match_brute_force(spark, roots):
    for root in roots:
        files = archive_files(root, "b3d_archive")
        summary = {(r.path, r.point): r for r in archive.efield_station_summary(spark, root).collect()}
        profile = {r.path: r for r in archive.efield_profile(spark, root).collect()}
        for path, buf in files:
            f = brute.read_b3d(buf)
            if f is None:
                continue
            nt, n = len(f["times"]), len(f["points"])
            ex_all = [ex for *_, ex, _ in f["cells"] if not math.isnan(ex)]
            p = profile[path]
            assert (p.times, p.points) == (nt, n)
            assert close(p.ex_missing_pct, 100.0 * (nt * n - len(ex_all)) / (nt * n) if nt * n else None)
            assert close(p.ex_mean, sum(ex_all) / len(ex_all) if ex_all else None)
            for i in range(n):
                ex = [c[4] for c in f["cells"] if c[2] == i and not math.isnan(c[4])]
                ey = [c[5] for c in f["cells"] if c[2] == i and not math.isnan(c[5])]
                r = summary[(path, i)]
                assert r.valid_ex == len(ex)
                assert close(r.ex_mean, sum(ex) / len(ex) if ex else None)
                assert close(r.ey_std, brute.pstdev(ey) if ey else None)
                assert close(r.ex_max, max(ex) if ex else None)


def test_header_audit_flags_a_wrong_end(spark):
    good = pww_bytes()
    # made up for the test: the same file with its stated end one day late
    wrong = bytearray(good)
    struct.pack_into("<d", wrong, 14, 45292.0 + 1 / 24 + 1)
    files = frame(spark, [("good.pww", good), ("late_end.pww", bytes(wrong))])
    got = {r.path: r.agrees for r in pww.header_audit(files).collect()}
    assert got == {"good.pww": True, "late_end.pww": False}


def test_archive_headers_agree_with_their_steps(spark, roots):
    for root in roots:
        rows = archive.pww_header_audit(spark, root).collect()
        valid = {p for p, b in archive_files(root, "pww_archive") if brute.read_pww(b) is not None}
        assert {r.path for r in rows} <= valid
        for r in rows:
            assert r.agrees == (r.stated_end == r.last_time)


def test_event_window_holds_what_filters_would_keep(spark, roots):
    """A window read in the decoders against whole archives, filtered afterwards."""
    begin, end = dt.datetime(2024, 2, 26, 12), dt.datetime(2024, 2, 27, 12)
    for root in roots:
        weather, fields = (spark.read.parquet(f"{root}/{t}_archive.parquet") for t in ("pww", "b3d"))
        inside = (F.col("valid_time").between(F.lit("2024-02-26 12:00:00"), F.lit("2024-02-27 12:00:00"))) & in_box("Texas")
        places = pww.stations(weather).select("path", "station", "latitude", "longitude")
        cells = pww.cells(weather).join(places, ["path", "station"]).where(inside)
        want = {(r.path, r.time_index, r.station, str(r.variable)): r.code for r in cells.collect()}
        for r in b3d.cells(fields).where(inside).collect():
            want |= {(r.path, r.time_index, r.point, c): r[c] for c in ("ex", "ey")}
        got = archive.archive_event_window(spark, root).collect()
        assert got and {tuple(r[c] for c in ("path", "time_index", "location", "variable")) for r in got} == set(want)
        assert len(got) == len(want) and all(begin <= r.valid_time <= end for r in got)
        for r in got:
            stored = want[(r.path, r.time_index, r.location, r.variable)]
            if stored is None or r.variable in ("ex", "ey"):
                assert r.value == stored
            elif r.variable in ("102", "107"):
                assert r.value == (stored - 115 if r.variable == "102" else stored * 5)
    nothing = archive.archive_event_window(spark, roots[0], box="Hawaii")
    assert nothing.count() == 0


def test_files_in_a_store_are_read_by_ranges(spark, sf_mid, tmp_path, monkeypatch):
    row = pww.catalog(read_table(spark, sf_mid, "pww_archive")).where("valid AND times > 3").first()
    content = bytes(read_table(spark, sf_mid, "pww_archive").where(F.col("path") == row.path).first().content)
    (tmp_path / "x.pww").write_bytes(content)
    monkeypatch.setattr(pww.StoredFile, "HEAD", 100)
    file = pww.StoredFile(f"file://{tmp_path}/x.pww")
    whole, ranged = pww.parse(content), file.parse(True)
    assert (ranged.valid, ranged.names, ranged.payload_offset) == (True, whole.names, whole.payload_offset)
    for source in (content, file):
        read = pww.time_steps(source, whole, np.array([1, 3]))
        step = len(whole.codes) * whole.locations
        for got, t in zip(read, (1, 3)):
            at = whole.payload_offset + t * step
            assert got.tobytes() == content[at : at + step]
    (tmp_path / "x.pww").write_bytes(content[:-1])
    assert pww.StoredFile(f"file://{tmp_path}/x.pww").parse(True).reason == "truncated"
