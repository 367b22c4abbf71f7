"""A plain sequential reader of PWW and B3D files, written independently of the
library, and brute-force versions of the archive statistics built on it."""

from __future__ import annotations

import datetime as dt
import math
import statistics
import struct

BYTE_CODES = {101, 102, 103, 104, 105, 106, 107, 109, 110, 111, 112, 119, 120, 121, 122, 135, 136, 150, 151}
EPOCH = dt.datetime(1970, 1, 1)


class Cursor:
    def __init__(self, buf: bytes):
        self.buf, self.pos = buf, 0

    def take(self, fmt: str):
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.buf):
            raise ValueError("short")
        out = struct.unpack_from(fmt, self.buf, self.pos)
        self.pos += size
        return out

    def cstr(self) -> str:
        end = self.buf.index(b"\x00", self.pos)
        s = self.buf[self.pos : end].decode("ascii", errors="replace")
        self.pos = end + 1
        return s


def serial_time(serial: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=round(serial * 86400 - 2209161600))


def read_pww(buf: bytes):
    """The file as a dict, or None when it breaks any rule."""
    try:
        c = Cursor(buf)
        m1, m2, ver, start, _end, *_box, meta = c.take("<hhhddddddh")
        if (m1, m2, ver) != (2001, 8065, 1):
            return None
        if meta:
            c.cstr()
        nt, step, nl, extra, nv = c.take("<iiihh")
        if extra != 0 or min(nt, nl, nv, step) < 0:
            return None
        codes = list(c.take(f"<{nv}h"))
        (count,) = c.take("<h")
        if count != nv or any(x not in BYTE_CODES for x in codes):
            return None
        if step == 0:
            times = [serial_time(x) for x in c.take(f"<{nt}d")]
        else:
            t0 = serial_time(start)
            times = [t0 + dt.timedelta(seconds=i * step) for i in range(nt)]
        stations = []
        for _ in range(nl):
            lat, lon, elev = c.take("<ddh")
            stations.append((lat, lon, elev, c.cstr(), c.cstr(), c.cstr()))
        payload = buf[c.pos :]
        if len(payload) != nt * nv * nl:
            return None
    except ValueError:
        return None
    return {"times": times, "codes": codes, "stations": stations, "payload": payload}


def pww_cells(files):
    """(path, t, time, code, station, byte) for every cell of every valid file."""
    out = []
    for path, buf in files:
        f = read_pww(buf)
        if f is None:
            continue
        nv, nl = len(f["codes"]), len(f["stations"])
        for t, when in enumerate(f["times"]):
            for v, code in enumerate(f["codes"]):
                for s in range(nl):
                    out.append((path, t, when, code, s, f["payload"][(t * nv + v) * nl + s]))
    return out


def observations(files, code):
    """(path, time, station, lat, lon, byte or None) of one variable, for every valid file's cells."""
    out = []
    for path, buf in files:
        f = read_pww(buf)
        if f is None:
            continue
        nv, nl = len(f["codes"]), len(f["stations"])
        for t, when in enumerate(f["times"]):
            for s, st in enumerate(f["stations"]):
                b = None
                if code in f["codes"]:
                    b = f["payload"][(t * nv + f["codes"].index(code)) * nl + s]
                    b = None if b == 255 else b
                out.append((path, when, s, st[0], st[1], b))
    return out


def temperatures(files):
    return [(p, w, s, la, lo, b - 115.0) for p, w, s, la, lo, b in observations(files, 102) if b is not None]


def irradiance_pairs(files):
    g = observations(files, 120)
    d = observations(files, 121)
    return [
        (p, w, s, la, lo, 5.0 * gb, 5.0 * db)
        for (p, w, s, la, lo, gb), (*_, db) in zip(g, d)
        if gb is not None and db is not None
    ]


def median(values):
    return statistics.median(values) if values else None


def pstdev(values):
    m = sum(values) / len(values)
    return math.sqrt(sum((x - m) ** 2 for x in values) / len(values))


def read_b3d(buf: bytes):
    try:
        c = Cursor(buf)
        magic, ver, nmeta = c.take("<III")
        if magic != 34280 or ver != 4:
            return None
        for _ in range(nmeta):
            c.cstr()
        fc, bc, fmt, n = c.take("<IIII")
        if fc < 2 or fmt != 1:
            return None
        points = [c.take("<ddd") for _ in range(n)]
        t0, units, _off, step, nt = c.take("<IIIII")
        if step != 0 or units not in (0, 1):
            return None
        offsets = c.take(f"<{nt}I")
        rec = 4 * fc + bc
        if len(buf) - c.pos != nt * n * rec:
            return None
        base = c.pos
        scale = 1000 if units == 0 else 1_000_000
        times = [EPOCH + dt.timedelta(seconds=t0, microseconds=o * scale) for o in offsets]
        cells = []
        for t in range(nt):
            for i in range(n):
                ex, ey = struct.unpack_from("<ff", buf, base + (t * n + i) * rec)
                cells.append((t, times[t], i, points[i], ex, ey))
    except (ValueError, IndexError):
        return None
    return {"times": times, "points": points, "cells": cells}
