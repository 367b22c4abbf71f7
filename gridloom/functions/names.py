"""Station identifiers, product names and times carried in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.codes import col

SERIAL_EPOCH_OFFSET = 2209161600  # seconds from 1899-12-30 to 1970-01-01
SECONDS_PER_DAY = 86400.0


def signed_longitude(lon: str | Column) -> Column:
    """0-360 degrees to signed degrees; values already signed pass unchanged."""
    lon = col(lon)
    return F.when(lon > 180, lon - F.lit(360.0)).otherwise(lon)


def padded(x: str | Column, width: int) -> Column:
    """Two decimals, zero padded to ``width``, one wider with a leading '-' when negative.

    The value is rounded half to even first so that ties match the product files.
    """
    x = F.bround(col(x), 2)
    return F.when(x < 0, F.format_string(f"%0{width + 1}.2f", x)).otherwise(
        F.format_string(f"%0{width}.2f", x)
    )


def who_am_i(lat: str | Column, lon: str | Column) -> Column:
    """'+' latitude longitude '/', e.g. +30.25-097.25/."""
    return F.concat(F.lit("+"), padded(lat, 5), padded(lon, 6), F.lit("/"))


def station_name(lat: str | Column, lon: str | Column) -> Column:
    """longitude '_' latitude, e.g. -097.25_30.25."""
    return F.concat(padded(lon, 6), F.lit("_"), padded(lat, 5))


def ascii_text(s: str | Column) -> Column:
    """NULL -> '', each non-ASCII character -> '?', blanks kept."""
    return F.regexp_replace(F.coalesce(col(s), F.lit("")), r"[^\x00-\x7F]", "?")


def to_serial(ts: str | Column, day_shift: int = 0) -> Column:
    """Timestamp -> fractional days since 1899-12-30, plus ``day_shift`` whole days.

    ``day_shift`` serves readers that expect a shifted epoch (for example one day
    less); the default gives true times.
    """
    days = (F.unix_seconds(col(ts)).cast("double") + F.lit(float(SERIAL_EPOCH_OFFSET))) / F.lit(SECONDS_PER_DAY)
    return days + F.lit(float(day_shift)) if day_shift else days


def from_serial(serial: str | Column, day_shift: int = 0) -> Column:
    """Fractional days since 1899-12-30 (less ``day_shift`` days) -> timestamp, rounded to whole seconds."""
    days = col(serial) - F.lit(float(day_shift)) if day_shift else col(serial)
    secs = F.bround(days * F.lit(SECONDS_PER_DAY) - F.lit(float(SERIAL_EPOCH_OFFSET)), 0)
    return F.timestamp_seconds(secs.cast("bigint"))


# Name patterns of products and snapshots, tried in this order.
SNAPSHOT_PATTERN = r"(\d{8}T\d{6})-(\d{2})"  # yyyyMMddTHHmmss-GG
HOUR_PATTERN = r"(\d{4}-\d{2}-\d{2}T\d{2})"  # yyyy-MM-ddTHH
REGION_DAY_PATTERN = r"(?:CONUS|TX)_(\d{4}_\d{2}_\d{2})"  # CONUS_yyyy_MM_dd, TX_yyyy_MM_dd
DAY_PATTERN = r"(\d{8})"  # yyyyMMdd
DASHED_DAY_PATTERN = r"(\d{4})([-_])(\d{2})\2(\d{2})"  # yyyy-MM-dd or yyyy_MM_dd


def _parse(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt))


def snapshot_time(name: str | Column) -> Column:
    """The yyyyMMddTHHmmss time of a geoelectric snapshot name, UTC; NULL if absent."""
    s = F.regexp_extract(col(name), SNAPSHOT_PATTERN, 1)
    return F.when(s != "", _parse(s, "yyyyMMdd'T'HHmmss"))


def snapshot_group(name: str | Column) -> Column:
    s = F.regexp_extract(col(name), SNAPSHOT_PATTERN, 2)
    return F.when(s != "", s)


def name_time(name: str | Column) -> Column:
    """Time in a product or snapshot name by the first matching pattern; NULL if none or impossible."""
    n = col(name)
    return (
        F.when(n.rlike(SNAPSHOT_PATTERN), snapshot_time(n))
        .when(n.rlike(HOUR_PATTERN), _parse(F.regexp_extract(n, HOUR_PATTERN, 1), "yyyy-MM-dd'T'HH"))
        .when(n.rlike(REGION_DAY_PATTERN), _parse(F.regexp_extract(n, REGION_DAY_PATTERN, 1), "yyyy_MM_dd"))
        .when(n.rlike(DAY_PATTERN), _parse(F.regexp_extract(n, DAY_PATTERN, 1), "yyyyMMdd"))
    )


def name_group(name: str | Column) -> Column:
    n = col(name)
    return F.when(n.rlike(SNAPSHOT_PATTERN), snapshot_group(n))


def name_day_digits(name: str | Column) -> Column:
    """The first run of eight digits in a name, as text; NULL if none."""
    s = F.regexp_extract(col(name), DAY_PATTERN, 1)
    return F.when(s != "", s)


def name_date(name: str | Column, dashed: bool = True) -> Column:
    """Date in a file name: eight digits as yyyyMMdd, else yyyy-MM-dd / yyyy_MM_dd."""
    n = col(name)
    eight = F.regexp_extract(n, DAY_PATTERN, 1)
    out = F.when(eight != "", F.to_date(_parse(eight, "yyyyMMdd")))
    if dashed:
        joined = F.concat(
            F.regexp_extract(n, DASHED_DAY_PATTERN, 1),
            F.regexp_extract(n, DASHED_DAY_PATTERN, 3),
            F.regexp_extract(n, DASHED_DAY_PATTERN, 4),
        )
        out = out.when(joined != "", F.to_date(_parse(joined, "yyyyMMdd")))
    return out
