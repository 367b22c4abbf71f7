"""Station attributes joined onto observations, and spatial subsets.

A station table has one row per grid position (``latitude, longitude`` or the
curvilinear ``y, x``).  Joins are plain equi-joins: Spark broadcasts the
station side when its measured size is under the broadcast threshold and
shuffles both sides otherwise, so a continental grid of millions of points is
never forced into memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.reanalysis import in_box


def attach_stations(obs: DataFrame, stations: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Observations with their station's attributes (left join on the grid position)."""
    on = on or ["latitude", "longitude"]
    attrs = stations.dropDuplicates(on)
    return obs.join(attrs, on, "left")


def subset_bbox(df: DataFrame, box) -> DataFrame:
    """Rows inside a named or ``(north, west, south, east)`` box, edges included."""
    return df.filter(in_box(box))


def subset_region(df: DataFrame, points: DataFrame, region: str, on: list[str] | None = None) -> DataFrame:
    """Rows whose grid point lies in ``region`` (trimmed text match); ``CONUS`` keeps every row."""
    if region == "CONUS":
        return df
    on = on or ["y", "x"]
    inside = points.filter(F.trim("region") == region).select(*on).distinct()
    return df.join(inside, on, "left_semi")


def concat_time(*frames: DataFrame) -> DataFrame:
    """Appends day ranges, leads or snapshots by column name; repeats stay, absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
