"""Counts of finished days of a snapshot stream, corrected whenever late files change them.

Days are checked at a fixed hour of every following day.  The stream keeps, per
snapshot, which cells it has seen, and writes only what each arrival adds to a
check.  These additions are final; summed up, they give every revision of a day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridloom.functions.names import snapshot_time
from gridloom.session import ship_library

ADDED = "model string, day date, checked_at timestamp, snapshots bigint, cells bigint"
SEEN = "cells binary"


def added_counts(stream: DataFrame, check_hour: int = 2, forget_days: int = 60) -> DataFrame:
    """``(model, day, checked_at, snapshots, cells)``: what newly landed rows add to the checks of their days.

    ``stream`` holds snapshot rows in the order of ``landed_at``, give or take a day
    (rows further behind are dropped).  A row counts from
    the first check of its day after it has landed.  A snapshot counts once, and so
    does each of its points with both field components; repeated rows add nothing.
    What was seen of a snapshot is forgotten when no rows of it have landed for
    ``forget_days``, which bounds the state; rows that come later still are counted
    again.
    """
    ship_library(stream.sparkSession)
    hours = F.make_dt_interval(hours=F.lit(check_hour))
    day_after = F.make_dt_interval(days=F.lit(1))
    time = snapshot_time("url")
    first_check, next_check = (F.date_trunc("day", t) + day_after + hours for t in (time, F.col("landed_at") - hours))
    longitude, latitude = F.get("coordinates", F.lit(0)), F.get("coordinates", F.lit(1))
    sound = F.lit(True)
    for value in (longitude, latitude, F.col("ex"), F.col("ey")):
        sound &= value.isNotNull() & ~F.isnan(value)
    rows = stream.withWatermark("landed_at", "1 day").select(
        "model",
        "landed_at",
        time.alias("time"),
        F.greatest(first_check, next_check).alias("checked_at"),
        # Without a longitude, a row counts for its snapshot but not as a cell.
        F.when(sound, longitude).alias("longitude"),
        latitude.alias("latitude"),
    ).where("time IS NOT NULL")

    def count(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Plain arrays: building data frames for each snapshot would cost far more than the counting.
        columns = zip(*([part[c].to_numpy() for c in ("landed_at", "checked_at", "longitude", "latitude")] for part in parts))
        landed_at, checked_at, longitude, latitude = (np.concatenate(c) for c in columns)
        known = np.frombuffer(state.get[0], complex) if state.exists else np.zeros(0, complex)
        order = np.argsort(checked_at, kind="stable")
        cells = order[~np.isnan(longitude[order])]
        # Longitude and latitude as one number that can be compared.
        places, first = np.unique(longitude[cells] + 1j * latitude[cells], return_index=True)
        new = ~np.isin(places, known)
        begins = checked_at[order[: 0 if state.exists else 1]]
        checks, added = np.unique(np.concatenate([begins, checked_at[cells[first[new]]]]), return_counts=True)
        snapshots = np.isin(checks, begins).astype(int)
        state.update((np.concatenate([known, places[new]]).tobytes(),))
        last_landed = int(landed_at.max().astype("datetime64[ms]").astype(int))
        state.setTimeoutTimestamp(max(last_landed, state.getCurrentWatermarkMs()) + forget_days * 86_400_000)
        if len(checks):
            day = pd.Timestamp(key[1]).date()
            yield pd.DataFrame({"model": key[0], "day": day, "checked_at": checks, "snapshots": snapshots, "cells": added - snapshots})

    return rows.groupBy("model", "time").applyInPandasWithState(count, ADDED, SEEN, "append", GroupStateTimeout.EventTimeTimeout)


def day_revisions(added: DataFrame) -> DataFrame:
    """``(model, day, revision, checked_at, snapshots, cells)`` from all additions written so far.

    A day has one row per check at which its counts differed from those before, so
    the last one holds everything that has landed.
    """
    checks = added.groupBy("model", "day", "checked_at").agg(F.sum("snapshots").alias("snapshots"), F.sum("cells").alias("cells"))
    # One row per check that changed a day.
    so_far = Window.partitionBy("model", "day").orderBy("checked_at")
    return checks.select(
        "model", "day", F.row_number().over(so_far).alias("revision"), "checked_at", *(F.sum(c).over(so_far).alias(c) for c in ("snapshots", "cells"))
    )
