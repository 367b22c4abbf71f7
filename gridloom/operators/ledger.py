"""Period ledgers: the latest record per period, what is still pending, summaries
and expected calendars.

A ledger is an append-only table ``series, period, status, attempt, recorded_at``
in which a larger ``attempt`` is a later try.  Exact repeated lines (a record
logged twice) count once.  A series is ``source/region``; its name decides the
period step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["series", "period", "status", "attempt", "recorded_at"]

# Period step and first expected period of each series, by series name.
# Steps: 'day', 'month' or '6 hours'.  Series not listed have no schedule.
SCHEDULES = [
    ("era5/", "day", "2024-02-26 00:00:00"),
    ("efield/", "day", "2024-02-26 00:00:00"),
    ("hrrr_history/TX", "day", "2024-02-26 00:00:00"),
    ("hrrr_history/CONUS", "month", "2024-02-01 00:00:00"),
    ("hrrr_forecast/CONUS", "day", "2024-02-26 12:00:00"),
    ("gfs/NorthAmerica", "6 hours", "2024-03-31 00:00:00"),
]

STEP_INTERVALS = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "6 hours": "INTERVAL 6 HOURS"}


def _matches(series: Column, prefix: str) -> Column:
    return series.startswith(prefix) if prefix.endswith("/") else series == prefix


def period_step(series: Column) -> Column:
    """The step name of a series; NULL when it has none."""
    expr = F.lit(None).cast("string")
    for prefix, step, _ in reversed(SCHEDULES):
        expr = F.when(_matches(series, prefix), F.lit(step)).otherwise(expr)
    return expr


def schedule_start(series: Column) -> Column:
    expr = F.lit(None).cast("timestamp")
    for prefix, _, start in reversed(SCHEDULES):
        expr = F.when(_matches(series, prefix), F.to_timestamp(F.lit(start))).otherwise(expr)
    return expr


def periods_between(start: Column, stop: Column, step: Column) -> Column:
    """Array of period starts from ``start`` to ``stop`` inclusive, by the step name.

    A stop before its start raises an error inside the job instead of giving
    an empty or backwards range.
    """
    checked_stop = F.when(
        stop < start, F.raise_error(F.concat(F.lit("range end precedes its start: "), stop.cast("string")))
    ).otherwise(stop)
    seq = F.lit(None).cast("array<timestamp>")
    for name, interval in STEP_INTERVALS.items():
        seq = F.when(step == name, F.sequence(start, checked_stop, F.expr(interval))).otherwise(seq)
    return seq


def latest_records(ledger: DataFrame) -> DataFrame:
    """One row per series and period: the record with the largest attempt.

    ``max_by`` is a declarative aggregate, so each map task sends at most one
    record per period into the shuffle, however many retries a period has.
    """
    rec = F.struct("status", "attempt", "recorded_at")
    latest = ledger.groupBy("series", "period").agg(F.max_by(rec, F.col("attempt")).alias("r"))
    return latest.select("series", "period", "r.status", "r.attempt", "r.recorded_at")


def append_records(ledger_path: str, records: DataFrame) -> None:
    """Append attempt records to the ledger table at ``ledger_path``."""
    records.select(*LEDGER_COLUMNS).write.mode("append").parquet(ledger_path)


def pending_periods(ledger: DataFrame, as_of="2024-04-06") -> DataFrame:
    """Expected periods of each ledger series, before ``as_of``, with no successful record."""
    as_of_ts = F.lit(dt.datetime.combine(dt.date.fromisoformat(str(as_of)), dt.time(), tzinfo=dt.timezone.utc))
    series = ledger.select("series").distinct().filter(period_step(F.col("series")).isNotNull())
    start = schedule_start(F.col("series"))
    stop = as_of_ts - F.expr("INTERVAL 1 MICROSECOND")
    expected = series.select(
        "series",
        F.explode(
            F.when(stop >= start, periods_between(start, stop, period_step(F.col("series"))))
        ).alias("period"),
    )
    done = ledger.filter(F.col("status")).select("series", "period")
    return expected.join(done, ["series", "period"], "left_anti")


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per series: periods, succeeded and failed by latest record, distinct attempts, first and last period.

    Each attempt id belongs to one record, so distinct attempts per series is the
    sum of distinct attempts per period; both levels aggregate partially.
    """
    per_period = ledger.groupBy("series", "period").agg(
        F.max_by("status", "attempt").alias("status"),
        F.count_distinct("attempt").alias("attempts"),
    )
    return per_period.groupBy("series").agg(
        F.count("*").alias("periods"),
        F.count_if(F.col("status")).alias("succeeded"),
        F.count_if(~F.col("status")).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def expand_calendar(ranges: DataFrame) -> DataFrame:
    """Rows ``series, first, last`` -> one row per series and period start, by the series' step."""
    step = period_step(F.col("series"))
    return ranges.filter(step.isNotNull()).select(
        "series", F.explode(periods_between(F.col("first"), F.col("last"), step)).alias("period")
    )


def ledger_ranges(ledger: DataFrame) -> DataFrame:
    """Per series, the first and last period recorded."""
    return ledger.groupBy("series").agg(F.min("period").alias("first"), F.max("period").alias("last"))
