"""Reanalysis (ERA5) table operators: conforming, delivery de-duplication,
merging of variable groups, the completeness gate and coding.

Rows are keyed by ``(valid_time, latitude, longitude)``; ``delivery`` names the
archive a row came from.  A valid time delivered twice keeps every row of the
delivery whose name sorts first, so cells of two deliveries never mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.codes import era5_codes, finite

GRID_KEY = ["valid_time", "latitude", "longitude"]
INSTANT_VALUES = ["t2m", "d2m", "u10", "v10", "u100", "v100", "tcc", "hcc", "mcc", "lcc", "z"]
ACCUM_VALUES = ["ssrd", "fdir"]
MAX_VALUES = ["fg10"]
RAW_VALUES = INSTANT_VALUES + ACCUM_VALUES + MAX_VALUES
CODE_COLUMNS = ["c102", "c104", "c106", "c107", "c119", "c110", "c120", "c121", "c136"]

# Named boxes as (north, west, south, east).
BOXES = {
    "CONUS": (58.0, -130.0, 24.0, -60.0),
    "Hawaii": (23.0, -161.0, 18.0, -154.0),
    "Texas": (37.0, -107.0, 25.0, -93.0),
    "California": (42.0, -125.0, 32.0, -114.0),
    "Florida": (31.0, -87.0, 24.0, -80.0),
    "Northeast": (48.0, -80.0, 40.0, -66.0),
}


def conform(instant: DataFrame) -> DataFrame:
    """Raw instant rows -> canonical observation schema, NaN as NULL, repeats kept."""
    return instant.select(
        F.lit("era5").alias("source"),
        F.col("valid_time").alias("run_time"),
        "valid_time",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("delivery").cast("string").alias("delivery"),
        *[finite(c).alias(c) for c in INSTANT_VALUES],
    )


def named_box(box: tuple[float, float, float, float] | str) -> tuple[float, float, float, float]:
    """The (north, west, south, east) bounds of a box given by name or bounds."""
    return BOXES[box] if isinstance(box, str) else tuple(box)


def in_box(box: tuple[float, float, float, float] | str) -> F.Column:
    """Predicate for a [north, west, south, east] box, edges included."""
    north, west, south, east = named_box(box)
    return F.col("latitude").between(south, north) & F.col("longitude").between(west, east)


def first_delivery(*tables: DataFrame) -> DataFrame:
    """Per valid_time, the delivery whose name sorts first among those holding it.

    Only two columns are scanned and the aggregate is partial on the map side
    (sort based, as the minimum is over text), so the result has one row per
    valid time and is small enough for Spark to broadcast where it is joined.
    """
    pairs = reduce(DataFrame.unionByName, [t.select("valid_time", "delivery") for t in tables])
    return pairs.groupBy("valid_time").agg(F.min("delivery").alias("delivery"))


def deliveries_held(*tables: DataFrame) -> DataFrame:
    """``(valid_time, first, last)``: the deliveries whose names sort first and last among those holding a time.

    Times and deliveries are reduced to their few distinct pairs before the text
    comparison, which needs a sort.
    """
    pairs = reduce(DataFrame.unionByName, [t.select("valid_time", "delivery") for t in tables])
    pairs = pairs.groupBy("valid_time", "delivery").agg(F.count("*").alias("rows"))
    return pairs.where("rows > 0").groupBy("valid_time").agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))


def keep_first_delivery(df: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows of ``df`` that belong to the winning delivery of their valid time."""
    return df.join(winners, ["valid_time", "delivery"], "left_semi")


def merge_groups(
    instant: DataFrame,
    accum: DataFrame,
    maximum: DataFrame,
    box: tuple[float, float, float, float] | str | None = None,
    latest: bool = False,
) -> DataFrame:
    """Instant, accumulated and maximum tables aligned on delivery and grid key.

    Each valid time keeps its first delivery, chosen over all rows of that time;
    a side without the cell gives NULLs.  ``box`` limits the cells (pushed to the
    Parquet scans) but not the choice of delivery.  ``latest`` takes the delivery
    whose name sorts last instead.

    The three sides are stacked and grouped on the key instead of being joined
    twice: one shuffle of the narrow, already de-duplicated rows, with a partial
    aggregate on the map side.  Each side holds a key at most once, so ``max``
    just picks that side's value; NaN becomes NULL first.
    """
    held = deliveries_held(instant, accum, maximum)
    winners = held.select("valid_time", F.col("last" if latest else "first").alias("delivery"))
    kept = keep_first_delivery(_stacked(instant, accum, maximum, box), winners)
    return kept.groupBy("delivery", *GRID_KEY).agg(*[F.max(c).alias(c) for c in RAW_VALUES])


def _stacked(instant: DataFrame, accum: DataFrame, maximum: DataFrame, box=None) -> DataFrame:
    """The rows of the three tables below each other, NaN as NULL, absent columns NULL."""
    where = in_box(box) if box is not None else F.lit(True)
    sides = [
        t.filter(where).select("delivery", *GRID_KEY, *[finite(c).alias(c) for c in cols])
        for t, cols in ((instant, INSTANT_VALUES), (accum, ACCUM_VALUES), (maximum, MAX_VALUES))
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)


def revised_days(instant: DataFrame, accum: DataFrame, maximum: DataFrame) -> DataFrame:
    """Days with hours delivered more than once, and how the last delivery changes their codes.

    Per such hour the delivery that products use, whose name sorts first, is
    compared with the one whose name sorts last.  Raw differences too small to
    alter a code don't count.
    """
    twice = deliveries_held(instant, accum, maximum).where("first < last")
    rows = _stacked(instant, accum, maximum).join(twice, "valid_time")
    sides = ("first", "last")
    points = rows.where(F.col("delivery").isin(F.col("first"), F.col("last"))).groupBy(*GRID_KEY).agg(
        *(F.max(F.when(F.col("delivery") == F.col(side), F.col(c))).alias(f"{side}_{c}") for side in sides for c in RAW_VALUES)
    )
    coded = {side: F.array(*era5_codes({c: F.col(f"{side}_{c}") for c in RAW_VALUES})).alias(side) for side in sides}
    cells = points.select("valid_time", *coded.values()).select("valid_time", F.inline(F.arrays_zip(*sides)))
    old, new = F.col("first"), F.col("last")
    days = cells.groupBy(F.to_date("valid_time").alias("day")).agg(
        F.count_distinct("valid_time").alias("hours"),
        F.count("*").alias("cells"),
        F.count_if(old != new).alias("changed"),
        F.count_if(old.isNull() & new.isNotNull()).alias("gained"),
        F.count_if(old.isNotNull() & new.isNull()).alias("lost"),
        F.max(F.abs(new - old)).cast("int").alias("max_change"),
    )
    return days.withColumn("rebuild", F.col("changed") + F.col("gained") + F.col("lost") > 0)


def quantize(merged: DataFrame, product: F.Column) -> DataFrame:
    """Coded rows: product name, grid key and the nine reanalysis codes."""
    return merged.select(product.alias("product"), *GRID_KEY, *era5_codes())


def drop_empty_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop a valid time only when every listed column at every location is NULL."""
    any_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    live = df.groupBy("valid_time").agg(F.bool_or(any_value).alias("live")).filter("live")
    return df.join(live.select("valid_time"), "valid_time", "left_semi")


def complete_days(merged: DataFrame, columns: list[str]) -> DataFrame:
    """UTC days whose box holds 24 hours times all its points with no missing raw value.

    ``merged`` holds one row per grid cell (after delivery de-duplication).  The
    point count is a scalar subquery; the per-day aggregate is partial on the map
    side, so no day is ever gathered into one task.  Returns
    ``day, rows, missing, expected, passed``.
    """
    points = merged.select("latitude", "longitude").distinct().agg(F.count("*")).scalar()
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    per_day = merged.groupBy(F.to_date("valid_time").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(any_null).alias("missing"),
    )
    expected = (points * F.lit(24)).cast("bigint")
    return per_day.select(
        "day",
        "rows",
        "missing",
        expected.alias("expected"),
        ((F.col("rows") == expected) & (F.col("missing") == 0)).alias("passed"),
    )
