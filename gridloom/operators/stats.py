"""Quality and climate statistics over decoded product values.

Exact medians use the fact that product values come from one-byte codes: a
variable has at most 255 distinct values (a difference of two at most 509, a
ratio of two at most 65,025).  The values are first reduced to a histogram with
a partial aggregate, and the median is read from the cumulative counts of that
bounded histogram, so it stays exact at any data size and no task ever holds
the raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASONS = [("DJF", (12, 1, 2)), ("MAM", (3, 4, 5)), ("JJA", (6, 7, 8)), ("SON", (9, 10, 11))]


def histogram(df: DataFrame, value: str) -> DataFrame:
    """``value, n``: how often each non-null value occurs."""
    return df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("n"))


def summary_from_histogram(hist: DataFrame, value: str, prefix: str) -> DataFrame:
    """One row: n, min, max, mean and exact median of a bounded histogram.

    The median is the mean of the values at positions floor((n+1)/2) and
    floor(n/2)+1 of the sorted values; both are found from running counts.
    """
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = hist.select(
        value,
        "n",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(everything).alias("total"),
    )
    lower = F.floor((F.col("total") + 1) / 2)
    upper = F.floor(F.col("total") / 2) + 1
    v = F.col(value)
    return cum.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.min(v).cast("double").alias(f"min_{prefix}"),
        F.max(v).cast("double").alias(f"max_{prefix}"),
        (F.sum(v * F.col("n")) / F.sum("n")).cast("double").alias(f"mean_{prefix}"),
        ((F.min(F.when(F.col("cum") >= lower, v)) + F.min(F.when(F.col("cum") >= upper, v))) / 2)
        .cast("double")
        .alias(f"median_{prefix}"),
    )


def location_stats(obs: DataFrame, value: str) -> DataFrame:
    """Per location with at least one value: n, min, max, mean, population deviation."""
    v = F.col(value)
    return (
        obs.filter(v.isNotNull())
        .groupBy("latitude", "longitude")
        .agg(
            F.count("*").alias("n"),
            F.min(v).alias("min_f"),
            F.max(v).alias("max_f"),
            F.avg(v).alias("mean_f"),
            F.stddev_pop(v).alias("std_f"),
        )
    )


def climate_zones(per_location: DataFrame) -> DataFrame:
    """Coastal (mean 70-80 inclusive) and mountain (mean below 60) zones of locations."""
    mean = F.col("mean_f")
    zone = F.when((mean >= 70) & (mean <= 80), "coastal").when(mean < 60, "mountain")
    return (
        per_location.withColumn("zone", zone)
        .filter(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(
            F.count("*").alias("locations"),
            F.min("min_f").alias("lowest_min"),
            F.max("max_f").alias("highest_max"),
            F.avg("mean_f").alias("mean_of_means"),
        )
    )


def _basic(v: Column) -> list[Column]:
    return [F.count(v).alias("n"), F.min(v).alias("min_f"), F.max(v).alias("max_f"), F.avg(v).alias("mean_f")]


def yearly_stats(obs: DataFrame, value: str) -> DataFrame:
    v = F.col(value)
    return obs.filter(v.isNotNull()).groupBy(F.year("valid_time").alias("year")).agg(*_basic(v))


def season_of(ts: Column) -> Column:
    month = F.month(ts)
    expr = F.lit(None).cast("string")
    for name, months in reversed(SEASONS):
        expr = F.when(month.isin(*months), F.lit(name)).otherwise(expr)
    return expr


def seasonal_stats(obs: DataFrame, value: str) -> DataFrame:
    v = F.col(value)
    return obs.filter(v.isNotNull()).groupBy(season_of(F.col("valid_time")).alias("season")).agg(*_basic(v))


def _top(df: DataFrame, kind: str, value: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a per-partition top-k merged once, then ranked."""
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(kind).alias("kind"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "latitude",
        "longitude",
        F.col(value).alias("value_f"),
    )


def extreme_locations(per_location: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` coldest locations by minimum and the ``k`` hottest by maximum; ties by position."""
    cold = _top(per_location, "cold", "min_f", [F.col("min_f").asc(), F.col("latitude"), F.col("longitude")], k)
    hot = _top(per_location, "hot", "max_f", [F.col("max_f").desc(), F.col("latitude"), F.col("longitude")], k)
    return cold.unionByName(hot)


def both_irradiances(obs: DataFrame) -> DataFrame:
    """Cells with both global (``ghi``) and direct (``dhi``) irradiance present."""
    return obs.filter(F.col("ghi").isNotNull() & F.col("dhi").isNotNull())


def irradiance_violations(obs: DataFrame) -> DataFrame:
    """Cells where direct exceeds global: count, share, mean and max excess, in one pass."""
    cells = both_irradiances(obs)
    excess = F.col("dhi") - F.col("ghi")
    over = excess > 0
    agg = cells.agg(
        F.count("*").alias("cells"),
        F.count_if(over).alias("violations"),
        F.avg(F.when(over, excess)).alias("mean_excess"),
        F.max(F.when(over, excess)).alias("max_excess"),
    )
    return agg.select(
        "cells",
        "violations",
        F.try_divide(F.col("violations") * F.lit(100.0), F.col("cells")).alias("pct"),
        "mean_excess",
        "max_excess",
    )


def irradiance_difference(obs: DataFrame) -> DataFrame:
    """n, min, max, mean and exact median of global minus direct."""
    d = both_irradiances(obs).select((F.col("ghi") - F.col("dhi")).alias("d"))
    return summary_from_histogram(histogram(d, "d"), "d", "d")


def patterns() -> list[tuple[str, Column]]:
    """The three irradiance classes; a cell may fall in several."""
    ghi, dhi = F.col("ghi"), F.col("dhi")
    return [
        ("near_equal", F.abs(ghi - dhi) < 1),
        ("direct_zero", (dhi == 0) & (ghi > 10)),
        ("both_dark", (ghi < 1) & (dhi < 1)),
    ]


def irradiance_patterns(obs: DataFrame) -> DataFrame:
    """Counts and shares of three overlapping classes, from one aggregate pass."""
    cells = both_irradiances(obs)
    classes = patterns()
    wide = cells.agg(
        F.count("*").alias("all_cells"), *[F.count_if(cond).alias(name) for name, cond in classes]
    )
    entries = F.array(
        *[F.struct(F.lit(name).alias("pattern"), F.col(name).alias("cells")) for name, _ in classes]
    )
    long = wide.select("all_cells", F.inline(entries))
    return long.select(
        "pattern", "cells", F.try_divide(F.col("cells") * F.lit(100.0), F.col("all_cells")).alias("pct")
    )


def daytime_ratio(obs: DataFrame) -> DataFrame:
    """n, mean and exact median of direct / global where global exceeds 50 W/m2."""
    ratio = both_irradiances(obs).filter(F.col("ghi") > 50).select((F.col("dhi") / F.col("ghi")).alias("r"))
    s = summary_from_histogram(histogram(ratio, "r"), "r", "ratio")
    return s.select("n", F.col("mean_ratio"), F.col("median_ratio"))


def worst_violation(obs: DataFrame) -> DataFrame:
    """The cell with the largest direct - global excess; earliest time, path, station win ties."""
    cells = both_irradiances(obs).withColumn("excess", F.col("dhi") - F.col("ghi")).filter(F.col("excess") > 0)
    order = [F.col("excess").desc(), F.col("valid_time"), F.col("path"), F.col("station")]
    return cells.orderBy(*order).limit(1).select(
        "path",
        "valid_time",
        "station",
        "latitude",
        "longitude",
        F.col("ghi").alias("global_wm2"),
        F.col("dhi").alias("direct_wm2"),
        "excess",
    )


def efield_point_summary(cells: DataFrame) -> DataFrame:
    """Per file and point: mean, population deviation, min, max of Ex and Ey, count of valid Ex."""
    aggs = []
    for c in ("ex", "ey"):
        v = F.col(c).cast("double")
        aggs += [
            F.avg(v).alias(f"{c}_mean"),
            F.stddev_pop(v).alias(f"{c}_std"),
            F.min(v).alias(f"{c}_min"),
            F.max(v).alias(f"{c}_max"),
        ]
    return cells.groupBy("path", "point", "longitude", "latitude").agg(*aggs, F.count("ex").alias("valid_ex"))


def efield_file_profile(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Per valid file: dimensions, point box, and each component's range, mean and missing share."""
    aggs = []
    for c in ("ex", "ey"):
        v = F.col(c).cast("double")
        aggs += [
            F.min(v).alias(f"{c}_min"),
            F.max(v).alias(f"{c}_max"),
            F.avg(v).alias(f"{c}_mean"),
            F.count_if(F.col(c).isNull()).alias(f"{c}_missing"),
        ]
    per_file = cells.groupBy("path").agg(*aggs)
    files = catalog.filter("valid").select(
        "path",
        "times",
        F.col("locations").alias("points"),
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
    )
    joined = files.join(per_file, "path", "left")
    size = F.col("times").cast("double") * F.col("points")
    out = [
        "path",
        "times",
        "points",
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
    ]
    for c in ("ex", "ey"):
        out += [
            f"{c}_min",
            f"{c}_max",
            f"{c}_mean",
            F.try_divide(F.col(f"{c}_missing") * F.lit(100.0), size).alias(f"{c}_missing_pct"),
        ]
    return joined.select(*out)
