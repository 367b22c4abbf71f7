"""Forecast messages (long form, one row per file, message and grid point) to
coded forecast products.

Profiles name the messages each product keeps; ``pivot_fields`` turns the kept
messages into one wide row per run, valid time and point with a conditional
aggregate (NaN becomes NULL first, and exact repeats of a message do not change
a ``max``).  Product membership is a column expression, so every run, day or
month of an archive is coded by one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import finite, gfs_codes, hrrr_codes
from gridloom.functions.names import signed_longitude, who_am_i
from gridloom.operators.stations import subset_region

# Kept messages per profile: output column -> (variable, level_type, level, step_type or None).
GFS_FIELDS = {
    "TMP": ("TMP", "heightAboveGround", 2, None),
    "DPT": ("DPT", "heightAboveGround", 2, None),
    "U10": ("UGRD", "heightAboveGround", 10, None),
    "V10": ("VGRD", "heightAboveGround", 10, None),
    "U100": ("UGRD", "heightAboveGround", 100, None),
    "V100": ("VGRD", "heightAboveGround", 100, None),
    "TCDC": ("TCDC", "atmosphere", 0, "instant"),
}
HRRR_FIELDS = {
    "TMP": ("TMP", "heightAboveGround", 2, None),
    "DPT": ("DPT", "heightAboveGround", 2, None),
    "U10": ("UGRD", "heightAboveGround", 10, None),
    "V10": ("VGRD", "heightAboveGround", 10, None),
    "U80": ("UGRD", "heightAboveGround", 80, None),
    "V80": ("VGRD", "heightAboveGround", 80, None),
    "GUST": ("GUST", "surface", 0, None),
    "DSWRF": ("DSWRF", "surface", 0, None),
    "PRATE": ("PRATE", "surface", 0, None),
    "CPOFP": ("CPOFP", "surface", 0, None),
    "TCDC": ("TCDC", "atmosphere", 0, None),
    "SMOKE": ("unknown", "atmosphere", 0, None),  # column smoke arrives without a name
}

GFS_CODES = ["c102", "c104", "c106", "c107", "c119", "c110", "c120", "c121"]
HRRR_CODES = ["c102", "c104", "c106", "c107", "c119", "c112", "c120", "c136", "c151", "c150", "c122"]

# Forecast lead hours: GFS 0-120 hourly then 123-384 every 3 h; HRRR 12Z runs 1-48, others 1.
GFS_LEADS = list(range(0, 121)) + list(range(123, 385, 3))
HRRR_LONG_LEADS = list(range(1, 49))
HRRR_LONG_RUN_HOUR = 12


def _field_match(spec: tuple[str, str, int, str | None]) -> Column:
    var, level_type, level, step = spec
    cond = (F.col("variable") == var) & (F.col("level_type") == level_type) & (F.col("level") == level)
    if step is not None:
        cond = cond & (F.col("step_type") == step)
    return cond


def select_fields(messages: DataFrame, fields: dict) -> DataFrame:
    """Messages of the wanted variable and level pairs (an OR of equalities, pushed to the scan)."""
    return messages.filter(reduce(lambda a, b: a | b, [_field_match(s) for s in fields.values()]))


def wanted_messages(messages: DataFrame) -> DataFrame:
    """Messages that the products of their source need; cloud cover counts at an instant only."""
    instant = (F.col("variable") != "TCDC") | (F.col("step_type") == "instant")
    of = {source: reduce(lambda a, b: a | b, map(_field_match, fields.values())) for source, fields in (("gfs", GFS_FIELDS), ("hrrr", HRRR_FIELDS))}
    return messages.filter(instant & reduce(lambda a, b: a | b, [(F.col("source") == source) & match for source, match in of.items()]))


def pivot_fields(messages: DataFrame, fields: dict, keys: list[str], carry: list[str] = ()) -> DataFrame:
    """One row per key with one column per field; a missing message gives NULL.

    Only messages of the wanted fields are read (the filter reaches the scan).  The
    aggregate is partial on the map side: each task reduces the messages of a point
    and time to one row before the shuffle.

    ``carry`` columns (such as coordinates of a y/x point) are constant per key
    and are kept with ``max``.
    """
    aggs = [F.max(F.when(_field_match(spec), finite("value"))).alias(name) for name, spec in fields.items()]
    aggs += [F.max(c).alias(c) for c in carry]
    return select_fields(messages, fields).groupBy(*keys).agg(*aggs)


def run_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def gfs_products(messages: DataFrame) -> DataFrame:
    """Coded global forecast rows, one product per run, on signed longitudes."""
    gfs = messages.filter(F.col("source") == "gfs")
    wide = pivot_fields(gfs, GFS_FIELDS, ["run_time", "valid_time", "latitude", "longitude"])
    lon = signed_longitude("longitude")
    return wide.select(
        F.concat(F.lit("Forecast_NorthAmerica_Run"), run_label(F.col("run_time")), F.lit("Z")).alias("product"),
        "run_time",
        "valid_time",
        "latitude",
        lon.alias("longitude"),
        who_am_i(F.col("latitude"), lon).alias("who_am_i"),
        *gfs_codes(),
    )


def hrrr_wide(messages: DataFrame) -> DataFrame:
    """HRRR messages pivoted to one row per run, valid time and position.

    A point is told by its position, as its y and x may be missing in some messages.
    """
    hrrr = messages.filter(F.col("source") == "hrrr")
    return pivot_fields(hrrr, HRRR_FIELDS, ["run_time", "valid_time", "latitude", "longitude"], ["y", "x"])


def hrrr_forecast_products(messages: DataFrame, region: str = "CONUS") -> DataFrame:
    """Coded regional forecasts: leads 1-48 of every 12Z run, one product per run."""
    long_runs = messages.filter(
        (F.hour("run_time") == HRRR_LONG_RUN_HOUR) & F.col("lead_hours").between(1, 48)
    )
    wide = hrrr_wide(long_runs)
    name = F.concat(
        F.date_format("run_time", "yyyy-MM-dd"), F.lit(f"T{HRRR_LONG_RUN_HOUR}Z_sfc_48_{region}")
    )
    return wide.select(
        name.alias("product"),
        "run_time",
        "valid_time",
        "y",
        "x",
        "latitude",
        signed_longitude("longitude").alias("longitude"),
        *hrrr_codes(),
    )


def history_products(valid_time: Column, period: str, region: str | Column) -> Column:
    """Array of products a valid time belongs to.

    Day ``{region}_yyyy_MM_dd`` holds 01:00 of the day to 00:00 of the next day.
    Month ``{region}yyyy_MM`` holds 00:00 of the 1st to 00:00 of the next 1st, so
    that shared hour is in both months.
    """
    if period == "day":
        day = valid_time - F.expr("INTERVAL 1 HOUR")
        return F.array(F.concat(F.lit(region), F.lit("_"), F.date_format(day, "yyyy_MM_dd")))
    if period == "month":
        this = F.concat(F.lit(region), F.date_format(valid_time, "yyyy_MM"))
        first_hour = (F.dayofmonth(valid_time) == 1) & (F.date_trunc("hour", valid_time) == valid_time) & (
            F.hour(valid_time) == 0
        )
        before = F.concat(F.lit(region), F.date_format(F.add_months(valid_time, -1), "yyyy_MM"))
        return F.when(first_hour, F.array(this, before)).otherwise(F.array(this))
    raise ValueError(f"period must be 'day' or 'month', not {period!r}")


def hrrr_history_products(
    messages: DataFrame, points: DataFrame, period: str = "day", region: str = "CONUS", label: str | None = None
) -> DataFrame:
    """Lead 1 of every hourly run stitched into daily or monthly coded products.

    For a region other than CONUS, only grid points whose trimmed region equals
    it are kept (a semi join on y and x against the point table).  Products are
    named with ``label`` (default: the region), e.g. region ``Texas`` with label
    ``TX`` gives ``TX_yyyy_MM_dd``.
    """
    wide = hrrr_wide(messages.filter(F.col("lead_hours") == 1))
    wide = subset_region(wide, points.filter(F.col("grid") == "hrrr"), region)
    products = wide.select(
        F.explode(history_products(F.col("valid_time"), period, label or region)).alias("product"),
        "valid_time",
        "y",
        "x",
        "latitude",
        signed_longitude("longitude").alias("longitude"),
        *hrrr_codes(),
    )
    return products


def regional_months(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Monthly coded history of every region and of the whole grid (``CONUS``), in one plan.

    Each point is coded once and then belongs to the products of its regions; so
    the codes of a region equal those of the whole grid.  Messages without a grid
    point are left out.
    """
    regions = (
        points.where((F.col("grid") == "hrrr") & F.col("y").isNotNull() & F.col("x").isNotNull())
        .groupBy("y", "x")
        .agg(F.collect_set(F.trim("region")).alias("regions"))
        .withColumn("regions", F.array_union(F.array(F.lit("CONUS")), F.filter("regions", lambda r: r != "")))
    )
    wide = hrrr_wide(messages.where(F.col("lead_hours") == 1)).join(regions, ["y", "x"])
    one = wide.select("valid_time", "y", "x", "latitude", signed_longitude("longitude").alias("longitude"), *hrrr_codes(), F.explode("regions").alias("region"))
    return one.withColumn("product", F.explode(history_products(F.col("valid_time"), "month", F.col("region")))).drop("region")


def lead_schedule(source: Column, run_time: Column) -> Column:
    """Expected lead hours of a run."""
    gfs = F.array(*[F.lit(h) for h in GFS_LEADS])
    long_run = F.array(*[F.lit(h) for h in HRRR_LONG_LEADS])
    return (
        F.when(source == "gfs", gfs)
        .when((source == "hrrr") & (F.hour(run_time) == HRRR_LONG_RUN_HOUR), long_run)
        .when(source == "hrrr", F.array(F.lit(1)))
    )


def expand_leads(messages: DataFrame) -> DataFrame:
    """Every run's expected valid times, flagged present when any message has that lead."""
    runs = messages.select("source", "run_time").distinct()
    expected = runs.select(
        "source", "run_time", F.explode(lead_schedule(F.col("source"), F.col("run_time"))).alias("lead_hours")
    )
    seen = messages.select("source", "run_time", "lead_hours").distinct().withColumn("present", F.lit(True))
    joined = expected.join(seen, ["source", "run_time", "lead_hours"], "left")
    return joined.select(
        "source",
        "run_time",
        F.col("lead_hours").cast("int").alias("lead_hours"),
        (F.col("run_time") + F.make_interval(hours=F.col("lead_hours"))).alias("valid_time"),
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
    )


def canonical_order(messages: DataFrame) -> DataFrame:
    """Product order of each run's (valid time, point) entries, as a 1-based ``seq``.

    GFS orders points by their ``who_am_i`` string, HRRR by y then x; points with
    a NaN coordinate, and HRRR points that lack y or x, come last in their time
    slice, by latitude and longitude.  Entries are ranked inside each time slice, and each slice is offset by the number of
    entries in the run's earlier slices (a running sum over the small table of
    slice sizes), so no task sorts a whole run.
    """
    lon = signed_longitude("longitude")
    entry = ["source", "run_time", "valid_time", "latitude", "longitude"]
    entries = messages.groupBy(*entry).agg(F.max("y").alias("y"), F.max("x").alias("x"))
    is_gfs = F.col("source") == "gfs"
    off_grid = ~is_gfs & (F.col("y").isNull() | F.col("x").isNull())
    unplaced = F.isnan("latitude") | F.isnan("longitude") | off_grid
    placed = [F.when(~unplaced & is_gfs, who_am_i(F.col("latitude"), lon)), *(F.when(~unplaced & ~is_gfs, F.col(c)) for c in ("y", "x"))]
    order = [unplaced, *placed, "latitude", "longitude"]
    in_slice = Window.partitionBy("source", "run_time", "valid_time").orderBy(*order)
    ranked = entries.withColumn("pos", F.row_number().over(in_slice))
    sizes = entries.groupBy("source", "run_time", "valid_time").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source", "run_time").orderBy("valid_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "source", "run_time", "valid_time", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return ranked.join(offsets, ["source", "run_time", "valid_time"]).select(
        "source",
        "run_time",
        "valid_time",
        "latitude",
        "longitude",
        "y",
        "x",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("seq"),
    )


def product_extent(products: DataFrame, location: list[str]) -> DataFrame:
    """Per product: first and last valid time, time and location counts, and the box."""
    return products.groupBy("product").agg(
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count_distinct("valid_time").alias("times"),
        F.count_distinct(*location).alias("locations"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def run_completeness(messages: DataFrame) -> DataFrame:
    """Per forecast run: expected leads, leads present, leads missing, and whether it is complete."""
    leads = expand_leads(messages)
    return leads.groupBy("source", "run_time").agg(
        F.count("*").alias("expected"),
        F.count_if("present").alias("present"),
        F.count_if(~F.col("present")).alias("missing"),
        F.bool_and("present").alias("complete"),
    )


# Canonical raw column of each pivoted message column, per profile.
RAW_NAMES = {
    "gfs": {"TMP": "t2m", "DPT": "d2m", "U10": "u10", "V10": "v10", "U100": "u100", "V100": "v100", "TCDC": "tcc"},
    "hrrr": {
        "TMP": "t2m",
        "DPT": "d2m",
        "U10": "u10",
        "V10": "v10",
        "U80": "u",
        "V80": "v",
        "GUST": "gust",
        "TCDC": "tcc",
        "DSWRF": "sdswrf",
        "PRATE": "prate",
        "CPOFP": "cpofp",
        "SMOKE": "colmd",
    },
}


def conform_messages(messages: DataFrame, profile: str) -> DataFrame:
    """Forecast messages as a raw observation table in source units: one row per run,
    valid time and point, canonical column names, signed longitudes, NaN as NULL."""
    if profile == "gfs":
        wide = pivot_fields(messages.filter(F.col("source") == "gfs"), GFS_FIELDS, ["run_time", "valid_time", "latitude", "longitude"])
        keys = [F.lit("gfs").alias("source"), "run_time", "valid_time", "latitude", signed_longitude("longitude").alias("longitude")]
    elif profile == "hrrr":
        wide = hrrr_wide(messages)
        keys = [
            F.lit("hrrr").alias("source"),
            "run_time",
            "valid_time",
            "y",
            "x",
            "latitude",
            signed_longitude("longitude").alias("longitude"),
        ]
    else:
        raise ValueError(f"profile must be 'gfs' or 'hrrr', not {profile!r}")
    return wide.select(*keys, *[F.col(src).alias(dst) for src, dst in RAW_NAMES[profile].items()])


def location_order(profile: str) -> list[Column]:
    """How products of a profile order their locations."""
    if profile == "era5":
        return [F.col("latitude"), F.col("longitude")]
    if profile == "gfs":
        return [who_am_i(F.col("latitude"), signed_longitude("longitude"))]
    if profile == "hrrr":
        return [F.col("y").asc_nulls_last(), F.col("x").asc_nulls_last()]
    if profile == "field":
        return [F.col("longitude"), F.col("latitude")]
    raise ValueError(f"unknown profile {profile!r}")


def sort_canonical(df: DataFrame, profile: str, time: str = "valid_time") -> DataFrame:
    """Rows in product order: time, then location by profile.

    A global sort: Spark samples the keys, range-partitions the rows and sorts
    each partition, so the output is ordered across partitions without any task
    holding more than its range.
    """
    return df.orderBy(F.col(time), *location_order(profile))
