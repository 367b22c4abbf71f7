"""Geoelectric-field snapshots to daily dense fields.

Rows are GeoJSON features flattened to ``url, model, landed_at, feature_index,
coordinates, ex, ey, distance_nearest_station``; the snapshot time is the
``yyyyMMddTHHmmss`` in the URL and ``coordinates`` is ``[longitude, latitude]``.
A product is one model and UTC day, named ``yyyyMMdd_{model}``.

Dense fields are built from three small axis tables per product (times,
latitudes, longitudes) joined on the product key; resolved cells are then
joined onto that grid, so holes come out NULL without any per-cell Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import finite
from gridloom.functions.names import snapshot_time
from gridloom.session import stored

CELL = ["product", "valid_time", "latitude", "longitude"]


def product_name(valid_time: Column, model: Column) -> Column:
    return F.concat(F.date_format(valid_time, "yyyyMMdd"), F.lit("_"), model)


def with_position(rows: DataFrame) -> DataFrame:
    """Adds the snapshot time, longitude, latitude and product of each feature row."""
    t = snapshot_time("url")
    return rows.select(
        "*",
        t.alias("valid_time"),
        F.get(F.col("coordinates"), 0).alias("longitude"),
        F.get(F.col("coordinates"), 1).alias("latitude"),
        product_name(t, F.col("model")).alias("product"),
    )


def clean(rows: DataFrame) -> DataFrame:
    """Positioned rows with no missing time, position, Ex, Ey or distance (NaN counts as
    missing), exact repeats removed."""
    placed = with_position(rows).withColumn("ex", finite("ex").cast("float")).withColumn(
        "ey", finite("ey").cast("float")
    )
    needed = ["valid_time", "longitude", "latitude", "ex", "ey", "distance_nearest_station"]
    return placed.dropna(subset=needed).dropDuplicates()


def _issue() -> Column:
    """Of several values of a cell, the one that is largest in this order counts."""
    return F.struct("url", "feature_index")


def resolve_cells(cleaned: DataFrame, keys: list[str] = CELL) -> DataFrame:
    """One value per product, time and point: the row from the URL that sorts last wins
    (a reissued snapshot replaces the first issue), then the last feature in it."""
    # Repeats don't change a maximum, so Spark leaves out a removal of repeats right before it, with its shuffle.
    # That removal turns -0.0 into 0.0; adding 0.0 does the same.
    names = {"ex": "ex", "ey": "ey", "distance_nearest_station": "near"}
    values = [(F.col(c) + F.lit(0).cast("float")).alias(name) for c, name in names.items()]
    cells = cleaned.groupBy(*keys).agg(F.max(F.struct("url", "feature_index", *values)).alias("v"))
    return cells.select(*keys, "v.ex", "v.ey", "v.near")


def fields_at_points(cleaned: DataFrame, points: DataFrame) -> DataFrame:
    """The field at every position of ``points (latitude, longitude)`` in every snapshot of each model.

    Repeated positions count once.  A position without a field value has NULLs;
    latitudes and longitudes are never recombined into positions that aren't listed.
    """
    keys = ["model", "valid_time", "latitude", "longitude"]
    listed = points.select("latitude", "longitude").dropna().distinct()
    # Every position belongs to every snapshot, so the result itself has this size.
    grid = cleaned.select("model", "valid_time").distinct().crossJoin(listed)
    found = grid.join(resolve_cells(cleaned, keys), keys, "left")
    return found.select(product_name(F.col("valid_time"), F.col("model")).alias("product"), *keys, "ex", "ey")


def compare_models(cleaned: DataFrame, one: str = "1D", other: str = "3D") -> DataFrame:
    """Per point, two models over the snapshots in which both have a value there: mean and peak
    strength, the time of the first peak, and the root mean square of their vector difference."""
    pair = {}
    for m in (one, other):
        mine = F.col("model") == m
        pair[m] = F.max_by(F.when(mine, F.struct(*(F.col(c).cast("double").alias(c) for c in ("ex", "ey")))), F.when(mine, _issue()))
    shared = (
        cleaned.where(F.col("model").isin(one, other))
        .groupBy("valid_time", "longitude", "latitude")
        .agg(pair[one].alias("a"), pair[other].alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL")
    )
    off_x, off_y = F.col("b.ex") - F.col("a.ex"), F.col("b.ey") - F.col("a.ey")
    strengths = shared.select(
        "valid_time",
        "longitude",
        "latitude",
        *(F.sqrt(F.col(f"{s}.ex") * F.col(f"{s}.ex") + F.col(f"{s}.ey") * F.col(f"{s}.ey")).alias(s) for s in ("a", "b")),
        (off_x * off_x + off_y * off_y).alias("off"),
    )
    names = (("a", one.lower()), ("b", other.lower()))
    earliest = -F.unix_micros("valid_time")
    return strengths.groupBy("longitude", "latitude").agg(
        F.count("*").alias("snapshots"),
        *(F.avg(s).alias(f"mean_{m}") for s, m in names),
        *(F.max(s).alias(f"peak_{m}") for s, m in names),
        *(F.max_by("valid_time", F.struct(F.col(s), earliest)).alias(f"peak_{m}_time") for s, m in names),
        F.sqrt(F.avg("off")).alias("vector_rmse"),
    )


def dense_fields(cleaned: DataFrame) -> DataFrame:
    """Every observed time of a product times every latitude and longitude seen that day.

    ``near`` is the point's station distance at the product's first time (NULL
    when the point is absent then or the distance is unknown, -1);
    ``offset_seconds`` counts from that first time.
    """
    cells = resolve_cells(cleaned)
    times = cells.select("product", "valid_time").distinct()
    lats = cells.select("product", "latitude").distinct()
    lons = cells.select("product", "longitude").distinct()
    grid = times.join(lats, "product").join(lons, "product")
    first = times.groupBy("product").agg(F.min("valid_time").alias("first_time"))
    at_first = first.withColumnRenamed("first_time", "valid_time")
    near = cells.join(at_first, ["product", "valid_time"], "left_semi").select(
        "product", "latitude", "longitude", F.when(F.col("near") != -1, F.col("near")).alias("near")
    )
    dense = (
        grid.join(cells.drop("near"), CELL, "left")
        .join(first, "product")
        .join(near, ["product", "latitude", "longitude"], "left")
    )
    return dense.select(
        *CELL,
        "ex",
        "ey",
        "near",
        (F.unix_seconds("valid_time") - F.unix_seconds("first_time")).alias("offset_seconds"),
    )


def index_axes(rows: DataFrame) -> DataFrame:
    """Zero-based positions of each product's distinct snapshot times and (longitude, latitude) points."""
    placed = with_position(rows).filter(F.col("product").isNotNull())
    times = placed.select("product", "valid_time").distinct()
    points = placed.select("product", "longitude", "latitude").distinct()
    by_time = Window.partitionBy("product").orderBy("valid_time")
    by_point = Window.partitionBy("product").orderBy("longitude", "latitude")
    time_axis = times.select(
        "product",
        F.lit("time").alias("axis"),
        (F.row_number().over(by_time) - 1).cast("int").alias("position"),
        "valid_time",
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"),
    )
    point_axis = points.select(
        "product",
        F.lit("location").alias("axis"),
        (F.row_number().over(by_point) - 1).cast("int").alias("position"),
        F.lit(None).cast("timestamp").alias("valid_time"),
        "longitude",
        "latitude",
    )
    return time_axis.unionByName(point_axis)


def product_figures(rows: DataFrame) -> DataFrame:
    """Per daily product: distinct snapshot times, distinct points, filled cells and last landing.

    ``filled`` counts distinct (time, point) cells that keep values after ``clean``.
    """
    placed = with_position(rows).filter(F.col("product").isNotNull())
    seen = placed.groupBy("product").agg(
        F.count_distinct("valid_time").alias("times"),
        F.count_distinct("longitude", "latitude").alias("points"),
        F.max("landed_at").alias("last_landed"),
    )
    filled = (
        clean(rows)
        .groupBy("product")
        .agg(F.count_distinct("valid_time", "longitude", "latitude").alias("filled"))
    )
    return seen.join(filled, "product", "left").select(
        "product", "times", "points", F.coalesce("filled", F.lit(0)).alias("filled"), "last_landed"
    )


def missing_snapshots(rows: DataFrame, every: str = "30 minutes") -> DataFrame:
    """Per model, every snapshot slot of the UTC days it covers that has no row.

    Expected slots run from 00:00 of the model's first day to the last slot of
    its last day, one per ``every``; a slot is present when any feature row has
    that snapshot time.
    """
    placed = with_position(rows).filter(F.col("valid_time").isNotNull())
    present = placed.select("model", "valid_time").distinct()
    span = present.groupBy("model").agg(
        F.date_trunc("day", F.min("valid_time")).alias("first"),
        F.date_trunc("day", F.max("valid_time")).alias("last"),
    )
    stop = F.col("last") + F.expr("INTERVAL 1 DAY") - F.expr(f"INTERVAL {every}")
    expected = span.select("model", F.explode(F.sequence("first", stop, F.expr(f"INTERVAL {every}"))).alias("valid_time"))
    return expected.join(present, ["model", "valid_time"], "left_anti")


def storms(cleaned: DataFrame, threshold: float = 200.0, pause_hours: float = 2.0) -> DataFrame:
    """Runs of snapshots in which the field reached ``threshold`` (mV/km) at any point of a model.

    Snapshots of a storm follow each other after ``pause_hours`` at most.  On equal
    peaks the earliest counts, then the smallest longitude and latitude.
    """
    cells = resolve_cells(cleaned, ["model", "valid_time", "longitude", "latitude"])
    ex, ey = F.col("ex").cast("double"), F.col("ey").cast("double")
    strong = cells.select("model", "valid_time", "longitude", "latitude", F.sqrt(ex * ex + ey * ey).alias("strength")).where(F.col("strength") >= threshold)
    # Storms are found from the times of these cells and described by the cells, so these are stored once.
    strong = stored(strong, "strong-cells")
    # One row per strong snapshot, of which a model has 48 a day at most.
    in_order = Window.partitionBy("model").orderBy("valid_time")
    gap = F.unix_seconds("valid_time") - F.unix_seconds(F.lag("valid_time").over(in_order))
    begins = F.when(gap.isNull() | (gap > pause_hours * 3600), F.col("valid_time"))
    snapshots = strong.select("model", "valid_time").distinct().withColumn("begins", begins)
    snapshots = snapshots.withColumn("first_time", F.max("begins").over(in_order)).drop("begins")
    peak = F.min(F.struct((-F.col("strength")).alias("strength"), "valid_time", "longitude", "latitude"))
    found = strong.join(snapshots, ["model", "valid_time"]).groupBy("model", "first_time").agg(
        F.max("valid_time").alias("last_time"),
        F.count_distinct("valid_time").alias("snapshots"),
        F.count_distinct("longitude", "latitude").alias("points"),
        peak.alias("peak"),
    )
    place = [F.col("peak.valid_time").alias("peak_time"), "peak.longitude", "peak.latitude"]
    return found.select("model", "first_time", "last_time", "snapshots", "points", (-F.col("peak.strength")).alias("peak"), *place)
