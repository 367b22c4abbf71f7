"""Weather as one wide table in the units power studies use, with each point's place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.codes import finite, speed
from gridloom.functions.names import signed_longitude
from gridloom.operators import derive
from gridloom.operators import forecast as fc
from gridloom.operators.reanalysis import first_delivery, keep_first_delivery, merge_groups
from gridloom.operators.stations import attach_stations
from gridloom.session import read_table

PLACE = ("location_id", "region", "country2")


def places(points: DataFrame) -> DataFrame:
    """One place per grid and position; of several points the one with the smallest id."""
    place = F.struct(F.trim("region").alias("region"), F.trim("country2").alias("country2"))
    found = points.groupBy("grid", "latitude", "longitude").agg(F.min("location_id").alias("location_id"), F.min_by(place, "location_id").alias("p"))
    return found.select("grid", "latitude", "longitude", "location_id", "p.region", "p.country2")


def reanalysis_observations(spark: SparkSession, root: str) -> DataFrame:
    """Hourly reanalysis per grid point: temperatures, winds, cloud and irradiance, unrounded.

    Each hour comes from its first delivery; a missing input gives NULL.
    """
    merged = merge_groups(*(read_table(spark, root, t) for t in ("era5_instant", "era5_accum", "era5_max")))
    era5 = places(read_table(spark, root, "grid_points").where(F.col("grid") == "era5")).drop("grid")
    return attach_stations(derive.with_physical(merged, "era5"), era5).select(
        "valid_time",
        "latitude",
        "longitude",
        *PLACE,
        F.col("temp_F_2m").alias("temp_f"),
        F.col("dewpoint_F_2m").alias("dewpoint_f"),
        "wind_speed_10m_mph",
        F.col("wind_direction_10m_deg").alias("wind_direction_deg"),
        "wind_speed_100m_mph",
        F.col("wind_gust_surface_mph").alias("gust_mph"),
        F.col("total_cloud_cover_percent").alias("cloud_cover_percent"),
        F.col("global_horizontal_irradiance_wm2").alias("global_irradiance_wm2"),
        F.col("direct_horizontal_irradiance_wm2").alias("direct_irradiance_wm2"),
    )


QUANTITIES = ("temperature", "dewpoint", "wind_speed")


def _compared(spark: SparkSession, root: str, keys: list[str], how: str) -> DataFrame:
    """Forecasts by ``keys`` and position, with a column ``<quantity>`` (K, m/s) and ``true_<quantity>`` each.

    The truth is the reanalysis of the same time at the nearest quarter degree.
    """
    fields = {name: fc.GFS_FIELDS[name] for name in ("TMP", "DPT", "U10", "V10")}
    wanted = fc.select_fields(read_table(spark, root, "grib_messages"), fields)
    forecasts = fc.pivot_fields(wanted, fields, [*keys, "valid_time", "latitude", "longitude"])

    def nearest(degrees: Column) -> Column:
        return F.floor(degrees * 4 + 0.5) / 4

    instant = read_table(spark, root, "era5_instant").select("delivery", "valid_time", "latitude", "longitude", "t2m", "d2m", "u10", "v10")
    truth = keep_first_delivery(instant, first_delivery(instant)).select(
        "valid_time",
        F.col("latitude").alias("near_latitude"),
        F.col("longitude").alias("near_longitude"),
        finite("t2m").alias("true_temperature"),
        finite("d2m").alias("true_dewpoint"),
        speed(finite("u10"), finite("v10")).alias("true_wind_speed"),
    )
    placed = forecasts.select(
        *keys,
        "valid_time",
        "latitude",
        "longitude",
        nearest(F.col("latitude")).alias("near_latitude"),
        nearest(signed_longitude("longitude")).alias("near_longitude"),
        F.col("TMP").alias("temperature"),
        F.col("DPT").alias("dewpoint"),
        speed(F.col("U10"), F.col("V10")).alias("wind_speed"),
    )
    return placed.join(truth, ["valid_time", "near_latitude", "near_longitude"], how)


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors against reanalysis per source, lead time and quantity, in K and m/s.

    A forecast is compared at its valid time with the reanalysis of the nearest
    quarter degree; pairs with either side missing are left out.
    """
    met = _compared(spark, root, ["source", "run_time", "lead_hours"], "inner")
    off = (F.struct(F.lit(q).alias("quantity"), (F.col(q) - F.col(f"true_{q}")).alias("off")) for q in QUANTITIES)
    pairs = met.select("source", "lead_hours", F.inline(F.array(*off)))
    return pairs.where("off IS NOT NULL").groupBy("source", "lead_hours", "quantity").agg(
        F.count("*").alias("pairs"), F.avg("off").alias("bias"), F.avg(F.abs("off")).alias("mae"), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse")
    )


def corrected_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts less their mean error so far at the same place and lead time, in K and m/s.

    Only errors known when a run started count, those of valid times before it; a
    forecast without any stays as it is.  A corrected wind speed is never negative.

    Each forecast stands twice on the time line of its place and lead time: at the
    start of its run, where the errors so far are summed, and at its valid time,
    where its own error becomes known.  One sorted pass then serves all runs.
    """
    forecasts = _compared(spark, root, ["source", "run_time"], "left")
    off = [F.when(F.col("known"), F.col(q) - F.col(f"true_{q}")).alias(f"off_{q}") for q in QUANTITIES]
    moments = F.array(*(F.struct(F.col(c).alias("moment"), F.lit(known).alias("known")) for c, known in (("run_time", False), ("valid_time", True))))
    events = forecasts.withColumn("lead", F.unix_micros("valid_time") - F.unix_micros("run_time")).select("*", F.inline(moments))
    events = events.select("source", "latitude", "longitude", "lead", "run_time", "valid_time", "moment", "known", *QUANTITIES, *off)
    # Without a run or valid time there is no lead time, and nothing to learn from or for.
    events = events.where(~F.col("known") | (F.col("lead").isNotNull() & F.coalesce(*(f"off_{q}" for q in QUANTITIES)).isNotNull()))
    so_far = (
        Window.partitionBy("source", "latitude", "longitude", "lead")
        .orderBy("moment", "known")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    learned = events.select(
        "*", *(f(f"off_{q}").over(so_far).alias(f"{name}_{q}") for q in QUANTITIES for name, f in (("pairs", F.count), ("bias", F.avg)))
    )
    each = (
        F.struct(F.lit(q).alias("quantity"), F.col(q).alias("forecast"), F.col(f"pairs_{q}").alias("pairs"), F.coalesce(f"bias_{q}", F.lit(0.0)).alias("bias"))
        for q in QUANTITIES
    )
    rows = learned.where(~F.col("known")).select("source", "run_time", "valid_time", "latitude", "longitude", F.inline(F.array(*each)))
    corrected = F.col("forecast") - F.col("bias")
    return rows.where("forecast IS NOT NULL").withColumn(
        "corrected", F.when(F.col("quantity") == "wind_speed", F.greatest(corrected, F.lit(0.0))).otherwise(corrected)
    )


def forecast_observations(spark: SparkSession, root: str) -> DataFrame:
    """Global and regional forecasts per run, valid time and point, unrounded.

    The upper wind is that at 100 m in global and at 80 m in regional runs.  Only
    the wanted messages are read; a missing one gives NULL.
    """
    messages = read_table(spark, root, "grib_messages")
    hrrr = {**fc.HRRR_FIELDS, "TCDC": fc.GFS_FIELDS["TCDC"]}
    wanted = [messages.where(F.col("source") == s).transform(fc.select_fields, fields) for s, fields in (("gfs", fc.GFS_FIELDS), ("hrrr", hrrr))]
    keys = ["source", "run_time", "valid_time", "latitude", "longitude"]
    wide = fc.pivot_fields(reduce(DataFrame.unionByName, wanted), {**fc.GFS_FIELDS, **hrrr}, keys)
    physical = (
        wide.transform(derive.with_wind_speed, "gfs")
        .transform(derive.with_wind_speed, "hrrr")
        .transform(derive.with_wind_direction, "gfs")
        .transform(derive.with_temperature, "gfs")
        .transform(derive.with_cloud_cover, "gfs")
        .transform(derive.with_irradiance, "hrrr")
        .transform(derive.with_precipitation)
        .transform(derive.with_smoke)
    )
    points = places(read_table(spark, root, "grid_points")).withColumnRenamed("grid", "source")
    placed = attach_stations(physical, points, ["source", "latitude", "longitude"])
    return placed.select(
        "source",
        "run_time",
        "valid_time",
        "latitude",
        signed_longitude("longitude").alias("longitude"),
        *PLACE,
        F.col("temp_F_2m").alias("temp_f"),
        F.col("dewpoint_F_2m").alias("dewpoint_f"),
        "wind_speed_10m_mph",
        F.col("wind_direction_10m_deg").alias("wind_direction_deg"),
        F.when(F.col("source") == "gfs", F.col("wind_speed_100m_mph")).otherwise(F.col("wind_speed_80m_mph")).alias("wind_speed_upper_mph"),
        F.col("wind_gust_surface_mph").alias("gust_mph"),
        F.col("total_cloud_cover_percent").alias("cloud_cover_percent"),
        F.col("global_horizontal_irradiance_wm2").alias("irradiance_wm2"),
        F.col("precipitation_rate_surface_mmhr").alias("precipitation_mmhr"),
        F.col("percent_frozen_precip_surface").alias("frozen_percent"),
        F.col("vertically_integrated_smoke_mgm2").alias("smoke_mgm2"),
    )


def state_daily_weather(spark: SparkSession, root: str, base_f: float = 65.0) -> DataFrame:
    """Daily temperature, degree days, wind and solar energy of every state, all its points weighing the same."""
    inside = reanalysis_observations(spark, root).where("region <> ''")
    day = F.to_date("valid_time").alias("day")
    hourly = inside.groupBy("region", "valid_time").agg(
        F.avg("temp_f").alias("temp"), F.avg("wind_speed_100m_mph").alias("wind"), F.avg("global_irradiance_wm2").alias("sun")
    )
    days = hourly.groupBy("region", day).agg(
        F.count("temp").alias("hours"),
        F.avg("temp").alias("mean_f"),
        F.min("temp").alias("min_f"),
        F.max("temp").alias("max_f"),
        F.avg("wind").alias("wind_mph"),
        (F.sum("sun") / 1000).alias("solar_kwh_m2"),
    )
    points = inside.groupBy("region", day).agg(F.count_distinct("latitude", "longitude").alias("points"))
    excess = F.col("mean_f") - base_f

    def degree_days(above: Column) -> Column:
        return F.when(above.isNotNull(), F.greatest(above, F.lit(0.0)))

    return days.join(points, ["region", "day"]).select(
        "region",
        "day",
        "points",
        "hours",
        "mean_f",
        "min_f",
        "max_f",
        degree_days(-excess).alias("heating_degree_days"),
        degree_days(excess).alias("cooling_degree_days"),
        "wind_mph",
        "solar_kwh_m2",
    )


TIMELINE = ("temp_f", "dewpoint_f", "wind_speed_10m_mph", "cloud_cover_percent")


def weather_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One series per place from the past into the forecast.

    Every hour comes from reanalysis if it has any value there, otherwise from the
    newest regional and then the newest global run that has one.  Values of several
    sources are never mixed.
    """
    known = reanalysis_observations(spark, root)
    places_known = known.select("latitude", "longitude").distinct()
    nearest = [(F.floor(F.col(c) * 4 + 0.5) / 4).alias(c) for c in ("latitude", "longitude")]
    forecast = forecast_observations(spark, root).select("source", "run_time", "valid_time", *nearest, *TIMELINE)
    keys = ["source", "run_time", "valid_time", "latitude", "longitude"]
    forecast = forecast.join(places_known, ["latitude", "longitude"], "left_semi").groupBy(*keys).agg(*(F.avg(c).alias(c) for c in TIMELINE))
    past = known.select(F.lit("era5").alias("source"), F.lit(None).cast("timestamp").alias("run_time"), "valid_time", "latitude", "longitude", *TIMELINE)
    candidates = past.unionByName(forecast).where(F.coalesce(*TIMELINE).isNotNull())
    rank = F.struct(F.when(F.col("source") == "era5", 2).when(F.col("source") == "hrrr", 1).otherwise(0), "run_time")
    best = F.max_by(F.struct("source", "run_time", *TIMELINE), rank).alias("best")
    return candidates.groupBy("valid_time", "latitude", "longitude").agg(best).select("valid_time", "latitude", "longitude", "best.*")
