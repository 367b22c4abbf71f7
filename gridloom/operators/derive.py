"""Physical variables derived from model output, before any coding.

Each function adds unrounded physical columns for one source profile
(``era5``, ``hrrr`` or ``gfs``) and composes with ``DataFrame.transform``.
Input columns follow the raw tables: ERA5 ``t2m, d2m, u10, v10, u100, v100,
tcc, hcc, mcc, lcc, ssrd, fdir, fg10``; forecasts the pivoted message columns
``TMP, DPT, U10, V10, U80, V80, U100, V100, TCDC, DSWRF, GUST, PRATE, CPOFP,
SMOKE``.  NaN is treated as missing.  The coded products in
``gridloom.functions.codes`` keep each source's own arithmetic order, which
decides rounding ties; these columns are for analysis in physical units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.codes import (
    MPS_TO_MPH,
    MPS_TO_MPH_ERA5,
    SECONDS_PER_HOUR,
    direction,
    fahrenheit,
    fahrenheit_factor,
    finite,
    speed,
)

PROFILES = ("era5", "hrrr", "gfs")


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


def with_wind_speed(df: DataFrame, profile: str) -> DataFrame:
    """Wind speeds in mph: 10 m for every source, 100 m (ERA5, GFS) or 80 m (HRRR), and gusts."""
    _check(profile)
    if profile == "era5":
        return df.withColumns(
            {
                "wind_speed_10m_mph": speed(finite("u10"), finite("v10")) * F.lit(MPS_TO_MPH_ERA5),
                "wind_speed_100m_mph": speed(finite("u100"), finite("v100")) * F.lit(MPS_TO_MPH),
                "wind_gust_surface_mph": finite("fg10") * F.lit(MPS_TO_MPH_ERA5),
            }
        )
    cols = {"wind_speed_10m_mph": speed(finite("U10"), finite("V10")) * F.lit(MPS_TO_MPH)}
    if profile == "hrrr":
        cols["wind_speed_80m_mph"] = speed(finite("U80"), finite("V80")) * F.lit(MPS_TO_MPH)
        cols["wind_gust_surface_mph"] = finite("GUST") * F.lit(MPS_TO_MPH)
    else:
        cols["wind_speed_100m_mph"] = speed(finite("U100"), finite("V100")) * F.lit(MPS_TO_MPH)
    return df.withColumns(cols)


def with_wind_direction(df: DataFrame, profile: str = "era5") -> DataFrame:
    """Direction the 10 m wind blows from, degrees 0-360 (calm gives 180, due north 360)."""
    _check(profile)
    u, v = ("u10", "v10") if profile == "era5" else ("U10", "V10")
    return df.withColumn("wind_direction_10m_deg", direction(finite(u), finite(v)))


def with_temperature(df: DataFrame, profile: str) -> DataFrame:
    """2 m temperature and dew point in deg F from kelvin."""
    _check(profile)
    if profile == "era5":
        t, d, f = "t2m", "d2m", fahrenheit
    else:
        t, d = "TMP", "DPT"
        f = fahrenheit_factor if profile == "hrrr" else fahrenheit
    return df.withColumns({"temp_F_2m": f(finite(t)), "dewpoint_F_2m": f(finite(d))})


def layer_mean_cover(high: Column, medium: Column, low: Column) -> Column:
    """Mean of the layer covers present, as a fraction; NULL when none is."""
    layers = [high, medium, low]
    present = sum(F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for x in layers)
    total = sum(F.coalesce(x, F.lit(0.0)) for x in layers)
    return F.when(present > 0, total / present)


def with_cloud_cover(df: DataFrame, profile: str, fill: bool = False) -> DataFrame:
    """Total cloud cover in percent.

    With ``fill`` (ERA5 only), a missing total is replaced by the mean of the
    high, medium and low layer covers.
    """
    _check(profile)
    if profile == "era5":
        total = finite("tcc")
        if fill:
            total = F.coalesce(total, layer_mean_cover(finite("hcc"), finite("mcc"), finite("lcc")))
        return df.withColumn("total_cloud_cover_percent", total * F.lit(100.0))
    return df.withColumn("total_cloud_cover_percent", finite("TCDC"))


def with_irradiance(df: DataFrame, profile: str) -> DataFrame:
    """Global and direct horizontal irradiance in W/m2.

    ERA5 accumulates J/m2 over the hour (divided by 3600); HRRR gives W/m2 with
    negative values missing and no direct component; GFS has neither.
    """
    _check(profile)
    if profile == "era5":
        return df.withColumns(
            {
                "global_horizontal_irradiance_wm2": finite("ssrd") / F.lit(SECONDS_PER_HOUR),
                "direct_horizontal_irradiance_wm2": finite("fdir") / F.lit(SECONDS_PER_HOUR),
            }
        )
    none = F.lit(None).cast("double")
    if profile == "hrrr":
        dswrf = finite("DSWRF")
        return df.withColumns(
            {"global_horizontal_irradiance_wm2": F.when(dswrf >= 0, dswrf), "direct_horizontal_irradiance_wm2": none}
        )
    return df.withColumns({"global_horizontal_irradiance_wm2": none, "direct_horizontal_irradiance_wm2": none})


def with_precipitation(df: DataFrame) -> DataFrame:
    """HRRR precipitation rate in mm/h and frozen share rescaled from -50..100 to 0..100."""
    return df.withColumns(
        {
            "precipitation_rate_surface_mmhr": finite("PRATE") * F.lit(SECONDS_PER_HOUR),
            "percent_frozen_precip_surface": (finite("CPOFP") + F.lit(50.0)) / F.lit(1.5),
        }
    )


def with_smoke(df: DataFrame) -> DataFrame:
    """HRRR column smoke in mg/m2 and its log index 40 * log10(mg/m2), 0 when not positive."""
    mg = finite("SMOKE") * F.lit(1e6)
    index = F.when(mg.isNull(), F.lit(None).cast("double")).when(mg <= 0, F.lit(0.0)).otherwise(F.lit(40.0) * F.log10(mg))
    return df.withColumns({"vertically_integrated_smoke_mgm2": mg, "smoke_index": index})


def with_physical(df: DataFrame, profile: str, fill_cloud: bool = False) -> DataFrame:
    """Every physical variable the profile provides."""
    out = (
        df.transform(with_wind_speed, profile)
        .transform(with_wind_direction, profile)
        .transform(with_temperature, profile)
        .transform(with_cloud_cover, profile, fill_cloud)
        .transform(with_irradiance, profile)
    )
    if profile == "hrrr":
        out = out.transform(with_precipitation).transform(with_smoke)
    return out
