"""Column expressions for the one-byte variable codes of PWW products.

Each product stores a variable as an unsigned byte.  Encoding keeps the
arithmetic order of the producing model profile, because that order decides
rounding ties.  Codes outside 0-254 are missing (255 is the missing marker in
files; tables use NULL).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_BYTE = 255

# Unit constants of the product formats.
KELVIN_OFFSET = 273.15
MPS_TO_MPH_ERA5 = 2.236936  # reanalysis 10 m wind and gust
MPS_TO_MPH = 2.23694  # everything else
SECONDS_PER_HOUR = 3600.0
ERA5_IRRADIANCE_DIVISOR = 18000.0  # hourly J/m2 -> W/m2 (3600) -> code (5)
STANDARD_GRAVITY = 9.80665


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def rnd(x: Column) -> Column:
    """R: round half to even to a whole number."""
    return F.bround(x, 0)


def byte_from_rounded(x: Column) -> Column:
    """A whole-number double to a code; outside 0-254, NaN or NULL -> NULL."""
    return F.when((x >= 0) & (x <= 254), x.cast("smallint"))


def byte_from_truncated(x: Column) -> Column:
    """T then range check: truncation toward zero keeps (-1, 255) in 0-254."""
    return F.when((x > -1) & (x < 255), x.cast("smallint"))


def code_r(x: Column) -> Column:
    return byte_from_rounded(rnd(x))


def code_t(x: Column) -> Column:
    return byte_from_truncated(x)


def fahrenheit(k: Column) -> Column:
    """F(k) = (k - 273.15) * 9 / 5 + 32, evaluated left to right."""
    return (k - F.lit(KELVIN_OFFSET)) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def fahrenheit_factor(k: Column) -> Column:
    """The HRRR form, (k - 273.15) * (9 / 5) + 32, which differs on ties."""
    return (k - F.lit(KELVIN_OFFSET)) * F.lit(9.0 / 5.0) + F.lit(32.0)


def speed(u: Column, v: Column) -> Column:
    return F.sqrt(u * u + v * v)


def direction(u: Column, v: Column) -> Column:
    """Direction the wind blows from, degrees 0-360, u as the first argument."""
    return F.atan2(u, v) * F.lit(180.0) / F.lit(math.pi) + F.lit(180.0)


def direction_code(u: Column, v: Column) -> Column:
    """c107 = T(R(direction) / 5), 0-72."""
    return code_t(rnd(direction(u, v)) / F.lit(5.0))


def smoke_code(colmd: Column) -> Column:
    """c122 = R(40 * log10(colmd * 1e6)); 0 when the argument is not positive."""
    arg = colmd * F.lit(1e6)
    return F.when(arg.isNull(), F.lit(None).cast("smallint")).when(
        arg <= 0, F.lit(0).cast("smallint")
    ).otherwise(code_r(F.lit(40.0) * F.log10(arg)))


def era5_codes(df_cols: dict[str, Column] | None = None) -> list[Column]:
    """The nine reanalysis codes from raw columns (K, m/s, 0-1, J/m2)."""
    c = df_cols or {}

    def g(name: str) -> Column:
        return finite(c.get(name, F.col(name)))

    t2m, d2m, u10, v10, u100, v100 = (g(n) for n in ("t2m", "d2m", "u10", "v10", "u100", "v100"))
    return [
        code_r(fahrenheit(t2m) + F.lit(115.0)).alias("c102"),
        code_r(fahrenheit(d2m) + F.lit(115.0)).alias("c104"),
        code_r(speed(u10, v10) * F.lit(MPS_TO_MPH_ERA5)).alias("c106"),
        direction_code(u10, v10).alias("c107"),
        code_r(g("tcc") * F.lit(100.0)).alias("c119"),
        code_r(speed(u100, v100) * F.lit(MPS_TO_MPH)).alias("c110"),
        code_t(g("ssrd") / F.lit(ERA5_IRRADIANCE_DIVISOR)).alias("c120"),
        code_t(g("fdir") / F.lit(ERA5_IRRADIANCE_DIVISOR)).alias("c121"),
        code_r(g("fg10") * F.lit(MPS_TO_MPH_ERA5)).alias("c136"),
    ]


ERA5_CODE_ORDER = [102, 104, 106, 107, 119, 110, 120, 121, 136]
GFS_CODE_ORDER = [102, 104, 106, 107, 119, 110, 120, 121]
HRRR_CODE_ORDER = [102, 104, 106, 107, 119, 112, 120, 136, 151, 150, 122]


def gfs_codes() -> list[Column]:
    """The eight global-forecast codes from pivoted columns TMP, DPT, U10, V10, U100, V100, TCDC."""
    tmp, dpt, u10, v10, u100, v100, tcdc = (
        finite(n) for n in ("TMP", "DPT", "U10", "V10", "U100", "V100", "TCDC")
    )
    return [
        byte_from_rounded(rnd(fahrenheit(tmp)) + F.lit(115.0)).alias("c102"),
        byte_from_rounded(rnd(fahrenheit(dpt)) + F.lit(115.0)).alias("c104"),
        code_r(speed(u10, v10) * F.lit(MPS_TO_MPH)).alias("c106"),
        direction_code(u10, v10).alias("c107"),
        code_t(tcdc).alias("c119"),
        code_t(speed(u100, v100) * F.lit(MPS_TO_MPH)).alias("c110"),
        F.lit(None).cast("smallint").alias("c120"),
        F.lit(None).cast("smallint").alias("c121"),
    ]


def hrrr_codes() -> list[Column]:
    """The eleven regional-forecast codes from pivoted HRRR columns."""
    tmp, dpt, u10, v10, u80, v80, tcdc, dswrf, gust, prate, cpofp, smoke = (
        finite(n)
        for n in ("TMP", "DPT", "U10", "V10", "U80", "V80", "TCDC", "DSWRF", "GUST", "PRATE", "CPOFP", "SMOKE")
    )
    return [
        code_r(fahrenheit_factor(tmp) + F.lit(115.0)).alias("c102"),
        code_r(fahrenheit_factor(dpt) + F.lit(115.0)).alias("c104"),
        code_r(speed(u10, v10) * F.lit(MPS_TO_MPH)).alias("c106"),
        direction_code(u10, v10).alias("c107"),
        code_r(tcdc).alias("c119"),
        code_r(speed(u80, v80) * F.lit(MPS_TO_MPH)).alias("c112"),
        F.when(dswrf >= 0, code_t(dswrf / F.lit(5.0))).alias("c120"),
        code_r(gust * F.lit(MPS_TO_MPH)).alias("c136"),
        code_r(prate * F.lit(SECONDS_PER_HOUR)).alias("c151"),
        code_r((cpofp + F.lit(50.0)) / F.lit(1.5)).alias("c150"),
        smoke_code(smoke).alias("c122"),
    ]


# Variable dictionary of the PWW format: code -> (column name, decode rule).
# Rules: "c100" b-100, "f115" b-115, "id" b, "x5" 5b, "exp40" 10^(b/40), "div100" b/100.
VARIABLES: dict[int, tuple[str, str]] = {
    101: ("temp_c_2m", "c100"),
    102: ("temp_F_2m", "f115"),
    103: ("dewpoint_c_2m", "c100"),
    104: ("dewpoint_F_2m", "f115"),
    105: ("wind_speed_10m_mps", "id"),
    106: ("wind_speed_10m_mph", "id"),
    107: ("wind_direction_10m_deg", "x5"),
    109: ("wind_speed_100m_mps", "id"),
    110: ("wind_speed_100m_mph", "id"),
    111: ("wind_speed_80m_to_100m_mps", "id"),
    112: ("wind_speed_80m_to_100m_mph", "id"),
    119: ("total_cloud_cover_percent", "id"),
    120: ("global_horizontal_irradiance_wm2", "x5"),
    121: ("direct_horizontal_irradiance_wm2", "x5"),
    122: ("vertically_integrated_smoke_mgm2", "exp40"),
    135: ("wind_gust_surface_mps", "id"),
    136: ("wind_gust_surface_mph", "id"),
    150: ("percent_frozen_precip_surface", "id"),
    151: ("precipitation_rate_surface_mmhr", "id"),
    1101: ("temp_c_2m_mult_100", "div100"),
    1103: ("dewpoint_c_2m_mult_100", "div100"),
    1105: ("wind_speed_10m_mps_mult_100", "div100"),
    1109: ("wind_speed_100m_mps_mult_100", "div100"),
    1120: ("global_horizontal_irradiance_wm2_full", "id"),
    1121: ("direct_horizontal_irradiance_wm2_full", "id"),
    1122: ("vertically_integrated_smoke_mgm2_full", "id"),
}

# Codes a one-byte PWW payload may declare.
BYTE_CODES = frozenset(c for c in VARIABLES if c < 1000)


def decode(code: int, b: str | Column) -> Column:
    """Physical value of stored integer ``b`` for variable ``code``.

    Below 1000 the byte 255 is missing; wide codes have no sentinel.
    """
    b = col(b).cast("double")
    rule = VARIABLES[code][1]
    if rule == "c100":
        v = b - F.lit(100.0)
    elif rule == "f115":
        v = b - F.lit(115.0)
    elif rule == "id":
        v = b
    elif rule == "x5":
        v = b * F.lit(5.0)
    elif rule == "exp40":
        v = F.pow(F.lit(10.0), b / F.lit(40.0))
    else:
        v = b / F.lit(100.0)
    if code < 1000:
        return F.when(b != F.lit(float(MISSING_BYTE)), v)
    return v


def decode_any(variable: str | Column, b: str | Column) -> Column:
    """Physical value of stored byte ``b`` where the variable differs from row to row."""
    return F.coalesce(*(F.when(col(variable) == code, decode(code, b)) for code in sorted(BYTE_CODES)))
