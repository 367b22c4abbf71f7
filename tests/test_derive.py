"""Physical derivations: units, missing values and the optional cloud fill."""

from __future__ import annotations

import math

import pytest

from gridloom.operators import derive
from gridloom.operators.forecast import HRRR_FIELDS, hrrr_wide
from gridloom.session import read_table


def test_era5_physical_values(spark):
    cols = "t2m double, d2m double, u10 double, v10 double, u100 double, v100 double, tcc double, hcc double, mcc double, lcc double, ssrd double, fdir double, fg10 double"
    rows = [
        (273.15, 263.15, 3.0, 4.0, 0.0, 0.0, 0.5, 0.2, 0.4, None, 3600.0, 1800.0, 10.0),
        (float("nan"), 263.15, 0.0, 0.0, 0.0, 0.0, None, 0.2, 0.4, None, 0.0, 0.0, None),
    ]
    df = spark.createDataFrame(rows, cols)
    got = derive.with_physical(df, "era5", fill_cloud=True).collect()
    a, b = got
    assert a.temp_F_2m == pytest.approx(32.0) and a.dewpoint_F_2m == pytest.approx(14.0)
    assert a.wind_speed_10m_mph == pytest.approx(5 * 2.236936) and a.wind_direction_10m_deg == pytest.approx(180 + math.degrees(math.atan2(3, 4)))
    assert a.total_cloud_cover_percent == pytest.approx(50.0)
    assert a.global_horizontal_irradiance_wm2 == 1.0 and a.direct_horizontal_irradiance_wm2 == 0.5
    assert b.temp_F_2m is None and b.wind_direction_10m_deg == 180.0
    assert b.total_cloud_cover_percent == pytest.approx(30.0)  # filled from the two layers present
    plain = derive.with_cloud_cover(df, "era5").collect()
    assert plain[1].total_cloud_cover_percent is None


def test_hrrr_physical_values_on_messages(spark, sf_mid):
    wide = hrrr_wide(read_table(spark, sf_mid, "grib_messages"))
    out = derive.with_physical(wide, "hrrr")
    assert set(HRRR_FIELDS) <= set(out.columns)
    assert out.filter("global_horizontal_irradiance_wm2 < 0").count() == 0
    assert out.filter("smoke_index < 0 AND vertically_integrated_smoke_mgm2 <= 0").count() == 0
    assert out.filter("percent_frozen_precip_surface < 0 OR percent_frozen_precip_surface > 100").count() == 0


def test_unknown_profile_is_rejected(spark):
    with pytest.raises(ValueError):
        derive.with_temperature(spark.range(1), "nam")
