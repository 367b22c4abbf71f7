"""Wide tables in physical units against SQL over the same tables."""

from __future__ import annotations

import pytest

from gridloom.plans import efield, observations, reference_sql
from oracle import assert_matches


def test_reanalysis_in_physical_units(spark, roots):
    for root in roots:
        assert assert_matches(observations.reanalysis_observations(spark, root), root, reference_sql("reanalysis_observations")) > 0


def test_forecasts_in_physical_units(spark, roots):
    for root in roots:
        assert assert_matches(observations.forecast_observations(spark, root), root, reference_sql("forecast_observations")) > 0


def test_forecast_errors(spark, roots):
    for root in roots:
        assert assert_matches(observations.forecast_verification(spark, root), root, reference_sql("forecast_verification")) > 0


@pytest.mark.parametrize("name", ["corrected_forecasts", "state_daily_weather", "weather_timeline"])
def test_series_built_on_observations(spark, roots, name):
    for root in roots:
        assert assert_matches(getattr(observations, name)(spark, root), root, reference_sql(name)) > 0


def test_storms(spark, roots):
    for root in roots:
        assert assert_matches(efield.efield_storms(spark, root), root, reference_sql("efield_storms")) > 0
