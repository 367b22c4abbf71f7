"""Station joins and spatial subsets."""

from __future__ import annotations

from gridloom.operators import stations as st
from gridloom.plans import forecast


def test_attach_and_subset(spark):
    obs = spark.createDataFrame([(30.0, -100.0, 1.0), (31.0, -99.0, 2.0), (50.0, 10.0, 3.0)], "latitude double, longitude double, v double")
    stations = spark.createDataFrame(
        [(30.0, -100.0, "Texas"), (30.0, -100.0, "Texas"), (31.0, -99.0, " Texas ")], "latitude double, longitude double, region string"
    )
    joined = st.attach_stations(obs, stations).collect()
    assert len(joined) == 3 and {r.region for r in joined if r.v == 3.0} == {None}
    assert st.subset_bbox(obs, "Texas").count() == 2
    both = st.concat_time(obs, stations)
    assert both.count() == 6 and set(both.columns) == {"latitude", "longitude", "v", "region"}


def test_region_products_keep_only_region_points(spark, sf_mid):
    from gridloom.session import read_table

    points = read_table(spark, sf_mid, "grid_points").filter("grid = 'hrrr'")
    regions = [r.r for r in points.selectExpr("trim(region) AS r").distinct().collect() if r.r]
    region = sorted(regions)[0]
    inside = {(r.y, r.x) for r in points.filter(f"trim(region) = '{region}'").collect()}
    df = forecast.hrrr_history_products(spark, sf_mid, region=region)
    got = {(r.y, r.x) for r in df.select("y", "x").distinct().collect()}
    assert got and got <= inside
    assert all(p.startswith(f"{region}_") for p in [r.product for r in df.select("product").distinct().collect()])


def test_region_products_can_carry_a_short_label(spark, sf_mid):
    from gridloom.session import read_table

    points = read_table(spark, sf_mid, "grid_points").filter("grid = 'hrrr'")
    region = sorted(r.r for r in points.selectExpr("trim(region) AS r").distinct().collect() if r.r)[0]
    df = forecast.hrrr_history_products(spark, sf_mid, region=region, label="XX")
    assert {r.product[:3] for r in df.select("product").distinct().collect()} == {"XX_"}


def test_attach_on_curvilinear_positions(spark):
    obs = spark.createDataFrame([(1, 2, 5.0), (1, 3, 6.0)], "y int, x int, v double")
    stations = spark.createDataFrame([(1, 2, "Texas"), (1, 2, "Texas")], "y int, x int, region string")
    got = {(r.y, r.x): r.region for r in st.attach_stations(obs, stations, ["y", "x"]).collect()}
    assert got == {(1, 2): "Texas", (1, 3): None}
