"""Geoelectric-field jobs against their reference SQL, and a hand-made sparse grid."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from gridloom.operators import efield as ef
from gridloom.plans import efield, reference_sql
from oracle import assert_matches


@pytest.mark.parametrize("name", ["efield_daily_fields", "index_axes", "efield_missing_snapshots", "efield_at_grid_points", "efield_model_comparison"])
def test_matches_reference_sql(spark, roots, name):
    for root in roots:
        assert_matches(getattr(efield, name)(spark, root), root, reference_sql(name))


def feature(url, index, lon, lat, ex, ey, near=5.0):
    return Row(
        url=url,
        model="1D",
        landed_at=dt.datetime(2024, 3, 1, 2),
        feature_index=index,
        coordinates=[lon, lat],
        ex=ex,
        ey=ey,
        distance_nearest_station=near,
    )


def test_sparse_grid_comes_out_dense(spark):
    base = "https://feed.invalid/products/1D/"
    rows = [
        feature(base + "20240301T000000-01-x.json", 0, -100.0, 30.0, 1.0, 2.0, -1.0),
        feature(base + "20240301T000000-01-x.json", 1, -99.5, 30.5, 3.0, 4.0),
        feature(base + "20240301T000000-01-x.json", 1, -99.5, 30.5, 3.0, 4.0),  # exact repeat
        feature(base + "20240301T003000-01-x.json", 0, -100.0, 30.0, 5.0, None),  # dropped: no Ey
        feature(base + "20240301T003000-01-x.json", 1, -100.0, 30.5, 6.0, 7.0),
        feature(base + "20240301T003000-02-x.json", 1, -100.0, 30.5, 8.0, 9.0),  # reissue wins
    ]
    df = spark.createDataFrame(rows)
    dense = {(r.valid_time.minute, r.latitude, r.longitude): r for r in ef.dense_fields(ef.clean(df)).collect()}
    assert len(dense) == 2 * 2 * 2
    assert dense[(0, 30.0, -100.0)].ex == 1.0 and dense[(0, 30.0, -100.0)].near is None
    assert dense[(30, 30.5, -100.0)].ex == 8.0 and dense[(30, 30.5, -100.0)].offset_seconds == 1800
    assert dense[(0, 30.5, -99.5)].near == 5.0
    assert dense[(30, 30.0, -99.5)].ex is None and dense[(0, 30.0, -99.5)].near is None


def test_daily_field_job_writes_one_b3d_per_product(spark, sf_mid, tmp_path):
    out = str(tmp_path / "job")
    fields = efield.efield_daily_fields(spark, sf_mid, out)
    products = {r.product for r in fields.select("product").distinct().collect()}
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    assert {m.product for m in manifest} == products and all(m.error is None for m in manifest)
    import os

    assert sorted(os.listdir(f"{out}/b3d")) == sorted(f"{p}.b3d" for p in products)


def test_storms_compute_the_strong_cells_once(spark):
    at = "https://feed.invalid/products/1D/20240301T000000-01-x.json"
    rows = [feature(at, 0, -100.0, 30.0, 300.0, 0.0), feature(at, 1, -99.5, 30.0, 0.0, 250.0), feature(at, 2, -99.0, 30.0, 100.0, 0.0)]
    found = ef.storms(ef.clean(spark.createDataFrame(rows)))
    # What follows the strong cells reads them from where they are stored, not from the field.
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    (storm,) = found.collect()
    assert (storm.snapshots, storm.points, storm.peak, storm.longitude) == (1, 2, 300.0, -100.0)


def test_cells_of_cleaned_rows_need_one_shuffle(spark):
    first, reissue = (f"https://feed.invalid/products/1D/20240301T000000-0{i}-x.json" for i in (1, 2))
    rows = [
        feature(first, 0, -100.0, 30.0, 300.0, 0.0),
        feature(first, 0, -100.0, 30.0, 300.0, 0.0),  # exact repeat
        feature(first, 1, -99.5, 30.0, 900.0, 0.0),
        feature(reissue, 1, -99.5, 30.0, -0.0, 250.0),  # wins, though it is weaker
        feature(first, None, -99.0, 30.0, 100.0, 0.0),
    ]
    cells = ef.resolve_cells(ef.clean(spark.createDataFrame(rows)))
    assert cells._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.longitude, str(r.ex), r.ey) for r in cells.collect()) == [(-100.0, "300.0", 0.0), (-99.5, "0.0", 250.0), (-99.0, "100.0", 0.0)]
