"""Jobs that write what was never produced, and files read back against their rows."""

from __future__ import annotations

import os
import zipfile

from gridloom.operators.forecast import hrrr_history_products
from gridloom.plans import backfill
from gridloom.session import read_table
from gridloom.sources import pww


def test_forecast_backfill_tries_failed_runs_only_once_more(spark, sf_mid, tmp_path):
    out = str(tmp_path / "out")
    done = {
        r.period
        for r in read_table(spark, sf_mid, "fetch_ledger").where("series = 'hrrr_forecast/CONUS' AND status").select("period").collect()
    }
    first = backfill.hrrr_forecast_backfill(spark, sf_mid, out).collect()
    assert len(first) == 39 and {r.period for r in first if not r.attempted} == {r.period for r in first} & done
    built = {r.product for r in first if r.attempted and r.status}
    assert built and {f"{p}.pww.zip" for p in built} == set(os.listdir(f"{out}/products"))
    records = spark.read.parquet(f"{out}/ledger").collect()
    assert len(records) == sum(r.attempted for r in first) == len({r.attempt for r in records})
    again = backfill.hrrr_forecast_backfill(spark, sf_mid, out).collect()
    assert {r.period for r in again if r.attempted} == {r.period for r in first if not r.status}


def test_field_backfill_builds_only_unpublished_days(spark, sf_mid, tmp_path):
    rows, files = read_table(spark, sf_mid, "efield_rows"), read_table(spark, sf_mid, "drive_files")
    first = backfill.backfill_fields(rows, files, str(tmp_path / "one")).collect()
    built = [r for r in first if r.action == "built"]
    assert built and {f"{r.product}.b3d" for r in built} == set(os.listdir(tmp_path / "one"))
    assert all(0 < r.filled <= r.times * r.points and r.peak > 0 for r in built)
    assert all(r.times is None and r.peak is None for r in first if r.action != "built")
    listed = spark.createDataFrame([(f"Efield_{r.model}", f"{r.product}.b3d") for r in built], "folder string, filename string")
    again = backfill.backfill_fields(rows, files.select("folder", "filename").unionByName(listed), str(tmp_path / "two"))
    assert again.where("action = 'built'").count() == 0
