"""Properties: bounded coding error, exact file round trips, and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloom.functions import codes as C
from gridloom.operators import reanalysis as ra
from gridloom.sources import pww

PROPERTY = settings(max_examples=8, deadline=None)


@PROPERTY
@given(st.lists(st.floats(min_value=200.0, max_value=320.0), min_size=1, max_size=40))
def test_temperature_coding_error_is_at_most_half_a_degree(spark, kelvins):
    df = spark.createDataFrame([(k,) for k in kelvins], "k double")
    code = C.code_r(C.fahrenheit(F.col("k")) + F.lit(115.0))
    rows = df.select("k", C.decode(102, code).alias("f")).collect()
    for r in rows:
        exact = (r.k - 273.15) * 9 / 5 + 32
        if r.f is None:
            assert round(exact + 115) < 0 or round(exact + 115) > 254
        else:
            assert abs(r.f - exact) <= 0.5 + 1e-9


def test_merge_does_not_depend_on_partitioning(spark, sf_mid):
    from gridloom.session import read_table

    tables = [read_table(spark, sf_mid, n) for n in ("era5_instant", "era5_accum", "era5_max")]
    once = ra.merge_groups(*tables, box="CONUS")
    shuffled = ra.merge_groups(*[t.repartition(7, "latitude") for t in tables], box="CONUS")
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


@PROPERTY
@given(st.lists(st.datetimes(min_value=dt.datetime(2023, 12, 1), max_value=dt.datetime(2025, 3, 1)), min_size=1, max_size=30))
def test_history_membership_matches_the_rule(spark, times):
    from gridloom.operators.forecast import history_products

    times = [t.replace(microsecond=0) for t in times]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = df.select(
        "t",
        history_products(F.col("t"), "day", "R").alias("d"),
        history_products(F.col("t"), "month", "R").alias("m"),
    ).collect()
    for r in got:
        day = r.t - dt.timedelta(hours=1)
        assert r.d == [f"R_{day:%Y_%m_%d}"]
        months = [f"R{r.t:%Y_%m}"]
        if r.t.day == 1 and (r.t.hour, r.t.minute, r.t.second) == (0, 0, 0):
            prev = (r.t.replace(day=1) - dt.timedelta(days=1))
            months.append(f"R{prev:%Y_%m}")
        assert sorted(r.m) == sorted(months)


def _python_name_date(name: str):
    import re

    def parse(text):
        try:
            return dt.datetime.strptime(text, "%Y%m%d").date()
        except ValueError:
            return None

    eight = re.search(r"\d{8}", name)
    if eight:
        return parse(eight.group(0))
    dashed = re.search(r"(\d{4})([-_])(\d{2})\2(\d{2})", name)
    return parse(dashed.group(1) + dashed.group(3) + dashed.group(4)) if dashed else None


@PROPERTY
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "TX_", "ERA5_", "x-"]),
            st.integers(min_value=1990, max_value=2030),
            st.integers(min_value=0, max_value=13),
            st.integers(min_value=0, max_value=32),
            st.sampled_from(["", "-", "_", "mixed"]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_file_dates_match_python(spark, parts):
    from gridloom.functions.names import name_date

    names = []
    for prefix, y, m, d, sep in parts:
        if sep == "mixed":
            names.append(f"{prefix}{y:04d}-{m:02d}_{d:02d}.pww")
        else:
            names.append(f"{prefix}{y:04d}{sep}{m:02d}{sep}{d:02d}.pww")
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.d for r in df.select("n", name_date("n").alias("d")).collect()}
    assert got == {n: _python_name_date(n) for n in names}
