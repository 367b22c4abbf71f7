"""Streaming jobs on rows the test builds: restarts never reland, repeats are dropped,
late rows rebuild their product."""

from __future__ import annotations

import datetime as dt

from gridloom.streaming import revisions
from gridloom.streaming import snapshots as snap


def rows(spark, specs):
    data = [
        (
            f"https://feed.invalid/products/1D/{t}-01-x.json",
            "1D",
            landed,
            i,
            [-100.0 + i, 30.0],
            float(i),
            None if i == 2 else 1.0,
            5.0,
        )
        for t, landed, i in specs
    ]
    return spark.createDataFrame(data, snap.SNAPSHOT_SCHEMA)


def run(query):
    query.awaitTermination()
    query.stop()


def test_restart_lands_each_row_once(spark, tmp_path):
    src, out, cp = (str(tmp_path / n) for n in ("src", "out", "cp"))
    first = rows(spark, [("20240301T000000", dt.datetime(2024, 3, 1, 0, 5), i) for i in range(3)])
    second = rows(spark, [("20240302T000000", dt.datetime(2024, 3, 2, 0, 5), i) for i in range(2)])
    first.unionByName(first.limit(1)).write.parquet(src, mode="append")
    run(snap.land_snapshots(snap.snapshot_stream(spark, src), out, cp))
    second.write.parquet(src, mode="append")
    run(snap.land_snapshots(snap.snapshot_stream(spark, src), out, cp))
    run(snap.land_snapshots(snap.snapshot_stream(spark, src), out, cp))
    landed = snap.read_landed(spark, out)
    assert landed.count() == 3 + 1 + 2
    assert {str(r.day) for r in landed.select("day").distinct().collect()} == {"2024-03-01", "2024-03-02"}


def test_dedup_keeps_distinct_rows(spark, tmp_path):
    src, out, cp = (str(tmp_path / n) for n in ("src", "out", "cp"))
    batch = rows(spark, [("20240301T000000", dt.datetime(2024, 3, 1, 0, 5), i) for i in range(3)])
    batch.unionByName(batch).write.parquet(src)
    run(snap.write_append(snap.dedup_snapshots(snap.snapshot_stream(spark, src)), out, cp))
    assert spark.read.parquet(out).count() == 3


def test_late_rows_rebuild_their_product(spark, tmp_path):
    src, landed, products, cp = (str(tmp_path / n) for n in ("src", "landed", "products", "cp"))
    rows(spark, [("20240301T000000", dt.datetime(2024, 3, 1, 0, 5), i) for i in range(3)]).write.parquet(src)
    run(snap.refresh_products(snap.snapshot_stream(spark, src), landed, products, cp))
    late = rows(spark, [("20240301T003000", dt.datetime(2024, 3, 4, 0, 0), i) for i in range(3)])
    late.write.parquet(src, mode="append")
    run(snap.refresh_products(snap.snapshot_stream(spark, src), landed, products, cp))
    (fig,) = snap.read_products(spark, products).collect()
    assert (fig.product, fig.times, fig.points, fig.filled) == ("20240301_1D", 2, 3, 4)
    assert fig.last_landed == dt.datetime(2024, 3, 4)


def test_closed_days_are_emitted_once_with_counts(spark, tmp_path):
    src, out, cp = (str(tmp_path / n) for n in ("src", "out", "cp"))
    day1 = rows(spark, [("20240301T000000", dt.datetime(2024, 3, 1, 0, 5), i) for i in range(3)]).unionByName(
        rows(spark, [("20240301T233000", dt.datetime(2024, 3, 1, 23, 35), i) for i in range(2)])
    )
    day1.write.parquet(src)
    run(snap.write_append(snap.close_days(snap.snapshot_stream(spark, src), "2 hours"), out, cp))
    # the second day moves the watermark past the end of the first
    rows(spark, [("20240302T040000", dt.datetime(2024, 3, 2, 4, 5), i) for i in range(2)]).write.parquet(src, mode="append")
    run(snap.write_append(snap.close_days(snap.snapshot_stream(spark, src), "2 hours"), out, cp))
    rows(spark, [("20240302T050000", dt.datetime(2024, 3, 2, 5, 5), 0)]).write.parquet(src, mode="append")
    run(snap.write_append(snap.close_days(snap.snapshot_stream(spark, src), "2 hours"), out, cp))
    closed = spark.read.parquet(out).collect()
    assert [(str(r.day), r.snapshots, r.rows) for r in closed] == [("2024-03-01", 2, 5)]


def test_day_counts_ignore_repeats_and_cells_without_values(spark, tmp_path):
    src, out, cp = (str(tmp_path / n) for n in ("src", "out", "cp"))
    day, nan = dt.datetime(2024, 3, 1), float("nan")

    def land(*cells):
        """Features of one snapshot: hours between its day and the landing, position and field."""
        url = "https://feed.invalid/products/1D/20240301T000000-01-x.json"
        data = [(url, None, day + dt.timedelta(hours=h), i, at, ex, 1.0, 5.0) for i, (h, at, ex) in enumerate(cells)]
        spark.createDataFrame(data, snap.SNAPSHOT_SCHEMA).coalesce(1).write.parquet(src, mode="append")
        run(snap.write_append(revisions.added_counts(snap.snapshot_stream(spark, src)), out, cp))

    # No cell has values yet, but the snapshot is there.
    land((1, [0.0, 30.0], None), (1, [nan, 30.0], 1.0), (1, None, 1.0), (1, [1.0], 1.0))
    # The later of two equal cells comes first; 0.0 and -0.0 are one place.
    land((30, [0.0, 30.0], 1.0), (3, [-0.0, 30.0], 2.0), (30, [1.0, 30.0], nan), (30, [2.0, 30.0], 1.0))
    # Only a repeat.
    land((31, [2.0, 30.0], 1.0))
    found = revisions.day_revisions(spark.read.schema(revisions.ADDED).parquet(out)).orderBy("revision").collect()
    first, second = dt.datetime(2024, 3, 2, 2), dt.datetime(2024, 3, 3, 2)
    assert [tuple(r) for r in found] == [(None, day.date(), 1, first, 1, 1), (None, day.date(), 2, second, 1, 2)]
