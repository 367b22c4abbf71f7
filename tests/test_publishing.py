"""Published reanalysis products against SQL, and a second run over the new listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from gridloom.plans import publishing, reference_sql
from oracle import assert_matches


def test_listing_after_publishing(spark, roots, tmp_path):
    for i, root in enumerate(roots):
        listing = publishing.publish_products(spark, root, out_dir=str(tmp_path / f"first{i}"))
        assert assert_matches(listing, root, reference_sql("publish_products")) > 0
    new = listing.where("old_shelf IS NULL")
    files = {p.name for p in (tmp_path / f"first{i}").rglob("*.pww")}
    assert files == {r.filename for r in new.collect()}
    # A second run finds all days listed; quarters are written again.
    again = publishing.publish(spark, root, listing.withColumn("file_id", F.coalesce("file_id", "filename")), f"file://{tmp_path}/second")
    assert {r.folder for r in again.where("old_shelf IS NULL").collect()} == {"ERA5_Quarterly"}
    assert again.count() == listing.count()
