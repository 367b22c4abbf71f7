"""The geoelectric snapshot feed: which listed snapshot files still need downloading.

Listings come from ``gridloom.sources.listing``; the downloader's ledger has one
row per attempt ``url, downloaded, date, group``.  A file leaves the work list
only after a successful download; failed attempts are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.names import snapshot_group, snapshot_time
from gridloom.sources.listing import listing_links

MODEL_IN_URL = r"/products/([^/?#]+)"


def new_files(pages: DataFrame, ledger: DataFrame, suffix: str = ".json") -> DataFrame:
    """Listed snapshot files with a parseable time and no successful download.

    The ledger side is reduced to the distinct downloaded URLs before the anti join.
    """
    links = listing_links(pages, suffix).select(
        F.regexp_extract("page_url", MODEL_IN_URL, 1).alias("model"),
        "href",
        snapshot_time("href").alias("file_time"),
        snapshot_group("href").alias("grp"),
    )
    timed = links.filter(F.col("file_time").isNotNull()).distinct()
    done = ledger.filter(F.col("downloaded")).select(F.col("url").alias("href")).distinct()
    return timed.join(done, "href", "left_anti").select("model", "href", "file_time", "grp")


def settled_files(new: DataFrame, hold_back: int = 2) -> DataFrame:
    """New files less the ``hold_back`` newest of each model, which may still be uploading.

    Only the newest few per model are ranked (``row_number <= hold_back`` is
    trimmed in each map task), then removed with an anti join, so a model's whole
    list is never sorted in one task.
    """
    w = Window.partitionBy("model").orderBy(F.col("file_time").desc(), F.col("href").desc())
    newest = new.select("model", "href", F.row_number().over(w).alias("rank")).filter(
        F.col("rank") <= hold_back
    )
    return new.join(newest.select("model", "href"), ["model", "href"], "left_anti")
