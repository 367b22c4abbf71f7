"""Jobs over the download ledgers and the feed listings: latest status, pending
periods, summaries, expected calendars and feed work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import feed
from gridloom.operators import ledger as led
from gridloom.session import fresh_folder, read_table
from gridloom.sources import listing


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_ledger").distinct()


def latest_status(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Append the logged records to the ledger at ``ledger_path`` (a new one by default) and return
    its latest view: the last record of each series and period."""
    ledger_path = ledger_path or fresh_folder(spark, "period-ledger")
    led.append_records(ledger_path, _ledger(spark, root))
    return led.latest_records(spark.read.parquet(ledger_path).distinct())


def pending_periods(spark: SparkSession, root: str, as_of="2024-04-06") -> DataFrame:
    """Expected periods with no successful record, failed ones included."""
    return led.pending_periods(_ledger(spark, root), as_of)


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Successful and failed periods per series, by each period's latest record."""
    return led.ledger_summary(_ledger(spark, root))


def expand_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each series' recorded range expanded into its expected period starts."""
    return led.expand_calendar(led.ledger_ranges(_ledger(spark, root)))


def listing_links(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """Anchor targets ending with ``suffix`` in every fetched listing page."""
    return listing.listing_links(read_table(spark, root, "feed_pages"), suffix)


def new_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed snapshot files not yet downloaded successfully."""
    return feed.new_files(read_table(spark, root, "feed_pages"), read_table(spark, root, "url_ledger"))


def settled_feed_files(spark: SparkSession, root: str, hold_back: int = 2) -> DataFrame:
    """New feed files less the newest ``hold_back`` of each model."""
    return feed.settled_files(new_feed_files(spark, root), hold_back)
