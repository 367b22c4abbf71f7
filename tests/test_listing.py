"""Anchor extraction from listing pages the test builds."""

from __future__ import annotations

import datetime as dt

from gridloom.operators import feed
from gridloom.sources import listing

# made up for the test: a directory listing with the usual oddities
PAGE = """<html><body>
<a href="../">Parent</a>
<a class='f' href='20240301T000000-01-x-1D.json'>one</a>
<!-- <a href="20240301T003000-01-x-1D.json">commented out</a> -->
<a href="20240301T010000-01-x-1D.JSON">upper case</a>
<a name="no-href">anchor without href</a>
<A HREF="20240301T013000-02-x-1D.json">upper-case tag</A>
<a href=20240301T020000-01-x-1D.json>unquoted</a>
<a href="latest-x-1D.json">undated</a>
<a href="a&amp;b.json">entity</a>
<a href="20240301T023000-01-x-1D.json.md5">checksum</a>
</body></html>"""


def pages(spark):
    return spark.createDataFrame(
        [("https://feed.invalid/products/1D/?day=2024-03-01", dt.datetime(2024, 3, 2), PAGE)],
        "page_url string, fetched_at timestamp, html string",
    )


def test_links_outside_comments_in_order(spark):
    got = [(r.position, r.href) for r in listing.listing_links(pages(spark)).orderBy("position").collect()]
    assert got == [
        (0, "20240301T000000-01-x-1D.json"),
        (1, "20240301T013000-02-x-1D.json"),
        (2, "20240301T020000-01-x-1D.json"),
        (3, "latest-x-1D.json"),
        (4, "a&b.json"),
    ]


def test_new_files_need_a_time_and_no_successful_download(spark):
    ledger = spark.createDataFrame(
        [
            ("20240301T000000-01-x-1D.json", True, dt.datetime(2024, 3, 1), "01"),
            ("20240301T013000-02-x-1D.json", False, dt.datetime(2024, 3, 1, 1, 30), "02"),
        ],
        "url string, downloaded boolean, date timestamp, `group` string",
    )
    got = {(r.model, r.href, r.grp) for r in feed.new_files(pages(spark), ledger).collect()}
    assert got == {("1D", "20240301T013000-02-x-1D.json", "02"), ("1D", "20240301T020000-01-x-1D.json", "01")}
    settled = feed.settled_files(feed.new_files(pages(spark), ledger), hold_back=1).collect()
    assert [r.href for r in settled] == ["20240301T013000-02-x-1D.json"]


def test_attributes_are_parsed_one_by_one(spark):
    # made up for the test: names that end in href, ">" within a value, numeric references
    page = """<a data-href="no.json">x</a> <a title="a>b" href="yes.json">y</a> <a href="dot&#46;json">z</a>
    <a class=c data-href='n.json' href='hex&#x2e;json'>h</a> <abbr href="abbr.json">q</abbr>"""
    df = spark.createDataFrame([("p", dt.datetime(2024, 3, 2), page)], "page_url string, fetched_at timestamp, html string")
    got = [r.href for r in listing.listing_links(df).orderBy("position").collect()]
    assert got == ["yes.json", "dot.json", "hex.json"]
