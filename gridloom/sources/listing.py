"""Anchor targets of fetched HTML directory listings, read with native string functions.

Comments are removed first, so commented-out anchors never count.  An anchor's
``href`` may be double-, single- or un-quoted; the value is unquoted and the
named and numeric character references are decoded, and is otherwise kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENT = r"(?s)<!--.*?-->"
# An anchor's attributes are read one by one up to href, so neither a longer name
# that ends in href nor a ">" within a quoted value misleads.
HREF = (
    r"""(?is)<a[\s/]+(?:(?!href[\s=/>])[^\s=>"'/]++(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]++))?[\s/]*)*+"""
    r"""href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
)
NUMERIC = r"(?i)&#(?:[0-9]{1,7}|x[0-9a-f]{1,6});"

# Character references decoded in attribute values, as (reference, character).
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")]


def anchor_hrefs(html: Column) -> Column:
    """Array of the href values of all anchors outside comments, in page order."""
    clean = F.regexp_replace(html, COMMENT, "")
    raw = F.regexp_extract_all(clean, F.lit(HREF), 1)
    return F.transform(raw, _unquote)


def _unquote(r: Column) -> Column:
    first = F.substring(r, 1, 1)
    inner = F.substring(r, F.lit(2), F.length(r) - 2)
    value = F.when((first == '"') | (first == "'"), inner).otherwise(r)
    value = F.aggregate(F.array_distinct(F.regexp_extract_all(value, F.lit(NUMERIC), F.lit(0))), value, _with_character)
    for ref, char in ENTITIES:
        value = F.replace(value, F.lit(ref), F.lit(char))
    return value


def _with_character(text: Column, ref: Column) -> Column:
    """``text`` with the character that a numeric reference such as ``&#46;`` or ``&#x2e;`` stands for."""
    digits = F.regexp_extract(ref, "(?i)[0-9a-f]+", 0)
    code = F.when(F.lower(F.substring(ref, 3, 1)) == "x", digits).otherwise(F.conv(digits, 10, 16))
    return F.replace(text, ref, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))


def listing_links(pages: DataFrame, suffix: str = ".json") -> DataFrame:
    """One row per page fetch and anchor whose href ends with ``suffix`` (case-sensitive).

    ``position`` is the anchor's zero-based order among the page's matching anchors.
    """
    matching = F.filter(anchor_hrefs(F.col("html")), lambda h: h.endswith(F.lit(suffix)))
    return pages.select("page_url", "fetched_at", F.posexplode(matching).alias("position", "href"))
