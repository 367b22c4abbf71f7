"""Not-modified captures of a web archive, resolved to the response they stand for.

A crawler that asks again for a page may be told that it hasn't changed (status
304) and then stores a revisit record without a body.  Each revisit is joined to
the latest earlier full response of the same canonical URL.  If their validators
agree, the revisit stands for that response, with the headers that a 304 may
update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body, or one connection; a 304 leaves them as they were.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, ``www`` prefix, default port and fragment, host in lower case and parameters in order."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www[0-9]*\.", ""), ":(80|443)?$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    return F.concat(
        host,
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))),
    )


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of repeated names the first counts, null is no header."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(pairs, lambda e: e["key"])
    first = F.filter(pairs, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, update: Column) -> Column:
    """``stored`` headers, replaced or extended by those that a 304 may update."""
    allowed = F.map_filter(update, lambda k, v: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k))
    return F.map_concat(kept, allowed)


def _agree(stored: Column, update: Column, stored_digest: Column, digest: Column) -> Column:
    """Whether the strongest validator of the revisit equals the response's; null if it has none."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return (
        F.when(update["etag"].isNotNull(), F.coalesce(tag(stored) == tag(update), F.lit(False)))
        .when(update["last-modified"].isNotNull(), F.coalesce(stored["last-modified"] == update["last-modified"], F.lit(False)))
        .when(digest.isNotNull(), F.coalesce(stored_digest == digest, F.lit(False)))
    )


def resolve_revisits(records: DataFrame, slot: str = "day") -> DataFrame:
    """One row per revisit of ``records``, with the response it stands for.

    ``records`` has record_id, url, captured_at, kind (``response`` or
    ``revisit``), status, headers (map) and payload_digest.  Full responses are
    those of status 200.  The result has record_id, url (canonical), captured_at,
    response_id, response_at, outcome and headers.  ``outcome`` is ``resolved``,
    ``unverified`` (the revisit has no validator), ``changed`` (validators differ)
    or ``missing`` (no earlier response, or no URL or time); the last two keep the
    revisit's own headers.

    A response of the same moment isn't earlier; of several at one moment the
    largest record_id counts.  The history of a URL is searched per ``slot`` of
    time, with the last response before each slot carried into it, so the many
    captures of a popular URL spread over tasks.  Repeated rows stay.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    events = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id",
        canonical_url(F.col("url")).alias("url"),
        "captured_at",
        F.coalesce(full, F.lit(False)).alias("is_response"),
        lower_names(F.col("headers")).alias("headers"),
        "payload_digest",
        F.date_trunc(slot, "captured_at").alias("slot"),
    )
    known = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(
        F.col("is_response"),
        F.struct(F.col("captured_at").alias("at"), F.col("record_id").alias("id"), "headers", F.col("payload_digest").alias("digest")),
    )
    ordered = events.where(known).withColumn("response", response)

    slots = ordered.groupBy("url", "slot").agg(F.max_by("response", F.when(F.col("is_response"), F.struct("captured_at", "record_id"))).alias("latest"))
    before = Window.partitionBy("url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("url", "slot", F.last("latest", ignorenulls=True).over(before).alias("carried"))

    # At equal times revisits come first, so that they don't see a response of the same moment.
    within = Window.partitionBy("url", "slot").orderBy("captured_at", "is_response", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    seen = ordered.withColumn("response", F.last("response", ignorenulls=True).over(within)).where(~F.col("is_response"))
    found = seen.join(carried, ["url", "slot"], "left").withColumn("response", F.coalesce("response", "carried")).drop("carried")
    unknown = events.where(~known & ~F.col("is_response")).withColumn("response", F.lit(None).cast(ordered.schema["response"].dataType))
    joined = found.unionByName(unknown)

    agree = _agree(F.col("response.headers"), F.col("headers"), F.col("response.digest"), F.col("payload_digest"))
    outcome = (
        F.when(F.col("response").isNull(), "missing").when(agree.isNull(), "unverified").when(agree, "resolved").otherwise("changed")
    )
    stands = F.col("outcome").isin("resolved", "unverified")
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        F.col("response.id").alias("response_id"),
        F.col("response.at").alias("response_at"),
        "outcome",
        F.when(stands, merged_headers(F.col("response.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
