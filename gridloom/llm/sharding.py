"""Documents dealt to shards of near equal bytes by a k-d tree over their metadata.

Each inner node of the tree halves its shards: rows are cut at the weighted median
of the dimension along which the node is widest, so that a shard holds documents
of a similar kind.  The median is found by its digits: sums of bytes per digit of
the sort key tell in which range it lies, and only that range is looked at again.
All of it is grouped sums, so no task ever holds the rows of a node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.llm.tables import new_name, stored
from gridloom.session import read_table

DIGIT_BITS = 12
DIGITS = 5
CODE_BITS = 2 * DIGIT_BITS
ROWS_PER_CHUNK = 200_000


def text_size(text: Column) -> Column:
    """Bytes of a text and one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def text_shape(text: Column) -> list[Column]:
    """Length, share of bytes beyond ASCII, and word length, each on an even scale.

    They depend on the text alone, so equal texts are never told apart by them.
    """
    size = text_size(text)
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" ")))
    return [F.log2(size), (size - 1 - F.length(text)) / size, F.log2(size / (blanks + 1))]


def _sort_keys(rows: DataFrame, dims: int) -> DataFrame:
    """``rows`` with one key per dimension: its place between the extremes, then the group, then the row."""

    def number(i: int) -> Column:
        return F.when(~F.isnan(F.col("dims")[i]) & (F.abs(F.col("dims")[i]) < float("inf")), F.col("dims")[i])

    # One row with two numbers per dimension.
    ends = rows.agg(*(f(number(i)).alias(f"{f.__name__}{i}") for i in range(dims) for f in (F.min, F.max))).first()
    top = (1 << CODE_BITS) - 1

    def key(i: int) -> Column:
        low, high = ends[f"min{i}"], ends[f"max{i}"]
        flat = low is None or high == low
        code = F.lit(0) if flat else F.coalesce((number(i) - low) / (high - low) * top, F.lit(0.0))
        group = F.shiftrightunsigned("group", 64 - CODE_BITS)
        row = F.shiftrightunsigned(F.xxhash64("row"), 64 - DIGIT_BITS)
        return F.shiftleft(code.cast("bigint"), CODE_BITS + DIGIT_BITS) + F.shiftleft(group, DIGIT_BITS) + row

    return rows.withColumn("keys", F.array(*(key(i) for i in range(dims)))).drop("dims", "group")


def _medians(nodes: DataFrame, dims: int, slack: float) -> DataFrame:
    """``(first, dim, cut)`` for every node that has more than one shard.

    ``nodes`` has a row's node (``first`` and ``leaves``: its first shard and their
    number), ``size`` and ``keys``.  Keys from ``cut`` on go right.  A group of rows
    that weighs at most ``slack`` isn't divided.
    """
    widths = [F.max(F.col("keys")[i]) - F.min(F.col("keys")[i]) for i in range(dims)]
    left = F.floor(F.col("leaves") / 2) / F.col("leaves")
    widest = F.array_max(F.array(*(F.struct(w.alias("width"), F.lit(-i).alias("dim")) for i, w in enumerate(widths))))
    state = nodes.groupBy("first", "leaves").agg(widest.alias("widest"), F.sum("size").alias("total"))
    state = state.select(
        "first",
        (-F.col("widest.dim")).alias("dim"),
        (F.col("total") * left).alias("want"),
        F.lit(0).cast("bigint").alias("below"),
        F.lit(0).cast("bigint").alias("prefix"),
    )
    # At most one row for every two shards.
    state = stored(state, "medians")
    found = []
    for digit in range(DIGITS):
        rest = (DIGITS - 1 - digit) * DIGIT_BITS
        met = nodes.join(F.broadcast(state), "first").withColumn("at", F.shiftright(F.element_at("keys", F.col("dim") + 1), rest))
        sums = met.where(F.shiftright("at", DIGIT_BITS) == F.col("prefix")).groupBy("first", "dim", "want", "below", "at").agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("first").orderBy("at"))
        crossed = sums.withColumn("end", F.col("below") + so_far).where("end >= want").groupBy("first", "dim", "want").agg(F.min(F.struct("at", "end", "size")).alias("m"))
        crossed = stored(crossed.select("first", "dim", "want", (F.col("m.end") - F.col("m.size")).alias("below"), "m.at", "m.size"), "medians")
        # The last digit tells the rows of a group apart, which is worth it for heavy groups only.
        settled = F.lit(True) if rest == 0 else F.col("size") <= (slack if rest == DIGIT_BITS else slack / 8)
        nearer_end = (F.col("want") - F.col("below")) * 2 > F.col("size")
        found.append(crossed.where(settled).select("first", "dim", F.shiftleft(F.col("at") + nearer_end.cast("int"), rest).alias("cut")))
        state = crossed.where(~settled).select("first", "dim", "want", "below", F.col("at").alias("prefix"))
        if state.isEmpty():
            break
    return stored(reduce(DataFrame.unionByName, found), "cuts")


def with_shards(
    rows: DataFrame, size: Column, dims: list[Column], group: Column, shards: int | None = None, target: int | None = None, slack: float = 0.005, column: str = "place"
) -> DataFrame:
    """``rows`` with the struct ``column``: ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    Give the number of ``shards``, or the ``target`` bytes that each should have.
    ``size`` is the weight of a row.  ``dims`` are numbers to cut along; null, NaN
    and infinite ones count as the smallest.  Rows of an equal ``group`` whose
    ``dims`` are equal too stay in one shard, unless they weigh more than ``slack``
    of a shard and lie across a cut: then they are dealt out as the balance needs.
    An empty table gives no rows.  If ``rows`` has the column already, the new one
    gets underscores in front.
    """
    place = new_name(rows, column)
    facts = [size.cast("bigint").alias("size"), F.array(*(d.cast("double") for d in dims)).alias("dims"), F.xxhash64(group).alias("group")]
    base = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("values"), F.monotonically_increasing_id().alias("row"), *facts), "rows")
    count, total = base.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, -(-total // target))
    keyed = _sort_keys(base, len(dims))
    nodes = keyed.withColumn("first", F.lit(0)).withColumn("leaves", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        if not count:
            break
        cuts = _medians(nodes.where("leaves > 1").select("first", "leaves", "size", "keys"), len(dims), slack * total / shards)
        right = F.coalesce(F.element_at("keys", F.col("dim") + 1) >= F.col("cut"), F.lit(False))
        half = F.floor(F.col("leaves") / 2).cast("int")
        # At most one row for every two shards.
        nodes = nodes.join(F.broadcast(cuts), "first", "left").select(
            "values",
            "row",
            "size",
            "keys",
            F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(right, F.col("leaves") - half).when(F.col("leaves") > 1, half).otherwise(F.lit(1)).alias("leaves"),
        )
    chunks = max(1, -(-count // (shards * ROWS_PER_CHUNK)))
    placed = nodes.select("values", "row", F.col("first").alias("shard"), F.pmod(F.xxhash64("row"), F.lit(chunks)).alias("chunk"))
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")
    order = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row"))
    slotted = placed.withColumn("order", order).join(counts.select("shard", "chunk", before.alias("before")), ["shard", "chunk"])
    slot = (F.col("before") + F.col("order") - 1).cast("bigint")
    return slotted.select("values.*", F.struct("shard", slot.alias("slot")).alias(place))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with their places."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", text_size(text).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content"), F.array(*text_shape(text)).alias("shape"))
    placed = with_shards(facts, F.col("size"), [F.col("shape")[i] for i in range(3)], F.col("content"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.*", F.lit(None).cast("int").alias("grown_shard"))
