"""Personal data in text, found, validated, scored and masked with Spark's own functions.

Regular expressions propose spans; checksums and value ranges confirm them; words
nearby that speak of such data raise their score.  A pattern's matches and the
text between them give the positions of the matches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.tables import new_name
from gridloom.session import read_table

CONTEXT = 40
NEAR = 0.2
BLOCK = 256
PAGE = 1024


class Kind(NamedTuple):
    """``pattern`` proposes spans, ``valid`` confirms the matched text.

    Texts without the characters of ``needs`` are not searched.  ``score`` grows
    by ``NEAR`` if ``context`` is found within ``CONTEXT`` characters of the span,
    up to the next match of the kind.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _address(match: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def _account(match: Column) -> Column:
    """International account numbers: with the first four characters last and letters as 10 to 35, the remainder by 97 is 1."""
    plain = F.translate(match, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(char == "", rest).when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


# Characters of an international account number, by the country code it starts with.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of exactly the length of their country, so that words behind them aren't taken in."""
    each = (rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})(?![A-Za-z0-9])"


# Possessive repetitions and the conditions at the front give the same matches as
# plain ones, but never search a long run of characters again from its middle.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        "@",
        0.8,
        r"mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _address,
        r"[0-9]\.[0-9]",
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, r"[0-9][ -]?[0-9]", 0.7, r"card|visa|master|credit|payment"),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        "+",
        0.6,
        r"phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        _account_pattern(),
        _account,
        r"[A-Z]{2}[0-9]{2}",
        0.8,
        r"iban|account|bank|transfer",
    ),
)
BASE = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(last, value)`` gives after each element, beginning with ``start``.

    Growing an array copies it, so results are collected in blocks and joined
    once; the time stays in proportion to the number of elements.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))

    def one(done: Column, block: Column) -> Column:
        begin = F.array(F.element_at(F.element_at(done, -1), -1))
        after = F.aggregate(block, begin, lambda out, x: F.concat(out, F.array(step(F.element_at(out, -1), x))))
        return F.concat(done, F.array(F.slice(after, 2, BLOCK)))

    return F.aggregate(blocks, F.array(F.array(start)), one, lambda done: F.flatten(F.slice(done, 2, F.size(done))))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order."""
    between = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def found(parts: Column) -> Column:
        ends = _running(parts, F.lit(0), lambda at, x: at + F.length(x["before"]) + F.length(x["match"]))

        def span(x: Column) -> Column:
            around = F.lower(F.concat(F.right(x["before"], F.lit(CONTEXT)), F.lit(" "), F.left(x["after"], F.lit(CONTEXT))))
            score = F.round(kind.score + F.when(around.rlike(kind.context), NEAR).otherwise(0.0), 2)
            return F.struct(F.lit(kind.name).alias("kind"), (x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), score.alias("score"))

        placed = F.arrays_zip(parts["before"].alias("before"), parts["match"].alias("match"), parts["after"].alias("after"), ends.alias("end"))
        return F.transform(F.filter(placed, lambda x: kind.valid(x["match"])), span)

    def zipped(pieces: Column) -> Column:
        # The last piece has no match behind it.
        return F.arrays_zip(F.slice(pieces, 1, F.size(pieces) - 1).alias("before"), matches.alias("match"), F.slice(pieces, 2, F.size(pieces)).alias("after"))

    present = F.contains(text, F.lit(kind.needs)) if len(kind.needs) == 1 else text.rlike(kind.needs)
    return F.when(present, _bound(_bound(between, zipped), found)).otherwise(F.array()).cast(SPANS)


def with_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, column: str = "pii") -> DataFrame:
    """``docs`` with the array of personal data in ``text``: ``kind``, ``start``, ``end``, ``score``.

    Positions count code points, the end is exclusive.  Spans are in the order of
    ``kinds``, then of start; those of different kinds may overlap.  A null text
    has none.  If ``docs`` has the column already, the new one gets underscores in
    front.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn(new_name(docs, column), F.concat(*(_spans(text, k) for k in kinds)))


def _reader(pages: Column) -> Callable[[Column, Column], Column]:
    """Reads parts of a text cut into ``pages`` of equal length, without walking the text from its start."""

    def read(start: Column, end: Column) -> Column:
        first, last = (F.floor(at / PAGE).cast("int") for at in (start, end))
        page = F.coalesce(F.get(pages, first), F.lit(""))
        head = F.substring(page, start % PAGE + 1, F.when(first == last, end - start).otherwise(PAGE))
        middle = F.array_join(F.slice(pages, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        tail = F.substring(F.coalesce(F.get(pages, last), F.lit("")), F.lit(1), end % PAGE)
        return F.when(first == last, head).otherwise(F.concat(head, middle, tail))

    return read


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping ones become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def whole(parts: Column) -> Column:
        read = _reader(parts["pages"])
        reached = _running(parts["spans"], F.lit(0), lambda at, s: F.greatest(at, s["end"]))

        def written(before: Column) -> Column:
            marks = F.transform(
                parts["spans"],
                lambda s, i: F.when(s["start"] >= before[i], F.concat(read(before[i], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""),
            )
            return F.concat(F.array_join(marks, ""), read(F.element_at(before, -1), F.length(text)))

        return _bound(F.concat(F.array(F.lit(0)), reached), written)

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _bound(F.struct(pages.alias("pages"), ordered.alias("spans")), whole)).otherwise(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts, a digest of the common kinds, and all spans."""
    found = with_personal_data(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "pii")

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def of(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in BASE),
        F.sha2(written(of(*BASE)), 256).alias("base_sha256"),
        written(F.col("pii")).alias("spans"),
    )
