"""Secrets and personal data against Python's regular expressions, on made-up strings."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from gridloom.llm import pii, secret_scan

SECRETS = [
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def mixed(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 22))) for _ in range(n)]


def test_secrets_equal_separate_expressions():
    scan = secret_scan.scanner(secret_scan.BASE_RULES + secret_scan.TOKEN_RULES)
    parts = ["password", "Token", "api_key", "=", ":", " ", '"', "abcdef0123", "AKIA", "ABCD12", "é", "\n", "0f", "-", "passwd", "...."]
    for text in ["", *mixed(parts, 3000, 1)]:
        want = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(SECRETS) for m in re.finditer(p, text) if ok(m))
        assert [(a, k, b) for a, b, k in secret_scan.find_secrets(text, scan) if k < 3] == want, text


def test_secret_column_on_odd_rows(spark):
    # made-up credentials
    rows = [(1, "é token = abcdefghijkl!", 5), (1, None, 6), (None, "", 7), (2, "x" * 200_000, 8)]
    got = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id int, text string, start int")).collect()
    assert [[tuple(s) for s in r.secrets] for r in got] == [[("assign", 2, 22)], [], [], []]
    assert [r.start for r in got] == [5, 6, 7, 8]


def test_personal_data_equals_separate_expressions(spark):
    parts = ["a@b.c", "_", "x", "@", ".", "1", "300", "4111 1111 1111 1111", " ", "-", "+", "+1 (555) 010-2000", "é", "\n", "😀", "0"]
    texts = [*mixed(parts, 1500, 2), None, "1 " * 30_000, "a" * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pii.with_personal_data(df).collect():
        want = [(k, m.start(), m.end()) for k, (p, ok) in PERSONAL.items() for m in re.finditer(p, r.text or "") if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.pii if s.kind in PERSONAL] == want, r.text


def test_account_numbers_context_and_masking(spark):
    # an account number from public documentation, and the same with a wrong checksum
    rows = [("my bank account GB82 WEST 1234 5698 7654 32, é",), ("GB83 WEST 1234 5698 7654 32",), ("a@b.c or +1 555 010 2000",)]
    df = pii.with_personal_data(spark.createDataFrame(rows, "text string"))
    found = df.select("pii", pii.masked(F.col("text"), F.col("pii")).alias("masked")).collect()
    assert [(s.kind, s.score) for s in found[0].pii] == [("iban", 1.0)]
    assert found[1].pii == []
    assert [r.masked for r in found] == ["my bank account [IBAN], é", rows[1][0], "[EMAIL] or [PHONE]"]


def test_account_numbers_end_before_the_next_word(spark):
    # account numbers from public documentation in made-up sentences
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    behind = [" Thanks", " BIC COBADEFF", " 12 May", " A", " NL91 ABNA 0417 1643 00", "\nI", "", ", ok"]
    rows = [(f"To {n}{b}", n) for n in numbers for b in behind]
    for r in pii.with_personal_data(spark.createDataFrame(rows, "text string, number string")).collect():
        found = [r.text[s.start : s.end] for s in r.pii if s.kind == "iban"]
        assert found == [r.number, *(["NL91 ABNA 0417 1643 00"] if "NL91" in r.text else [])], r.text


def test_time_grows_with_the_text(spark):
    def seconds(n):
        text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(n))
        df = spark.createDataFrame([(text,)], "text string")
        begin = time.perf_counter()
        found = pii.with_personal_data(df).select(F.size("pii").alias("n"), pii.masked(F.col("text"), F.col("pii")).alias("masked")).first()
        assert found.n == n and found.masked == " ".join(["[IP]"] * n)
        return time.perf_counter() - begin

    seconds(2_000)
    few = min(seconds(30_000) for _ in range(2))
    assert seconds(90_000) < 6 * few


def test_masking_of_overlapping_and_distant_spans(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(60):
        text = "".join(rng.choice("abc é😀") for _ in range(rng.choice([0, 5, 1024, 1025, 5000])))
        starts = [rng.randint(0, len(text)) for _ in range(rng.choice([0, 1, 4, 600]))]
        rows.append((text, [("x", a, min(len(text), a + rng.choice([1, 3, 40, 2000])), 0.5) for a in starts]))
    df = spark.createDataFrame(rows, f"text string, spans {pii.SPANS}")
    for (text, spans), r in zip(rows, df.select(pii.masked(F.col("text"), F.col("spans")).alias("masked")).collect()):
        want, at = "", 0
        for _, a, b, _ in sorted(spans, key=lambda s: s[1:3]):
            want += f"{text[at:a]}[X]" if a >= at else ""
            at = max(at, b)
        assert r.masked == want + text[at:]
