"""Texts rearranged for infilling: layouts, shares and exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm import infilling

DRAWS = st.tuples(*[st.integers(0, 2**32 - 1)] * 4)


def plainly(text: str, draws) -> tuple:
    """The definition, on strings."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@given(st.text(st.one_of(st.sampled_from("ab Zz<>PSM\n"), st.characters(exclude_categories=["Cs"]))), DRAWS)
def test_layout_and_restoration(text, draws):
    found = infilling.fill_in_middle(text, draws)
    assert tuple(found) == plainly(text, draws)
    assert infilling.restore(found.output, found.form) == text


@pytest.mark.parametrize("draws", [(0, 0, 0, 0), (0, 10**9, 0, 99), (3, 1, 0, 50)])
def test_marks_made_by_the_cuts_are_told_from_the_parts(draws):
    for text in ("<P", "P><S", "><M<", "word " * 200_000):
        found = infilling.fill_in_middle(text, draws)
        assert infilling.restore(found.output, found.form) == text


def test_documents_of_any_kind(spark):
    texts = [None, "", "plain words here", "has <S> in it", "ß" * 50_000, "plain words here"]
    docs = spark.createDataFrame([(None if i == 4 else i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, infilling string")
    found = infilling.with_infilling(docs, share=1.0)
    assert found.columns == ["doc_id", "text", "infilling", "_infilling"]
    back = infilling.restored(found["_infilling.output"], found["_infilling.form"])
    for r in found.withColumn("back", back).collect():
        wanted = plainly(r.text or "", [*infilling.draws_of(r.doc_id, 1)[:2], 0, infilling.draws_of(r.doc_id, 1)[3]])
        assert tuple(r._infilling) == wanted
        assert r.back == (r.text or "") and r.infilling == "old"
    assert infilling.with_infilling(docs.limit(0)).collect() == []


def test_digests_of_documents(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in infilling.document_infilling(spark, sf_small).collect():
        draw = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        n, form, prefix, middle, output = plainly(texts[r.doc_id], [int(draw[i : i + 8], 16) for i in (0, 8, 16, 24)])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest())
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
