"""From raw documents to packed training sequences, in five stored stages.

Toxic documents go, one document of each group of near copies stays, documents
that contain benchmark items go, personal data is masked, and the rest is packed
into sequences of token ids.  Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the folder of the other tables, and all but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import decontamination, packing, pii, simhash, toxicity
from gridloom.llm.tables import new_name, stored
from gridloom.llm.tokens import tokenizer_file
from gridloom.session import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below ``TOXIC``, by a model of the given labels."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    column = new_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, column).where(F.col(column)["score"] < TOXIC).select(docs.columns)


def _told_apart(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each text, and ``(doc_id, text)`` whose id is the id and that number.

    So rows without an id, and those that share one, are told apart by their texts.
    """
    content = new_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64("text"))
    return marked, marked.select(F.struct("doc_id", F.col(content).alias("content")).alias("doc_id"), "text")


def _among(marked: DataFrame, found: DataFrame) -> Column:
    """Whether a row of ``marked`` is one of ``found (doc_id, content)``."""
    return marked["doc_id"].eqNullSafe(found["found_id"]) & (marked[marked.columns[-1]] == found["found_content"])


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Rows are told apart by id and text, so rows that repeat both are copies too.
    """
    marked, texts = _told_apart(docs)
    found = simhash.near_duplicates(texts)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct().toDF("found_id", "found_content")
    return marked.join(kept, _among(marked, kept), "left_semi").dropDuplicates(["doc_id", marked.columns[-1]]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, whether or not they have an id of their own."""
    marked, texts = _told_apart(docs)
    leaks = decontamination.contained_items(texts, read_table(spark, sf_dir, "benchmark"))
    # Stored, so that Spark knows how large the list is before it plans the join.
    leaks = stored(leaks.select("doc_id.*").distinct().toDF("found_id", "found_content"), "leaks")
    return marked.join(leaks, _among(marked, leaks), "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    column = new_name(docs, "pii")
    found = pii.with_personal_data(docs, column=column).withColumn("text", pii.masked(F.col("text"), F.col(column)))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their places in sequences of 1024."""
    return packing.pack_sequences(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
