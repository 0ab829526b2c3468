"""Preparing a corpus for training: each stage works on the documents that the one before it kept.

The first stage numbers the rows, and the others tell them apart by that
number, so documents with a null or repeated ``doc_id`` are treated like all
others.  Null and empty texts pass every stage: they are ordinary, hold
nothing to remove, are near-duplicates of each other, so that one of them
stays, and pack as a single end token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.llm import packing, personal_data, repeated_lines, simhash, toxicity
from beamline.llm.components import remove_folders, stored, stored_folders
from beamline.llm.jobs import tokenizer_path

ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique row number in the order of ``doc_id``, written once so that it stays the same.

    Sorting by place too spreads rows that share a ``doc_id`` or have none.
    """
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), ROW)
    return stored(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, as long as their texts are now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7, with their row numbers."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    rows = numbered(docs)
    scored = toxicity.score_texts(rows, toxicity.labelled_texts(rows, labels), key=ROW)
    return rows.join(scored.where("score >= 0.7").select(ROW), ROW, "left_anti").select(rows.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with only the first copy of passages of 50 words or more."""
    return measured(repeated_lines.remove_repeated_runs(docs, key=ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    groups = simhash.near_duplicates(docs, words=3, radius=3, key=ROW)
    return docs.join(groups.where(F.col(ROW) == F.col("component_id")).select(ROW), ROW, "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return measured(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document, with their token ids, in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read by the next.

    What a stage has written is removed once the next one is done with it.
    """
    docs, before = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), []
    for name, stage in STAGES:
        with stored_folders() as made:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_folders(spark, [*before, *made[:-1]])
        before = made[-1:]
    return docs
