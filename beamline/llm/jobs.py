"""Ready-made jobs of the training-data operators over the tables of one folder.

Each takes (spark, folder) and applies one operator with production settings
to every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.llm import alignment, bpe, embeddings, licenses, packing, personal_data, quality, repeated_lines, simhash, toxicity, whitening
from beamline.llm import token_counts as counting
from beamline.llm import token_files as files
from beamline.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str, context: int = 4096) -> DataFrame:
    """Tokens per document, and whether it is longer than a context of 4,096 tokens."""
    counted = counting.count_tokens(documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as coded token files and returns each document's place, length and digest as read back."""
    target = new_work_dir(spark, "token-files")
    files.write_tokens(documents(spark, folder), target, tokenizer_path("byte_bpe_50k.json"))
    return files.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), 1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def codec_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    decoded = bpe.encode_texts(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), decode=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of three-word shingles and the group of texts within three bits, for every document."""
    return simhash.near_duplicates(documents(spark, folder), words=3, radius=3)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), least=0.98)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the limits of its language and source."""
    return quality.judge(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    base = personal_data.BASE_KINDS

    def count(spans: Column, kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def summary(spans: Column) -> Column:
        counts = [count(spans, i).alias(f"n_{k.name}") for i, k in enumerate(base)]
        digest = F.sha2(personal_data.listed(F.filter(spans, lambda s: s["kind"] < len(base))).cast("binary"), 256)
        return F.struct(*counts, digest.alias("base_sha256"), personal_data.listed(spans).alias("spans"))

    found = personal_data.find_personal_data(documents(spark, folder))
    return found.select("doc_id", quality.let(F.col("found"), summary).alias("s")).select("doc_id", "s.*")


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, with models that learn from the labels of two thirds of them."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = toxicity.score_texts(docs, toxicity.labelled_texts(docs, labels))
    return scored.select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def first_copies_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with only the first copy of each repeated passage of lines, and how many characters went."""
    docs = documents(spark, folder)
    size = F.length(F.coalesce("text", F.lit("")))
    kept = repeated_lines.remove_repeated_runs(docs.select("doc_id", "text", size.alias("chars_before")))
    return kept.select("doc_id", "text", (F.col("chars_before") - size).cast("long").alias("removed_chars"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Places of license phrases in every document, and the labels of all license statements found."""
    found = licenses.find_licenses(documents(spark, folder))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    own, others = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("phrases.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.last").alias("last_word"),
        listed(own).alias("base_labels"),
        listed(F.concat(own, others)).alias("labels"),
        F.when(F.size(own) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight leading principal components of all vectors, scaled to unit variance, one row each."""
    whole = whitening.whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), 8)
    parts = whole.select("*", F.posexplode("whitened").alias("place", "value"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the groups that cover the same bytes."""
    aligned = alignment.align_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    scored = alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
