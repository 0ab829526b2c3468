"""File order, packing to the end of a partition, adaptive limits and the values that the ready-made jobs return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from beamline.llm import jobs, packing, quality, token_files

# Made up for these tests.
TEXTS = ["mail a.b@example.com and 10.0.0.1", None, "", "a  b\n\nc", "日本語 😀", "word " * 300, "under the MIT License", "a  b\n\nc"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(0, [1.0, 0.0], 1), (1, [1.0, 0.01], 1), (2, [0.0, 1.0], 1), (3, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, dtype="<u4") for t in TEXTS]


def test_token_files_hold_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('some words ', cast(1 + id * 7919 % 60 as int)) text").repartition(5)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        token_files.write_tokens(docs, f"{tmp_path}/tokens", tokenizer_file("byte_bpe_50k.json"))
        blocks = spark.read.parquet(f"{tmp_path}/tokens/blocks").select("_metadata.file_name", "_metadata.file_block_start", "start", "keys").toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(set(blocks["file_name"])) > 1
    # Rows of one file come in their stored order.
    in_files = blocks.sort_values("file_name", kind="stable")
    assert in_files["start"].is_monotonic_increasing
    assert np.concatenate(list(in_files["keys"])).tolist() == list(range(3000))


def test_only_documents_that_fill_open_space_are_cut(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('a ', cast(5 + id * 7919 % 50 as int)) text").coalesce(1)
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 64).toPandas()
    cut = pieces[pieces["length"] < pieces["doc_tokens"]]["doc_id"].unique()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert len(cut) < 150 and cut.min() > 3700
    assert filled.sum() / (64 * len(filled)) > 0.999


def test_a_groups_own_quantiles_decide(spark):
    clean, signs = [f"word{i}" for i in range(100)], [f"word{i}" + "#" * (i % 2) for i in range(100)]
    rows = [(i, " ".join(signs if i % 10 < (1 if i < 500 else 6) else clean), "a" if i < 500 else "b") for i in range(1000)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, kind string"), groups=("kind",))
    assert {r.doc_id for r in found.where("not kept").collect()} == {i for i in range(500) if i % 10 == 0}
    assert {r.doc_id: r.n_symbols for r in found.collect()} == {i: t.count("#") for i, t, _ in rows}


def test_digests_of_token_jobs(spark, folder, ids):
    full = [np.append(x, 0).astype("<u4") for x in ids]
    starts = np.cumsum([0, *map(len, full)])
    expected = {i: (starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(full)}
    assert {r[0]: tuple(r[1:]) for r in jobs.token_files(spark, folder).collect()} == expected
    for r in jobs.packed_sequences(spark, folder).collect():
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(full[r.doc_id][r.start : r.start + r.length].tobytes()), len(full[r.doc_id]))
    sha = lambda x: hashlib.sha256(x).hexdigest()
    coded = {r[0]: tuple(r[1:]) for r in jobs.codec_round_trip(spark, folder).collect()}
    assert coded == {i: (len(x), sha(x.tobytes()), sha((t or "").encode())) for i, (x, t) in enumerate(zip(ids, TEXTS))}
    aligned = {r.doc_id: r for r in jobs.aligned_tokens(spark, folder).collect()}
    assert [aligned[i].groups_sha256 == "" for i in range(len(TEXTS))] == [not t for t in TEXTS]
    assert all(r.n_groups == r.n_links <= min(r.n_a, r.n_b) for r in aligned.values())


def test_values_of_document_jobs(spark, folder):
    counts = {r.doc_id: (r.n_bytes, r.over_limit) for r in jobs.token_counts(spark, folder, 100).collect()}
    assert counts == {i: (len((t or "").encode()), i == 5) for i, t in enumerate(TEXTS)}
    scored = {r.doc_id: r for r in jobs.toxicity_scores(spark, folder).collect()}
    assert {i: r.held_out for i, r in scored.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored.values())
    kept = {r.doc_id: (r.text, r.removed_chars) for r in jobs.first_copies_of_lines(spark, folder).collect()}
    assert kept == {i: (t, 0) for i, t in enumerate(TEXTS)}
    private = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert (private[0].n_email, private[0].n_ip, private[0].spans) == (1, 1, "email:5:20,ip:25:33")
    assert private[0].base_sha256 == hashlib.sha256(b"email:5:20,ip:25:33").hexdigest()
    licensed = {r.doc_id: r for r in jobs.license_labels(spark, folder).collect()}
    assert tuple(licensed[6])[1:] == (4, 1, 0, 0, "mit", "mit", 1.0)
    assert tuple(licensed[1])[1:] == (0, 0, None, None, "", "", 0.0)
    measured = {r.doc_id: r.n_words for r in jobs.quality_rules(spark, folder).collect()}
    assert measured == {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(TEXTS)}


def test_values_of_vector_jobs(spark, folder):
    near = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in jobs.near_duplicate_vectors(spark, folder).collect()}
    assert near == {0: (1, 0, True), 1: (1, 0, False), 2: (0, 2, True), 3: (0, 3, True)}
    white = jobs.whitened_vectors(spark, folder).groupBy("vec_id").agg(F.count("*"), F.max("n")).collect()
    assert {tuple(r) for r in white} == {(0, 2, 3), (1, 2, 3), (2, 2, 3)}
    groups = {r.doc_id: r.component_id for r in jobs.near_duplicate_texts(spark, folder).collect()}
    assert (groups[2], groups[7]) == (1, 3)
