"""Each operator against a plain version on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beamline.llm import bpe, chunks, embeddings, huffman, packing, personal_data, quality, repeated_lines, simhash, token_counts, token_files, toxicity

# Made up for these tests: personal data, toxic words and texts are invented.
PASSAGE = "\n".join(f"line {i} of a passage that several documents share word for word" for i in range(6))
TEXTS = [
    "A plain sentence, and another one.",
    None,
    "",
    "   ",
    "a  b\t c \n\n d\n e \n",
    "it's 3.5% — naïve café 日本語 😀😀 <|endoftext|> x",
    "word " * 3000,
    "x" * 5000,
    "intro\n" + PASSAGE + "\nown end",
    "other start\n" + PASSAGE,
    "A plain sentence, and another one.",
    "mail a.b@example.com, 10.0.0.1, 4111 1111 1111 1111 or +1 (555) 010-9999; not 999.1.1.1",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def expected_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def ids_of(stored: bytes) -> list[int]:
    return np.frombuffer(stored, dtype="<u4").tolist()


def test_token_counts(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert found == {i: (len((t or "").encode()), len(processor.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_bpe_round_trip(docs, empty, expected_ids):
    file = tokenizer_file("byte_bpe_50k.json")
    rows = bpe.decode_ids(bpe.encode_texts(docs, file), file).collect()
    assert {r.doc_id: ids_of(r.ids) for r in rows} == expected_ids
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert sorted(bpe.encode_texts(docs, file, decode=True).collect()) == sorted(rows)
    assert bpe.encode_texts(empty, file).count() == 0


@pytest.mark.parametrize("coder", [chunks.ChunkEncoder, bpe.BytePairCodec])
def test_chunks_give_the_ids_of_whole_texts(coder):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    rng = np.random.default_rng(6)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u3000", "\x1c", "\x85", "a", "word", "'s", "12", "é", "日本", "<", "|>", "<|endoftext|>", ",", "...", "😀", "ǅ", "_"]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 14, 5000)]
    ids, bounds = coder(chunks.read_file(file)).encode(pa.array([None, *texts]), 0)
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [[0], *([*e.ids, 0] for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False))]


def test_token_files_round_trip(spark, docs, empty, expected_ids, tmp_path):
    file = tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(docs, f"{tmp_path}/some", file)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/some").collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for r in rows:
        assert ids_of(r.ids) == [*expected_ids[r.doc_id], 0]
        assert (r.start, r.n_tokens) == (start, len(expected_ids[r.doc_id]) + 1)
        start += r.n_tokens
    token_files.write_tokens(empty, f"{tmp_path}/none", file)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("limit", [11, 20])
def test_huffman_blocks(limit):
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, 50_000), 1500).astype(np.int64)
    lengths = huffman.code_lengths(np.bincount(ids), limit)
    assert lengths.max() <= limit and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    coder = huffman.BlockCoder(lengths)
    for part in (ids, ids[:1], ids[:513], ids[:0]):
        assert (coder.decode(*coder.encode(part), part.size) == part).all()


def test_packing_places_every_token_once(docs, empty, expected_ids):
    file = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, file, 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert ids_of(r.ids) == [*expected_ids[r.doc_id], 0][r.start : r.start + r.length]
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in (*by_doc.values(), *by_sequence.values()):
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert {i: sum(n for _, n in p) for i, p in by_doc.items()} == {i: len(x) + 1 for i, x in expected_ids.items()}
    assert max(sum(n for _, n in p) for p in by_sequence.values()) <= 64
    assert packing.pack_documents(empty, file).count() == 0


def test_best_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(2)
    packer = packing.SequencePacker(16)
    for length in rng.integers(1, 16, 400).tolist():
        costs = {}
        for level in range(17 - length):
            if level == 0 or packer.levels[level]:
                after = packer.levels.copy()
                if level:
                    after[level] -= 1
                if level + length < 16:
                    after[level + length] += 1
                costs[level] = int((after**2).sum())
        assert costs[packer.best_level(length)] == min(costs.values())
        packer.place(length)


def smallest_reachable(keys, linked) -> dict[int, int]:
    found = {k: k for k in keys}
    pairs = [(a, b) for a, b in combinations(keys, 2) if linked(a, b)]
    for _ in keys:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_simhash_groups(spark, docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert bits == {i: simhash.fingerprint(t, 3) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(bits, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_sliced_distances():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 62, 8, dtype=np.uint64).repeat(40)
    values ^= np.uint64(1) << rng.integers(0, 64, values.size, dtype=np.uint64)
    sizes = np.array([200, 119, 1])
    group = np.repeat(np.arange(3), sizes)
    found = {(a, b) for i, j in simhash.close_rows(values, sizes, 2) for a, b in zip(i.tolist(), j.tolist())}
    assert found == {(a, b) for a, b in combinations(range(values.size), 2) if group[a] == group[b] and int(values[a] ^ values[b]).bit_count() <= 2}


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 24))
    vectors = (base.repeat(12, axis=0) + 0.08 * rng.normal(size=(72, 24))).tolist()
    vectors += [vectors[0], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        if rows[a][2] != rows[b][2] or 5 in (a, b) or max(a, b) > 72:
            return False
        return np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    expected = smallest_reachable(range(len(rows)), linked)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    assert found == {i: (sum(linked(i, j) for j in range(len(rows)) if j != i), c, i == c) for i, c in expected.items()}
    assert embeddings.near_duplicates(table.where("false")).count() == 0


def test_repeated_passages_keep_their_first_copy(docs, empty):
    rows = {r.doc_id: r for r in repeated_lines.remove_repeated_runs(docs).collect()}
    assert rows[9].text == "other start" and rows[9].n_tokens == "clash"
    assert {i: r.text for i, r in rows.items() if i != 9} == {i: t for i, t in enumerate(TEXTS) if i != 9}
    assert repeated_lines.remove_repeated_runs(empty).count() == 0


def test_quality_measures(spark, docs, empty):
    for r in quality.judge(docs, groups=("n_tokens",)).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(windows) if len(windows) < 4000 and windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.base_failed and r.kept)
    assert quality.judge(empty, groups=("n_tokens",)).count() == 0


def test_quality_limits_follow_the_group(spark):
    clean, junk = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}###" for i in range(80))
    rows = [(i, junk if i == 0 or i > 50 else clean, "a" if i <= 50 else "b") for i in range(100)]
    found = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, kind string"), groups=("kind",)).collect()}
    assert found == {i: i != 0 for i in range(100)}


def test_personal_data(docs, empty):
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.listed(F.col("found")).alias("spans")).collect()}
    assert found.pop(11) == "email:5:20,ip:22:30,card:32:51,phone:55:72"
    assert set(found.values()) == {""}
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts.pop(11) == "mail [email], [ip], [card] or [phone]; not 999.1.1.1"
    assert texts == {i: t for i, t in enumerate(TEXTS) if i != 11}
    assert personal_data.redact(empty).count() == 0


@pytest.mark.parametrize(
    "text, spans",
    [
        ("a@b.com_x@y.com", "email:0:7,email:7:15"),
        ("GB82 WEST 1234 5698 7654 32", "account:0:27"),
        ("GB83 WEST 1234 5698 7654 32", ""),
        ("GB82 WEST 1234 5698 7654 32 Please", "account:0:27"),
        ("GB82 WEST 1234 5698 7654 32 BIC 2024", "account:0:27"),
        ("XY12 GB82WEST12345698765432 DE89 3704 0044 0532 0130 00 Thanks", "account:5:27,account:28:55"),
        ("token = " + "0123456789abcdef" * 2, "secret:8:40"),
        ("0123456789abcdef" * 2, ""),
        ("keys: " + ", ".join(["0123456789abcdef" * 2] * 4), "secret:6:38,secret:40:72,secret:74:106,secret:108:140"),
        ("call 555-123-4567 or 555-123-4568", "local_phone:5:17,local_phone:21:33"),
        ("555-123-4567, 555-123-4568 (fax)", "local_phone:0:12,local_phone:14:26"),
        ("call 555-123-4567" + " and" * 11 + " 555-123-4568", "local_phone:5:17"),
        ("😀 1.2.3.4", "ip:2:9"),
    ],
)
def test_personal_data_cases(spark, text, spans):
    row = spark.createDataFrame([(text,)], "text string").select(personal_data.listed(personal_data.find_spans(F.col("text"))))
    assert row.first()[0] == spans


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    words, bad = [f"word{i}" for i in range(300)], ["blorp", "snarg", "fizzle"]
    rows = []
    for i in range(1200):
        text = rng.choice(words, 60).tolist()
        if i % 4 == 0:
            text[:: 20] = rng.choice(bad, 3).tolist()
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(table.where("doc_id >= 900"), table.where("doc_id < 900")).collect()}
    assert np.mean([(s >= 0.7) == (i % 4 == 0) for i, s in scores.items()]) > 0.97


def test_toxicity_of_odd_texts(docs, empty):
    examples = docs.select("text", F.lit(None).cast("int").alias("toxic"))
    assert {r.score for r in toxicity.score_texts(docs, examples).collect()} == {0.5}
    assert toxicity.score_texts(empty, examples).count() == 0


def test_every_word_has_its_own_counts(spark):
    texts = spark.range(300).selectExpr("cast(id % 2 as int) toxic", "array_join(transform(sequence(1, 1000), i -> concat('w', id * 1000 + i)), ' ') text")
    counts = toxicity.context_counts(texts)
    assert counts.where("ordinary + toxic = 1").count() == 300_000


def test_toxicity_by_join_equals_that_in_workers(spark, docs, monkeypatch):
    examples = spark.range(400).selectExpr("cast(id % 2 as int) toxic", "concat_ws(' ', 'a', id, if(id % 2 = 0, 'plain', 'blorp'), id + 1, 'word') text")
    rows = docs.union(docs.selectExpr("cast(null as long)", "'some blorp and blorp'", "n_tokens").limit(2))
    scores = lambda: sorted((r.doc_id is None, r.doc_id or 0, r.evidence, r.telling, r.score) for r in toxicity.score_texts(rows, examples).collect())
    held = scores()
    monkeypatch.setattr(toxicity, "HELD_WORDS", 0)
    np.testing.assert_allclose(np.array(scores(), dtype=float), np.array(held, dtype=float), atol=1e-9)
    assert len(held) == len(TEXTS) + 2


def test_pipeline_keeps_one_of_equal_rows_whatever_their_ids(spark, tmp_path):
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = [(None, "no id but a text of its own"), (None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (1, "short"), (2, "said twice"), (2, "said twice")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
    kept = sorted((r.text, r.doc_id) for r in docs.collect() if r.text)
    assert kept == sorted([("no id but a text of its own", None), (PASSAGE, 1), ("short", 1), ("said twice", 2)])


def test_whole_pipeline_over_odd_rows(spark, tmp_path, monkeypatch):
    """The last stages redact and pack what is left; a column of the documents that is called row_id stays theirs."""
    root = tmp_path / "shared"
    monkeypatch.setattr("beamline.session.checkpoint_root", lambda spark: str(root))
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = [None, "", "write to a.b@example.com today", PASSAGE, PASSAGE, "write to a.b@example.com today"]
    spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row_id string").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: tokenizer.decode(ids_of(r.ids)[:-1]) for r in pieces}
    assert found == {0: "", 2: "write to [email] today", 3: PASSAGE}
    assert len(list(root.iterdir())) == 1  # only the result is left

    redacted = corpus_pipeline.redact_personal_data(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert {r.doc_id: r.text for r in redacted.collect()}[2] == "write to [email] today" and redacted.columns == ["doc_id", "text", "row_id"]
