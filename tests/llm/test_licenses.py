"""License statements against a plain version: phrases word by word, notices by comparing every block with every notice."""

from __future__ import annotations

import re

import numpy as np
import pytest

from beamline.llm import licenses

# Made up for these tests.
NOTICES = {"you may copy this red work for any use": "red", "all blue rights are kept by the owner of the blue work": "blue", "you may copy this green work": "green"}
WORDS = "you may copy this red work for any use all blue rights are kept by the owner of green other words here".split()


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def shares(text: str | None, least: float) -> dict[str, float]:
    own, found = words(text), {}
    for notice, label in NOTICES.items():
        span = 8 if len(notice.split()) <= 8 else 16
        wanted = set(notice.split())
        for at in range(0, len(own), span):
            share = len(wanted & set(own[at : at + 2 * span])) / len(wanted)
            if share >= least:
                found[label] = max(share, found.get(label, 0))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(7)
    some = [" ".join(rng.choice(WORDS, n)) for n in rng.integers(1, 60, 300)]
    odd = [None, "", " .,; ", "You MAY copy—this GREEN work", "under the MIT license", "x " * 20_000 + "you may copy this green work"]
    return [*odd, *some, *some[:5], *list(NOTICES)]


@pytest.mark.parametrize("least", [0.6, 0.8, 1.0])
def test_every_block_that_holds_enough_of_a_notice_is_found(spark, texts, least):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(3)
    rows = licenses.find_licenses(docs, NOTICES, least=least).collect()
    found = {r.doc_id: {n.label: pytest.approx(n.share) for n in r.notices} for r in rows}
    assert found == {i: shares(t, least) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_words for r in rows} == {i: len(words(t)) for i, t in enumerate(texts)}


def test_phrases_lie_where_their_words_stand(spark):
    rng = np.random.default_rng(8)
    parts = ["under the MIT License", "under", "the", "mit", "license", "Apache License, Version 2.0", "version", "CC BY-NC", "cc", "é"]
    texts = [None, *(" ".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 300))]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        own, expected = words(texts[r.doc_id]), []
        for phrase, label in licenses.PHRASES.items():
            size = len(phrase.split())
            at = [i for i in range(len(own)) if own[i : i + size] == phrase.split()]
            expected += [(label, len(at), at[0], at[-1])] if at else []
        assert [tuple(p) for p in r.phrases] == expected


def test_known_notices_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, f"Header.\n{n}.\nCode.") for n in licenses.NOTICES], "doc_id long, text string")
    assert {n.label for r in licenses.find_licenses(docs).collect() for n in r.notices} == set(licenses.NOTICES.values())
    assert licenses.find_licenses(docs.where("false")).count() == 0
