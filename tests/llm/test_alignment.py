"""Aligned tokens against a plain walk along both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from beamline.llm import alignment
from beamline.llm.chunks import byte_symbols

# Made up for these tests.
TEXTS = [
    "A plain sentence, and another one.",
    None,
    "",
    "   ",
    " starts and ends with spaces  ",
    "x ▁ y",
    "日本語 naïve <|endoftext|> <s> 😀😀",
    "\x00 a\n\nb\t c\r\n",
    "é" * 300,
    "word " * 3000,
    "A plain sentence, and another one.",
]


def file_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def expected():
    """Per text the ids of both sides in groups; none where the tokens do not give the bytes back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(file_of("byte_bpe_50k.json")), SentencePieceProcessor(model_file=file_of("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_symbols())}

    def piece(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found = []
    for text in TEXTS:
        own = first.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(own.ids, own.tokens)] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        groups, sides = [], [b"", b""]
        if b"".join(x for _, x in a) == b"".join(x for _, x in b):
            while a:
                group = ([], [])
                while not group[0] or len(sides[0]) != len(sides[1]):
                    side = int(len(sides[0]) > len(sides[1])) if group[0] else 0
                    i, x = (a, b)[side].pop(0)
                    group[side].append(i)
                    sides[side] += x
                groups.append(group)
        found.append(groups)
    return found


def test_groups_and_links(spark, expected):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = alignment.align_tokens(docs, file_of("byte_bpe_50k.json"), file_of("piece_bpe_32k.model"))
    shown = [";".join("|".join(",".join(map(str, side)) for side in group) for group in groups) for groups in expected]
    assert {r.doc_id: r.groups for r in aligned.collect()} == dict(enumerate(shown))

    links = [[(a[-1], b[-1]) for a, b in groups] for groups in expected]
    counts = Counter(x for own in links for x in own)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for r in alignment.score_links(aligned).collect():
        own, groups = links[r.doc_id], expected[r.doc_id]
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own))
    assert alignment.score_links(aligned.where("false")).count() == 0


def test_search_from_a_start():
    rng = np.random.default_rng(3)
    ends = np.unique(rng.integers(0, 10_000, 3000))
    values = rng.integers(0, ends[-1] + 1, 500)
    exact = np.searchsorted(ends, values)
    start = rng.integers(0, exact + 1)
    assert (alignment.first_not_below(values, ends, start) == exact).all()


def test_both_encoders_together_remember_a_bounded_number_of_chunks():
    with open(file_of("piece_bpe_32k.model"), "rb") as model:
        aligner = alignment.Aligner(alignment.read_file(file_of("byte_bpe_50k.json")), model.read())
    assert aligner.a.limit + aligner.b.limit <= 300_000
