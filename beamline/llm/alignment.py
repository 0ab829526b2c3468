"""Aligning the tokens that two tokenizers cut from the same texts.

Both encode a space and the text: a byte-level BPE tokenizer (A) and a piece
model (B) that puts the space there itself.  Each token ends at a byte of the
text, so a text gives two ascending lists of ends.  The ends in the shorter
list are looked up in the longer one by exponential, then binary search.
Common ends cut both lists into groups of tokens that cover the same bytes,
and the ranks of these ends tell how many tokens of each list a group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.chunks import ChunkEncoder, ChunkMemo, byte_symbols, read_file, text_slices, values_of
from beamline.llm.components import stored
from beamline.llm.token_counts import check_model
from beamline.llm.workers import worker_state
from beamline.operators.joins import join_small

SLICE_BYTES = 1 << 20  # of text that is aligned at once
MEMO_CHUNKS = 150_000  # that each of the two encoders remembers
_SPACE = ord(" ")


class PlainEncoder(ChunkEncoder):
    """A: encodes special strings inside texts like any other; ``strings`` has each id's bytes."""

    def __init__(self, spec: str):
        super().__init__(spec, MEMO_CHUNKS)
        self.tokenizer.encode_special_tokens = True
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special}
        self.added = [a for a in self.added if a not in special]
        byte_of = {ord(c): b for b, c in enumerate(byte_symbols())}
        vocab = self.tokenizer.get_vocab()
        strings = {i: p.encode() if p in special or p in self.added else p.translate(byte_of).encode("latin-1") for p, i in vocab.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary())


class PieceEncoder(ChunkMemo):
    """B: encodes texts that start with the model's own space; no piece crosses the start of a run of spaces."""

    def __init__(self, model: bytes, limit: int = MEMO_CHUNKS):
        from sentencepiece import SentencePieceProcessor

        super().__init__({}, limit)
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(len(self.processor)))
        strings = (bytes([int(p[1:-1], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces))
        self.strings = pa.array(strings, pa.binary())
        self.lone_space = np.array([self.processor.piece_to_id("▁")], dtype="<u4").tobytes()

    def starts(self, data: np.ndarray) -> np.ndarray:
        space = data == _SPACE
        space[1:] &= ~space[:-1]
        return space

    def whole(self, text: str) -> bytes:
        return np.array(self.processor.encode(text[1:], num_threads=1), dtype="<u4").tobytes() if len(text) > 1 else self.lone_space


def first_not_below(values: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value, its first place from ``start`` on in ascending ``ends`` that is not below it.

    Each search doubles its steps until it has passed the value, then halves
    them; all values advance together.  No value exceeds the last end.
    """
    low = start - 1  # always below the value
    step = np.ones_like(low)
    going = np.arange(low.size)
    while going.size:
        probe = np.minimum(low[going] + step[going], ends.size - 1)
        below = ends[probe] < values[going]
        going = going[below]
        low[going] = probe[below]
        step[going] *= 2
    while (step > 1).any():
        step = (step + 1) // 2
        probe = np.minimum(low + step, ends.size - 1)
        low = np.where(ends[probe] < values, probe, low)
    return low + 1


def common_ends(a: np.ndarray, a_bounds: np.ndarray, b: np.ndarray, b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the ends in ``a`` and in ``b`` that both hold; texts lie between bounds and share their last end."""
    shared_a, shared_b = np.zeros(a.size, dtype=bool), np.zeros(b.size, dtype=bool)
    a_sizes, b_sizes = np.diff(a_bounds), np.diff(b_bounds)

    def look_up(drives: np.ndarray, x, x_sizes, shared_x, y, y_bounds, shared_y) -> None:
        own = np.flatnonzero(np.repeat(drives, x_sizes))
        at = first_not_below(x[own], y, np.repeat(y_bounds[:-1][drives], x_sizes[drives]))
        met = y[at] == x[own]
        shared_x[own[met]], shared_y[at[met]] = True, True

    shorter = a_sizes <= b_sizes
    if a.size:
        look_up(shorter, a, a_sizes, shared_a, b, b_bounds, shared_b)
        look_up(~shorter, b, b_sizes, shared_b, a, a_bounds, shared_a)
    return shared_a, shared_b


class Aligner:
    """Aligns the tokens of whole columns of texts."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = PlainEncoder(spec), PieceEncoder(model)
        self.lengths = [pa.compute.binary_length(x.strings).to_numpy() for x in (self.a, self.b)]
        most = max(map(len, self.lengths))
        self.shown = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(most)], pa.binary())
        self.signs = most * np.arange(3)

    def tokens(self, encoder: ChunkMemo, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, their bounds, and which texts the tokens' bytes give back."""
        ids, bounds = encoder.encode(texts)
        data, text_bounds = values_of(texts, "u1")
        joined, places = values_of(encoder.strings.take(pa.array(ids)), "u1")
        ends = places[bounds]
        if np.array_equal(ends, text_bounds) and np.array_equal(joined, data):
            return ids, bounds, np.ones(len(texts), dtype=bool)
        x, y = joined.tobytes(), data.tobytes()
        spans = zip(ends.tolist(), ends[1:].tolist(), text_bounds.tolist(), text_bounds[1:].tolist())
        return ids, bounds, np.fromiter((x[i:j] == y[k:m] for i, j, k, m in spans), dtype=bool, count=len(texts))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Columns ``n_a``, ``n_b``, ``groups`` and ``links`` of all texts."""
        some = pa.compute.binary_length(texts).fill_null(0).to_numpy() > 0
        spaced = pa.compute.binary_join_element_wise(" ", texts.fill_null(""), "")
        found = [self.tokens(encoder, spaced) for encoder in (self.a, self.b)]
        good = some & found[0][2] & found[1][2]
        ids, bounds, ends = [], [], []
        for (own, places, _), lengths in zip(found, self.lengths):
            sizes = np.diff(places)
            ids.append(own[np.repeat(good, sizes)])
            bounds.append(np.concatenate([[0], np.cumsum(sizes * good)]))
            ends.append(np.cumsum(lengths[ids[-1]], dtype=np.int64))
        shared = common_ends(ends[0], bounds[0], ends[1], bounds[1])
        last = [np.flatnonzero(x) for x in shared]  # of each group, its last token on either side

        # Written one group after the other: a group's tokens of A come after all of B in earlier groups, and the reverse.
        group = [np.cumsum(x) - x for x in shared]
        place_a = np.arange(ids[0].size) + np.concatenate([[0], last[1] + 1])[group[0]]
        place_b = np.arange(ids[1].size) + last[0][group[1]] + 1
        codes = np.empty(ids[0].size + ids[1].size, dtype=np.int64)
        codes[place_a] = ids[0] + self.signs[shared[0].astype(int)]
        codes[place_b] = ids[1] + self.signs[2 * shared[1].astype(int)]
        text, places = values_of(self.shown.take(pa.array(codes)), "u1")
        places = places[bounds[0] + bounds[1]]
        held = text.tobytes()
        groups = pa.array((held[i : max(i, j - 1)] for i, j in zip(places.tolist(), places[1:].tolist())), pa.binary()).cast(pa.string())

        links = ids[0][last[0]].astype(np.int64) << 32 | ids[1][last[1]]
        link_bounds = np.searchsorted(last[0], bounds[0]).astype(np.int32)
        return [*(pa.array(np.diff(x)) for x in bounds), groups, pa.ListArray.from_arrays(pa.array(link_bounds), pa.array(links))]


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_a``, ``n_b`` (tokens), ``groups`` and ``links`` of every row.

    ``groups`` lists the ids of A and B that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``.  ``links`` has one number for each pair of tokens
    that end together: the id of A times 2**32, plus that of B.  A null or
    empty text, and one whose tokens do not give its bytes back, has no
    tokens.  Repeated rows and null keys stay; an empty table gives no rows;
    other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model_file, "rb") as file:
        model = file.read()
    check_model(SentencePieceProcessor(model_proto=model))
    spec = read_file(tokenizer_file)
    shared, pair_id = docs.sparkSession.sparkContext.broadcast((spec, model)), str(hash((spec, model)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_state(("aligner", pair_id), lambda: Aligner(*shared.value))
        for batch in text_slices(batches, most=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), *aligner.align(batch.column(1))], ["row_key", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"))
    schema = f"row_key {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>"
    return rows.mapInArrow(align, schema).withColumnRenamed("row_key", key)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts as often as links in all rows hold it.  ``n_best``
    counts the links whose pair is the most frequent one of its id of B, ties
    included; ``count_sum`` adds up the counts of all links.
    """
    rows = stored(aligned.withColumn("link_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("link_row", F.explode("links").alias("link"))
    counts = stored(links.groupBy("link").agg(F.count("*").alias("n")), "link-counts").withColumn("b", F.expr("link & 4294967295"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    ranked = join_small(counts, most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    sized = rows.withColumn("n_links", F.size("links").cast("long")).drop("links")
    sums = join_small(links, ranked, "link").groupBy("link_row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    zero = F.lit(0).cast("long")
    own = [c for c in aligned.columns if c != "links"]
    return sized.join(sums, "link_row", "left").select(
        *own, "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum")
    )
