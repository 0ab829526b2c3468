"""Byte-level BPE encoding and decoding from a tokenizer file's vocabulary and merges.

A word's symbols form a doubly linked list; a priority queue holds the
possible merges by rank and place.  Popping the best merge joins two
neighbours and queues the pairs that this creates; entries whose symbols have
changed meanwhile are skipped.  Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.chunks import ChunkMemo, as_binary, byte_symbols, cuts_at_spaces, read_file, text_slices, values_of
from beamline.llm.workers import worker_state


def merge_word(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The ids left when all merges of a word's symbols are applied, best rank first, ties from the left.

    ``ranks`` maps a pair of ids to its merge rank and the id it becomes.
    """
    n = len(symbols)
    left = list(range(-1, n - 1))
    right = [*range(1, n), -1]
    queue = [(*found, i, pair) for i, pair in enumerate(pairwise(symbols)) if (found := ranks.get(pair))]
    heapify(queue)
    while queue:
        _, merged, i, pair = heappop(queue)
        j = right[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = merged, -1
        after = right[i] = right[j]
        if after >= 0:
            left[after] = i
            if found := ranks.get(pair := (merged, symbols[after])):
                heappush(queue, (*found, i, pair))
        before = left[i]
        if before >= 0 and (found := ranks.get(pair := (symbols[before], merged))):
            heappush(queue, (*found, before, pair))
    return [s for s in symbols if s >= 0]


class BytePairCodec(ChunkMemo):
    """Encodes texts to ids and decodes them by a tokenizer file's vocabulary and merges."""

    def __init__(self, spec: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        super().__init__(parsed, limit)
        model, added = parsed["model"], parsed.get("added_tokens") or []
        if model["type"] != "BPE" or not cuts_at_spaces(parsed) or any(a["normalized"] and not a["special"] for a in added):
            raise ValueError("a byte-level BPE tokenizer file without text normalisation is needed")
        if any(model.get(k) for k in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "dropout")):
            raise ValueError("merges with word-part marks, dropout or whole-word shortcuts are not supported")
        vocab = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        shown = byte_symbols()
        self.first = [vocab[c] for c in shown]
        byte_of = {ord(c): b for b, c in enumerate(shown)}
        strings = {i: piece.translate(byte_of).encode("latin-1") for piece, i in vocab.items()}
        strings |= {a["id"]: a["content"].encode() for a in added}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.binary())
        self.added_ids = {a["content"]: a["id"] for a in added}
        self.added_at = re.compile("|".join(map(re.escape, sorted(self.added_ids, key=len, reverse=True))) or r"(?!)")
        self.words = Tokenizer.from_str(spec).pre_tokenizer

    def word(self, letters: str) -> bytes:
        return array("I", merge_word([self.first[b] for b in letters.encode()], self.ranks)).tobytes()

    def plain(self, text: str) -> bytes:
        """The ids of a text without added tokens, pre-token by pre-token."""
        return b"".join(self.word(text[a:b]) for _, (a, b) in self.words.pre_tokenize_str(text))

    def whole(self, text: str) -> bytes:
        """The ids of any text; strings of added tokens in it become those tokens."""
        out, end = [], 0
        for found in self.added_at.finditer(text):
            out += [self.plain(text[end : found.start()]), array("I", [self.added_ids[found[0]]]).tobytes()]
            end = found.end()
        return b"".join([*out, self.plain(text[end:])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of the ids between ``bounds``; bytes that are no valid UTF-8 become replacement characters."""
        data, places = values_of(self.strings.take(pa.array(ids)), "u1")
        held, ends = data.tobytes(), places[bounds].tolist()
        return pa.array((held[a:b].decode("utf-8", "replace") for a, b in pairwise(ends)), pa.string())


def codec(shared, spec_id: str) -> BytePairCodec:
    return worker_state(("byte pair codec", spec_id), lambda: BytePairCodec(shared.value))


def encode_texts(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", decode: bool = False
) -> DataFrame:
    """``key`` and ``ids`` (little-endian 32-bit integers as binary) of every row's whole text.

    Ids equal those of the tokenizers library without special tokens added.
    A null or empty text has no ids; repeated rows and null keys stay; an
    empty table gives no rows; other columns are ignored.  With ``decode``,
    the column ``decoded`` has the text that the ids stand for, made in the
    same worker, so that only one memo of words is held.
    """
    spec = read_file(tokenizer_file)
    shared, spec_id = docs.sparkSession.sparkContext.broadcast(spec), str(hash(spec))
    key_type = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared, spec_id)
        for batch in text_slices(batches):
            ids, bounds = own.encode(batch.column(1))
            columns = {"row_key": batch.column(0), "ids": as_binary(ids, bounds)}
            if decode:
                columns["decoded"] = own.decode(ids, bounds)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"))
    return rows.mapInArrow(encode, f"row_key {key_type}, ids binary" + ", decoded string" * decode).withColumnRenamed("row_key", key)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its binary ``ids`` in the new column ``to``; null ids give a null text."""
    spec = read_file(tokenizer_file)
    shared, spec_id = encoded.sparkSession.sparkContext.broadcast(spec), str(hash(spec))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared, spec_id)
        for batch in batches:
            stored = batch.column(ids)
            texts = own.decode(*values_of(stored.fill_null(b""), "<u4"))
            yield batch.append_column(to, pa.compute.if_else(stored.is_valid(), texts, None))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, `{to}` string")
