"""Encoding whole batches of texts, each different chunk of them once.

A byte-level pre-tokenizer always starts a new token at a space or line feed
that comes right before a visible character, whatever lies before it, after
such a line feed, and at a sign that follows a letter.  Cutting texts there
and encoding the chunks one by one therefore gives the ids of the whole texts.  Natural text repeats its chunks, so a batch is reduced to its
different ones, most of which are in a memo, and their ids are dealt out again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 24  # of text that is encoded at once

_LATIN_END = "ɐ"  # letters below are letters in every Unicode version
_WIDE_SPACES = (0xC2, 0xE1, 0xE2, 0xE3)  # first bytes of the UTF-8 forms of spaces beyond ASCII
_SPACE, _LINE_FEED = b" \n"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def cuts_at_spaces(spec: dict) -> bool:
    """True if a tokenizer file's rules allow its texts to be cut into chunks."""
    pre = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and not pre.get("add_prefix_space")
        and pre.get("use_regex", True)
        and not any(re.search(r"\s", a["content"]) or a["lstrip"] or a["rstrip"] or a["single_word"] for a in added)
    )


def chunk_starts(data: np.ndarray, added: list[str]) -> np.ndarray:
    """Marks the bytes at which a chunk starts.

    Spaces before an added token form a token of their own, and its characters
    belong together, so there is no start at its first byte nor at its signs.
    """
    inner = list("".join(added).encode())
    visible = (np.arange(256) > _SPACE) & ~np.isin(np.arange(256), [0x7F, *_WIDE_SPACES, *(a.encode()[0] for a in added)])
    letter = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
    sign = np.array([33 <= b < 127 and not chr(b).isalnum() and b not in inner for b in range(256)])
    kinds = (visible * 1 + letter * 2 + sign * 4).astype(np.uint8)[data]
    seen = (kinds & 1).view(bool)
    line = data[:-1] == _LINE_FEED
    starts = np.zeros(data.size, dtype=bool)
    starts[:-1] = (line | (data[:-1] == _SPACE)) & seen[1:]
    starts[1:] |= (line & seen[1:]) | ((kinds[:-1] & 2) << 1 & kinds[1:]).astype(bool)
    return starts


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(before + sizes, before[at] + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def values_of(rows: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, as numbers, and where each row starts and ends in them."""
    _, places, data = rows.buffers()
    bounds = np.frombuffer(places, dtype=np.int32)[rows.offset : rows.offset + len(rows) + 1].astype(np.int64) if len(rows) else np.zeros(1, np.int64)
    held = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return held.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the stretches of ``values`` between ``bounds``."""
    places = bounds * values.itemsize
    if places[-1] > np.iinfo(np.int32).max:
        raise ValueError("the ids of one text take more than 2 GiB")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


class ChunkMemo(dict):
    """Maps a chunk to its ids as little-endian 32-bit integers, encoding it when first seen.

    At most ``limit`` chunks are kept; when full, the memo starts afresh.
    Subclasses encode a pre-token of Latin letters (``word``) and any text (``whole``).
    """

    def __init__(self, spec: dict, limit: int):
        super().__init__()
        self.limit = limit
        self.by_chunk = cuts_at_spaces(spec)
        self.added = [a["content"] for a in spec.get("added_tokens") or []]

    def word(self, letters: str) -> bytes:
        raise NotImplementedError

    def whole(self, text: str) -> bytes:
        raise NotImplementedError

    def starts(self, data: np.ndarray) -> np.ndarray:
        return chunk_starts(data, self.added) if self.by_chunk and data.size else np.zeros(data.size, dtype=bool)

    def __missing__(self, chunk: str) -> bytes:
        letters = chunk[1:] if chunk[0] == " " else chunk
        latin = letters.isalpha() and (letters.isascii() or max(letters) < _LATIN_END)
        ids = self.word(chunk) if latin and self.by_chunk and chunk not in self.added else self.whole(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and where each text's ids start and end.

        A null text counts as empty.  With ``end``, that id follows each text.
        """
        data, bounds = values_of(texts.fill_null("") if texts.null_count else texts, "u1")
        filled = bounds[1:] > bounds[:-1]
        cut = self.starts(data)
        cut[bounds[1:][filled] - 1] = False
        cut[bounds[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        places = np.append(starts, data.size).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.string(), starts.size, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()

        found = [self[c] for c in chunks.dictionary.to_numpy(zero_copy_only=False)]
        table = np.frombuffer(b"".join(found), dtype="<u4")
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        codes = chunks.indices.to_numpy()
        own = sizes[codes]
        before = np.concatenate([[0], np.cumsum(own)])
        ids = table[np.repeat((np.cumsum(sizes) - sizes)[codes] - before[:-1], own) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, bounds)]
        if end is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end), bounds + np.arange(bounds.size)


class ChunkEncoder(ChunkMemo):
    """Encodes texts as a file of the tokenizers library says."""

    def __init__(self, spec: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__(json.loads(spec), limit)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = dict(enumerate(byte_symbols()))
        self.space = self.table[ord(" ")]
        self.tokenize = self.tokenizer.model.tokenize

    def word(self, letters: str) -> bytes:
        if letters.isascii():  # ASCII letters stand for themselves
            shown = letters.replace(" ", self.space)
        else:
            shown = letters.encode().decode("latin-1").translate(self.table)
        return array("I", [t.id for t in self.tokenize(shown)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def read_file(path: str) -> str:
    """A small text file (a tokenizer's description) read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()
