"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

Every task packs the documents of its own partition online.  It keeps one
array with the number of open sequences at each fill level and puts a piece
where the sum of the squared counts grows least, which keeps the levels
balanced and so leaves few gaps.  Documents longer than a sequence first fill
whole ones.  Once a partition's last documents fit into what is open, they are cut to fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.chunks import ChunkEncoder, read_file, text_slices
from beamline.llm.workers import worker_state

SEQUENCES_PER_TASK = 1 << 40


class SequencePacker:
    """Places pieces into sequences of ``size`` tokens; ``first`` is the id of its first sequence."""

    def __init__(self, size: int, first: int = 0):
        self.size = size
        self.next = first
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def whole(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the whole sequences that a document fills."""
        for start in range(0, length - length % self.size, self.size):
            yield start, self.size, self.new(), 0

    def best_level(self, length: int) -> int:
        """The fill level (0: a new sequence) whose use makes the sum of squared counts grow least."""
        last = self.size - length
        n = self.levels
        cost = 2 * (n[length:] - n[: last + 1] + 1)
        cost[0] -= 1  # a new sequence leaves no level
        cost[-1] -= 1  # a full sequence enters none
        cost[1:][n[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return int(last - np.argmin(cost[::-1]))  # of equal ones the fullest

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset of a piece shorter than a sequence."""
        level = self.best_level(length)
        if level:
            self.levels[level] -= 1
            sequence = self.open[level].pop()
        else:
            sequence = self.new()
        if level + length < self.size:
            self.levels[level + length] += 1
            self.open[level + length].append(sequence)
        return sequence, level

    def room(self) -> int:
        """Tokens that the open sequences still take."""
        return int(self.levels @ (self.size - np.arange(self.size + 1)))

    def add(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces of a document of ``length`` tokens, which is cut only into whole sequences and a rest."""
        yield from self.whole(length)
        if rest := length % self.size:
            yield length - rest, rest, *self.place(rest)

    def fill(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces of a document that is cut to fill open sequences, the fullest first."""
        start = 0
        while start < length:
            taken = np.flatnonzero(self.levels)
            if not taken.size:
                for at, n, sequence, offset in self.add(length - start):
                    yield start + at, n, sequence, offset
                return
            level = int(taken[-1])
            n = min(self.size - level, length - start)
            self.levels[level] -= 1
            sequence = self.open[level].pop()
            if level + n < self.size:
                self.levels[level + n] += 1
                self.open[level + n].append(sequence)
            yield start, n, sequence, level
            start += n


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of every document, placed into sequences of at most ``size`` tokens.

    Columns: ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit integers as binary),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in the
    sequence.  Each document's ids are followed by ``end_id``, so a null or
    empty text is one token.  Rows with equal or null keys are packed one by
    one; an empty table gives no rows; other columns are ignored.
    """
    spec = read_file(tokenizer_file)
    shared, spec_id = docs.sparkSession.sparkContext.broadcast(spec), str(hash(spec))
    key_type = docs.schema[key].dataType.simpleString()
    names = ["row_key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("chunk encoder", spec_id), lambda: ChunkEncoder(shared.value))
        packer = SequencePacker(size, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        held = None
        for batch in text_slices(batches):
            if held is not None:
                yield from pieces(held, encoder, packer, False)
            held = batch
        if held is not None:
            yield from pieces(held, encoder, packer, True)

    def pieces(batch: pa.RecordBatch, encoder: ChunkEncoder, packer: SequencePacker, last_batch: bool) -> Iterator[pa.RecordBatch]:
        at: list[int] = []
        rows: list[tuple] = []
        found, bounds = encoder.encode(batch.column(1), end_id)
        data = found.tobytes()
        place = packer.add
        for i, (first, last) in enumerate(pairwise(bounds.tolist())):
            if last_batch and found.size - first <= packer.room():
                place = packer.fill  # all that is left closes what the others left open
            for start, length, sequence, offset in place(last - first):
                at.append(i)
                rows.append((start, length, data[4 * (first + start) : 4 * (first + start + length)], last - first, sequence, offset))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *columns], names)

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"))
    schema = f"row_key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("row_key", key)
