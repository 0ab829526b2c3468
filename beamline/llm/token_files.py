"""Token ids of a corpus in compact files, and reading them back.

A folder holds two Parquet tables.  ``codebook`` has the code length of every
id, from its count in the whole corpus.  ``blocks`` has documents in ascending
key order, about a million ids a block, each a Huffman bit string that can be
decoded on its own.  Parquet gives the files a schema and safe commits from
any executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.llm.chunks import ChunkEncoder, as_binary, read_file, text_slices, values_of
from beamline.llm.huffman import BlockCoder, code_lengths
from beamline.llm.workers import worker_state

BLOCK_IDS = 1 << 20
CODE_BITS = 20


def id_type(spec: str, end_id: int) -> str:
    """Staged ids take two bytes each if the vocabulary allows it."""
    from tokenizers import Tokenizer

    return "<u2" if max(end_id, *Tokenizer.from_str(spec).get_vocab().values()) < 1 << 16 else "<u4"


def stage_ids(docs: DataFrame, folder: str, spec: str, end_id: int, key: str, text: str) -> DataFrame:
    """Every document's ids in ascending key order, with the ids before it in its part."""
    spark = docs.sparkSession
    kind = id_type(spec, end_id)
    shared, spec_id = spark.sparkContext.broadcast(spec), str(hash(spec))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("chunk encoder", spec_id), lambda: ChunkEncoder(shared.value))
        part, before = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column(1), end_id)
            columns = [pa.array(np.full(batch.num_rows, part, dtype=np.int32)), pa.array(before + bounds[:-1]), batch.column(0)]
            columns += [pa.array(np.diff(bounds)), as_binary(ids.astype(kind), bounds)]
            before += int(bounds[-1])
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", "row_key", "n", "ids"])

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"part int, before long, row_key {docs.schema[key].dataType.simpleString()}, n long, ids binary"
    ordered = rows.repartitionByRange(parts, "row_key").sortWithinPartitions("row_key")
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def id_counts(staged: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; the result is as long as the vocabulary, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            own = np.bincount(values_of(batch.column(0), kind)[0], minlength=total.size)
            own[: total.size] += total
            total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    rows = staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r.id for r in rows), default=0), dtype=np.int64)
    counts[[r.id for r in rows]] = [r.n for r in rows]
    return counts


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every whole text, followed by ``end_id``, and writes the ids under ``folder``, a new one.

    A null or empty text is the end id alone.  Rows with equal keys are all
    stored, one after the other; null keys come first; an empty table gives
    tables without rows; other columns are ignored.  Codes need the counts of
    the whole corpus, so ids are first staged under ``folder``/staged.
    """
    spark = docs.sparkSession
    spec = read_file(tokenizer_file)
    kind = id_type(spec, end_id)
    staged = stage_ids(docs, f"{folder}/staged", spec, end_id, key, text)
    lengths = code_lengths(id_counts(staged, kind), CODE_BITS)
    spark.createDataFrame(list(enumerate(lengths.tolist())), "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")

    # One number per part of the staged table, which has as many as a shuffle has partitions.
    ends = staged.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("n")).orderBy("part").collect()
    bases = dict(zip((r.part for r in ends), accumulate((r.n for r in ends), initial=0)))
    shared = spark.sparkContext.broadcast((lengths, bases))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, bases = shared.value
        coder, held, size, key_kind, follows = BlockCoder(lengths), [], 0, None, None

        def block() -> pa.RecordBatch:
            bits, checkpoints = coder.encode(np.concatenate([x for *_, x in held]))
            starts, keys, sizes = ([row[i] for row in held] for i in range(3))
            values = [starts[0], keys, sizes, checkpoints.tolist(), bits]
            kinds = [pa.int64(), pa.list_(key_kind), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["start", "keys", "sizes", "checkpoints", "bits"])

        for batch in batches:
            key_kind = batch.schema.field("row_key").type
            for part, before, row_key, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                start = bases[part] + before
                if held and (size >= BLOCK_IDS or start != follows):
                    yield block()
                    held, size = [], 0
                held.append((start, row_key, n, np.frombuffer(ids, dtype=kind)))
                size, follows = size + n, start + n
        if held:
            yield block()

    key_type = docs.schema[key].dataType.simpleString()
    layout = f"start long, keys array<{key_type}>, sizes array<long>, checkpoints array<long>, bits binary"
    # A scan deals files out by size, so the parts are brought back into order before their blocks are written.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged.repartitionByRange(parts, "part").sortWithinPartitions("part", "before")
    ordered.mapInArrow(code, layout).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` of every stored document.

    ``ids`` are little-endian 32-bit integers as binary, the end id included.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    book = spark.read.parquet(f"{folder}/codebook").orderBy("id").collect()
    lengths = spark.sparkContext.broadcast(np.array([r.bits for r in book], dtype=np.uint8))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(lengths.value)
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, sizes, checkpoints, bits = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = coder.decode(bits.as_py(), checkpoints.values.to_numpy(), int(ends[-1])).astype("<u4").tobytes()
                cut = [ids[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "start", "n_tokens", "ids"])

    key_type = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"row_key {key_type}, start long, n_tokens long, ids binary").withColumnRenamed("row_key", key)
