"""Near-duplicate texts by 64-bit SimHash fingerprints, compared bit plane by bit plane.

Two fingerprints that differ in few bits agree on most of their bit groups,
so rows meet by the values of some groups.  A task keeps the fingerprints of
all its groups as 64 vertical bit planes.  Shifting the planes by s positions
and comparing them with themselves yields, 64 at a time, the distances of all
rows to the s-th row after them; carry-save counters made of bitwise
operations add them up, and words whose distances all exceed the radius drop
out after a few planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import Forest, components, deal_groups, stored, whole_groups

TILE_ROWS = 8192
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, A-Z in lower case; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, hashes.size, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > hashes.size).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every row's whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["row_key", "fingerprint"])

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"))
    key_type = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(compute, f"row_key {key_type}, fingerprint long").withColumnRenamed("row_key", key)


def meeting_keys(bits: Column, radius: int) -> Column:
    """Values of which fingerprints within ``radius`` bits share at least one.

    The 64 bits are cut into ``radius`` + 2 groups, of which at least two are
    equal; every pair of groups, with its place, is one value.
    """
    groups = radius + 2
    edges = [64 * i // groups for i in range(groups + 1)]
    cut = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(
        *(F.struct(F.lit(i).alias("pair"), x.alias("one"), y.alias("two")) for i, (x, y) in enumerate(combinations(cut, 2)))
    )


def close_rows(values: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose 64-bit ``values`` differ in at most ``radius`` bits.

    Groups lie one after the other, the largest first; ``sizes`` has their rows.
    """
    n = values.size
    ends = np.repeat(np.cumsum(sizes), sizes)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    words = n // 64 + 1
    planes = np.zeros((64, 8 * (2 * words + 2)), dtype=np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, : packed.shape[1]] = packed
    planes = planes.view("<u8")
    counter_bits = max(1, int(radius).bit_length())
    spare = (1 << counter_bits) - 1 - radius  # counting from here, more than ``radius`` differences overflow
    for shift in range(1, int(sizes.max(initial=0))):
        rows = int(sizes[: np.searchsorted(-sizes, -shift)].sum())  # those of groups with over ``shift`` rows
        if not rows:
            return
        here = np.arange(rows)
        met = np.zeros(-(-rows // 64) * 64, dtype=np.uint8)
        met[:rows] = here + shift < ends[:rows]
        over = ~np.packbits(met, bitorder="little").view("<u8")
        alive = np.arange(over.size)
        skip, by = divmod(shift, 64)
        counters = [np.full(over.size, _ALL if spare >> k & 1 else 0, dtype=np.uint64) for k in range(counter_bits)]
        for plane in range(64):
            own = planes[plane]
            carry = own[alive + skip] >> np.uint64(by)
            if by:
                carry |= own[alive + skip + 1] << np.uint64(64 - by)
            carry ^= own[alive]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
            if plane % 8 == 7:
                keep = over != _ALL
                if not keep.all():
                    alive, over, counters = alive[keep], over[keep], [c[keep] for c in counters]
                    if not alive.size:
                        break
        if alive.size:
            word, bit = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64))
            first = 64 * alive[word] + bit
            yield first, first + shift


def near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest integer ``key`` reachable over links.
    Texts without words have fingerprint zero and link like any other.
    Repeated rows are returned as often as they occur; a row with a null key
    takes the component of its equals, if any; an empty table gives no rows;
    other columns are ignored.
    """
    rows = stored(fingerprints(docs, words, key, text).withColumnRenamed(key, "row_key"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("row_key").alias("node")), "distinct-fingerprints")
    keyed = distinct.where("node is not null").select(
        "node", "fingerprint", F.xxhash64("fingerprint").alias("row_hash"), F.explode(meeting_keys(F.col("fingerprint"), radius)).alias("meet")
    )
    keyed = keyed.select("node", "fingerprint", "row_hash", "meet.*")
    groups = ["pair", "one", "two", "tile_a", "tile_b"]
    dealt = deal_groups(keyed, groups[:3], TILE_ROWS).withColumn("group", F.xxhash64(*groups))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.select("group", "node", "fingerprint").repartition(parts, "group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            group, node, value = (c.to_numpy() for c in rows.columns)
            starts = np.flatnonzero(np.diff(group, prepend=group[:1] ^ 1))
            sizes = np.diff(starts, append=group.size)
            largest = np.argsort(-sizes, kind="stable")
            starts, sizes = starts[largest], sizes[largest]
            order = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(group.size)
            node = node[order]
            forest = Forest(node.size)
            for i, j in close_rows(value[order].view(np.uint64), sizes, radius):
                forest.add(i, j)
            a, b = np.array(forest.links or np.zeros((0, 2)), dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    found = components(ordered.mapInArrow(compare, "a long, b long"))
    joined = distinct.join(found, distinct.node == found.node, "left")
    classes = joined.select("fingerprint", F.coalesce("component", distinct.node).alias("component_id"))
    return rows.join(classes, "fingerprint").select(
        F.col("row_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
