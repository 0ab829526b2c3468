"""Connected components of links between rows, by star contraction on Spark.

Alternating "large star" and "small star" steps link every node to smaller
and smaller neighbours until each component is a star around its smallest
node.  A step takes the minimum per node, which is pre-aggregated before the
shuffle, and a join that adaptive execution can split, so a node with very
many links does not land on one task.  The links of each round are written to
the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.session import new_work_dir


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    folder = new_work_dir(df.sparkSession, purpose)
    path = f"{folder}/rows"
    df.write.parquet(path)
    if (made := _made.get()) is not None:
        made.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_folders() -> Iterator[list[str]]:
    """A list of the folders that :func:`stored` makes inside the block."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Removes folders that :func:`stored` has made and nothing reads any more."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest of each node ``u`` and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has a link.

    Repeated links, links in either direction and links of a node to itself
    are fine; rows with a null end are ignored; no links give no rows.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = large.join(_nearest(large), "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


class Forest:
    """Union-find over the rows of one task; only links that join two sets are kept."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        """Links rows ``i`` to rows ``j``, pair by pair."""
        apart = np.flatnonzero(self.root[i] != self.root[j])
        if not apart.size:
            return
        for x, y in zip(i[apart].tolist(), j[apart].tolist()):
            a, b = self.find(x), self.find(y)
            if a != b:
                self.root[max(a, b)] = min(a, b)
                self.links.append((x, y))
        while not np.array_equal(flat := self.root[self.root], self.root):
            self.root = flat


def deal_groups(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """``rows`` of groups of two or more, with ``tile_a`` and ``tile_b`` that cut large groups into comparable parts.

    A group of over ``most`` rows is dealt by ``row_hash`` into tiles of about
    half that size, and every row is repeated for each partner of its tile:
    any two rows of a group meet in some (group, tile_a, tile_b), and no such
    part grows with the group.  Rows of different ``tile`` meet once; those of
    one tile are to be compared where ``within`` holds, which is once too.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    tiles = F.when(F.col("group_rows") <= most, 1).otherwise(F.ceil(2 * F.col("group_rows") / most)).cast("int")
    met = rows.join(sizes, keys).withColumn("tiles", tiles).withColumn("tile", F.expr("cast(pmod(row_hash, tiles) as int)"))
    partners = F.expr("case when tiles = 1 then array(0) else filter(sequence(0, tiles - 1), t -> t <> tile) end")
    dealt = met.withColumn("partner", F.explode(partners))
    within = F.expr("partner = pmod(tile + 1, tiles)")
    return dealt.select(
        *rows.columns, "tile", within.alias("within"), F.least("tile", "partner").alias("tile_a"), F.greatest("tile", "partner").alias("tile_b")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 16) -> Iterator[pa.Table]:
    """Batches sorted by their first column, joined to about ``least`` rows and cut only where it changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= least:
            rows = pa.Table.from_batches(held)
            first = rows.column(0).to_numpy()
            if end := int(np.searchsorted(first, first[-1])):
                yield rows.slice(0, end)
            held = rows.slice(end).to_batches()
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held)
