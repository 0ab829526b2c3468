"""Near-duplicate vectors by exact cosine, comparing their leading principal components first.

Large groups are split into cells around a few centres.  A vector lies in the
cell of its nearest centre, and is a guest in those whose border is within
reach, so that no link is lost.  In a cell, vectors are turned into the axes of
greatest variance, and tiles of rows are multiplied a few axes at a time; the
lengths of what remains of two vectors bound what the other axes can add, and
pairs that cannot reach the threshold are given up.  What is left is checked on
the original values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import Forest, components, deal_groups, stored, whole_groups

TILE_ROWS = 4096
BLOCK_ROWS = 512
SAMPLE_ROWS = 4096  # vectors of each length that the centres are chosen from
MOST_CENTRES = 1024
STEP_AXES = 16


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix, scaled so that squares neither overflow nor vanish."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])  # by powers of two, so without rounding


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: DataFrame, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each vector length, its axes as columns, that of the greatest variance first.

    Tasks add up products of the axes; only one such matrix per length and
    task is shuffled, value by value.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            length = pa.compute.list_value_length(batch.column(0)).to_numpy()
            for size in np.unique(length).tolist():
                unit = unit_rows(matrix(batch.column(0).filter(pa.array(length == size))))
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            n = total.size
            yield pa.RecordBatch.from_arrays([pa.array([size] * n), pa.array(range(n)), pa.array(total.ravel())], ["size", "at", "x"])

    found = vectors.select("vector").mapInArrow(gather, "size long, at long, x double").groupBy("size", "at").agg(F.sum("x").alias("x"))
    totals = {size: np.zeros(size * size) for size in sizes}
    for size, part in found.toPandas().groupby("size"):
        totals[size][part["at"]] = part["x"]
    return {size: np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] for size, total in totals.items()}


def spread_out(rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the unit ``rows``, each the farthest from those chosen before it."""
    chosen, nearest = [0], rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def cells_of(unit: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's own cell, then rows and later cells that may hold a vector within ``reach`` of them.

    The way to another cell leads over the plane halfway between two centres,
    so only cells whose plane is within reach matter.
    """
    near = unit @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    to_plane = near[np.arange(len(home)), home][:, None] - near
    later = np.arange(len(centres)) > home[:, None]
    return home, *np.nonzero(later & (to_plane <= reach * apart[home] + 1e-9))


def cell_centres(classes: DataFrame, reach: float) -> dict[int, np.ndarray]:
    """Centres for each vector length, from a bounded sample.

    More centres make smaller cells with more guests.  Their number is the one
    that repeats the sample's rows least, tiles of large cells included.
    """
    largest = classes.groupBy("label", F.size("vector").alias("size")).count().groupBy("size").agg(F.max("count").alias("n")).collect()
    centres = {}
    for size, n in largest:
        some = classes.where(F.size("vector") == size).orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS if n > TILE_ROWS else 1)
        sample = unit_rows(matrix(some.select("vector").toArrow()["vector"].combine_chunks()))
        chosen = spread_out(sample, MOST_CENTRES)

        def repeats(count: int) -> float:
            copies = 1 + len(cells_of(sample, chosen[:count], reach)[1]) / len(sample)
            return copies * max(1.0, 2 * copies * n / count / TILE_ROWS)

        counts = [1 << k for k in range(len(chosen).bit_length())]
        centres[size] = chosen[: min(counts, key=repeats)]
    return centres


def in_cells(classes: DataFrame, centres: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Each vector in its own ``cell``, and as a ``guest`` in later cells that may hold a vector within ``reach``."""
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(length).tolist():
                part = batch.filter(pa.array(length == size))
                home, i, cell = cells_of(unit_rows(matrix(part.column("vector"))), shared.value[size], reach)
                rows = part.take(pa.array(np.concatenate([np.arange(len(home)), i])))
                cells, guest = np.concatenate([home, cell]), np.arange(rows.num_rows) >= len(home)
                yield rows.append_column("cell", pa.array(cells)).append_column("guest", pa.array(guest))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return classes.mapInArrow(place, f"{columns}, cell long, guest boolean")


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``a`` and ``b`` (unit vectors on ordered axes) whose product may reach ``least``."""
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1])) for x in (a, b))
    width = a.shape[1]
    product = a[:, :STEP_AXES] @ b[:, :STEP_AXES].T
    if width <= STEP_AXES:
        return np.nonzero(product >= least)
    i, j = np.nonzero(product + np.outer(rest_a[:, STEP_AXES], rest_b[:, STEP_AXES]) >= least)
    product = product[i, j]
    for at in range(STEP_AXES, width, STEP_AXES):
        if not i.size:
            break
        product = product + np.einsum("ij,ij->i", a[i, at : at + STEP_AXES], b[j, at : at + STEP_AXES])
        end = at + STEP_AXES
        bound = product if end >= width else product + rest_a[i, end] * rest_b[j, end]
        keep = bound >= least
        i, j, product = i[keep], j[keep], product[keep]
    return i, j


def near_duplicates(
    table: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link if their labels are equal and their vectors, of one length,
    have a cosine of at least ``least`` in double precision.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    ``key`` reachable over links, and ``kept`` marks the row that has it.  A
    null label, and a vector that is null, empty, all zero or holds a null or
    non-finite value, links with nothing.  Keys are integers.  Rows that share
    one are compared like any others; null keys count for ``component_id``
    only where no other key is reachable.  An empty table gives no rows; other
    columns are ignored.
    """
    spark = table.sparkSession
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = table.select(F.col(key).alias("row_key"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", usable)
    valid = rows.where("usable").drop("usable")

    # Equal vectors are compared as one, with their number.
    alike = valid.groupBy("label", "vector").agg(F.min("row_key").alias("smallest"), F.count("*").alias("copies"))
    classes = stored(alike.withColumn("node", F.monotonically_increasing_id()), "vectors")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    centres = cell_centres(classes, reach)
    axes = spark.sparkContext.broadcast(principal_axes(classes, list(centres)))
    placed = in_cells(classes.drop("smallest"), centres, reach)
    placed = placed.withColumns({"row_hash": F.xxhash64("node"), "length": F.size("vector")})
    keys = ["label", "length", "cell"]
    dealt = deal_groups(placed, keys, TILE_ROWS).withColumn("group", F.xxhash64(*keys, "tile_a", "tile_b"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.select("group", *keys, "tile", "within", "guest", "node", "copies", "vector").repartition(parts, "group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            yield from linked(rows, axes.value, least)

    found = stored(ordered.sortWithinPartitions("group", *keys).mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    joined = classes.join(counts, "node", "left").join(components(found.where("b is not null")), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    names = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    result = joined.join(names, "component").select(
        F.xxhash64("label", "vector").alias("hash"),
        "label",
        "vector",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        "component_id",
    )
    done = valid.withColumn("hash", F.xxhash64("label", "vector")).join(result, ["hash", "label", "vector"]).select("row_key", "n_links", "component_id")
    alone = rows.where("not usable").select("row_key", F.lit(0).cast("long").alias("n_links"), F.col("row_key").alias("component_id"))
    return done.unionByName(alone).select(
        F.col("row_key").alias(key), "n_links", "component_id", F.col("row_key").eqNullSafe(F.col("component_id")).alias("kept")
    )


def linked(rows: pa.Table, axes: dict[int, np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    """For the rows of whole groups: links that join them (a, b), and how many rows each links to (a, n)."""
    names = ["group", "label", "length", "cell"]
    ids = [rows.column(c).combine_chunks().dictionary_encode().indices.to_numpy() if c == "label" else rows.column(c).to_numpy() for c in names]
    change = np.any([np.diff(x, prepend=x[0]) != 0 for x in ids], axis=0)
    starts = [0, *np.flatnonzero(change).tolist(), rows.num_rows]
    tile, within, guest, node, copies = (rows.column(c).to_numpy() for c in ("tile", "within", "guest", "node", "copies"))
    vectors = rows.column("vector").combine_chunks()
    forest, total = Forest(rows.num_rows), np.zeros(rows.num_rows, dtype=np.int64)
    for start, end in zip(starts, starts[1:]):
        plain = matrix(vectors.slice(start, end - start))
        unit = unit_rows(plain)
        turned = unit @ axes[plain.shape[1]]
        for at in range(0, end - start, BLOCK_ROWS):
            i, j = close_pairs(turned[at : at + BLOCK_ROWS], turned[at:], least - 1e-9)
            i, j = i + at, j + at
            x, y = i + start, j + start
            meant = (i < j) & ~(guest[x] & guest[y]) & ((tile[x] != tile[y]) | within[x])
            i, j = i[meant], j[meant]
            cosine = np.einsum("ij,ij->i", plain[i], plain[j]) / np.sqrt(
                np.einsum("ij,ij->i", plain[i], plain[i]) * np.einsum("ij,ij->i", plain[j], plain[j])
            )
            i, j = i[cosine >= least] + start, j[cosine >= least] + start
            np.add.at(total, i, copies[j])
            np.add.at(total, j, copies[i])
            forest.add(i, j)
    a, b = np.array(forest.links or np.zeros((0, 2)), dtype=np.int64).T
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b]), pa.array(np.zeros(a.size, dtype=np.int64))], ["a", "b", "n"])
    yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.nulls(some.size, pa.int64()), pa.array(total[some])], ["a", "b", "n"])
