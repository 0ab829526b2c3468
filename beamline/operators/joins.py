"""Join helpers whose physical strategy depends on a checked size.

A dimension table (catalog, entities, fills) is broadcast only after its rows
and bytes have been measured against bounds; above either the join is a
shuffle join, where adaptive execution splits skewed keys.  Probing a hot
variable or entity through a broadcast keeps it off a single task.  A
summary derived from the data is first checkpointed, so measuring it does
not compute it twice.  Summaries keyed like a window's partitions (series
and time bucket) need neither: they join the windowed rows without moving
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 1 << 28
TASK_ROWS = 1_000_000


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: 8 for each column, and the texts of those without a fixed width."""
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType, T.NullType)
    varying = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, fixed)]
    return sum((F.coalesce(F.octet_length(c.cast("string")), F.lit(0)).cast("long") for c in varying), F.lit(8 * len(df.columns)).cast("long"))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes; looks at max_rows + 1 rows at most."""
    sizes = df.select(row_bytes(df).alias("size")).limit(max_rows + 1)
    n, size = sizes.agg(F.count("*"), F.sum("size")).first()
    return n <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its size is within the bounds, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def materialized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A derived summary computed once, then broadcast if its size is within the bounds.

    The summary is checkpointed to the session's shared checkpoint folder
    (which cuts its lineage), so counting it and joining it do not compute
    it twice.  Above them it is joined by shuffle.
    """
    from beamline.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return checked_broadcast(saved, max_rows)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large table to a table expected to be small, broadcasting it only if it is."""
    return big.join(checked_broadcast(small, max_rows), on, how)


def dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, hash-partitioned on ``keys`` so that a task sorts or groups about ``TASK_ROWS`` of them.

    The session's number of shuffle partitions stays as the input grows; where
    it is enough, ``df`` is unchanged.
    """
    n = -(-rows // TASK_ROWS)
    return df.repartition(n, *keys) if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partitions ``df`` on ``keys`` over at least as many partitions as the cluster has cores.

    Used before CPU-bound Python stages (curve fits, FFTs): their input is
    small in bytes, so adaptive execution would otherwise merge it into a
    few partitions and run the work on a few cores.  An explicit partition
    count is kept as is, and hashing keeps recomputation deterministic.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *[F.col(k) for k in keys])
