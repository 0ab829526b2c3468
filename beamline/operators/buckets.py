"""Time buckets that keep a busy series off a single task, however its samples cluster.

Windows over a series run per bucket, and small summaries carry values from
bucket to bucket.  A bucket must therefore never hold a large part of a busy
series.  Over small sources whole days do.  Over larger ones, each series with
many rows is cut at the quantiles of its own times: a day with most of its
samples gets most of the buckets, and a quiet series stays whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_DAY, floor_div
from beamline.operators.joins import materialized_broadcast

SMALL_SOURCE_BYTES = 1 << 30  # of the files that a plan reads
WHOLE_SERIES_ROWS = 200_000
CUT_BYTES = 1 << 26  # of all series' cuts that are broadcast


def source_bytes(df: DataFrame) -> int:
    """Size of all relations that ``df`` reads, from the plan's own statistics; runs nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def series_cuts(df: DataFrame, series: Sequence[str], ts: str, parts: int) -> DataFrame:
    """``_cuts`` of each series with many rows: ``parts - 1`` quantiles of its times, from mergeable sketches.

    Series are counted first: a task with sketches of very many series would sort all its rows instead.
    """
    busy = df.groupBy(*series).agg(F.count("*").alias("_n")).where(F.col("_n") > WHOLE_SERIES_ROWS).drop("_n")
    at = [i / parts for i in range(1, parts)]
    cuts = F.percentile_approx(ts, F.lit(at), 8 * parts)
    return df.join(materialized_broadcast(busy), list(series), "left_semi").groupBy(*series).agg(cuts.alias("_cuts"))


def with_buckets(df: DataFrame, series: Sequence[str], ts: str, width_ns: int | None = None) -> DataFrame:
    """``df`` with ``_b``, a bucket number that rises with ``ts`` in each series.

    With ``width_ns`` buckets are that wide; else they adapt as described above.
    """
    if width_ns or source_bytes(df) < SMALL_SOURCE_BYTES:
        return df.withColumn("_b", floor_div(F.col(ts), width_ns or NS_PER_DAY))
    return cut_by_density(df, series, ts)


def cut_by_density(df: DataFrame, series: Sequence[str], ts: str) -> DataFrame:
    """``df`` with ``_b``, the part of its series that a row lies in; series without many rows have one part.

    The cuts are stored before use, because sketches merged in another order
    could differ, and every use of ``_b`` must agree.
    """
    parts = 2 * max(4, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = materialized_broadcast(series_cuts(df, series, ts, parts), CUT_BYTES // (8 * parts))
    steps = F.lit([1 << k for k in reversed(range(parts.bit_length()))])

    def further(at, step):
        """Binary search: as many cuts as lie at or before the time."""
        return F.when(F.get("_cuts", at + step - 1) <= F.col(ts), at + step).otherwise(at)

    place = F.when(F.col("_cuts").isNotNull(), F.aggregate(steps, F.lit(0), further)).otherwise(0)
    return df.join(cuts, list(series), "left").withColumn("_b", place.cast("long")).drop("_cuts")
