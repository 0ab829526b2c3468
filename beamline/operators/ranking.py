"""Row numbers that scale: no window over one unbounded partition.

A global ``row_number()`` without a partition key sends every row to one
task.  Two scalable forms are used instead:

- :func:`global_row_number` range-partitions the rows, sorts each
  partition, numbers rows locally and adds the row counts of all earlier
  partitions (one small count per partition).
- :func:`series_row_number` numbers the rows of each series in time order.
  A busy series is cut into time buckets; each bucket is numbered on its own
  and shifted by the counts of the series' earlier buckets (a small
  per-bucket summary), so no series lands on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beamline.operators.buckets import with_buckets

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ascending ``order``.

    ``order`` must be a total order (unique), or equal rows get arbitrary
    but consistent numbers.  The ordered rows are checkpointed: partitioned
    anew, they could be cut elsewhere than where they were counted.
    """
    from beamline.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["_n"]) for r in ranged.groupBy("_pid").agg(F.count("*").alias("_n")).collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    schema = T.StructType([T.StructField("_pid", T.LongType()), T.StructField("_off", T.LongType())])
    off_df = spark.createDataFrame(offsets, schema)
    return (
        # One row per range partition: bounded by the partition count chosen above.
        ranged.join(F.broadcast(off_df), "_pid", "left")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_loc") + 1).cast("int"))
        .drop("_mid", "_pid", "_loc", "_off")
    )


def _carried(df: DataFrame, series: Sequence[str], ts: str, bucket_ns: int | None, total: Column, running: Column, name: str) -> DataFrame:
    """Adds ``name``: ``running`` within a series' bucket plus ``total`` of all its earlier buckets.

    The series' columns are compared as one struct, so that nulls in them match.
    """
    keyed = with_buckets(df, series, ts, bucket_ns).withColumn("_s", F.struct(*series))
    summary = keyed.groupBy("_s", "_b").agg(total.alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        keyed.withColumn("_loc", running)
        .join(offsets, ["_s", "_b"])
        .withColumn(name, (F.col("_off") + F.col("_loc")).cast("long"))
        .drop("_s", "_b", "_loc", "_off")
    )


def series_row_number(
    df: DataFrame,
    series: Sequence[str],
    ts: str = "ts_ns",
    name: str = "i",
    start: int = 1,
    bucket_ns: int | None = None,
) -> DataFrame:
    """Adds ``name`` numbering each series' rows by ascending ``ts`` from ``start``.

    ``ts`` must be unique within a series (samples are de-duplicated).
    """
    local = Window.partitionBy("_s", "_b").orderBy(ts)
    return _carried(df, series, ts, bucket_ns, F.count("*"), F.row_number().over(local) + F.lit(start - 1), name)


def series_prefix_sum(
    df: DataFrame,
    series: Sequence[str],
    weight: str,
    ts: str = "ts_ns",
    name: str = "start",
    bucket_ns: int | None = None,
) -> DataFrame:
    """Adds ``name`` = sum of ``weight`` over the series' earlier rows (by ``ts``, unique per series)."""
    local = Window.partitionBy("_s", "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    return _carried(df, series, ts, bucket_ns, F.sum(weight), F.coalesce(F.sum(weight).over(local), F.lit(0)), name)
