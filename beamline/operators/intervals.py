"""Interval joins: points (samples) matched to the intervals that hold them.

A join on ``start <= ts <= end`` alone is a nested loop.  Here each closed
interval is listed once per time bucket it touches, and points join it on
the bucket (an equi-join) before the exact bounds are checked.  The listed
intervals grow with the total interval length over bucket width, not with
the number of points, and are broadcast only within a checked size.
Intervals with no end (still running) are few.  They are listed under one
key, which only points after the first of their starts carry too, so the
points are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_DAY, floor_div
from beamline.operators.joins import checked_broadcast


RUNNING = -(1 << 62)  # the bucket of intervals without an end


def _listed(intervals: DataFrame, start: str, end: str, bucket_ns: int) -> tuple[DataFrame, int | None]:
    """``intervals`` once per bucket ``_b`` that they touch, and the first start of those still running."""
    buckets = F.sequence(floor_div(F.col(start), bucket_ns), floor_div(F.col(end), bucket_ns))
    closed = intervals.filter(F.col(end).isNotNull()).withColumn("_b", F.explode(buckets))
    running = intervals.filter(F.col(end).isNull())
    return closed.unionByName(running.withColumn("_b", F.lit(RUNNING))), running.agg(F.min(start)).first()[0]


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    ts: str = "ts_ns",
    start: str = "start_ns",
    end: str = "end_ns",
    bucket_ns: int = NS_PER_DAY,
) -> DataFrame:
    """Every (point, interval) pair with ``start <= ts <= end``; a null end is open.

    Points keep their columns; the interval's columns are added.  A point on
    the shared bound of two intervals pairs with both.  Interval columns
    must not share names with point columns other than through ``start``,
    ``end`` (which are kept as the interval's).
    """
    listed, open_from = _listed(intervals, start, end, bucket_ns)
    bucket = floor_div(F.col(ts), bucket_ns)
    if open_from is None:
        keyed = points.withColumn("_b", bucket)
    else:
        late = F.when(F.col(ts) >= open_from, F.array(bucket, F.lit(RUNNING))).otherwise(F.array(bucket))
        keyed = points.withColumn("_b", F.explode(late))
    inside = (F.col(ts) >= F.col(start)) & (F.col(end).isNull() | (F.col(ts) <= F.col(end)))
    return keyed.join(checked_broadcast(listed), "_b").filter(inside).drop("_b")


def interval_semi_join(
    points: DataFrame,
    intervals: DataFrame,
    ts: str = "ts_ns",
    start: str = "start_ns",
    end: str = "end_ns",
    bucket_ns: int = NS_PER_DAY,
) -> DataFrame:
    """Points lying in at least one interval, each point once.

    Closed intervals are listed per bucket as in :func:`interval_join` and
    matched by a left-semi join, which never repeats a point.  Running
    intervals (null end) all end at infinity, so together they cover
    ``[least start, inf)``, and later points need no other interval.
    """
    listed, open_from = _listed(intervals.select(start, end), start, end, bucket_ns)
    spans = listed.select(F.col("_b").alias("_ib"), F.col(start).alias("_is"), F.col(end).alias("_ie"))
    bucket = floor_div(F.col(ts), bucket_ns)
    if open_from is not None:
        bucket = F.when(F.col(ts) >= open_from, RUNNING).otherwise(bucket)
    inside = (F.col("_b") == F.col("_ib")) & (F.col(ts) >= F.col("_is")) & (F.col("_ie").isNull() | (F.col(ts) <= F.col("_ie")))
    return points.withColumn("_b", bucket).join(checked_broadcast(spans), inside, "left_semi").drop("_b")


def state_intervals(flags: DataFrame, value: str = "value", on: int = 1, ts: str = "ts_ns") -> DataFrame:
    """``(start_ns, end_ns)``: each sample equal to ``on`` opens an interval ending at the next sample.

    Consecutive openings are not merged; an opening with no later sample
    gives no row.  The next sample is found by a forward as-of join keyed by
    time bucket, so a long flag series is never sorted in one task.
    """
    from beamline.operators.asof import asof_forward

    series = flags.select(F.lit(0).alias("_s"), F.col(ts).alias("ts_ns"))
    opens = flags.filter(F.col(value) == F.lit(on)).select(F.lit(0).alias("_s"), F.col(ts).alias("ts_ns"))
    nxt = asof_forward(opens, series.withColumn("_x", F.lit(1)), ["_s"], ["_x"], match_ts="end_ns", inclusive=False)
    return nxt.filter(F.col("end_ns").isNotNull()).select(F.col("ts_ns").alias("start_ns"), "end_ns")


def phase_integrals(samples: DataFrame, phases: DataFrame, value: str = "value") -> DataFrame:
    """Per phase: samples inside it and the trapezoid integral of ``value`` over time (value times seconds).

    Each sample is paired with the next sample of its series by a strict
    forward as-of join (bucketed, so a long series is not sorted in one
    task); a pair counts when its first sample lies in the phase and the
    second no later than the phase end.  ``phases`` needs ``start_ns`` and
    ``end_ns`` (null: still running) plus any identifying columns.
    """
    from beamline.operators.asof import asof_forward

    pts = samples.select("variable", "ts_ns", F.col(value).alias("_v"))
    pairs = asof_forward(pts, pts.withColumnRenamed("_v", "_nv"), ["variable"], ["_nv"], match_ts="_nt", inclusive=False)
    inside = interval_join(pairs, phases)
    ends_inside = F.col("_nt").isNotNull() & (F.col("end_ns").isNull() | (F.col("_nt") <= F.col("end_ns")))
    area = (F.col("_v") + F.col("_nv")) / F.lit(2.0) * (F.col("_nt") - F.col("ts_ns")).cast("double") / F.lit(1e9)
    keys = [c for c in phases.columns]
    return inside.groupBy(*keys).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.when(ends_inside, area)), F.lit(0.0)).alias("integral")
    )
