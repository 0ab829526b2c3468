"""As-of joins: the latest (or next) sample of a series at each probe time.

Spark 4.1 has no public DataFrame as-of join, and a window partitioned by
series alone would put a busy series on one task.  The formulation here
partitions by series *and* time bucket:

1. Samples and probes are unioned; within each ``(series, bucket)`` the rows
   are ordered by time, samples before probes at equal times, and a running
   ``last(..., ignorenulls)`` gives each probe the latest sample of its own
   bucket.
2. A small summary holds each bucket's last sample.  Carried forward over
   the buckets of a series (one row per bucket, not per sample), it seeds
   probes whose bucket has no earlier sample.
3. The seed is joined back on ``(series, bucket)``, the key the window
   already partitioned the rows by, so the rows are not shuffled again; a
   horizon bound nulls matches that are too old.

Work per task is bounded by one bucket of one series; buckets follow the
density of a series (:mod:`beamline.operators.buckets`), and the result does
not depend on them.  Forward (next-sample) joins negate time and reuse this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamline.operators.buckets import with_buckets
from beamline.operators.joins import dealt


def asof_backward(
    probes: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    probe_ts: str = "ts_ns",
    sample_ts: str = "ts_ns",
    horizon_ns: int | None = None,
    prefix: str = "",
    match_ts: str = "match_ns",
    bucket_ns: int | None = None,
    inclusive: bool = True,
    rows: int = 0,
) -> DataFrame:
    """Each probe row gets the values of the latest sample of its series at or before it.

    ``probes`` keeps all its columns; ``value_cols`` of the matched sample
    are added (with ``prefix``) and its time as ``match_ts``.  Samples older
    than ``horizon_ns`` before the probe do not match.  With
    ``inclusive=False`` a sample at the probe time does not match.  ``rows``,
    about how many samples and probes there are, keeps the tasks of large
    joins small.
    """
    by = list(by)
    probe_cols = probes.columns
    sample_kind, probe_kind = (0, 1) if inclusive else (1, 0)
    s = samples.select(
        *by,
        F.col(sample_ts).alias("_t"),
        F.struct(F.col(sample_ts).alias("t"), *[F.col(c) for c in value_cols]).alias("_v"),
        F.lit(sample_kind).alias("_k"),
    )
    p = probes.select(
        *by,
        F.col(probe_ts).alias("_t"),
        F.struct(*[F.col(c) for c in probe_cols if c not in by]).alias("_p"),
        F.lit(probe_kind).alias("_k"),
    )
    both = with_buckets(s.unionByName(p, allowMissingColumns=True), by, "_t", bucket_ns)

    running = Window.partitionBy(*by, "_b").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = dealt(both, [*by, "_b"], rows).withColumn("_hit", F.last("_v", ignorenulls=True).over(running)).filter(
        F.col("_k") == F.lit(probe_kind)
    )

    # One summary row per (series, bucket) that holds samples or probes: its last sample, null for
    # buckets with probes only.  Carried forward, it seeds each bucket with the latest earlier sample.
    # Its numbers are taken one by one, because Spark would sort all rows to keep a struct.
    at = F.when(F.col("_k") == F.lit(sample_kind), F.col("_t"))
    held = {f"_v{i}": c for i, c in enumerate(value_cols)}
    newest = both.groupBy(*by, "_b").agg(F.max(at).alias("_vt"), *[F.max_by(f"_v.{c}", at).alias(n) for n, c in held.items()])
    last = F.struct(F.col("_vt").alias("t"), *[F.col(n).alias(c) for n, c in held.items()])
    summary = newest.select(*by, "_b", F.when(F.col("_vt").isNotNull(), last).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select(*by, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_seed"))
    matched = in_bucket.join(seeds, [*by, "_b"], "left").withColumn(
        "_m", F.coalesce(F.col("_hit"), F.col("_seed"))
    )
    if horizon_ns is not None:
        matched = matched.withColumn(
            "_m", F.when(F.col("_m.t") >= F.col("_t") - F.lit(int(horizon_ns)), F.col("_m"))
        )
    out = [F.col(c) for c in by] + [F.col("_t").alias(probe_ts)]
    out += [F.col(f"_p.{c}").alias(c) for c in probe_cols if c not in by and c != probe_ts]
    out += [F.col(f"_m.{c}").alias(prefix + c) for c in value_cols]
    out += [F.col("_m.t").alias(match_ts)]
    return matched.select(*out)


def asof_forward(
    probes: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    probe_ts: str = "ts_ns",
    sample_ts: str = "ts_ns",
    horizon_ns: int | None = None,
    prefix: str = "",
    match_ts: str = "match_ns",
    bucket_ns: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Each probe row gets the earliest sample of its series at or after it (see :func:`asof_backward`)."""
    neg_p = probes.withColumn(probe_ts, -F.col(probe_ts))
    neg_s = samples.withColumn(sample_ts, -F.col(sample_ts))
    out = asof_backward(neg_p, neg_s, by, value_cols, probe_ts, sample_ts, horizon_ns, prefix, match_ts,
                        bucket_ns, inclusive)
    return out.withColumn(probe_ts, -F.col(probe_ts)).withColumn(match_ts, -F.col(match_ts))


def interpolate_linear(
    probes: DataFrame,
    samples: DataFrame,
    by: Sequence[str] = ("variable",),
    value: str = "value",
    probe_ts: str = "ts_ns",
    horizon_ns: int | None = None,
    hold_ends: bool = True,
    bucket_ns: int | None = None,
) -> DataFrame:
    """Linear interpolation of ``value`` at each probe.

    A sample at the probe time gives its value.  Outside the data the end
    values are held when ``hold_ends``; otherwise a missing neighbour gives
    null.  Neighbours beyond ``horizon_ns`` do not count.
    """
    before = asof_backward(probes, samples, by, [value], probe_ts, "ts_ns", horizon_ns, "_lo_", "_lo_t", bucket_ns)
    both = asof_forward(before, samples, by, [value], probe_ts, "ts_ns", horizon_ns, "_hi_", "_hi_t", bucket_ns)
    lo_v, hi_v = F.col(f"_lo_{value}"), F.col(f"_hi_{value}")
    lo_t, hi_t, t = F.col("_lo_t"), F.col("_hi_t"), F.col(probe_ts)
    frac = (t - lo_t).cast("double") / (hi_t - lo_t).cast("double")
    inner = F.when(lo_t == t, lo_v).when(hi_t == t, hi_v).otherwise(lo_v + (hi_v - lo_v) * frac)
    if hold_ends:
        result = F.when(lo_t.isNull(), hi_v).when(hi_t.isNull(), lo_v).otherwise(inner)
    else:
        result = F.when(lo_t.isNull() | hi_t.isNull(), F.lit(None).cast("double")).otherwise(inner)
    keep = [c for c in probes.columns]
    return both.select(*keep, result.alias(value))
