"""Statistics and resampling of numeric series.

Fixed-width buckets are half-open ``[t1 + k*w, t1 + (k+1)*w)`` anchored at
the window start and labelled by their start.  Aggregations group by
``(variable, bucket)``, so a busy variable spreads over many groups and
Spark's partial aggregation combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_US, bucket_start, floor_div, ns_to_timestamp
from beamline.operators.samples import in_window

AGGREGATES = {
    "SUM": lambda c: F.sum(c),
    "AVG": lambda c: F.avg(c),
    "MIN": lambda c: F.min(c),
    "MAX": lambda c: F.max(c),
    "COUNT": lambda c: F.count(c),
}


def stats(samples: DataFrame) -> DataFrame:
    """Per variable: first and last time, count, min, max, mean, sample deviation (0 for one value)."""
    return samples.groupBy("variable").agg(
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
    ).withColumn("std", F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("std")))


def resample(samples: DataFrame, algorithm: str, t1: int, t2: int, width_ns: int) -> DataFrame:
    """Aggregate ``value`` per variable and bucket of [t1, t2); empty buckets omitted."""
    agg = AGGREGATES[algorithm.upper()]
    return (
        samples.filter(in_window(t1, t2, strict_hi=True))
        .withColumn("bucket_ns", bucket_start(F.col("ts_ns"), t1, width_ns))
        .groupBy("variable", "bucket_ns")
        .agg(agg(F.col("value")).alias("value"))
    )


def grid(names: DataFrame, t1: int, t2: int, step_ns: int, ts: str = "ts_ns") -> DataFrame:
    """Every ``t1 + k*step < t2`` for each row of ``names`` (a generator, not a join)."""
    last = t1 + ((t2 - 1 - t1) // step_ns) * step_ns
    return names.select(*names.columns, F.explode(F.sequence(F.lit(t1), F.lit(last), F.lit(step_ns))).alias(ts))


def resample_count_dense(samples: DataFrame, names: Sequence[str], t1: int, t2: int, width_ns: int) -> DataFrame:
    """Sample count per variable and bucket for every bucket of [t1, t2), zeros included."""
    spark = samples.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "variable string")
    counts = resample(samples.filter(F.col("variable").isin(list(names))), "COUNT", t1, t2, width_ns).withColumnRenamed("value", "n")
    buckets = grid(wanted, t1, t2, width_ns, "bucket_ns")
    return buckets.join(counts, ["variable", "bucket_ns"], "left").select(
        "variable", "bucket_ns", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def grid_neighbours(samples: DataFrame, names: DataFrame, t1: int, t2: int, step_ns: int, horizon_ns: int) -> DataFrame:
    """Per variable and grid point ``t1 + k*step < t2``: the latest sample at or before it and the earliest at or after it.

    Samples are reduced, with map-side combining, to the first and last
    sample of each ``(variable, grid cell)``; cells before the grid fold into
    one, as do cells after it.  Neighbours are then carried along the grid
    by windows over grid points only, so no per-sample sort happens and a
    busy variable is pre-aggregated in every task.  Neighbours farther than
    ``horizon_ns`` from the point are null.  Columns: ``variable, ts_ns,
    t0, v0, t1, v1`` (before and after).
    """
    last_k = (t2 - 1 - t1) // step_ns
    lo, hi = t1 - horizon_ns, t1 + last_k * step_ns + horizon_ns
    cell = F.least(F.greatest(floor_div(F.col("ts_ns") - F.lit(t1), step_ns), F.lit(-1)), F.lit(last_k)).cast("long")
    point = F.struct(F.col("ts_ns").alias("t"), F.col("value").alias("v"))
    cells = (
        samples.filter((F.col("ts_ns") >= lo) & (F.col("ts_ns") <= hi))
        .groupBy("variable", cell.alias("k"))
        .agg(F.min_by(point, F.col("ts_ns")).alias("_first"), F.max_by(point, F.col("ts_ns")).alias("_last"))
    )
    points = names.select("variable", F.explode(F.sequence(F.lit(-1).cast("long"), F.lit(last_k).cast("long"))).alias("k"))
    g = F.lit(t1) + F.col("k") * F.lit(step_ns)
    before = Window.partitionBy("variable").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("variable").orderBy("k").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    carried = points.join(cells, ["variable", "k"], "left").select(
        "variable", "k", g.alias("ts_ns"), "_first",
        F.last("_last", ignorenulls=True).over(before).alias("_prev"),
        F.first("_first", ignorenulls=True).over(after).alias("_next"),
    ).filter(F.col("k") >= 0)
    prev = F.when(F.col("_first.t") == F.col("ts_ns"), F.col("_first")).otherwise(F.col("_prev"))
    prev = F.when(prev["t"] >= F.col("ts_ns") - F.lit(horizon_ns), prev)
    nxt = F.when(F.col("_next.t") <= F.col("ts_ns") + F.lit(horizon_ns), F.col("_next"))
    return carried.select("variable", "ts_ns", prev["t"].alias("t0"), prev["v"].alias("v0"),
                          nxt["t"].alias("t1"), nxt["v"].alias("v1"))


def resample_repeat(samples: DataFrame, names: DataFrame, t1: int, t2: int, step_ns: int, horizon_ns: int) -> DataFrame:
    """Last known value at or before each grid point within the horizon, null if none."""
    n = grid_neighbours(samples, names, t1, t2, step_ns, horizon_ns)
    return n.select("variable", "ts_ns", F.col("v0").alias("value"))


def resample_interpolate(samples: DataFrame, names: DataFrame, t1: int, t2: int, step_ns: int, horizon_ns: int) -> DataFrame:
    """Linear interpolation at each grid point between neighbours within the horizon; null without both."""
    n = grid_neighbours(samples, names, t1, t2, step_ns, horizon_ns)
    t, t0, t1c, v0, v1 = F.col("ts_ns"), F.col("t0"), F.col("t1"), F.col("v0"), F.col("v1")
    frac = (t - t0).cast("double") / (t1c - t0).cast("double")
    value = (
        F.when(t0 == t, v0)
        .when(t0.isNull() | t1c.isNull(), F.lit(None).cast("double"))
        .when(t1c == t, v1)
        .otherwise(v0 + (v1 - v0) * frac)
    )
    return n.select("variable", "ts_ns", value.alias("value"))


def calendar_edges(t1_local: str, t2_local: str, months: int, zone: str):
    """Bucket edges stepping ``months`` in the local calendar, cut at t2 (driver-side, bounded by span)."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    from beamline.functions.times import to_ns

    start = dt.datetime.strptime(t1_local, "%Y-%m-%d %H:%M")
    end_ns = to_ns(t2_local, zone)
    edges = []
    k = 0
    while True:
        month = start.month - 1 + k * months
        moment = start.replace(year=start.year + month // 12, month=month % 12 + 1)
        ns = to_ns(moment.replace(tzinfo=ZoneInfo(zone)))
        if ns >= end_ns:
            break
        edges.append(ns)
        k += 1
    return edges, end_ns


def resample_calendar(samples: DataFrame, t1_local: str, t2_local: str, zone: str = "UTC", months: int = 1) -> DataFrame:
    """Count and mean per calendar bucket of ``months`` months in ``zone``.

    Edges are few (one per month of the window), so they are assigned with a
    vectorised lookup rather than a join.
    """
    edges, end_ns = calendar_edges(t1_local, t2_local, months, zone)
    if not edges:
        return samples.limit(0).select("variable", F.lit(0).cast("long").alias("bucket_ns"),
                                       F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("value"))
    arr = F.array(*[F.lit(e) for e in edges])
    ts = F.col("ts_ns")
    idx = F.size(F.filter(arr, lambda e: e <= ts)) - 1
    in_range = (ts >= F.lit(edges[0])) & (ts < F.lit(end_ns))
    return (
        samples.filter(in_range)
        .withColumn("bucket_ns", F.element_at(arr, idx + 1))
        .groupBy("variable", "bucket_ns")
        .agg(F.count("value").alias("n"), F.avg("value").alias("value"))
    )


CALENDAR_STEPS = {"DAY": 1, "WEEK": 7, "MONTH": 1, "YEAR": 12}  # in days, or in months from MONTH on


def calendar_start(origin: Column, unit: str, k: Column) -> Column:
    """The date ``k`` units after ``origin``; a day that its month lacks becomes the last one."""
    step = F.add_months if unit in ("MONTH", "YEAR") else F.date_add
    return step(origin, (k * CALENDAR_STEPS[unit]).cast("int"))


def calendar_index(origin: Column, unit: str, day: Column) -> Column:
    """How many whole units ``day`` lies after ``origin``."""
    if unit in ("DAY", "WEEK"):
        return F.floor(F.datediff(day, origin) / CALENDAR_STEPS[unit])
    months = 12 * (F.year(day) - F.year(origin)) + F.month(day) - F.month(origin)
    guess = F.floor(months / CALENDAR_STEPS[unit])
    return guess - (calendar_start(origin, unit, guess) > day).cast("int")


def calendar_rollup(samples: DataFrame, origin: str, zone: str = "UTC", units: Sequence[str] = tuple(CALENDAR_STEPS)) -> DataFrame:
    """All figures of each variable per local calendar bucket of every unit, from its first sample to its last.

    Buckets start at midnight in ``zone``, whole units after the date
    ``origin``; earlier samples are dropped.  ``n``, ``sum``, ``mean``,
    ``min`` and ``max`` cover the bucket; ``last_known`` is the latest value
    at or before its start, ``interpolated`` the value on the line between
    the samples around it.  Samples are first reduced to local days, of which
    every bucket is made, so only these few rows are sorted.
    """
    start, point = F.to_date(F.lit(origin)), F.struct(F.col("ts_ns").alias("t"), F.col("value").alias("v"))
    day = F.to_date(F.from_utc_timestamp(ns_to_timestamp(F.col("ts_ns")), zone))
    days = samples.groupBy("variable", day.alias("day")).agg(
        F.count("value").alias("n"), F.sum("value").alias("sum"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.min_by(point, "ts_ns").alias("first"), F.max_by(point, "ts_ns").alias("last"),
    ).where(F.col("day") >= start)
    places = F.array(*(F.struct(F.lit(u).alias("unit"), calendar_index(start, u, F.col("day")).cast("long").alias("k")) for u in units))
    cells = days.withColumn("place", F.explode(places)).groupBy("variable", "place.unit", "place.k").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.min_by("first", "first.t").alias("first"), F.max_by("last", "last.t").alias("last"),
    )
    spans = cells.groupBy("variable", "unit").agg(F.sequence(F.min("k"), F.max("k")).alias("ks"))
    grid = spans.select("variable", "unit", F.explode("ks").alias("k")).join(cells, ["variable", "unit", "k"], "left")

    edge = reduce(lambda rest, u: F.when(F.col("unit") == u, calendar_start(start, u, F.col("k"))).otherwise(rest), units, F.lit(None).cast("date"))
    ns = F.unix_micros(F.to_utc_timestamp(edge.cast("timestamp"), zone)) * NS_PER_US
    series = Window.partitionBy("variable", "unit").orderBy("k")
    carried = grid.select(
        "*", ns.alias("bucket_ns"),
        F.last("last", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", ignorenulls=True).over(series.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    a, b, t = F.col("before"), F.col("after"), F.col("bucket_ns")
    at_start = F.when(b["t"] == t, b["v"])
    line = a["v"] + (b["v"] - a["v"]) * ((t - a["t"]) / (b["t"] - a["t"]))
    return carried.select(
        "variable", "unit", "bucket_ns", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "sum", (F.col("sum") / F.col("n")).alias("mean"),
        "min", "max", F.coalesce(at_start, a["v"]).alias("last_known"), F.coalesce(at_start, line).alias("interpolated"),
    )


def count_samples(readings: DataFrame, names: DataFrame, t1: int, t2: int) -> DataFrame:
    """Distinct sample times per requested name in [t1, t2]; 0 when there are none."""
    counts = (
        readings.filter(in_window(t1, t2))
        .join(names, "variable", "left_semi")
        .select("variable", "ts_ns").distinct()
        .groupBy("variable").agg(F.count("*").alias("n"))
    )
    return names.join(counts, "variable", "left").select("variable", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def time_limits(readings: DataFrame) -> DataFrame:
    """First and last stored time of every distinct name."""
    return readings.groupBy("variable").agg(F.min("ts_ns").alias("first_ns"), F.max("ts_ns").alias("last_ns"))


def trim_bounds(rows: DataFrame) -> DataFrame:
    """The window covering all series (loose) and the one they share (strict)."""
    limits = rows.groupBy("variable").agg(F.min("ts_ns").alias("a"), F.max("ts_ns").alias("b"))
    return limits.agg(
        F.count("*").alias("n_variables"),
        F.min("a").alias("loose_t1"), F.max("b").alias("loose_t2"),
        F.max("a").alias("strict_t1"), F.min("b").alias("strict_t2"),
    )
