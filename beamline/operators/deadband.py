"""Thinning series: a sample is kept once it departs from the last one kept, or that one is too old.

What is kept depends on the last kept sample, so a series must be followed in
order.  A busy series is cut into slices that are followed side by side, each
as if its own first sample were kept.  Then every slice starts again from the
last sample that the slice before it has kept, until no slice learns of
another one.  Noisy signals agree after a round or two, because two runs that
keep one common sample go on alike; a signal that stays within its band over
whole slices takes a round for each.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR
from beamline.operators import buckets
from beamline.session import checkpoint_root


def kept_places(times: list[int], values: list[float], last: tuple[int, float] | None, percent: float, longest_ns: int) -> list[int]:
    """Places of the samples that are kept after ``last``; without it, the first one is."""
    kept = []
    at, level = last or (times[0] - longest_ns - 1, values[0])
    for i, (t, v) in enumerate(zip(times, values)):
        if 100 * abs(v - level) > percent * abs(level) or t - at > longest_ns:
            kept.append(i)
            at, level = t, v
    return kept


def _follow(slices: DataFrame, percent: float, longest_ns: int) -> DataFrame:
    """The kept samples of each slice with the number dropped after each; the sample it starts from comes first."""

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts_ns")
        times, values = rows["ts_ns"].tolist(), rows["value"].tolist()
        last = None if pd.isna(rows["from_value"].iloc[0]) else (int(rows["from_ns"].iloc[0]), float(rows["from_value"].iloc[0]))
        kept = kept_places(times, values, last, percent, longest_ns)
        ends = [*kept, len(times)]
        found = [(times[i], values[i], end - i - 1) for i, end in zip(kept, ends[1:])]
        if last:
            found.insert(0, (*last, ends[0]))
        out = pd.DataFrame(found, columns=["ts_ns", "value", "n_dropped"])
        out.insert(0, "variable", rows["variable"].iloc[0])
        out.insert(1, "_b", rows["_b"].iloc[0])
        return out

    return slices.groupBy("variable", "_b").applyInPandas(follow, "variable string, _b long, ts_ns long, value double, n_dropped long")


def deadband(samples: DataFrame, percent: float = 1.0, longest_ns: int = NS_PER_HOUR) -> DataFrame:
    """``variable, ts_ns, value, n_dropped`` of the samples kept of each series, its first one included.

    A sample is kept if it differs from the last kept one by over ``percent``
    of that one's size, or comes over ``longest_ns`` after it.  ``n_dropped``
    counts those dropped up to the next kept one or the end.
    """
    start = [F.lit(None).cast("long").alias("from_ns"), F.lit(None).cast("double").alias("from_value")]
    columns = ["variable", "ts_ns", "value"]
    if buckets.source_bytes(samples) < buckets.SMALL_SOURCE_BYTES:
        return _follow(samples.select(*columns, F.lit(0).cast("long").alias("_b"), *start), percent, longest_ns).drop("_b")

    checkpoint_root(samples.sparkSession)
    slices = buckets.cut_by_density(samples.select(*columns), ["variable"], "ts_ns").checkpoint(eager=True)
    runs = _runs(_follow(slices.select("*", *start), percent, longest_ns), slices.select("variable", "_b", *start).distinct())
    before = Window.partitionBy("variable").orderBy("_b")
    while True:
        told = runs.select("variable", "_b", F.lag("to").over(before).alias("told"), "from")
        news = told.where(~F.col("told").eqNullSafe(F.col("from"))).select("variable", "_b", F.col("told.ns").alias("from_ns"), F.col("told.value").alias("from_value")).checkpoint(eager=True)
        if news.isEmpty():
            break
        again = _runs(_follow(slices.join(news, ["variable", "_b"]), percent, longest_ns), news)
        runs = runs.join(news, ["variable", "_b"], "left_anti").unionByName(again).checkpoint(eager=True)
    known = runs.select("variable", "_b", F.col("from.ns").alias("from_ns"), F.col("from.value").alias("from_value"))
    kept = _follow(slices.join(known, ["variable", "_b"]), percent, longest_ns)
    # The sample that a slice starts from comes again with what the slice drops after it.
    return kept.groupBy("variable", "ts_ns").agg(F.first("value").alias("value"), F.sum("n_dropped").alias("n_dropped"))


def _runs(kept: DataFrame, starts: DataFrame) -> DataFrame:
    """Per slice the kept sample that it started ``from`` (null: none) and the one that it leads ``to``."""
    sample = F.struct(F.col("ts_ns").alias("ns"), "value")
    ends = kept.groupBy("variable", "_b").agg(F.max_by(sample, "ts_ns").alias("to"))
    origin = F.when(F.col("from_ns").isNotNull(), F.struct(F.col("from_ns").alias("ns"), F.col("from_value").alias("value")))
    return starts.select("variable", "_b", origin.alias("from")).join(ends, ["variable", "_b"]).checkpoint(eager=True)
