"""Per-series window computations that stay balanced on a busy series.

A window partitioned by variable alone would sort a busy series in one
task.  Here rows are first numbered per series (:func:`series_row_number`,
itself bucketed), then cut into chunks of a fixed number of rows.  A frame
that reaches back ``n - 1`` rows needs only the last ``n - 1`` rows of the
previous chunk, which are copied in as a halo; windows then run per
``(series, chunk)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_S
from beamline.operators.joins import materialized_broadcast
from beamline.operators.ranking import series_row_number

CHUNK_ROWS = 200_000


def chunked(df: DataFrame, series: Sequence[str], halo: int, index: str = "i", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows keyed by ``_chunk`` with the previous chunk's last ``halo`` rows copied in (``_halo`` true).

    Chunks grow with the halo, so that a long frame still reaches back into one chunk only.
    """
    chunk_rows = max(chunk_rows, 2 * halo)
    pos = F.col(index) - F.lit(1)
    own = df.withColumn("_chunk", F.floor(pos / F.lit(chunk_rows)).cast("long")).withColumn("_halo", F.lit(False))
    tail = (
        df.filter(F.pmod(pos, F.lit(chunk_rows)) >= F.lit(chunk_rows - halo))
        .withColumn("_chunk", F.floor(pos / F.lit(chunk_rows)).cast("long") + F.lit(1))
        .withColumn("_halo", F.lit(True))
    )
    return own.unionByName(tail) if halo > 0 else own


def moving_average(samples: DataFrame, n: int, origin_ns: int, value: str = "value", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of ``n`` consecutive samples per variable, full frames only.

    With ``m = min(n, count)`` per variable, one row per sample ending a
    frame of ``m`` samples: ``end_ns``, the mean of the frame's times in
    seconds since ``origin_ns`` (``mean_ts_s``) and the frame mean.
    """
    numbered = series_row_number(samples.select("variable", "ts_ns", value), ["variable"], name="i")
    counts = samples.groupBy("variable").agg(F.count("*").alias("_cnt"))
    frame = Window.partitionBy("variable", "_chunk").orderBy("i").rowsBetween(-(n - 1), 0)
    secs = (F.col("ts_ns") - F.lit(int(origin_ns))).cast("double") / F.lit(float(NS_PER_S))
    rolled = chunked(numbered, ["variable"], n - 1, chunk_rows=chunk_rows).select(
        "variable", "ts_ns", "i", "_halo",
        F.avg(value).over(frame).alias("_v"),
        F.avg(secs).over(frame).alias("_t"),
    )
    return (
        rolled.filter(~F.col("_halo"))
        .join(materialized_broadcast(counts), "variable")
        .filter(F.col("i") >= F.least(F.lit(n), F.col("_cnt")))
        .select("variable", F.col("ts_ns").alias("end_ns"), F.col("_t").alias("mean_ts_s"), F.col("_v").alias(value))
    )


def rolling_stats(df: DataFrame, series: Sequence[str], n: int, value: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rolling mean and sample deviation of ``value`` over the current and ``n - 1`` previous rows.

    Rows are ordered by ``ts_ns`` within ``series`` (unique there).  Null
    values take frame positions but are skipped in the statistics; both are
    null until the frame holds ``n`` rows.  Adds ``_mean`` and ``_std``.
    """
    numbered = series_row_number(df, list(series), name="_i")
    frame = Window.partitionBy(*series, "_chunk").orderBy("_i").rowsBetween(-(n - 1), 0)
    full = F.col("_i") >= F.lit(n)
    rolled = chunked(numbered, series, n - 1, index="_i", chunk_rows=chunk_rows).withColumn(
        "_mean", F.when(full, F.avg(value).over(frame))
    ).withColumn("_std", F.when(full, F.stddev_samp(value).over(frame)))
    return rolled.filter(~F.col("_halo")).drop("_chunk", "_halo", "_i")


def decimate(samples: DataFrame, k: int, series: Sequence[str] = ("variable",)) -> DataFrame:
    """Every ``k``-th sample per series, numbered ``i`` from 0 at the first sample."""
    numbered = series_row_number(samples, list(series), name="i", start=0)
    return numbered.filter(F.pmod(F.col("i"), F.lit(k)) == 0)


def rebase_and_scale(samples: DataFrame, value: str = "value", max_exponent: int = 50) -> DataFrame:
    """Times from each variable's first sample and values scaled by a power of ten.

    ``e = floor(log10(max |value|))`` per variable, 0 when the maximum is 0
    or ``|e|`` exceeds ``max_exponent``; ``scaled = value * 10^-e``.  The
    per-variable summary is one row per variable, joined back by broadcast.
    """
    summary = samples.groupBy("variable").agg(
        F.min("ts_ns").alias("_first"), F.max(F.abs(F.col(value))).alias("_peak")
    )
    raw_e = F.floor(F.log10(F.col("_peak")))
    e = F.when((F.col("_peak") == 0) | (F.abs(raw_e) > max_exponent), F.lit(0)).otherwise(raw_e).cast("int")
    summary = summary.select("variable", "_first", e.alias("exponent"))
    return samples.join(materialized_broadcast(summary), "variable").select(
        "variable", "ts_ns",
        ((F.col("ts_ns") - F.col("_first")).cast("double") / F.lit(float(NS_PER_S))).alias("rel_s"),
        "exponent",
        (F.col(value) * F.pow(F.lit(10.0), -F.col("exponent").cast("double"))).alias("scaled"),
    )
