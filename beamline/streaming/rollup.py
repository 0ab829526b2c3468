"""Hourly figures of the scalar feed, kept right while late samples and corrections arrive.

A correction may replace the very value that was an hour's extreme, so running
figures alone cannot take it in.  Each batch therefore stores its samples, and
the hours that it touches are computed anew from all samples stored for them.
Samples lie by day and, within a file, by hour, so that only those hours are
read.  Every batch writes under its own number and reads no later ones: one
that is repeated after a failure replaces what it wrote and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR, floor_div, ns_to_day
from beamline.operators.joins import join_small
from beamline.operators.samples import is_number, numeric_value
from beamline.streaming.ingest import run_batches

SAMPLE_SCHEMA = "variable string, ts_ns long, hour_ns long, received_ns long, v_double double, v_long long, day date, batch long"
HOUR_SCHEMA = "variable string, hour_ns long, n long, mean double, min double, max double, batch long"


def newest(rows: DataFrame) -> DataFrame:
    """One row per variable and time, the greatest in ``(received_ns, v_double, v_long)``; texts hold no numbers."""
    best = rows.groupBy("variable", "ts_ns").agg(F.max(F.struct("received_ns", "v_double", "v_long")).alias("row"))
    hour = floor_div(F.col("ts_ns"), NS_PER_HOUR) * NS_PER_HOUR
    return best.select("variable", "ts_ns", hour.alias("hour_ns"), "row.*")


def hourly(samples: DataFrame) -> DataFrame:
    """``n, mean, min, max`` per variable and hour; an hour whose samples are all null or NaN has ``n`` 0."""
    x = F.when(is_number(numeric_value()), numeric_value())
    return samples.groupBy("variable", "hour_ns").agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"))


def keep_hourly(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Starts a query that keeps the hourly figures under ``output``; :func:`read_hourly` shows them at any time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(rows: DataFrame, name: str, *parts: str) -> None:
            numbered = rows.withColumn("batch", F.lit(batch_id).cast("long")).sortWithinPartitions(*parts, "batch", "hour_ns")
            numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch").parquet(f"{output}/{name}")

        own = newest(batch).withColumn("day", ns_to_day(F.col("ts_ns")))
        save(own.hint("rebalance", "day"), "samples", "day")
        stored = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{output}/samples").where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("variable", "hour_ns", "day").distinct()
        hours = [r.hour_ns for r in touched.select("hour_ns").distinct().collect()]  # as many as the calendar has
        if hours:
            days = [r.day for r in touched.select("day").distinct().collect()]
            again = stored.where(F.col("day").isin(days) & F.col("hour_ns").isin(hours))
            save(hourly(newest(join_small(again, touched.drop("day"), ["variable", "hour_ns"], "left_semi"))), "hours")

    return run_batches(stream, write, checkpoint, available_now)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """``variable, hour_ns, n, mean, min, max`` of every hour with samples, as the last batch that touched it left them."""
    rows = spark.read.schema(HOUR_SCHEMA).parquet(f"{output}/hours")
    last = rows.groupBy("variable", "hour_ns").agg(F.max_by(F.struct("n", "mean", "min", "max"), "batch").alias("row"))
    return last.select("variable", "hour_ns", "row.*").where("n > 0")
