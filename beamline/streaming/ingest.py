"""Continuous ingest of the scalar feed into the archive, and arrival monitoring.

The feed folder is read as a file stream with a declared schema.  Each
micro-batch is merged into the archive by :meth:`Archive.ingest` inside
``foreachBatch``, keyed by the batch id, so a batch replayed after a
restart rewrites the same partitions and changes nothing.  There is no
watermark: a sample arriving days late must still replace or add.  The
checkpoint lets a restarted query resume after the last committed batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR, NS_PER_S, floor_div
from beamline.operators.samples import VALUE_COLUMNS
from beamline.sources.archive import Archive
from beamline.sources.tables import SCHEMAS, table_path

LATE_NS = NS_PER_HOUR


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The scalar feed files of ``folder`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(SCHEMAS["readings"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``readings`` table of ``root`` as a stream, be it one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, "readings"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return feed_stream(spark, table_path(root, "readings"))
    return feed_stream(spark, root, file_glob=path.getName(), files_per_batch=1)


def run_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    """Starts a query that gives ``write`` each batch of new or changed rows with its number; all there is now, or every minute."""
    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_ingest(stream: DataFrame, catalog: DataFrame, archive: Archive, checkpoint: str, available_now: bool = True):
    """Starts the ingest query; returns the running ``StreamingQuery``.

    Batches are named by checkpoint and number, so a replay after a restart
    replaces its own rows and streams with other checkpoints keep theirs.
    """
    stream_id = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        archive.ingest(batch.sparkSession, batch, catalog, batch_id=f"stream-{stream_id}-{batch_id:012d}")

    return run_batches(stream, merge, checkpoint, available_now)


def arrival_counts(stream: DataFrame, window_ns: int = NS_PER_HOUR, late_ns: int = LATE_NS,
                   watermark: str | None = None) -> DataFrame:
    """Per variable and arrival-time window: rows, late rows and the greatest delay (a streaming aggregate).

    Without ``watermark`` the state keeps every window, so the result equals
    the batch computation for any arrival order.  With a delay such as
    ``'2 hours'`` the windows are event-time windows of the arrival time and
    their state is dropped once arrivals move past them by that delay; rows
    arriving later than that are not counted.
    """
    delay = F.col("received_ns") - F.col("ts_ns")
    aggs = [F.count("*").alias("n_rows"), F.count_if(delay > late_ns).alias("n_late"),
            (F.max(delay).cast("double") / F.lit(float(NS_PER_S))).alias("max_delay_s")]
    if watermark is None:
        start = floor_div(F.col("received_ns"), window_ns) * F.lit(window_ns)
        return stream.groupBy("variable", start.alias("window_ns")).agg(*aggs)
    arrival = F.timestamp_micros(floor_div(F.col("received_ns"), 1000))
    timed = stream.withColumn("_arrival", arrival).withWatermark("_arrival", watermark)
    width = f"{window_ns // 1000} microseconds"
    grouped = timed.groupBy("variable", F.window("_arrival", width).alias("_w")).agg(*aggs)
    return grouped.select("variable", (F.unix_micros(F.col("_w.start")) * F.lit(1000)).alias("window_ns"),
                          "n_rows", "n_late", "max_delay_s")


def monitor_arrivals(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                     watermark: str | None = None):
    """Starts the arrival monitor: updated window rows are written per batch to ``output``.

    The aggregate runs in update mode (state holds the running counts, so a
    restart continues without double counting); each batch's updated rows
    go to ``output/batch=N``, overwritten on replay.  :func:`read_monitor`
    takes the newest row of each window.  ``watermark`` bounds the state
    (see :func:`arrival_counts`).
    """
    return _keep_page(arrival_counts(stream, watermark=watermark), output, checkpoint, available_now)


def _keep_page(rows: DataFrame, output: str, checkpoint: str, available_now: bool):
    """Starts a query that writes the aggregate rows each batch has changed to ``output/batch=N``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output))

    return run_batches(rows, write, checkpoint, available_now)


def keep_latest_values(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Starts a query that keeps the current row of every variable; :func:`read_latest_values` shows it at any time.

    The state holds one row per variable, the greatest in ``(ts_ns,
    received_ns, v_double, v_long, v_text)``, nulls lowest.  As a maximum, it
    is the same for any order or split of the input, and late or repeated
    rows never replace a newer one.
    """
    row = F.struct("ts_ns", "received_ns", *VALUE_COLUMNS)
    return _keep_page(stream.groupBy("variable").agg(F.max(row).alias("latest")), output, checkpoint, available_now)


def read_latest_values(spark: SparkSession, output: str) -> DataFrame:
    """The newest row of every variable that :func:`keep_latest_values` has written."""
    # A variable's latest row only ever grows, so its greatest one is also its last.
    return spark.read.parquet(output).groupBy("variable").agg(F.max("latest").alias("latest")).select("variable", "latest.*")


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts of every (variable, window)."""
    rows = spark.read.parquet(output)
    best = rows.groupBy("variable", "window_ns").agg(F.max_by(F.struct("n_rows", "n_late", "max_delay_s"), "batch").alias("_r"))
    return best.select("variable", "window_ns", "_r.n_rows", "_r.n_late", "_r.max_delay_s")
