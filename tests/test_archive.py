"""Laws of the archive: idempotent upsert, stream equals batch, delete, purge, compaction, audit."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beamline.sources.archive import Archive
from beamline.sources.tables import read_table
from beamline.streaming import ingest as streaming
from tests.compare import assert_same_rows


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"archive-test-{prefix}-")


@pytest.fixture(scope="module")
def feed(spark, tables_dir):
    return read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "signal_catalog")


def test_rerun_and_subset_change_nothing(spark, feed):
    readings, catalog = feed
    archive = Archive(_fresh("rerun"))
    archive.ingest(spark, readings, catalog, "a")
    first = archive.read(spark).collect()
    archive.ingest(spark, readings, catalog, "b")
    archive.ingest(spark, readings.sample(fraction=0.3, seed=1), catalog, "c")
    assert_same_rows(archive.read(spark).collect(), first, label="rerun")
    assert archive.quarantine(spark).filter(F.col("reason") == "unknown variable").count() > 0


def test_stream_equals_batch_across_splits_and_restarts(spark, feed):
    readings, catalog = feed
    batch = Archive(_fresh("batch"))
    batch.ingest(spark, readings, catalog, "all")
    src = _fresh("feed")
    parts = readings.randomSplit([0.4, 0.3, 0.3], seed=5)
    parts[0].write.parquet(f"{src}/p0")
    stream_archive = Archive(_fresh("stream"))
    checkpoint = f"{_fresh('cp')}/cp"
    # The feed folder receives files over time: first one part, then the rest after a restart.
    q = streaming.stream_ingest(streaming.feed_stream(spark, f"{src}/*", files_per_batch=1), catalog, stream_archive, checkpoint)
    q.awaitTermination()
    parts[1].write.parquet(f"{src}/p1")
    parts[2].write.parquet(f"{src}/p2")
    q = streaming.stream_ingest(streaming.feed_stream(spark, f"{src}/*", files_per_batch=1), catalog, stream_archive, checkpoint)
    q.awaitTermination()
    assert_same_rows(stream_archive.read(spark).collect(), batch.read(spark).collect(), label="stream")


def test_delete_variable_only_exact_name(spark, feed):
    readings, catalog = feed
    archive = Archive(_fresh("delete"))
    archive.ingest(spark, readings, catalog, "a")
    before = archive.read(spark)
    name = before.groupBy("variable").count().orderBy(F.desc("count")).first()["variable"]
    expected = before.filter(F.col("variable") != name).collect()
    archive.delete_variable(spark, name.lower())
    archive.delete_variable(spark, "NO.SUCH:NAME")
    assert archive.read(spark).filter(F.col("variable") == name).count() > 0
    archive.delete_variable(spark, name)
    assert_same_rows(archive.read(spark).collect(), expected, label="delete")
    assert {r["variable"] for r in archive.history(spark).select("variable").distinct().collect()} == {r["variable"] for r in expected}
    assert not glob.glob(f"{archive.root}/_staging/*")


def test_compaction_keeps_rows_and_sorts_files(spark, feed):
    readings, catalog = feed
    archive = Archive(_fresh("compact"))
    archive.ingest(spark, readings, catalog, "a")
    before = archive.read(spark).collect()
    archive.compact(spark, target_bytes=64 * 1024)
    archive.compact(spark, target_bytes=64 * 1024)
    assert_same_rows(archive.read(spark).collect(), before, label="compaction")
    latest = {}
    for path in glob.glob(f"{archive.data_path}/day=*/*.parquet"):
        table = pq.read_table(path, columns=["variable", "ts_ns"])
        keys = list(zip(table.column("variable").to_pylist(), table.column("ts_ns").to_pylist()))
        assert keys == sorted(keys)
        latest[path] = os.path.getsize(path)
    assert latest and max(latest.values()) <= 64 * 1024


def test_audit_finds_changed_days(spark, feed):
    readings, catalog = feed
    archive = Archive(_fresh("audit"))
    archive.ingest(spark, readings, catalog, "a")
    assert {r["status"] for r in archive.audit(spark).collect()} == {"ok"}
    row = archive.read(spark).first()
    # A made-up row slipped into a stored day, bypassing the archive's writer.
    tampered = spark.createDataFrame([(row["variable"], row["ts_ns"] + 1, 1e9, None, None, 0, "LDB")],
                                     "variable string, ts_ns bigint, v_double double, v_long bigint, v_text string, received_ns bigint, tier string")
    tampered.write.mode("append").parquet(f"{archive.data_path}/day={row['day']}")
    bad = [r for r in archive.audit(spark).collect() if r["status"] != "ok"]
    assert [(r["variable"], r["day"], r["status"]) for r in bad] == [(row["variable"], row["day"], "changed")]


def test_purge_keeps_late_deletions_and_live_rows(spark, feed):
    readings, catalog = feed
    archive = Archive(_fresh("purge"))
    archive.ingest(spark, readings, catalog, "a")
    live = archive.read(spark).collect()
    versions = archive.deleted_versions(spark)
    cutoff = versions.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY deleted_ns)")).first()[0]
    expected = versions.filter(F.col("deleted_ns") >= cutoff).collect()
    assert 0 < len(expected) < versions.count()
    archive.purge(spark, cutoff)
    assert_same_rows(archive.deleted_versions(spark).collect(), expected, label="purge")
    assert_same_rows(archive.read(spark).collect(), live, label="live")


@pytest.mark.parametrize("watermark", [None, "400 days"])
def test_arrival_monitor_equals_batch_counts(spark, feed, watermark):
    readings, _ = feed
    src = _fresh("arrivals")
    for i, part in enumerate(readings.randomSplit([0.5, 0.5], seed=3)):
        part.write.parquet(f"{src}/p{i}")
    work = _fresh("monitor")
    q = streaming.monitor_arrivals(streaming.feed_stream(spark, f"{src}/*", files_per_batch=1), f"{work}/out",
                                   f"{work}/cp", watermark=watermark)
    q.awaitTermination()
    got = streaming.read_monitor(spark, f"{work}/out").collect()
    hour = 3600 * 10**9
    want = readings.groupBy("variable", (F.floor(F.col("received_ns") / hour) * hour).cast("long").alias("window_ns")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("received_ns") - F.col("ts_ns") > hour).alias("n_late"),
        (F.max(F.col("received_ns") - F.col("ts_ns")).cast("double") / 1e9).alias("max_delay_s"),
    ).collect()
    assert_same_rows(got, want, label="arrivals")


def test_streams_with_other_checkpoints_keep_their_history(spark, feed, tables_dir):
    _, catalog = feed
    archive = Archive(_fresh("two-streams"))
    sizes = []
    for _ in range(2):
        streaming.stream_ingest(streaming.table_stream(spark, tables_dir), catalog, archive, _fresh("checkpoint")).awaitTermination()
        sizes.append(archive.history(spark).count())
    assert sizes[1] == 2 * sizes[0] > 0
