"""Small cases worked by hand: deep trees, part files, long frames, ranks, fits without an optimum."""

from __future__ import annotations

import numpy as np
import pytest

from beamline.operators.catalog import node_depths
from beamline.operators.fitcache import FitCache
from beamline.operators.joins import fits_broadcast
from beamline.operators.ranking import global_row_number
from beamline.operators.windows import moving_average
from beamline.plans import archive
from pyspark.sql import functions as F


def test_depths_of_a_tree_of_seventy_levels(spark):
    rows = [("/0", None)] + [(f"/{i}", f"/{i - 1}") for i in range(1, 71)]
    depths = {r.path: r.depth for r in node_depths(spark.createDataFrame(rows, "path string, parent_path string")).collect()}
    assert depths == {f"/{i}": i for i in range(71)}


def test_a_circle_of_parents_is_an_error(spark):
    rows = [("a", None), ("a", "b"), ("b", "a")]
    with pytest.raises(ValueError):
        node_depths(spark.createDataFrame(rows, "path string, parent_path string"))


def test_streams_read_a_table_of_part_files(spark, tables_dir, tmp_path):
    spark.read.parquet(f"{tables_dir}/readings.parquet").repartition(3).write.parquet(f"{tmp_path}/readings.parquet")
    spark.read.parquet(f"{tables_dir}/signal_catalog.parquet").write.parquet(f"{tmp_path}/signal_catalog.parquet")
    expected = archive.ingest_archive(spark, tables_dir).count()
    assert archive.stream_ingest_archive(spark, str(tmp_path)).count() == expected > 0
    arrivals = archive.stream_arrival_monitor(spark, str(tmp_path)).agg(F.sum("n_rows")).first()[0]
    assert arrivals == spark.read.parquet(f"{tables_dir}/readings.parquet").count()


def test_frames_longer_than_a_chunk(spark):
    samples = spark.range(100).select(F.lit("a").alias("variable"), F.col("id").alias("ts_ns"), F.col("id").cast("double").alias("value"))
    means = {r.end_ns: r.value for r in moving_average(samples, 30, 0, chunk_rows=10).collect()}
    assert means == {i: i - 14.5 for i in range(29, 100)}


def test_ranks_are_gapless_on_many_names(spark):
    names = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    ranked = global_row_number(names, ["name"])
    assert tuple(ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()) == (400_000, 1, 400_000)


def test_fit_versions_are_found_by_file_system_path(spark, tmp_path):
    spark.range(1).write.parquet(f"file://{tmp_path}/fits/v3")
    assert FitCache(f"file://{tmp_path}/fits")._versions(spark) == [3]


def test_tables_are_broadcast_only_within_bounds_of_rows_and_bytes(spark):
    wide = spark.createDataFrame([(i, "x" * 1000, ["y" * 500], None) for i in range(20)], "id long, text string, parts array<string>, `a.b` date")
    assert fits_broadcast(wide) and fits_broadcast(wide.where("id < 0"))
    assert not fits_broadcast(wide, max_rows=19) and fits_broadcast(wide, max_rows=20)
    assert not fits_broadcast(wide, max_bytes=30_000) and fits_broadcast(wide, max_bytes=31_000)
