"""Thinned series, exact medians, cross-checks and backfills against plain computations; all rows are made up."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from beamline.operators import buckets
from beamline.operators.deadband import deadband
from beamline.operators.quality import exact_medians
from beamline.sources.archive import Archive
from beamline.sources.tables import SCHEMAS

HOUR = 3600 * 10**9


def series() -> dict[str, list[tuple[int, float]]]:
    rng = np.random.default_rng(9)
    times = lambda n, step: np.cumsum(rng.integers(1, step, n)).tolist()
    return {
        "noisy": list(zip(times(3000, HOUR // 10), (100 + rng.normal(size=3000)).tolist())),
        "drift": list(zip(times(3000, HOUR // 10), np.linspace(1, 2, 3000).tolist())),
        "still": [(i * HOUR // 7, 5.0) for i in range(400)],
        "zero": [(i * HOUR // 3, float(i % 50 == 0)) for i in range(200)],
        "one": [(7, -3.0)],
    }


def plain(samples: list[tuple[int, float]]) -> list[tuple[int, float, int]]:
    kept = []
    for t, v in samples:
        if kept and not (100 * abs(v - kept[-1][1]) > abs(kept[-1][1]) or t - kept[-1][0] > HOUR):
            kept[-1][2] += 1
        else:
            kept.append([t, v, 0])
    return [tuple(k) for k in kept]


@pytest.mark.parametrize("sliced", [False, True])
def test_thinning_equals_a_plain_loop(spark, monkeypatch, sliced):
    if sliced:
        monkeypatch.setattr(buckets, "SMALL_SOURCE_BYTES", 0)
        monkeypatch.setattr(buckets, "WHOLE_SERIES_ROWS", 250)
    rows = [(name, t, v) for name, own in series().items() for t, v in own]
    table = spark.createDataFrame(rows, "variable string, ts_ns long, value double").repartition(4)
    found: dict[str, list] = {}
    for r in deadband(table).orderBy("ts_ns").collect():
        found.setdefault(r.variable, []).append((r.ts_ns, r.value, r.n_dropped))
    assert found == {name: plain(own) for name, own in series().items()}


def test_medians_of_skewed_series(spark):
    rng = np.random.default_rng(10)
    groups = {f"s{i}": rng.integers(0, 1 << int(rng.integers(1, 62)), rng.integers(1, 60)).tolist() for i in range(40)}
    groups |= {"same": [7] * 500, "two": [0, 1], "wide": [0, 1 << 60]}
    table = spark.createDataFrame([(k, x) for k, own in groups.items() for x in own], "k string, x long")
    found = {r.k: r["median"] for r in exact_medians(table, "k", "x").collect()}
    assert found == {k: pytest.approx((sorted(x)[(len(x) - 1) // 2] + sorted(x)[len(x) // 2]) / 2) for k, x in groups.items()}


def test_backfilling_again_changes_nothing(spark):
    archive = Archive(tempfile.mkdtemp(prefix="backfill-"))
    feed = [("a", 1, 1, "LDB", 1.0, None, None), ("a", 2, 1, "LDB", None, 5, None), ("t", 1, 1, "LDB", None, None, "x")]
    readings = spark.createDataFrame(feed, "variable string, ts_ns long, received_ns long, tier string, v_double double, v_long long, v_text string")
    archive.upsert(spark, readings.select(*SCHEMAS["readings"].fieldNames()))
    catalog = spark.createDataFrame([("a", "NUMERIC"), ("t", "TEXTUAL")], "variable string, datatype string")
    shape = "file_name string, line_no int, variable string, ts_ns long, value double, n_values int"
    first = spark.createDataFrame([("f1", 9, "a", 2, 7.0, 1), ("f2", 1, "a", 2, 8.0, 1), ("f1", 1, "a", 3, 9.0, 1), ("f1", 2, "t", 1, 1.0, 1),
                                   ("f1", 3, "a", None, 1.0, 1), ("f1", 4, "a", 1, None, 2)], shape)
    merged = [("a", 1, 1.0, None, None, "feed", False), ("a", 2, 8.0, None, None, "export", True), ("a", 3, 9.0, None, None, "export", False),
              ("t", 1, None, None, "x", "feed", False)]
    shown = lambda: [tuple(r) for r in archive.read_backfilled(spark).orderBy("variable", "ts_ns").collect()]
    for records in (first, first, first.where("file_name = 'f1'")):
        archive.backfill(spark, records, catalog)
        assert shown() == merged
        left = spark.read.parquet(f"{archive.root}/export_quarantine").select(F.concat("variable", F.lit(":"), "line_no")).collect()
        assert sorted(r[0] for r in left) == ["a:3", "t:2"]
