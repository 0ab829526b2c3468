"""Calendar buckets, tree branches, the page of latest values and file sizes, on small rows worked by hand.

All rows are made up for these tests.
"""

from __future__ import annotations

import glob
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from beamline.functions.times import to_ns
from beamline.operators import catalog
from beamline.operators.resample import calendar_rollup
from beamline.sources.archive import DATA_SCHEMA, Archive
from beamline.sources.tables import SCHEMAS
from beamline.streaming import ingest

ZONE = "Europe/Zurich"


def local(text: str) -> int:
    return to_ns(text, ZONE)


def rollup(spark, rows, origin, unit):
    samples = spark.createDataFrame([("a", local(t), v) for t, v in rows], "variable string, ts_ns long, value double")
    found = calendar_rollup(samples, origin, ZONE, [unit]).orderBy("bucket_ns").collect()
    return [tuple(r)[2:] for r in found]


def test_days_across_a_clock_change(spark):
    # 2018-03-25 has 23 hours in Zurich.
    rows = [("2018-03-24 12:00", 1.0), ("2018-03-25 00:00", 3.0), ("2018-03-25 23:59", 5.0), ("2018-03-27 12:00", 9.0)]
    found = rollup(spark, rows, "2018-03-01", "DAY")
    day = local("2018-03-26 00:00"), local("2018-03-27 00:00")
    assert day[0] - local("2018-03-25 00:00") == 23 * 3600 * 10**9
    span = local("2018-03-27 12:00") - local("2018-03-25 23:59")
    at = [5 + 4 * (x - local("2018-03-25 23:59")) / span for x in day]
    assert found == [
        (local("2018-03-24 00:00"), 1, 1.0, 1.0, 1.0, 1.0, None, None),
        (local("2018-03-25 00:00"), 2, 8.0, 4.0, 3.0, 5.0, 3.0, 3.0),
        (day[0], 0, None, None, None, None, 5.0, pytest.approx(at[0])),
        (day[1], 1, 9.0, 9.0, 9.0, 9.0, 5.0, pytest.approx(at[1])),
    ]


@pytest.mark.parametrize(
    "unit, starts",
    [
        ("MONTH", ["2018-01-31", "2018-02-28", "2018-03-31", "2018-04-30", "2018-05-31"]),
        ("WEEK", ["2018-02-14", "2018-02-21", "2018-02-28"]),
        ("YEAR", ["2018-01-31"]),
    ],
)
def test_units_count_from_the_31st(spark, unit, starts):
    last = {"MONTH": "2018-05-31 00:00", "WEEK": "2018-03-01 10:00", "YEAR": "2019-01-30 23:00"}[unit]
    rows = [("2018-01-30 23:59", 7.0), ("2018-02-20 23:59", 1.0), (last, 2.0)]
    if unit == "MONTH":
        rows.append(("2018-02-27 23:59", 3.0))
    found = rollup(spark, rows, "2018-01-31", unit)
    assert [r[0] for r in found] == [local(f"{d} 00:00") for d in starts]
    assert sum(r[1] for r in found) == len(rows) - 1


def test_a_tree_of_seventy_levels_and_one_with_a_circle(spark):
    nodes = [(f"/{i}", f"/{i - 1}" if i else None, [f"v{i}", "shared", None]) for i in range(70)]
    nodes += [("/x", "/y", ["v1"]), ("/y", "/x", []), ("/z", "/nowhere", None)]
    tree = spark.createDataFrame(nodes, "path string, parent_path string, variables array<string>")
    feed = spark.createDataFrame([("v69", 5), ("v69", 5), ("v69", 9), ("shared", 1), ("other", 2)], "variable string, ts_ns long")
    found = {r.path: tuple(r)[1:] for r in catalog.subtree_usage(tree, [feed, feed]).collect()}
    assert found["/0"] == (70, 71, 2, 3, 9) and found["/69"] == (1, 2, 2, 3, 9)
    assert found["/x"] == found["/y"] == (2, 1, 0, 0, None) and found["/z"] == (1, 0, 0, 0, None)
    assert len(found) == 73


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_values_for_any_order_and_after_restarts(spark, seed):
    nan, rnd = float("nan"), random.Random(seed)
    rows = [("a", t, r, v, None, None) for t in (1, 2, 3) for r in (5, 6) for v in (None, 1.0, nan)]
    rows += [("b", 9, 1, 4.0, None, None), ("b", 9, 7, None, None, None), ("b", 8, 99, 5.0, None, None), ("c", 1, 1, None, 3, "x"), ("c", 1, 1, None, 3, "y")]
    rows += rows[:4]
    rnd.shuffle(rows)
    work = tempfile.mkdtemp(prefix="latest-")
    for part in range(3):  # each start goes on from the checkpoint of the one before
        some = spark.createDataFrame([(v, t, r, "LDB", x, n, s) for v, t, r, x, n, s in rows[part::3]], "variable string, ts_ns long, received_ns long, tier string, v_double double, v_long long, v_text string")
        some.select(*SCHEMAS["readings"].fieldNames()).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        stream = ingest.feed_stream(spark, f"{work}/feed", files_per_batch=1)
        ingest.keep_latest_values(stream, f"{work}/page", f"{work}/checkpoint").awaitTermination()
        seen = {r.variable for r in ingest.read_latest_values(spark, f"{work}/page").collect()}
        assert seen == {v for i in range(part + 1) for v, *_ in rows[i::3]}
    found = {r.variable: tuple(r)[1:] for r in ingest.read_latest_values(spark, f"{work}/page").collect()}
    assert str(found["a"]) == str((3, 6, nan, None, None))
    assert (found["b"], found["c"]) == ((9, 7, None, None, None), (1, 1, None, 3, "y"))


def test_no_compacted_file_is_too_large_or_overlaps_another(spark):
    target, rnd = 100_000, random.Random(4)
    text = lambda n: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+-", k=n))
    sizes = [rnd.choice([0, 10, 3000, 30_000, 60_000]) for _ in range(150)] + [150_000]
    rows = [("long", i, i, "LDB", None, None, text(n)) for i, n in enumerate(sizes)]
    rows += [(f"short{i % 7}", i, i, "LDB", rnd.random(), None, None) for i in range(5000)]
    archive = Archive(tempfile.mkdtemp(prefix="compact-"))
    readings = spark.createDataFrame(rows, "variable string, ts_ns long, received_ns long, tier string, v_double double, v_long long, v_text string")
    archive.upsert(spark, readings.select(*SCHEMAS["readings"].fieldNames()))
    before = sorted(archive.read(spark).collect(), key=str)
    archive.compact(spark, target)
    assert sorted(archive.read(spark).collect(), key=str) == before
    spans = []
    for path in glob.glob(f"{archive.data_path}/day=*/*.parquet"):
        keys = list(zip(*pq.read_table(path, columns=["variable", "ts_ns"], partitioning=None).to_pydict().values()))
        assert keys == sorted(keys)
        assert os.path.getsize(path) <= target or len(keys) == 1
        spans.append((keys[0], keys[-1]))
    spans.sort()
    assert len(spans) > 10 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert archive.read(spark).schema["day"].dataType == DATA_SCHEMA["day"].dataType
