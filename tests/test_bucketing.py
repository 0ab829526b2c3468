"""The bucketed forms of as-of joins, numbering, prefix sums and rolling windows equal brute force.

Bucket widths and chunk sizes are made tiny so that series span many
buckets; the rows are made up for the test and include null values,
repeated probe times and probes before the first sample.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from beamline.operators import windows
from beamline.operators.asof import asof_backward, asof_forward
from beamline.operators.ranking import series_prefix_sum, series_row_number

WIDTHS = [86_400 * 10**9, 1000, 37, 5]


def _data(spark, seed=11):
    rnd = random.Random(seed)
    samples, probes = [], []
    for var in ("a", "b", "c"):
        times = sorted(rnd.sample(range(0, 2000), 60 if var != "c" else 3))
        for t in times:
            samples.append((var, t, None if rnd.random() < 0.1 else rnd.uniform(-5, 5)))
        for _ in range(40):
            probes.append((var, rnd.randrange(-100, 2100)))
    probes.append(("a", times[0]))
    probes.append(("z", 50))
    s = spark.createDataFrame(samples, "variable string, ts_ns bigint, value double")
    p = spark.createDataFrame(probes, "variable string, ts_ns bigint").withColumn("pid", F.monotonically_increasing_id())
    return samples, s, p


def _brute(samples, probes, forward, horizon, inclusive=True):
    out = {}
    for var, t, pid in probes:
        cands = [(ts, v) for (n, ts, v) in samples if n == var]
        if forward:
            ok = [(ts, v) for ts, v in cands if (ts >= t if inclusive else ts > t) and (horizon is None or ts - t <= horizon)]
            best = min(ok) if ok else None
        else:
            ok = [(ts, v) for ts, v in cands if (ts <= t if inclusive else ts < t) and (horizon is None or t - ts <= horizon)]
            best = max(ok, key=lambda x: x[0]) if ok else None
        out[pid] = best
    return out


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("horizon", [None, 150])
def test_asof_any_bucket_width(spark, width, forward, horizon):
    samples, s, p = _data(spark)
    fn = asof_forward if forward else asof_backward
    got = {r["pid"]: (r["match_ns"], r["value"]) for r in fn(p, s, ["variable"], ["value"], horizon_ns=horizon, bucket_ns=width).collect()}
    want = _brute(samples, [(r["variable"], r["ts_ns"], r["pid"]) for r in p.collect()], forward, horizon)
    assert len(got) == p.count()
    for pid, best in want.items():
        assert got[pid] == ((None, None) if best is None else best)


@pytest.mark.parametrize("width", WIDTHS)
def test_strict_asof(spark, width):
    samples, s, p = _data(spark, seed=3)
    got = {r["pid"]: (r["match_ns"], r["value"]) for r in asof_backward(p, s, ["variable"], ["value"], bucket_ns=width, inclusive=False).collect()}
    want = _brute(samples, [(r["variable"], r["ts_ns"], r["pid"]) for r in p.collect()], False, None, inclusive=False)
    for pid, best in want.items():
        assert got[pid] == ((None, None) if best is None else best)


@pytest.mark.parametrize("width", WIDTHS)
def test_row_numbers_and_prefix_sums(spark, width):
    samples, s, _ = _data(spark)
    numbered = {(r["variable"], r["ts_ns"]): r["i"] for r in series_row_number(s, ["variable"], bucket_ns=width).collect()}
    weights = s.withColumn("w", (F.col("ts_ns") % 7).cast("long"))
    sums = {(r["variable"], r["ts_ns"]): r["start"] for r in series_prefix_sum(weights, ["variable"], "w", bucket_ns=width).collect()}
    for var in ("a", "b", "c"):
        times = sorted(t for n, t, _ in samples if n == var)
        running = 0
        for i, t in enumerate(times, 1):
            assert numbered[(var, t)] == i
            assert sums[(var, t)] == running
            running += t % 7


@pytest.mark.parametrize("chunk", [5, 7, 1000])
def test_moving_average_across_chunks(spark, chunk):
    samples, s, _ = _data(spark)
    s = s.filter(F.col("value").isNotNull())
    got = {(r["variable"], r["end_ns"]): (r["value"], r["mean_ts_s"]) for r in windows.moving_average(s, 5, 0, chunk_rows=chunk).collect()}
    want = {}
    for var in ("a", "b", "c"):
        rows = sorted((t, v) for n, t, v in samples if n == var and v is not None)
        m = min(5, len(rows))
        for i in range(m - 1, len(rows)):
            frame = rows[i - m + 1 : i + 1]
            want[(var, rows[i][0])] = (sum(v for _, v in frame) / m, sum(t for t, _ in frame) / m / 1e9)
    assert set(got) == set(want)
    for k, (v, t) in want.items():
        assert got[k][0] == pytest.approx(v) and got[k][1] == pytest.approx(t)


@pytest.mark.parametrize("chunk", [4, 1000])
def test_rolling_stats_across_chunks(spark, chunk):
    samples, s, _ = _data(spark)
    got = {(r["variable"], r["ts_ns"]): (r["_mean"], r["_std"]) for r in windows.rolling_stats(s, ["variable"], 4, "value", chunk_rows=chunk).collect()}
    for var in ("a", "b"):
        rows = sorted((t, v) for n, t, v in samples if n == var)
        for i, (t, _) in enumerate(rows):
            mean, std = got[(var, t)]
            if i < 3:
                assert mean is None and std is None
                continue
            vals = [v for _, v in rows[i - 3 : i + 1] if v is not None]
            assert mean == (pytest.approx(sum(vals) / len(vals)) if vals else None)
            if len(vals) > 1:
                mu = sum(vals) / len(vals)
                assert std == pytest.approx(math.sqrt(sum((x - mu) ** 2 for x in vals) / (len(vals) - 1)))


@pytest.mark.parametrize("width", [86_400 * 10**9, 50, 7])
def test_interval_joins_any_bucket_width(spark, width):
    from beamline.operators.intervals import interval_join, interval_semi_join

    rnd = random.Random(9)
    points = [(t, rnd.random()) for t in sorted(rnd.sample(range(0, 1000), 200))]
    spans = [(1, 100, 180), (2, 180, 260), (3, 240, 400), (4, 600, 600), (5, 900, None), (6, 950, None)]
    p = spark.createDataFrame(points, "ts_ns bigint, value double")
    iv = spark.createDataFrame(spans, "id int, start_ns bigint, end_ns bigint")
    got = sorted((r["id"], r["ts_ns"]) for r in interval_join(p, iv, bucket_ns=width).collect())
    want = sorted((i, t) for t, _ in points for i, a, b in spans if t >= a and (b is None or t <= b))
    assert got == want
    semi = sorted(r["ts_ns"] for r in interval_semi_join(p, iv.drop("id"), bucket_ns=width).collect())
    assert semi == sorted({t for _, t in want})


def test_export_lines_do_not_depend_on_batches(spark, tables_dir, monkeypatch):
    from beamline.sources import exports
    from beamline.sources.tables import Tables
    from tests.compare import assert_same_rows

    texts = Tables(spark, tables_dir).export_texts
    whole = exports.export_lines(texts).collect()
    monkeypatch.setattr(exports, "LINES_PER_BATCH", 3)
    assert whole
    assert_same_rows(exports.export_lines(texts).collect(), whole, label="lines")


def test_section_state_of_an_odd_export():
    from beamline.sources.exports import data_lines

    # Made up for this test.
    body = "preamble\nTimestamp UTC_TIME\n0,1\nVARIABLE: A\n\nlost\nTimestamp (UNIX Format),Value\r\n1,2\r\n\r\n3,4\nVARIABLE\nTimestamp\n5,6"
    assert list(data_lines(body)) == [(3, None, "utc", "0,1"), (8, "A", "unix", "1,2"), (13, "", "local", "5,6")]
