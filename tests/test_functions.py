"""Column functions against plain-Python versions on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from beamline.functions.times import format_ns_local, format_ns_utc, parse_local_ns, parse_ns_utc
from beamline.operators.resample import resample


def _normalize(pos, amp):
    peak = max(amp, key=abs)
    if peak < 0:
        amp = [-a for a in amp]
    low = min(amp)
    amp = [a - low for a in amp]
    area = sum(amp[i] * abs(pos[i + 1] - pos[i]) for i in range(len(pos) - 1))
    return area, [a / area for a in amp] if area != 0 else amp


def test_local_time_parsing_and_formatting(spark):
    zone = "Europe/Zurich"
    texts = ["2017-12-20", "2017-12-20 07:05", "2017-12-20 07:05:09", "2017-12-20 07:05:09.5",
             "2018-03-25 03:30:00.123456789", "2018-10-28 01:59:59.999", "2017-13-01", "20-12-2017", "2017-12-20 7:05", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: r["ns"] for r in df.select("text", parse_local_ns(F.col("text"), zone).alias("ns")).collect()}
    for t in texts:
        try:
            base, _, frac = t.partition(".")
            fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(base)]
            wall = dt.datetime.strptime(base, fmt).replace(tzinfo=ZoneInfo(zone))
            want = int(wall.timestamp()) * 10**9 + (int(frac.ljust(9, "0")) if frac else 0)
        except (KeyError, ValueError):
            want = None
        assert got[t] == want, t
    stamps = [1513753509123456789, 1514761199999999999, 0, 1522000000000000001]
    df = spark.createDataFrame([(s,) for s in stamps], "ts bigint")
    rows = df.select("ts", format_ns_utc(F.col("ts")).alias("u"), format_ns_local(F.col("ts"), zone).alias("l")).collect()
    for r in rows:
        moment = dt.datetime.fromtimestamp(r["ts"] // 10**9, ZoneInfo(zone)).replace(microsecond=(r["ts"] % 10**9) // 1000)
        assert r["l"] == moment.strftime("%Y-%m-%d %H:%M:%S.") + f"{(r['ts'] % 10**9) // 10**6:03d}"
        assert r["u"].endswith(f"{r['ts'] % 10**9:09d}")
    back = df.select("ts", parse_ns_utc(format_ns_utc(F.col("ts"))).alias("b")).collect()
    assert all(r["ts"] == r["b"] for r in back)


def test_bucket_sums_add_up(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("ab"), rnd.randrange(0, 10_000), rnd.uniform(-1, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "variable string, ts_ns bigint, value double")
    t1, t2 = 1_000, 9_000
    for width in (7, 100, 1_000, 50_000):
        got = {}
        for r in resample(df, "SUM", t1, t2, width).collect():
            assert t1 <= r["bucket_ns"] < t2 and (r["bucket_ns"] - t1) % width == 0
            got[r["variable"]] = got.get(r["variable"], 0.0) + r["value"]
        for v in "ab":
            assert got[v] == pytest.approx(sum(x for n, t, x in rows if n == v and t1 <= t < t2))


def test_samples_do_not_depend_on_order_or_repeats(spark, tables_dir):
    from beamline.operators.samples import dedup_samples
    from beamline.sources.tables import read_table
    from tests.compare import assert_same_rows

    readings = read_table(spark, tables_dir, "readings")
    base = dedup_samples(readings).collect()
    shuffled = readings.orderBy(F.rand(seed=3)).repartition(7)
    doubled = readings.unionByName(readings.sample(fraction=0.5, seed=4))
    assert_same_rows(dedup_samples(shuffled).collect(), base, label="order")
    assert_same_rows(dedup_samples(doubled).collect(), base, label="repeats")
