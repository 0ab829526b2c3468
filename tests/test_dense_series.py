"""A series with most of its samples in one day is cut by density; results equal those of a plain computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_DAY
from beamline.operators import buckets
from beamline.operators.asof import asof_backward, asof_forward
from beamline.operators.ranking import series_prefix_sum, series_row_number

ROWS = 20_000


@pytest.fixture
def dense(spark, monkeypatch):
    """One busy series with 95 % of its samples within one second, and one quiet series without a name."""
    monkeypatch.setattr(buckets, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(buckets, "WHOLE_SERIES_ROWS", 1000)
    busy = spark.range(ROWS).select(
        F.lit("busy").alias("variable"),
        F.when(F.col("id") % 20 == 0, F.col("id") * 10**12).otherwise(20 * NS_PER_DAY + F.col("id") * 10**4).alias("ts_ns"),
        F.col("id").cast("double").alias("value"),
    )
    quiet = spark.range(50).select(F.lit(None).cast("string").alias("variable"), (F.col("id") * NS_PER_DAY + 7).alias("ts_ns"), F.lit(1.0).alias("value"))
    return busy.union(quiet)


def test_no_bucket_holds_much_of_a_dense_day(spark, dense):
    found = buckets.with_buckets(dense, ["variable"], "ts_ns")
    sizes = found.where("variable is not null").groupBy("_b").agg(F.count("*").alias("n"), F.min("ts_ns").alias("a"), F.max("ts_ns").alias("b")).orderBy("_b").collect()
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(sizes) == parts and max(r.n for r in sizes) < 1.5 * ROWS / parts
    assert all(x.b < y.a for x, y in zip(sizes, sizes[1:]))
    assert {r._b for r in found.where("variable is null").collect()} == {0}


def test_numbers_and_sums_over_dense_and_unnamed_series(dense):
    rows = series_prefix_sum(series_row_number(dense, ["variable"]).withColumn("w", F.col("ts_ns") % 5), ["variable"], "w").toPandas()
    assert len(rows) == ROWS + 50
    for _, own in rows.sort_values("ts_ns").groupby("variable", dropna=False):
        assert own["i"].tolist() == list(range(1, len(own) + 1))
        assert own["start"].tolist() == (np.cumsum(own["w"]) - own["w"]).tolist()


@pytest.mark.parametrize("join, side", [(asof_backward, "right"), (asof_forward, "left")])
def test_asof_joins_over_dense_series(dense, join, side):
    samples = dense.where("variable = 'busy'")
    times = np.sort(samples.toPandas()["ts_ns"].to_numpy())
    probes = samples.where("value % 37 = 0").select("variable", (F.col("ts_ns") + 3).alias("ts_ns"))
    found = join(probes, samples, ["variable"], ["value"]).toPandas()
    at = np.searchsorted(times, found["ts_ns"].to_numpy(), side=side) - (side == "right")
    expected = [times[i] if i < times.size else None for i in at]
    assert [None if np.isnan(x) else int(x) for x in found["match_ns"].astype(float)] == [None if e is None else int(float(e)) for e in expected]
