"""As-of joins hold little per task: summaries are hashed, not sorted, and large joins get more tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from beamline.operators import joins
from beamline.operators.asof import asof_backward


def test_large_asof_joins_use_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    samples = spark.range(0, 300, 3).select(F.lit("a").alias("variable"), F.col("id").alias("ts_ns"), F.col("id").cast("double").alias("value"))
    probes = spark.range(300).select(F.lit("a").alias("variable"), F.col("id").alias("ts_ns"))
    found = asof_backward(probes, samples, ["variable"], ["value"], rows=400)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and ", 40), REPARTITION_BY_NUM" in plan
    assert {r.ts_ns: r.value for r in found.collect()} == {t: float(t - t % 3) for t in range(300)}
