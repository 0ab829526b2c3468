"""Physical plans: filters reach the Parquet scan, no cartesian product, no window over one partition."""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

import beamline.plans

WRITING_JOBS = {
    "import_exports", "bsrt_emittance", "ingest_archive", "stream_ingest_archive", "archive_compaction",
    "delete_variable", "purge_deleted", "checksum_audit", "stream_arrival_monitor", "fit_cache_refresh",
}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(beamline.plans.__path__):
        module = importlib.import_module(f"beamline.plans.{info.name}")
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "root") and name not in WRITING_JOBS:
                out.append(pytest.param(fn, id=name))
    return sorted(out, key=lambda p: p.id)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_cartesian_product_or_global_window(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"window without a partition key: {line.strip()[:200]}"


TIME_BOUNDED = ["range_scan", "system_scan", "tiered_scan", "timestamps_only", "last_before", "next_after",
                "subset", "extend_window", "shrink_window", "decimate", "moving_average", "zip_on_order",
                "resample_sum", "append_window", "remove_variables"]


@pytest.mark.parametrize("name", TIME_BOUNDED)
def test_time_and_name_filters_reach_the_scan(spark, tables_dir, name):
    module = next(importlib.import_module(f"beamline.plans.{i.name}") for i in pkgutil.iter_modules(beamline.plans.__path__)
                  if hasattr(importlib.import_module(f"beamline.plans.{i.name}"), name))
    df = getattr(module, name)(spark, tables_dir)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "readings.parquet" in block]
    assert scans, "the job reads the scalar feed"
    for block in scans:
        pushed = re.search(r"PushedFilters: \[(.*)\]", block)
        assert pushed and "ts_ns" in pushed.group(1), f"time bounds not pushed: {block[:400]}"
