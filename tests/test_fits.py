"""Curve fits recover planted parameters and sit at a least-squares optimum.

All inputs are small series made up for the test from known curves.
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from beamline.operators import bsrt
from beamline.operators.fitcache import FitCache

T0 = 1_513_728_000_000_000_000
MIN = 60 * 10**9


def _emittance_rows(spark, noise=0.0):
    rng = np.random.default_rng(7)
    rows = []
    for slot, (a, tau) in {1: (2.0, 7200.0), 2: (3.5, -20000.0)}.items():
        for k in range(40):
            t = k * 60.0
            e = a * math.exp(t / tau) * (1 + noise * rng.standard_normal())
            rows.append(("B1", T0 + k * MIN, slot, e, 1.5 * e, 6500.0))
    # A slot with two points only, and a row with no emittance.
    rows += [("B1", T0, 9, 1.0, 1.0, 6500.0), ("B1", T0 + MIN, 9, 1.1, 1.1, 6500.0), ("B2", T0, 4, None, None, 6500.0)]
    return spark.createDataFrame(rows, "beam string, ts_ns bigint, slot bigint, emit_h double, emit_v double, energy double")


def test_growth_recovers_planted_curves(spark):
    fits = {(r["slot"], r["plane"]): r for r in bsrt.growth_fits(_emittance_rows(spark), T0, T0 + 3600 * 10**9).collect()}
    assert fits[(1, "H")]["status"] == "ok"
    assert fits[(1, "H")]["a"] == pytest.approx(2.0, rel=1e-6)
    assert fits[(1, "H")]["tau"] == pytest.approx(7200.0, rel=1e-6)
    assert fits[(2, "V")]["a"] == pytest.approx(5.25, rel=1e-6)
    assert fits[(2, "V")]["tau"] == pytest.approx(-20000.0, rel=1e-6)
    assert fits[(9, "H")]["status"] == "too_few" and fits[(9, "H")]["a"] is None
    assert fits[(1, "H")]["n"] == 40
    assert (4, "H") not in fits


def test_fit_cache_fits_only_missing_keys(spark):
    points = bsrt.planes_long(_emittance_rows(spark))
    keys = points.select("beam", "slot", "plane").distinct()
    w1 = keys.withColumn("t1_ns", F.lit(T0)).withColumn("t2_ns", F.lit(T0 + 1200 * 10**9))
    w2 = keys.withColumn("t1_ns", F.lit(T0)).withColumn("t2_ns", F.lit(T0 + 2400 * 10**9))
    cache = FitCache(os.path.join(tempfile.mkdtemp(prefix="fit-cache-test-"), "fits"))
    cache.refresh(spark, points, w1)
    first = cache.read(spark).count()
    cache.refresh(spark, points, w1.unionByName(w2))
    rows = cache.read(spark).collect()
    assert len(rows) == 2 * first
    assert {r["run"] for r in rows if r["t2_ns"] == T0 + 1200 * 10**9} == {1}
    cache.refresh(spark, points, w1)
    assert cache.read(spark).count() == 2 * first
    cache.refresh(spark, points, w1, force=True)
    rows = cache.read(spark).collect()
    assert len(rows) == 2 * first
    assert {r["run"] for r in rows if r["t2_ns"] == T0 + 1200 * 10**9} == {4}


def test_phase_fits_equal_window_fits(spark):
    emit = _emittance_rows(spark, noise=0.01)
    # Made-up phases: one closed phase and one still running.
    phases = spark.createDataFrame([(7001, T0, T0 + 1200 * 10**9), (7002, T0 + 1800 * 10**9, None)],
                                   "fill bigint, start_ns bigint, end_ns bigint")
    per_phase = {(r["fill"], r["slot"], r["plane"]): r for r in bsrt.growth_fits_per_phase(emit, phases).collect()}
    closed = {(r["slot"], r["plane"]): r for r in bsrt.growth_fits(emit, T0, T0 + 1200 * 10**9).collect()}
    for (slot, plane), r in closed.items():
        p = per_phase[(7001, slot, plane)]
        assert (p["n"], p["status"]) == (r["n"], r["status"])
        if r["status"] == "ok":
            assert p["a"] == pytest.approx(r["a"], rel=1e-9) and p["tau"] == pytest.approx(r["tau"], rel=1e-9)
    running = per_phase[(7002, 1, "H")]
    assert running["t2_ns"] is None and running["n"] == 10


def test_forced_fits_replace_stored_ones_and_hide_those_without_points(spark):
    points = bsrt.planes_long(_emittance_rows(spark)).where("plane = 'H'")
    keys = points.select("beam", "slot", "plane").distinct().withColumn("t1_ns", F.lit(T0)).withColumn("t2_ns", F.lit(T0 + 3600 * 10**9))
    cache = FitCache(os.path.join(tempfile.mkdtemp(prefix="fit-cache-test-"), "fits"))
    cache.refresh(spark, points, keys)
    doubled = points.where("slot <> 2").withColumn("e", F.col("e") * 2)
    cache.refresh(spark, doubled, keys.where("slot <> 9"), force=True)
    found = {r.slot: (r.run, r.a) for r in cache.read(spark).collect()}
    assert set(found) == {1, 9} and found[1] == (2, pytest.approx(4.0, rel=1e-6)) and found[9][0] == 1
    cache.refresh(spark, points, keys)
    assert {r.slot: r.run for r in cache.read(spark).collect()} == {1: 2, 2: 3, 9: 1}


def test_scores_of_fitted_curves(spark):
    fit = ("B1", 1, "H", T0, T0 + 100 * MIN, T0 + MIN, 2.0, 600.0)
    fits = spark.createDataFrame([(*fit, "ok"), (*fit[:2], "V", *fit[3:], "failed")], "beam string, slot long, plane string, t1_ns long, t2_ns long, t0_ns long, a double, tau double, status string")
    rows = [("B1", T0 + 11 * MIN, 1, 6.0, 1.0), ("B1", T0 + MIN, 1, None, 1.0), ("B1", T0 - 1, 1, 6.0, 1.0), ("B2", T0 + MIN, 1, 6.0, 1.0)]
    emit = spark.createDataFrame(rows, "beam string, ts_ns long, slot long, emit_h double, emit_v double")
    found = [tuple(r) for r in bsrt.evaluate_fits(emit, fits).collect()]
    assert found == [("B1", 1, "H", T0 + 11 * MIN, 6.0, pytest.approx(2 * math.e), pytest.approx(6 - 2 * math.e))]
