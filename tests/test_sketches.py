"""Approximate queries checked against exact answers with their stated error bounds."""

from __future__ import annotations

import math

from beamline.plans import reports
from beamline.plans.common import NUMERIC_SQL, SAMPLES_SQL


def _exact_values(duck):
    rows = duck.execute(f"WITH {SAMPLES_SQL}, {NUMERIC_SQL} SELECT variable, list(value ORDER BY value) FROM numeric GROUP BY variable").fetchall()
    return {v: vals for v, vals in rows}


def _check_quantiles(df, duck):
    exact = _exact_values(duck)
    got = {r["variable"]: r for r in df.collect()}
    assert set(got) == set(exact)
    for name, values in exact.items():
        row, n = got[name], len(values)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{name} {col} is not a value of the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, f"{name} {col} rank too far"


def test_quantiles_within_rank_error(spark, duck, tables_dir):
    _check_quantiles(reports.approx_value_quantiles(spark, tables_dir), duck)


def test_quantiles_on_odd_rows(spark, duck_odd, odd_dir):
    _check_quantiles(reports.approx_value_quantiles(spark, odd_dir), duck_odd)


def _check_distinct(df, duck):
    exact = {
        (v, d): (n, k)
        for v, d, n, k in duck.execute("""
            SELECT variable, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, count(*),
              count(DISTINCT CASE WHEN v_double IS NOT NULL OR v_long IS NOT NULL OR v_text IS NOT NULL
                             THEN (v_double, v_long, v_text) END)
            FROM readings GROUP BY 1, 2""").fetchall()
    }
    got = {(r["variable"], r["day"]): (r["n_rows"], r["approx_distinct"]) for r in df.collect()}
    assert set(got) == set(exact)
    within = 0
    for key, (n, k) in exact.items():
        gn, gk = got[key]
        assert gn == n
        if k < 100:
            assert gk == k, f"{key}: {gk} != exact {k}"
        within += abs(gk - k) <= 0.05 * k
    assert within >= 0.95 * len(exact)


def test_distinct_within_error(spark, duck, tables_dir):
    _check_distinct(reports.approx_distinct_values(spark, tables_dir), duck)


def test_distinct_on_odd_rows(spark, duck_odd, odd_dir):
    _check_distinct(reports.approx_distinct_values(spark, odd_dir), duck_odd)
