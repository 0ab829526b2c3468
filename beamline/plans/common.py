"""Shared parameters and SQL fragments of the ready-made jobs."""

from __future__ import annotations

from beamline.functions.times import to_ns

SPAN_T1 = to_ns("2017-12-11 00:00")
SPAN_T2 = to_ns("2018-01-22 00:00")
DAY_T1 = to_ns("2017-12-20 00:00")
DAY_T2 = to_ns("2017-12-21 00:00")
WEEK_T2 = to_ns("2017-12-27 00:00")
NS_365_DAYS = 365 * 86400 * 10**9
NS_30_DAYS = 30 * 86400 * 10**9

ENERGY = "RING.ENERGY:E_GEV"
INTENSITY = "BCT.RING.B1:INTENSITY"
INJECTION_FLAG = "RING.STATE:INJECTION_FLAG"


def sql_ns(text: str) -> str:
    """A UTC wall-clock literal as a DuckDB nanosecond expression."""
    return f"epoch_ns(TIMESTAMP '{text}:00')"


# One row per (variable, ts_ns): the greatest received_ns wins, remaining ties
# the row greatest in (v_double, v_long, v_text) with nulls lowest, then tier.
WINNER_ORDER_SQL = (
    "received_ns DESC, v_double DESC NULLS LAST, v_long DESC NULLS LAST, "
    "v_text DESC NULLS LAST, tier DESC NULLS LAST"
)
SAMPLES_SQL = f"""
samples AS (
  SELECT variable, ts_ns, received_ns, tier, v_double, v_long, v_text FROM (
    SELECT *, row_number() OVER (PARTITION BY variable, ts_ns ORDER BY {WINNER_ORDER_SQL}) AS rn
    FROM readings) WHERE rn = 1
)"""
NUMERIC_SQL = """
numeric AS (
  SELECT variable, ts_ns, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value FROM samples
  WHERE coalesce(v_double, CAST(v_long AS DOUBLE)) IS NOT NULL
    AND NOT isnan(coalesce(v_double, CAST(v_long AS DOUBLE)))
)"""
