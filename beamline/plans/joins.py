"""Cycle filters, alignment, zips, interpolation, fills and interval jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR, bucket_start, to_ns
from beamline.operators import alignment, fills, intervals
from beamline.operators.samples import dedup_samples, in_window, is_number, numeric_samples, numeric_value, select_samples
from beamline.plans.common import (
    DAY_T1, DAY_T2, ENERGY, INJECTION_FLAG, INTENSITY, NS_365_DAYS, NUMERIC_SQL, SAMPLES_SQL, SPAN_T1, SPAN_T2,
    WEEK_T2, sql_ns,
)
from beamline.sources.tables import Tables

_SPAN = f"{sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}"
_DAY = f"{sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')}"


def filter_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Samples of every variable stamped at a PSR:CYC_%:U1 cycle over the whole span."""
    t = Tables(spark, root)
    times = alignment.cycle_times(t.cycle_marks, "PSR:CYC_%:U1", SPAN_T1, SPAN_T2)
    # The key includes the time, so keeping only cycle times before de-duplication is exact
    # and shrinks the de-duplication shuffle to the stamped rows.
    stamped = t.readings.filter(in_window(SPAN_T1, SPAN_T2)).join(times.select("ts_ns"), "ts_ns", "left_semi")
    return dedup_samples(stamped).join(times, "ts_ns").select(
        "variable", "ts_ns", "v_double", "v_long", "v_text", "cycle_names"
    )


FILTER_BY_CYCLE_SQL = f"""
WITH {SAMPLES_SQL},
m AS (SELECT ts_ns, CAST(count(DISTINCT name) AS INTEGER) AS cycle_names FROM cycle_marks
  WHERE name LIKE 'PSR:CYC_%:U1' AND ts_ns BETWEEN {_SPAN} GROUP BY ts_ns)
SELECT s.variable, s.ts_ns, s.v_double, s.v_long, s.v_text, m.cycle_names
FROM samples s JOIN m USING (ts_ns) WHERE s.ts_ns BETWEEN {_SPAN}
"""


def align(spark: SparkSession, root: str) -> DataFrame:
    """Beam energy samples of one week with intensity and injection flag as of each."""
    followers = {INTENSITY: "intensity", INJECTION_FLAG: "injection_flag"}
    samples = numeric_samples(Tables(spark, root).readings, [ENERGY, *followers], DAY_T1 - NS_365_DAYS, WEEK_T2)
    return alignment.align(samples, ENERGY, followers, DAY_T1, WEEK_T2, NS_365_DAYS, master_column="energy")


ALIGN_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
m AS (SELECT ts_ns, value AS energy FROM numeric
  WHERE variable = '{ENERGY}' AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-27 00:00')}),
a AS (SELECT ts_ns AS ta, value AS va FROM numeric WHERE variable = '{INTENSITY}'),
b AS (SELECT ts_ns AS tb, value AS vb FROM numeric WHERE variable = '{INJECTION_FLAG}')
SELECT m.ts_ns, m.energy,
  CASE WHEN ta >= m.ts_ns - {NS_365_DAYS} THEN va END AS intensity,
  CASE WHEN tb >= m.ts_ns - {NS_365_DAYS} THEN vb END AS injection_flag
FROM m ASOF LEFT JOIN a ON a.ta <= m.ts_ns ASOF LEFT JOIN b ON b.tb <= m.ts_ns
"""


def align_on_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Beam intensity at PSR:CYC_%:U1 cycles with every numeric POWER signal, as of each and at exactly that time."""
    t = Tables(spark, root)
    at_cycle = alignment.cycle_times(t.cycle_marks, "PSR:CYC_%:U1", None, None).select("ts_ns")
    masters = numeric_samples(t.readings.join(at_cycle, "ts_ns", "left_semi"), [INTENSITY]).select("ts_ns", F.col("value").alias("master"))
    power = t.signal_catalog.where("datatype = 'NUMERIC' AND system = 'POWER'").select("variable")
    names = [r.variable for r in power.collect()]
    return alignment.align_rows(masters, numeric_samples(t.readings, names), names, NS_365_DAYS)


ALIGN_ON_CYCLE_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
m AS (SELECT ts_ns, value AS master FROM numeric WHERE variable = '{INTENSITY}'
  AND ts_ns IN (SELECT ts_ns FROM cycle_marks WHERE name LIKE 'PSR:CYC_%:U1')),
grid AS (SELECT m.ts_ns, m.master, c.variable FROM m, signal_catalog c WHERE c.datatype = 'NUMERIC' AND c.system = 'POWER')
SELECT g.ts_ns, g.variable, g.master, CASE WHEN n.ts_ns >= g.ts_ns - {NS_365_DAYS} THEN n.value END AS latest,
  CASE WHEN n.ts_ns = g.ts_ns THEN n.value END AS exact
FROM grid g ASOF LEFT JOIN numeric n ON n.variable = g.variable AND n.ts_ns <= g.ts_ns
"""


def _bsrt_groups() -> dict[str, dict[str, str]]:
    return {
        beam: {"n_h": f"BSRT.{beam}:SIGMA_H", "n_v": f"BSRT.{beam}:SIGMA_V", "n_slots": f"BSRT.{beam}:GATE_SLOTS"}
        for beam in ("B1", "B2")
    }


def zip_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Beam-size and gate-slot acquisitions per beam and time, with element counts and a match flag."""
    return alignment.zip_on_time(Tables(spark, root).waveforms, _bsrt_groups(), group_column="beam")


ZIP_ON_TIME_SQL = """
WITH members(beam, col, variable) AS (VALUES
  ('B1', 'h', 'BSRT.B1:SIGMA_H'), ('B1', 'v', 'BSRT.B1:SIGMA_V'), ('B1', 's', 'BSRT.B1:GATE_SLOTS'),
  ('B2', 'h', 'BSRT.B2:SIGMA_H'), ('B2', 'v', 'BSRT.B2:SIGMA_V'), ('B2', 's', 'BSRT.B2:GATE_SLOTS')),
w AS (SELECT m.beam, m.col, w.ts_ns, w.received_ns,
    CASE WHEN w.v_doubles IS NULL AND w.v_longs IS NULL THEN NULL
         ELSE CAST(len(coalesce(w.v_doubles, CAST(w.v_longs AS DOUBLE[]))) AS INTEGER) END AS n
  FROM waveforms w JOIN members m USING (variable)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY beam, col, ts_ns
    ORDER BY received_ns DESC, n DESC NULLS LAST) AS rn FROM w) WHERE rn = 1),
z AS (SELECT beam, ts_ns, max(n) FILTER (WHERE col = 'h') AS n_h, max(n) FILTER (WHERE col = 'v') AS n_v,
    max(n) FILTER (WHERE col = 's') AS n_slots FROM best GROUP BY beam, ts_ns)
SELECT beam, ts_ns, n_h, n_v, n_slots,
  coalesce(n_h IS NOT NULL AND n_v IS NOT NULL AND n_slots IS NOT NULL AND n_h = n_v AND n_h = n_slots, false) AS matched
FROM z
"""


def zip_on_order(spark: SparkSession, root: str) -> DataFrame:
    """The i-th energy and intensity samples of 2017-12-20 side by side."""
    samples = select_samples(Tables(spark, root).readings, [ENERGY, INTENSITY], DAY_T1, DAY_T2).select(
        "variable", "ts_ns", numeric_value().alias("value")
    )
    return alignment.zip_on_order(samples, ENERGY, INTENSITY, DAY_T1, DAY_T2)


ZIP_ON_ORDER_SQL = f"""
WITH {SAMPLES_SQL},
a AS (SELECT row_number() OVER (ORDER BY ts_ns) AS i, ts_ns AS ts_a, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value_a
  FROM samples WHERE variable = '{ENERGY}' AND ts_ns BETWEEN {_DAY}),
b AS (SELECT row_number() OVER (ORDER BY ts_ns) AS i, ts_ns AS ts_b, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value_b
  FROM samples WHERE variable = '{INTENSITY}' AND ts_ns BETWEEN {_DAY})
SELECT i, ts_a, value_a, ts_b, value_b FROM a JOIN b USING (i)
"""


def interpolate_at(spark: SparkSession, root: str) -> DataFrame:
    """Energy and intensity interpolated at every PSR:CYC_MD:U1 cycle time."""
    t = Tables(spark, root)
    names = [ENERGY, INTENSITY]
    probes = t.cycle_marks.filter(F.col("name") == "PSR:CYC_MD:U1").select("ts_ns")
    return alignment.interpolate_at(numeric_samples(t.readings, names), probes, names)


INTERPOLATE_AT_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
g AS (SELECT v.variable, p.ts_ns FROM (VALUES ('{ENERGY}'), ('{INTENSITY}')) v(variable),
  (SELECT DISTINCT ts_ns FROM cycle_marks WHERE name = 'PSR:CYC_MD:U1') p),
lo AS (SELECT g.variable, g.ts_ns, s.ts_ns AS t0, s.value AS v0
  FROM g ASOF LEFT JOIN numeric s ON g.variable = s.variable AND s.ts_ns <= g.ts_ns),
hi AS (SELECT g.variable, g.ts_ns, s.ts_ns AS t1, s.value AS v1
  FROM g ASOF LEFT JOIN numeric s ON g.variable = s.variable AND s.ts_ns >= g.ts_ns)
SELECT variable, ts_ns,
  CASE WHEN t0 = ts_ns THEN v0 WHEN t1 = ts_ns THEN v1 WHEN t0 IS NULL THEN v1 WHEN t1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (CAST(ts_ns - t0 AS DOUBLE) / CAST(t1 - t0 AS DOUBLE)) END AS value
FROM lo JOIN hi USING (variable, ts_ns)
"""


def fill_data(spark: SparkSession, root: str) -> DataFrame:
    """Every fill with its ordered beam modes."""
    t = Tables(spark, root)
    return fills.fill_data(t.beam_fills, t.fill_phases)


FILL_DATA_SQL = """
SELECT f.fill, f.start_ns, f.end_ns,
  coalesce(list({'mode': p.mode, 'start_ns': p.start_ns, 'end_ns': p.end_ns} ORDER BY p.start_ns, p.mode)
    FILTER (WHERE p.fill IS NOT NULL), []) AS modes
FROM beam_fills f LEFT JOIN fill_phases p USING (fill)
GROUP BY f.fill, f.start_ns, f.end_ns
"""


def fills_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Fills overlapping 2017-12-24 to 2017-12-26."""
    return fills.fills_by_time(Tables(spark, root).beam_fills, to_ns("2017-12-24 00:00"), to_ns("2017-12-26 00:00"))


FILLS_BY_TIME_SQL = f"""
SELECT fill, start_ns, end_ns FROM beam_fills
WHERE start_ns <= {sql_ns('2017-12-26 00:00')} AND (end_ns IS NULL OR end_ns >= {sql_ns('2017-12-24 00:00')})
"""


def fills_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Fills of the span with a STABLE or ADJUST phase (an invalid listed mode is dropped)."""
    t = Tables(spark, root)
    return fills.fills_by_mode(t.beam_fills, t.fill_phases, "STABLE, ADJUST,bogus", SPAN_T1, SPAN_T2)


FILLS_BY_MODE_SQL = f"""
SELECT f.fill, f.start_ns, f.end_ns, CAST(count(*) AS INTEGER) AS n_phases
FROM beam_fills f JOIN fill_phases p USING (fill)
WHERE p.mode IN ('STABLE', 'ADJUST') AND f.start_ns <= {sql_ns('2018-01-22 00:00')}
  AND (f.end_ns IS NULL OR f.end_ns >= {sql_ns('2017-12-11 00:00')})
GROUP BY f.fill, f.start_ns, f.end_ns
"""


def mode_intervals(spark: SparkSession, root: str) -> DataFrame:
    """From the start of the first SETUP to the end of the last STABLE, per fill of the span."""
    t = Tables(spark, root)
    return fills.mode_intervals(t.beam_fills, t.fill_phases, "SETUP", "STABLE", SPAN_T1, SPAN_T2)


MODE_INTERVALS_SQL = f"""
WITH m1 AS (SELECT fill, list(start_ns ORDER BY start_ns, end_ns)[1] AS s FROM fill_phases WHERE mode = 'SETUP' GROUP BY fill),
m2 AS (SELECT fill, list(end_ns ORDER BY start_ns, end_ns NULLS FIRST)[-1] AS e FROM fill_phases WHERE mode = 'STABLE' GROUP BY fill)
SELECT f.fill, m1.s AS start_ns, m2.e AS end_ns
FROM beam_fills f JOIN m1 USING (fill) JOIN m2 USING (fill)
WHERE f.start_ns <= {sql_ns('2018-01-22 00:00')} AND (f.end_ns IS NULL OR f.end_ns >= {sql_ns('2017-12-11 00:00')})
"""


def samples_in_fill(spark: SparkSession, root: str) -> DataFrame:
    """Intensity samples within each fill; a running fill takes every later sample."""
    t = Tables(spark, root)
    samples = select_samples(t.readings, [INTENSITY]).select("ts_ns", numeric_value().alias("value"))
    joined = intervals.interval_join(samples, t.beam_fills.select("fill", "start_ns", "end_ns"))
    return joined.select("fill", "ts_ns", "value")


SAMPLES_IN_FILL_SQL = f"""
WITH {SAMPLES_SQL}
SELECT f.fill, s.ts_ns, coalesce(s.v_double, CAST(s.v_long AS DOUBLE)) AS value
FROM samples s JOIN beam_fills f ON s.ts_ns >= f.start_ns AND (f.end_ns IS NULL OR s.ts_ns <= f.end_ns)
WHERE s.variable = '{INTENSITY}'
"""


def last_completed_fill(spark: SparkSession, root: str) -> DataFrame:
    """The most recently ended fill."""
    return fills.last_completed_fill(Tables(spark, root).beam_fills)


LAST_COMPLETED_FILL_SQL = """
SELECT fill, start_ns, end_ns FROM beam_fills WHERE end_ns IS NOT NULL ORDER BY end_ns DESC, fill DESC LIMIT 1
"""


def state_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals opened by each injection-flag sample equal to 1."""
    flag = select_samples(Tables(spark, root).readings, [INJECTION_FLAG]).filter(F.col("v_long").isNotNull())
    return intervals.state_intervals(flag, value="v_long")


STATE_INTERVALS_SQL = f"""
WITH {SAMPLES_SQL},
f AS (SELECT ts_ns, v_long, lead(ts_ns) OVER (ORDER BY ts_ns) AS end_ns FROM samples
  WHERE variable = '{INJECTION_FLAG}' AND v_long IS NOT NULL)
SELECT ts_ns AS start_ns, end_ns FROM f WHERE v_long = 1 AND end_ns IS NOT NULL
"""


def fill_phase_stats(spark: SparkSession, root: str) -> DataFrame:
    """Intensity and energy statistics within every beam-mode phase."""
    t = Tables(spark, root)
    samples = numeric_samples(t.readings, [INTENSITY, ENERGY])
    phases = t.fill_phases.select("fill", "mode", "start_ns", "end_ns")
    return (
        intervals.interval_join(samples, phases)
        .groupBy("fill", "mode", "start_ns", "variable")
        .agg(F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
             F.avg("value").alias("mean"))
    )


FILL_PHASE_STATS_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}
SELECT p.fill, p.mode, p.start_ns, n.variable, count(*) AS n, min(n.value) AS min, max(n.value) AS max,
  avg(n.value) AS mean
FROM numeric n JOIN fill_phases p ON n.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR n.ts_ns <= p.end_ns)
WHERE n.variable IN ('{INTENSITY}', '{ENERGY}')
GROUP BY p.fill, p.mode, p.start_ns, n.variable
"""


def stable_beam_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean intensity over samples taken during STABLE phases."""
    t = Tables(spark, root)
    samples = select_samples(t.readings, [INTENSITY]).select("ts_ns", F.col("v_double").alias("value"))
    samples = samples.filter(is_number(F.col("value")))
    stable = t.fill_phases.filter(F.col("mode") == "STABLE").select("start_ns", "end_ns")
    counted = intervals.interval_semi_join(samples, stable)
    return (
        counted.groupBy(bucket_start(F.col("ts_ns"), SPAN_T1, NS_PER_HOUR).alias("bucket_ns"))
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    )


STABLE_BEAM_HOURLY_SQL = f"""
WITH {SAMPLES_SQL},
s AS (SELECT ts_ns, v_double AS value FROM samples
  WHERE variable = '{INTENSITY}' AND v_double IS NOT NULL AND NOT isnan(v_double)
    AND EXISTS (SELECT 1 FROM fill_phases p WHERE p.mode = 'STABLE' AND ts_ns >= p.start_ns
                AND (p.end_ns IS NULL OR ts_ns <= p.end_ns)))
SELECT {sql_ns('2017-12-11 00:00')} + ((ts_ns - {sql_ns('2017-12-11 00:00')}) // {NS_PER_HOUR}) * {NS_PER_HOUR} AS bucket_ns,
  count(*) AS n, avg(value) AS mean
FROM s GROUP BY 1
"""


def fill_intensity_integral(spark: SparkSession, root: str) -> DataFrame:
    """Time integral of beam intensity over every STABLE phase (trapezoid rule, intensity times seconds)."""
    t = Tables(spark, root)
    samples = numeric_samples(t.readings, [INTENSITY])
    stable = t.fill_phases.filter(F.col("mode") == "STABLE").select("fill", "start_ns", "end_ns")
    return intervals.phase_integrals(samples, stable).select("fill", "start_ns", "end_ns", "n", "integral")


FILL_INTENSITY_INTEGRAL_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
s AS (SELECT ts_ns, value, lead(ts_ns) OVER (ORDER BY ts_ns) AS nt, lead(value) OVER (ORDER BY ts_ns) AS nv
  FROM numeric WHERE variable = '{INTENSITY}')
SELECT p.fill, p.start_ns, p.end_ns, count(*) AS n,
  coalesce(sum(CASE WHEN s.nt IS NOT NULL AND (p.end_ns IS NULL OR s.nt <= p.end_ns)
                    THEN (s.value + s.nv) / 2.0 * CAST(s.nt - s.ts_ns AS DOUBLE) / 1e9 END), 0.0) AS integral
FROM s JOIN fill_phases p ON s.ts_ns >= p.start_ns AND (p.end_ns IS NULL OR s.ts_ns <= p.end_ns)
WHERE p.mode = 'STABLE'
GROUP BY p.fill, p.start_ns, p.end_ns
"""


def fill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fill: duration, phases, time spent in STABLE, and peak energy and intensity during the fill."""
    t = Tables(spark, root)
    fills_ = t.beam_fills.select("fill", "start_ns", "end_ns")
    phases = t.fill_phases.groupBy("fill").agg(
        F.count("*").cast("int").alias("n_phases"),
        F.sum(F.when(F.col("mode") == "STABLE", F.col("end_ns") - F.col("start_ns"))).alias("_stable_ns"),
        F.count_if(F.col("mode") == "STABLE").alias("_n_stable"),
    )
    peaks = (
        intervals.interval_join(numeric_samples(t.readings, [ENERGY, INTENSITY]), fills_)
        .groupBy("fill")
        .agg(F.max(F.when(F.col("variable") == ENERGY, F.col("value"))).alias("peak_energy"),
             F.max(F.when(F.col("variable") == INTENSITY, F.col("value"))).alias("peak_intensity"))
    )
    secs = F.lit(1e9)
    return fills_.join(phases, "fill", "left").join(peaks, "fill", "left").select(
        "fill", "start_ns", "end_ns",
        ((F.col("end_ns") - F.col("start_ns")).cast("double") / secs).alias("duration_s"),
        F.coalesce(F.col("n_phases"), F.lit(0)).alias("n_phases"),
        F.coalesce(F.col("_n_stable") > 0, F.lit(False)).alias("reached_stable"),
        (F.col("_stable_ns").cast("double") / secs).alias("stable_s"),
        "peak_energy", "peak_intensity",
    )


FILL_SUMMARY_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
ph AS (SELECT fill, CAST(count(*) AS INTEGER) AS n_phases, sum(CASE WHEN mode = 'STABLE' THEN end_ns - start_ns END) AS st,
    count(*) FILTER (WHERE mode = 'STABLE') AS ns FROM fill_phases GROUP BY fill),
pk AS (SELECT f.fill, max(CASE WHEN n.variable = '{ENERGY}' THEN n.value END) AS peak_energy,
    max(CASE WHEN n.variable = '{INTENSITY}' THEN n.value END) AS peak_intensity
  FROM numeric n JOIN beam_fills f ON n.ts_ns >= f.start_ns AND (f.end_ns IS NULL OR n.ts_ns <= f.end_ns)
  WHERE n.variable IN ('{ENERGY}', '{INTENSITY}') GROUP BY f.fill)
SELECT f.fill, f.start_ns, f.end_ns, CAST(f.end_ns - f.start_ns AS DOUBLE) / 1e9 AS duration_s,
  coalesce(ph.n_phases, 0) AS n_phases, coalesce(ph.ns > 0, false) AS reached_stable, CAST(ph.st AS DOUBLE) / 1e9 AS stable_s,
  pk.peak_energy, pk.peak_intensity
FROM beam_fills f LEFT JOIN ph USING (fill) LEFT JOIN pk USING (fill)
"""
