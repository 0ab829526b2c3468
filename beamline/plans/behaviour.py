"""Jobs on how signals behave, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_DAY, NS_PER_HOUR
from beamline.operators import behaviour
from beamline.operators.joins import join_small
from beamline.operators.samples import dedup_samples, numeric_samples
from beamline.plans.common import NUMERIC_SQL, SAMPLES_SQL
from beamline.sources.tables import Tables


def state_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time that every catalogued text signal spent in each of its states on each day, and how often it entered them."""
    t = Tables(spark, root)
    texts = t.signal_catalog.where("datatype = 'TEXTUAL'").select("variable")
    samples = dedup_samples(join_small(t.readings, texts, "variable", "left_semi"))
    return behaviour.state_durations(samples.where("v_text IS NOT NULL").select("variable", "ts_ns", F.col("v_text").alias("state")))


STATE_DURATIONS_SQL = f"""
WITH {SAMPLES_SQL},
s AS (SELECT variable, ts_ns, v_text AS state, lead(ts_ns) OVER w AS until, lag(v_text) OVER w IS DISTINCT FROM v_text AS entered
  FROM samples WHERE v_text IS NOT NULL AND variable IN (SELECT variable FROM signal_catalog WHERE datatype = 'TEXTUAL')
  WINDOW w AS (PARTITION BY variable ORDER BY ts_ns)),
parts AS (SELECT *, unnest(range(ts_ns // {NS_PER_DAY}, coalesce(until, ts_ns) // {NS_PER_DAY} + 1)) AS d FROM s),
held AS (SELECT variable, d, state, least(coalesce(until, ts_ns), (d + 1) * {NS_PER_DAY}) - greatest(ts_ns, d * {NS_PER_DAY}) AS ns,
  entered AND d = ts_ns // {NS_PER_DAY} AS entered FROM parts)
SELECT variable, CAST(make_timestamp(d * {NS_PER_DAY // 1000}) AS DATE) AS day, state, CAST(sum(ns) AS BIGINT) AS held_ns,
  count(*) FILTER (WHERE entered) AS n_entered
FROM held GROUP BY ALL HAVING sum(ns) > 0 OR count(*) FILTER (WHERE entered) > 0
"""


def signals_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric signal compared between the kinds of machine cycle that ran when it was sampled."""
    t = Tables(spark, root)
    return behaviour.by_cycle(numeric_samples(t.readings), t.cycle_marks)


SIGNALS_BY_CYCLE_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
marks AS (SELECT ts_ns, min(name) AS cycle FROM cycle_marks GROUP BY ts_ns),
x AS (SELECT n.variable, m.cycle, n.value FROM numeric n ASOF JOIN marks m ON m.ts_ns <= n.ts_ns),
g AS (SELECT variable, cycle, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, sum(value) AS total FROM x GROUP BY ALL)
SELECT a.variable, a.cycle, a.n, a.mean, a.sd, sum(b.total) / sum(b.n) AS other_mean
FROM g a LEFT JOIN g b ON a.variable = b.variable AND a.cycle <> b.cycle GROUP BY ALL
"""


def restated_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily means as first published, one hour after the day, and as late and corrected samples have left them."""
    return behaviour.restated_daily_means(Tables(spark, root).readings)


RESTATED_DAILY_MEANS_SQL = f"""
WITH r AS (SELECT *, received_ns <= (ts_ns // {NS_PER_DAY} + 1) * {NS_PER_DAY} + {NS_PER_HOUR} AS early FROM readings),
ranked AS (SELECT variable, ts_ns, early, coalesce(v_double, CAST(v_long AS DOUBLE)) AS x, row_number() OVER (PARTITION BY variable, ts_ns, early
    ORDER BY received_ns DESC, v_double DESC NULLS LAST, v_long DESC NULLS LAST, v_text DESC NULLS LAST) AS rn FROM r),
one AS (SELECT variable, ts_ns, early, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM ranked WHERE rn = 1),
both_rows AS (SELECT variable, ts_ns, any_value(x) FILTER (WHERE early) AS a,
    CASE WHEN bool_or(NOT early) THEN any_value(x) FILTER (WHERE NOT early) ELSE any_value(x) END AS b FROM one GROUP BY ALL)
SELECT variable, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, count(a) AS n_first, avg(a) AS mean_first, count(b) AS n_now, avg(b) AS mean_now,
  count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS n_added, count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS n_removed,
  count(*) FILTER (WHERE a <> b) AS n_changed
FROM both_rows GROUP BY ALL HAVING count(a) + count(b) > 0
"""


def signal_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the hourly means of every two numeric signals of one system."""
    t = Tables(spark, root)
    return behaviour.correlations(numeric_samples(t.readings), t.signal_catalog)


SIGNAL_CORRELATIONS_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
h AS (SELECT system, variable, ts_ns // {NS_PER_HOUR} AS hour, CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean
  FROM numeric JOIN signal_catalog USING (variable) WHERE system IS NOT NULL GROUP BY ALL)
SELECT a.system, a.variable AS variable_a, b.variable AS variable_b, count(*) AS n_hours,
  CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS corr
FROM h a JOIN h b ON a.system = b.system AND a.hour = b.hour AND a.variable < b.variable GROUP BY ALL HAVING count(*) >= 3
"""


def dump_precursors(spark: SparkSession, root: str) -> DataFrame:
    """How far every signal departed, in the ten minutes before each beam dump, from its level earlier in the fill."""
    t = Tables(spark, root)
    dumps = t.fill_phases.where("mode = 'BEAMDUMP'").select("fill", F.col("start_ns").alias("dump_ns"))
    return behaviour.dump_precursors(numeric_samples(t.readings), dumps.join(t.beam_fills.select("fill", "start_ns"), "fill"))


DUMP_PRECURSORS_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
d AS (SELECT fill, p.start_ns AS dump_ns, p.start_ns - {behaviour.LAST_WINDOW_NS} AS last_ns, f.start_ns AS fill_ns
  FROM fill_phases p JOIN beam_fills f USING (fill) WHERE p.mode = 'BEAMDUMP'),
g AS (SELECT fill, dump_ns, variable, count(*) FILTER (WHERE ts_ns >= last_ns) AS n_last, avg(value) FILTER (WHERE ts_ns >= last_ns) AS mean_last,
    count(*) FILTER (WHERE ts_ns < last_ns) AS n_base, avg(value) FILTER (WHERE ts_ns < last_ns) AS mean_base,
    stddev_samp(value) FILTER (WHERE ts_ns < last_ns) AS sd_base, min(value) FILTER (WHERE ts_ns < last_ns) AS lo, max(value) FILTER (WHERE ts_ns < last_ns) AS hi
  FROM numeric JOIN d ON ts_ns < dump_ns AND (ts_ns >= last_ns OR ts_ns >= fill_ns) GROUP BY ALL)
SELECT fill, dump_ns, variable, n_last, mean_last, n_base, mean_base, sd_base, CASE WHEN lo < hi THEN (mean_last - mean_base) / sd_base END AS score
FROM g WHERE n_last > 0 AND n_base > 1
"""
