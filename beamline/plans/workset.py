"""Working-set and per-series window jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import format_ns_local, format_ns_utc, ns_to_seconds, ns_to_timestamp, parse_ns_utc, to_ns
from beamline.functions.physics import beta_rel, gamma_rel
from beamline.operators import windows
from beamline.operators.deadband import deadband
from beamline.operators.samples import is_number, numeric_samples, select_samples
from beamline.operators.workset import WorkingSet
from beamline.plans.common import (
    DAY_T1, DAY_T2, ENERGY, INTENSITY, NUMERIC_SQL, SAMPLES_SQL, SPAN_T1, WEEK_T2, sql_ns,
)
from beamline.sources.tables import Tables

_DAY = f"{sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')}"
_COLS = "variable, ts_ns, v_double, v_long, v_text"


def _ring_day(spark: SparkSession, root: str) -> WorkingSet:
    return WorkingSet.load(Tables(spark, root).readings, "RING.%", DAY_T1, DAY_T2)


def subset(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20, narrowed to the energy (and an unknown name), reloaded on a new window."""
    ws = _ring_day(spark, root).subset([ENERGY, "NO.SUCH:NAME"]).reload(to_ns("2017-12-20 06:00"), to_ns("2017-12-22 00:00"))
    return ws.rows()


SUBSET_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE variable LIKE 'RING.%' AND variable IN ('{ENERGY}', 'NO.SUCH:NAME')
  AND ts_ns BETWEEN {sql_ns('2017-12-20 06:00')} AND {sql_ns('2017-12-22 00:00')}
"""


def append_window(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20 with 2017-12-20 12:00 to 2017-12-22 appended; overlap counted twice."""
    return _ring_day(spark, root).append(to_ns("2017-12-20 12:00"), to_ns("2017-12-22 00:00"))


APPEND_WINDOW_SQL = f"""
WITH {SAMPLES_SQL}
SELECT variable, ts_ns,
  CAST((ts_ns BETWEEN {_DAY}) AS INTEGER)
  + CAST((ts_ns BETWEEN {sql_ns('2017-12-20 12:00')} AND {sql_ns('2017-12-22 00:00')}) AS INTEGER) AS copies,
  v_double, v_long, v_text
FROM samples WHERE variable LIKE 'RING.%'
  AND (ts_ns BETWEEN {_DAY} OR ts_ns BETWEEN {sql_ns('2017-12-20 12:00')} AND {sql_ns('2017-12-22 00:00')})
"""


def extend_window(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20 grown by an hour before and two hours after."""
    return _ring_day(spark, root).extend(3600, 7200).rows()


EXTEND_WINDOW_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE variable LIKE 'RING.%'
  AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} - 3600000000000 AND {sql_ns('2017-12-21 00:00')} + 7200000000000
"""


def shrink_window(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20 cut by ten minutes at the start and an hour at the end, moved bounds strict."""
    return _ring_day(spark, root).extend(-600, -3600).rows()


SHRINK_WINDOW_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE variable LIKE 'RING.%'
  AND ts_ns > {sql_ns('2017-12-20 00:00')} + 600000000000 AND ts_ns < {sql_ns('2017-12-21 00:00')} - 3600000000000
"""


def add_variables(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20 plus intensity and energy, each name read once."""
    return _ring_day(spark, root).add([INTENSITY, ENERGY]).rows()


ADD_VARIABLES_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE (variable LIKE 'RING.%' OR variable IN ('{INTENSITY}', '{ENERGY}'))
  AND ts_ns BETWEEN {_DAY}
"""


def add_external(spark: SparkSession, root: str) -> DataFrame:
    """RING.% on 2017-12-20 with the stored energy replaced by a series built from cycle times."""
    t = Tables(spark, root)
    external = (
        t.cycle_marks.filter((F.col("name") == "PSR:CYC_MD:U1") & F.col("ts_ns").between(DAY_T1, DAY_T2))
        .select("ts_ns").distinct().withColumn("v_double", F.lit(1.0))
    )
    return WorkingSet.load(t.readings, "RING.%", DAY_T1, DAY_T2).with_external(ENERGY, external)


ADD_EXTERNAL_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE variable LIKE 'RING.%' AND variable <> '{ENERGY}' AND ts_ns BETWEEN {_DAY}
UNION ALL
SELECT DISTINCT '{ENERGY}', ts_ns, 1.0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM cycle_marks
WHERE name = 'PSR:CYC_MD:U1' AND ts_ns BETWEEN {_DAY}
"""


def remove_variables(spark: SparkSession, root: str) -> DataFrame:
    """RING.% and BCT.% on 2017-12-20 without the RING.STATE% names."""
    ws = _ring_day(spark, root).add("BCT.%").remove("RING.STATE%")
    return ws.rows()


REMOVE_VARIABLES_SQL = f"""
WITH {SAMPLES_SQL}
SELECT {_COLS} FROM samples WHERE (variable LIKE 'RING.%' OR variable LIKE 'BCT.%')
  AND variable NOT LIKE 'RING.STATE%' AND ts_ns BETWEEN {_DAY}
"""


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Five-sample moving means of intensity and energy on 2017-12-20."""
    samples = numeric_samples(Tables(spark, root).readings, [INTENSITY, ENERGY], DAY_T1, DAY_T2)
    return windows.moving_average(samples, 5, SPAN_T1)


MOVING_AVERAGE_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
s AS (SELECT variable, ts_ns, value, row_number() OVER (PARTITION BY variable ORDER BY ts_ns) AS i,
    count(*) OVER (PARTITION BY variable) AS cnt,
    avg(value) OVER (PARTITION BY variable ORDER BY ts_ns ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS v,
    avg(CAST(ts_ns - {sql_ns('2017-12-11 00:00')} AS DOUBLE) / 1e9)
      OVER (PARTITION BY variable ORDER BY ts_ns ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS t
  FROM numeric WHERE variable IN ('{INTENSITY}', '{ENERGY}') AND ts_ns BETWEEN {_DAY})
SELECT variable, ts_ns AS end_ns, t AS mean_ts_s, v AS value FROM s WHERE i >= least(5, cnt)
"""


def decimate(spark: SparkSession, root: str) -> DataFrame:
    """Every tenth intensity sample of one week."""
    samples = select_samples(Tables(spark, root).readings, [INTENSITY], DAY_T1, WEEK_T2)
    out = windows.decimate(samples.select("variable", "ts_ns", F.col("v_double").alias("value")), 10)
    return out.select("i", "ts_ns", "value")


DECIMATE_SQL = f"""
WITH {SAMPLES_SQL},
s AS (SELECT row_number() OVER (ORDER BY ts_ns) - 1 AS i, ts_ns, v_double AS value FROM samples
  WHERE variable = '{INTENSITY}' AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-27 00:00')})
SELECT i, ts_ns, value FROM s WHERE i % 10 = 0
"""


def rebase_and_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric variable on 2017-12-20, times from its first sample, values scaled by a power of ten."""
    return windows.rebase_and_scale(numeric_samples(Tables(spark, root).readings, None, DAY_T1, DAY_T2))


REBASE_AND_SCALE_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
n AS (SELECT * FROM numeric WHERE ts_ns BETWEEN {_DAY}),
m AS (SELECT variable, min(ts_ns) AS first_ns, max(abs(value)) AS peak FROM n GROUP BY variable),
e AS (SELECT variable, first_ns,
    CAST(CASE WHEN peak = 0 OR abs(floor(log10(peak))) > 50 THEN 0 ELSE floor(log10(peak)) END AS INTEGER) AS exponent
  FROM m)
SELECT n.variable, n.ts_ns, CAST(n.ts_ns - e.first_ns AS DOUBLE) / 1e9 AS rel_s, e.exponent,
  n.value * pow(10.0, -e.exponent) AS scaled
FROM n JOIN e USING (variable)
"""


def normalize_time(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sample time as seconds, timestamp and nine-digit UTC text, and back."""
    times = Tables(spark, root).readings.select("ts_ns").distinct()
    text = format_ns_utc(F.col("ts_ns"))
    return times.select(
        "ts_ns", ns_to_seconds(F.col("ts_ns")).alias("ts_s"), ns_to_timestamp(F.col("ts_ns")).alias("ts"),
        text.alias("text"), parse_ns_utc(text).alias("back_ns"),
    )


NORMALIZE_TIME_SQL = """
SELECT ts_ns, CAST(ts_ns AS DOUBLE) / 1e9 AS ts_s, make_timestamp(ts_ns // 1000) AS ts,
  strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(ts_ns % 1000000000 AS VARCHAR), 9, '0') AS text,
  ts_ns AS back_ns
FROM (SELECT DISTINCT ts_ns FROM readings)
"""


def format_time(spark: SparkSession, root: str) -> DataFrame:
    """Wire-scan times as Zurich and UTC text, milliseconds truncated."""
    scans = Tables(spark, root).wire_scans
    return scans.select(
        "scan_id", "ts_ns", format_ns_local(F.col("ts_ns"), "Europe/Zurich").alias("local_text"),
        format_ns_local(F.col("ts_ns"), "UTC").alias("utc_text"),
    )


FORMAT_TIME_SQL = """
SELECT scan_id, ts_ns,
  strftime(timezone('Europe/Zurich', CAST(make_timestamp(ts_ns // 1000) AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S.%g') AS local_text,
  strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S.%g') AS utc_text
FROM wire_scans
"""


def relativistic_columns(spark: SparkSession, root: str) -> DataFrame:
    """Gamma, beta and beta-gamma of every logged beam energy."""
    e = select_samples(Tables(spark, root).readings, [ENERGY]).select("ts_ns", F.col("v_double").alias("energy"))
    e = e.filter(is_number(F.col("energy")))
    g, b = gamma_rel(F.col("energy")), beta_rel(F.col("energy"))
    return e.select("ts_ns", "energy", g.alias("gamma"), b.alias("beta"), (b * g).alias("beta_gamma"))


RELATIVISTIC_COLUMNS_SQL = f"""
WITH {SAMPLES_SQL},
e AS (SELECT ts_ns, v_double AS energy, (1000 * v_double + 938.272046) / 938.272046 AS gamma FROM samples
  WHERE variable = '{ENERGY}' AND v_double IS NOT NULL AND NOT isnan(v_double))
SELECT ts_ns, energy, gamma, sqrt(1 - 1 / (gamma * gamma)) AS beta, sqrt(1 - 1 / (gamma * gamma)) * gamma AS beta_gamma FROM e
"""


def deadband_archive(spark: SparkSession, root: str) -> DataFrame:
    """The scalar feed thinned out: samples that moved by over one percent, or came an hour after the last kept one."""
    return deadband(numeric_samples(Tables(spark, root).readings))
