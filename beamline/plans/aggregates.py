"""Statistics, resampling, counting and limit jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR, to_ns
from beamline.operators import resample as ops
from beamline.operators.joins import checked_broadcast
from beamline.operators.samples import any_selector, dedup_samples, in_window, numeric_samples
from beamline.plans.common import (
    DAY_T1, DAY_T2, ENERGY, INTENSITY, NS_365_DAYS, NUMERIC_SQL, SAMPLES_SQL, SPAN_T1, SPAN_T2, sql_ns,
)
from beamline.sources.tables import Tables


def stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every numeric variable over the whole span."""
    samples = numeric_samples(Tables(spark, root).readings, "%", SPAN_T1, SPAN_T2)
    return ops.stats(samples)


STATS_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}
SELECT variable, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(*) AS n, min(value) AS min,
  max(value) AS max, avg(value) AS mean, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(value) END AS std
FROM numeric WHERE ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}
GROUP BY variable
"""


def _hourly(spark: SparkSession, root: str, algorithm: str) -> DataFrame:
    samples = numeric_samples(Tables(spark, root).readings, None, SPAN_T1, SPAN_T2)
    return ops.resample(samples, algorithm, SPAN_T1, SPAN_T2, NS_PER_HOUR)


def resample_sum(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sums of every numeric variable."""
    return _hourly(spark, root, "SUM")


def resample_avg(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of every numeric variable."""
    return _hourly(spark, root, "AVG")


def resample_min(spark: SparkSession, root: str) -> DataFrame:
    """Hourly minima of every numeric variable."""
    return _hourly(spark, root, "MIN")


def resample_max(spark: SparkSession, root: str) -> DataFrame:
    """Hourly maxima of every numeric variable."""
    return _hourly(spark, root, "MAX")


def _hourly_sql(agg: str) -> str:
    t1 = sql_ns("2017-12-11 00:00")
    return f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}
SELECT variable, {t1} + ((ts_ns - {t1}) // {NS_PER_HOUR}) * {NS_PER_HOUR} AS bucket_ns, {agg}(value) AS value
FROM numeric WHERE ts_ns >= {t1} AND ts_ns < {sql_ns('2018-01-22 00:00')}
GROUP BY 1, 2
"""


RESAMPLE_SUM_SQL = _hourly_sql("sum")
RESAMPLE_AVG_SQL = _hourly_sql("avg")
RESAMPLE_MIN_SQL = _hourly_sql("min")
RESAMPLE_MAX_SQL = _hourly_sql("max")


def resample_count(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sample counts of intensity and energy, every hour of the span."""
    names = [INTENSITY, ENERGY]
    samples = dedup_samples(
        Tables(spark, root).readings.filter(F.col("variable").isin(names) & in_window(SPAN_T1, SPAN_T2))
    ).filter(F.col("v_double").isNotNull() | F.col("v_long").isNotNull() | F.col("v_text").isNotNull())
    samples = samples.select("variable", "ts_ns", F.lit(1).alias("value"))
    return ops.resample_count_dense(samples, names, SPAN_T1, SPAN_T2, NS_PER_HOUR)


RESAMPLE_COUNT_SQL = f"""
WITH {SAMPLES_SQL},
grid AS (
  SELECT v.variable, g.bucket_ns FROM (VALUES ('{INTENSITY}'), ('{ENERGY}')) v(variable),
    (SELECT unnest(range({sql_ns('2017-12-11 00:00')}, {sql_ns('2018-01-22 00:00')}, {NS_PER_HOUR})) AS bucket_ns) g
),
c AS (
  SELECT variable, {sql_ns('2017-12-11 00:00')} + ((ts_ns - {sql_ns('2017-12-11 00:00')}) // {NS_PER_HOUR}) * {NS_PER_HOUR} AS bucket_ns,
    count(*) AS n
  FROM samples WHERE (v_double IS NOT NULL OR v_long IS NOT NULL OR v_text IS NOT NULL)
    AND ts_ns >= {sql_ns('2017-12-11 00:00')} AND ts_ns < {sql_ns('2018-01-22 00:00')}
  GROUP BY 1, 2
)
SELECT g.variable, g.bucket_ns, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (variable, bucket_ns)
"""


def _ring_numeric(spark: SparkSession, root: str):
    t = Tables(spark, root)
    names = t.signal_catalog.filter((F.col("datatype") == "NUMERIC") & F.col("variable").like("RING.%")).select("variable")
    samples = numeric_samples(t.readings.join(checked_broadcast(names), "variable", "left_semi"), None,
                              SPAN_T1 - NS_365_DAYS, SPAN_T2 + NS_365_DAYS)
    return names, samples


def resample_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Last known value of each numeric RING.% variable at every hour of the span."""
    names, samples = _ring_numeric(spark, root)
    return ops.resample_repeat(samples, names, SPAN_T1, SPAN_T2, NS_PER_HOUR, NS_365_DAYS)


_GRID_SQL = f"""
names AS (SELECT variable FROM signal_catalog WHERE datatype = 'NUMERIC' AND variable LIKE 'RING.%'),
grid AS (SELECT n.variable, g.ts_ns FROM names n,
  (SELECT unnest(range({sql_ns('2017-12-11 00:00')}, {sql_ns('2018-01-22 00:00')}, {NS_PER_HOUR})) AS ts_ns) g)"""

RESAMPLE_REPEAT_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}, {_GRID_SQL}
SELECT g.variable, g.ts_ns,
  CASE WHEN s.ts_ns >= g.ts_ns - {NS_365_DAYS} THEN s.value END AS value
FROM grid g ASOF LEFT JOIN numeric s ON g.variable = s.variable AND s.ts_ns <= g.ts_ns
"""


def resample_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated value of each numeric RING.% variable at every hour of the span."""
    names, samples = _ring_numeric(spark, root)
    return ops.resample_interpolate(samples, names, SPAN_T1, SPAN_T2, NS_PER_HOUR, NS_365_DAYS)


RESAMPLE_INTERPOLATE_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}, {_GRID_SQL},
lo AS (SELECT g.variable, g.ts_ns, s.ts_ns AS t0, s.value AS v0
  FROM grid g ASOF LEFT JOIN numeric s ON g.variable = s.variable AND s.ts_ns <= g.ts_ns),
hi AS (SELECT g.variable, g.ts_ns, s.ts_ns AS t1, s.value AS v1
  FROM grid g ASOF LEFT JOIN numeric s ON g.variable = s.variable AND s.ts_ns >= g.ts_ns)
SELECT lo.variable, lo.ts_ns,
  CASE WHEN t0 = lo.ts_ns AND t0 >= lo.ts_ns - {NS_365_DAYS} THEN v0
       WHEN t0 IS NULL OR t1 IS NULL OR t0 < lo.ts_ns - {NS_365_DAYS} OR t1 > lo.ts_ns + {NS_365_DAYS} THEN NULL
       WHEN t1 = lo.ts_ns THEN v1
       ELSE v0 + (v1 - v0) * (CAST(lo.ts_ns - t0 AS DOUBLE) / CAST(t1 - t0 AS DOUBLE)) END AS value
FROM lo JOIN hi USING (variable, ts_ns)
"""


def resample_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means in the Zurich calendar from 2017-12-11 to 2018-01-22 local."""
    zone = "Europe/Zurich"
    t1, t2 = to_ns("2017-12-11 00:00", zone), to_ns("2018-01-22 00:00", zone)
    samples = numeric_samples(Tables(spark, root).readings, None, t1, t2)
    return ops.resample_calendar(samples, "2017-12-11 00:00", "2018-01-22 00:00", zone, 1)


RESAMPLE_CALENDAR_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
edges AS (
  SELECT epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2017-12-11 00:00:00' + INTERVAL (k) MONTH)) AS lo,
         least(epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2017-12-11 00:00:00' + INTERVAL (k + 1) MONTH)),
               epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2018-01-22 00:00:00'))) AS hi
  FROM range(0, 3) r(k)
  WHERE epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2017-12-11 00:00:00' + INTERVAL (k) MONTH))
        < epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2018-01-22 00:00:00'))
)
SELECT n.variable, e.lo AS bucket_ns, count(*) AS n, avg(n.value) AS value
FROM numeric n JOIN edges e ON n.ts_ns >= e.lo AND n.ts_ns < e.hi
GROUP BY 1, 2
"""


def calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric signal by day, week, month and year of the Zurich calendar, counted from 2016-12-31."""
    return ops.calendar_rollup(numeric_samples(Tables(spark, root).readings), "2016-12-31", "Europe/Zurich")


CALENDAR_ROLLUP_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL},
units AS (FROM (VALUES ('DAY', INTERVAL 1 DAY, 800), ('WEEK', INTERVAL 7 DAY, 120), ('MONTH', INTERVAL 1 MONTH, 30),
  ('YEAR', INTERVAL 1 YEAR, 4)) u(unit, step, most)),
edges AS (
  SELECT unit, k, epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2016-12-31 00:00:00' + step * k)) AS lo,
    epoch_ns(timezone('Europe/Zurich', TIMESTAMP '2016-12-31 00:00:00' + step * (k + 1))) AS hi
  FROM units, range(0, 800) r(k) WHERE k < most),
cells AS (
  SELECT variable, unit, k, count(*) AS n, sum(value) AS sum, avg(value) AS mean, min(value) AS min, max(value) AS max
  FROM numeric JOIN edges ON ts_ns >= lo AND ts_ns < hi GROUP BY ALL),
spans AS (SELECT variable, unit, min(k) AS k1, max(k) AS k2 FROM cells GROUP BY ALL),
grid AS (SELECT s.variable, s.unit, e.k, e.lo FROM spans s JOIN edges e ON e.unit = s.unit AND e.k BETWEEN s.k1 AND s.k2)
SELECT g.variable, g.unit, g.lo AS bucket_ns, coalesce(c.n, 0) AS n, c.sum, c.mean, c.min, c.max, p.value AS last_known,
  CASE WHEN p.ts_ns = g.lo THEN p.value
    ELSE p.value + (q.value - p.value) * ((g.lo - p.ts_ns) / (q.ts_ns - p.ts_ns)) END AS interpolated
FROM grid g LEFT JOIN cells c ON c.variable = g.variable AND c.unit = g.unit AND c.k = g.k
ASOF LEFT JOIN numeric p ON p.variable = g.variable AND p.ts_ns <= g.lo
ASOF LEFT JOIN numeric q ON q.variable = g.variable AND q.ts_ns >= g.lo
"""


def count_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sample times on 2017-12-20 of every catalog variable and one unknown name."""
    t = Tables(spark, root)
    names = t.signal_catalog.select("variable").unionByName(
        spark.createDataFrame([("NO.SUCH:NAME",)], "variable string")
    ).distinct()
    return ops.count_samples(t.readings, names, DAY_T1, DAY_T2)


COUNT_SAMPLES_SQL = f"""
WITH names AS (SELECT variable FROM signal_catalog UNION SELECT 'NO.SUCH:NAME'),
c AS (SELECT variable, count(DISTINCT ts_ns) AS n FROM readings
  WHERE ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')} GROUP BY variable)
SELECT names.variable, coalesce(c.n, 0) AS n FROM names LEFT JOIN c USING (variable)
"""


def time_limits(spark: SparkSession, root: str) -> DataFrame:
    """First and last stored time of every name in the scalar feed."""
    return ops.time_limits(Tables(spark, root).readings)


TIME_LIMITS_SQL = "SELECT variable, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns FROM readings GROUP BY variable"


def trim_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Loose and strict common window of the RING.% and BCT.% series on 2017-12-20."""
    rows = Tables(spark, root).readings.filter(any_selector(["RING.%", "BCT.%"]) & in_window(DAY_T1, DAY_T2))
    return ops.trim_bounds(rows.select("variable", "ts_ns"))


TRIM_BOUNDS_SQL = f"""
WITH l AS (SELECT variable, min(ts_ns) AS a, max(ts_ns) AS b FROM readings
  WHERE (variable LIKE 'RING.%' OR variable LIKE 'BCT.%')
    AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')} GROUP BY variable)
SELECT count(*) AS n_variables, min(a) AS loose_t1, max(b) AS loose_t2, max(a) AS strict_t1, min(b) AS strict_t2 FROM l
"""
