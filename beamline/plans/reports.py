"""Feed quality, catalog coverage, sketch and device report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamline.operators import entities, quality
from beamline.operators.samples import numeric_samples
from beamline.plans.common import SPAN_T1, SPAN_T2, sql_ns
from beamline.sources.tables import Tables


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late, repeated and corrected rows of the scalar feed per variable and day."""
    return quality.late_arrival_report(Tables(spark, root).readings)


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT *, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, received_ns - ts_ns AS delay FROM readings),
full_rows AS (SELECT variable, day, count(*) - 1 AS reps FROM r
  GROUP BY variable, ts_ns, received_ns, tier, v_double, v_long, v_text, day),
keys AS (SELECT variable, day, ts_ns, count(DISTINCT (v_double, v_long, v_text)) AS triples FROM r GROUP BY variable, day, ts_ns),
k AS (SELECT variable, day, count(*) AS n_keys, count(*) FILTER (WHERE triples > 1) AS n_corrected FROM keys GROUP BY variable, day),
rep AS (SELECT variable, day, sum(reps) AS n_repeats FROM full_rows GROUP BY variable, day),
base AS (SELECT variable, day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600000000000) AS n_late,
  max(delay) / 1e9 AS max_delay_s FROM r GROUP BY variable, day)
SELECT variable, day, n_rows, n_late, CAST(n_repeats AS BIGINT) AS n_repeats, n_keys, n_corrected, max_delay_s
FROM base JOIN rep USING (variable, day) JOIN k USING (variable, day)
"""


def tier_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys in one or both stores and conflicting values, per variable."""
    return quality.tier_reconciliation(Tables(spark, root).readings)


TIER_RECONCILIATION_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY variable, ts_ns, tier ORDER BY received_ns DESC,
    v_double DESC NULLS LAST, v_long DESC NULLS LAST, v_text DESC NULLS LAST) AS rn FROM readings
    WHERE tier IN ('LDB', 'MDB')) WHERE rn = 1),
k AS (SELECT variable, ts_ns,
    max(CASE WHEN tier = 'LDB' THEN 1 ELSE 0 END) AS has_l, max(CASE WHEN tier = 'MDB' THEN 1 ELSE 0 END) AS has_m,
    any_value((v_double, v_long, v_text)) FILTER (WHERE tier = 'LDB') AS l,
    any_value((v_double, v_long, v_text)) FILTER (WHERE tier = 'MDB') AS m
  FROM d GROUP BY variable, ts_ns)
SELECT variable, count(*) FILTER (WHERE has_l = 1 AND has_m = 0) AS n_ldb_only,
  count(*) FILTER (WHERE has_m = 1 AND has_l = 0) AS n_mdb_only,
  count(*) FILTER (WHERE has_l = 1 AND has_m = 1) AS n_both,
  count(*) FILTER (WHERE has_l = 1 AND has_m = 1 AND l IS DISTINCT FROM m) AS n_conflicts
FROM k GROUP BY variable
"""


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Names fed without a catalog entry, catalog entries without data, and type mismatches."""
    t = Tables(spark, root)
    return quality.catalog_coverage(t.readings, t.waveforms, t.signal_catalog)


CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT variable, count(*) AS n FROM readings GROUP BY variable),
a AS (SELECT variable, count(*) AS n FROM waveforms GROUP BY variable),
names AS (SELECT variable FROM s UNION SELECT variable FROM a UNION SELECT variable FROM signal_catalog)
SELECT names.variable, c.variable IS NOT NULL AS in_catalog, c.datatype, coalesce(s.n, 0) AS n_scalar,
  coalesce(a.n, 0) AS n_array,
  CASE WHEN c.variable IS NULL THEN NULL
       ELSE NOT ((coalesce(s.n, 0) > 0 AND c.datatype NOT IN ('NUMERIC', 'TEXTUAL'))
              OR (coalesce(a.n, 0) > 0 AND NOT (starts_with(c.datatype, 'VECTOR') OR starts_with(c.datatype, 'MATRIX'))))
  END AS type_ok
FROM names LEFT JOIN signal_catalog c USING (variable) LEFT JOIN s USING (variable) LEFT JOIN a USING (variable)
"""


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every numeric variable."""
    return quality.approx_value_quantiles(numeric_samples(Tables(spark, root).readings))


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per variable and day."""
    return quality.approx_distinct_values(Tables(spark, root).readings)


def archive_info(spark: SparkSession, root: str) -> DataFrame:
    """Names, rows and payload bytes of the scalar and array feeds."""
    t = Tables(spark, root)
    return quality.archive_info(t.readings, t.waveforms)


ARCHIVE_INFO_SQL = """
SELECT 'readings' AS source, count(DISTINCT variable) AS n_variables, count(*) AS n_records,
  CAST(coalesce(sum(CASE WHEN v_double IS NOT NULL THEN 8 ELSE 0 END + CASE WHEN v_long IS NOT NULL THEN 8 ELSE 0 END
    + coalesce(octet_length(encode(v_text)), 0)), 0) AS BIGINT) AS payload_bytes,
  CAST(payload_bytes AS DOUBLE) / count(*) AS mean_bytes
FROM readings
UNION ALL
SELECT 'waveforms', count(DISTINCT variable), count(*),
  CAST(coalesce(sum(8 * (coalesce(len(v_doubles), 0) + coalesce(len(v_longs), 0)
    + coalesce(list_sum(list_transform(v_matrix, lambda x: coalesce(len(x), 0))), 0))
    + coalesce(list_sum(list_transform(v_texts, lambda x: coalesce(octet_length(encode(x)), 0))), 0)), 0) AS BIGINT),
  CAST(CAST(coalesce(sum(8 * (coalesce(len(v_doubles), 0) + coalesce(len(v_longs), 0)
    + coalesce(list_sum(list_transform(v_matrix, lambda x: coalesce(len(x), 0))), 0))
    + coalesce(list_sum(list_transform(v_texts, lambda x: coalesce(octet_length(encode(x)), 0))), 0)), 0) AS BIGINT) AS DOUBLE) / count(*)
FROM waveforms
"""


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, vector lengths and edge gaps of every array variable over the span."""
    return quality.series_profile(Tables(spark, root).waveforms, SPAN_T1, SPAN_T2)


SERIES_PROFILE_SQL = f"""
WITH w AS (SELECT variable, ts_ns, CAST(coalesce(len(v_doubles), len(v_longs), len(v_texts), len(v_matrix)) AS INTEGER) AS n
  FROM waveforms WHERE ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')})
SELECT variable, count(*) AS n_rows, coalesce(list_sort(list_distinct(list(n))), []) AS lengths,
  CAST(min(ts_ns) - {sql_ns('2017-12-11 00:00')} AS DOUBLE) / 1e9 AS lead_gap_s,
  CAST({sql_ns('2018-01-22 00:00')} - max(ts_ns) AS DOUBLE) / 1e9 AS tail_gap_s
FROM w GROUP BY variable
"""


def cycle_device_summary(spark: SparkSession, root: str) -> DataFrame:
    """Device records per machine cycle name and system."""
    t = Tables(spark, root)
    return entities.cycle_device_summary(t.device_records, t.cycle_marks, t.device_entities)


CYCLE_DEVICE_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT name, ts_ns FROM cycle_marks)
SELECT m.name, e.system, count(*) AS n, count(DISTINCT r.entity_id) AS n_entities, avg(r.reading) AS mean
FROM device_records r JOIN m ON r.cycle_ns = m.ts_ns LEFT JOIN device_entities e USING (entity_id)
GROUP BY m.name, e.system
"""


def entity_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records, null readings, mean reading and selectors per entity and day."""
    t = Tables(spark, root)
    return entities.entity_daily_stats(t.device_records, t.device_entities)


ENTITY_DAILY_STATS_SQL = """
SELECT r.entity_id, CAST(make_timestamp(r.ts_ns // 1000) AS DATE) AS day, any_value(e.keys['device']) AS device,
  any_value(e.keys['property']) AS property, count(*) AS n, count(*) FILTER (WHERE r.reading IS NULL) AS n_null,
  avg(r.reading) AS mean, count(DISTINCT r.selector) AS n_selectors
FROM device_records r LEFT JOIN device_entities e USING (entity_id)
GROUP BY r.entity_id, day
"""


def sampling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a signal stayed silent for over ten times its usual interval."""
    found = quality.sampling_gaps(Tables(spark, root).readings)
    return found.select("variable", "start_ns", "end_ns", "gap_ns", "median_ns")


SAMPLING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT variable, ts_ns FROM readings),
g AS (SELECT variable, lag(ts_ns) OVER (PARTITION BY variable ORDER BY ts_ns) AS start_ns, ts_ns AS end_ns FROM t),
m AS (SELECT variable, median(end_ns - start_ns) AS median_ns FROM g WHERE start_ns IS NOT NULL GROUP BY variable)
SELECT variable, start_ns, end_ns, end_ns - start_ns AS gap_ns, median_ns FROM g JOIN m USING (variable)
WHERE end_ns - start_ns > 10 * median_ns
"""
