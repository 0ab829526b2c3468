"""Range, point, typed, tiered and entity read jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamline.functions.times import to_ns
from beamline.operators import scans as ops
from beamline.operators.samples import any_selector
from beamline.plans.common import (
    DAY_T1, DAY_T2, ENERGY, INTENSITY, NS_365_DAYS, SAMPLES_SQL, SPAN_T1, SPAN_T2, sql_ns,
)
from beamline.sources.tables import Tables


def range_scan(spark: SparkSession, root: str) -> DataFrame:
    """RFX.% variables and the beam energy on 2017-12-20, both bounds inclusive."""
    readings = Tables(spark, root).readings
    return ops.range_scan(readings, any_selector(["RFX.%", [ENERGY]]), DAY_T1, DAY_T2)


RANGE_SCAN_SQL = f"""
WITH {SAMPLES_SQL}
SELECT variable, ts_ns, v_double, v_long, v_text FROM samples
WHERE (variable LIKE 'RFX.%' OR variable = '{ENERGY}')
  AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')}
"""


def system_scan(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples of the POWER system over two days."""
    t = Tables(spark, root)
    return ops.system_scan(t.readings, t.signal_catalog, "POWER", "%", to_ns("2017-12-24 00:00"), to_ns("2017-12-26 00:00"))


SYSTEM_SCAN_SQL = f"""
WITH {SAMPLES_SQL}
SELECT variable, ts_ns, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value FROM samples
WHERE variable IN (SELECT variable FROM signal_catalog WHERE system = 'POWER' AND datatype = 'NUMERIC' AND variable LIKE '%')
  AND ts_ns BETWEEN {sql_ns('2017-12-24 00:00')} AND {sql_ns('2017-12-26 00:00')}
  AND coalesce(v_double, CAST(v_long AS DOUBLE)) IS NOT NULL
  AND NOT isnan(coalesce(v_double, CAST(v_long AS DOUBLE)))
"""


def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """VECTORNUMERIC samples over the whole span, elements as double."""
    t = Tables(spark, root)
    return ops.typed_scan(t.waveforms, t.signal_catalog, "VECTORNUMERIC", SPAN_T1, SPAN_T2)


TYPED_SCAN_SQL = f"""
SELECT variable, ts_ns, received_ns, coalesce(v_doubles, CAST(v_longs AS DOUBLE[])) AS value,
  CAST(len(coalesce(v_doubles, CAST(v_longs AS DOUBLE[]))) AS INTEGER) AS n_elements
FROM waveforms
WHERE variable IN (SELECT variable FROM signal_catalog WHERE datatype = 'VECTORNUMERIC')
  AND ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}
"""


def typed_series(spark: SparkSession, root: str) -> DataFrame:
    """All catalogued series and the machine cycles, each value in its own type."""
    t = Tables(spark, root)
    return ops.typed_series([t.readings, t.waveforms], t.signal_catalog, t.cycle_marks)


TYPED_SERIES_SQL = """
WITH rows AS (
  SELECT variable, ts_ns, v_double, v_long, v_text, v_doubles, v_longs, v_texts, v_matrix
  FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM waveforms))
SELECT variable, ts_ns, datatype,
  CASE WHEN datatype = 'NUMERIC' THEN v_double END AS v_double, CASE WHEN datatype = 'NUMERIC' THEN v_long END AS v_long,
  CASE WHEN datatype = 'TEXTUAL' THEN v_text END AS v_text,
  CASE WHEN datatype = 'VECTORNUMERIC' THEN v_doubles END AS v_doubles, CASE WHEN datatype = 'VECTORNUMERIC' THEN v_longs END AS v_longs,
  CASE WHEN datatype = 'VECTORSTRING' THEN v_texts END AS v_texts, CASE WHEN datatype = 'MATRIXNUMERIC' THEN v_matrix END AS v_matrix,
  CAST(NULL AS BOOLEAN) AS v_mark,
  NOT ((datatype <> 'NUMERIC' AND (v_double IS NOT NULL OR v_long IS NOT NULL)) OR (datatype <> 'TEXTUAL' AND v_text IS NOT NULL)
    OR (datatype <> 'VECTORNUMERIC' AND (v_doubles IS NOT NULL OR v_longs IS NOT NULL))
    OR (datatype <> 'VECTORSTRING' AND v_texts IS NOT NULL) OR (datatype <> 'MATRIXNUMERIC' AND v_matrix IS NOT NULL)) AS type_ok
FROM rows JOIN signal_catalog USING (variable)
UNION ALL
SELECT name, ts_ns, 'FUNDAMENTAL', NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, true FROM cycle_marks
"""


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """One scope trace (and an unknown name) from 2017-12-20 on."""
    return ops.archive_scan(Tables(spark, root).waveforms, ["SCOPE.A0:TRACE", "NO.SUCH:NAME"], DAY_T1, None)


ARCHIVE_SCAN_SQL = f"""
SELECT variable, ts_ns, v_doubles FROM (
  SELECT *, row_number() OVER (PARTITION BY variable, ts_ns
    ORDER BY received_ns DESC, v_doubles DESC NULLS LAST) AS rn
  FROM waveforms WHERE variable IN ('SCOPE.A0:TRACE', 'NO.SUCH:NAME') AND ts_ns >= {sql_ns('2017-12-20 00:00')})
WHERE rn = 1
"""


def tiered_scan(spark: SparkSession, root: str) -> DataFrame:
    """BCT.% from both stores, long-term first, on 2017-12-20."""
    return ops.tiered_scan(Tables(spark, root).readings, "all", "BCT.%", DAY_T1, DAY_T2)


TIERED_SCAN_SQL = f"""
SELECT variable, ts_ns, tier, v_double, v_long, v_text FROM (
  SELECT *, row_number() OVER (PARTITION BY variable, ts_ns ORDER BY
    CASE tier WHEN 'LDB' THEN 0 WHEN 'MDB' THEN 1 ELSE 2 END,
    received_ns DESC, v_double DESC NULLS LAST, v_long DESC NULLS LAST, v_text DESC NULLS LAST) AS rn
  FROM readings WHERE variable LIKE 'BCT.%' AND tier IN ('LDB', 'MDB')
    AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-21 00:00')})
WHERE rn = 1
"""


def entity_scan(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition records of SR.% devices over the whole span."""
    t = Tables(spark, root)
    return ops.entity_scan(t.device_entities, t.device_records, {"property": "Acquisition"}, {"device": "SR.%"},
                           SPAN_T1, SPAN_T2)


ENTITY_SCAN_SQL = f"""
SELECT r.entity_id, e.keys['device'] AS device, r.ts_ns, r.cycle_ns, r.selector, r.reading, r.raw.elements AS elements
FROM device_records r JOIN device_entities e USING (entity_id)
WHERE e.keys['property'] = 'Acquisition' AND e.keys['device'] LIKE 'SR.%'
  AND r.ts_ns BETWEEN {sql_ns('2017-12-11 00:00')} AND {sql_ns('2018-01-22 00:00')}
"""


def device_field_scan(spark: SparkSession, root: str) -> DataFrame:
    """Non-null reading and vector of every device/Samples entity."""
    t = Tables(spark, root)
    return ops.device_field_scan(t.device_entities, t.device_records, "Samples", ("reading", "raw"))


DEVICE_FIELD_SCAN_SQL = """
SELECT e.keys['device'] || '/' || e.keys['property'] AS parameter, r.ts_ns, r.reading, r.raw.elements AS elements
FROM device_records r JOIN device_entities e USING (entity_id)
WHERE e.keys['device'] IS NOT NULL AND e.keys['property'] = 'Samples'
  AND r.reading IS NOT NULL AND r.raw IS NOT NULL
"""


def timestamps_only(spark: SparkSession, root: str) -> DataFrame:
    """Stored sample times of intensity and energy over two days."""
    return ops.timestamps_only(Tables(spark, root).readings, [INTENSITY, ENERGY], DAY_T1, to_ns("2017-12-22 00:00"))


TIMESTAMPS_ONLY_SQL = f"""
SELECT DISTINCT variable, ts_ns FROM readings
WHERE variable IN ('{INTENSITY}', '{ENERGY}')
  AND ts_ns BETWEEN {sql_ns('2017-12-20 00:00')} AND {sql_ns('2017-12-22 00:00')}
"""


def last_before(spark: SparkSession, root: str) -> DataFrame:
    """Latest RING.% samples at or before 2018-01-01 00:00 UTC."""
    return ops.last_before(Tables(spark, root).readings, "RING.%", to_ns("2018-01-01 00:00"), NS_365_DAYS)


LAST_BEFORE_SQL = f"""
WITH {SAMPLES_SQL}
SELECT variable, ts_ns, v_double, v_long, v_text FROM (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY ts_ns DESC) AS r FROM samples
  WHERE variable LIKE 'RING.%' AND ts_ns <= {sql_ns('2018-01-01 00:00')}
    AND ts_ns > {sql_ns('2018-01-01 00:00')} - {NS_365_DAYS})
WHERE r = 1
"""


def next_after(spark: SparkSession, root: str) -> DataFrame:
    """Earliest RING.% samples strictly after 2018-01-01 00:00 UTC."""
    return ops.next_after(Tables(spark, root).readings, "RING.%", to_ns("2018-01-01 00:00"), NS_365_DAYS)


NEXT_AFTER_SQL = f"""
WITH {SAMPLES_SQL}
SELECT variable, ts_ns, v_double, v_long, v_text FROM (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY ts_ns ASC) AS r FROM samples
  WHERE variable LIKE 'RING.%' AND ts_ns > {sql_ns('2018-01-01 00:00')}
    AND ts_ns <= {sql_ns('2018-01-01 00:00')} + {NS_365_DAYS})
WHERE r = 1
"""


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Records at each entity's ten newest acquisition times."""
    return ops.latest_records(Tables(spark, root).device_records, 10)


LATEST_RECORDS_SQL = """
SELECT entity_id, rank, ts_ns, cycle_ns, selector, reading FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY entity_id ORDER BY ts_ns DESC) AS INTEGER) AS rank
  FROM device_records) WHERE rank <= 10
"""


def sorted_series(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric variable packed per UTC day into sorted time and value arrays."""
    return ops.sorted_series(Tables(spark, root).readings)


SORTED_SERIES_SQL = f"""
WITH {SAMPLES_SQL},
v AS (SELECT variable, ts_ns, coalesce(v_double, CAST(v_long AS DOUBLE)) AS value FROM samples)
SELECT variable, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day,
  CAST(count(*) AS INTEGER) AS n, list(ts_ns ORDER BY ts_ns) AS ts, list(value ORDER BY ts_ns) AS values
FROM v WHERE value IS NOT NULL GROUP BY variable, day
"""
