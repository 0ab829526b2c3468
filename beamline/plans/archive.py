"""Archive ingest, maintenance and streaming jobs over a folder of tables.

Each job builds its own archive in a fresh folder under the session's
shared checkpoint folder and returns what it reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamline.functions.times import NS_PER_HOUR, to_ns
from beamline.plans.common import INTENSITY, NUMERIC_SQL, SAMPLES_SQL
from beamline.plans.exports import EXPORT_LINES_SQL
from beamline.session import new_work_dir
from beamline.sources import exports
from beamline.sources.archive import Archive
from beamline.sources.tables import Tables
from beamline.streaming import ingest as streaming
from beamline.streaming import rollup

PURGE_CUTOFF_NS = to_ns("2018-01-10 00:00")


def _ingested(spark: SparkSession, root: str) -> Archive:
    t = Tables(spark, root)
    archive = Archive(new_work_dir(spark, "archive"))
    archive.ingest(spark, t.readings, t.signal_catalog, batch_id="full")
    return archive


def ingest_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole scalar feed loaded into a fresh archive, bad rows quarantined."""
    return _ingested(spark, root).read(spark)


_GOOD_SQL = """
good AS (SELECT r.* FROM readings r JOIN signal_catalog c USING (variable) WHERE c.datatype IN ('NUMERIC', 'TEXTUAL')),
arch AS (SELECT variable, ts_ns, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day, v_double, v_long, v_text, received_ns, tier
  FROM (SELECT *, row_number() OVER (PARTITION BY variable, ts_ns ORDER BY received_ns DESC, v_double DESC NULLS LAST,
      v_long DESC NULLS LAST, v_text DESC NULLS LAST, tier DESC NULLS LAST) AS rn FROM good) WHERE rn = 1)"""

INGEST_ARCHIVE_SQL = f"WITH {_GOOD_SQL} SELECT * FROM arch"


def stream_ingest_archive(spark: SparkSession, root: str) -> DataFrame:
    """The scalar feed read as a stream and mirrored into a fresh archive."""
    archive = Archive(new_work_dir(spark, "archive"))
    work = new_work_dir(spark, "stream-ingest")
    stream = streaming.table_stream(spark, root)
    query = streaming.stream_ingest(stream, Tables(spark, root).signal_catalog, archive, f"{work}/checkpoint")
    query.awaitTermination()
    return archive.read(spark)


STREAM_INGEST_ARCHIVE_SQL = INGEST_ARCHIVE_SQL


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """A fresh archive compacted into sorted files of at most 16 MiB."""
    archive = _ingested(spark, root)
    archive.compact(spark)
    return archive.read(spark)


ARCHIVE_COMPACTION_SQL = INGEST_ARCHIVE_SQL


def delete_variable(spark: SparkSession, root: str) -> DataFrame:
    """A fresh archive with the beam intensity removed."""
    archive = _ingested(spark, root)
    archive.delete_variable(spark, INTENSITY)
    return archive.read(spark)


DELETE_VARIABLE_SQL = f"WITH {_GOOD_SQL} SELECT * FROM arch WHERE variable <> '{INTENSITY}'"


def purge_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Replaced versions kept after purging those deleted before 2018-01-10."""
    archive = _ingested(spark, root)
    archive.purge(spark, PURGE_CUTOFF_NS)
    return archive.deleted_versions(spark)


PURGE_DELETED_SQL = f"""
WITH good AS (SELECT r.* FROM readings r JOIN signal_catalog c USING (variable) WHERE c.datatype IN ('NUMERIC', 'TEXTUAL')),
v AS (SELECT *, lead(received_ns) OVER (PARTITION BY variable, ts_ns ORDER BY received_ns ASC, v_double ASC NULLS FIRST,
    v_long ASC NULLS FIRST, v_text ASC NULLS FIRST, tier ASC NULLS FIRST) AS deleted_ns FROM good)
SELECT variable, ts_ns, received_ns, v_double, v_long, v_text, tier, deleted_ns FROM v
WHERE deleted_ns >= {PURGE_CUTOFF_NS}
"""


def checksum_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recorded and recomputed digests of every variable and day of a fresh archive."""
    return _ingested(spark, root).audit(spark)


def stream_arrival_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Arrival counts and delays per variable and arrival hour, computed by a streaming aggregate."""
    work = new_work_dir(spark, "arrivals")
    stream = streaming.table_stream(spark, root)
    query = streaming.monitor_arrivals(stream, f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return streaming.read_monitor(spark, f"{work}/output")


STREAM_ARRIVAL_MONITOR_SQL = f"""
SELECT variable, (received_ns // {NS_PER_HOUR}) * {NS_PER_HOUR} AS window_ns, count(*) AS n_rows,
  count(*) FILTER (WHERE received_ns - ts_ns > {NS_PER_HOUR}) AS n_late, max(received_ns - ts_ns) / 1e9 AS max_delay_s
FROM readings GROUP BY 1, 2
"""


def stream_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every variable, kept by a streaming query over the scalar feed."""
    work = new_work_dir(spark, "latest-values")
    streaming.keep_latest_values(streaming.table_stream(spark, root), f"{work}/output", f"{work}/checkpoint").awaitTermination()
    return streaming.read_latest_values(spark, f"{work}/output")


STREAM_LATEST_VALUES_SQL = """
SELECT variable, ts_ns, received_ns, v_double, v_long, v_text FROM (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY ts_ns DESC, received_ns DESC, v_double DESC NULLS LAST,
    v_long DESC NULLS LAST, v_text DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1
"""


def stream_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and extremes of every numeric signal by UTC hour, kept by a streaming query over the scalar feed."""
    work = new_work_dir(spark, "hourly-rollup")
    rollup.keep_hourly(streaming.table_stream(spark, root), f"{work}/output", f"{work}/checkpoint").awaitTermination()
    return rollup.read_hourly(spark, f"{work}/output")


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {SAMPLES_SQL}, {NUMERIC_SQL}
SELECT variable, (ts_ns // {NS_PER_HOUR}) * {NS_PER_HOUR} AS hour_ns, count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM numeric GROUP BY ALL
"""


def backfill_archive(spark: SparkSession, root: str) -> DataFrame:
    """A fresh archive with the samples of all text exports merged over it, and where each sample came from."""
    archive, t = _ingested(spark, root), Tables(spark, root)
    records, _ = exports.write_exports(t.export_texts, f"{new_work_dir(spark, 'exports')}/lines", "Europe/Zurich")
    archive.backfill(spark, records, t.signal_catalog)
    return archive.read_backfilled(spark)


BACKFILL_ARCHIVE_SQL = f"""
WITH {_GOOD_SQL}, {EXPORT_LINES_SQL},
x AS (SELECT variable, ts_ns, vals[1] AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY variable, ts_ns ORDER BY file_name DESC, line_no DESC) AS rn
  FROM parsed JOIN signal_catalog USING (variable) WHERE datatype = 'NUMERIC' AND len(vals) = 1 AND ts_ns IS NOT NULL) WHERE rn = 1)
SELECT variable, ts_ns, CASE WHEN x.value IS NULL THEN a.v_double ELSE x.value END AS v_double,
  CASE WHEN x.value IS NULL THEN a.v_long END AS v_long, CASE WHEN x.value IS NULL THEN a.v_text END AS v_text,
  CASE WHEN x.value IS NULL THEN 'feed' ELSE 'export' END AS origin, x.value IS NOT NULL AND a.day IS NOT NULL AS replaced
FROM arch a FULL JOIN x USING (variable, ts_ns)
"""
