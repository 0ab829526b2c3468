"""Text export import jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beamline.functions.times import parse_local_ns, to_ns
from beamline.session import new_work_dir
from beamline.sources import exports
from beamline.sources.tables import Tables

ZONE = "Europe/Zurich"


def import_exports(spark: SparkSession, root: str) -> DataFrame:
    """Parses every export file into one table of accepted samples and rejected lines; returns the samples."""
    out = new_work_dir(spark, "exports")
    samples, _ = exports.write_exports(Tables(spark, root).export_texts, f"{out}/lines", ZONE)
    return samples


def first_n(spark: SparkSession, root: str) -> DataFrame:
    """The first five records per variable, in file order, between 2017-12-15 and 2017-12-31."""
    samples, _ = exports.parse_exports(Tables(spark, root).export_texts, ZONE)
    kept = samples.filter(F.col("ts_ns").between(to_ns("2017-12-15 00:00"), to_ns("2017-12-31 00:00")))
    order = Window.partitionBy("variable").orderBy("file_name", "line_no")
    return (
        kept.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= 5)
        .select("variable", "file_name", "line_no", "ts_ns", "values")
    )


def read_export_many(spark: SparkSession, root: str) -> DataFrame:
    """Every variable's records across all files merged into one time-ordered series."""
    samples, _ = exports.parse_exports(Tables(spark, root).export_texts, ZONE)
    packed = samples.groupBy("variable").agg(
        F.count("*").alias("n"), F.count_distinct("file_name").alias("n_files"),
        F.array_sort(F.collect_list(F.struct("ts_ns", "file_name", "line_no", F.get(F.col("values"), 0).alias("v")))).alias("_s"),
    )
    return packed.select(
        "variable", "n", "n_files",
        F.transform("_s", lambda r: r["ts_ns"]).alias("ts"), F.transform("_s", lambda r: r["v"]).alias("values"),
    )


def cast_records(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance and numeric form of every export data line."""
    cast = exports.cast_records(exports.export_lines(Tables(spark, root).export_texts))
    return cast.select("file_name", "line_no", "ok", "is_vector", "scalar", "bad_field")


def parse_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct local time texts of the exports parsed as Zurich wall clock."""
    lines = exports.export_lines(Tables(spark, root).export_texts)
    texts = lines.filter(F.col("time_format") == "local").select(F.col("time_text").alias("text")).distinct()
    return texts.select("text", parse_local_ns(F.col("text"), ZONE).alias("ts_ns"))


_NUMBER = exports.NUMBER_PATTERN
_LOCAL = r"^(\d{4}-\d{2}-\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?(?:\.(\d{1,9}))?)?$"


def _local_ns_sql(text: str, zone: str) -> str:
    parts = {k: f"regexp_extract({text}, '{_LOCAL}', {i})" for i, k in enumerate(("d", "h", "m", "s", "f"), 1)}
    hms = " || ':' || ".join(f"coalesce(nullif({parts[k]}, ''), '00')" for k in ("h", "m", "s"))
    wall = f"try_strptime({parts['d']} || ' ' || {hms}, '%Y-%m-%d %H:%M:%S')"
    frac = f"CASE WHEN {parts['f']} = '' THEN 0 ELSE CAST(rpad({parts['f']}, 9, '0') AS BIGINT) END"
    return (f"CASE WHEN regexp_matches({text}, '{_LOCAL}') AND {wall} IS NOT NULL "
            f"THEN epoch_ns(timezone('{zone}', {wall})) + {frac} END")


# Lines of every file with the running section state, as the export format defines it.
EXPORT_LINES_SQL = rf"""
lines AS (
  SELECT file_name, CAST(i AS INTEGER) AS line_no, regexp_replace(l, '\r$', '') AS line FROM (
    SELECT file_name, unnest(string_split(body, chr(10))) AS l,
      unnest(range(1, len(string_split(body, chr(10))) + 1)) AS i FROM export_texts)
),
k AS (SELECT *, CASE WHEN starts_with(line, 'VARIABLE') THEN 'V' WHEN starts_with(line, 'Timestamp') THEN 'T'
    WHEN line = '' THEN 'E' END AS kind FROM lines),
s AS (SELECT *, last_value(kind IGNORE NULLS) OVER w AS ctl,
    last_value(CASE WHEN kind = 'T' THEN CASE WHEN contains(line, 'UNIX Format') THEN 'unix'
      WHEN contains(line, 'LOCAL_TIME') THEN 'local' WHEN contains(line, 'UTC_TIME') THEN 'utc' ELSE 'local' END END
      IGNORE NULLS) OVER w AS fmt,
    last_value(CASE WHEN kind = 'V' THEN regexp_extract(line, '^\S*\s+(\S+)', 1) END IGNORE NULLS) OVER w AS variable
  FROM k WINDOW w AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT file_name, line_no, variable, fmt,
    list_transform(string_split(line, CASE WHEN suffix(file_name, '.tsv') THEN chr(9) ELSE ',' END),
      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM s WHERE kind IS NULL AND ctl = 'T'),
e AS (SELECT file_name, line_no, variable, fmt, f[1] AS time_text, f[2:] AS fields,
    len(list_filter(f[2:], lambda x: NOT regexp_matches(x, '{_NUMBER}'))) = 0 AS ok,
    list_filter(f[2:], lambda x: NOT regexp_matches(x, '{_NUMBER}'))[1] AS bad_field
  FROM d),
parsed AS (SELECT file_name, line_no, variable,
    CASE WHEN fmt = 'unix' THEN CAST(floor(TRY_CAST(time_text AS DECIMAL(38, 6)) * 1000000) AS BIGINT)
         WHEN fmt = 'utc' THEN {_local_ns_sql('time_text', 'UTC')}
         ELSE {_local_ns_sql('time_text', ZONE)} END AS ts_ns,
    list_transform(fields, lambda x: CAST(x AS DOUBLE)) AS vals
  FROM e WHERE ok)"""

IMPORT_EXPORTS_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT file_name, line_no, variable, ts_ns, CASE WHEN len(vals) = 1 THEN vals[1] END AS value,
  CAST(len(vals) AS INTEGER) AS n_values, vals AS values FROM parsed
"""

FIRST_N_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT variable, file_name, line_no, ts_ns, vals AS values FROM (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY file_name, line_no) AS r FROM parsed
  WHERE ts_ns BETWEEN epoch_ns(TIMESTAMP '2017-12-15 00:00:00') AND epoch_ns(TIMESTAMP '2017-12-31 00:00:00'))
WHERE r <= 5
"""

READ_EXPORT_MANY_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT variable, count(*) AS n, count(DISTINCT file_name) AS n_files,
  list(ts_ns ORDER BY ts_ns, file_name, line_no) AS ts, list(vals[1] ORDER BY ts_ns, file_name, line_no) AS values
FROM parsed GROUP BY variable
"""

CAST_RECORDS_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT file_name, line_no, ok, CASE WHEN ok THEN len(fields) > 1 END AS is_vector,
  CASE WHEN ok AND len(fields) = 1 THEN CAST(fields[1] AS DOUBLE) END AS scalar,
  CASE WHEN NOT ok THEN bad_field END AS bad_field
FROM e
"""

PARSE_LOCAL_TIME_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT text, {_local_ns_sql('text', ZONE)} AS ts_ns FROM (SELECT DISTINCT time_text AS text FROM e WHERE fmt = 'local')
"""
