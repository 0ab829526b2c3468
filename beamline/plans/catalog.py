"""Catalog, tree, entity and cycle search jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamline.operators import catalog as ops
from beamline.plans.common import sql_ns
from beamline.sources.tables import Tables


def search_variables(spark: SparkSession, root: str) -> DataFrame:
    """Catalog names matching '%:CURRENT%' or listed exactly."""
    return ops.search_variables(Tables(spark, root).signal_catalog, "%:CURRENT%", ["RING.ENERGY:E_GEV", "NO.SUCH:NAME"])


SEARCH_VARIABLES_SQL = """
SELECT variable, CASE WHEN variable LIKE '%:CURRENT%' THEN 'pattern' ELSE 'list' END AS by
FROM signal_catalog
WHERE variable LIKE '%:CURRENT%' OR variable IN ('RING.ENERGY:E_GEV', 'NO.SUCH:NAME')
"""


def search_in_system(spark: SparkSession, root: str) -> DataFrame:
    """Sorted INSTR names containing 'B1'."""
    return ops.search_in_system(Tables(spark, root).signal_catalog, "INSTR", "%B1%")


SEARCH_IN_SYSTEM_SQL = """
SELECT variable, CAST(row_number() OVER (ORDER BY variable) AS INTEGER) AS rank
FROM signal_catalog WHERE system = 'INSTR' AND variable LIKE '%B1%'
"""


def search_regex(spark: SparkSession, root: str) -> DataFrame:
    """Names matched by a mixed list of exact names and case-blind regexes."""
    return ops.search_regex(Tables(spark, root).signal_catalog, r"BCT.RING.B1:INTENSITY,/bsrt\.b1:(lsf|beta)_h, /scope")


SEARCH_REGEX_SQL = r"""
SELECT variable, n_items FROM (
  SELECT variable,
    CAST((variable = 'BCT.RING.B1:INTENSITY')::INT
       + regexp_matches(variable, 'bsrt\.b1:(lsf|beta)_h', 'i')::INT
       + regexp_matches(variable, 'scope', 'i')::INT AS INTEGER) AS n_items
  FROM signal_catalog) WHERE n_items > 0
"""


def stored_variables(spark: SparkSession, root: str) -> DataFrame:
    """Stored names matching '%b1:%' ignoring case, with row counts."""
    t = Tables(spark, root)
    return ops.stored_variables([t.readings, t.waveforms], "%b1:%", ignore_case=True)


STORED_VARIABLES_SQL = """
SELECT variable, count(*) AS n_rows FROM (
  SELECT variable FROM readings UNION ALL SELECT variable FROM waveforms)
WHERE lower(variable) LIKE '%b1:%' GROUP BY variable
"""


def describe_variables(spark: SparkSession, root: str) -> DataFrame:
    """Description, unit, type and system of the BSRT variables."""
    return ops.describe_variables(Tables(spark, root).signal_catalog, "BSRT.%")


DESCRIBE_VARIABLES_SQL = """
SELECT variable, description, unit, datatype, system FROM signal_catalog WHERE variable LIKE 'BSRT.%'
"""


def vector_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every label version of every catalog variable, in long form."""
    t = Tables(spark, root)
    return ops.vector_labels(t.label_versions, t.signal_catalog, "%")


VECTOR_LABELS_SQL = """
SELECT l.variable, l.ts_ns, CAST(u.pos - 1 AS INTEGER) AS position, u.label
FROM label_versions l
CROSS JOIN LATERAL (SELECT unnest(l.labels) AS label, unnest(generate_series(1, len(l.labels))) AS pos) u
WHERE l.variable IN (SELECT variable FROM signal_catalog WHERE variable LIKE '%')
"""


def hierarchy_children(spark: SparkSession, root: str) -> DataFrame:
    """Every tree node below the root with its cleaned name and depth."""
    return ops.hierarchy_children(Tables(spark, root).tree_nodes)


HIERARCHY_CHILDREN_SQL = r"""
WITH RECURSIVE d(path, depth) AS (
  SELECT path, 0 FROM tree_nodes WHERE parent_path IS NULL
  UNION ALL
  SELECT t.path, d.depth + 1 FROM tree_nodes t JOIN d ON t.parent_path = d.path
)
SELECT t.path, t.parent_path, t.name,
  CASE WHEN regexp_matches(translate(t.name, ' -;></:.', '________'), '^[0-9]')
       THEN '_' || translate(t.name, ' -;></:.', '________')
       ELSE translate(t.name, ' -;></:.', '________') END AS clean_name,
  CAST(d.depth AS INTEGER) AS depth
FROM tree_nodes t LEFT JOIN d USING (path) WHERE t.parent_path IS NOT NULL
"""


def hierarchy_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables attached to each node, flagged when unknown to the catalog."""
    t = Tables(spark, root)
    return ops.hierarchy_variables(t.tree_nodes, t.signal_catalog)


HIERARCHY_VARIABLES_SQL = """
SELECT DISTINCT n.path, n.variable, n.variable IN (SELECT variable FROM signal_catalog) AS in_catalog
FROM (SELECT path, unnest(variables) AS variable FROM tree_nodes) n WHERE n.variable IS NOT NULL
"""


def subtree_usage(spark: SparkSession, root: str) -> DataFrame:
    """Variables and stored samples at or below every node of the tree."""
    t = Tables(spark, root)
    return ops.subtree_usage(t.tree_nodes, [t.readings, t.waveforms])


SUBTREE_USAGE_SQL = """
WITH RECURSIVE branch(path, top) AS (
  SELECT path, path FROM tree_nodes UNION
  SELECT c.path, b.top FROM branch b JOIN tree_nodes c ON c.parent_path = b.path),
attached AS (SELECT DISTINCT path, variable FROM (SELECT path, unnest(variables) AS variable FROM tree_nodes) WHERE variable IS NOT NULL),
sizes AS (SELECT variable, count(*) AS n, max(ts_ns) AS last_ns
  FROM (SELECT variable, ts_ns FROM readings UNION SELECT variable, ts_ns FROM waveforms) GROUP BY variable),
held AS (SELECT DISTINCT b.top, a.variable FROM branch b JOIN attached a USING (path)),
usage AS (SELECT top, count(*) AS n_variables, count(n) AS n_stored, sum(n) AS n_samples, max(last_ns) AS last_ns
  FROM held LEFT JOIN sizes USING (variable) GROUP BY top)
SELECT top AS path, count(*) AS n_nodes, coalesce(any_value(n_variables), 0) AS n_variables, coalesce(any_value(n_stored), 0) AS n_stored,
  CAST(coalesce(any_value(n_samples), 0) AS BIGINT) AS n_samples, any_value(last_ns) AS last_ns
FROM branch LEFT JOIN usage USING (top) GROUP BY top
"""


def search_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities with a key value containing 'BPM'."""
    return ops.search_entities(Tables(spark, root).device_entities, "%BPM%")


SEARCH_ENTITIES_SQL = """
SELECT entity_id, system, keys['device'] AS device, keys['property'] AS property,
       keys['variable_name'] AS variable_name
FROM device_entities WHERE len(list_filter(map_values(keys), lambda v: v LIKE '%BPM%')) > 0
"""


def search_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct device/property pairs of entities with a key value starting 'SR.'."""
    return ops.search_devices(Tables(spark, root).device_entities, "SR.%")


SEARCH_DEVICES_SQL = """
SELECT keys['device'] AS device, keys['property'] AS property, count(*) AS n_entities
FROM device_entities
WHERE len(list_filter(map_values(keys), lambda v: v LIKE 'SR.%')) > 0 AND keys['device'] IS NOT NULL
GROUP BY 1, 2
"""


def search_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycle names like 'PSR:CYC_%:U1' occurring on 2017-12-15."""
    from beamline.functions.times import to_ns

    return ops.search_cycles(Tables(spark, root).cycle_marks, "PSR:CYC_%:U1",
                             to_ns("2017-12-15 00:00"), to_ns("2017-12-16 00:00"))


SEARCH_CYCLES_SQL = f"""
SELECT name, count(DISTINCT ts_ns) AS n_marks, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns
FROM cycle_marks
WHERE name LIKE 'PSR:CYC_%:U1' AND ts_ns BETWEEN {sql_ns('2017-12-15 00:00')} AND {sql_ns('2017-12-16 00:00')}
GROUP BY name
"""


def labelled_element_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of every element of every numeric vector variable under its label version."""
    t = Tables(spark, root)
    latest = t.waveforms.groupBy("variable", "ts_ns").agg(
        F.max_by(F.coalesce(F.col("v_doubles"), F.col("v_longs").cast("array<double>")),
                 F.struct("received_ns", F.coalesce(F.col("v_doubles"), F.col("v_longs").cast("array<double>")))).alias("value")
    ).filter(F.col("value").isNotNull())
    return ops.labelled_element_stats(latest, t.label_versions).select(
        "variable", "version_ns", "position", "label", "n", "mean"
    )


LABELLED_ELEMENT_STATS_SQL = """
WITH w AS (SELECT variable, ts_ns, coalesce(v_doubles, CAST(v_longs AS DOUBLE[])) AS value, received_ns FROM waveforms),
latest AS (SELECT variable, ts_ns, value FROM (SELECT *, row_number() OVER (PARTITION BY variable, ts_ns
    ORDER BY received_ns DESC, value DESC NULLS LAST) AS rn FROM w) WHERE rn = 1 AND value IS NOT NULL),
versions AS (SELECT variable, ts_ns AS version_ns, max(labels) AS labels FROM label_versions GROUP BY 1, 2),
tagged AS (SELECT l.variable, l.value, v.version_ns, v.labels FROM latest l
  ASOF LEFT JOIN versions v ON l.variable = v.variable AND v.version_ns <= l.ts_ns),
elems AS (SELECT variable, version_ns, labels, unnest(value) AS x, CAST(unnest(range(len(value))) AS INTEGER) AS position FROM tagged)
SELECT variable, version_ns, position, any_value(labels[position + 1]) AS label, count(*) AS n, avg(x) AS mean
FROM elems WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY variable, version_ns, position
"""
