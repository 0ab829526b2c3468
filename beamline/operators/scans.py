"""Range, point and typed reads of the feeds.

Name and time predicates are plain comparisons of bare columns with
literals, so they reach the Parquet scan (row-group pruning) before any
shuffle.  De-duplication runs only on what survives them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import ns_to_day
from beamline.operators.joins import checked_broadcast
from beamline.operators.samples import (
    SAMPLE_COLUMNS,
    dedup_samples,
    in_window,
    is_number,
    latest_rows,
    name_selector,
    numeric_value,
    select_samples,
    winner_order,
)

NS_PER_YEAR_365 = 365 * 86400 * 1_000_000_000


def range_scan(readings: DataFrame, names: str | Sequence[str] | None, t1: int | None, t2: int | None) -> DataFrame:
    """Samples of the selected names with t1 <= ts_ns <= t2 (either bound may be open)."""
    return select_samples(readings, names, t1, t2).select(*SAMPLE_COLUMNS)


def system_scan(readings: DataFrame, catalog: DataFrame, system: str, pattern: str, t1: int, t2: int) -> DataFrame:
    """Numeric samples of the NUMERIC catalog variables of one system; null and NaN dropped."""
    names = catalog.filter(
        (F.col("system") == F.lit(system)) & (F.col("datatype") == "NUMERIC") & F.col("variable").like(pattern)
    ).select("variable")
    window = readings.filter(in_window(t1, t2)).join(checked_broadcast(names), "variable", "left_semi")
    return (
        dedup_samples(window)
        .select("variable", "ts_ns", numeric_value().alias("value"))
        .filter(is_number(F.col("value")))
    )


def typed_scan(waveforms: DataFrame, catalog: DataFrame, datatype: str, t1: int, t2: int) -> DataFrame:
    """Vector samples of variables of one catalog type, elements as double, rows as stored."""
    names = catalog.filter(F.col("datatype") == F.lit(datatype)).select("variable")
    value = F.coalesce(F.col("v_doubles"), F.col("v_longs").cast("array<double>"))
    return (
        waveforms.filter(in_window(t1, t2))
        .join(checked_broadcast(names), "variable", "left_semi")
        .select("variable", "ts_ns", "received_ns", value.alias("value"))
        .withColumn("n_elements", F.when(F.col("value").isNotNull(), F.size("value")).cast("int"))
    )


SERIES_TYPES = {
    "v_double": "NUMERIC", "v_long": "NUMERIC", "v_text": "TEXTUAL", "v_doubles": "VECTORNUMERIC",
    "v_longs": "VECTORNUMERIC", "v_texts": "VECTORSTRING", "v_matrix": "MATRIXNUMERIC",
}
MARKER_TYPE = "FUNDAMENTAL"


def typed_series(feeds: Sequence[DataFrame], catalog: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of all catalogued series, each value in the column of its type, and cycle marks as markers.

    A value in a column of another type than the catalog's is left out and
    makes ``type_ok`` false.  Rows stay as stored, repeats included.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    typed = rows.join(checked_broadcast(catalog.select("variable", "datatype")), "variable")
    own = {c: F.col("datatype") == t for c, t in SERIES_TYPES.items()}
    strange = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~is_own for c, is_own in own.items()])
    values = [F.when(is_own, F.col(c)).alias(c) for c, is_own in own.items()]
    series = typed.select("variable", "ts_ns", "datatype", *values, F.lit(None).cast("boolean").alias("v_mark"), (~strange).alias("type_ok"))
    markers = marks.select(
        F.col("name").alias("variable"), "ts_ns", F.lit(MARKER_TYPE).alias("datatype"), F.lit(True).alias("v_mark"), F.lit(True).alias("type_ok")
    )
    return series.unionByName(markers, allowMissingColumns=True)


def latest_arrays(waveforms: DataFrame, keys: Sequence[str] = ("variable", "ts_ns"), array_col: str = "v_doubles") -> DataFrame:
    """One waveform row per key: greatest received_ns, then greatest array (nulls lowest)."""
    order = [F.col("received_ns").desc(), F.col(array_col).desc_nulls_last()]
    return latest_rows(waveforms, keys, order)


def archive_scan(waveforms: DataFrame, names: Sequence[str], t1: int | None = None, t2: int | None = None) -> DataFrame:
    """Array samples of exactly named variables with optional bounds; unknown names give nothing."""
    rows = waveforms.filter(F.col("variable").isin(list(names)) & in_window(t1, t2))
    return latest_arrays(rows).select("variable", "ts_ns", "v_doubles")


def tiered_scan(readings: DataFrame, source: str, pattern: str | Sequence[str], t1: int, t2: int) -> DataFrame:
    """Reads the long-term store, the short-term store or both ('all', LDB first).

    Within a store the usual winning row; across stores the first listed
    store holding the key wins.
    """
    stores = ["LDB", "MDB"] if source.lower() == "all" else [s.strip().upper() for s in source.split(",")]
    priority = F.lit(len(stores))
    for rank, store in reversed(list(enumerate(stores))):
        priority = F.when(F.col("tier") == F.lit(store), F.lit(rank)).otherwise(priority)
    rows = readings.filter(name_selector(pattern) & in_window(t1, t2) & F.col("tier").isin(stores))
    order = [priority.asc()] + winner_order(())
    return latest_rows(rows, ["variable", "ts_ns"], order).select(
        "variable", "ts_ns", "tier", "v_double", "v_long", "v_text"
    )


def timestamps_only(readings: DataFrame, names: str | Sequence[str], t1: int, t2: int) -> DataFrame:
    """Distinct stored sample times of the selected names, values ignored."""
    return readings.filter(name_selector(names) & in_window(t1, t2)).select("variable", "ts_ns").distinct()


def last_before(readings: DataFrame, names: str | Sequence[str], t: int, horizon_ns: int = NS_PER_YEAR_365) -> DataFrame:
    """Per variable, the sample with the greatest ts_ns in (t - horizon, t]."""
    rows = readings.filter(name_selector(names) & (F.col("ts_ns") > F.lit(t - horizon_ns)) & (F.col("ts_ns") <= F.lit(t)))
    samples = dedup_samples(rows)
    return latest_rows(samples, ["variable"], [F.col("ts_ns").desc()]).select(*SAMPLE_COLUMNS)


def next_after(readings: DataFrame, names: str | Sequence[str], t: int, horizon_ns: int = NS_PER_YEAR_365) -> DataFrame:
    """Per variable, the sample with the least ts_ns in (t, t + horizon]."""
    rows = readings.filter(name_selector(names) & (F.col("ts_ns") > F.lit(t)) & (F.col("ts_ns") <= F.lit(t + horizon_ns)))
    samples = dedup_samples(rows)
    return latest_rows(samples, ["variable"], [F.col("ts_ns").asc()]).select(*SAMPLE_COLUMNS)


def sorted_series(readings: DataFrame, names: str | Sequence[str] | None = None) -> DataFrame:
    """Numeric samples packed per variable and UTC day into time-sorted arrays.

    Packing per day bounds each array by a day of one variable, however long
    the series.  NaN is kept; null values are dropped.
    """
    samples = (
        select_samples(readings, names)
        .select("variable", "ts_ns", numeric_value().alias("value"))
        .filter(F.col("value").isNotNull())
        .withColumn("day", ns_to_day(F.col("ts_ns")))
    )
    packed = samples.groupBy("variable", "day").agg(F.sort_array(F.collect_list(F.struct("ts_ns", "value"))).alias("p"))
    return packed.select(
        "variable", "day", F.size("p").cast("int").alias("n"),
        F.col("p.ts_ns").alias("ts"), F.col("p.value").alias("values"),
    )


def entity_records(entities: DataFrame, records: DataFrame, exact: dict[str, str] | None = None,
                   like: dict[str, str] | None = None) -> DataFrame:
    """Records of entities whose keys equal ``exact`` values and match ``like`` patterns.

    The selected entities are a small broadcast side, so a hot entity's
    records never converge on one task.
    """
    cond = F.lit(True)
    for key, value in (exact or {}).items():
        cond = cond & (F.col("keys").getItem(key) == F.lit(value))
    for key, pattern in (like or {}).items():
        cond = cond & F.col("keys").getItem(key).like(pattern)
    chosen = entities.filter(cond).select("entity_id", F.col("keys").alias("_keys"))
    return records.join(checked_broadcast(chosen), "entity_id")


def entity_scan(entities: DataFrame, records: DataFrame, exact: dict[str, str], like: dict[str, str],
                t1: int, t2: int) -> DataFrame:
    """Records of the selected entities in [t1, t2], repeats kept."""
    rows = entity_records(entities, records.filter(in_window(t1, t2)), exact, like)
    return rows.select(
        "entity_id", F.col("_keys").getItem("device").alias("device"), "ts_ns", "cycle_ns", "selector",
        "reading", F.col("raw.elements").alias("elements"),
    )


def device_field_scan(entities: DataFrame, records: DataFrame, property_name: str,
                      fields: Sequence[str] = ("reading", "raw")) -> DataFrame:
    """Non-null chosen fields of device/property entities, vector struct unwrapped."""
    chosen = entities.filter(
        F.col("keys").getItem("device").isNotNull() & (F.col("keys").getItem("property") == F.lit(property_name))
    )
    rows = entity_records(chosen, records)
    for field in fields:
        rows = rows.filter(F.col(field).isNotNull())
    parameter = F.concat(F.col("_keys").getItem("device"), F.lit("/"), F.col("_keys").getItem("property"))
    out = [parameter.alias("parameter"), "ts_ns"]
    for field in fields:
        out.append(F.col("raw.elements").alias("elements") if field == "raw" else F.col(field))
    return rows.select(*out)


def latest_records(records: DataFrame, k: int = 10) -> DataFrame:
    """Per entity, every record among its k newest distinct acquisition times.

    ``dense_rank() <= k`` lets Spark cut each entity to its top k before the
    shuffle, so a heavily skewed entity ships at most k times per task.
    """
    w = Window.partitionBy("entity_id").orderBy(F.col("ts_ns").desc())
    return (
        records.withColumn("rank", F.dense_rank().over(w))
        .filter(F.col("rank") <= k)
        .select("entity_id", F.col("rank").cast("int").alias("rank"), "ts_ns", "cycle_ns", "selector", "reading")
    )
