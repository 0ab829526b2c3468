"""Device entity reports: records grouped by machine cycle and by day.

Records of a busy entity are pre-aggregated per task before any shuffle;
entity identity comes from the small entity table through a checked
broadcast join, applied after aggregation so it touches one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.functions.times import ns_to_day
from beamline.operators.joins import checked_broadcast


def cycle_device_summary(records: DataFrame, cycles: DataFrame, entities: DataFrame) -> DataFrame:
    """Per (cycle name, system): records stamped at that cycle, distinct entities, mean reading.

    Repeated cycle marks count once.  Records are first reduced per
    ``(cycle_ns, entity_id)`` (count and reading sums), so the cycle join
    sees one row per entity and cycle time rather than every record.
    """
    marks = cycles.select("name", F.col("ts_ns").alias("cycle_ns")).distinct()
    per_entity = records.filter(F.col("cycle_ns").isNotNull()).groupBy("cycle_ns", "entity_id").agg(
        F.count("*").alias("_n"), F.sum("reading").alias("_sum"), F.count("reading").alias("_cnt")
    )
    systems = checked_broadcast(entities.select("entity_id", "system"))
    joined = per_entity.join(marks, "cycle_ns").join(systems, "entity_id", "left")
    per_name_entity = joined.groupBy("name", "system", "entity_id").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt")
    )
    return per_name_entity.groupBy("name", "system").agg(
        F.sum("_n").cast("long").alias("n"), F.count("*").alias("n_entities"),
        F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("mean"),
    )


def entity_daily_stats(records: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity and UTC day: records, null readings, mean reading, distinct selectors, device identity."""
    daily = records.groupBy("entity_id", ns_to_day(F.col("ts_ns")).alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("reading").isNull()).alias("n_null"),
        F.avg("reading").alias("mean"), F.count_distinct("selector").alias("n_selectors"),
    )
    ident = entities.select("entity_id", F.col("keys")["device"].alias("device"), F.col("keys")["property"].alias("property"))
    return daily.join(checked_broadcast(ident), "entity_id", "left").select(
        "entity_id", "day", "device", "property", "n", "n_null", "mean", "n_selectors"
    )
