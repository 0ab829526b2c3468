"""Feed quality and archive reports: arrivals, repeats, tiers, catalog coverage, sketches.

All reports are grouped aggregations with map-side partial aggregation, so
a busy variable is pre-aggregated in every task before the shuffle.  Multi-
step counts (repeats, corrections) aggregate on the finest key first and
roll up, never collecting rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_HOUR, NS_PER_S, ns_to_day
from beamline.operators.asof import asof_backward
from beamline.operators.joins import checked_broadcast, dealt
from beamline.operators.samples import VALUE_COLUMNS, dedup_samples
from beamline.session import checkpoint_root

LATE_NS = NS_PER_HOUR


def _delay() -> Column:
    return F.col("received_ns") - F.col("ts_ns")


def late_arrival_report(readings: DataFrame, late_ns: int = LATE_NS) -> DataFrame:
    """Per variable and UTC day: rows, late rows, exact repeats, keys, corrected keys, greatest delay.

    Rolls up three levels: identical rows (repeat counts), then
    ``(variable, ts_ns)`` (distinct value triples, NaN equal to NaN and null
    to null as Spark groups them), then ``(variable, day)``.
    """
    cols = readings.columns
    rows = readings.groupBy(*cols).agg(F.count("*").alias("_c"))
    per_key = rows.groupBy("variable", "ts_ns").agg(
        F.sum("_c").alias("_rows"),
        F.sum(F.col("_c") - 1).alias("_reps"),
        F.sum(F.when(_delay() > late_ns, F.col("_c")).otherwise(0)).alias("_late"),
        F.max(_delay()).alias("_maxd"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("_triples"),
    )
    return per_key.groupBy("variable", ns_to_day(F.col("ts_ns")).alias("day")).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_late").cast("long").alias("n_late"),
        F.sum("_reps").cast("long").alias("n_repeats"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("_triples") > 1).alias("n_corrected"),
        (F.max("_maxd").cast("double") / F.lit(float(NS_PER_S))).alias("max_delay_s"),
    )


def tier_reconciliation(readings: DataFrame, tiers: Sequence[str] = ("LDB", "MDB")) -> DataFrame:
    """Per variable: keys in only the first store, only the second, in both, and conflicting keys.

    Each store is de-duplicated on its own; values conflict when their
    ``(v_double, v_long, v_text)`` differ, nulls equal to nulls and NaN to NaN.
    """
    a, b = tiers
    per_tier = dedup_samples(readings.filter(F.col("tier").isin(a, b)), keys=("variable", "ts_ns", "tier"))
    triple = F.struct(*VALUE_COLUMNS)
    per_key = per_tier.groupBy("variable", "ts_ns").agg(
        F.first(F.when(F.col("tier") == a, triple), ignorenulls=True).alias("_a"),
        F.first(F.when(F.col("tier") == b, triple), ignorenulls=True).alias("_b"),
    )
    has_a, has_b = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    return per_key.groupBy("variable").agg(
        F.count_if(has_a & ~has_b).alias(f"n_{a.lower()}_only"),
        F.count_if(has_b & ~has_a).alias(f"n_{b.lower()}_only"),
        F.count_if(has_a & has_b).alias("n_both"),
        F.count_if(has_a & has_b & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("n_conflicts"),
    )


def catalog_coverage(readings: DataFrame, waveforms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every name fed or catalogued: catalog presence and type, row counts per feed, type check.

    One union of narrow rows and one grouped aggregation, instead of outer
    joins between the feeds.
    """
    empty = F.lit(None).cast("string")
    parts = (
        readings.select("variable", F.lit(1).alias("_s"), F.lit(0).alias("_a"), empty.alias("_t"), F.lit(False).alias("_c")),
        waveforms.select("variable", F.lit(0).alias("_s"), F.lit(1).alias("_a"), empty.alias("_t"), F.lit(False).alias("_c")),
        catalog.select("variable", F.lit(0).alias("_s"), F.lit(0).alias("_a"), F.col("datatype").alias("_t"), F.lit(True).alias("_c")),
    )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = union.groupBy("variable").agg(
        F.bool_or("_c").alias("in_catalog"), F.max("_t").alias("datatype"),
        F.sum("_s").cast("long").alias("n_scalar"), F.sum("_a").cast("long").alias("n_array"),
    )
    dt = F.col("datatype")
    scalar_bad = (F.col("n_scalar") > 0) & ~dt.isin("NUMERIC", "TEXTUAL")
    array_bad = (F.col("n_array") > 0) & ~(dt.startswith("VECTOR") | dt.startswith("MATRIX"))
    type_ok = F.when(~F.col("in_catalog"), F.lit(None).cast("boolean")).otherwise(~(scalar_bad | array_bad))
    return agg.select("variable", "in_catalog", "datatype", "n_scalar", "n_array", type_ok.alias("type_ok"))


def approx_value_quantiles(samples: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000, value: str = "value") -> DataFrame:
    """Per variable: exact count and approximate quantiles (values present in the data).

    A mergeable quantile sketch per variable, whose rank error is at most
    ``count / accuracy``.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    agg = samples.groupBy("variable").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("variable", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_values(readings: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per variable and UTC day: rows and the estimated number of distinct non-null value triples.

    A HyperLogLog++ sketch per group (``rsd`` relative error).  Groups whose
    estimate is below ``exact_below`` are recounted exactly, since a sketch
    can be off by one for small counts; those groups have few distinct
    values, so the recount shuffles little after its map-side distinct.
    """
    nan = F.lit(float("nan"))
    canon = F.when(F.isnan("v_double"), nan).otherwise(F.col("v_double"))
    triple = F.struct(canon.alias("d"), F.col("v_long").alias("l"), F.col("v_text").alias("t"))
    has_value = F.col("v_double").isNotNull() | F.col("v_long").isNotNull() | F.col("v_text").isNotNull()
    keyed = readings.withColumn("day", ns_to_day(F.col("ts_ns"))).withColumn("_v", F.when(has_value, triple))
    est = keyed.groupBy("variable", "day").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("_v", rsd).alias("_est")
    )
    checkpoint_root(readings.sparkSession)
    est = est.checkpoint(eager=True)
    small = est.filter(F.col("_est") < exact_below).select("variable", "day")
    exact = (
        keyed.filter(F.col("_v").isNotNull())
        .join(checked_broadcast(small), ["variable", "day"], "left_semi")
        .select("variable", "day", "_v").distinct()
        .groupBy("variable", "day").agg(F.count("*").alias("_exact"))
    )
    return est.join(exact, ["variable", "day"], "left").select(
        "variable", "day", "n_rows",
        F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est")).cast("long").alias("approx_distinct"),
    )


def _text_bytes(col: Column) -> Column:
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")


def _array_len(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0)).cast("long")


def archive_info(readings: DataFrame, waveforms: DataFrame) -> DataFrame:
    """Per feed: distinct names, rows, payload bytes and mean bytes per row.

    Payload: 8 bytes per number (array elements included, null elements
    too), UTF-8 length of texts (null elements 0).
    """
    scalar = (
        F.when(F.col("v_double").isNotNull(), 8).otherwise(0)
        + F.when(F.col("v_long").isNotNull(), 8).otherwise(0)
        + _text_bytes(F.col("v_text"))
    ).cast("long")
    matrix = F.aggregate(F.coalesce(F.col("v_matrix"), F.array().cast("array<array<double>>")), F.lit(0).cast("long"),
                         lambda acc, row: acc + F.coalesce(F.size(row), F.lit(0)).cast("long"))
    texts = F.aggregate(F.coalesce(F.col("v_texts"), F.array().cast("array<string>")), F.lit(0).cast("long"),
                        lambda acc, s: acc + F.coalesce(F.octet_length(s), F.lit(0)).cast("long"))
    array = (F.lit(8) * (_array_len(F.col("v_doubles")) + _array_len(F.col("v_longs")) + matrix) + texts).cast("long")

    def summary(df: DataFrame, source: str, payload: Column) -> DataFrame:
        return df.agg(
            F.count_distinct("variable").alias("n_variables"), F.count("*").alias("n_records"),
            F.coalesce(F.sum(payload), F.lit(0)).cast("long").alias("payload_bytes"),
        ).select(F.lit(source).alias("source"), "n_variables", "n_records", "payload_bytes",
                 (F.col("payload_bytes") / F.col("n_records")).alias("mean_bytes"))

    return summary(readings, "readings", scalar).unionByName(summary(waveforms, "waveforms", array))


def series_profile(waveforms: DataFrame, t1: int, t2: int) -> DataFrame:
    """Per array variable in [t1, t2]: rows, ascending distinct vector lengths, gaps to the window edges."""
    sizes = [F.when(F.col(c).isNotNull(), F.size(c)) for c in ("v_doubles", "v_longs", "v_texts", "v_matrix")]
    rows = waveforms.filter((F.col("ts_ns") >= t1) & (F.col("ts_ns") <= t2)).withColumn("_len", F.coalesce(*sizes))
    agg = rows.groupBy("variable").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set(F.col("_len").cast("int"))).alias("lengths"),
        F.min("ts_ns").alias("_first"), F.max("ts_ns").alias("_last"),
    )
    s = float(NS_PER_S)
    return agg.select(
        "variable", "n_rows", "lengths",
        ((F.col("_first") - F.lit(t1)).cast("double") / F.lit(s)).alias("lead_gap_s"),
        ((F.lit(t2) - F.col("_last")).cast("double") / F.lit(s)).alias("tail_gap_s"),
    )


def exact_medians(values: DataFrame, series: str, value: str) -> DataFrame:
    """``(series, median)`` of a column of non-negative whole numbers, exact, without sorting any series.

    The middle one or two values are found digit by digit, 16 bits at a time
    from the top: each round counts the next digits of the values that begin
    like the wanted one, which tasks combine before the shuffle.
    """
    checkpoint_root(values.sparkSession)
    n = F.col("n")
    sizes = values.groupBy(series).agg(F.count("*").alias("n"))
    middle = F.array_distinct(F.array(F.floor((n - 1) / 2), F.floor(n / 2)))
    wanted = sizes.select(series, F.posexplode(middle).alias("which", "rank"), F.lit(0).cast("long").alias("prefix")).checkpoint(eager=True)
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(F.col(value), shift)
        like = F.shiftright(digit, 16) == F.col("prefix")
        counts = values.join(checked_broadcast(wanted), series).where(like).groupBy(series, "which", "rank", digit.alias("prefix")).agg(F.count("*").alias("rows"))
        upto = F.sum("rows").over(Window.partitionBy(series, "which").orderBy("prefix"))
        # Of the digits in order, the first that reaches the rank.
        passed = counts.withColumn("upto", upto).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("rows") <= F.col("rank")))
        wanted = passed.select(series, "which", (F.col("rank") - F.col("upto") + F.col("rows")).alias("rank"), "prefix").checkpoint(eager=True)
    return wanted.groupBy(series).agg(F.avg("prefix").alias("median"))


def sampling_gaps(readings: DataFrame, factor: int = 10) -> DataFrame:
    """Stretches between neighbouring sample times of a variable over ``factor`` times as long as its median one."""
    checkpoint_root(readings.sparkSession)
    rows = readings.count()
    times = dealt(readings.select("variable", "ts_ns"), ["variable", "ts_ns"], rows).distinct()
    pairs = asof_backward(times, times.withColumn("at", F.col("ts_ns")), ["variable"], ["at"], match_ts="start_ns", inclusive=False, rows=2 * rows)
    known = pairs.where("start_ns is not null").select("variable", "start_ns", F.col("ts_ns").alias("end_ns"), (F.col("ts_ns") - F.col("start_ns")).alias("gap_ns"))
    gaps = known.checkpoint(eager=True)
    medians = exact_medians(gaps.select("variable", "gap_ns"), "variable", "gap_ns").withColumnRenamed("median", "median_ns")
    return gaps.join(checked_broadcast(medians), "variable").where(F.col("gap_ns") > factor * F.col("median_ns"))
