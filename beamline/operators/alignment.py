"""Combining series on time: cycle filters, as-of alignment, zips and interpolation.

Every operator here is a keyed join or a grouped union; none gathers a
series into one task.  As-of matching uses the bucketed formulation of
:mod:`beamline.operators.asof`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.operators.asof import asof_backward, interpolate_linear
from beamline.operators.ranking import series_row_number
from beamline.operators.samples import in_window, name_selector


def cycle_times(cycles: DataFrame, pattern: str | Sequence[str], t1: int | None, t2: int | None) -> DataFrame:
    """``(ts_ns, cycle_names)``: times of matching cycle marks and how many distinct names mark each."""
    return (
        cycles.filter(name_selector(pattern, "name") & in_window(t1, t2))
        .groupBy("ts_ns")
        .agg(F.countDistinct("name").cast("int").alias("cycle_names"))
    )


def filter_by_cycle(samples: DataFrame, cycles: DataFrame, pattern: str | Sequence[str], t1: int | None, t2: int | None) -> DataFrame:
    """Samples stamped exactly at a matching cycle in [t1, t2], with the number of names there.

    The cycle times are aggregated first, so repeated marks do not repeat
    samples; the join is on the time key alone.
    """
    times = cycle_times(cycles, pattern, t1, t2)
    return samples.filter(in_window(t1, t2)).join(times, "ts_ns")


def align(
    samples: DataFrame,
    master: str,
    followers: Mapping[str, str],
    t1: int,
    t2: int,
    horizon_ns: int,
    master_column: str = "value",
) -> DataFrame:
    """One row per master sample in [t1, t2] with each follower's latest value at or before it.

    ``samples`` holds ``(variable, ts_ns, value)``; ``followers`` maps a
    follower name to its output column.  All followers are matched in one
    as-of pass keyed by name: each master time is listed once per follower
    (a fixed, small fan-out), then the matches are pivoted back into columns.
    """
    names = list(followers)
    masters = samples.filter((F.col("variable") == master) & in_window(t1, t2)).select(
        "ts_ns", F.col("value").alias(master_column)
    )
    probes = masters.select("ts_ns", F.explode(F.array(*[F.lit(n) for n in names])).alias("variable"))
    lookback = samples.filter(F.col("variable").isin(names) & in_window(t1 - horizon_ns, t2)).select(
        "variable", "ts_ns", "value"
    )
    matched = asof_backward(probes, lookback, ["variable"], ["value"], horizon_ns=horizon_ns)
    wide = matched.groupBy("ts_ns").pivot("variable", names).agg(F.first("value"))
    out = masters.join(wide, "ts_ns", "left")
    return out.select("ts_ns", master_column, *[F.col(f"`{n}`").alias(alias) for n, alias in followers.items()])


def align_rows(masters: DataFrame, samples: DataFrame, names: Sequence[str], horizon_ns: int) -> DataFrame:
    """One row per row of ``masters`` (``ts_ns``, ``master``) and follower name.

    ``latest`` is the follower's value at its greatest time at or before
    ``ts_ns``, within ``horizon_ns``; ``exact`` its value at that very time.
    """
    probes = masters.select("ts_ns", "master", F.explode(F.lit(list(names)).cast("array<string>")).alias("variable"))
    matched = asof_backward(probes, samples, ["variable"], ["value"], horizon_ns=horizon_ns, rows=masters.count() * len(names))
    exact = F.when(F.col("match_ns") == F.col("ts_ns"), F.col("value"))
    return matched.select("ts_ns", "variable", "master", F.col("value").alias("latest"), exact.alias("exact"))


def zip_on_time(waveforms: DataFrame, groups: Mapping[str, Mapping[str, str]], group_column: str = "group") -> DataFrame:
    """Element counts of array series that must share timestamps, per group and time.

    ``groups`` maps a group label (a beam) to ``{column: variable}``, the
    same columns for every group.  A count is that of the member's
    ``v_doubles`` or ``v_longs`` at the time (the latest arrival if the time
    repeats), null if the member has no row there.  One row per (group,
    time) where any member has a row; ``matched`` is true when all are
    present with equal counts.  The membership list is a small literal
    table, broadcast.
    """
    members = [(g, col, var) for g, cols in groups.items() for col, var in cols.items()]
    lookup = waveforms.sparkSession.createDataFrame(members, "grp string, col string, variable string")
    rows = waveforms.join(F.broadcast(lookup), "variable").select(
        "grp", "col", "ts_ns", "received_ns",
        F.size(F.coalesce(F.col("v_doubles"), F.col("v_longs"))).alias("_n"),
        (F.col("v_doubles").isNull() & F.col("v_longs").isNull()).alias("_none"),
    )
    per_key = rows.groupBy("grp", "col", "ts_ns").agg(
        F.max_by(F.struct("_n", "_none"), F.struct("received_ns", "_n")).alias("_w")
    ).select("grp", "col", "ts_ns", F.when(~F.col("_w._none"), F.col("_w._n")).alias("_n"))
    columns = list(next(iter(groups.values())).keys())
    wide = per_key.groupBy("grp", "ts_ns").pivot("col", columns).agg(F.first("_n"))
    counts = [F.col(c).cast("int") for c in columns]
    all_present = F.lit(True)
    for c in counts:
        all_present = all_present & c.isNotNull()
    equal = F.lit(True)
    for c in counts[1:]:
        equal = equal & (c == counts[0])
    matched = F.coalesce(all_present & equal, F.lit(False))
    return wide.select(F.col("grp").alias(group_column), "ts_ns", *[c.alias(n) for c, n in zip(counts, columns)], matched.alias("matched"))


def zip_on_order(samples: DataFrame, a: str, b: str, t1: int, t2: int, value: str = "value") -> DataFrame:
    """The i-th samples of ``a`` and ``b`` in [t1, t2] side by side; the longer series' tail is dropped."""
    chosen = samples.filter(F.col("variable").isin(a, b) & in_window(t1, t2))
    numbered = series_row_number(chosen, ["variable"], name="i")
    left = numbered.filter(F.col("variable") == a).select("i", F.col("ts_ns").alias("ts_a"), F.col(value).alias("value_a"))
    right = numbered.filter(F.col("variable") == b).select("i", F.col("ts_ns").alias("ts_b"), F.col(value).alias("value_b"))
    return left.join(right, "i").select("i", "ts_a", "value_a", "ts_b", "value_b")


def interpolate_at(samples: DataFrame, probe_times: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each variable of ``names`` linearly interpolated at every distinct probe time.

    Outside a variable's data its first or last value is held.
    """
    probes = probe_times.select("ts_ns").distinct().select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("variable"), "ts_ns"
    )
    chosen = samples.filter(F.col("variable").isin(list(names))).select("variable", "ts_ns", "value")
    return interpolate_linear(probes, chosen, ["variable"], "value").select("variable", "ts_ns", "value")

