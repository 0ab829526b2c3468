"""Fills and their beam-mode phases.

Fills and phases are small dimension tables; the jobs here are plain
aggregations over them, joined to sample tables through
:func:`beamline.operators.intervals.interval_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The beam modes a fill can pass through, as stored.
BEAM_MODES = (
    "SETUP", "INJPROB", "INJPHYS", "PRERAMP", "RAMP", "FLATTOP", "SQUEEZE",
    "ADJUST", "STABLE", "BEAMDUMP", "RAMPDOWN", "NOBEAM",
)


def overlaps(t1: int | None, t2: int | None, start: str = "start_ns", end: str = "end_ns") -> Column:
    """Intervals overlapping [t1, t2]; a null end is still running."""
    cond = F.lit(True)
    if t2 is not None:
        cond = cond & (F.col(start) <= F.lit(t2))
    if t1 is not None:
        cond = cond & (F.col(end).isNull() | (F.col(end) >= F.lit(t1)))
    return cond


def fill_data(fills: DataFrame, phases: DataFrame, numbers: Sequence[int] | None = None) -> DataFrame:
    """Each fill with its phases as an array ordered by start, then mode.

    ``numbers`` restricts the fills; unknown numbers give no row.
    """
    if numbers is not None:
        fills = fills.filter(F.col("fill").isin(list(numbers)))
        phases = phases.filter(F.col("fill").isin(list(numbers)))
    packed = phases.groupBy("fill").agg(
        F.array_sort(F.collect_list(F.struct("start_ns", "mode", "end_ns"))).alias("_p")
    )
    modes = F.transform(
        F.coalesce(F.col("_p"), F.array().cast("array<struct<start_ns:bigint,mode:string,end_ns:bigint>>")),
        lambda p: F.struct(p["mode"].alias("mode"), p["start_ns"].alias("start_ns"), p["end_ns"].alias("end_ns")),
    )
    return fills.join(packed, "fill", "left").select("fill", "start_ns", "end_ns", modes.alias("modes"))


def fills_by_time(fills: DataFrame, t1: int, t2: int) -> DataFrame:
    """Fills overlapping [t1, t2], bounds not clipped."""
    return fills.filter(overlaps(t1, t2)).select("fill", "start_ns", "end_ns")


def parse_modes(text: str | Sequence[str]) -> list[str]:
    """Valid modes of a comma text or list, stripped; unknown items dropped.

    Raises ``ValueError`` when no valid mode is left.
    """
    items = text.split(",") if isinstance(text, str) else list(text)
    valid = [m.strip() for m in items if m.strip() in BEAM_MODES]
    if not valid:
        raise ValueError(f"no valid beam mode in {text!r}")
    return list(dict.fromkeys(valid))


def fills_by_mode(fills: DataFrame, phases: DataFrame, modes: str | Sequence[str], t1: int, t2: int) -> DataFrame:
    """Fills overlapping [t1, t2] with at least one phase in ``modes``, and how many."""
    wanted = parse_modes(modes)
    counts = phases.filter(F.col("mode").isin(wanted)).groupBy("fill").agg(F.count("*").cast("int").alias("n_phases"))
    return fills.filter(overlaps(t1, t2)).join(counts, "fill").select("fill", "start_ns", "end_ns", "n_phases")


def _edge(occurrences: Column, index: int, edge: str) -> Column:
    """``edge`` of the ``index``-th struct (negative counts from the end); null out of range."""
    n = F.size(occurrences)
    pos = F.lit(index) if index >= 0 else n + F.lit(index)
    return F.when((pos >= 0) & (pos < n), F.get(occurrences, pos)[edge])


def mode_intervals(
    fills: DataFrame,
    phases: DataFrame,
    mode1: str,
    mode2: str,
    t1: int,
    t2: int,
    index1: int = 0,
    index2: int = -1,
    edge1: str = "start_ns",
    edge2: str = "end_ns",
) -> DataFrame:
    """Per fill with both modes: ``edge1`` of the ``index1``-th ``mode1`` to ``edge2`` of the ``index2``-th ``mode2``.

    Occurrences are ordered by start; a negative index counts from the last.
    """
    occ = (
        phases.filter(F.col("mode").isin(mode1, mode2))
        .groupBy("fill")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("mode") == mode1, F.struct("start_ns", "end_ns")))).alias("_m1"),
            F.array_sort(F.collect_list(F.when(F.col("mode") == mode2, F.struct("start_ns", "end_ns")))).alias("_m2"),
        )
        .filter((F.size("_m1") > 0) & (F.size("_m2") > 0))
    )
    return (
        fills.filter(overlaps(t1, t2))
        .select("fill")
        .join(occ, "fill")
        .select(
            "fill",
            _edge(F.col("_m1"), index1, edge1).alias("start_ns"),
            _edge(F.col("_m2"), index2, edge2).alias("end_ns"),
        )
    )


def last_completed_fill(fills: DataFrame) -> DataFrame:
    """The ended fill with the greatest end, then the greatest number."""
    ended = fills.filter(F.col("end_ns").isNotNull())
    best = ended.agg(F.max_by(F.struct("fill", "start_ns", "end_ns"), F.struct("end_ns", "fill")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.fill", "b.start_ns", "b.end_ns")
