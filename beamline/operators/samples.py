"""Sample selection and de-duplication: the first step of nearly every query.

The raw feed holds exact repeats, later corrections of the same
``(variable, ts_ns)``, the same sample in both stores and late arrivals.  A
*sample* is one row per key: the greatest ``received_ns`` wins, remaining
ties go to the row greatest in ``(v_double, v_long, v_text)`` with nulls
lowest (NaN is greatest, as in Spark's ordering), then ``tier``.  Because the
winner is a maximum, the result does not depend on row order or on how the
feed is split, and feeding a row twice changes nothing.

Filters on name and time are applied before de-duplication; they are on the
key, so the result is the same and the scan reads only what it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ("v_double", "v_long", "v_text")
SAMPLE_COLUMNS = ("variable", "ts_ns", "v_double", "v_long", "v_text")


def name_selector(names: str | Sequence[str] | None, column: str = "variable", ignore_case: bool = False) -> Column:
    """Selects names by SQL LIKE pattern (a string) or exact list (a sequence).

    ``None`` or ``'%'`` selects everything; a Column is used as it is.  LIKE is case-sensitive unless
    ``ignore_case``; list items match exactly.
    """
    col = F.col(column)
    if names is None:
        return F.lit(True)
    if isinstance(names, Column):
        return names
    if isinstance(names, str):
        if ignore_case:
            return F.lower(col).like(names.lower())
        return col.like(names)
    return col.isin(list(names))


def any_selector(selectors: Iterable[str | Sequence[str]], column: str = "variable") -> Column:
    """True when any of the patterns or lists selects the name."""
    out = F.lit(False)
    for sel in selectors:
        out = out | name_selector(sel, column)
    return out


def in_window(t1: int | None, t2: int | None, column: str = "ts_ns", strict_lo: bool = False, strict_hi: bool = False) -> Column:
    """Bounds on a nanosecond column; ``None`` leaves a side open."""
    col = F.col(column)
    cond = F.lit(True)
    if t1 is not None:
        cond = cond & ((col > F.lit(t1)) if strict_lo else (col >= F.lit(t1)))
    if t2 is not None:
        cond = cond & ((col < F.lit(t2)) if strict_hi else (col <= F.lit(t2)))
    return cond


def winner_order(extra: Sequence[str] = ("tier",)) -> list[Column]:
    """Order that puts the winning row of a key first."""
    cols = [F.col("received_ns").desc()]
    cols += [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    cols += [F.col(c).desc_nulls_last() for c in extra]
    return cols


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Written as ``row_number() = 1`` so Spark inserts a partial group limit
    before the shuffle (map-side de-duplication) and needs one sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_samples(readings: DataFrame, keys: Sequence[str] = ("variable", "ts_ns")) -> DataFrame:
    """Readings reduced to one row per ``keys`` by the winning-row rule."""
    extra = ("tier",) if "tier" in readings.columns else ()
    return latest_rows(readings, keys, winner_order(extra))


def select_samples(
    readings: DataFrame,
    names: str | Sequence[str] | None = None,
    t1: int | None = None,
    t2: int | None = None,
) -> DataFrame:
    """De-duplicated samples of the selected names in the closed window [t1, t2]."""
    filtered = readings.filter(name_selector(names) & in_window(t1, t2))
    return dedup_samples(filtered)


def numeric_value() -> Column:
    """The numeric value of a sample: ``v_double``, else ``v_long`` as double."""
    return F.coalesce(F.col("v_double"), F.col("v_long").cast("double"))


def is_number(col: Column) -> Column:
    """Non-null and not NaN."""
    return col.isNotNull() & ~F.isnan(col)


def numeric_samples(
    readings: DataFrame,
    names: str | Sequence[str] | None = None,
    t1: int | None = None,
    t2: int | None = None,
) -> DataFrame:
    """``(variable, ts_ns, value)`` with null and NaN values dropped."""
    return (
        select_samples(readings, names, t1, t2)
        .select("variable", "ts_ns", numeric_value().alias("value"))
        .filter(is_number(F.col("value")))
    )
