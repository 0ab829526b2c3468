"""The working set: named variables over a time window, as one lazy plan.

A :class:`WorkingSet` holds the raw feed, a name predicate and a window.
Every operation (subset, reload, append, extend, add, replace, remove,
shrink) returns a new working set or DataFrame whose rows are read by a
single filtered scan: names and bounds stay plain predicates that reach the
Parquet reader, and samples are de-duplicated once, after filtering.
Nothing is cached or collected; the set is immutable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.functions.times import NS_PER_S
from beamline.operators.samples import SAMPLE_COLUMNS, dedup_samples, in_window, name_selector

Names = str | Sequence[str]


@dataclass(frozen=True)
class WorkingSet:
    """Samples of the names chosen by ``names`` (a predicate on ``variable``) in [t1, t2].

    ``strict_lo`` and ``strict_hi`` make a bound exclusive.
    """

    feed: DataFrame
    names: Column
    t1: int
    t2: int
    strict_lo: bool = False
    strict_hi: bool = False

    @classmethod
    def load(cls, feed: DataFrame, names: Names, t1: int, t2: int) -> "WorkingSet":
        """Names by LIKE pattern (a string) or exact list, both bounds inclusive."""
        return cls(feed, name_selector(names), t1, t2)

    def window(self) -> Column:
        return in_window(self.t1, self.t2, strict_lo=self.strict_lo, strict_hi=self.strict_hi)

    def rows(self) -> DataFrame:
        """De-duplicated samples ``(variable, ts_ns, v_double, v_long, v_text)``."""
        return dedup_samples(self.feed.filter(self.names & self.window())).select(*SAMPLE_COLUMNS)

    def subset(self, names: Sequence[str]) -> "WorkingSet":
        """Keeps the listed names that the set already selects."""
        return replace(self, names=self.names & F.col("variable").isin(list(names)))

    def reload(self, t1: int, t2: int) -> "WorkingSet":
        """The same names over a new closed window."""
        return replace(self, t1=t1, t2=t2, strict_lo=False, strict_hi=False)

    def extend(self, before_s: float, after_s: float) -> "WorkingSet":
        """Moves the bounds out by seconds, each sample once.

        A negative value cuts the window instead, and the moved bound
        becomes strict.
        """
        lo = self.t1 - int(round(before_s * NS_PER_S))
        hi = self.t2 + int(round(after_s * NS_PER_S))
        return replace(self, t1=lo, t2=hi, strict_lo=before_s < 0 or (before_s == 0 and self.strict_lo),
                       strict_hi=after_s < 0 or (after_s == 0 and self.strict_hi))

    def add(self, names: Names) -> "WorkingSet":
        """Adds names over the same window; a name already present is read once."""
        return replace(self, names=self.names | name_selector(names))

    def remove(self, names: Names) -> "WorkingSet":
        """Drops names by LIKE pattern or list."""
        return replace(self, names=self.names & ~name_selector(names))

    def append(self, t1: int, t2: int) -> DataFrame:
        """Rows of this window and of [t1, t2] together; ``copies`` is 2 for a sample in both.

        One scan covers both windows and the copy count is computed per row,
        so no union or second de-duplication is needed.
        """
        other = in_window(t1, t2)
        rows = dedup_samples(self.feed.filter(self.names & (self.window() | other)))
        copies = self.window().cast("int") + other.cast("int")
        return rows.select("variable", "ts_ns", copies.alias("copies"), "v_double", "v_long", "v_text")

    def with_external(self, name: str, series: DataFrame) -> DataFrame:
        """The set's rows with ``name`` replaced by a caller's series (``ts_ns`` and value columns)."""
        own = self.remove([name]).rows()
        values = {"v_double": "double", "v_long": "bigint", "v_text": "string"}
        ext = series.select(
            F.lit(name).alias("variable"), "ts_ns",
            *[(F.col(c) if c in series.columns else F.lit(None)).cast(t).alias(c) for c, t in values.items()],
        )
        return own.unionByName(ext)
