"""Quality rules for documents whose limits adapt to each language and source.

Measures of every text are computed with array and string functions.  Their
quantiles per language and source come from sketches that tasks build for
themselves and Spark merges, so even a group with most of the rows sends only
a small sketch per task.  A document passes while its measures stay within
the limits of its own group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# For each share, the quantile of its group that is still ordinary, and what the share is a part of.  Up to a quarter of a
# group may be full of symbols, while repeats are common in a few good texts of every group.
ORDINARY = {"symbol_share": (0.75, "word_chars"), "dup_line_share": (0.99, "n_lines"), "repeat_share": (0.99, "n_words")}
CHANCE = 3.0  # standard deviations by which a count may exceed the ordinary share by chance
SPREADS = 6.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        """Equal windows are neighbours once sorted; each adds the words that the one before it leaves uncovered."""
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.array().cast("array<int>")
        pairs = let(
            ranked,
            lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none)),
        )
        steps = let(
            F.array_sort(F.array_distinct(F.flatten(pairs))),
            lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3)))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    some = let(F.when(F.size(words) > 3, windows(words)), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))
    return F.coalesce(some, F.lit(0))


def measures(text: Column) -> Column:
    """A struct of a text's measures; a null text has no words."""
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.filter(F.split(value, _SPACE), lambda w: w != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(value) - F.length(F.translate(value, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def judge(
    docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Each row's ``key``, group, measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows.  Of the others, a row is kept unless it has more
    symbols, repeated lines or repeated words than its group's upper quantile
    of that share explains for a text of its length, chance included.  The
    mean length of its words must lie within ``SPREADS`` times the distance
    from the group's median to its outer quartile, and one.  Null groups are groups of their
    own; a null or empty text fails; repeated rows stay; an empty table gives
    no rows; other columns are ignored.
    """
    m = F.col("m")
    rows = docs.select(F.col(key).alias("row_key"), *(F.col(g).alias(f"group_{i}") for i, g in enumerate(groups)), measures(F.col(text)).alias("m"))
    flat = rows.select(
        "row_key",
        *(f"group_{i}" for i in range(len(groups))),
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].cast("long").alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        m["lines"]["all"].cast("long").alias("n_lines"),
        F.try_divide(m["n_symbols"], m["word_chars"]).alias("symbol_share"),
        F.try_divide(m["lines"]["dup"], m["lines"]["all"]).alias("dup_line_share"),
        F.try_divide(m["n_repeat_words"], m["n_words"]).alias("repeat_share"),
        F.try_divide(m["word_chars"], m["n_words"]).alias("word_length"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(flat.withColumn("base_failed", failed), "quality-measures")

    own = [f"group_{i}" for i in range(len(groups))]
    levels = {name: [level] for name, (level, _) in ORDINARY.items()} | {"word_length": [0.25, 0.5, 0.75]}
    sketches = [F.percentile_approx(n, F.array(*map(F.lit, at)), 1000).alias(f"q_{n}") for n, at in levels.items()]
    limits = measured.where("not base_failed").groupBy(*own).agg(*sketches)
    limits = limits.select(*(F.col(g).alias(f"limit_{g}") for g in own), *(f"q_{n}" for n in levels))
    matched = measured.join(limits, [F.col(g).eqNullSafe(F.col(f"limit_{g}")) for g in own], "left")

    def most(share: str, whole: str) -> Column:
        """The largest count that a text of this length may have, if counts scatter like rare events."""
        expected = F.col(f"q_{share}")[0] * F.col(whole)
        return expected + CHANCE**2 / 2 + CHANCE * F.sqrt(expected + CHANCE**2 / 4)

    q = F.col("q_word_length")
    within = F.col("word_length").between(q[1] - SPREADS * (q[1] - q[0]) - 1, q[1] + SPREADS * (q[2] - q[1]) + 1)
    for share, (_, whole) in ORDINARY.items():
        within &= F.col(share) * F.col(whole) <= most(share, whole)
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(True))
    renamed = [F.col("row_key").alias(key), *(F.col(g).alias(n) for g, n in zip(own, groups))]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *levels, "base_failed"]
    return matched.select(*renamed, *columns, kept.alias("kept"))
