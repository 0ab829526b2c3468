"""Removing later copies of passages that repeat across documents, line by line.

Every line starts a suffix of its document's sequence of lines.  As for a
suffix array, the suffixes are ranked by prefix doubling: the order of all
lines ranks their first line, and two ranks side by side, joined and ordered
again, rank twice as many.  Lines that occur once end every repeated run, so
they are left out at once; a prefix that has become unique is left out of the
further rounds.

Suffixes that share enough first lines for a passage of so many words form an
interval of common prefixes.  Two overlapping ranks name such a prefix,
whatever its length.  The first place in each interval is kept, later ones
are deleted.  The same is done for the last lines up to each place, so that
these passages together cover every maximal repeated run to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.chunks import text_slices
from beamline.llm.components import stored
from beamline.operators.joins import join_small

LEAST_WORDS = 50
SLICE_BYTES = 1 << 22  # of text that is handled at once


def real_lines(text: str | None) -> list[str]:
    return [x for x in (text or "").split("\n") if x and not x.isspace()]


def shortest_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """How many lines from each line on, and up to each line, hold ``least`` words; 0 if there are not enough."""
    before = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(words.size)
    ends = np.searchsorted(before, before[:-1] + least)
    starts = np.searchsorted(before, before[1:] - least, side="right") - 1
    return np.where(ends <= words.size, ends - places, 0), np.where(starts >= 0, places + 1 - starts, 0)


def line_table(rows: DataFrame, least_words: int) -> DataFrame:
    """One row per line with a word: ``row``, its place ``at`` among those, a digest ``line``, and its shortest runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in text_slices(batches, most=SLICE_BYTES):
            found, digests = [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = real_lines(text)
                words = [len(x.split()) for x in lines]
                if lines and sum(words) >= least_words:  # else the whole text is too short for a passage
                    found.append((np.full(len(lines), row), np.arange(len(lines)), *shortest_runs(np.array(words, dtype=np.int64), least_words)))
                    digests += map(xxh3_128_digest, lines)
            if found:
                row, at, ahead, back = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, [row, at, digests, ahead, back])), ["row", "at", "line", "ahead", "back"])

    return rows.mapInArrow(cut, "row long, at long, line binary, ahead long, back long")


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with a ``rank`` in place of ``keys``, in their order, without those whose keys occur once."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    ranks = stored(repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("rank")), "line-ranks")
    return join_small(rows, ranks, keys).drop(*keys)


def later_copies(rows: DataFrame, least_words: int) -> DataFrame:
    """``row``, ``at`` and ``length`` of passages that occur at an earlier place too, which they do not overlap."""
    lines = stored(ranked(stored(line_table(rows.select("row", "text"), least_words), "lines"), ["line"]), "repeated-lines")
    ahead, back = F.struct("at", F.col("ahead").alias("length")), F.struct((F.col("at") + 1 - F.col("back")).alias("at"), F.col("back").alias("length"))
    runs = lines.select("row", F.explode(F.array(ahead, back)).alias("run")).select("row", "run.*")
    ranks, size, named = lines.select("row", "at", "rank"), 1, []
    while True:
        own = runs.where(F.col("length").between(size, 2 * size - 1))
        last = ranks.select("row", (F.col("at") + size).alias("end"), F.col("rank").alias("last"))
        named.append(own.join(ranks, ["row", "at"]).withColumn("end", F.col("at") + F.col("length")).join(last, ["row", "end"]))
        if 2 * size > least_words:  # every line has a word, so no shortest run is longer
            break
        follows = ranks.select("row", (F.col("at") - size).alias("at"), F.col("rank").alias("follows"))
        pairs = stored(ranks.withColumnRenamed("rank", "first").join(follows, ["row", "at"]), "line-pairs")
        ranks, size = stored(ranked(pairs, ["first", "follows"]), "line-runs"), 2 * size

    prefix = ["length", "rank", "last"]
    found = stored(reduce(DataFrame.unionByName, named).select("row", "at", *prefix), "passages").join(rows.select("row", "key"), "row")
    place = F.struct(F.col("key").isNull().alias("none"), "key", "row", "at")
    firsts = found.groupBy(*prefix).agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept < other").drop("other")
    apart = (F.col("row") != F.col("kept.row")) | (F.col("at") >= F.col("kept.at") + F.col("length"))
    return join_small(found, stored(firsts, "first-passages"), prefix).where(apart).select("row", "at", "length")


def without_runs(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the lines of ``runs`` (place, length) and the blank lines inside them."""
    lines = text.split("\n")
    real = [i for i, x in enumerate(lines) if x and not x.isspace()]
    gone = set()
    for at, length in runs:
        gone.update(range(real[at], real[at + length - 1] + 1))
    return "\n".join(x for i, x in enumerate(lines) if i not in gone)


def remove_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first copy of every repeated run of lines of ``least_words`` words or more.

    Copies are ordered by ``key``, null keys last, then by row and place.  A
    line goes if it lies in such a run that an earlier place holds too; where
    a passage repeats right after itself, the copies that overlap its first
    one do not count.  All rows and other columns stay; a document that
    repeats earlier ones throughout keeps an empty text.  Rows that share a
    key are told apart.  Null, empty and wordless texts are unchanged.
    """
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    held = stored(docs.select(F.monotonically_increasing_id().alias("row"), *(F.col(c).alias(n) for c, n in names.items())), "numbered-texts")
    runs = later_copies(held.select("row", F.col(names[key]).alias("key"), F.col(names[text]).alias("text")), least_words)
    cuts = runs.groupBy("row").agg(F.collect_set(F.struct("at", "length")).alias("runs"))
    joined = held.join(cuts, "row", "left").drop("row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = list(names).index(text)
        for batch in text_slices(batches, place, SLICE_BYTES):
            columns, runs = batch.columns[: len(names)], batch.column(len(names))
            if runs.null_count < len(runs):  # texts without later copies stay as they are
                changed, texts = runs.is_valid(), columns[place]
                pairs = zip(texts.filter(changed).to_pylist(), runs.filter(changed).to_pylist())
                kept = [without_runs(t, [(r["at"], r["length"]) for r in own]) for t, own in pairs]
                columns[place] = pa.compute.replace_with_mask(texts, changed, pa.array(kept, texts.type))
            yield pa.RecordBatch.from_arrays(columns, list(names.values()))

    done = joined.mapInArrow(cut, held.drop("row").schema)
    return done.select(*(F.col(n).alias(c) for c, n in names.items()))
