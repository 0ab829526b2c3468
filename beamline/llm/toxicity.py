"""Toxicity of texts by comparing two Kneser-Ney language models.

Toxic and ordinary labelled texts give one model each.  A word's probability
comes from the number of different words that it follows in its class, less a
discount, which goes to the same count over both classes.  Words too rare to
tell the classes apart so weigh the same in both.  A text's evidence is the
difference of its two log-likelihoods per word, in all and over its telling
words; a logistic curve, fitted on labelled texts that the counts leave out,
turns it into a score from 0 to 1.

Every different word has counts of its own, in a table that grows with the
texts.  Only words frequent enough to tell the classes apart are needed to
weigh texts.  Workers hold those while they are few; beyond that, the words of
the texts are joined to them.

Word pairs are counted for their contexts only.  Giving frequent pairs
probabilities of their own made held-out texts harder to tell apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import stored
from beamline.llm.workers import worker_state
from beamline.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast, join_small

HELD_WORDS = BROADCAST_MAX_ROWS  # workers hold the evidence of so many words at most, 16 bytes each
DISCOUNT = 4.0  # of a class's count of contexts, both classes scaled to the size of the smaller
TELLING = 1.5  # words with at least this difference in log-probability count as telling


class WordIds(dict):
    """Maps a word as written to the 64-bit hash of its lower-case letters and digits."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        return self.keep(word, xxh3_64_intdigest("".join(filter(str.isalnum, word.lower()))))

    def keep(self, word: str, found: float) -> float:
        if len(word) <= 64:
            if len(self) >= 1_000_000:
                self.clear()
            self[word] = found
        return found


class WordEvidence(WordIds):
    """Maps a word as written to its evidence: that of its hash in sorted ``words``, else ``rest``."""

    def __init__(self, words: np.ndarray, values: np.ndarray, rest: float):
        self.words, self.values, self.rest = words, values, rest

    def __missing__(self, word: str) -> float:
        own = np.uint64(worker_state("word ids", WordIds)[word]).astype(np.int64)
        at = int(np.searchsorted(self.words, own))
        return self.keep(word, float(self.values[at]) if at < self.words.size and self.words[at] == own else self.rest)


def word_ids(text: str | None) -> np.ndarray:
    ids = worker_state("word ids", WordIds)
    return np.fromiter(map(ids.__getitem__, (text or "").split()), dtype=np.uint64)


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """One 64-bit key for each word with the one before it; the first follows word 0."""
    x = np.concatenate([np.zeros(1, np.uint64), ids[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + ids
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(27)


def context_counts(labelled: DataFrame) -> DataFrame:
    """``word`` (its hash) and how many different words it follows in ``ordinary`` and in ``toxic`` texts.

    Tasks reduce their texts to distinct pairs.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1).to_pylist()
            for label in (0, 1):
                own = [i for t, x in zip(toxic, texts) if t == label and (i := word_ids(x)).size]
                if own:
                    keys, first = np.unique(np.concatenate([pair_keys(i) for i in own]), return_index=True)
                    columns = [keys.view(np.int64), np.concatenate(own)[first].view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array([label] * keys.size, pa.int32()), *map(pa.array, columns)], ["toxic", "pair", "word"])

    distinct = labelled.select("toxic", "text").mapInArrow(pairs, "toxic int, pair long, word long").distinct()
    return distinct.groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def word_evidence(contexts: DataFrame) -> tuple[DataFrame, float]:
    """``word`` and ``value``, its toxic less ordinary log-probability, of words above the discount; the value of all others."""
    contexts = stored(contexts, "word-contexts")
    names = ("ordinary", "toxic")
    *sizes, n_words = contexts.agg(*(F.sum(n) for n in names), F.count("*")).first()
    if not all(sizes):
        return contexts.select("word", F.lit(0.0).alias("value")).where("false"), 0.0
    least = min(sizes)
    own = [F.greatest(F.col(n) * (least / size) - DISCOUNT, F.lit(0.0)) / least for n, size in zip(names, sizes)]
    left = [1 - x for x in contexts.agg(*map(F.sum, own)).first()]
    shared = (F.col("ordinary") + F.col("toxic") + 1) / float(sum(sizes) + n_words + 1)
    p = [x + y * shared for x, y in zip(own, left)]
    return contexts.where(own[0] + own[1] > 0).select("word", F.log(p[1] / p[0]).alias("value")), float(np.log(left[1] / left[0]))


def evidence(found: np.ndarray) -> tuple[float, float, float]:
    """From its words' evidence, a text's per word, that of its telling words per word, and the sum of the latter."""
    if not found.size:
        return 0.0, 0.0, 0.0
    telling = float(found[found >= TELLING].sum())
    return float(found.mean()), telling / found.size, telling


def weigher(words: DataFrame, rest: float) -> Callable[[DataFrame], DataFrame]:
    """A function that turns rows of a key and a text into ``row_key``, ``evidence``, ``telling`` and ``telling_sum``."""
    names = ["evidence", "telling", "telling_sum"]
    words = stored(words, "word-evidence")
    if not fits_broadcast(words, HELD_WORDS):
        return lambda rows: weigh_joined(rows, words, rest)
    table = words.orderBy("word").toArrow()
    shared = words.sparkSession.sparkContext.broadcast((table["word"].to_numpy(), table["value"].to_numpy()))
    model = uuid4().hex

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = worker_state(("word evidence", model), lambda: WordEvidence(*shared.value, rest))
        for batch in batches:
            texts = ((x or "").split() for x in batch.column(1).to_pylist())
            found = np.array([evidence(np.fromiter(map(values.__getitem__, x), dtype=np.float64)) for x in texts]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())], ["row_key", *names])

    return lambda rows: rows.mapInArrow(weigh, f"row_key {rows.schema[0].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in names))


def weigh_joined(rows: DataFrame, words: DataFrame, rest: float) -> DataFrame:
    """The same from a join of each text's different words, for any number of ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                ids, n = np.unique(word_ids(text), return_counts=True)
                if not ids.size:
                    ids, n = np.zeros(1, np.uint64), np.zeros(1, np.int64)
                same = pa.array(np.full(ids.size, i))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same), pa.array(ids.view(np.int64)), pa.array(n)], ["row", "row_key", "word", "n"])

    key, text = rows.columns
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.col(key), F.col(text))
    counted = stored(numbered.mapInArrow(count, f"row long, row_key {rows.schema[0].dataType.simpleString()}, word long, n long"), "text-words")
    value = F.coalesce("value", F.lit(rest))
    sums = counted.join(words, "word", "left").groupBy("row").agg(
        F.first("row_key").alias("row_key"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * value).alias("all"),
        F.sum(F.when(value >= TELLING, F.col("n") * value).otherwise(0.0)).alias("telling_sum"),
    )
    share = lambda x: F.coalesce(F.try_divide(x, "n"), F.lit(0.0))
    return sums.select("row_key", share("all").alias("evidence"), share("telling_sum").alias("telling"), "telling_sum")


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by damped Newton steps with a small ridge."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + 0.005 * (w @ w))

    weights = np.zeros(x.shape[1])
    for _ in range(50 if y.size else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (y - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def score_texts(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text", fit_rows: int = 50_000) -> DataFrame:
    """``key``, ``evidence``, ``telling`` and ``score`` (0 to 1) of every row of ``docs``.

    ``examples`` has ``toxic`` (0 or 1; null is ignored) and ``text``.  A
    fifth of them, chosen by text so that copies stay together, fits the
    curve, or a sample of ``fit_rows`` of that fifth if it has more; all
    others are counted.  A null or empty text has no evidence and
    gets the score of that; without examples every score is 0.5; repeated
    rows stay; an empty table gives no rows; other columns are ignored.
    """
    labelled = examples.where("toxic is not null").select(F.col("toxic").cast("int").alias("toxic"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    weigh = weigher(*word_evidence(context_counts(labelled.where(part != 0))))
    names = ["evidence", "telling", "telling_sum"]

    # The hash deals the sample over the whole table.
    fit = weigh(labelled.where(part == 0)).orderBy(F.xxhash64(*names)).limit(fit_rows).toPandas()
    x = np.column_stack([np.ones(len(fit)), fit[names], np.sqrt(fit["telling"]), np.log1p(fit["telling_sum"])])
    weights = fit_curve(np.delete(x, 3, axis=1), fit["row_key"].to_numpy(dtype=np.float64)).tolist()

    weighed = weigh(docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text")))
    terms = [F.lit(1.0), F.col("evidence"), F.col("telling"), F.sqrt("telling"), F.log1p("telling_sum")]
    logit = sum((F.lit(w) * t for w, t in zip(weights[1:], terms[1:])), F.lit(weights[0]))
    return weighed.select(F.col("row_key").alias(key), "evidence", "telling", (1 / (1 + F.exp(-logit))).alias("score"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their ``toxic`` label, leaving out the third of documents that is held out for testing."""
    learned = labels.where(~held_out("doc_id")).select("doc_id", "toxic")
    return join_small(docs.select("doc_id", "text"), learned, "doc_id")


def held_out(key: str) -> Column:
    """Marks a third of all keys, whose labels no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1
