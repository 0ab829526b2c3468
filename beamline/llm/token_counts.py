"""Token counts of documents without moving their words between tasks.

Lengths of the corpus's frequent words come from a small table that every
task receives; other words are encoded by the model once per worker and
remembered.  Only each task's own list of frequent words is ever shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.llm.workers import worker_state

FREQUENT_WORDS = 1 << 15
WORKER_WORDS = 1_000_000

# The model writes a space as this sign, so both start a word alike.
_SPACE_SIGN = "▁"
_CUT = re.compile(f"(?<=[^ {_SPACE_SIGN}]) ")
_SPACE_RUN = re.compile(f"\\A |[ {_SPACE_SIGN}] ")


def split_words(text: str) -> list[str]:
    """``text`` cut at each space that starts a run of spaces; no vocabulary piece crosses such a place."""
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def check_model(processor) -> None:
    """Raises unless the model's pieces keep spaces at their start and its text rules are the identity."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = formats.ModelProto()
    model.ParseFromString(processor.serialized_model_proto())
    rules = model.normalizer_spec
    inner = any(_SPACE_SIGN in p.piece.lstrip(_SPACE_SIGN) for p in model.pieces)
    if inner or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or rules.precompiled_charsmap.strip(b"\0"):
        raise ValueError("word-wise counting needs a model without text normalisation whose pieces start with their spaces")


class WordLengths(dict):
    """Number of tokens of a space and a word: frequent words first, others by the model, remembered."""

    def __init__(self, model: bytes, frequent: dict[str, int], limit: int = WORKER_WORDS):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.processor = SentencePieceProcessor(model_proto=model)
        self.frequent = frequent
        self.limit = limit

    def __missing__(self, word: str) -> int:
        # The model puts a space before each text, but gives nothing at all for an empty one.
        n = len(self.processor.encode(word, num_threads=1)) if word else 1
        if len(word) <= 64:
            if len(self) >= self.limit + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, split_words(text))) if text else 0


def frequent_words(docs: DataFrame, text: str, size: int = FREQUENT_WORDS) -> list[str]:
    """About the ``size`` most frequent words of all documents.

    Each task counts its own words and passes on only its ``size`` most
    frequent ones.  The choice affects speed alone, never a count.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    seen.update(split_words(value))
                if len(seen) > 16 * size:
                    seen = Counter(dict(seen.most_common(4 * size)))
        top = [(w, n) for w, n in seen.most_common(size) if len(w) <= 64]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    found = docs.select(text).mapInArrow(local, "word string, n long")
    ranked = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in ranked.collect()]


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts equal the SentencePiece model's own, without begin and end marks.
    A null text counts as empty (0 tokens); repeated rows and null keys stay
    as they are; an empty table gives no rows; other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model_file, "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    check_model(processor)
    words = [w for w in frequent_words(docs, text) if w]
    frequent = docs.sparkSession.sparkContext.broadcast((model, dict(zip(words, map(len, processor.encode(words, num_threads=1))))))
    table_id = uuid.uuid4().hex
    key_type = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = worker_state(("word lengths", table_id), lambda: WordLengths(*frequent.value))
        for batch in batches:
            n = pa.array(map(lengths.count, batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], ["row_key", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce(text, F.lit(""))).cast("long")
    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("row_text"), size.alias("row_bytes"))
    return rows.mapInArrow(count, f"row_key {key_type}, n_bytes long, n_tokens long").withColumnRenamed("row_key", key)
