"""Deleted lines against a plain search for every repeated run."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from beamline.llm import repeated_lines

# Made up for these tests: each letter is a line of so many words.
LINES = {"a": "a a a", "b": "b", "c": "c c c c c c", "d": "d d", "e": "e e e e"}


def kept_lines(rows: list[tuple[int | None, list[str]]], least: int) -> list[list[str]]:
    """Every run of every text is compared with all earlier places that it does not overlap."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
    places = [(i, at) for i in order for at in range(len(rows[i][1]))]
    gone = {i: set() for i in order}
    for n, (i, at) in enumerate(places):
        own = rows[i][1]
        for j, start in places[:n]:
            other, size = rows[j][1], 0
            most = at - start if i == j else len(other) - start
            while size < most and at + size < len(own) and own[at + size] == other[start + size]:
                size += 1
            if sum(len(x.split()) for x in own[at : at + size]) >= least:
                gone[i].update(range(at, at + size))
    return [[x for k, x in enumerate(text) if k not in gone[i]] for i, (_, text) in enumerate(rows)]


@pytest.mark.parametrize("least, letters", [(7, "ab"), (9, "abcde"), (20, "abc")])
def test_later_copies_of_every_repeated_run_go(spark, least, letters):
    rng = np.random.default_rng(least)
    texts = [[LINES[x] for x in rng.choice(list(letters), n)] for n in rng.integers(0, 25, 40)]
    texts += [texts[0], texts[1] * 3, [LINES["a"]] * 30]
    keys = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]  # some are shared, some missing
    table = spark.createDataFrame([(k, i, "\n".join(t)) for i, (k, t) in enumerate(zip(keys, texts))], "doc_id long, row long, text string").coalesce(1)
    found = {r.row: r.text for r in repeated_lines.remove_repeated_runs(table, least).collect()}
    assert found == {i: "\n".join(x) for i, x in enumerate(kept_lines(list(zip(keys, texts)), least))}


def test_a_passage_repeated_right_after_itself_stays_once(spark):
    line = " ".join(["word"] * 10)
    table = spark.createDataFrame([(1, "\n".join([line] * 20)), (1, "short")], "doc_id long, text string")
    assert sorted(r.text for r in repeated_lines.remove_repeated_runs(table).collect()) == ["short", "\n".join([line] * 5)]


def test_shortest_runs():
    for words in product([1, 3, 8], repeat=5):
        ahead, back = repeated_lines.shortest_runs(np.array(words), 9)
        for i in range(5):
            assert ahead[i] == min((n for n in range(1, 6 - i) if sum(words[i : i + n]) >= 9), default=0)
            assert back[i] == min((n for n in range(1, i + 2) if sum(words[i + 1 - n : i + 1]) >= 9), default=0)


def test_lines_of_many_texts_come_in_one_batch():
    class Rows:
        """Stands in for a table, to get the function that its tasks run."""

        def mapInArrow(self, task, schema):
            return task

    texts = ["\n".join([LINES["c"], LINES["a"]])] * 100
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts)], ["row", "text"])
    found = list(repeated_lines.line_table(Rows(), 9)(iter([batch])))
    assert [x.num_rows for x in found] == [200]
    assert found[0].column(0).to_pylist() == [i // 2 for i in range(200)]
