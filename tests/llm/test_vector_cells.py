"""Cells of close vectors: no link is lost, and clustered vectors are not repeated more often as they grow in number."""

from __future__ import annotations

import numpy as np
import pytest

from beamline.llm import embeddings


def clustered(n: int, clusters: int, size: int = 32) -> np.ndarray:
    rng = np.random.default_rng(n)
    return rng.normal(size=(clusters, size)).repeat(n // clusters, axis=0) + 0.15 * rng.normal(size=(n, size))


def plain(vectors: list, labels: list, keys: list) -> list[tuple]:
    ok = [i for i, v in enumerate(vectors) if v is not None]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ok}
    links = {i: [j for j in ok if i != j and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] if i in unit else [] for i in range(len(vectors))}
    out = []
    for i in range(len(vectors)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        known = [keys[j] for j in seen if keys[j] is not None]
        first = min(known) if known else None
        out.append((keys[i], len(links[i]), first, keys[i] == first))
    return out


@pytest.mark.parametrize("tile", [16, 64])
def test_links_over_cells_with_shared_and_missing_keys(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile)
    rng = np.random.default_rng(1)
    vectors = [*clustered(300, 20).tolist(), *rng.normal(size=(200, 32)).tolist(), None]
    vectors += vectors[:3]
    labels = [i % 2 for i in range(len(vectors))]
    keys = [None if i % 11 == 0 else i // 2 for i in range(len(vectors))]
    table = spark.createDataFrame(list(zip(keys, vectors, labels)), "vec_id long, embedding array<double>, label int").repartition(3)
    found = [tuple(r) for r in embeddings.near_duplicates(table).collect()]
    assert sorted(found, key=str) == sorted(plain(vectors, labels, keys), key=str)


def test_clustered_vectors_grow_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 200)
    copies = []
    for n in (2000, 8000):
        rows = [(0, v, i) for i, v in enumerate(clustered(n, n // 20).tolist())]
        classes = spark.createDataFrame(rows, "label int, vector array<double>, node long")
        copies.append(embeddings.in_cells(classes, embeddings.cell_centres(classes, 0.2), 0.2).count() / n)
    assert max(copies) < 1.5  # comparing all pairs of tiles would repeat each row 20 and 80 times
