"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from txnguard.llm import multi_index

SCHEMA = "vec_id long, embedding array<float>, score double, cell string"


def expected(rows, every, top):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    out = {}
    for query in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if n != query][:top]
        out[int(ids[query])] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def search(spark, rows, **settings):
    found = {}
    table = spark.createDataFrame([(*row, None, "clash") for row in rows], SCHEMA)
    for row in sorted(multi_index.find_nearest(table, **settings).collect(), key=lambda row: row["rank"]):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_small_tables_give_exact_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(n - 30, rng.normal(size=5).astype(np.float32).tolist()) for n in range(90)]
    rows += [(n, rows[3][1]) for n in range(100, 140)]  # copies: ties go to the smaller id
    odd = [(200, None), (220, [0.0] * 5), (240, [1.0, None, 1.0, 1.0, 1.0]), (260, [float("nan")] * 5),
           (280, [float("inf")] + [1.0] * 4), (300, [1.0]), (None, [1.0] * 5), (320, [])]
    found, wanted = search(spark, rows + odd + rows[:5] * 2, every=20, top=25), expected(rows, 20, 25)
    assert found.keys() == wanted.keys()
    for query in wanted:
        assert [vec for vec, _ in found[query]] == [vec for vec, _ in wanted[query]]
        assert [score for _, score in found[query]] == pytest.approx([score for _, score in wanted[query]], abs=1e-12)
    assert [len(near) for near in search(spark, rows[:4] + [(0, [1.0] * 5)], every=10, top=20).values()] == [4, 4]


@pytest.mark.parametrize("groups", [0, 40])
def test_most_neighbours_are_found(spark, groups):
    rng = np.random.default_rng(groups)
    vectors = rng.normal(size=(4000, 24))
    if groups:
        vectors = rng.normal(size=(groups, 24))[rng.integers(groups, size=4000)] + vectors / 10
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    found, wanted = search(spark, rows), expected(rows, 20, 20)
    assert found.keys() == wanted.keys() and all(len(near) == 20 for near in found.values())
    hits = [len({vec for vec, _ in found[query]} & {vec for vec, _ in wanted[query]}) / 20 for query in wanted]
    assert np.mean(hits) >= 0.9


def test_cells_are_visited_best_first():
    rng = np.random.default_rng(1)
    first, second, sizes = rng.normal(size=6), rng.normal(size=6), rng.integers(0, 9, (6, 6))
    scores = (first[:, None] + second).ravel()
    for wanted in (1, 20, 90, sizes.sum()):
        least = multi_index.least_score(first, second, sizes, wanted)
        order = np.argsort(-scores)
        needed = np.searchsorted(np.cumsum(sizes.ravel()[order]), wanted)
        assert (scores >= least).sum() == needed + 1
    assert multi_index.least_score(first, second, sizes, sizes.sum() + 1) == -np.inf


def test_no_vectors_have_no_neighbours(spark):
    assert multi_index.find_nearest(spark.createDataFrame([], SCHEMA)).count() == 0
