"""Hard negatives against a search through all pairs of small invented vectors."""

import numpy as np
import pytest

from trigscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, leaf string, rank string"


def invented() -> list[tuple]:
    """Made up for the tests: clusters, copies of one vector, opposite vectors and damaged rows."""
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(6, 8))
    rows = [(i, int(rnd.integers(3)), (centres[i % 6] + rnd.normal(scale=0.4, size=8)).tolist()) for i in range(300)]
    rows += [(i, i % 3, centres[0].tolist()) for i in range(300, 420)]
    rows += [(420, 0, (-centres[0]).tolist()), (421, 1, [0.0] * 8), (422, 1, [1.0, 2.0]), (423, 2, [])]
    rows += [(430, None, [1.0] * 8), (440, 1, None), (450, 1, [1.0] * 7 + [None]), (460, 1, [float("nan")] * 8), (470, 1, [float("inf")] + [0.0] * 7), (None, 1, [1.0] * 8)]
    return rows + rows[:20]  # rows read twice count once


def expected(rows, every: int) -> set[tuple]:
    kept = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and None not in vector and np.isfinite(vector).all():
            kept[vec_id] = (label, np.floor(256 * np.float32(vector).astype(float)).astype(int).tolist() + [0] * (8 - len(vector)))
    ids = sorted(kept)
    label, x = np.array([kept[i][0] for i in ids]), np.array([kept[i][1] for i in ids])
    out = set()
    for a in (row for row, i in enumerate(ids) if i % every == 0):
        score = (x @ x[a]).tolist()
        order = sorted(range(len(ids)), key=lambda row: (-score[row], row))
        for p in [row for row in order if label[row] == label[a] and row != a][:5]:
            fits = [n for n in order if label[n] != label[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("leaf, block", [(256, 4096), (8, 16)], ids=["one leaf", "many leaves and blocks"])
def test_negatives_match_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", leaf)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    table = spark.createDataFrame([(*row, "taken", "taken") for row in invented()], SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, anchor_every=10).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(invented(), 10)


def test_stored_ranges_rule_out_leaves_but_never_a_match():
    rnd = np.random.default_rng(2)
    vectors = np.round(100 * (rnd.normal(size=(20, 4))[rnd.integers(20, size=3000)] + rnd.normal(scale=0.05, size=(3000, 4)))).astype(np.int16)
    tree = hard_negatives.SplitTree.fit(vectors[:2000])
    leaf = tree.leaves(vectors)
    for number in np.unique(leaf).tolist():
        for row in tree.ranges(number, vectors[leaf == number]):
            tree.widen(*row)
    anchors = vectors[:50]
    scores = anchors.astype(int) @ vectors.T.astype(int)
    low, high = np.sort(scores, axis=1)[:, [-20, -10]].T
    visited = np.zeros((50, len(tree.paths)), bool)
    for number, rows in tree.reached(anchors, low, high):
        visited[rows, number] = True
    who, which = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert visited[who, leaf[which]].all()
    assert visited.mean() < 0.5


def test_large_components_are_multiplied_exactly(spark):
    table = spark.createDataFrame([(0, 0, [3e6, 1.0]), (1, 0, [3e6, 2.0]), (2, 1, [1e6, 3.0])], "vec_id long, label int, embedding array<double>")
    a, b, c = ([int(256 * x) for x in v] for v in ([3e6, 1.0], [3e6, 2.0], [1e6, 3.0]))
    score = lambda x, y: sum(i * j for i, j in zip(x, y))
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(table).collect()] == [(0, 1, 1, 2, score(a, b), score(a, c))]


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
