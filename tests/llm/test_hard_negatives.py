"""Hard negatives against a comparison of all rows, on made-up vectors."""

import numpy as np
import pytest

from spcflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, anchors, positives=5, negatives=3):
    rows = sorted((i, label, np.floor(np.asarray(v, np.float32).astype(float) * 256).astype(int)) for i, v, label in rows)
    ids, labels, x = (np.array(c) for c in zip(*rows))
    out = set()
    for k in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[k]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:positives]:
            fits = [j for j in order if labels[j] != labels[k] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out |= {(int(ids[k]), int(ids[p]), r + 1, int(ids[j]), int(score[p]), int(score[j]))
                    for r, j in enumerate(fits[:negatives])}
    return out


def made_up(n, seed=1):
    """Tight groups, scattered rows, many equal ones, and uneven lengths."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, 8))
    vectors = np.where(r.random(n)[:, None] < 0.7, centres[r.integers(0, 12, n)] + 0.1 * r.normal(size=(n, 8)), r.normal(size=(n, 8)))
    vectors[: n // 5] = centres[0]
    vectors *= r.choice([0.2, 1, 3], n)[:, None]
    return [(int(i), v.tolist(), int(label)) for i, v, label in zip(r.permutation(n), vectors, r.integers(0, 4, n))]


@pytest.mark.parametrize("shard_values", [hn.SHARD_VALUES, 4_000])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, shard_values):
    monkeypatch.setattr(hn, "SHARD_VALUES", shard_values)
    rows = made_up(3000)
    odd = [(9001, None, 1), (9002, [1.0] * 8, None), (9003, [float("nan")] * 8, 1), (9004, [None] + [1.0] * 7, 1),
           (9005, [1.0], 1), (None, [1.0] * 8, 1), (9006, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*r, "extra") for r in rows + odd], SCHEMA)
    got = {tuple(r) for r in hn.hard_negatives(table, table.where("vec_id % 40 = 0 or vec_id > 9000")).collect()}
    assert got == expected(rows, [i for i in range(0, 3000, 40)]) and len(got) > 500


def test_a_tree_covers_all_rows_and_its_bounds_hold():
    vectors = np.floor(np.array([v for _, v, _ in made_up(2500, 2)]) * 256)
    points, _ = hn.lengthened(vectors)
    tree = hn.cover_tree(points)
    assert sorted(tree["rows"]) == list(range(2500)) and tree["leaf"].sum() > 5
    leaves = [(a, b) for a, b, leaf in zip(tree["first"], tree["last"], tree["leaf"]) if leaf]
    assert sorted(x for a, b in leaves for x in range(a, b)) == list(range(2500))
    shard = hn.Shard(np.arange(2500), np.zeros(2500, int), vectors, tree)
    least, most = shard.bounds(vectors[:50])
    for node, (a, b) in enumerate(zip(tree["first"], tree["last"])):
        score = vectors[:50] @ vectors[tree["rows"][a:b]].T
        assert (score.min(axis=1) >= least[:, node]).all() and (score.max(axis=1) <= most[:, node]).all()


def test_tables_without_pairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, empty).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (2, [0.9, 0.1], 2, "")], SCHEMA)
    assert hn.hard_negatives(alone, alone).count() == 0
    below = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (2, [-1.0, 0.0], 1, ""), (3, [-0.7, 0.0], 2, "")], SCHEMA)
    assert hn.hard_negatives(below, below.where("vec_id = 1")).count() == 0
