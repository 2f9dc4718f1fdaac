import numpy as np
import pytest

from condoflow.llm import hard_negatives as mining

COLUMNS = "id long, label int, vector array<float>"


def mined(rows, anchors, positives=5, negatives=10):
    """Every pair scored, one by one."""
    rows = [(own, label, np.floor(256 * np.array(vector, np.float32).astype(float))) for own, label, vector in rows]
    found = set()
    for anchor, wanted, asked in rows:
        if not anchors(anchor):
            continue
        scores = sorted((-int(asked @ vector), own, label) for own, label, vector in rows if own != anchor)
        for positive, own, _ in [s for s in scores if s[2] == wanted][:positives]:
            inside = [s for s in scores if s[2] != wanted and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found |= {(anchor, own, k + 1, other, -positive, -score) for k, (score, other, _) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "TREE_ROWS", 150)
    monkeypatch.setattr(mining, "LEAF_ROWS", 8)
    monkeypatch.setattr(mining, "QUERY_ROWS", 7)
    random = np.random.default_rng(3)
    middles = random.normal(size=(12, 6))
    rows = []
    for i in range(700):
        vector = middles[random.integers(12)] + spread * random.normal(size=6)
        rows.append((i, int(random.integers(4)), (vector * random.choice([0.1, 1, 2])).tolist()))
    rows += [(700 + i, i % 4, rows[i % 9][2]) for i in range(100)]
    vectors = spark.createDataFrame(rows, COLUMNS)
    got = mining.hard_negatives(vectors, vectors.filter("id % 20 = 0")).collect()
    assert len(got) > 100 and sorted(map(tuple, got)) == sorted(mined(rows, lambda own: own % 20 == 0))


def test_bounds_hold_for_every_row_below_a_node():
    random = np.random.default_rng(5)
    rows = np.floor(random.normal(size=(900, 4)) * 50)
    tree = mining.build_tree(np.arange(900), np.zeros(900, np.int64), rows)
    lifted = np.column_stack([tree.rows, np.sqrt(np.maximum(tree.norm**2 - (tree.rows.astype(float) ** 2).sum(axis=1), 0))])
    centres = np.column_stack([tree.centre, np.sqrt(np.maximum(tree.norm**2 - (tree.centre.astype(float) ** 2).sum(axis=1), 0))])
    assert len(tree.radius) > 10 and sorted(tree.ids) == list(range(900))
    for centre, radius, start, end, below in zip(centres, tree.radius, tree.start, tree.end, tree.children, strict=True):
        assert np.sqrt(((lifted[start:end] - centre) ** 2).sum(axis=1)).max() <= radius + 1e-6
        assert not len(below) or (tree.start[below].min(), tree.end[below].max()) == (start, end)


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.5, 9.0]), (3, 2, [0.5, 0.0]), (3, 2, [0.5, 0.0]),
        (4, None, [0.5, 0.0]), (5, 2, None), (6, 2, [0.5, None]), (7, 2, [0.5, float("nan")]), (8, 2, [float("inf"), 0.0]),
        (None, 2, [0.5, 0.0]), (9, 2, []), (10, 3, [-1.0, 0.0]),
    ]
    vectors = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "id AS score", "label AS cell")
    got = mining.hard_negatives(vectors, vectors.filter("id = 0 OR id = 10"))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)]
    assert mining.hard_negatives(vectors.limit(0), vectors).count() == mining.hard_negatives(vectors, vectors.limit(0)).count() == 0
    with pytest.raises(Exception, match="too long for exact scores"):
        mining.hard_negatives(spark.createDataFrame([(1, 1, [1e30])], COLUMNS), vectors).count()
