import random
import re

import numpy as np
import pytest

from condoflow.llm import jaccard_join
from condoflow.llm.jaccard_join import PrefixTree, jaccard_components


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets, percent=80):
    """Smallest index reachable over links, every pair compared."""
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if own == old else own for own in least]
    return least


@pytest.mark.parametrize("size", [jaccard_join.GROUP_SIZE, 60])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(jaccard_join, "GROUP_SIZE", size)
    random.seed(7)
    words = [f"Word{i}" for i in range(400)]
    passage = random.choices(words, k=20)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "two one"]
    for _ in range(30):
        text = random.choices(words, k=random.choice([6, 40, 150])) + passage * random.randrange(2)
        for _ in range(random.choice([1, 2, 8])):
            text = list(text)
            text[random.randrange(len(text))] = random.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingles(text) for text in texts]
    expected = components(sets)
    assert 10 < len(set(expected)) < len(texts) - 10
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_components(docs).collect()}
    assert got == {i: (len(own), expected[i]) for i, own in enumerate(sets)}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_tree_connects_the_same_sets_as_all_pairs(percent):
    random.seed(percent)
    classes = np.random.default_rng(1).integers(0, 4, 1 << jaccard_join.CELL_BITS).astype(np.uint8)
    for _ in range(60):
        base = [random.getrandbits(64) for _ in range(random.choice([3, 12, 40]))]
        sets = []
        for _ in range(random.randrange(2, 25)):
            sets.append({own for own in base if random.random() < random.choice([0.5, 0.9, 0.99])} | {random.getrandbits(64) for _ in range(random.randrange(3))} or {1})
        links = PrefixTree(list(range(len(sets))), [np.array(sorted(own), np.uint64) for own in sets], classes).links(percent)
        assert all(100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) for a, b in links) and len(links) < len(sets)
        least = list(range(len(sets)))
        for a, b in links:
            old, new = max(least[a], least[b]), min(least[a], least[b])
            least = [new if own == old else own for own in least]
        assert least == components(sets, percent)


def test_odd_rows(spark, odd_docs, no_docs):
    got = jaccard_components(odd_docs.withColumn("node", odd_docs["id"]))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    rows = sorted(map(tuple, got.collect()), key=str)
    # rows 6 (twice) and 7 are one text; the row without id has a text of its own
    assert rows == sorted([(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 4), (5, 3, 5), (6, 3, 6), (6, 3, 6), (7, 3, 6), (None, 2, None)], key=str)
    assert jaccard_components(no_docs).count() == 0
