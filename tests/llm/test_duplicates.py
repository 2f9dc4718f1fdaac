import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from condoflow.llm import simhash, substring_dedup
from condoflow.llm.components import connected_components
from condoflow.llm.line_dedup import without_repeated_lines
from condoflow.llm.simhash import fingerprint_links, near_duplicates, one_of_each, plan_parts


def test_lines_of_later_windows_go(spark, no_docs):
    passage = "one\ntwo\nthree\nfour"
    rows = [
        (1, f"start\n{passage}\nend", 99),
        (2, f"other\n\n{passage}\n\nlast", 99),
        (3, passage, 99),
        (4, "one\ntwo\nnew", 99),
        (5, None, None),
        (6, "", 0),
        (None, "a\nb\nc", 5),
        (7, "x\na\nb\n \nc", 9),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn("cuts", docs_marker())
    got = {row.doc_id: (row.text, row.n_chars, row.cuts) for row in without_repeated_lines(docs).collect()}
    assert got == {
        1: (rows[0][1], 99, "m"), 2: ("other\n\n\nlast", 12, "m"), 3: ("", 0, "m"), 4: (rows[3][1], 99, "m"),
        5: (None, None, "m"), 6: ("", 0, "m"), None: ("a\nb\nc", 5, "m"), 7: ("x", 1, "m"),
    }
    assert without_repeated_lines(no_docs).count() == 0


def docs_marker():
    from pyspark.sql import functions as F

    return F.lit("m")


def groups_of(ids, prints, distance):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                parent[root(i)] = root(j)
    least = defaultdict(lambda: float("inf"))
    for i, own in enumerate(ids):
        least[root(i)] = min(least[root(i)], own)
    return {own: least[root(i)] for i, own in enumerate(ids)}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark, no_docs):
    random.seed(4)
    words = [f"Word{i}" for i in range(300)]
    texts = [None, "", " ", "one two"]
    for _ in range(25):
        text = random.choices(words, k=random.choice([5, 60, 200]))
        for _ in range(random.choice([1, 2, 5])):
            text = list(text)
            text[random.randrange(len(text))] = random.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(docs).collect()
    prints = [fingerprint(text) for text in texts]
    assert {row.doc_id: row.fingerprint % (1 << 64) for row in got} == dict(enumerate(prints))
    expected = groups_of(range(len(texts)), prints, 4)
    assert {row.doc_id: row.component_id for row in got} == expected
    kept = [row.doc_id for row in one_of_each(docs.coalesce(1)).collect()]
    assert sorted(expected[own] for own in kept) == sorted(set(expected.values()))
    assert near_duplicates(no_docs).count() == one_of_each(no_docs).count() == 0


@pytest.mark.parametrize("rows", [simhash.GROUP_ROWS, 20])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", rows)
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(40)}
    for own in list(prints):
        prints |= {own ^ sum(1 << bit for bit in random.sample(range(64), random.randrange(7))) for _ in range(5)}
    prints = sorted(prints)
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints], "fingerprint long")
    found = {row.node % (1 << 64): row.component for row in connected_components(fingerprint_links(table)).collect()}
    expected = groups_of(prints, prints, 4)
    together = defaultdict(set)
    for own in prints:
        together[found.get(own, own)].add(expected[own])
    assert all(len(own) == 1 for own in together.values()) and len(together) == len(set(expected.values()))


def test_a_hot_key_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 100)
    rows = spark.range(1000).selectExpr("0 part", "7L key", "id fingerprint", "true stored").union(spark.sql("SELECT 1, 7L, 5L, true"))
    found = simhash._sliced(rows, 2).groupBy("part", "key").agg(F.count("*").alias("n"), F.collect_set("fingerprint").alias("own")).collect()
    hot = [set(row.own) for row in found if row.part % 2 == 0]
    assert len(hot) == 55 and max(map(len, hot)) < 300 and len(found) == 56
    assert all(any(a in own and b in own for own in hot) for a in range(0, 1000, 83) for b in range(0, 1000, 71))


@pytest.mark.parametrize("total", [0, 10**5, 10**7, 10**10])
def test_radii_leave_no_pair_out(total):
    parts = plan_parts(total, np.diag(np.full(64, total // 2)), 4)
    assert sum(radius + 1 for _, radius in parts) == 5
    bits = [bit for part, _ in parts for bit in part]
    assert len(bits) == len(set(bits))


@pytest.mark.parametrize("keep", ["first", "none"])
@pytest.mark.parametrize("stretches", [1000, 3])
def test_repeated_bytes_equal_a_window_by_window_search(spark, monkeypatch, keep, stretches):
    monkeypatch.setattr(substring_dedup, "GROUP_STRETCHES", stretches)
    random.seed(6)
    words = ["".join(random.choices("abcdeé", k=random.randrange(2, 8))) for _ in range(50)]
    common = " ".join(random.choices(words, k=12))
    texts = [None, "", "aaaa" * 40, "short"]
    for _ in range(60):
        middle = common[random.randrange(9) : random.randrange(40, 60)]
        texts.append(" ".join(random.choices(words, k=15)) + random.choice(["", middle]) + " ".join(random.choices(words, k=9)))
    texts += texts[:8]
    length, places, contents = 30, defaultdict(list), [(text or "").encode() for text in texts]
    for i, content in enumerate(contents):
        for start in range(len(content) - length + 1):
            places[content[start : start + length]].append((i, start))
    gone = [set() for _ in texts]
    for own in places.values():
        for i, start in own[keep == "first" :] if len(own) > 1 else []:
            gone[i] |= set(range(start, start + length))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in substring_dedup.without_repeated_substrings(docs, length, keep).collect():
        content, cut = contents[row.doc_id], gone[row.doc_id]
        assert bytes(row.kept) == bytes(byte for i, byte in enumerate(content) if i not in cut)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(content), len(cut), len([i for i in cut if i - 1 not in cut]))


def test_odd_rows(odd_docs, no_docs):
    assert without_repeated_lines(odd_docs).columns == odd_docs.columns
    assert without_repeated_lines(odd_docs).count() >= odd_docs.count()
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert one_of_each(odd_docs).columns == odd_docs.columns
    assert substring_dedup.without_repeated_substrings(odd_docs).count() >= odd_docs.count()
    assert substring_dedup.without_repeated_substrings(no_docs).count() == 0
