from importlib.resources import files
from itertools import combinations

import duckdb
import numpy as np
import pytest

from condoflow.llm.filter_audit import SUBSETS, filter_interactions, surviving

KEYS = ["part", "filter_order", "step"]


def sql_result(documents, labels):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return con.execute(files("condoflow.llm").joinpath("filter_interactions.sql").read_text()).df().sort_values(KEYS)


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_steps_equal_applying_the_filters_in_sql(spark, data_dir, size):
    docs, labels = (spark.read.parquet(f"{data_dir}/{size}/{name}.parquet") for name in ("documents", "labels"))
    got = filter_interactions(docs, labels).toPandas().sort_values(KEYS)
    assert len(got) and got.values.tolist() == sql_result(docs.toPandas(), labels.toPandas()).values.tolist()


def test_every_subset_keeps_what_fails_none_of_its_filters():
    cells = np.random.default_rng(1).integers(0, 9, (SUBSETS, 3))
    for subset, left in enumerate(surviving(cells)):
        assert left.tolist() == sum(cells[mask] for mask in range(SUBSETS) if not mask & subset).tolist()


def test_copies_hot_texts_and_odd_rows(spark, odd_docs, no_docs):
    rows = [(i, "same", "a" if i % 3 else None) for i in range(9, 0, -1)] + [(1, "same", "a"), (None, "same", "a"), (None, None, "a"), (20, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 1, None), (6, None, 1)], "doc_id long, quality int, toxic int")
    got = {(row.part, row.filter_order): row for row in filter_interactions(docs, labels).filter("step = 1").collect()}
    assert len(got) == 240
    # ids 2, 4, 5, 7 and 8 repeat the text of id 1, which has two rows; rows without id are no copies
    first = got["a", "EABCD"]
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (5, 5, 1, 0)
    assert (got["", "EABCD"].kept, got["", "EABCD"].removed, got["", "EABCD"].toxic_lost) == (0, 3, 1)
    assert got["a", "ABCDE"].removed == 10
    few = labels.limit(0)
    assert filter_interactions(odd_docs.withColumnRenamed("id", "source"), few).count() == 2 * 600
    assert filter_interactions(no_docs.selectExpr("*", "'' source"), few).count() == 0


def test_a_document_may_fail_any_set_of_filters(spark):
    words = [f"w{i}" for i in range(200)]
    base = {"A": words[:150], "B": words[:90] * 3, "C": ["ABCDEF"], "D": ["#"]}
    texts = []
    for size in range(5):
        for failed in combinations("ABCD", size):
            text = base["A"] if "A" in failed else words
            text = ["w"] * 150 if {"A", "B"} <= set(failed) else base["B"] if "B" in failed else text
            texts.append(" ".join(text + ["CAPITALS" * 40] * ("C" in failed) + ["#"] * ("D" in failed)))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {row.filter_order: row for row in filter_interactions(docs, labels).filter("step = 4").collect()}
    assert got["ABCDE"].kept == 1 and all(got[order].unique_fails == 1 for order in ("BCDAE", "ACDBE", "ABDCE", "ABCDE"))
