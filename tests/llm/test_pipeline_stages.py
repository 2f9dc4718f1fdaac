"""The operators that clean a corpus, one after the other, on odd and empty tables."""

import pytest

from condoflow.llm import decontamination, line_dedup, packing, simhash, toxicity
from condoflow.session import settle


@pytest.mark.parametrize("size", ["odd", "empty"])
def test_every_stage_takes_what_the_last_one_kept(spark, data_dir, size):
    tables = {name: spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    if size == "empty":
        tables = {name: table.limit(0) for name, table in tables.items()}
    docs = tables["documents"]
    stages = [
        lambda docs: toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, tables["labels"])),
        line_dedup.without_repeated_lines,
        simhash.one_of_each,
        lambda docs: decontamination.without_benchmark(docs, tables["benchmark"]),
    ]
    for stage in stages:
        kept = settle(stage(docs), "stage")
        assert kept.columns == docs.columns
        assert not kept.select("doc_id").exceptAll(docs.select("doc_id")).count()
        assert size == "empty" or docs.count() / 2 < kept.count() <= docs.count()
        docs = kept
    # What is left has no repeated fingerprint and no benchmark passage, and every text is placed whole.
    assert simhash.near_duplicates(docs).where("doc_id <> component_id").count() == 0
    assert decontamination.benchmark_hits(docs, tables["benchmark"]).where("size(places) > 0").count() == 0
    packed = packing.pack_documents(docs)
    assert packed.select("doc_id").distinct().exceptAll(docs.select("doc_id")).count() == 0
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
