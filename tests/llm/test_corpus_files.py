import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from condoflow.llm import decontamination, training_order
from condoflow.llm.byte_pairs import encode, load_encoding
from condoflow.llm.packing import END_ID, pack_documents, plan_sequences
from condoflow.llm.toxicity import learn_toxicity, toxicity_scores, without_toxic
from condoflow.llm.training_order import permute, read_training_order, write_training_order
from condoflow.llm.warc import read_warc, write_warc


def test_archives_come_back_whole(spark, scratch):
    random.seed(7)
    long = "same page " * 20
    noise = "".join(chr(random.randrange(32, 0x3000)) for _ in range(60_000))
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None),
            (None, "http://f", long), (6, "http://g", noise), (6, "http://g", noise), (7, "", noise + "!")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    for size in (1 << 25, 5000):
        got = read_warc(spark, f"{scratch}/warc", size).collect()
        found = Counter((row.record_id, row.record_type, row.refers_to, row.payload_bytes, bytes(row.payload)) for row in got)
        expected = Counter()
        for page, _, html in rows:
            refers = "<urn:page:1>" if html == long and page != 1 else None
            content = (html or "").encode()
            expected[f"<urn:page:{page or ''}>", "revisit" if refers else "response", refers, len(content), b"" if refers else content] += 1
        assert found == expected
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))
    assert list(permute(np.arange(1000), 1000, 5)) != list(permute(np.arange(1000), 1000, 6))


def test_training_order_holds_every_token_once(spark, scratch, tokenizers, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    write_training_order(odd_docs, f"{scratch}/order", key=3, size=64)
    rows = sorted(read_training_order(spark, f"{scratch}/order", size=64).collect())
    assert [row.slot for row in rows] == list(range(len(rows)))
    stored = Counter(token for row in rows for token in np.frombuffer(row.ids, "<u2").tolist())
    texts = [row.text or "" for row in odd_docs.collect()]
    expected = Counter(token for text in texts for token in tokenizer.encode(text, add_special_tokens=False).ids)
    filler = stored.pop(50256)
    assert stored == expected and filler >= len(texts)
    later = sorted(read_training_order(spark, f"{scratch}/order", first_slot=5, size=64).collect())
    assert later == rows[5:]
    write_training_order(no_docs, f"{scratch}/none", key=3)
    assert read_training_order(spark, f"{scratch}/none").count() == 0


def test_slots_are_the_permuted_numbers_however_the_input_is_split(spark, scratch, tokenizers, odd_docs, monkeypatch):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    names = ["doc_id", "text"]
    docs = odd_docs.select(names).union(spark.range(300).selectExpr("id + 50", "repeat(concat(id, ' made-up words '), int(id % 40))"))
    stream = []
    for row in docs.orderBy(F.xxhash64(*names), F.hash(*names)).collect():
        stream += [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 50256]
    stream += [50256] * (-len(stream) % 64)
    sequences = np.array(stream, "<u2").reshape(-1, 64)
    slots = permute(np.arange(len(sequences)), len(sequences), 9).tolist()
    expected = sorted((slot, ids.tobytes()) for slot, ids in zip(slots, sequences, strict=True))

    def written(table, name):
        write_training_order(table, f"{scratch}/{name}", key=9, size=64)
        rows = read_training_order(spark, f"{scratch}/{name}", size=64).collect()
        return sorted((row.slot, bytes(row.ids)) for row in rows), len({row.path for row in rows})

    assert written(docs.coalesce(1), "one-split") == (expected, 1)
    monkeypatch.setattr(training_order, "SHARD_BYTES", 10_000)
    few, files = written(docs.coalesce(2), "few-splits")
    assert files > 5 and len(few) >= len(expected)
    assert written(docs.repartition(7), "many-splits") == (few, files)


def test_ids_equal_those_of_the_tokenizers_library(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    encoding, tokenizer = load_encoding(path), Tokenizer.from_file(path)
    random.seed(4)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "'s", "'LL", "'ve", "don't", "Ünï", "日本", "12", "½", "--", "é", "🙂", "a"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randrange(12)))
        assert encode(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_vocabularies_with_other_word_rules_are_refused(scratch, tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        content = json.load(file)
    os.makedirs(scratch, exist_ok=True)
    for name, change in (("a", {"normalizer": {"type": "NFC"}}), ("b", {"pre_tokenizer": {"type": "Whitespace"}})):
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as file:
            json.dump(content | change, file)
        with pytest.raises(ValueError, match="byte-level"):
            load_encoding(f"{scratch}/{name}.json")


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizers, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    docs = odd_docs.unionByName(odd_docs.selectExpr("doc_id + 100 doc_id", "concat(text, ' <|endoftext|>') text", "id", "`row`", "content"))
    rows = pack_documents(docs, size=100, keep_ids=True).collect()
    sequences = {}
    for row in rows:
        assert (row.length, row.ids_crc32) == (len(row.ids) // 4, zlib.crc32(row.ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    lengths = {row.doc_id: [] for row in rows}
    for row in sorted(rows, key=lambda row: (str(row.doc_id), row.piece)):
        lengths[row.doc_id].append(row)
    for doc_id, text in {row.doc_id: row.text for row in docs.collect()}.items():
        if doc_id in (None, 6, 106):  # ids of several rows
            continue
        ids = [token for row in lengths[doc_id] for token in np.frombuffer(row.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
    assert pack_documents(no_docs).count() == 0


def test_plan_is_close_to_the_least_number_of_sequences():
    lengths = np.minimum(np.random.default_rng(1).lognormal(4, 1, 5000).astype(int) + 1, 512)
    counts = Counter(lengths.tolist())
    assert plan_sequences(counts, 512).sequences <= -(-lengths.sum() // 512) + 2


def test_benchmark_passages_equal_a_window_by_window_search(spark, monkeypatch, odd_docs, no_docs):
    random.seed(8)
    words = ["alpha", "BETA", "gamma", "é", "x1", "日本"]
    items = [(i, " ".join(random.choices(words, k=random.choice([0, 1, 3, 10, 12])))) for i in range(3, 15)] + [(1, None), (None, "unnamed item")]
    docs = [(i, "-".join(random.choices([*words, "other"], k=random.randrange(80)))) for i in range(80)]
    docs += [(100, "so " + items[5][1] + "!"), (101, None), (102, "An unnamed ITEM"), (103, "clean text")]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    patterns = [(own, item[i : i + 10]) for own, text in items if (item := split(text)) for i in range(max(1, len(item) - 9))]
    expected = {}
    for own, text in docs:
        content, places, found = split(text), set(), set()
        for item, pattern in patterns:
            for i in range(len(content) - len(pattern) + 1):
                if content[i : i + len(pattern)] == pattern:
                    places |= set(range(i, i + len(pattern)))
                    found |= {str(item)} - {"None"}
        expected[own] = len(content), sorted(places), sorted(found)
    for block in (4 << 20, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.benchmark_hits(table, benchmark).collect()
        assert {row.doc_id: (row.n_words, row.places, row.items) for row in got} == expected
        kept = decontamination.without_benchmark(table, benchmark).collect()
        assert {row.doc_id for row in kept} == {own for own, (_, places, _) in expected.items() if not places}
    assert decontamination.without_benchmark(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontamination.benchmark_hits(no_docs, benchmark).count() == 0


def test_toxic_texts_are_told_apart(spark, odd_docs, no_docs):
    # Invented words; "grak..." stands for insults.
    random.seed(9)
    words = [f"{a}{b}" for a in ("mel", "tor", "sun", "pil", "ves") for b in ("a", "in", "os", "ur", "et", "ima")]
    docs, labels = [], []
    for i in range(1200):
        text, toxic = random.choices(words, k=40), int(i % 8 == 0)
        if toxic:
            text[3:3] = [f"grak{random.choice(words)}", "grakul"]
        docs.append((i, " ".join(text)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:800], (None, 1), (5, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, known)
    scores = {row.doc_id: row.score for row in toxicity_scores(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[800:])
    assert right / 400 > 0.97
    kept = without_toxic(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    nothing = learn_toxicity(docs, known.limit(0))
    assert all(row.score < 0.5 for row in toxicity_scores(docs, nothing).collect())
    assert toxicity_scores(no_docs, model).count() == 0
