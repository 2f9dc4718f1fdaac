import random
import re

from sentencepiece import SentencePieceProcessor

from condoflow.llm.repetition import quality_rules
from condoflow.llm.token_counts import token_counts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    hit = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)


def test_measures_equal_a_word_by_word_count(spark, odd_docs):
    random.seed(1)
    words = ["a", "bé", "#c", "日本", "d\n", "e\te"]
    texts = [" ".join(random.choices(words, k=random.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    texts = sorted(((row.doc_id, row.text) for row in docs.collect()), key=str)
    got = sorted(quality_rules(docs).collect(), key=lambda row: str(row.doc_id))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((str(i), *measures(text)) for i, text in texts) == sorted((str(row.doc_id), *(row[c] for c in columns)) for row in got)


def test_verdicts(spark, no_docs):
    plain = " ".join(f"word{i}" for i in range(100))
    line = "a line that comes again and again\n"
    docs = spark.createDataFrame([(1, plain), (2, "few words"), (3, line * 20), (4, None)], "doc_id long, text string")
    verdicts = {row.doc_id: (row.base_failed, row.kept) for row in quality_rules(docs).collect()}
    assert verdicts == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}
    assert quality_rules(no_docs).count() == 0


def test_token_counts_equal_the_piece_model(spark, odd_docs, no_docs, tokenizers):
    model = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    random.seed(2)
    parts = [" ", "  ", "▁", "\n", "<s>", "the", "ing", "é", "日", "　", "12", "\0", "Word", "."]
    texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = token_counts(docs, limit=100).join(docs.distinct(), "doc_id").select("text", "n_bytes", "n_tokens", "over_limit").collect()
    assert len(got) > 300
    for text, n_bytes, n_tokens, over in got:
        expected = len(model.encode(text or ""))
        assert (n_bytes, n_tokens, over) == (len((text or "").encode()), expected, expected > 100)
    assert token_counts(no_docs).count() == 0
