import os

import pytest

#: Made-up texts with odd rows: null, empty, blank, one word, repeated rows and a long one.
ODD_TEXTS = [None, "", " \n\t ", "word", "Ünï ©ode 日本 語", "a b c " * 3000, "same text\nof two\nrows here\nend", "same text\nof two\nrows here\nend"]


@pytest.fixture()
def odd_docs(spark):
    """Documents with null and repeated ids, and columns named like the operators' own."""
    rows = [(i, text, "x", 1, "y") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "text of a row without id", None, None, None), rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, `row` int, content string")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
