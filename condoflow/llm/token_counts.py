"""Token counts of a byte-pair vocabulary, without making token ids.

The count of a text is its number of initial symbols minus the merges that its
vocabulary allows.  Merges are found with a heap of adjacent pairs over a linked
list of symbols: the lowest rank goes first, the leftmost among equals.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

#: How a model writes a space; its pieces never have one after another character.
SPACE = "▁"
#: Words, and parts of words, remembered in each Python worker.  The first seen are kept:
#: common words turn up early, and the rest are counted each time.
CACHE_ENTRIES = 500_000


class PieceCounter:
    """Counts the pieces that a byte-pair piece model with byte fallback makes of a text.

    A text starts with a space of its own, as the model adds one.  Words are counted
    one by one and remembered, since no piece reaches across the start of a word.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        special = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [i for i in numbers if not any(test(i) for test in special)]
        self._ranks = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ranks):
            raise ValueError(f"{model_file}: pieces reach across the start of a word")
        #: Character pairs inside pieces: no merge crosses any other pair.
        self._joined = {p[i : i + 2] for p in self._ranks for i in range(len(p) - 1)}
        self._words = _Cache(self._count_word)
        self._parts = _Cache(self._count_part)

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
            words = [word[1:] for word in words]
        return sum(map(self._words.__getitem__, words))

    def _count_word(self, word: str) -> int:
        word, joined, parts = SPACE + word, self._joined, self._parts
        total = start = 0
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in joined:
                total += parts[word[start:i]]
                start = i
        return total + parts[word[start:]]

    def _count_part(self, part: str) -> int:
        ranks = self._ranks
        if part in ranks and len(part) == 1:
            return 1
        # A character without a piece stands for its UTF-8 bytes.
        symbols = sum(1 if char in ranks else len(char.encode()) for char in part)
        return symbols - count_merges(part, ranks)


def count_merges(part: str, ranks: dict[str, float]) -> int:
    """Merges that byte-pair encoding makes in ``part``; ``ranks`` has the joined strings."""
    size = len(part)
    ends = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged away
    before = list(range(-1, size - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := part[i : i + 2]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue  # one of the two has been merged meanwhile
        merges += 1
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            if (joined := part[start : ends[end]]) in ranks:
                heappush(heap, (ranks[joined], start, ends[end]))
        if (left := before[start]) >= 0 and (joined := part[left:end]) in ranks:
            heappush(heap, (ranks[joined], left, end))
    return merges


class _Cache(dict):
    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> int:
        value = self._function(key)
        if len(self) < CACHE_ENTRIES:
            self[key] = value
        return value


def token_counts(docs: DataFrame, model_file: str | None = None, limit: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    ``model_file`` must be readable on every executor; it defaults to the piece
    model in ``TOKENIZER_DIR``.  Null and empty texts have no tokens; repeated rows
    and null ids are kept as they are; other columns are ignored.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(path)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(counter.count(text))
            over = [n > limit for n in n_tokens]
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n_bytes", "n_tokens", "over_limit"])

    schema = f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_column, "text").mapInArrow(run, schema)
