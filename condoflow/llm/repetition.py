"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

A text is rejected when it has too few words, when too many of its words lie in
repeated five-word windows, or when later copies of its n-grams or lines hold
too large a share of its characters.  Only repetition inside one text counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from condoflow.llm.texts import WHITE_SPACE, SpanHashes, buffer, byte_set, covered, map_texts, mix, repeats, spans, totals

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_WORDS_PERCENT = 20
#: Largest share of a text's word characters in later copies of n-grams of so many words.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in later copies of lines.
MAX_LINE_SHARE = 0.20

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LINE_END = byte_set((0x0A, 0x0A))

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ngram_share double, line_share double, base_failed boolean, kept boolean"
)


def quality_rules(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, the repetition measures and the verdict.

    Null and empty texts have no words and fail.  ``ngram_share`` is the largest
    share over the n-gram lengths.  Repeated rows are judged one by one; a null id
    is passed through; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(
        docs.select(id_column, "text"), _measure, f"`{id_column}` {kind}, {COLUMNS}"
    )


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = buffer(batch.column(1))
    size = batch.num_rows
    hashes = SpanHashes(data)
    starts, ends, text = spans(data, offsets, WHITE_SPACE)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    edges = np.searchsorted(text, np.arange(size + 1))
    n_words, word_chars = np.diff(edges), totals(chars, edges)

    lines, line_ends, line_text = spans(data, offsets, LINE_END)
    line_edges = np.searchsorted(starts, np.stack([lines, line_ends]))
    with_words = line_edges[1] > line_edges[0]
    lines, line_ends, line_text, line_edges = lines[with_words], line_ends[with_words], line_text[with_words], line_edges[:, with_words]
    later_line = repeats(_within(hashes.of(lines, line_ends), line_text))[1]
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = np.bincount(line_text, (char_sums[line_edges[1]] - char_sums[line_edges[0]]) * later_line, size)

    repeat_words = np.zeros(size, np.int64)
    share = np.zeros(size)
    word_hashes = hashes.of(starts, ends)
    places = np.arange(max(len(starts) - WINDOW + 1, 0))
    for length in sorted(MAX_NGRAM_SHARE):
        # A longer n-gram can only repeat where both shorter ones inside it do.
        places = places[places + length <= len(starts)]
        places = places[text[places] == text[places + length - 1]]
        grams = np.zeros(len(places), np.uint64)
        for step in range(length):
            grams = (grams + word_hashes[places + step]) * np.uint64(0xD6E8FEB86659FD93)
        repeated, later = repeats(_within(grams, text[places]))
        if length == WINDOW:
            repeat_words = totals(covered(places[repeated], length, len(starts)), edges)
        inside = totals(covered(places[later], length, len(starts)) * chars, edges)
        part = inside / np.maximum(word_chars, 1)
        share = np.maximum(share, part)
        verdict = part <= MAX_NGRAM_SHARE[length]
        good = verdict if length == WINDOW else good & verdict
        places = places[repeated]
        places = places[np.isin(places + 1, places, assume_unique=True)]
    line_share = line_chars / np.maximum(word_chars, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_WORDS_PERCENT * n_words)
    columns = [
        n_words, word_chars, totals(SYMBOLS[data], offsets), np.bincount(line_text[later_line], minlength=size),
        repeat_words, share, line_share, failed, ~failed & good & (line_share <= MAX_LINE_SHARE),
    ]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [batch.schema.names[0], *names])


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
