"""Removal of passages that repeat earlier ones, by windows of three lines.

A window is three consecutive lines that are not blank.  Of equal windows the first
stays, by document id, text hash and line; the lines of all later ones go.  Windows
overlap, so a repeated passage of any length of three lines or more goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.session import settle

WINDOW_LINES = 3


def line_windows(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every window: ``id``, ``text_hash``, ``first`` and ``last`` line (from 0), and its hashes."""
    numbered = F.transform(_lines("text"), lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x.line.rlike(r"\S"))

    def window(start: Column) -> Column:
        lines = [F.get("filled", start + step) for step in range(WINDOW_LINES)]
        content = [line.line for line in lines]
        return F.struct(
            lines[0].place.alias("first"),
            lines[-1].place.alias("last"),
            F.xxhash64(*content).alias("hash"),
            F.hash(*content).alias("check"),
        )

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"), filled.alias("filled"))
    rows = rows.filter(F.size("filled") >= WINDOW_LINES)
    starts = F.sequence(F.lit(0), F.size("filled") - WINDOW_LINES)
    return rows.select("id", "text_hash", F.inline(F.transform(starts, window)))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with later copies of passages cut out of ``text``.

    All rows and columns stay; ``n_chars``, if there is one, follows the new text.  A
    text that is all copy becomes empty; null, empty and shorter texts stay as they
    are.  Rows equal in id and text count as one document and get the same result;
    a null id comes before all others.
    """
    windows = settle(line_windows(docs, id_column), "line-windows")
    place = F.struct("id", "text_hash", "first")
    kept = windows.groupBy("hash", "check").agg(F.min(place).alias("kept"), F.max(place).alias("end"))
    kept = settle(kept.filter("kept <> end").drop("end"), "repeated-windows")
    later = windows.join(kept, ["hash", "check"]).filter(place != F.col("kept"))
    cuts = later.groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("cuts"))

    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    same = rows["row"][id_column].eqNullSafe(cuts["id"]) & (F.xxhash64(rows["row"]["text"]) == cuts["text_hash"])
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(_uncovered(_lines("row.text"), F.col("cuts")))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        row = row.withField("n_chars", F.when(F.col("cuts").isNull(), F.col("row.n_chars")).otherwise(F.char_length(text).cast(kind)))
    return rows.join(cuts, same, "left").select(row.alias("row")).select("row.*")


def _lines(column: str) -> Column:
    return F.split(column, "\n", -1)


def _uncovered(lines: Column, cuts: Column) -> Column:
    """The lines between the cuts.  Sorted by first line, the cuts are sorted by last line too."""
    after = F.concat(F.array(F.lit(-1)), F.transform(cuts, lambda cut: cut.last))
    until = F.concat(F.transform(cuts, lambda cut: cut.first), F.array(F.size(lines)))
    gaps = F.zip_with(after, until, lambda last, first: F.slice(lines, last + 2, F.greatest(first - last - 1, F.lit(0))))
    return F.array_join(F.flatten(gaps), "\n")
