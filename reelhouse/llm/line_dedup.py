"""Removal of lines that many documents share.

Every line is keyed by its trimmed, lower-cased text. A key that is long enough
and occurs in enough documents keeps its lines in one document only, the one
with the largest id; the other lines are put together again in their order.

Defined results: a null or empty text is one empty line and stays as it is;
rows with a null id never win against others (if all ids are null, all lines
stay); each row counts as a document, also when rows are repeated, and copies
of the winning row all keep the line; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import ascii_lower, row_key

SPACE = " \t\n\x0b\x0c\r"


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> tuple[DataFrame, DataFrame]:
    """All keyed lines (row, doc_id, at, line), and the shared ones among them (line, keep_id)."""
    each = documents.select(row_key("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), F.posexplode(_lines()).alias("at", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACE)))
    lines = each.select("row", "doc_id", "at", key.alias("line")).where(F.char_length("line") >= min_chars)
    lines = lines.withColumn("line", F.unhex(F.md5("line")))
    # one entry per document and line, made inside the row: no shuffle is needed to count documents
    keys = F.transform(F.split(ascii_lower(F.coalesce("text", F.lit(""))), "\n"), lambda x: F.btrim(x, F.lit(SPACE)))
    hashes = F.array_distinct(F.transform(F.filter(keys, lambda x: F.char_length(x) >= min_chars), lambda x: F.unhex(F.md5(x))))
    seen = documents.select(F.col("doc_id").cast("long"), F.explode(hashes).alias("line"))
    shared = seen.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id"))
    return lines, shared.where(F.col("documents") >= min_documents).select("line", "keep_id")


def drop_common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``documents`` with ``text`` less its shared lines, and the counts ``n_lines`` (before) and ``n_dropped``.

    Other columns pass through; an input column named like a count is replaced.
    """
    lines, shared = common_lines(documents, min_chars, min_documents)
    gone = lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # copies of a row report the same positions
    gone = gone.groupBy("row", "doc_id").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    docs = documents.select(*names).withColumn("__row", row_key("doc_id", "text"))
    gone = gone.select(F.col("row").alias("__row"), F.col("doc_id").alias("__doc_id"), F.col("gone").alias("__gone"))
    # the id as well: among very many rows, hashes alone would meet by chance
    joined = docs.join(gone, (docs["__row"] == gone["__row"]) & F.col("doc_id").cast("long").eqNullSafe(F.col("__doc_id")), "left").drop(gone["__row"])
    joined = joined.withColumn("__gone", F.coalesce("__gone", F.array().cast("array<int>"))).withColumn("__lines", _lines())
    # the runs of lines between two dropped positions
    before = F.concat(F.array(F.lit(-1)), "__gone")
    after = F.concat("__gone", F.array(F.size("__lines")))
    runs = F.zip_with(before, after, lambda a, b: F.slice("__lines", a + 2, b - a - 1))
    text = F.when(F.size("__gone") == 0, F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in names],
        F.size("__lines").cast("long").alias("n_lines"),
        F.size("__gone").cast("long").alias("n_dropped"),
    )
