"""Exact copies by progressive refinement.

Texts are equal when they are identical after every run of ASCII blanks is replaced by one space. One scan turns each
text into a row of some hundred bytes: its length, a hash of its head, and a digest. The rows are then refined: those
whose length no other text has leave first, then those whose head differs from all of the same length, and only the rest
are grouped by the digest of the full text. No text is ever shuffled to find copies, and groups are reduced before each
shuffle, so a text that fills a third of the corpus is one row per task.

Null text counts as empty. A row without an id never stays in place of one with an id. Rows that repeat both id and text
are copies like all others: one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from climaframe.llm.frames import boxed, checkpointed

HEAD_CHARS = 256


def normalised(text: str | Column) -> Column:
    """``text`` with every run of ASCII blanks as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows that share ``keys`` with another row."""
    groups = rows.groupBy(*keys).agg(F.sum("n").alias("together")).filter("together > 1").select(*keys)
    return rows.join(groups, list(keys), "left_semi")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``keep_id`` (the smallest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the normalised text."""
    text = normalised("text")
    rows = docs.select("doc_id", F.length(text).alias("chars"),
                       F.xxhash64(F.substring(text, 1, HEAD_CHARS)).alias("head"), F.sha2(text, 256).alias("text_sha256"))
    rows = checkpointed(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")))
    rest = _shared(_shared(rows, "chars"), "chars", "head")
    groups = rest.groupBy("text_sha256").agg(F.min("doc_id").alias("least"), F.sum("n").alias("size"))
    return (rows.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.coalesce("least", "doc_id"))
            .withColumn("copy", F.explode(F.expr("sequence(1L, n)")))
            .select("doc_id", "keep_id", F.coalesce("size", "n").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were."""
    marks = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    own = boxed(docs).withColumns({"id": F.col("row.doc_id"), "digest": F.sha2(normalised("row.text"), 256)})
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    return own.join(marks, same, "left_semi").dropDuplicates(["digest", "id"]).select("row.*")
