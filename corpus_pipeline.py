"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and works on all rows that the stage before kept. All but the last return the columns
of ``docs`` unchanged, whatever their names; ``run`` writes every result as Parquet and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from climaframe.llm import exact_dedup, language, near_join, packing, tokens, toxicity
from climaframe.llm.frames import boxed, new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model learned from the labels does not find toxic. Documents without text stay."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.filter(toxicity.toxicity(model, "text") < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with text in a known language."""
    found = language.identify(boxed(docs), language.learn_languages(docs), F.col("row.text"), F.col("row.lang"),
                              F.lit(None).cast("string"), F.col("row.source"))
    return found.filter("accepted").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each component of near copies."""
    return near_join.without_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every remaining document's tokens in sequences of 4096."""
    return packing.pack(docs, tokens.vocabulary_path(tokens.WORD_BPE), end_id=1, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; the result of each goes to a new folder of this run."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
