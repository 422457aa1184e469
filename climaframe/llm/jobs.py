"""Corpus jobs: each reads its tables from a folder, applies one operator to all rows, and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from climaframe.llm import (exact_dedup, hard_negatives, html_extraction, language, near_join, packing, piece_transducer,
                            quality_rules, ranked_search, sharding, token_files, tokens, toxicity, url_filter)
from climaframe.llm.frames import new_folder

#: Every fifth document by the checksum of its id is held out, so that accuracy can be measured.
FOLDS = 5
#: Start of host, start of path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document and page. Documents have a source in place of a host and a language label in place
    of a declaration; pages have markup, an address and a host. ``doc_id`` or ``page_id`` says which row it is."""
    docs, pages = table(spark, tables, "documents"), table(spark, tables, "pages")
    model = language.learn_languages(docs)
    host, _ = url_filter.host_and_path(F.col("url"))
    rows = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    rows = rows.unionByName(pages.select(
        F.lit(None).cast("long").alias("doc_id"), "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z-]+)", 1), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host")))
    found = language.identify(rows, model, F.col("text"), F.col("declared"), F.col("suffix"), F.col("host"))
    return found.select("doc_id", "page_id", "language", "probability", F.col("accepted").alias("kept"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.main_texts(table(spark, tables, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the labels of held-out documents."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(_fold() != 0))
    scored = docs.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_copies(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to fetch each page, by the rules, and by a model trained on what they decide where none applies."""
    return url_filter.judge(table(spark, tables, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def sentence_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    return piece_transducer.encode(table(spark, tables, "documents"), tokens.vocabulary_path("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_join.near_copies(table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the base rules and are no outliers in their language and source."""
    return quality_rules.judge(table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack(table(spark, tables, "documents"), tokens.vocabulary_path(tokens.WORD_BPE), end_id=1, capacity=4096)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents and report what they hold of each."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables, "documents"), folder, tokens.vocabulary_path(tokens.BYTE_BPE), end_id=2)
    return token_files.read_token_files(spark, folder)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in eight equal shards, and the shard it would have among nine."""
    shards = dict.fromkeys(range(8), 1.0)
    placed = sharding.place(table(spark, tables, "documents"), shards, grown=shards | {8: 1.0})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh has the next label in place of its own, so that some vectors lie
    among those of another label."""
    vectors = table(spark, tables, "embeddings").select(
        "vec_id", "embedding", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return hard_negatives.hard_negatives(hard_negatives.usable(vectors), F.col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
