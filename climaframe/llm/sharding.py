"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a number for every record key, from a hash of both, and the lowest number (divided by the shard's weight)
wins. So only the key and the shards decide, rows that share a key stay together, and a new shard takes its records from all
others while no record moves between old ones. Keys are hashed as text, so an id has the same shard whether its column holds
integers or text.

A missing key is a key like any other. Null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from climaframe.llm.frames import checkpointed


def shard_of(key: str | Column, weights: dict[int, float]) -> Column:
    """The shard of a record key among ``weights`` (shard: share of the keys, in any unit)."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above 0, and there must be one")
    key = F.col(key) if isinstance(key, str) else key

    def draw(shard: int) -> Column:
        # 53 bits of the hash as a number strictly between 0 and 1.
        u = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(int(shard))), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / float(weights[shard])).alias("drawn"), F.lit(int(shard)).alias("shard"))

    return F.array_min(F.array(*map(draw, sorted(weights))))["shard"]


def place(docs: DataFrame, weights: dict[int, float], grown: dict[int, float] | None = None) -> DataFrame:
    """Where each row of ``docs`` (``doc_id``, ``text``) goes: ``shard``, its ``slot`` there (from 0, without gaps), and
    ``grown_shard``, its shard once the shards are those of ``grown``. ``size`` is the text's UTF-8 bytes plus one.

    Slots follow a hash of the record, so they don't depend on how the input is partitioned. Equal rows are counted before
    they are shuffled, and slots are numbered in parts, so neither a frequent row nor a large shard ends in one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpointed(rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
                        .withColumn("shard", shard_of("doc_id", weights))
                        .withColumn("part", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(parts))))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (rows.groupBy("shard", "part").agg(F.sum("n").alias("of_part"))
             .select("shard", "part", F.coalesce(F.sum("of_part").over(earlier), F.lit(0)).alias("ahead")))
    until = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("last", F.sum("n").over(until)).join(ahead, ["shard", "part"])
    later = shard_of("doc_id", grown) if grown else F.lit(None).cast("int")
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         F.explode(F.expr("sequence(ahead + last - n, ahead + last - 1)")).alias("slot"), later.alias("grown_shard"))


def write_shards(docs: DataFrame, folder: str, weights: dict[int, float]) -> None:
    """Write whole rows to a new ``folder`` with one sub-folder for each shard. Rows are written where they were read, so no
    text is shuffled. They are kept as one column, ``record``, so that a column named ``shard`` survives."""
    (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"), shard_of("doc_id", weights).alias("shard"))
     .write.partitionBy("shard").parquet(folder))
