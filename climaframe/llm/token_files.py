"""Token files with directly addressable codes.

A file holds blocks of ids. Each id is split into chunks of eight bits: level 0 keeps the lowest chunk of every id, and a
bitmap says whether the id goes on at the next level, where only such ids have a chunk. A rank directory (ones before each
word of the bitmap) turns a position at one level into the position at the next, so any id is read with one look at each
level and no block is decoded. Small ids take one byte, and nothing limits large ones.

Blocks are rows of a Parquet folder, so Spark commits whole files only and any shared store will do. Every block records
the documents it holds and the number of ids before it in its shard; shards follow each other in order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from climaframe.llm import tokens

BLOCK_IDS = 1 << 19
_BLOCK = ("shard int, block int, before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
          "chunks array<binary>, bitmaps array<binary>, ranks array<binary>")


def encode_block(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of each level."""
    chunks, bitmaps, ranks = [], [], []
    ids = ids.astype(np.uint32)
    while True:
        more = ids > 255
        chunks.append(ids.astype(np.uint8).tobytes())
        if not more.any():
            return chunks, bitmaps, ranks
        bits = np.packbits(np.append(more, np.zeros(-len(more) % 64, bool)), bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.uint32)
        bitmaps.append(bits.tobytes())
        ranks.append((ones - np.bitwise_count(bits)).astype("<u4").tobytes())
        ids = ids[more] >> 8


def read_ids(chunks: list[bytes], bitmaps: list[bytes], ranks: list[bytes], positions: np.ndarray) -> np.ndarray:
    """The ids at ``positions`` of a block, in any order, without decoding others."""
    positions = np.asarray(positions, np.int64)
    ids = np.zeros(len(positions), np.uint32)
    alive = np.arange(len(positions))
    for level, part in enumerate(chunks):
        ids[alive] |= np.frombuffer(part, np.uint8)[positions].astype(np.uint32) << np.uint32(8 * level)
        if level == len(bitmaps):
            break
        words = np.frombuffer(bitmaps[level], "<u8")[positions >> 6]
        bit = (positions & 63).astype(np.uint64)
        more = (words >> bit) & np.uint64(1) == 1
        ahead = np.bitwise_count(words & ((np.uint64(1) << bit) - np.uint64(1)))
        positions = (np.frombuffer(ranks[level], "<u4")[positions >> 6].astype(np.int64) + ahead)[more]
        alive = alive[more]
    return ids


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Encode every text of ``docs`` (null: empty), with ``end_id`` after it, into a new ``folder`` in ascending order of
    document id (rows without an id come first)."""

    def block(shard: int, number: int, before: int, held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([x for _, x in held])
        chunks, bitmaps, ranks = encode_block(ids)
        row = {"shard": shard, "block": number, "before": before, "n_ids": len(ids), "doc_ids": [x for x, _ in held],
               "doc_lengths": [len(x) for _, x in held], "chunks": chunks, "bitmaps": bitmaps, "ranks": ranks}
        return pa.RecordBatch.from_pylist([row], schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        number, before, size, held = 0, 0, 0, []
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, ids, ends in tokens.encoder(vocabulary).encode(batch.column("text")):
                for k in range(len(ends) - 1):
                    held.append((doc_ids[first + k], np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id))))
                    size += len(held[-1][1])
                    if size >= BLOCK_IDS:
                        yield block(shard, number, before, held)
                        number, before, size, held = number + 1, before + size, 0, []
        if held:
            yield block(shard, number, before, held)

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        *((x, pa.list_(pa.binary())) for x in ("chunks", "bitmaps", "ranks"))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of token files holds of each document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    files = spark.read.schema(_BLOCK).parquet(folder)
    ahead, shard_starts = 0, {}
    for row in files.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect():  # a row for each file
        shard_starts[row.shard], ahead = ahead, ahead + row.n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = read_ids(row["chunks"], row["bitmaps"], row["ranks"], np.arange(row["n_ids"])).astype("<u4")
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[b - n:b].tobytes()) for n, b in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - lengths + row["before"] + shard_starts[row["shard"]], pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
