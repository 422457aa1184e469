"""Packing tokenised documents into sequences of a fixed length by bin completion.

Which sequences exist depends only on how many pieces there are of each length, and lengths are bounded by the sequence
length. So the search runs on a histogram of at most ``capacity`` numbers, whatever the corpus size, and yields patterns
(lengths that share a sequence) with the number of times each is used. The pieces then find their places in parallel by
their rank among pieces of the same length.

The search fills the sequence of the largest piece left: it enumerates fillings of the room beside it that no other
filling dominates, takes the one with the least waste first, and goes back to others while the waste so far still leaves
room for a better result than the best known. The first incumbent is best-fit packing. It stops at the lower bound or
after ``steps`` fillings, always with a whole packing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from climaframe.llm import tokens
from climaframe.llm.frames import checkpointed

Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of ``capacity`` ids; the last may be shorter.
    A null text is empty and gives a piece that holds the end id alone."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for first, ids, ends in tokens.encoder(vocabulary).encode(batch.column("text")):
                for k in range(len(ends) - 1):
                    own = np.append(ids[ends[k]:ends[k + 1]], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append((doc_ids[first + k], piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fit(sizes: list[int], counts: dict[int, int], room: int) -> tuple[int, ...]:
    """The largest size that fits, again and again."""
    taken, used = [], Counter()
    k = bisect_right(sizes, room) - 1
    while k >= 0 and room:
        size = sizes[k]
        n = min(room // size, counts[size] - used[size])
        taken += [size] * n
        used[size] += n
        room -= size * n
        k = min(k - 1, bisect_right(sizes, room) - 1)
    return tuple(taken)


def _fillings(sizes: list[int], counts: dict[int, int], room: int, most: int = 3, steps: int = 100) -> list[tuple[int, ...]]:
    """Up to ``most`` fillings of ``room``, least waste first: the best fit, and combinations of fewer, larger pieces,
    which dominate those made of smaller ones of the same total."""
    found = {_best_fit(sizes, counts, room)}
    stack = [(room, bisect_right(sizes, room) - 1, ())]
    exact = 0
    while stack and steps and exact < most:
        left, k, taken = stack.pop()
        k = min(k, bisect_right(sizes, left) - 1)
        if k < 0 or len(taken) == 4:
            found.add(taken)
            continue
        steps -= 1
        size = sizes[k]
        stack.append((left, k - 1, taken))
        if taken.count(size) < counts[size]:
            rest = left - size
            if rest and counts.get(rest, 0) > (taken + (size,)).count(rest) and rest <= size:
                found.add(taken + (size, rest))
                exact += 1
            stack.append((rest, k, taken + (size,)))
    return sorted(found, key=lambda x: (-sum(x), len(x), x))[:most]


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = 5_000) -> list[Pattern]:
    """Patterns (lengths in one sequence, times used) that hold every piece of ``histogram`` (length: pieces) once."""
    total = sum(size * n for size, n in histogram.items())
    least = -(-total // capacity)
    counts, sizes = dict(histogram), sorted(size for size, n in histogram.items() if n)

    def use(pattern: tuple[int, ...], times: int) -> None:
        for size, n in Counter(pattern).items():
            before = counts[size]
            counts[size] -= n * times
            if before and not counts[size]:
                sizes.remove(size)
            elif not before and counts[size]:
                sizes.insert(bisect_right(sizes, size), size)

    def options() -> list[tuple[int, ...]]:
        largest = sizes[-1]
        use((largest,), 1)
        found = [(largest, *x) for x in _fillings(sizes, counts, capacity - largest)]
        use((largest,), -1)
        return found[::-1]

    best: list[Pattern] = []
    fewest, waste, bins = float("inf"), 0, 0
    trail: list[tuple[list[tuple[int, ...]], Pattern]] = []
    open_options = options() if sizes else []
    while True:
        if open_options:
            pattern = open_options.pop()
            times = min(counts[size] // n for size, n in Counter(pattern).items())
            use(pattern, times)
            trail.append((open_options, (pattern, times)))
            waste += (capacity - sum(pattern)) * times
            bins += times
            steps -= 1
            if waste <= (fewest - 1) * capacity - total:
                if sizes:
                    open_options = options()
                    continue
                best, fewest = [x for _, x in trail], bins
        if fewest == least or (best and steps < 0) or not trail:
            return best
        open_options, (pattern, times) = trail.pop()
        use(pattern, -times)
        waste -= (capacity - sum(pattern)) * times
        bins -= times


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """The places of all patterns: for pieces of ``length`` with a rank from ``rank`` on, the first one's ``sequence``
    (the next rank goes to the next sequence) and the ``offset`` there."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).astype("int64").sort_values(["length", "rank"])


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row for each piece of a document with its place: ``sequence_id`` and ``offset``."""
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = checkpointed(token_pieces(docs, vocabulary, end_id, capacity)
                          .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread))))
    # Ranks within a length are counted in salted parts, as one length may hold a third of all pieces.
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(histogram, capacity))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(parts, ["length", "salt"]).withColumn("rank", F.col("within") + F.col("ahead"))
    keys = (table["length"].to_numpy() << 44) | table["rank"].to_numpy()
    firsts, sequences, offsets = (table[x].to_numpy() for x in ("rank", "sequence", "offset"))

    def seat(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.searchsorted(keys, (frame["length"].to_numpy() << 44) | frame["rank"].to_numpy(), "right") - 1
            frame["sequence_id"] = sequences[at] + frame["rank"].to_numpy() - firsts[at]
            frame["offset"] = offsets[at]
            yield frame.drop(columns="rank")

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        seat, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
