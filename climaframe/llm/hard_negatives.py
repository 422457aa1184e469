"""Hard negatives by angular triangle filtering.

For an anchor vector, the hard negatives of a positive are the best rows of another label that score nearly as high as that
positive, but no higher. Scores are integer inner products, and the search is exact:

1. Every vector is measured once: its length, and its angles to a few reference directions. Rows are then stored in blocks of
   similar direction, each with the ranges of its lengths and angles.
2. By the triangle inequality on the sphere, these ranges bound the angle between an anchor and all vectors of a block. Cosine
   times lengths gives bounds of their scores, widened by more than any rounding.
3. Integer scores are computed only where the bounds overlap a window that is still open: for positives, above the best found so
   far; for negatives, between the least share of a positive's score and that score.

Anchors grow with the table, so they are sent to the blocks in portions of bounded size, and every task returns only the few
best rows of each window. Which directions are taken as references affects speed alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from climaframe.llm.frames import checkpointed

REFERENCES = 24
#: Rows among which reference directions are chosen.
SAMPLE_ROWS = 2000
BLOCK_ROWS = 512
ANCHORS_AT_ONCE = 20_000
#: More than any error of an angle computed in doubles.
ANGLE_SLACK = 1e-6
LEAST, MOST = np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2

_BLOCK = ("ids binary, labels binary, vectors binary, number string, lengths array<double>, least_angles array<double>, "
          "most_angles array<double>")
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and integer ``vector`` (each component times 256, rounded down) of the rows that can take part:
    nothing in them is null, infinite or not a number. Of rows that repeat an id, the one with the least label and vector
    counts."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; a shorter one ends in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and angles to the references. A zero vector is taken to stand at a right angle to all: it scores 0 anyway."""
    vectors = vectors.astype(float)
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, np.arccos(np.clip(vectors @ references.T / np.where(lengths, lengths, 1)[:, None], -1, 1))


def _references(rows: DataFrame, width: int) -> np.ndarray:
    """Unit vectors far from each other, among a sample of the rows."""
    sample = np.zeros((1, width))
    for row in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").collect():
        if any(row.vector):
            sample = np.append(sample, [np.pad(np.array(row.vector, float), (0, width - len(row.vector)))], 0)
    sample = sample[1:] / np.linalg.norm(sample[1:], axis=1)[:, None]
    if not len(sample):
        return np.eye(1, width)
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(REFERENCES, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def stored_blocks(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """``rows`` in blocks of similar direction, with the ranges of their lengths and angles."""
    width = references.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, angles = _angles(_matrix(batch.column("vector"), width), references)
            near = angles.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(angles[np.arange(len(near)), near])],
                                             [*batch.schema.names, "reference", "angle"])

    def block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict:
        by_id = np.argsort(ids)
        lengths, angles = _angles(vectors, references)
        number = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(vectors).max(initial=0) <= np.iinfo(t).max)
        return {"ids": ids[by_id].tobytes(), "labels": labels[by_id].tobytes(), "vectors": vectors[by_id].astype(number).tobytes(),
                "number": number, "lengths": [lengths.min(), lengths.max()], "least_angles": angles.min(0).tolist(),
                "most_angles": angles.max(0).tolist()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"), width)
            made = [block(*(x[k:k + BLOCK_ROWS] for x in columns)) for k in range(0, batch.num_rows, BLOCK_ROWS)]
            yield pa.RecordBatch.from_pylist(made, schema)

    doubles = pa.list_(pa.float64())
    schema = pa.schema([*((x, pa.binary()) for x in ("ids", "labels", "vectors")), ("number", pa.string()),
                        *((x, doubles) for x in ("lengths", "least_angles", "most_angles"))])
    order = ["reference", "angle", "vec_id"]
    near = rows.mapInArrow(nearest, "vec_id long, label long, vector array<long>, reference int, angle double")
    return near.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "vector").mapInArrow(blocks, _BLOCK)


@dataclass
class Anchors:
    """A portion of the anchors. Each has windows (``lows`` to ``highs``) of scores that are looked for, one for each of its
    ``positives``; a search for positives has a single open window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray
    positives: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def score_bounds(self, lengths: list[float], least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have with any vector of a block."""
        nearest = np.maximum(self.angles - most, least - self.angles).max(1) - ANGLE_SLACK
        farthest = np.minimum(self.angles + most, 2 * np.pi - self.angles - least).min(1) + ANGLE_SLACK
        high, low = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
        high = self.lengths * np.where(high > 0, lengths[1], lengths[0]) * high
        low = self.lengths * np.where(low > 0, lengths[0], lengths[1]) * low
        slack = 1 + 1e-9 * self.lengths * lengths[1]
        return low - slack, high + slack


def _scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer inner products; doubles hold them as long as they stay small enough."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 52 else a @ b.T


class BestRows:
    """The ``most`` best rows found for each window of each anchor: higher scores first, then smaller ids."""

    def __init__(self, anchors: Anchors, same_label: bool, most: int):
        self.anchors, self.same_label, self.most = anchors, same_label, most
        self.scores = np.full((*anchors.lows.shape, most), LEAST)
        self.ids = np.full(self.scores.shape, MOST)

    def add(self, row: dict) -> None:
        """Look through a block, but only for anchors with a window that its scores can reach."""
        a = self.anchors
        low, high = a.score_bounds(row["lengths"], np.array(row["least_angles"]), np.array(row["most_angles"]))
        open_low = np.maximum(a.lows, self.scores[:, :, -1])
        reached = np.flatnonzero(((high[:, None] >= open_low) & (low[:, None] <= a.highs) & (a.lows <= a.highs)).any(1))
        ids, labels = (np.frombuffer(row[x], np.int64) for x in ("ids", "labels"))
        vectors = np.frombuffer(row["vectors"], row["number"]).reshape(len(ids), -1).astype(np.int64)
        for k in range(0, len(reached), BLOCK_ROWS):
            self._score(reached[k:k + BLOCK_ROWS], ids, labels, vectors, row["lengths"][1])

    def _score(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        a = self.anchors
        scores = _scores(a.vectors[some], vectors, longest * a.lengths[some].max())
        order = np.argsort(-scores, axis=1, kind="stable")  # equal scores stay in order of their ids
        scores = np.take_along_axis(scores, order, 1)
        allowed = ((labels[order] == a.labels[some, None]) == self.same_label) & (ids[order] != a.ids[some, None])
        for window in range(a.lows.shape[1]):
            inside = allowed & (scores >= a.lows[some, window, None]) & (scores <= a.highs[some, window, None])
            rank = np.cumsum(inside, 1)
            who, where = np.nonzero(inside & (rank <= self.most))
            found = np.full((2, len(some), self.most), LEAST)
            found[1] = MOST
            at = rank[who, where] - 1
            found[0, who, at], found[1, who, at] = scores[who, where], ids[order[who, where]]
            both, names = (np.concatenate(x, 1) for x in ((self.scores[some, window], found[0]), (self.ids[some, window], found[1])))
            best = np.lexsort((names, -both))[:, :self.most]
            self.scores[some, window], self.ids[some, window] = (np.take_along_axis(x, best, 1) for x in (both, names))

    def rows(self) -> pa.RecordBatch:
        who, window, place = np.nonzero(self.scores > LEAST)
        a = self.anchors
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (a.ids[who], a.positives[who, window], a.highs[who, window], self.ids[who, window, place],
                                   self.scores[who, window, place])], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _search(blocks: DataFrame, anchors: Anchors, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of every window, with their ``rank``."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(sent.value, same_label, most)
        for batch in batches:
            for k in range(batch.num_rows):
                best.add(batch.slice(k, 1).to_pylist()[0])
        yield best.rows()

    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    found = blocks.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= most)
    found = checkpointed(found)
    sent.unpersist()
    return found


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: the ``negatives`` best rows of other labels
    that score at least ``least_percent`` of the positive, and no more than it.

    ``rows`` has ``vec_id``, ``label`` and an integer ``vector``, as ``usable`` returns them. An anchor without positives, and a
    positive without such negatives, give no row.
    """
    rows = checkpointed(rows)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    references = _references(rows, width)
    blocks = checkpointed(stored_blocks(rows, references))
    chosen = rows.filter(is_anchor)
    portions = max(1, math.ceil(chosen.count() / ANCHORS_AT_ONCE))
    result = None
    for portion in range(portions):
        own = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow()
        vectors = _matrix(own.column("vector").combine_chunks(), width) if own.num_rows else np.zeros((0, width), np.int64)
        ids, labels = (own.column(x).to_numpy() for x in ("vec_id", "label"))
        measured = _angles(vectors, references)
        everything = Anchors(ids, labels, vectors, *measured, np.zeros((len(ids), 1), np.int64), np.full((len(ids), 1), LEAST + 1), np.full((len(ids), 1), MOST))
        near = _search(blocks, everything, True, positives).select("anchor_id", "rank", "vec_id", "score").toPandas()

        # Windows of anchors with fewer positives stay empty.
        names, lows, highs = (np.full((len(ids), positives), x) for x in (0, MOST, LEAST))
        by_id = np.argsort(ids)
        at = by_id[np.searchsorted(ids[by_id], near["anchor_id"].to_numpy())], near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        names[at], lows[at], highs[at] = near["vec_id"], -(-least_percent * score // 100), score
        found = _search(blocks, Anchors(ids, labels, vectors, *measured, names, lows, highs), False, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result = found if result is None else result.union(found)
    return result
