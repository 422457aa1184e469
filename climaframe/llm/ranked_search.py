"""Ranked lexical search by pipelined term partitioning.

Each item is a query made of the terms of its text, and all documents are ranked for it. The terms of the items are dealt to a
few owners, from the rarest to the most common, and every owner keeps the postings of its terms, cut into blocks of documents.
A bundle of items then visits one owner after the other: a cogroup by block brings the scores collected so far (the
accumulators) to the owner's postings, which add their integer contributions.

Accumulators stay sparse without any loss. Once rare terms have been added, a block knows a score that its best documents reach
at least; a document that cannot reach it any more, even with all terms still to come, leaves. After the last owner each block
returns only its best documents, from which the best of all are chosen.

A term is a run of digits, letters and characters beyond ASCII, with A-Z in lower case. Terms are known by 64-bit hashes. A
document's score for an item sums, over the item's terms with repeats, ``w * (10^9 tf div (1000 tf + 12 m))``: ``tf`` counts the
term in the document, ``w = floor(1000 ln((2N + 2) / (2df + 1)))`` is the term's weight, and ``m = 75 + 25 n N div L`` compares
the document's length with the average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from climaframe.llm import words
from climaframe.llm.frames import array_total, checkpointed, new_folder

OWNERS = 4
BLOCK_DOCS = 4096
#: Items in a bundle, about; more items are ranked bundle by bundle.
BUNDLE_ITEMS = 1000
#: Terms whose contributions are multiplied at once.
TERMS_AT_ONCE = 512
#: No term adds more than this times its weight.
MOST_SHARE = 10 ** 6

_POSTINGS = "block long, owner int, doc_ids binary, docs binary, terms binary, shares binary"
_SCORES = "block long, doc_ids binary, docs binary, items binary, scores binary"


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` (its hash) and ``n``, how often the item has it. Rows without an id take no part, and rows that
    repeat both id and text count once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = words.text_spans(batch.column("text"))
            for i, j in words.slices(starts):
                chunks = words.search_terms(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
                rows = np.repeat(np.arange(i, j), np.diff(chunks.first))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(chunks.hashes.view(np.int64))], ["item_id", "term"])

    rows = items.filter("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return rows.mapInArrow(split, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("n"))


@dataclass
class Matches:
    """The postings of a slice of texts: ``docs`` (numbers of texts in the column), ``terms`` (places in the vocabulary) and
    ``counts``; ``lengths`` has the number of all terms of each text from number ``first`` on."""

    first: int
    lengths: np.ndarray
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _matches(column: pa.Array, vocabulary: np.ndarray) -> Iterator[Matches]:
    data, starts = words.text_spans(column)
    for i, j in words.slices(starts):
        chunks = words.search_terms(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
        lengths = np.diff(chunks.first)
        place = np.minimum(np.searchsorted(vocabulary, chunks.hashes), len(vocabulary) - 1)
        known = vocabulary[place] == chunks.hashes
        pairs, counts = np.unique((np.repeat(np.arange(j - i), lengths) * len(vocabulary) + place)[known], return_counts=True)
        yield Matches(i, lengths, i + pairs // len(vocabulary), pairs % len(vocabulary), counts)


def _collection(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, the number of all their terms, and in how many each term of ``vocabulary`` is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for found in _matches(batch.column("text"), vocabulary):
                total[:2] += np.count_nonzero(found.lengths), found.lengths.sum()
                total[2:] += np.bincount(found.terms, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    total = array_total(docs.select("text").mapInArrow(count, "counts binary"))
    return (0, 0, np.zeros(len(vocabulary), np.int64)) if total is None else (int(total[0]), int(total[1]), total[2:])


def _write_postings(docs: DataFrame, folder: str, vocabulary: np.ndarray, owner: np.ndarray, n_docs: int, n_terms: int) -> None:
    """The postings of all ``vocabulary`` terms that have an owner, as one row for each owner and block of documents. A posting
    holds the share of its term's weight that the document gets."""

    def rows(number: int, ids: list, docs: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> Iterator[tuple]:
        block = (TaskContext.get().partitionId() << 32) + number
        for k in range(OWNERS):
            own = owner[terms] == k
            if own.any():
                yield (block, k, np.array(ids, np.int64).tobytes(), docs[own].astype(np.uint32).tobytes(),
                       terms[own].astype(np.uint32).tobytes(), shares[own].astype(np.uint32).tobytes())

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _POSTINGS.split(", ")]
        number, ids, held = 0, [], []

        def block() -> pa.RecordBatch:
            columns = list(zip(*rows(number, ids, *map(np.concatenate, zip(*held))))) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for found in _matches(batch.column("text"), vocabulary):
                length = found.lengths[found.docs - found.first]
                shares = 10 ** 9 * found.counts // (1000 * found.counts + 12 * (75 + 25 * length * n_docs // n_terms))
                with_terms, place = np.unique(found.docs, return_inverse=True)
                for k in range(0, len(with_terms), BLOCK_DOCS):
                    some = slice(*np.searchsorted(place, [k, k + BLOCK_DOCS]))
                    held.append((place[some] - k + len(ids), found.terms[some], shares[some]))
                    ids.extend(doc_ids[with_terms[k:k + BLOCK_DOCS]].tolist())
                    if len(ids) >= BLOCK_DOCS:
                        yield block()
                        number, ids, held = number + 1, [], []
        if held:
            yield block()

    docs.mapInArrow(postings, _POSTINGS).write.partitionBy("owner").parquet(folder)


@dataclass
class Bundle:
    """Items that are ranked together. ``terms``, ``items`` and ``times`` say how often which item has which term; ``to_come``
    has a row for each owner with the most that each item can still get from later owners."""

    ids: np.ndarray
    terms: np.ndarray
    items: np.ndarray
    times: np.ndarray
    weights: np.ndarray
    to_come: np.ndarray

    def add(self, scores: np.ndarray, docs: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
        """Add contributions to ``scores`` (documents by items). Each product of matrices stays below 2^53, where doubles hold
        integers exactly."""
        present = np.unique(terms)
        for k in range(0, len(present), TERMS_AT_ONCE):
            some = present[k:k + TERMS_AT_ONCE]
            own, ours = np.isin(terms, some), np.isin(self.terms, some)
            given, asked = np.zeros((len(scores), len(some))), np.zeros((len(some), len(self.ids)))
            given[docs[own], np.searchsorted(some, terms[own])] = shares[own] * self.weights[terms[own]]
            asked[np.searchsorted(some, self.terms[ours]), self.items[ours]] = self.times[ours]
            scores += (given @ asked).astype(np.int64)


def _visit(owner: int, bundle, most: int):
    """One owner's turn for a block: add its contributions to the accumulators, and drop those that cannot be among the
    ``most`` best any more."""

    def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
        kinds = {"doc_ids": np.int64, "scores": np.int64}
        return [np.frombuffer(table.column(x)[0].as_py(), kinds.get(x, np.uint32)).astype(np.int64) for x in names]

    def visit(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        doc_ids = columns(carried if carried.num_rows else owned, "doc_ids")[0]
        scores = np.zeros((len(doc_ids), len(bundle.value.ids)), np.int64)
        if carried.num_rows:
            docs, items, so_far = columns(carried, "docs", "items", "scores")
            scores[docs, items] = so_far
        if owned.num_rows:
            bundle.value.add(scores, *columns(owned, "docs", "terms", "shares"))
        reached = np.partition(scores, -most, axis=0)[-most] if len(scores) >= most else 0
        docs, items = np.nonzero((scores > 0) & (scores + bundle.value.to_come[owner] >= reached))
        parts = doc_ids, docs.astype(np.uint32), items.astype(np.uint32), scores[docs, items]
        return pa.table([pa.array([key[0].as_py()], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                        ["block", "doc_ids", "docs", "items", "scores"])

    return visit


def _best_of_blocks(scored: DataFrame, bundle, most: int) -> DataFrame:
    """The ``most`` best documents of each block for every item."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                docs, items = (np.frombuffer(row[x], np.uint32) for x in ("docs", "items"))
                ids, scores = np.frombuffer(row["doc_ids"], np.int64)[docs], np.frombuffer(row["scores"], np.int64)
                order = np.lexsort((ids, -scores, items))
                items = items[order]
                order = order[np.arange(len(items)) - np.searchsorted(items, items) < most]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bundle.value.ids[np.frombuffer(row["items"], np.uint32)[order]], ids[order], scores[order])],
                                                 ["item_id", "doc_id", "score"])

    return scored.mapInArrow(best, "item_id long, doc_id long, score long")


def _rank_bundle(docs: DataFrame, asked: DataFrame, most: int) -> DataFrame | None:
    rows = asked.toPandas()
    vocabulary, terms = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    if not len(vocabulary):
        return None
    n_docs, n_terms, df = _collection(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    # From rare to common, each owner gets about as many postings. Terms without weight or documents need none.
    useful = np.flatnonzero((weights > 0) & (df > 0))
    useful = useful[np.argsort(-weights[useful], kind="stable")]
    owner = np.full(len(vocabulary), -1)
    owner[useful] = np.minimum(np.cumsum(df[useful]) * OWNERS // max(1, df[useful].sum() + 1), OWNERS - 1)
    ids, items = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    times = rows["n"].to_numpy()
    to_come = np.zeros((OWNERS, len(ids)))
    for k in range(OWNERS):
        later = owner[terms] > k
        to_come[k] = np.bincount(items[later], times[later] * weights[terms[later]] * float(MOST_SHARE), len(ids))

    spark = docs.sparkSession
    folder = new_folder(spark, "postings")
    _write_postings(docs, folder, vocabulary, owner, n_docs, max(1, n_terms))
    bundle = spark.sparkContext.broadcast(Bundle(ids, terms, items, times, weights, to_come))
    postings = spark.read.schema(_POSTINGS).parquet(folder)
    scored = spark.createDataFrame([], _SCORES)
    for k in range(OWNERS):
        owned = postings.filter(F.col("owner") == k).drop("owner")
        scored = scored.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(_visit(k, bundle, most), _SCORES)
    best_first = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = _best_of_blocks(scored, bundle, most).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= most)
    ranked = checkpointed(ranked.select("item_id", "rank", "doc_id", "score"))
    bundle.unpersist()
    return ranked


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item, by ``rank``: higher scores first, then smaller ids; scores are above 0.

    Null and empty texts have no terms: such items get no row, and such documents are in none. Documents without an id take no
    part, and rows that repeat an id are ranked each by itself.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    asked = checkpointed(item_terms(items))
    bundles = max(1, math.ceil(asked.select("item_id").distinct().count() / BUNDLE_ITEMS))
    ranked = [_rank_bundle(docs, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(bundles)) == k), most) for k in range(bundles)]
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in ranked:
        result = result if part is None else result.union(part)
    return result
