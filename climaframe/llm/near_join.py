"""Near copies by a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their sets of five-word shingles is at least 80 percent, and documents
connected by links share a component. The join is exact:

1. All shingles get one global order, rarest first, from a fixed-size table of counts over all texts. Two sets can only
   link if they share a shingle in their prefixes (the first fifth in that order).
2. Documents with equal sets are one set. Sets of equal prefix and size are one group, which enters the join once.
3. Groups that meet at a prefix shingle are paired, if their sizes and the places of that shingle leave enough overlap
   possible. Their sets are first compared by a bitmap in which each shingle flips one bit: two sets differ in at least as many
   shingles as their bitmaps differ in bits. Only pairs that can still link are compared in full, from their texts.
4. Shingles where many groups meet are not paired. Their sets are dealt into parts, and each pair of parts is searched
   link by link: a set that has been reached is never compared again, so a large family of near copies costs about one
   comparison for each member and yields a spanning tree instead of all pairs.
5. Links are contracted to components.

Shingles and sets are known by 64-bit hashes. Null and blank texts have no shingles and link with nothing; a text of fewer
words is one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from climaframe.llm import words
from climaframe.llm.frames import boxed, array_total, checkpointed, small_side

SHINGLE_WORDS = 5
PERCENT = 80
#: Size of the table of shingle counts (two to this power).
ORDER_BITS = 20
#: Bits of a set's bitmap (two to this power).
FLIP_BITS = 11
#: Up to this many groups at one shingle are paired; more are searched in parts of ``PART_SETS`` sets.
PAIRED_GROUPS = 48
PART_SETS = 2000


def _runs(h: np.ndarray) -> np.ndarray:
    """A hash for each run of SHINGLE_WORDS words."""
    n = max(0, len(h) - SHINGLE_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = (runs ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    return runs


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and its sorted set of shingles."""
    data, starts = words.text_spans(column)
    for i, j in words.slices(starts):
        chunks = words.blank_words(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
        runs, first = _runs(chunks.hashes), chunks.first
        for k in range(j - i):
            a, b = first[k], first[k + 1]
            if b - a >= SHINGLE_WORDS:
                yield i + k, np.unique(runs[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield i + k, _runs(np.append(chunks.hashes[a:b], np.full(SHINGLE_WORDS - b + a, b - a, np.uint64)))
            else:
                yield i + k, runs[:0]


def _digest(*parts: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(b"".join(x.tobytes() for x in parts), digest_size=8).digest(), "little", signed=True)


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How common shingles are, by the first bits of their hashes: eight steps for each doubling of the count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            data, starts = words.text_spans(batch.column(0))
            for i, j in words.slices(starts, 4 * words.SLICE_BYTES):
                chunks = words.blank_words(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
                total += np.bincount((_runs(chunks.hashes) >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["counts"])

    total = array_total(docs.select("text").mapInArrow(count, "counts binary"), np.float32,
                        lambda counts: np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8))
    return np.zeros(1 << ORDER_BITS, np.uint8) if total is None else total


def flips(own: np.ndarray) -> bytes:
    """The bitmap of a set of shingles."""
    return np.packbits(np.bincount((own >> np.uint64(64 - FLIP_BITS)).astype(np.int64), minlength=1 << FLIP_BITS) & 1).tobytes()


def sketches(docs: DataFrame) -> DataFrame:
    """For each document: ``n_shingles``, ``set_id``, ``group_id``, and the bitmap (``flips``) and ``prefix`` of its set."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        for batch in batches:
            sizes, sets, groups, bitmaps, prefixes = [], [], [], [], []
            for _, own in shingle_sets(batch.column("text")):
                n = len(own)
                rare = np.argsort(often[(own >> np.uint64(64 - ORDER_BITS)).astype(np.int64)], kind="stable")
                prefix = own[rare[:n + (-PERCENT * n // 100) + 1]] if n else own
                sizes.append(n)
                sets.append(_digest(own))
                groups.append(_digest(prefix, np.array([n])))
                bitmaps.append(flips(own))
                prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(groups, pa.int64()), pa.array(bitmaps, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "group_id", "flips", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id long, group_id long, flips binary, prefix array<long>")


def _least_overlap(a: str, b: str):
    """The overlap that sets of these sizes need to link."""
    return F.ceil((F.col(a) + F.col(b)) * PERCENT / (100 + PERCENT) - 1e-9)


def _possible_pairs(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets whose bitmaps leave enough overlap possible."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for x in ("flips_a", "flips_b"))
            apart = np.bitwise_count(ours ^ theirs).sum(1, dtype=np.int64)
            together = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            # Overlap is (together - apart) / 2 at most, and the union is what remains of both.
            links = 100 * (together - apart) >= PERCENT * (together + apart)
            yield batch.select(["a", "b"]).filter(pa.array(links))

    paired = pairs.select(F.col("a").alias("paired_id")).union(pairs.select("b")).distinct()
    known = (sketched.join(small_side(paired), F.col("set_id") == F.col("paired_id"), "left_semi")
             .groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("flips").alias("flips")))
    ours, theirs = (known.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("flips").alias(f"flips_{x}")) for x in "ab")
    return pairs.join(ours, "a").join(theirs, "b").mapInArrow(possible, "a long, b long")


def _set_bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets in ``wanted`` (``set_id``, and ``doc_id`` of a document that has it)."""

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x for _, x in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(x) for x in own], pa.int64()), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))],
                ["set_id", "shingles"])

    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    texts = docs.select("doc_id", "text").join(small_side(ids), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    return (texts.select("text").mapInArrow(bodies, "set_id long, shingles array<long>")
            .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``sets``, found without comparing sets already reached."""
    sizes = np.array([len(x) for x in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    mark = np.zeros(int(tokens.max()) + 1, bool)
    left = np.arange(len(sets))
    flat, lengths = tokens, sizes
    links, front = [], []
    while len(left):
        if not front:
            front = [left[0]]
            keep = np.ones(len(left), bool)
            keep[0] = False
        else:
            x = front.pop()
            own = tokens[ends[x] - sizes[x]:ends[x]]
            mark[own] = True
            both = np.add.reduceat(mark[flat], np.cumsum(lengths) - lengths, dtype=np.int64)
            mark[own] = False
            reached = 100 * both >= PERCENT * (lengths + sizes[x] - both)
            links += [(int(x), int(y)) for y in left[reached]]
            front += left[reached].tolist()
            keep = ~reached
        if not keep.all():
            flat, left, lengths = flat[np.repeat(keep, lengths)], left[keep], lengths[keep]
    return links


def _crowded_links(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links among the sets that meet at crowded shingles; ``members``: ``token``, ``set_id``."""
    parts = F.ceil(F.count("*").over(Window.partitionBy("token")) / PART_SETS)
    dealt = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    # Every pair of parts meets in one task; a part meets itself in each of them.
    tasks = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
        "token", "set_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["set_id"].tolist()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in spanning_links(frame["shingles"].tolist())],
                            columns=["a", "b"], dtype="int64")

    return tasks.join(bodies, "set_id").groupBy("token", "low", "high").applyInPandas(search, "a long, b long").distinct()


def links(docs: DataFrame, sketched: DataFrame, narrow: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of set ids that connect all sets which links connect. ``narrow`` has the columns of ``sketched``
    but the prefixes, which are too large to keep."""
    sets = checkpointed(narrow.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("group_id").alias("whole_id")))
    # A group of very many sets is split, so that a pair of groups is always a bounded number of pairs of sets.
    large = sets.groupBy("whole_id").agg(F.count("*").alias("sets")).filter(f"sets > {PAIRED_GROUPS}")
    split = F.when(F.col("sets").isNull(), F.col("whole_id")).otherwise(
        F.xxhash64("whole_id", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("sets") / PAIRED_GROUPS))))
    member = sets.join(large, "whole_id", "left").withColumn("group_id", split).drop("sets")
    whole = sketched.filter("n_shingles > 0").groupBy(F.col("group_id").alias("whole_id")).agg(
        F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    groups = whole.join(member.select("whole_id", "group_id").distinct(), "whole_id")
    postings = groups.select("group_id", "n", F.posexplode("prefix").alias("place", "token"))
    met = checkpointed(postings.withColumn("groups", F.count("*").over(Window.partitionBy("token"))).filter("groups > 1"))
    few = met.filter(f"groups <= {PAIRED_GROUPS}")
    a, b = (few.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("group_id", "n", "place"))) for x in "ab")
    room = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) - 1
    pairs = a.join(b, "token").filter((F.col("group_id_a") < F.col("group_id_b")) & (room >= _least_overlap("n_a", "n_b"))
                                      & (F.least("n_a", "n_b") >= _least_overlap("n_a", "n_b")))
    pairs = pairs.select("group_id_a", "group_id_b").distinct()
    member = member.select("set_id", "doc_id", "group_id")
    left, right = (member.select(F.col("set_id").alias(x), F.col("group_id").alias(f"group_id_{x}")) for x in "ab")
    inside = left.join(right, F.col("group_id_a") == F.col("group_id_b")).filter("a < b").select("a", "b")
    pairs = checkpointed(pairs.join(left, "group_id_a").join(right, "group_id_b").select("a", "b").union(inside))
    pairs = checkpointed(_possible_pairs(pairs, narrow))
    # Crowded shingles at which the same groups meet need one search.
    crowded = met.filter(f"groups > {PAIRED_GROUPS}")
    once = crowded.groupBy("token").agg(F.sum(F.xxhash64("group_id").cast("decimal(38,0)")).alias("who"), F.count("*").alias("n")) \
        .groupBy("who", "n").agg(F.min("token").alias("token"))
    crowded = checkpointed(crowded.join(once.select("token"), "token", "left_semi").join(member, "group_id").select("token", "set_id"))
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).union(crowded.select("set_id")).distinct()
    bodies = checkpointed(_set_bodies(docs, sets.select("set_id", "doc_id").join(wanted, "set_id", "left_semi")))
    ours, theirs = (bodies.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(ours, "a").join(theirs, "b").filter(
        100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")
    return compared.union(_crowded_links(crowded, bodies))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node connected with it) for every node of ``edges`` (``a``, ``b``), by stars
    that are contracted until nothing changes; the number of passes grows with the logarithm of the longest path."""

    def star(pairs: DataFrame, small: bool) -> DataFrame:
        both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) if small else \
            pairs.union(pairs.select("b", "a"))
        hub = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        spokes = both.join(hub, "a")
        if small:
            spokes = spokes.select("b", "hub").union(hub.select("a", "hub"))
        else:
            spokes = spokes.filter("b > a").select("b", "hub")
        return spokes.toDF("a", "b").filter("a != b").distinct()

    edges, before = checkpointed(edges.filter("a != b").distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
        edges = checkpointed(star(star(edges, False), True))


def near_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``, the smallest id among the
    documents that links connect with it, itself included."""
    full = sketches(docs)
    sketched = checkpointed(full.drop("prefix"))
    roots = components(links(docs, full, sketched))
    ids = sketched.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    rooted = ids.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    linked = sketched.filter("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return linked.union(sketched.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component (the one with the smallest id), all columns as they were. A row without
    an id stays only if no document with one is connected with it."""
    kept = near_copies(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return boxed(docs).join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")
