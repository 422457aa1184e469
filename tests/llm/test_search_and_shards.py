"""Sharding, hard negatives and ranked search against brute-force versions, on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaframe.llm import hard_negatives, jobs, ranked_search, sharding
from tests.llm.test_operators import ODD, texts

EIGHT = dict.fromkeys(range(8), 1.0)


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(k, t, 1) for k, t in enumerate(ODD + texts())]
    rows += [rows[5]] * 40 + [(None, "no id", 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    got = sharding.place(docs, EIGHT, EIGHT | {8: 1.0}).collect()
    data = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((k, len(t) + 1, zlib.crc32(t)) for k, t in data)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.place(docs.filter("false"), EIGHT).count() == 0
    # Slots don't depend on partitions.
    again = sharding.place(docs.coalesce(1), EIGHT).select("doc_id", "shard", "slot").collect()
    assert Counter(map(tuple, again)) == Counter((r.doc_id, r.shard, r.slot) for r in got)

    sharding.write_shards(docs, f"{tmp_path}/shards", EIGHT)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter((r.record.doc_id, r.record.text, r.record.shard, r.shard) for r in written.collect()) == Counter(
        (*row, {r.doc_id: r.shard for r in got}[row[0]]) for row in rows)


def test_weighted_shards_get_their_share_and_keep_it(spark):
    weights = {3: 1.0, 7: 2.0, 9: 5.0}
    keys = spark.range(40_000).select("id", sharding.shard_of("id", weights).alias("a"), sharding.shard_of(F.col("id").cast("int"), weights).alias("same"),
                                      sharding.shard_of("id", weights | {9: 7.0}).alias("heavier"), sharding.shard_of("id", {3: 1.0, 7: 2.0}).alias("fewer"))
    rows = keys.collect()
    counts = Counter(r.a for r in rows)
    assert all(abs(counts[s] / len(rows) - w / 8) < 0.01 for s, w in weights.items())
    assert all(r.a == r.same and r.heavier in (r.a, 9) and (r.a == 9 or r.fewer == r.a) for r in rows)
    with pytest.raises(ValueError):
        sharding.shard_of("id", {1: 0.0})


def best(rows, most):
    return sorted(rows, key=lambda x: (-x[0], x[1]))[:most]


def mined(rows):
    """Hard negatives of every hundredth vector by comparing all pairs."""
    whole = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a, (label, vector) in whole.items():
        if a % 100:
            continue
        scored = [(sum(x * y for x, y in zip(vector, other)), k, theirs) for k, (theirs, other) in whole.items() if k != a]
        for score, positive in best([x[:2] for x in scored if x[2] == label], 5):
            near = [x[:2] for x in scored if x[2] != label and 80 * score <= 100 * x[0] <= 100 * score]
            found |= {(a, positive, rank, k, score, s) for rank, (s, k) in enumerate(best(near, 5), 1)}
    return found


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] * rng.uniform(0.1, 2) + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(0, 3))) for k in range(1500)]
    rows += [(k, rows[k % 7][1], k % 3) for k in range(1500, 1620)]  # ties
    rows += [(2000, [0.0] * 8, 1), (2100, None, 1), (2200, [1.0] * 8, None), (2300, [float("nan")] * 8, 1), (2400, [None] * 8, 1),
             (2500, [float("-inf")] + [1.0] * 7, 1), (None, [1.0] * 8, 1), (2600, [], 2), (2700, [3.0, -1.0], 2), (2800, [4e6] * 8, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = hard_negatives.hard_negatives(hard_negatives.usable(vectors), F.col("vec_id") % 100 == 0)
    assert {(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got.collect()} == mined(rows)
    repeated = hard_negatives.usable(vectors.union(vectors))
    assert hard_negatives.hard_negatives(repeated, F.col("vec_id") % 100 == 0).exceptAll(got).isEmpty()
    assert hard_negatives.hard_negatives(hard_negatives.usable(vectors.filter("false")), F.lit(True)).count() == 0


def test_score_bounds_hold_and_spare_work():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 8)) * rng.uniform(1, 900, (400, 1))).astype(np.int64)
    references = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    lengths, angles = hard_negatives._angles(vectors, references)
    none = np.zeros((400, 1), np.int64)
    anchors = hard_negatives.Anchors(none, none, vectors, lengths, angles, none, none, none)
    for k in range(0, 400, 4):
        some = slice(k, k + 1 + k % 4)
        low, high = anchors.score_bounds([lengths[some].min(), lengths[some].max()], angles[some].min(0), angles[some].max(0))
        scores = vectors @ vectors[some].T
        assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
        assert ((high - low) < 2 * lengths * lengths[some].max()).mean() > 0.5


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def ranked(docs, items, most=20):
    """Every item's best documents by scoring all of them."""
    held = [(k, Counter(own), len(own)) for k, text in docs if k is not None and (own := terms(text))]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(x for _, own, _ in held for x in own)
    found = []
    for item_id, text in items:
        scored = []
        for k, own, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[x] + 1))) * (10 ** 9 * own[x] // (1000 * own[x] + 12 * m)) for x in terms(text))
            if score > 0:
                scored.append((score, k))
        found += [(item_id, rank, k, score) for rank, (score, k) in enumerate(best(scored, most), 1)]
    return Counter(found)


@pytest.mark.parametrize("block_docs, bundle_items", [(4096, 1000), (24, 3)])
def test_ranked_search_equals_scoring_all_documents(spark, monkeypatch, block_docs, bundle_items):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bundle_items)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 7)
    made = ODD + texts()
    docs = list(enumerate(made)) + [(None, "one two"), (900, made[-1]), (901, "common " * 50), (902, "x common")]
    rng = random.Random(2)
    vocabulary = " ".join(texts()).split()
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for k in range(12)]
    items += [(50, None), (51, "?! --"), (52, "nowhere"), (53, "É x’s common Common 日本語"), (54, made[0])]
    rows = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame(items + items[:2] + [(None, "one two")], "item_id long, text string")
    got = ranked_search.rank_documents(rows, asked)
    assert Counter((r.item_id, r.rank, r.doc_id, r.score) for r in got.collect()) == ranked(docs, items)
    assert ranked_search.rank_documents(rows.filter("false"), asked).count() == 0
    assert ranked_search.rank_documents(rows, asked.filter("false")).count() == 0


def test_jobs_return_their_columns(spark, tables):
    assert jobs.sharded_documents(spark, tables).columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert jobs.mined_negatives(spark, tables).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert jobs.ranked_documents(spark, tables).columns == ["item_id", "rank", "doc_id", "score"]
