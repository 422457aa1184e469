"""Language identification by fusing evidence.

Each language's probability is the product of what four observations say: how likely the text is in that language (letter
trigrams), which language the markup declares, which suffix the address has, and which languages the host publishes. The
last two are priors smoothed in steps: a host's distribution leans on that of its address suffix, and this one on that of
all rows, so a host with few pages follows its surroundings and a large one its own record. The distributions are grouped
sums of what text and declaration say about each row; no host is ever gathered in one task.

A text is accepted only if it is about as likely as the language's own texts are, each measured against all others: texts in
a language that nobody labelled, and letters without sense, are far less likely, whichever known language is nearest.

A text without letters has no likelihood of its own and takes what the other evidence gives; it is not accepted. Null
hosts, suffixes and declarations are one group, or no evidence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from climaframe.llm import words
from climaframe.llm.frames import array_total, checkpointed, small_side

#: At most about this many labelled texts of each language are learned from, chosen by a hash of their ids.
SAMPLE_TEXTS = 3000
#: A language is learned if this many labelled texts have it.
LEAST_TEXTS = 20
BINS = 1 << 15
#: A text counts as no more than this many independent trigrams.
MOST_EVIDENCE = 60
#: How often markup declares the right language.
DECLARED_RIGHT = 0.9
#: Rows of its surroundings that a host's or suffix's own record is weighed against.
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 100.0
LEAST_PROBABILITY = 0.5
#: How much less likely than usual a text may be, per trigram: ``MIXED`` for menus and quotes in other languages, and some
#: deviations (the language's own, at least ``LEAST_SPREAD`` for one trigram).
MIXED, MOST_DEVIATIONS, LEAST_SPREAD = 2.5, 3.0, 1.0

_KEPT = np.arange(256, dtype=np.int64)
_KEPT[65:91] += 32
_KEPT[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32  # anything in ASCII but letters separates words


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bin for each place in a buffer and the two before it; -1 where no letter stands there."""
    b = _KEPT[data]
    bins = np.full(len(b), -1)
    bins[2:] = ((b[:-2] * 7919 + b[1:-1]) * 4099 + b[2:]) % BINS
    bins[2:][(b[1:-1] == 32)] = -1
    return bins


class LanguageModel:
    """``table``: log-probabilities of trigram bins (rows) by language (columns). ``usual``: for each language, the log-likelihood
    per trigram of its own texts, and how far one trigram deviates; a language without them accepts no text."""

    def __init__(self, languages: list[str], table: np.ndarray, usual: dict[str, tuple[float, float]] | None = None):
        self.languages, self.table, self.name = languages, table, uuid.uuid4().hex
        self.usual = [(usual or {}).get(x, (float("inf"), LEAST_SPREAD)) for x in languages]

    def likelihoods(self, column: pa.Array) -> np.ndarray:
        """Log-likelihoods of each text, scaled down for long texts, and last the number of trigrams they stand for; zeros for
        texts without letters."""
        out = np.zeros((len(column), len(self.languages) + 1))
        data, starts = words.text_spans(column)
        for i, j in words.slices(starts):
            part, at = data[starts[i]:starts[j]], starts[i:j + 1] - starts[i]
            bins = _trigrams(part)
            for first in (at[:-1], at[:-1] + 1):  # no trigram reaches into the text before
                bins[first[first < len(bins)]] = -1
            places = np.flatnonzero(bins >= 0)
            ends = np.searchsorted(places, at)
            n = np.diff(ends)
            if len(places):
                full = np.flatnonzero(n)
                sums = np.add.reduceat(self.table[bins[places]], ends[:-1][full], dtype=np.float64)
                out[i + full, :-1] = sums * np.minimum(1, MOST_EVIDENCE / n[full])[:, None]
                out[i + full, -1] = np.minimum(n[full], MOST_EVIDENCE)
        return out


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from texts with a known language (``text``, ``lang``)."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_TEXTS).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(["und"], np.zeros((BINS, 1), np.float32))
    number = {x: k for k, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BINS), np.int64)
        for batch in batches:
            data, starts = words.text_spans(batch.column("text"))
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                bins = _trigrams(data[starts[k]:starts[k + 1]])
                total[number[lang]] += np.bincount(bins[bins >= 0], minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, SAMPLE_TEXTS / sizes[lang])))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.coalesce(shares[F.col("lang")], F.lit(0.0)) * 1_000_003)
    counts = array_total(sample.mapInArrow(count, "counts binary"))
    counts = (np.zeros(len(languages) * BINS, np.int64) if counts is None else counts).reshape(len(languages), BINS)
    # Bins not seen get as much together as the number of different bins seen suggests, so small samples are not drowned.
    totals, seen = counts.sum(1), np.maximum(1, (counts > 0).sum(1))
    table = np.log((counts + seen[:, None] / BINS) / (totals + seen)[:, None])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How likely each text is by the others of its language."""
        for batch in batches:
            data, starts = words.text_spans(batch.column("text"))
            rows = []
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                bins, x = _trigrams(data[starts[k]:starts[k + 1]]), number[lang]
                found, own = np.unique(bins[bins >= 0], return_counts=True)
                if n := int(own.sum()):
                    rest = counts[x, found] - own
                    others = max(1, int(seen[x] - (rest == 0).sum()))
                    value = own @ np.log((rest + others / BINS) / (totals[x] - n + others)) / n
                    rows.append({"lang": lang, "value": float(value), "evidence": float(min(n, MOST_EVIDENCE))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("value", pa.float64()), ("evidence", pa.float64())]))

    measured = checkpointed(sample.mapInArrow(measure, "lang string, value double, evidence double"))
    middle = checkpointed(measured.groupBy("lang").agg(F.percentile_approx("value", 0.5, 1000).alias("middle")))
    deviation = F.abs(F.col("value") - F.col("middle")) * F.sqrt("evidence")
    usual = measured.join(F.broadcast(middle), "lang").groupBy("lang", "middle").agg(
        (1.4826 * F.percentile_approx(deviation, 0.5, 1000)).alias("spread")).collect()
    return LanguageModel(languages, table.T.astype(np.float32), {r.lang: (r.middle, max(r.spread, LEAST_SPREAD)) for r in usual})


def _normalised(weights: Column) -> Column:
    """Log-weights as probabilities."""
    top = F.array_max(weights)
    raised = F.transform(weights, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, n: int) -> Column:
    return F.array(*(F.sum(F.col(column)[k]) for k in range(n)))


def identify(rows: DataFrame, model: LanguageModel, text: Column, declared: Column, suffix: Column, host: Column) -> DataFrame:
    """``rows`` with ``language``, ``probability`` and ``accepted`` (one language is likelier than all others together,
    and the text about as likely as that language's own)."""
    n = len(model.languages)

    @F.arrow_udf("array<double>")
    def likelihoods(column: pa.Array) -> pa.Array:
        return pa.array(list(words.kept(model.name, lambda: model).likelihoods(column)), pa.list_(pa.float64()))

    named = F.array(*(F.lit(x) for x in model.languages))
    said = F.lower(F.substring_index(declared, "-", 1))
    wrong = float(np.log((1 - DECLARED_RIGHT) / max(1, n - 1) + 1e-9))
    declaration = F.transform(named, lambda x: F.when(~F.array_contains(named, said) | said.isNull(), 0.0).when(
        x == said, float(np.log(DECLARED_RIGHT))).otherwise(wrong))
    own = rows.withColumn("_read", likelihoods(text)).withColumn("_text", F.slice("_read", 1, n)).withColumn("_said", F.zip_with("_text", declaration, lambda a, b: a + b)) \
        .withColumn("_suffix", F.coalesce(suffix, F.lit(""))).withColumn("_host", F.coalesce(host, F.lit("")))
    # What text and declaration say of each row, added up by host, then by suffix, then over all.
    hosts = own.select("_suffix", "_host", _normalised(F.col("_said")).alias("_p")).groupBy("_suffix", "_host").agg(
        _sums("_p", n).alias("_of_host"), F.count("*").alias("_rows"))
    hosts = checkpointed(hosts)
    suffixes = hosts.groupBy("_suffix").agg(_sums("_of_host", n).alias("_of_suffix"), F.sum("_rows").alias("_suffix_rows"))
    whole = hosts.agg(_sums("_of_host", n).alias("sums"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).first()
    general = F.array(*(F.lit(((x or 0) + 1) / (whole.rows + n)) for x in whole.sums))
    lean = lambda part, size, weight, base: F.zip_with(part, base, lambda a, b: (a + weight * b) / (size + weight))
    near = lean("_of_suffix", F.col("_suffix_rows"), SUFFIX_WEIGHT, general).alias("_near")
    priors = hosts.join(suffixes.select("_suffix", near), "_suffix")
    priors = priors.select("_suffix", "_host", lean("_of_host", F.col("_rows"), HOST_WEIGHT, F.col("_near")).alias("_prior"))
    # With few hosts, the priors go to the texts and no text is shuffled.
    fused = own.join(small_side(priors), ["_suffix", "_host"], "left").withColumn(
        "_p", _normalised(F.zip_with("_said", "_prior", lambda a, b: a + F.log(b))))
    best = F.array_max("_p")
    at = F.array_position("_p", best).cast("int") - 1
    middle, spread = (F.array(*(F.lit(float(x[k])) for x in model.usual))[at] for k in (0, 1))
    evidence = F.col("_read")[n]
    usual = F.col("_text")[at] >= evidence * (middle - MIXED) - MOST_DEVIATIONS * spread * F.sqrt(evidence)
    return fused.withColumn("probability", best).withColumn("language", named[at]) \
        .withColumn("accepted", (best > LEAST_PROBABILITY) & (evidence > 0) & usual) \
        .select(*(F.col(f"`{c}`") for c in rows.columns), "language", "probability", "accepted")
