"""Toxicity by a lexicon that tolerates misspelling and looks at the context.

The lexicon is learned from labelled texts: words, and stems of words that vary in their endings, which occur in toxic
texts and hardly ever in others. It is kept as a trie. A Levenshtein automaton of one edit, intersected with that trie and
made deterministic as words are read, finds whole terms that are misspelled; most words leave it after a few letters. Digits
and signs inside a word count as edits too, so that disguised terms are found.

Each term, and each term's misspellings, has the log-odds that the labelled texts give it. Terms that a text only quotes
(they stand between quotation marks, or after a word that reports speech) count for little. A text's score is the
probability that follows from the sum. Null, empty and blank texts have no terms and get the lowest score.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from climaframe.llm import words
from climaframe.llm.frames import checkpointed

#: At most about this many labelled texts of each class are learned from, chosen by a hash of their ids.
SAMPLE_TEXTS = 6000
#: A term occurs in this share of the sampled toxic texts at least, and in this many.
LEAST_SHARE, LEAST_TEXTS = 0.025, 8
#: How much likelier a term is in a toxic text, at least.
LEAST_RATIO = 30
SHORTEST, LONGEST = 4, 16
#: Shortest term that is looked for with an edit.
SHORTEST_EDITED = 5
#: How often a term is taken to be misspelled; log-odds below ``LEAST_ODDS`` do not count.
MISSPELLED_SHARE, LEAST_ODDS = 0.02, math.log(5)
#: So many counts are kept by a task before it sends them on.
HELD_COUNTS = 1 << 16
CONTEXT_WORDS = 6
QUOTED_WEIGHT = 0.2
REPORTING = {"said", "says", "wrote", "writes", "called", "quote", "quoted", "word", "term", "dijo", "escribió", "palabra",
             "sagte", "schrieb", "wort", "dit", "écrit", "mot"}
_LETTERS = re.compile(r"[^\W\d_]+")
_BLANK_WORDS = re.compile(r"[^\t-\r ]+")
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")
_MARKS = re.compile(r"[\"“”„«»‹›]")


class Automaton:
    """A Levenshtein automaton of one edit intersected with a trie of ``terms``. A term that ends in ``$`` is a whole word
    and may have an edit if it is long enough; any other is a stem, which a word continues."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.edited, self.stems, self.wholes = [False], {}, {}
        for k, term in enumerate(terms):
            node, path = 0, [0]
            for c in term.rstrip("$"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.edited.append(False)
                node = self.children[node][c]
                path.append(node)
            (self.wholes if term.endswith("$") else self.stems)[node] = k
            if term.endswith("$") and len(term) > SHORTEST_EDITED:
                for node in path:
                    self.edited[node] = True
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.at_stem: list[int] = []
        self.at_end: list[int] = []
        self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a deterministic state, a set of (trie node, edits so far), with what a missing letter adds."""
        pairs = pairs | {(child, 1) for node, edits in pairs if not edits
                         for child in self.children[node].values() if self.edited[child]}
        state = frozenset(pairs)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.at_stem.append(max((2 * self.stems[node] for node, edits in state if not edits and node in self.stems), default=-1))
            ends = sorted((edits, 2 * self.wholes[node] + edits) for node, edits in state if node in self.wholes
                          and (not edits or self.edited[node]))
            self.at_end.append(ends[0][1] if ends else -1)
        return self.numbers[state]

    def _step(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            child = self.children[node].get(c)
            if child is not None and (not edits or self.edited[child]):
                after.add((child, edits))
            if not edits and self.edited[node]:
                after.add((node, 1))
                after |= {(other, 1) for other in self.children[node].values() if self.edited[other]}
        self.steps[state][c] = -1 if not after else self._number(after)
        return self.steps[state][c]

    def match(self, word: str) -> int:
        """Twice the number of the term that ``word`` is or continues, plus one if that takes an edit; -1 for none."""
        state, found = 0, -1
        for c in word:
            step = self.steps[state].get(c)
            state = self._step(state, c) if step is None else step
            if state < 0:
                return found
            found = max(found, self.at_stem[state])
        return found if found >= 0 else self.at_end[state]


def _words_of(text: str | None) -> set[str]:
    return {x for x in _LETTERS.findall((text or "").lower()) if len(x) >= SHORTEST}


def _spellings(word: str) -> list[str]:
    """What a word between blanks may spell: each run of letters in it, and all of it but the signs around it."""
    found, whole = _LETTERS.findall(word.lower()), _OUTER.sub("", word.lower())
    return found if whole in found else [*found, whole]


def _pieces(word: str) -> list[str]:
    """The stems of a word, and the word itself as a whole one."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [word + "$"]


def _counted(texts: DataFrame, features) -> dict:
    """In how many texts each feature occurs, by class; ``features(text)`` gives those of one text."""

    def send(counts: Counter) -> pa.RecordBatch:
        found, toxic = zip(*counts) if counts else ((), ())
        columns = [pa.array(found, pa.string()), pa.array(toxic, pa.int32()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                counts.update((x, toxic) for x in set(features(text.as_py())))
                if len(counts) >= HELD_COUNTS:
                    yield send(counts)
                    counts.clear()
        yield send(counts)

    return texts.select("text", "toxic").mapInArrow(count, "feature string, toxic int, n long") \
        .groupBy("feature", "toxic").agg(F.sum("n").alias("n"))


class ToxicityModel:
    """``weights``: log-odds of each term (even places) and of its misspellings (odd places); ``prior``: log-odds of a text
    without terms."""

    def __init__(self, terms: list[str], weights: list[float], prior: float, name: str | None = None):
        self.terms, self.weights, self.prior = terms, weights, prior
        self.name = name or uuid.uuid4().hex

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.weights, self.prior, self.name)

    def _prepare(self) -> None:
        self.automaton = Automaton(self.terms)
        self.found: list[int] = []
        self.cache = words.ChunkCache(self._learn, self.found.clear)

    def _learn(self, texts: list[str], leads: np.ndarray) -> None:
        match, weights = self.automaton.match, self.weights
        for text in texts:
            hits = [match(x) for x in _spellings(text)]
            self.found.append(max((x for x in hits if x >= 0 and weights[x] > 0), key=weights.__getitem__, default=-1))

    def _context_weight(self, chunks: words.Chunks, k: int, low: int, high: int) -> float:
        data, cuts = chunks.data, chunks.cuts
        before = data[cuts[max(low, k - CONTEXT_WORDS)]:cuts[k]].tobytes().decode("utf-8", "replace")
        own = chunks.text(k)
        after = data[cuts[k]:cuts[min(high, k + CONTEXT_WORDS + 1)]].tobytes().decode("utf-8", "replace")
        opened = _MARKS.search(before) or _MARKS.match(own.strip())
        reported = REPORTING & set(_LETTERS.findall(before.lower())[-2:])
        return QUOTED_WEIGHT if reported or (opened and _MARKS.search(after[1:])) else 1.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        if not hasattr(self, "automaton"):
            self._prepare()
        odds = np.full(len(column), self.prior)
        data, starts = words.text_spans(column)
        for i, j in words.slices(starts):
            chunks = words.blank_words(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
            codes = self.cache.codes(chunks)
            if not len(codes):
                continue
            found = np.fromiter(self.found, np.int64, len(self.found))[codes] if len(self.found) < 4 * len(codes) else \
                np.fromiter((self.found[c] for c in codes.tolist()), np.int64, len(codes))
            evidence: dict[tuple[int, int], float] = {}
            for k in np.flatnonzero(found >= 0).tolist():
                text = int(np.searchsorted(chunks.first, k, "right")) - 1
                weight = self.weights[found[k]] * self._context_weight(chunks, k, chunks.first[text], chunks.first[text + 1])
                key = (i + text, int(found[k]))
                evidence[key] = max(evidence.get(key, 0.0), weight)
            for (text, _), weight in evidence.items():
                odds[text] += weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers. Rows without an id or a
    label are left out; of contradicting labels for an id or a text the toxic one counts. Without toxic examples no term is learned."""
    classes = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in classes.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel([], [], -5.0)
    share = F.when(F.col("toxic") == 1, SAMPLE_TEXTS / sizes[1]).otherwise(SAMPLE_TEXTS / sizes.get(0, 1))
    chosen = classes.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The sample is bounded, so it is sent to the texts and not the texts to it.
    texts = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .groupBy("text").agg(F.max("toxic").alias("toxic")))
    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic_n, clean_n = n.get(1, 0), n.get(0, 0)

    pieces = _counted(texts.filter("toxic = 1"), lambda text: (p for w in _words_of(text) for p in _pieces(w)))
    often = {r.feature: r.n for r in pieces.filter(F.col("n") >= max(LEAST_TEXTS, LEAST_SHARE * toxic_n)).collect()}
    others = _counted(texts.filter("toxic = 0"), lambda text: (p for w in _words_of(text) for p in _pieces(w) if p in often))
    clean = {r.feature: r.n for r in others.collect()}
    telling = {x: a for x, a in often.items() if (a / toxic_n) >= LEAST_RATIO * (clean.get(x, 0) + 0.5) / (clean_n + 1)}
    terms = []
    for term in sorted(telling, key=len):
        if any(term[:k] in telling for k in range(SHORTEST, len(term))):
            continue  # a part of a stem that tells as much
        while True:  # as long as nearly all words with the stem go on alike, so does the term
            longer = [x for x in telling if len(x) == len(term) + 1 and x.startswith(term) and telling[x] >= 0.9 * telling[term]]
            if not longer:
                break
            term = longer[0]
        terms.append(term)

    automaton = Automaton(terms)
    spelled = lambda text: {x for word in _BLANK_WORDS.findall(text or "") for x in _spellings(word) if len(x) >= SHORTEST}
    hits = _counted(texts, lambda text: (str(x) for x in map(automaton.match, spelled(text)) if x >= 0))
    seen = {(int(r.feature), r.toxic): r.n for r in hits.collect()}
    weights = []
    for k in range(len(terms)):
        exact = seen.get((2 * k, 1), 0)
        for code, a in ((2 * k, exact), (2 * k + 1, seen.get((2 * k + 1, 1), 0) + MISSPELLED_SHARE * exact)):
            odds = math.log((a + 1e-3) / toxic_n) - math.log((seen.get((code, 0), 0) + 0.5) / (clean_n + 1))
            weights.append(odds if odds >= LEAST_ODDS else 0.0)
    return ToxicityModel(terms, weights, math.log(sizes[1] / max(1, sizes.get(0, 0))) - 1)


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """The score (0 to 1) of a text column."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(words.kept(model.name, lambda: model).scores(column))

    return score(text)
