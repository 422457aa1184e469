"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled from a model file: the normaliser (a space becomes a mark, and a text gets one in front), an
arc for every piece, and arcs that spell a character outside the vocabulary in bytes. Composed with a text it gives a
lattice of pieces, and the encoding is its shortest path in the tropical semiring.

The files used here hold merge ranks, not probabilities. For them a path is only right if merging would not join or cut any
two neighbours in another way. That is a condition on pairs, so it belongs to the states: each remembers the piece that led
to it, and an arc exists only for a piece that may follow. One path is left, which is what merging gives.

No piece reaches from a word into the spaces after it, so a text's lattice falls apart at spaces, and each distinct part is
searched once per worker. Null texts are empty and have no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climaframe.llm import words

MARK = "▁"

_transducers: dict[str, "Transducer"] = {}


def transducer(path: str) -> "Transducer":
    """This worker's transducer for a model file."""
    if path not in _transducers:
        _transducers[path] = Transducer(path)
    return _transducers[path]


class Transducer:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        plain = [k for k in size if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.arcs = {model.id_to_piece(k): k for k in plain}
        self.weights = {model.id_to_piece(k): -model.get_score(k) for k in plain}
        self.bytes = {int(model.id_to_piece(k)[3:5], 16): k for k in size if model.is_byte(k)}
        self.trie: dict = {}
        for piece in self.arcs:
            node = self.trie
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = {}
        self.spelled = [b""] * len(size)
        for piece, k in self.arcs.items():
            self.spelled[k] = piece.replace(MARK, " ").encode()
        for b, k in self.bytes.items():
            self.spelled[k] = bytes([b])
        self.follows = lru_cache(1 << 20)(self._follows)
        self.store = words.IdStore()
        self.cache = words.ChunkCache(self._learn, self.store.clear)

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging gives for a short text: the best-ranked pair first, the first of equals."""
        parts = list(text)
        while True:
            ranked = [(self.weights[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.weights]
            if not ranked:
                return parts
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _follows(self, piece: str, after: str) -> bool:
        """Whether ``after`` may stand behind ``piece``."""
        return self._merged(piece + after) == [piece, after]

    def shortest_path(self, text: str) -> list[int]:
        """The ids on the shortest path through the lattice of a normalised text.

        Only one allowed path leads to any place, since merging gives every beginning of the text one encoding. So the first
        arc that reaches a place is its shortest path, and the search ends with the first that reaches the end."""
        size = len(text)
        last: list[str | None] = [None] * (size + 1)
        last[0] = ""
        for at in range(size):
            before = last[at]
            if before is None:
                continue
            free = before not in self.arcs
            if text[at] not in self.arcs and last[at + 1] is None:
                last[at + 1] = text[at]  # a character spelled in bytes, which nothing merges with
            node, end = self.trie, at
            while end < size and (node := node.get(text[end])) is not None:
                end += 1
                if "" in node and last[end] is None and (free or self.follows(before, text[at:end])):
                    last[end] = text[at:end]
            if last[size] is not None:
                break
        at, ids = size, []
        while at:
            piece = last[at]
            ids += [self.arcs[piece]] if piece in self.arcs else [self.bytes[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return ids[::-1]

    def _learn(self, texts: list[str], leads: np.ndarray) -> None:
        self.store.add([self.shortest_path((MARK if lead else "") + text.replace(" ", MARK)) for text, lead in zip(texts, leads)])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        data, starts = words.text_spans(column)
        for i, j in words.slices(starts):
            chunks = words.led_by_space_runs(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
            ids, ends = self.store.join(self.cache.codes(chunks), chunks.first)
            for a, b in zip(ends[:-1], ends[1:]):
                yield ids[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``piece_ids``, their number, their checksum as little-endian 32-bit
    integers, and ``round_trip``, whether decoding gives the text back (a mark in a text comes back as a space)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_path)
        for batch in batches:
            lists = list(machine.encode(batch.column("text")))
            texts = ((x.as_py() or "").replace(MARK, " ") for x in batch.column("text"))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            flat = np.concatenate(lists).astype(np.int32) if lists else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array([len(x) for x in lists], pa.int64()),
                 pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64()),
                 pa.array([machine.decode(x) == text for x, text in zip(lists, texts)], pa.bool_())],
                ["doc_id", "piece_ids", "n_pieces", "ids_crc32", "round_trip"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        rows, "doc_id long, piece_ids array<int>, n_pieces long, ids_crc32 long, round_trip boolean")
