"""Vectorised handling of the words of many texts at once.

An Arrow text column is one long byte buffer. The functions here cut that buffer into chunks (a word with the blanks
beside it), give every chunk a 64-bit hash, and let a bounded per-worker cache translate chunks to small integer codes,
so that slow per-word work (tokenising, fuzzy matching) runs once per distinct chunk and not once per occurrence.
Buffers are handled in slices of about ``SLICE_BYTES``, so memory does not depend on the batch; a single longer text
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Keys that ignore blanks and the case of A-Z.
_WORD_KEYS = np.where(BLANKS, np.uint64(0), _BYTE_KEYS[_FOLD])
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


_powers = np.ones(1, np.uint64)


def _position_keys(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(2 * max(n, 256), _STEP, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def text_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each text starts in them (with the end as last entry); null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``most`` bytes together, or one longer text."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


class Chunks:
    """The chunks of one slice: ``cuts`` (their starts, then the end), ``hashes``, and ``first`` (for each text the
    number of chunks before it, then their total)."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, begins: np.ndarray, keys: np.ndarray,
                 salt_first: bool = False):
        self.data = data
        at = np.flatnonzero(begins)
        self.cuts = np.append(at, len(data))
        self.first = np.searchsorted(at, starts)
        lengths = np.diff(self.cuts)
        if len(at):
            lead = int(at[0])
            place = np.arange(len(data) - lead) - np.repeat(at - lead, lengths)
            self.hashes = mix(np.add.reduceat(keys[data[lead:]] * _position_keys(int(lengths.max()))[place], at - lead))
            if salt_first:
                self.hashes[self.first[:-1][np.diff(self.first) > 0]] ^= np.uint64(_STEP)
        else:
            self.hashes = np.zeros(0, np.uint64)

    def text(self, k: int) -> str:
        return self.data[self.cuts[k]:self.cuts[k + 1]].tobytes().decode("utf-8", "replace")


def _heads(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a text that is not empty begins."""
    return starts[:-1][np.diff(starts) > 0]


def blank_words(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Words separated by ASCII blanks; hashes ignore the blanks and the case of A-Z."""
    blank = BLANKS[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    heads = _heads(data, starts)
    begins[heads] = ~blank[heads]
    return Chunks(data, starts, begins, _WORD_KEYS)


def led_by_space_runs(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Every stretch without a space, with the spaces before it; a text's first chunk has hashes of its own."""
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[_heads(data, starts)] = True
    return Chunks(data, starts, begins, _BYTE_KEYS, salt_first=True)


#: Digits, ASCII letters, and all bytes of other characters.
_TERM_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_TERM_KEYS = np.where(_TERM_BYTES, _BYTE_KEYS[_FOLD], np.uint64(0))


def search_terms(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Runs of digits, letters and characters beyond ASCII; hashes ignore all else and the case of A-Z."""
    term = _TERM_BYTES[data]
    begins = term.copy()
    begins[1:] &= ~term[:-1]
    heads = _heads(data, starts)
    begins[heads] = term[heads]
    return Chunks(data, starts, begins, _TERM_KEYS)


_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_SIGNS = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def _sign_cuts(data: np.ndarray) -> np.ndarray:
    """Places where a letter meets an ASCII sign, or such a sign other than an apostrophe meets an ASCII letter."""
    cut = np.zeros(len(data), bool)
    letter = _LETTERS[data]
    latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends = letter.copy()
    ends[1:] |= latin
    sign = _SIGNS[data]
    cut[1:] = (ends[:-1] & sign[1:]) | (sign[:-1] & (data[:-1] != 39) & letter[1:])
    return cut


def pretokens_with_spaces(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Chunks that start at every space, at the first blank after a word, after a lone line break, and where letters and
    signs meet."""
    blank = BLANKS[data]
    begins = (data == 32) | _sign_cuts(data)
    begins[1:] |= blank[1:] & ~blank[:-1]
    begins[2:] |= (data[1:-1] == 10) & (data[:-2] < 128) & ~blank[:-2] & (data[2:] < 128) & ~blank[2:]
    heads = _heads(data, starts)
    begins[heads] = True
    for k in (1, 2):  # a line break that opens a text, or follows another text, is not known to stand alone
        near = heads[heads + k < len(data)] + k
        begins[near] &= (data[near - 1] != 10) | (data[near] == 32) | blank[near]
    return Chunks(data, starts, begins, _BYTE_KEYS)


def pretokens_without_blanks(data: np.ndarray, starts: np.ndarray) -> Chunks:
    """Words cut where letters and signs meet; hashes ignore blanks and the case of A-Z."""
    blank = BLANKS[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins |= _sign_cuts(data)
    heads = _heads(data, starts)
    begins[heads] = ~blank[heads]
    return Chunks(data, starts, begins, _WORD_KEYS)


_kept: tuple[str | None, Any] = (None, None)


def kept(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept for the next tasks of this worker. Only one thing is kept: workers are reused, and what an
    earlier operator has learned there makes room for the next one's."""
    global _kept
    if _kept[0] != name:
        _kept = (None, None)
        _kept = (name, make())
    return _kept[1]


class ChunkCache:
    """Codes for chunks: ``codes`` gives each chunk of a slice its code and calls ``learn(texts, firsts)`` once for those
    not known yet, in order of their new codes. The table is direct-mapped (a clash makes a chunk be learned again, no
    more) and forgets everything beyond ``most`` codes, so its memory is bounded; ``forget`` then drops what
    ``learn`` stored. ``learn`` is a method of the cache's owner, which the cache does not keep alive: both are freed as soon as
    a task is done with the owner."""

    def __init__(self, learn: Callable[[list[str], np.ndarray], None], forget: Callable[[], None],
                 bits: int = 21, most: int = 1 << 20):
        self.learn, self.forget, self.most = WeakMethod(learn), forget, most
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.known = np.zeros(1 << bits, np.int32)
        self.n = 0

    def codes(self, chunks: Chunks) -> np.ndarray:
        if self.n > self.most:
            self.keys[:] = 0
            self.n = 0
            self.forget()
        h = chunks.hashes
        slot = (h >> self.shift).astype(np.int64)
        codes = self.known[slot]
        missed = np.flatnonzero(self.keys[slot] != h)
        if len(missed):
            _, where, back = np.unique(h[missed], return_index=True, return_inverse=True)
            new = missed[where]
            leads = np.isin(new, chunks.first[:-1], assume_unique=False)
            data, cuts = chunks.data.tobytes(), chunks.cuts
            self.learn()([data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[new].tolist(), cuts[new + 1].tolist())], leads)
            codes[missed] = self.n + back
            self.keys[slot[new]] = h[new]
            self.known[slot[new]] = self.n + np.arange(len(new), dtype=np.int32)
            self.n += len(new)
        return codes


class IdStore:
    """Lists of ids, one for each code, in flat arrays."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0
        self.offset, self.length, self.n = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64), 0

    def add(self, lists: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((x for one in lists for x in one), np.uint32, int(lengths.sum()))
        while len(self.flat) < self.used + len(ids):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while len(self.length) < self.n + len(lists):
            self.offset = np.concatenate([self.offset, np.zeros_like(self.offset)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.length[self.n:self.n + len(lists)] = lengths
        self.offset[self.n:self.n + len(lists)] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.n += len(lists)

    def join(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and where each text starts in them (with the end as last entry)."""
        lengths = self.length[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat(self.offset[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.flat[place], ends[first]
