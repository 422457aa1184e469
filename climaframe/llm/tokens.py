"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

Encoding a text equals encoding its chunks one by one wherever no token can cross the cut, so each worker encodes every
distinct chunk once and looks the rest up. Texts whose blanks make a cut unsafe, or that hold a special token of the
vocabulary such as ``<|endoftext|>``, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from climaframe.llm import words

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"
#: Control characters and first bytes of characters that some libraries take for white space and others do not.
_ASCII_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_CONTROLS = np.isin(np.arange(256), range(28, 32))

#: The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others for
#: characters from U+0100 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def vocabulary_path(name: str) -> str:
    """The vocabulary file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """This worker's encoder for a vocabulary file, with what it has learned so far."""
    return words.kept(path, lambda: Encoder(path))


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens hold signs beside letters, where texts are cut: no chunk has a whole one.
        self.added = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        # A vocabulary that marks word ends drops blanks; a byte-level one keeps each space with the word after it.
        self.drops_blanks = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.store = words.IdStore()
        self.cache = words.ChunkCache(self._learn, self.store.clear)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: str) -> str | None:
        """A chunk that is one run of letters, as the library's model takes it; None for all others."""
        if self.drops_blanks:
            text = text.strip(" \t\n\r\v\f")
            if not text.isalpha() or "\u03a3" in text or "\u0130" in text or not is_normalized("NFC", text):
                return None
            text = text.lower()
        elif not text[text[:1] == " ":].isalpha():
            return None
        return text.encode().decode("latin-1").translate(_BYTE_LETTERS)

    def _learn(self, texts: list[str], leads: np.ndarray) -> None:
        model = self.tokenizer.model
        plain = [self._plain(x) for x in texts]
        rest = iter(self._encode([x for x, y in zip(texts, plain) if y is None]))
        self.store.add([next(rest) if x is None else [t.id for t in model.tokenize(x)] for x in plain])

    def _unsafe(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Texts (by number) in which a run of blanks may be cut in the wrong place, or a special token is cut."""
        if self.drops_blanks:
            odd = np.flatnonzero(_CONTROLS[data])
        else:
            at = np.flatnonzero(data == 32)
            padded = np.concatenate([np.zeros(3, np.uint8), data, [32]])
            before = (_ASCII_BLANK[padded[at + 2]] | (padded[at + 1] == 0xC2)
                      | np.isin(padded[at], [0xE1, 0xE2, 0xE3]))
            after = _ASCII_BLANK[padded[at + 4]] | _LEADS[padded[at + 4]] | np.isin(at + 1, starts)
            odd = at[before & after]
        text = data.tobytes()
        added = [x.start() for token in self.added if token in text for x in re.finditer(re.escape(token), text)]
        return np.unique(np.searchsorted(starts, np.append(odd, added).astype(np.int64), "right") - 1)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each run of texts: the first one's number, all their ids, and where each text starts in these."""
        data, starts = words.text_spans(column)
        for i, j in words.slices(starts):
            part, at = data[starts[i]:starts[j]], starts[i:j + 1] - starts[i]
            chunks = (words.pretokens_without_blanks if self.drops_blanks else words.pretokens_with_spaces)(part, at)
            ids, ends = self.store.join(self.cache.codes(chunks), chunks.first)
            if len(odd := self._unsafe(part, at)):
                whole = dict(zip(odd.tolist(), self._encode([part[at[k]:at[k + 1]].tobytes().decode() for k in odd])))
                lists = [np.array(whole[k], np.uint32) if k in whole else ids[ends[k]:ends[k + 1]] for k in range(j - i)]
                ids, ends = np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])])
            yield i, ids, ends
