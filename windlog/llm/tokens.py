"""Token ids of whole texts, encoding each distinct word once for a worker."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windlog.llm.words import byte_view

#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
_AT_ONCE = 1000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32
#: Bytes of combining accents and of special tokens.
_ODD = np.zeros(256, bool)
_ODD[[0xCC, 0xCD, ord("|")]] = True


class WordEncoder:
    """Encodes texts with a vocabulary of the ``tokenizers`` library, without its special tokens.

    If the tokenizer lower-cases and gives white space no ids, the ids of a text are those of its words, so
    words are encoded once. Texts in which that could fail (a special token, or accents as characters of their
    own) and other tokenizers are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        one, other = self._whole(["Ab, c\n de"])[0], self._whole(["ab", ",", "c", "de"])
        self.by_word = one.tolist() == np.concatenate(other).tolist()
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.used = np.zeros(1 << 16, self.dtype), 0
        self.ends = np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in order, and how many each word has."""
        plain = np.fromiter((w.isascii() and w.isalpha() for w in words), bool, len(words))
        spell, encode = self.tokenizer.model.tokenize, self.tokenizer.encode_batch_fast
        odd = [w for w, p in zip(words, plain, strict=True) if not p]
        # An encoding takes far more memory than its ids, so few exist at once.
        rest = chain.from_iterable(encode(odd[k:k + _AT_ONCE], add_special_tokens=False) for k in range(0, len(odd), _AT_ONCE))
        ids = [[t.id for t in spell(w)] if p else next(rest).ids for w, p in zip(words, plain, strict=True)]
        return np.fromiter(chain.from_iterable(ids), self.dtype), np.fromiter(map(len, ids), np.int64, len(ids))

    def _known(self, words: list[str]) -> np.ndarray:
        """Positions of the words in the memory, after adding the new ones."""
        if len(self.index) > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.index]
        if new:
            flat, sizes = self._word_ids(new)
            while self.used + len(flat) > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
            self.flat[self.used:self.used + len(flat)] = flat
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.ends = np.concatenate([self.ends, self.used + np.cumsum(sizes)])
            self.used += len(flat)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has; a null text has none."""
        data, offsets = byte_view(texts)
        low = offsets[0]
        raw = data[low:offsets[-1]]
        odd = np.diff(np.searchsorted(np.flatnonzero(_ODD[raw]), offsets - low)) > 0 if self.by_word else np.ones(len(texts), bool)
        folded = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer((offsets - low).astype(np.int64)), pa.py_buffer(_PLAIN[raw]))
        folded = pc.if_else(pa.array(odd), "", folded)
        spaced = pc.replace_substring_regex(folded, "([a-zß-öø-ÿ])([.,!?%#*&$]+)", r"\1 \2")
        lists = pc.split_pattern(spaced, " ")
        words = lists.flatten().dictionary_encode()
        at = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        counts = np.diff(total[np.asarray(lists.offsets) - lists.offsets[0].as_py()])
        if not odd.any():
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        rows = np.flatnonzero(odd)
        for row, own in zip(rows, self._whole(pc.fill_null(texts, "").take(pa.array(rows)).to_pylist()), strict=True):
            parts[row] = own
        return np.concatenate(parts), np.array([len(x) for x in parts])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker and vocabulary file. Spark runs a worker for each core, so it gets one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
