"""Answers about single words, worked out once for each word that a worker meets.

Most words of a corpus have been seen before, while tokenizers and the like take
microseconds for every one.  Texts are cut just before the blank that leads a word,
where no tokenizer of words joins what lies on both sides, and the answers of the
stretches are put together again.  A Python worker keeps its answers from one task to
the next; they only save time, so a new worker gives the same results.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lakelark.llm.text import BLANKS, flat_bytes, span_hashes

#: Words that a worker remembers at most; then it starts anew.
KEPT_WORDS = 3_000_000
#: Words that go to a tokenizer at once: what it returns for each takes far more than the ids.
ENCODED_WORDS = 4096

_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True
# Bytes that surely begin no blank: the left-out ones can begin a blank beyond ASCII.
_NO_BLANK = np.arange(256) > 32
_NO_BLANK[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def cut_at_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word with its leading blank starts, and how many each row has.

    Further blanks before the leading one belong to the word before.
    """
    first = np.zeros(len(data), bool)
    first[:-1] = _BLANK[data[:-1]] & _NO_BLANK[data[1:]]
    full = np.diff(offsets) > 0
    first[offsets[1:][full] - 1] = False
    first[offsets[:-1][full]] = True
    starts = np.flatnonzero(first)
    return starts, np.diff(np.searchsorted(starts, offsets))


def runs(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[f:f + s]`` for every f and s of ``first`` and ``size``, one after the other."""
    shift = first - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(size.sum())]


class WordCache:
    """Applies ``answer`` to each word of texts; it returns any number of values per word.

    ``answer`` takes a list of strings and gives the number of values of each, and all
    values in order.
    """

    def __init__(self, answer: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._answer = answer
        self._clear()

    def _clear(self) -> None:
        self._words = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._values: np.ndarray | None = None

    def _learn(self, words: np.ndarray, data: np.ndarray, first: np.ndarray, size: np.ndarray) -> None:
        if len(self._words) + len(words) > KEPT_WORDS:
            self._clear()
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        spelled = pa.Array.from_buffers(pa.large_string(), len(words), [
            None, pa.py_buffer(ends), pa.py_buffer(runs(data, first, size))]).to_pylist()
        sizes, values = self._answer(spelled)
        before = 0 if self._values is None else len(self._values)
        self._values = values if before == 0 else np.concatenate([self._values, values])
        at = np.searchsorted(self._words, words)
        self._words = np.insert(self._words, at, words)
        self._first = np.insert(self._first, at, before + np.cumsum(sizes) - sizes)
        self._size = np.insert(self._size, at, sizes)

    def _known(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._words, words), max(len(self._words) - 1, 0))
        return self._words[at] == words if len(self._words) else np.zeros(len(words), bool)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All values of the rows of a binary column in order, and how many each row has."""
        data, offsets = flat_bytes(column)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
        starts, counts = cut_at_words(data, offsets)
        hashes = span_hashes(data, starts)
        order = np.argsort(hashes)
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        sample = order[new]
        words = hashes[sample]
        unseen = ~self._known(words)
        if unseen.any():
            size = np.diff(np.append(starts, len(data)))
            if len(self._words) + unseen.sum() > KEPT_WORDS:
                unseen[:] = True
            self._learn(words[unseen], data, starts[sample[unseen]], size[sample[unseen]])
        at = np.searchsorted(self._words, words)
        size = self._size[at][place]
        ends = np.concatenate([[0], np.cumsum(size)])
        rows = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
        return runs(self._values, self._first[at][place], size), rows


@lru_cache(maxsize=2)
def token_ids(tokenizer: str) -> WordCache:
    """Token ids by a tokenizer file; special tokens spelled in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    model.encode_special_tokens = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for first in range(0, len(words), ENCODED_WORDS):
            ids = [e.ids for e in model.encode_batch_fast(words[first:first + ENCODED_WORDS], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            values.append(np.fromiter((i for x in ids for i in x), np.uint32, sizes[-1].sum()))
        return np.concatenate(sizes), np.concatenate(values)

    return WordCache(encode)


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with the id ``end`` after each row's, and how many each row then has."""
    out = np.full(len(ids) + len(counts), end, np.uint32)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(counts + 1) - 1] = False
    out[inner] = ids
    return out, counts + 1
