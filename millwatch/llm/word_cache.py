"""Token ids of texts, put together from those of their words.

The words of some megabytes of text are numbered by Arrow, so Python looks only
at distinct ones, and the ids of all of them are gathered with array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.texts import buffers

CACHED_WORDS = 400_000
#: New words are encoded in portions of this size, which bounds the arrays that ``encode`` makes.
PORTION = 10_000


LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARKS = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+,./:;<=>?@^_`{|}~-", np.uint8))


def spaced_words(texts: pa.Array, marks_apart: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts``, each with the spaces before it, and each text's first word (and the end).

    A text that is not empty gets one more space before it.  The words join to
    the text, spaces at its end being a word of their own.  With ``marks_apart``
    a word also ends between a letter from A to Z and a mark.
    """
    data, offsets = buffers(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    if marks_apart:
        begins[1:] |= LETTERS[data[:-1]] & MARKS[data[1:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, pa.py_buffer(np.ascontiguousarray(data))]), np.searchsorted(starts, offsets)


class WordCache:
    """Encodes texts whose ids are those of their words, one after another.

    ``encode`` gives the ids of new words (with the spaces before them), one word
    after another, and how many each has.  Beyond ``CACHED_WORDS`` words, those that were
    not seen again since the last time are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self._keep({}, np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _keep(self, known: dict[str, int], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known, self.pool, self.counts = known, ids, counts
        self.firsts, self.used = np.cumsum(counts) - counts, np.zeros(len(counts), bool)

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words by number, and the place after each word's last id."""
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        return self.pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.firsts[numbers] - ends + counts, counts)], ends

    def _forget(self) -> None:
        kept = np.flatnonzero(self.used)
        if 2 * len(kept) > CACHED_WORDS:
            kept = kept[:0]
        names = list(self.known)
        self._keep({names[k]: i for i, k in enumerate(kept.tolist())}, self._gather(kept)[0], self.counts[kept])

    def ids(self, texts: pa.Array, marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's first place (and the end); see ``spaced_words``."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        words, firsts = spaced_words(texts, marks_apart)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
            names = [distinct[i] for i in new.tolist()]
            ids, counts = zip(*(self.encode(names[at : at + PORTION]) for at in range(0, len(names), PORTION)))
            self.known.update(zip(names, numbers[new].tolist()))
            used = self.used
            self._keep(self.known, np.concatenate([self.pool, *ids]).astype(np.uint32), np.concatenate([self.counts, *counts]))
            self.used[: len(used)] = used
        self.used[numbers[numbers < len(self.known) - len(new)]] = True
        ids, ends = self._gather(numbers[found.indices.to_numpy()])
        return ids, np.append(0, ends)[firsts]
