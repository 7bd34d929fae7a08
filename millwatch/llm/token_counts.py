"""How many tokens a unigram model makes of each text, without making them.

The distinct pre-tokens of a task's documents go into a trie.  Each node keeps
the best score of its prefix and the number of pieces that reach it, computed
from the nodes above, so words that begin alike share that work, and the node
where a word ends holds its count.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millwatch.llm.pieces import SPACE, Pieces
from millwatch.llm.texts import map_texts, share
from millwatch.llm.word_cache import WordCache

#: The trie starts anew beyond this many nodes, which bounds a task's memory.
MOST_NODES = 400_000


class CountingTrie:
    """Token counts of pre-tokens under a piece table."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.lengths: dict[str, list[int]] = {}  # of the pieces with the same last two characters, longest first
        for length in range(pieces.longest, 1, -1):
            for ending in {p[-2:] for p in pieces.scores if len(p) == length}:
                self.lengths.setdefault(ending, []).append(length)
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> int:
        """The number of tokens of ``word``; adds the nodes that its prefixes lack.

        Of segmentations with equal scores the one with the longest last piece
        counts.  A character without a piece becomes one token for each of its
        UTF-8 bytes.
        """
        children, scores, counts = self.children, self.scores, self.counts
        known, unknown, lengths = self.pieces.scores, self.pieces.unknown, self.lengths
        path = [0]
        for end, character in enumerate(word, 1):
            key = (path[-1], character)
            node = children.get(key)
            if node is None:
                best, count = float("-inf"), 0
                for length in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length <= end:
                        score = known.get(word[end - length : end])
                        if score is not None and (total := scores[path[-length]] + score) > best:
                            best, count = total, counts[path[-length]] + 1
                total = scores[path[-1]] + known.get(character, unknown)
                if total > best:
                    best, count = total, counts[path[-1]] + (1 if character in known else len(character.encode()))
                node = children[key] = len(scores)
                scores.append(best)
                counts.append(count)
            path.append(node)
        return counts[path[-1]]

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token count of each word, as the one value that the word has; a space counts as ``▁``."""
        if len(self.scores) > MOST_NODES:
            self.clear()
        return np.array([self.insert(word.replace(" ", SPACE)) for word in words], np.int64), np.ones(len(words), np.int64)


@lru_cache(maxsize=1)
def _counts(pieces: bytes) -> WordCache:
    """Counts of words under a pickled piece table; a worker keeps them from one task to the next."""
    return WordCache(CountingTrie(cloudpickle.loads(pieces)).count)


def token_counts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, n_tokens`` for each whole text; null and empty texts have none."""
    shared = share(docs, cloudpickle.dumps(pieces))

    def counted(part: pa.RecordBatch) -> dict:
        counts, firsts = _counts(shared()).ids(part.column("text"))
        return {"n_tokens": pa.array(np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[firsts]), pa.int64())}

    return map_texts(docs, counted, "n_tokens bigint")
