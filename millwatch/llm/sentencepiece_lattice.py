"""SentencePiece encoding and decoding by joins on a lattice of pieces.

The distinct pre-tokens of some megabytes of text are exploded into their
substrings of bounded length.  An equi-join with the piece table keeps those
that are pieces: the edges of each word's lattice.  They are grouped by where
they end and folded from left to right into the best path.  All of this runs on
arrays inside the task that holds the documents, so no word is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millwatch.llm.pieces import SPACE, Pieces
from millwatch.llm.texts import id_type, map_texts, share
from millwatch.llm.word_cache import WordCache

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """The pieces of each length: sorted hashes with scores and ids."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.by_length = []
        for length in range(1, pieces.longest + 1):
            own = [p for p in pieces.scores if len(p) == length]
            keys = np.zeros(len(own), np.uint64)
            for k in range(length):
                keys = keys * _FACTOR + np.array([ord(p[k]) + 1 for p in own], np.uint64)
            order = np.argsort(keys)
            self.by_length.append((keys[order], np.array([pieces.scores[p] for p in own])[order], np.array([pieces.ids[p] for p in own], np.int64)[order]))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word's best path, and how many each word has; of equal scores the path with the longest last piece.

        A space counts as ``▁``, and a character without a piece gives the ids of
        its UTF-8 bytes.  No word is empty.
        """
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        characters[characters == ord(" ") + 1] = ord(SPACE) + 1
        lengths = np.array(list(map(len, words)))
        firsts = np.cumsum(lengths) - lengths
        depth = np.arange(len(characters)) - np.repeat(firsts, lengths)  # of a character in its word
        left = np.repeat(lengths, lengths) - depth

        # Explode and join, one length at a time: score and id of the piece of that length that begins at a character.
        starts, keys, edges = np.arange(len(characters)), np.zeros(len(characters), np.uint64), []
        for length, (known, scores, ids) in enumerate(self.by_length, 1):
            inside = left[starts] >= length
            starts, keys = starts[inside], keys[inside]
            keys = keys * _FACTOR + characters[starts + length - 1]
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            match = np.flatnonzero(known[at] == keys)
            edges.append((starts[match], np.full(len(match), length), scores[at[match]], ids[at[match]]))
        single = np.ones(len(characters), bool)
        single[edges[0][0]] = False
        lone = np.flatnonzero(single)
        edges.append((lone, np.ones(len(lone), np.int64), np.full(len(lone), self.pieces.unknown), np.full(len(lone), -1)))
        start, length, score, piece = (np.concatenate(x) for x in zip(*edges))

        # Group by the depth at which edges end, then fold: all words advance together.
        end = start + length - 1
        order = np.lexsort([start, end, depth[end]])
        start, end, score, piece = start[order], end[order], score[order], piece[order]
        best, chosen = np.zeros(len(characters)), np.zeros(len(characters), np.int64)
        for a, b in zip(cuts := np.searchsorted(depth[end], np.arange(lengths.max())).tolist(), [*cuts[1:], len(end)]):
            total = score[a:b] + np.where(depth[start[a:b]] > 0, best[start[a:b] - 1], 0)
            groups = np.flatnonzero(np.append(True, end[a + 1 : b] != end[a : b - 1]))
            most = np.maximum.reduceat(total, groups)
            equal = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, b - a))))
            first = equal[np.append(True, end[a + equal[1:]] != end[a + equal[:-1]])]
            best[end[a:b][groups]], chosen[end[a:b][groups]] = most, a + first

        # Follow the chosen edges back from the end of every word.
        at, word, steps = firsts + lengths - 1, np.arange(len(words)), []
        while len(word):
            edge = chosen[at]
            steps.append((word, edge))
            more = depth[start[edge]] > 0
            at, word = start[edge][more] - 1, word[more]
        word, edge = (np.concatenate(x)[::-1] for x in zip(*steps))
        order = np.argsort(word, kind="stable")
        found, edge = piece[edge[order]], edge[order]
        counts = np.bincount(word, minlength=len(words))
        lone = np.flatnonzero(found < 0)
        if len(lone):
            spelled = [chr(int(characters[start[e]]) - 1).encode() for e in edge[lone].tolist()]
            size = np.ones(len(found), np.int64)
            size[lone] = list(map(len, spelled))
            counts = np.bincount(word[order], size, len(words)).astype(np.int64)
            found, of_lone = np.repeat(found, size), np.repeat(found < 0, size)
            found[of_lone] = np.array(self.pieces.bytes)[np.frombuffer(b"".join(spelled), np.uint8)]
        return found, counts


@lru_cache(maxsize=1)
def _words(pieces: bytes) -> WordCache:
    """Words encoded by a pickled piece table; a worker keeps them from one task to the next."""
    return WordCache(PieceTable(cloudpickle.loads(pieces)).encode)


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, ids`` of each whole text; null and empty texts have no ids."""
    shared = share(docs, cloudpickle.dumps(pieces))

    def encoded(part: pa.RecordBatch) -> dict:
        ids, firsts = _words(shared()).ids(part.column("text"))
        return {"ids": pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids.astype(np.int32)))}

    return map_texts(docs, encoded, "ids array<int>")


def with_decoded(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, ids, text``: rows ``doc_id, ids`` with the text that they stand for.

    It is the text that was encoded, but for ``▁``, which comes back as a space.
    Null ids give an empty text; ids that no piece has, and null ones, give nothing.
    """
    text = {i: piece.replace(SPACE, " ").encode() for piece, i in pieces.ids.items()} | {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
    shared = share(encoded, [text.get(i, b"") for i in range(max(text) + 2)])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(shared(), pa.large_binary())
        for whole in batches:
            for part in (whole.slice(i, 1024) for i in range(0, len(whole), 1024)):
                ids = part.column("ids")
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                number = pc.fill_null(ids.flatten(), -1).to_numpy()
                known = np.where((number >= 0) & (number < len(spelled)), number, len(spelled) - 1)
                _, ends, data = spelled.take(pa.array(known)).buffers()
                ends = np.frombuffer(ends, np.int64, len(known) + 1)[np.append(0, np.cumsum(counts))]
                spaces = np.diff(ends) > 0  # the one before the text goes
                data = np.delete(np.frombuffer(data or b"", np.uint8)[: ends[-1]], ends[:-1][spaces])
                ends = pa.py_buffer(ends - np.append(0, np.cumsum(spaces)))
                rows = pa.Array.from_buffers(pa.large_binary(), len(part), [None, ends, pa.py_buffer(data)])
                try:
                    texts = rows.cast(pa.string())
                except pa.ArrowInvalid:  # ids that no text gives
                    texts = pa.array([row.decode(errors="replace") for row in rows.to_pylist()], pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": ids, "text": texts})

    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {id_type(encoded)}, ids array<int>, text string")
