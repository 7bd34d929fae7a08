"""Documents packed into as few training sequences as possible.

All that matters about a piece of a document is its length, so the instance is
a table of how many pieces there are of each length, at most as long as a
sequence, however large the corpus.  It is reduced first, by the dominance rule
of Martello and Toth: the longest piece and one or two partners are put into a
sequence for good when every other way to fill up that piece's sequence could
be exchanged for this one without a loss.  What is left is packed best-fit,
longest first.  Both steps treat equal sequences at once, so the plan is a short
list of patterns; the pieces then find their places in it by number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.numbering import store_numbered
from millwatch.llm.texts import map_texts, share
from millwatch.llm.tokenizer_words import tokenizer_words


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of ``doc_id, text``, cut every ``capacity`` ids.

    ``tokenizer`` is a tokenizer file.  Each document, an empty or null text too,
    ends with ``end_id``.  ``ids`` are little-endian 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def encoded(part: pa.RecordBatch) -> dict:
        ids, firsts = tokenizer_words(content).ids(part.column("text"), end_id)
        data = ids.astype("<u4").tobytes()
        cuts = [[data[4 * at : 4 * min(at + capacity, end)] for at in range(begin, end, capacity)] for begin, end in zip(firsts.tolist(), firsts[1:].tolist())]
        return {"parts": pa.array(cuts, pa.list_(pa.binary()))}

    rows = map_texts(docs, encoded, "parts array<binary>").select("doc_id", F.posexplode("parts").alias("piece", "ids"))
    return rows.select("doc_id", "piece", (F.col("piece").cast("bigint") * capacity).alias("start"), (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids")


class Slots(NamedTuple):
    """Places for pieces of ``length`` numbered from ``number``: ``each`` of them side by side from ``offset`` in every sequence from ``sequence`` on."""

    length: np.ndarray
    number: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def reduce(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Takes dominating sets out of ``counts`` (pieces by length) for good; returns them with how often each was taken.

    A set dominates if any other content of the longest piece's sequence can be
    split so that each part is no longer than a partner of its own in the set.
    """
    taken, longest = [], capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return taken
        counts[longest] -= 1  # its partners are looked for among the others
        chosen = _partners(counts, longest, capacity)
        counts[longest] += 1
        if chosen is None:
            longest = _next_length(counts, longest)
            if not longest:
                return taken
            continue
        chosen = [longest, *chosen]
        sizes, each = np.unique(chosen, return_counts=True)
        # The last few are looked at one by one, as the choice may change when a length runs out.
        times = max(1, int((counts[sizes] // each).min()) - 4)
        counts[sizes] -= each * times
        taken.append((chosen, times))


def _next_length(counts: np.ndarray, below: int) -> int:
    held = np.flatnonzero(counts[:below])
    return int(held[-1]) if len(held) else 0


def _partners(counts: np.ndarray, longest: int, capacity: int) -> list[int] | None:
    """The one or two partners that dominate any other content beside ``longest``, or None if none can be shown to."""
    room = capacity - longest
    fitting = np.flatnonzero(counts[: room + 1])
    if not len(fitting):
        return []
    best = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [best]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more fit.  The largest pair by sum:
    low, high = fitting, room - fitting
    at = np.searchsorted(fitting, high, "right") - 1
    partner = np.where(at >= 0, fitting[np.maximum(at, 0)], 0)
    partner = np.where((partner == low) & (counts[low] < 2), np.where(at > 0, fitting[np.maximum(at - 1, 0)], 0), partner)
    sums = np.where(partner > 0, low + partner, 0)
    pair = int(sums.argmax())
    if best >= sums[pair]:
        return [best]
    # The pair of the largest partner dominates if no two longer ones than its other half fit.
    rest = counts[fitting].copy()
    rest[-1] -= 1
    other = fitting[(fitting <= room - best) & (rest > 0)]
    if not len(other):
        return None
    other = int(other[-1])
    longer = np.repeat(fitting[fitting > other][:2], np.minimum(counts[fitting[fitting > other][:2]], 2))[:2]
    return [best, other] if len(longer) < 2 or longer.sum() > room else None


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Packs pieces, longest first, each into the fullest sequence with room; returns contents and how many sequences have them."""
    open_by_room: dict[int, list[tuple[tuple, int]]] = {}  # contents as (length, how many, what came before)
    rooms = np.zeros(capacity + 1, bool)

    def put(content: tuple, room: int, times: int) -> None:
        open_by_room.setdefault(room, []).append((content, times))
        rooms[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[length]), length
        while left:
            held = np.flatnonzero(rooms[room:])
            if len(held):
                room += int(held[0])
                content, times = open_by_room[room].pop()
                rooms[room] = bool(open_by_room[room])
            else:
                room, content, times = capacity, None, left
            each = min(room // length, left)  # after one piece it is still the fullest with room, if it has any
            used = min(times, left // each)
            put((length, each, content), room - each * length, used)
            if content and times > used:
                put(content, room, times - used)
            left -= each * used
            room = length if room == capacity else room
    found = []
    for content, times in (group for groups in open_by_room.values() for group in groups):
        lengths = []
        while content:
            length, each, content = content
            lengths += [length] * each
        found.append((lengths, times))
    return found


def plan(counts: np.ndarray, capacity: int) -> Slots:
    """Places for ``counts[n]`` pieces of each length ``n``, the slots in order of length and number."""
    counts, rows = counts.copy(), []
    patterns = reduce(counts, capacity) + best_fit(counts, capacity)
    given, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in patterns:
        offset = 0
        for length, each in zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))):
            rows.append((length, int(given[length]), each, sequence, offset))
            given[length] += each * times
            offset += each * length
        sequence += times
    return Slots(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


#: Slots are looked up by length and number together; this is how many bits the number has.
NUMBER_BITS = 44


def pack(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the training sequence that each goes to, and its place there.

    Pieces have a ``length`` of 1 to ``capacity`` and any other columns; they are
    stored in ``folder`` first.  Sequences are numbered from 0, hold at most
    ``capacity`` ids and have no gaps.
    """
    numbered = store_numbered(pieces.sortWithinPartitions("length"), "length", folder)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.sparkSession.read.parquet(folder).groupBy("length").count().collect():
        counts[length] = n
    shared = share(pieces, plan(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        slots = shared()
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted((slots.length << NUMBER_BITS) + slots.number, (length << NUMBER_BITS) + number, "right") - 1
        turn = number - slots.number[at]
        return pd.DataFrame({"sequence_id": slots.sequence[at] + turn // slots.each[at], "offset": slots.offset[at] + turn % slots.each[at] * length})

    return numbered.withColumn("_at", placed("length", "number")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of whole sequences, put together from ``pack``'s rows with ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
