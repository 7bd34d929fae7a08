"""Token ids of documents in compact files.

Ids are packed into 64-bit words by Simple-8b: the low 4 bits of a word name a
selector, which says how many ids of how many bits fill the other 60.  An id of
more than 60 bits follows an escape word whole.  Every document starts a new
block, and blocks hold 256 ids, with the word at which each begins, so any
block can be read alone and all words are decoded with array operations.

The files are Parquet with one row a document, in ascending ``doc_id`` order
over the parts: ``slice`` and ``doc_id``, ``n_tokens``, ``words`` (little-endian
64-bit words) and ``blocks`` (little-endian 32-bit offsets into them).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwatch.llm.id_order import order_key, slice_number, slice_starts
from millwatch.llm.texts import id_type, map_texts
from millwatch.llm.tokenizer_words import tokenizer_words

BLOCK = 256
#: Ids per word by selector, most first; selector 14 fills a word with one id and 15 escapes.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15


def pack(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` (64-bit) of documents that begin at ``firsts`` (and the end) as words.

    Returns the words, each document's first word (and the end), and each
    block's first word within its document.
    """
    counts = np.diff(firsts)
    blocks = -(-counts // BLOCK)
    owner = np.repeat(np.arange(len(counts)), blocks)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = firsts[owner] + inner * BLOCK
    end = np.minimum(begin + BLOCK, firsts[owner + 1])

    # For every id the selector that holds most ids from there on; past the last id there is room for anything.
    bits = np.zeros(len(ids) + 60, np.uint8)
    for limit in sorted(set(WIDTHS.tolist())):
        bits[: len(ids)] += ids >= np.uint64(1 << limit)
    rank = np.searchsorted(sorted(set(WIDTHS.tolist())), WIDTHS[:14])
    choice = np.full(len(ids), ESCAPE, np.uint8)
    most, width = bits, 1
    for selector in range(13, -1, -1):  # widest first: windows grow from one id to sixty
        while width < COUNTS[selector]:
            step = min(width, int(COUNTS[selector]) - width)
            most, width = np.maximum(most[: len(most) - step], most[step:]), width + step
        choice[most[: len(ids)] <= rank[selector]] = selector
    starts, at = [], begin
    live = np.arange(len(begin))
    while len(live):  # all blocks advance together, one word a turn
        starts.append(np.stack([live, at]))
        at = at + COUNTS[choice[at]]
        more = at < end[live]
        live, at = live[more], at[more]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(firsts), np.int64), np.zeros(0, np.int64)
    block, at = np.concatenate(starts, 1)
    order = np.argsort(at, kind="stable")
    block, at = block[order], at[order]
    selector = choice[at]
    size = 1 + (selector == ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for s in np.unique(selector).tolist():
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[place[mine]], words[place[mine] + 1] = ESCAPE, ids[at[mine]]
            continue
        value = np.full(len(mine), s, np.uint64)
        for k in range(int(COUNTS[s])):
            source = at[mine] + k
            inside = source < end[block[mine]]
            value |= np.where(inside, ids[np.minimum(source, len(ids) - 1)], np.uint64(0)) << np.uint64(4 + k * int(WIDTHS[s]))
        words[place[mine]] = value
    first_word = np.append(place, len(words))[np.searchsorted(block, np.arange(len(begin) + 1))]
    document = first_word[np.append(0, np.cumsum(blocks))]
    return words, document, first_word[:-1] - document[owner]


def unpack(words: np.ndarray, blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ids of blocks that begin at ``blocks`` in ``words`` and hold ``counts`` ids each."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():  # the word after an escape is an id, whatever its low bits
        raw[at + 1 : at + 2] = not raw[at]
    held = np.where(raw, 1, np.where(selector == ESCAPE, 0, COUNTS[selector]))
    total = np.append(0, np.cumsum(held))
    first = total[blocks]
    take = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    word = np.repeat(np.arange(len(words)), held)[take]
    width = WIDTHS[selector[word]].astype(np.uint64)
    value = (words[word] >> (np.uint64(4) + (take - total[word]).astype(np.uint64) * width)) & ((np.uint64(1) << width) - np.uint64(1))
    return np.where(raw[word], words[word], value)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, slice_rows: int = 8192) -> None:
    """Tokenizes ``doc_id, text`` with the tokenizer file ``tokenizer`` and writes the ids to ``path``.

    Each document, an empty or null text too, ends with ``end_id``.  Rows
    without ``doc_id`` come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def encoded(part: pa.RecordBatch) -> dict:
        ids, firsts = tokenizer_words(content).ids(part.column("text"), end_id)
        words, document, blocks = pack(ids.astype(np.uint64), firsts)
        per = np.append(0, np.cumsum(-(-np.diff(firsts) // BLOCK)))
        cut = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at.tolist(), at[1:].tolist())], pa.binary())
        return {"n_tokens": np.diff(firsts), "words": cut(words, document), "blocks": cut(blocks.astype("<u4"), per)}

    starts = slice_starts(docs, slice_rows)
    rows = map_texts(docs, encoded, "n_tokens bigint, words binary, blocks binary").withColumn("slice", slice_number(order_key(), starts))
    rows.repartitionById(len(starts) + 1, F.col("slice")).sortWithinPartitions(order_key(), "n_tokens", "words").write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of ``write``."""
    return spark.read.parquet(path)


def map_ids(stored: DataFrame, function, columns: str) -> DataFrame:
    """``slice, doc_id, n_tokens`` and ``columns``, made by ``function`` from all ids of some rows and their first places."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in (whole.slice(i, 512) for i in range(0, len(whole), 512)):
                joined = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
                sizes = lambda name, width: pc.binary_length(part.column(name)).to_numpy().astype(np.int64) // width
                n = part.column("n_tokens").to_numpy()
                blocks, first_word = sizes("blocks", 4), np.cumsum(sizes("words", 8)) - sizes("words", 8)
                counts = np.full(blocks.sum(), BLOCK)
                counts[np.cumsum(blocks)[blocks > 0] - 1] = (n - (blocks - 1) * BLOCK)[blocks > 0]
                ids = unpack(joined("words", "<u8"), joined("blocks", "<u4") + np.repeat(first_word, blocks), counts)
                kept = {name: part.column(name) for name in ("slice", "doc_id", "n_tokens")}
                yield pa.RecordBatch.from_pydict(kept | function(ids, np.append(0, np.cumsum(n))))

    return stored.mapInArrow(mapped, f"slice int, doc_id {id_type(stored)}, n_tokens bigint, {columns}")


def with_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` (``slice, doc_id, n_tokens``, more) with ``start``: the number of ids in all documents before.

    Slices are summed first, so the running total over them is a small table.
    """
    totals = stored.groupBy("slice").agg(F.sum("n_tokens").alias("n")).orderBy("slice").collect()
    before = np.append(0, np.cumsum([n for _, n in totals])).tolist()
    offsets = stored.sparkSession.createDataFrame([(s, b) for (s, _), b in zip(totals, before)], "slice int, offset bigint")
    within = Window.partitionBy("slice").orderBy(order_key(), *[c for c in rows.columns if c not in ("slice", "doc_id")]).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(F.broadcast(offsets), "slice").withColumn("start", F.col("start") + F.col("offset")).drop("offset")
