"""Passages of a test set found in training documents through a positional index.

``build_index`` stores, for every few megabytes of documents, where each term
occurs.  ``search`` starts a phrase from its term that is rarest there, and
keeps the places at which all other terms stand at their distance from it.
One index serves any number of test sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.llm.texts import buffers, id_type, share, slices, split_words
from millwatch.session import new_run_dir

WINDOW = 13
#: Free places between two documents, so that no phrase reaches from one into the next.
GAP = 256
PLACES_AT_ONCE = 1 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``doc_id, text``: one row per segment of some megabytes of text.

    ``documents`` lists the segment's documents (``doc_id, n_words``), ``terms``
    the sorted 64-bit term hashes, ``ends`` where each term's list ends, and
    ``places`` the lists: word positions in the segment.  Store it before use.
    """
    schema = f"segment bigint, documents array<struct<doc_id: {id_type(docs)}, n_words: bigint>>, terms binary, ends binary, places binary"

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(slices(batches, 4 << 20)):
            words = split_words(*buffers(part.column("text")))
            counts = np.diff(words.firsts)
            places = np.arange(len(words.hashes)) + np.repeat(np.arange(len(counts)) * GAP, counts)
            order = np.argsort(words.hashes, kind="stable")
            terms = words.hashes[order]
            ends = np.append(np.flatnonzero(terms[1:] != terms[:-1]) + 1, len(terms)) if len(terms) else np.zeros(0, np.int64)
            documents = pa.StructArray.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_words"])
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                "documents": pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), documents),
                "terms": [terms[ends - 1].tobytes()], "ends": [ends.astype(np.uint32).tobytes()], "places": [places[order].astype(np.uint32).tobytes()],
            })

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(indexed, schema)


class Phrases(NamedTuple):
    """``terms``: the distinct terms; ``words``: each phrase's terms as numbers, -1 after its end; ``items``: whose it is."""

    terms: np.ndarray
    words: np.ndarray
    items: list[str]


def windows(rows: list, length: int = WINDOW) -> Phrases:
    """Every run of ``length`` words of items ``(item_id, text)``; a shorter item is one phrase, one without words none."""
    words = split_words(*buffers(pa.array([text or "" for _, text in rows], pa.string())))
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    phrases, items = [], []
    for (item, _), begin, end in zip(rows, words.firsts, words.firsts[1:]):
        for at in range(begin, max(end - length, begin) + 1 if end > begin else begin):
            phrases.append(np.pad(numbers[at : min(at + length, end)], (0, max(0, at + length - end)), constant_values=-1))
            items.append(str(item))
    return Phrases(terms, np.array(phrases, np.int64).reshape(-1, length), items)


class Matches(NamedTuple):
    """Hit words from ``begins`` to ``ends``, and the phrase that each belongs to."""

    phrases: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def find(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, slop: int) -> Matches:
    """All matches in one segment; see ``search``."""
    at = np.searchsorted(terms, phrases.terms)
    known = np.append(terms, 0)[at] == phrases.terms if len(terms) else np.zeros(len(at), bool)
    begins = np.append(0, ends).astype(np.int64)
    first = np.where(known, begins[np.minimum(at, len(ends))], 0)
    count = np.where(known, begins[np.minimum(at + 1, len(ends))] - first, 0)
    # One sorted list of (term, place) over the terms of the phrases: a membership test is one search in it.
    base = np.cumsum(count) - count
    source = np.arange(count.sum()) + np.repeat(first - base, count)
    postings = np.repeat(np.arange(len(count)) << 32, count) + places[source]

    size = np.where(phrases.words >= 0, count[phrases.words], 1 << 40)
    order = np.argsort(size, axis=1, kind="stable")
    rarest = np.take_along_axis(size, order[:, :1], 1)[:, 0]
    alive = np.flatnonzero(size.min(axis=1, initial=1) > 0)
    found = [(np.zeros(0, np.int64),) * 3]
    length, shifts = (phrases.words >= 0).sum(1), np.arange(-slop, slop + 1)
    group = np.cumsum(rarest[alive] * len(shifts)) // PLACES_AT_ONCE
    for part in np.split(alive, np.flatnonzero(np.diff(group)) + 1):
        term = phrases.words[part, order[part, 0]]
        phrase = np.repeat(part, count[term])
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(count[term]) - count[term], count[term])
        anchor = postings[np.repeat(base[term], count[term]) + within] & 0xFFFFFFFF
        # Where the phrase would begin if its rarest term stood so many words from its place.
        phrase, start = np.repeat(phrase, len(shifts)), np.repeat(anchor - order[phrase, 0], len(shifts)) + np.tile(shifts, len(phrase))
        words = [np.repeat(anchor, len(shifts))]
        for step in range(1, phrases.words.shape[1]):
            offset = order[phrase, step]
            term = phrases.words[phrase, offset]
            wanted = (term << 32) + np.maximum(start + offset - slop, 0)
            near = np.append(postings, -1)[np.searchsorted(postings, wanted)]
            kept = (term < 0) | ((near >= wanted) & (near <= (term << 32) + start + offset + slop))
            phrase, start = phrase[kept], start[kept]
            if slop:
                words = [w[kept] for w in words] + [np.where(term[kept] < 0, words[0][kept], near[kept] & 0xFFFFFFFF)]
        if slop:
            found += [(phrase, w, w + 1) for w in words]
        else:
            found.append((phrase, start, start + length[phrase]))
    return Matches(*map(np.concatenate, zip(*found)))


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Documents of ``index`` that hold a phrase: ``segment, place`` (which document), ``ranges`` of hit words, ``items``.

    With ``slop`` 0 the words must follow one another; else each may stand up
    to ``slop`` words before or after its place, wherever the phrase begins, and
    one word may stand for two equal ones.
    """
    if 2 * slop + phrases.words.shape[1] > GAP:
        raise ValueError(f"a phrase and twice the slop must not exceed {GAP} words")
    shared = share(index, phrases)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared()
        for batch in batches:
            for row in batch.to_pylist():
                hits = find(phrases, np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.uint32), np.frombuffer(row["places"], np.uint32), slop)
                counts = np.array(row["n_words"], np.int64)
                begins = np.cumsum(counts + GAP) - counts - GAP
                owner = np.searchsorted(begins, hits.begins, "right") - 1
                out = {"segment": [], "place": [], "ranges": [], "items": []}
                for document in np.unique(owner).tolist():
                    mine = owner == document
                    spans = np.unique(np.stack([hits.begins[mine], hits.ends[mine]], 1) - begins[document], axis=0)
                    reach = np.maximum.accumulate(spans[:, 1])
                    new = np.append(True, spans[1:, 0] > reach[:-1])
                    last = np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)
                    out["segment"].append(row["segment"])
                    out["place"].append(document)
                    out["ranges"].append([{"first": int(a), "end": int(b)} for a, b in zip(spans[new, 0], reach[last])])
                    out["items"].append(sorted({phrases.items[i] for i in np.unique(hits.phrases[mine])}))
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema({"segment": pa.int64(), "place": pa.int32(), "ranges": pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.string())}))

    rows = index.select("segment", F.col("documents.n_words").alias("n_words"), "terms", "ends", "places")
    return rows.mapInArrow(searched, "segment bigint, place int, ranges array<struct<first: bigint, end: bigint>>, items array<string>")


def benchmark_pieces(benchmark: DataFrame, length: int, piece_windows: int = 4096) -> DataFrame:
    """``item_id`` (as text), ``text`` and ``windows``: items cut into pieces of at most so many windows.

    A piece shares its last ``length - 1`` words with the next one, so each run of
    ``length`` words lies in exactly one piece.  Equal pieces come once.
    """
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where("item_id is not null and size(words) > 0")
    last = F.greatest(F.size("words") - length, F.lit(0))
    cut = items.select("item_id", "words", last.alias("last"), F.explode(F.sequence(F.lit(0), last, F.lit(piece_windows))).alias("first"))
    text = F.array_join(F.slice("words", F.col("first") + 1, F.lit(piece_windows + length - 1)), " ")
    return cut.select("item_id", text.alias("text"), F.least(F.col("last") - F.col("first") + 1, F.lit(piece_windows)).alias("windows")).distinct()


def contamination(index: DataFrame, benchmark: DataFrame, length: int = WINDOW, windows_at_once: int = 500_000) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items`` for the ``item_id, text`` rows of ``benchmark``.

    A word is hit if it lies in any occurrence of a run of ``length`` words of
    an item; ``items`` are the sorted ids, as text, of the items met.  The test
    set is cut by tasks and stored, then searched for in blocks of about
    ``windows_at_once`` windows: the driver and each task hold one block at a
    time, however large the test set or an item is.  Null texts have no words;
    items without an id are left out.
    """
    spark, folder = index.sparkSession, new_run_dir(index.sparkSession, "passages")
    pieces = benchmark_pieces(benchmark, length)
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{folder}/pieces")
    blocks = -(-(pieces.agg(F.sum("windows")).first()[0] or 0) // windows_at_once)
    documents = index.select("segment", F.posexplode("documents").alias("place", "d")).select("segment", "place", "d.doc_id", "d.n_words")
    if not blocks:
        return documents.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        if part:
            search(index, windows([tuple(row) for row in part], length)).write.parquet(f"{folder}/hits/block={block}")
    hits = spark.read.parquet(f"{folder}/hits")
    hits = hits.groupBy("segment", "place").agg(F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach")),
        lambda s, r: F.struct((s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["first"], s["reach"]))).alias("n"), F.greatest(s["reach"], r["end"]).alias("reach")),
        lambda s: s["n"],
    )
    joined = documents.join(hits.select("segment", "place", covered.alias("n_hit"), "items"), ["segment", "place"], "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one in ``share`` words of a document is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
