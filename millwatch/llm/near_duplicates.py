"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in at most ``distance`` bits agree in some of any
``distance + 1`` or more blocks of bits, so only fingerprints that share such
blocks have to meet.  Those that do form a shard, searched through a BK-tree:
a node's children are keyed by their distance to it, and a search within a
radius follows only the keys that can lead to a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.texts import map_texts
from millwatch.session import new_run_dir


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """64 bits; each is set if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - shingle, 0) + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist())], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed number); a text without words has 0."""

    def marked(part: pa.RecordBatch) -> dict:
        texts = part.column("text").cast(pa.large_binary()).to_pylist()
        return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, marked, "fingerprint bigint")


def shard_masks(count: int, distance: int, shard_rows: int = 256) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one.

    The 64 bits are cut into more blocks the more fingerprints there are, which
    keeps the expected number of fingerprints in a shard below ``shard_rows``.
    """
    for blocks in range(distance + 1, distance + 6):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
        if count >> min(m.bit_count() for m in masks) <= shard_rows:
            break
    return masks


def shard_links(prints: list[int], distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the fingerprints of a shard that are connected within ``distance``.

    Each fingerprint is searched for in the BK-tree of those before it and then
    added.  Of the matches only those that join two groups are returned.
    """
    group = list(range(len(prints)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in prints]
    for i in range(1, len(prints)):
        own = prints[i]
        stack = [0]
        while stack:
            node = stack.pop()
            apart = (own ^ prints[node]).bit_count()
            if apart <= distance and (a := root(node)) != (b := root(i)):
                group[b] = a
                yield prints[node], own
            stack += [child for key, child in children[node].items() if apart - distance <= key <= apart + distance]
        node = 0
        while (child := children[node].setdefault((own ^ prints[node]).bit_count(), i)) != i:
            node = child


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``fingerprint`` that join all within ``distance`` bits."""
    masks = shard_masks(distinct.count(), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    shards = distinct.select("fingerprint", F.explode(keys).alias("shard"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []

        def taken() -> pa.RecordBatch:
            both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            pairs.clear()
            return pa.RecordBatch.from_pydict({"a": both[:, 0].copy(), "b": both[:, 1].copy()})

        shard, key = [], None
        for batch in batches:
            mask, bits, prints = (batch.column(c).to_numpy() for c in ("mask", "bits", "fingerprint"))
            cuts = (np.flatnonzero((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])) + 1).tolist()
            prints = prints.view(np.uint64).tolist()
            for begin, end in zip([0, *cuts], [*cuts, len(prints)]):
                if begin < end and key != (key := (mask[begin], bits[begin])):
                    pairs += shard_links(shard, distance)
                    shard = []
                shard += prints[begin:end]
            if len(pairs) > 50_000:
                yield taken()
        pairs += shard_links(shard, distance)
        yield taken()

    rows = shards.select("shard.mask", "shard.bits", "fingerprint").repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
    return rows.mapInArrow(linked, "a bigint, b bigint")


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of edges ``a, b``: the smallest node it is connected to.

    In turn, each node hands its larger and then its smaller neighbours to the
    smallest of them, until every group is a star around its smallest node.
    The edges of each turn are stored in ``folder``.
    """
    spark = edges.sparkSession
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        handed = edges.join(least, "a")
        edges = handed.select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a > b").distinct()
        edges.write.parquet(path := f"{folder}/turn-{turn}")
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, turn = state, turn + 1


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row: the smallest ``doc_id`` reachable over links.

    Fingerprints link at ``distance`` or fewer differing bits.  Copies of a text
    share a fingerprint and are searched for once.  Rows without ``doc_id`` take
    part in links but name no component unless all of it lacks one (then null).
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    fingerprints(docs, shingle).write.parquet(f"{folder}/fingerprints")
    marked = docs.sparkSession.read.parquet(f"{folder}/fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = links(distinct.select("fingerprint"), distance)
    groups = components(found, folder).withColumnRenamed("node", "fingerprint")
    owners = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = owners.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = owners.join(first, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
