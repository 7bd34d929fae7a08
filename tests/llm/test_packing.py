"""Packing against the best packing of small instances, and whole documents through it."""

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm import packing, queries
from millwatch.session import new_run_dir


def fewest(lengths, capacity):
    """The number of sequences of the best packing, by trying all."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for k in {room: k for k, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best[0]


@settings(deadline=None, max_examples=400)
@given(st.sampled_from([10, 20, 37]).flatmap(lambda c: st.tuples(st.just(c), st.integers(1, c // 3).flatmap(lambda low: st.lists(st.integers(low, c), max_size=9)))))
def test_reduction_keeps_the_best_packing_within_reach(instance):
    capacity, lengths = instance
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    taken = packing.reduce(counts, capacity)
    rest = np.repeat(np.arange(capacity + 1), counts).tolist()
    assert fewest(lengths, capacity) == sum(times for _, times in taken) + fewest(rest, capacity)
    packed = taken + packing.best_fit(counts, capacity)
    assert all(sum(content) <= capacity for content, _ in packed)
    assert sorted(length for content, times in packed for length in content * times) == sorted(lengths)


def test_large_instances_are_planned_by_patterns():
    counts = np.full(4097, 1_000_000)
    counts[0] = 0
    slots = packing.plan(counts, 4096)
    sequences = int((slots.sequence + 1).max())
    assert len(slots.length) < 100_000 and sequences >= 2_048_000_000 * 4097 // 4096 // 1000
    assert (np.arange(4097) * counts).sum() > 0.999 * 4096 * sequences


def test_sequences_hold_every_document_once(spark, odd_docs, no_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for docs in (odd_docs, no_docs):
        packed = packing.pack(packing.token_pieces(docs, path, 1, 64), 64, new_run_dir(spark, "packed"))
        sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
        assert all(len(ids) <= 64 for ids in sequences.values()) and set(sequences) == set(range(len(sequences)))
        found = {}
        for r in packed.collect():
            assert sequences[r.sequence_id][r.offset : r.offset + r.length] == np.frombuffer(r.ids, "<u4").tolist()
            found.setdefault((str(r.doc_id), r.piece), []).append(r)
        want = [(str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.select("doc_id", "text").collect()]
        cut = [(doc, i, ids[i * 64 : i * 64 + 64]) for doc, ids in want for i in range(-(-len(ids) // 64))]
        assert sorted((doc, i, sequences[r.sequence_id][r.offset : r.offset + r.length]) for (doc, i), rows in found.items() for r in rows) == sorted(cut)


def test_packed_documents(spark, data_root, vocabulary):
    data_dir = f"{data_root}/sf0.001"
    tokenizer, rows = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), queries.packed_documents(spark, data_dir).collect()
    pieces = {(r.doc_id, r.start): r for r in rows}
    total = 0
    for r in queries.documents(spark, data_dir).collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            piece, part = pieces.pop((r.doc_id, start)), ids[start : start + 4096]
            assert (piece.piece, piece.length, piece.ids_crc32) == (start // 4096, len(part), zlib.crc32(part))
        total += len(ids)
    assert not pieces and len({r.sequence_id for r in rows}) <= total // 4096 + 2
