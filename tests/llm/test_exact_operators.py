"""Operators with one right answer, against plain versions that compare everything with everything."""

import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm import decontamination, fingerprints, licenses, near_duplicates, personal_data, pieces, sentencepiece_lattice, token_counts, token_files, word_cache
from millwatch.llm.tokenizer_words import TokenizerWords
from millwatch.session import new_run_dir

TABLES = ["odd_docs", "sample", "no_docs"]


@pytest.fixture(params=TABLES)
def docs(request):
    return request.getfixturevalue(request.param)


def rows(df, *columns):
    return Counter(tuple(map(str, r)) for r in df.select(*columns).collect())


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# --- near duplicates -------------------------------------------------------


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    given_rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.select("doc_id", "text").collect()]
    group = list(range(len(given_rows)))
    for i, (_, a) in enumerate(given_rows):
        for j, (_, b) in enumerate(given_rows[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(given_rows, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((str(d), str(f - (1 << 64) if f >> 63 else f), str(smallest[g])) for (d, f), g in zip(given_rows, group))
    assert rows(near_duplicates.near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id") == want


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.frozensets(st.integers(0, 63), max_size=4)), unique=True, max_size=40), st.integers(0, 4))
def test_shard_links_connect_what_lies_within_reach(seeds, distance):
    values = list({(base * 0x123456789ABCDEF) & ((1 << 64) - 1) ^ sum(1 << b for b in flips) for base, flips in seeds})

    def grouped(links):
        group = {v: v for v in values}
        for a, b in links:
            old, new = group[b], group[a]
            group = {v: new if g == old else g for v, g in group.items()}
        return {frozenset(v for v in values if group[v] == g) for g in group.values()}

    every = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= distance]
    assert grouped(near_duplicates.shard_links(values, distance)) == grouped(every)


@pytest.mark.parametrize("count", [10, 10**6, 10**9])
def test_close_fingerprints_share_a_shard(count):
    masks = near_duplicates.shard_masks(count, 3)
    random = np.random.default_rng(1)
    for _ in range(300):
        change = sum(1 << int(b) for b in random.choice(64, 3, replace=False))
        assert any(change & m == 0 for m in masks)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(102, 101), (103, 102)]
    found = near_duplicates.components(spark.createDataFrame(chain, "a bigint, b bigint"), new_run_dir(spark, "chain"))
    assert dict(found.collect()) == {i: 1 for i in range(1, 61)} | {101: 101, 102: 101, 103: 101}


# --- personal data ---------------------------------------------------------


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(p, text or "") if valid(m)] for kind, (p, valid) in patterns.items()}


def test_personal_data_holds_every_pattern_match(docs):
    texts = Counter((r.doc_id, str(plain_personal_data(r.text))) for r in docs.select("doc_id", "text").collect())
    found = personal_data.personal_data(docs).collect()
    got = Counter((r.doc_id, str({k: [(s.start, s.end) for s in (r.found.get(k) or [])] for k in personal_data.KINDS[:4]})) for r in found)
    assert got == texts


@settings(deadline=None, max_examples=400)
@given(st.text("0123456789.@+-() aZ%", max_size=60))
def test_parsers_agree_with_patterns_on_any_text(text):
    found = personal_data.find_spans(text, ANCHORS)
    assert {k: found[k] for k in personal_data.KINDS[:4]} == plain_personal_data(text)


ANCHORS = personal_data.automaton()


def test_redaction_leaves_no_personal_data_and_clean_texts_alone(docs):
    before = docs.select("text").collect()
    after = personal_data.redacted(docs)
    assert after.columns == docs.columns and after.count() == len(before)
    texts = [r.text for r in after.select("text").collect()]
    assert not any(found for t in texts for found in plain_personal_data(t).values())
    clean = Counter(r.text or "" for r in before if not any(personal_data.find_spans(r.text or "", ANCHORS).values()))
    assert not clean - Counter(texts)


def test_account_and_address_boundaries():
    # Made-up identifiers and addresses.
    text = "See https://example.org/users/ann now; account: AB12-3456-7890. Accounting 123456 and tokens"
    found = personal_data.find_spans(text, ANCHORS)
    assert [text[a:b] for a, b in found["url"]] == ["https://example.org/users/ann"]
    assert [text[a:b] for a, b in found["account"]] == ["AB12-3456-7890"]
    assert personal_data.redact(text, found).startswith("See [URL] now; account: [ACCOUNT]. Accounting 123456")


# --- decontamination -------------------------------------------------------


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def plain_contamination(text, items):
    own = words(text)
    hit, met = set(), set()
    for item, passage in items:
        parts = words(passage)
        for i in range(max(len(parts) - 12, 1) if parts else 0):
            window = parts[i : i + 13]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    met.add(str(item))
    return len(own), len(hit), sorted(met)


@pytest.mark.parametrize("at_once", [500_000, 400])
def test_contamination(spark, docs, data_root, at_once):
    from tests.llm.conftest import PASSAGE

    items = [(500, PASSAGE), (501, "seven wizards"), (502, ""), (503, None), (504, PASSAGE), (505, "日本語"), (None, "word")]
    items += [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    path = new_run_dir(spark, "index")
    decontamination.build_index(docs).write.parquet(path)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contamination(spark.read.parquet(path), benchmark, windows_at_once=at_once)
    want = Counter((str(r.doc_id), *map(str, plain_contamination(r.text, [i for i in items if i[0] is not None]))) for r in docs.select("doc_id", "text").collect())
    assert rows(got, "doc_id", "n_words", "n_hit", "items") == want


@pytest.mark.parametrize("at_once", [1, 3, 100])
def test_pieces_of_items_keep_every_window_once(spark, at_once):
    items = [("long", "A b-C d e f1 ü g h"), ("long", "A b-C d e f1 ü g h"), ("short", " x, y"), ("none", " .,"), ("null", None), (None, "a b c d")]
    pieces = decontamination.benchmark_pieces(spark.createDataFrame(items, "item_id string, text string"), 3, at_once)
    want = [("long", "a b c d e f1 ü g h".split()[i : i + 3]) for i in range(7)] + [("short", ["x", "y"])]
    got = [(r.item_id, r.text.split()[i : i + 3]) for r in pieces.collect() for i in range(r.windows)]
    assert sorted(got) == sorted(want)


def test_proximity_allows_words_to_stand_apart(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red and green blue"), (3, "red a b c d green blue"), (4, "red"), (5, "green blue")], "doc_id bigint, text string")
    path = new_run_dir(spark, "index")
    decontamination.build_index(docs.coalesce(1)).write.parquet(path)
    phrases = decontamination.windows([("x", "red green blue")], 3)
    near = {slop: {r.place + 1 for r in decontamination.search(spark.read.parquet(path), phrases, slop).collect()} for slop in (0, 1, 4)}
    assert near == {0: {1}, 1: {1, 2}, 4: {1, 2, 3}}


def test_proximity_equals_a_search_of_every_place(spark):
    random, slop = np.random.default_rng(8), 2
    texts = ["green red red blue", "red green", *(" ".join(random.choice(["red", "green", "blue", "grey"], random.integers(0, 12))) for _ in range(60))]
    phrases = [["red", "green"], ["grey", "blue", "grey"], ["green", "green", "blue", "red"]]
    want = {}
    for i, text in enumerate(texts):
        words = text.split()
        for phrase in phrases:
            for start in range(-len(phrase) - slop, len(words) + slop):
                if all(word in words[max(start + k - slop, 0) : max(start + k + slop + 1, 0)] for k, word in enumerate(phrase)):
                    want.setdefault(i, set()).add(" ".join(phrase))
    path = new_run_dir(spark, "index")
    decontamination.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)).write.parquet(path)
    got = {}
    for phrase in phrases:
        for r in decontamination.search(spark.read.parquet(path), decontamination.windows([(" ".join(phrase), " ".join(phrase))], len(phrase)), slop).collect():
            got.setdefault(r.place, set()).update(r["items"])
            words = texts[r.place].split()
            hit = [word for part in r.ranges for word in words[part["first"] : part["end"]]]
            assert set(hit) == set(phrase) and len(words) >= r.ranges[-1]["end"]
    assert got == want


def test_no_benchmark_means_no_contamination(spark, sample):
    path = new_run_dir(spark, "index")
    decontamination.build_index(sample).write.parquet(path)
    got = decontamination.contamination(spark.read.parquet(path), spark.createDataFrame([], "item_id bigint, text string"))
    assert got.where("n_hit = 0 and size(items) = 0").count() == sample.count()


# --- token files -----------------------------------------------------------


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, (1 << 64) - 1)), max_size=700), max_size=5))
def test_packed_ids_come_back(documents):
    firsts = np.append(0, np.cumsum([len(d) for d in documents])).astype(np.int64)
    ids = np.array([i for d in documents for i in d], np.uint64)
    packed, document, blocks = token_files.pack(ids, firsts)
    at = 0
    for i, own in enumerate(documents):
        n = -(-len(own) // token_files.BLOCK)
        counts = np.array([min(token_files.BLOCK, len(own) - k * token_files.BLOCK) for k in range(n)], np.int64)
        assert token_files.unpack(packed[document[i] : document[i + 1]], blocks[at : at + n], counts).tolist() == own
        at += n


def test_token_files(spark, docs, vocabulary):
    path = new_run_dir(spark, "tokens")
    token_files.write(docs, path, vocabulary("word_bpe_49k.json"), 2, slice_rows=20)
    stored = token_files.read(spark, path)
    found = token_files.map_ids(stored, lambda ids, firsts: {"ids": [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])]}, "ids array<bigint>")
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encoded = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.select("doc_id", "text").collect()]
    assert rows(found, "doc_id", "ids") == Counter((str(i), str(ids)) for i, ids in encoded)
    before, starts = 0, token_files.with_starts(found, stored).orderBy("start").collect()
    for r in starts:
        assert r.start == before
        before += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in starts]
    assert order == sorted(order)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.one_of(st.characters(max_codepoint=0x24F), st.sampled_from(" \n'\u0301—▁中\u2003")), max_size=30), max_size=20), st.sampled_from(["", "<|endoftext|>", "<|ENDOFTEXT|>", "it's 'll!'s"]))
def test_word_ids_equal_those_of_the_tokenizer(texts, extra):
    texts = [*texts, *(t + extra for t in texts), extra]
    ids, firsts = known_words().ids(pa.array(texts), 7)
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [[*x.ids, 7] for x in known_words().tokenizer.encode_batch(texts, add_special_tokens=False)]


@lru_cache
def known_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return TokenizerWords(file.read())


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 20)
    cache = word_cache.WordCache(lambda words: (np.array([ord(w[-1]) for w in words for _ in w]), np.array(list(map(len, words)))))
    random = np.random.default_rng(4)
    for _ in range(60):
        texts = [" ".join(chr(97 + c) * (1 + c % 3) for c in random.zipf(1.5, 9) % 60) for _ in range(3)]
        ids, firsts = cache.ids(pa.array([*texts, ""]))
        assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [[ord(w[-1]) for w in t.split(" ") for _ in " " + w] for t in texts] + [[]]


# --- token counts ----------------------------------------------------------


def plain_segmentation(word, table):
    """Score and pieces of the best segmentation, by trying every last piece; the longest wins a tie."""
    best = [(0.0, [])]
    for end in range(1, len(word) + 1):
        found = [(best[start][0] + table.scores[word[start:end]], best[start][1] + [table.ids[word[start:end]]]) for start in range(end) if word[start:end] in table.scores]
        if word[end - 1] not in table.scores:
            found.append((best[end - 1][0] + table.unknown, best[end - 1][1] + [table.bytes[b] for b in word[end - 1].encode()]))
        best.append(max(found, key=lambda f: f[0]))
    return best[-1]


def plain_ids(text, table):
    text = f" {text}".replace(" ", "▁") if text else ""
    return [i for word in re.findall("▁+[^▁]*", text) for i in plain_segmentation(word, table)[1]]


def test_best_scores_equal_those_of_the_library(sample, vocabulary):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = vocabulary("piece_bpe_32k.model")
    model, table = sentencepiece_model_pb2.ModelProto(), pieces.load(path)
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the library's unigram search over the same pieces and scores
    for piece in model.pieces:
        piece.score = table.scores.get(piece.piece, piece.score)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    for word in sorted({w for r in sample.limit(20).collect() for w in r.text.split()})[:1500]:
        if re.fullmatch("[A-Za-zäöüßéèñó.,]+", word):
            best = library.nbest_encode_as_pieces(word, 2)[0]
            assert plain_segmentation("▁" + word, table)[0] == pytest.approx(sum(table.scores[p] for p in best), abs=1e-4)


def test_token_counts(docs, vocabulary):
    table = pieces.load(vocabulary("piece_bpe_32k.model"))
    short = docs.where("text is null or length(text) < 3000")
    want = Counter((str(r.doc_id), str(len(plain_ids(r.text, table)))) for r in short.select("doc_id", "text").collect())
    assert rows(token_counts.token_counts(short, table), "doc_id", "n_tokens") == want
    assert token_counts.token_counts(docs, table).count() == docs.count()


# --- piece ids -------------------------------------------------------------


def test_encoding_and_decoding(docs, vocabulary):
    table = pieces.load(vocabulary("piece_bpe_32k.model"))
    got = sentencepiece_lattice.with_decoded(sentencepiece_lattice.encode(docs, table), table).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    assert Counter((r.doc_id, r.text) for r in got) == Counter(texts)
    for r in got:
        if len(r.text) < 6000:
            assert list(r.ids) == plain_ids(r.text, table)


# --- fingerprints ----------------------------------------------------------


def test_entropy_levels_of_every_window():
    data = np.random.default_rng(2).choice(np.frombuffer(b"aaaabbbcd efgh", np.uint8), 400)
    for at, level in enumerate(fingerprints.entropy_levels(data)):
        counts = np.unique(data[at : at + 64], return_counts=True)[1]
        entropy = 6 - (counts * np.log2(counts)).sum() / 64
        assert abs(level - entropy / 6 * 999) <= 1.1


def test_equal_texts_have_equal_digests_wherever_they_lie(docs):
    ranks = fingerprints.entropy_ranks(docs)
    made = fingerprints.with_digests(docs.select("doc_id", "text", docs.text.alias("copy")), ranks, {"text": "a", "copy": "b"}).collect()
    assert len(made) == docs.count() and all(r.a == r.b for r in made)
    texts = [r.text or "" for r in docs.select("text").collect()]
    together = fingerprints.digests(pa.array(texts, pa.string()), ranks)
    assert together == [fingerprints.digests(pa.array([t]), ranks)[0] for t in texts]


def test_likeness_follows_shared_text(sample):
    ranks = fingerprints.entropy_ranks(sample)
    texts = [r.text for r in sample.where("n_chars between 3000 and 6000").select("text").distinct().limit(40).collect()]
    mixed = [a[: len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    own, half = (fingerprints.digests(pa.array(t), ranks) for t in (texts, mixed))
    shared = [fingerprints.likeness(a, b) for a, b in zip(own, half)]
    apart = [fingerprints.likeness(a, b) for a, b in zip(own, own[1:])]
    assert min(shared) > 0.2 and np.mean(shared) > 5 * np.mean(apart)
    assert fingerprints.likeness(b"", b"") == 1 and fingerprints.likeness(b"", own[0]) == 0


def test_only_equal_short_texts_are_wholly_alike(sample):
    ranks = fingerprints.entropy_ranks(sample)
    line = "A short line about a mill, its two machines and the people who run it all day."
    texts = ["", "a", "b", "short", line[:63], line[:64], line[:65], line[:77], line[1:78], line[:76] + "?", "x" * 5000, "x" * 4999, "y" * 5000]
    made = fingerprints.digests(pa.array(texts), ranks)
    assert made == [fingerprints.digests(pa.array([t]), ranks)[0] for t in texts]
    for i, a in enumerate(made):
        assert [fingerprints.likeness(a, b) == 1 for b in made] == [i == j for j in range(len(made))]
    assert fingerprints.likeness(made[7], made[9]) > 0.5 and fingerprints.likeness(made[1], made[2]) == 0


def test_half_a_text_is_recognised_at_every_length(sample):
    ranks = fingerprints.entropy_ranks(sample)
    words = " ".join(r.text for r in sample.where("n_chars > 500").limit(9).collect())
    lengths = [20, 25, 40, 70, 100, 130, 200, 400, 900, 3000]
    texts = [words[1000 * i : 1000 * i + n] for i, n in enumerate(lengths)]
    edited = [t[: n - n // 2] + "".join(reversed(t))[: n // 2] for t, n in zip(texts, lengths)]
    own, other = (fingerprints.digests(pa.array(t), ranks) for t in (texts, edited))
    assert min(fingerprints.likeness(a, b) for a, b in zip(own, other)) > 0.02


# --- licences --------------------------------------------------------------


def test_license_notices(docs):
    def holds(own, notice):
        return any(own[i : i + len(notice)] == notice for i in range(len(own)))

    exact = Counter()
    for r in docs.select("doc_id", "text").collect():
        exact[str(r.doc_id), str(sorted({n for n, t in licenses.NOTICES if holds(words(r.text), words(t))}))] += 1
    assert rows(licenses.license_notices(docs), "doc_id", "licenses") == exact


def test_a_changed_notice_is_found_if_most_of_it_is_left(spark):
    notice = dict(licenses.NOTICES)["GPL-3.0-or-later"]
    texts = [f"header {notice} footer", notice.replace("free software", "free program", 1), notice[: len(notice) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = dict(licenses.license_notices(docs).collect())
    assert found[0] == found[1] == ["GPL-3.0-or-later"] and found[2] == []


def test_a_shortened_notice_is_found_wherever_its_text_lies(spark):
    notice = dict(licenses.NOTICES)["BSD-3-Clause"].rsplit(" ", 1)[0]
    for texts in ([notice], [notice, "Other words follow in the next text. " * 9], ["", "Two words", notice, "", notice]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
        found = dict(licenses.license_notices(docs).collect())
        assert [found[i] for i in range(len(texts))] == [["BSD-3-Clause"] if t == notice else [] for t in texts]


def test_every_notice_is_found_under_its_own_name_only(spark):
    texts = [f"Some words before. {text} And some after." for _, text in licenses.NOTICES]
    texts += ["ALL RIGHTS\nRESERVED", "all rights", "reserved", "all rights are reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = dict(licenses.license_notices(docs).collect())
    want = [[name] for name, _ in licenses.NOTICES] + [["LicenseRef-All-Rights-Reserved"], [], [], []]
    assert [found[i] for i in range(len(texts))] == want
    names = {name for name, _ in licenses.NOTICES}
    assert {"BSD-2-Clause", "LGPL-2.1", "AGPL-3.0", "GPL-2.0", "ISC", "CC0-1.0", "CC-BY-SA-4.0"} <= names


def test_borderline_notices_are_retrieved():
    jaccard = licenses.SIMILARITY / (2 - licenses.SIMILARITY)
    assert 1 - (1 - jaccard**licenses.BAND_ROWS) ** licenses.BANDS > 0.99999
