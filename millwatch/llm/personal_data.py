"""Personal data in texts, found from short anchors.

One pass of an Aho-Corasick automaton finds the signs that personal data cannot
do without: at-signs, plus signs, digits, web schemes and words that announce
an identifier.  A parser for each kind then reads on from the anchor, settles
where the value begins and ends, and checks it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.texts import map_rows, map_texts

KINDS = ("email", "ip", "card", "phone", "url", "account")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_RUN = re.compile(r"[0-9]+")
#: A web address that names a person: user information before the host, or a user's page.
PERSONAL_URL = re.compile(r"[^\s/@\"'<>]+@[^\s\"'<>]+|[^\s/\"'<>]+/(?:users?|profile|u|people)/[^\s\"'<>]+|[^\s/\"'<>]+/[@~][^\s\"'<>]+", re.I)
#: What follows an identifier cue: a joint and the identifier itself.
IDENTIFIER = re.compile(r"(?:\s?(?:no\.?|number|id))?\s?[:=#]?\s?[\"']?([A-Za-z0-9][A-Za-z0-9-]{5,})")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "iban", "passport", "ssn", "customer", "api key", "api_key", "token", "password", "secret")


def automaton() -> ahocorasick.Automaton:
    """All anchors; a value holds the anchor's kind and length."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for words, kind in ((SCHEMES, "url"), (CUES, "account")):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_spans(text: str, anchors: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """``(start, end)`` in characters by kind, in order and without overlaps within a kind.

    A candidate that fails its check is dropped whole: no shorter or later part
    of it is tried.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "run"), 0)  # where the next candidate of a kind may begin
    for last, (kind, length) in anchors.iter(text):
        if kind == "number":
            if last < done["run"]:
                continue
            done["run"] = DIGIT_RUN.match(text, last).end()
            if last >= done["ip"] and (found := IP.match(text, last)):
                done["ip"] = found.end()
                if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
                    spans["ip"].append(found.span())
            if last >= done["card"] and (found := CARD.match(text, last)):
                done["card"] = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append(found.span())
        elif kind == "email":
            start = last
            while start > done["email"] and text[start - 1] in LOCAL_CHARACTERS:
                start -= 1
            if found := EMAIL.match(text, start):
                done["email"] = found.end()
                spans["email"].append(found.span())
        elif kind == "phone":
            if last >= done["phone"] and (found := PHONE.match(text, last)):
                done["phone"] = found.end()
                if 9 <= sum(c in "0123456789" for c in found[0]) <= 15:
                    spans["phone"].append(found.span())
        elif kind == "url":
            if last >= done["url"] and (found := PERSONAL_URL.match(text, last + 1)):
                done["url"] = found.end()
                spans["url"].append((last + 1 - length, found.end()))
        elif last >= done["account"]:
            found = IDENTIFIER.match(text, last + 1)
            if found and sum(c.isdigit() for c in found[1]) >= 4 and not text[max(last - length, 0) : last + 1 - length].isalnum():
                done["account"] = found.end()
                spans["account"].append(found.span(1))
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...] = KINDS) -> str:
    """``kind:start:end`` of all spans, by kind and place, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def redact(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """``text`` with each value replaced by its kind in brackets; of values that overlap, the first is named."""
    pieces, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind in KINDS for start, end in spans[kind]):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: by kind the spans in each whole text (null: none), as ``map<kind, array<start, end>>``."""
    anchors = None

    def searched(part: pa.RecordBatch) -> dict:
        nonlocal anchors
        anchors = anchors or automaton()
        maps = [[(k, [{"start": a, "end": b} for a, b in v]) for k, v in find_spans(t, anchors).items() if v] for t in part.column("text").to_pylist()]
        return {"found": pa.array(maps, pa.map_(pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))))}

    return map_texts(docs, searched, "found map<string, array<struct<start: bigint, end: bigint>>>")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars``, if there, follows.  Nulls become empty."""
    anchors = None

    def changed(part: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal anchors
        anchors = anchors or automaton()
        texts = [redact(t, find_spans(t, anchors)) for t in part.column("text").to_pylist()]
        new = {"text": pa.array(texts, part.schema.field("text").type)}
        if "n_chars" in part.schema.names:
            new["n_chars"] = pa.array(map(len, texts), part.schema.field("n_chars").type)
        return pa.RecordBatch.from_arrays([new.get(name, part.column(name)) for name in part.schema.names], names=part.schema.names)

    return map_rows(docs, changed)
