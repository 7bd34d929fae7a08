import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, label int"

#: Texts invented for these tests: personal data, licences and passages are made up.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew tea for nobody"
TEXTS = [
    None, "", " ", "\n\t ", "word", "Two words", "é", "ÀÉ zażółć 日本語 текст 😀", "a" * 70, "x" * 5000,
    PASSAGE, PASSAGE, PASSAGE.upper(), f"before it {PASSAGE}, and after it", f"{PASSAGE} {PASSAGE}",
    PASSAGE.replace("lazy", "sleepy"), "word " * 3000, "l" * 40_000 + " end",
    "Mail a.b+c@mail.example.org, or x@y@z.io and @nobody; q@w. e@r.t@u.v",
    "At 10.0.0.1 and 1.2.3.4.5.6.7.8 but 300.1.1.1 or 00010.2.3.4; 1.2.3",
    "Card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 12345678901234567890",
    "Call +1 (555) 010-9999 or +49 30 1234567 now, +1 2, ++44.20.7946.0958, +12",
    "account: AB12-3456-7890 https://example.org/users/ann token = \"9abc9ff9ca9fb9e9c999a9eb\"",
    "Text. Licensed under the Apache License, Version 2.0.", "a\x1cb\x0bc\x85d e f", "tab\tand\rreturn\x0cfeed",
]


@pytest.fixture(scope="session")
def odd_rows():
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    return [*rows, (3, TEXTS[10]), (None, "no id here"), (None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Documents with nulls in every column, copies, repeated ids, empty and long texts, and a column named like an output."""
    return spark.createDataFrame([(i, t, None, "s", None, None) for i, t in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """Generated documents with near copies, repeated passages and personal data."""
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
