"""Token ids by a tokenizer file that never joins text over a space.

Most time of such a tokenizer goes into finding where letters end.  If it
lower-cases words and parts them from marks, as a trial shows, plain words go
straight to its model.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from millwatch.llm.word_cache import WordCache

#: Spark already runs a task on every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Words of Latin letters whose lower case has as many letters, or of marks.
PLAIN_WORD = re.compile(" *(?:[a-zA-ZÀ-ÖØ-öø-þ]+|[!\"#$%&()*+,./:;<=>?@^_`{|}~-]+)")
LATIN_LETTERS = "".join(map(chr, range(0xDF, 0xFF))).replace("÷", "")
TRIAL = ["Word", " and", "ÉtÉñ", "***", "  I", "Straße", "%%%", "###", "Þþ", "-", " tionnten"]


class TokenizerWords:
    """Ids of whole texts by a tokenizer, given as JSON."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {ord(c): spell(c)[0][0] for c in LATIN_LETTERS}
        #: Words that the tokenizer takes as they are written, whatever their case.
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.trusted = self._whole(TRIAL) == self._plain(TRIAL)
        self.cache = WordCache(self._encode)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> list[list[int]]:
        spelled = " ".join(words).lower().translate(self.spelled).split()
        return [[token.id for token in self.tokenize(word)] for word in spelled]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_plain = [self.trusted and PLAIN_WORD.fullmatch(word) is not None for word in words]
        plain, others = iter(self._plain(list(compress(words, is_plain)))), iter(self._whole([w for w, p in zip(words, is_plain) if not p]))
        found = [next(plain) if p else next(others) for p in is_plain]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and each text's first place (and the end)."""
        texts, apart = pc.replace_substring(texts, "\n", " "), False
        if self.trusted:  # fewer distinct words
            lowered = pc.ascii_lower(texts)
            apart = not any(pc.any(pc.match_substring(lowered, special)).as_py() for special in self.special)
            texts = lowered if apart else texts
        ids, firsts = self.cache.ids(texts, apart)
        return np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))


@lru_cache(maxsize=1)
def tokenizer_words(definition: str) -> TokenizerWords:
    """The words of a tokenizer, given as JSON; a worker keeps them from one task to the next."""
    return TokenizerWords(definition)
