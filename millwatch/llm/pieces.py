"""The piece table of a SentencePiece model, read as a unigram model.

Texts are cut as the model's own normalizer asks: a space is written as ``▁``,
and one is put before the text.  No piece holds ``▁`` after another character,
so a text falls into pre-tokens that can be segmented one by one.

A model made by merging pairs scores its pieces by rank, not by probability.
Zipf's law, in Mandelbrot's form, turns ranks into probabilities; segmentations
then come close to the model's own, but are not always the same.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import sentencepiece

SPACE = "▁"
#: Pieces of the first ranks are about equally frequent, up to this one.
RANK_SHIFT = 100


class Pieces(NamedTuple):
    """``scores`` and ``ids`` of ordinary pieces, ids of the 256 byte pieces, the longest piece, the score of a character without one."""

    scores: dict[str, float]
    ids: dict[str, int]
    bytes: list[int]
    longest: int
    unknown: float


def load(model_file: str) -> Pieces:
    """The pieces of ``model_file``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
    if all(score <= 0 and score == int(score) for score in scores.values()):
        scores = {piece: -math.log(RANK_SHIFT - score) for piece, score in scores.items()}
    return Pieces(scores, {model.id_to_piece(i): i for i in ordinary}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], max(map(len, scores)), min(scores.values()) - 10)

