"""A unigram vocabulary read from a SentencePiece model file.

A unigram tokenizer splits a text into the pieces with the highest total score.
Files of merge-based models give ranks in place of scores; Zipf's law turns
rank ``r`` into the score ``-log(1 + r)``, rounded to 1/64 so that sums are exact
and ties are true ties.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import sentencepiece

#: SentencePiece writes a blank as this mark and puts one before the text.
MARK = "▁"
#: A character without a piece scores this much less than the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Words end before a mark that follows another character, around line breaks, and between a Latin letter and a stop.
_STOPS = ".,;:!?"
_WORDS = re.compile(f"{MARK}*[A-Za-zÀ-ɏ]++(?=[{MARK}\n{_STOPS}]|$)|{MARK}*[^{MARK}\n]+|{MARK}+|\n")


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; ``byte_ids`` spell characters that have no piece."""

    pieces: dict[str, tuple[int, float]]
    names: list[str]
    byte_ids: list[int]
    unknown_id: int

    @cached_property
    def endings(self) -> dict:
        """Pieces as nested dictionaries, read from the last character back; key "" holds (id, score)."""
        root: dict = {}
        for piece, found in self.pieces.items():
            node = root
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = found
        return root

    @cached_property
    def spellings(self) -> list[bytes]:
        """UTF-8 bytes that each id stands for."""
        out = [x.encode() for x in self.names]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out

    @cached_property
    def unknown_score(self) -> float:
        return min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece in a text; yields (length - 1, score) at each last character."""
        found = ahocorasick.Automaton()
        for piece, (_, score) in self.pieces.items():
            found.add_word(piece, (len(piece) - 1, score))
        found.make_automaton()
        return found

    def spelled(self, char: str) -> list[int]:
        """Ids of a character without a piece: its UTF-8 bytes, or the unknown id."""
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown_id]


def load_vocabulary(model_file: str, ranked: bool = True) -> Vocabulary:
    """Read the pieces of a model file; ``ranked`` if its scores are merge ranks rather than log-probabilities."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {}
    for rank, i in enumerate(plain):
        pieces[names[i]] = i, -round(64 * math.log(1 + rank)) / 64 if ranked else model.get_score(i)
    across = next((p for p in pieces if len(_WORDS.findall(p)) > 1), None)
    if across is not None:
        raise ValueError(f"piece {across!r} runs over a word's end")
    return Vocabulary(pieces, names, [i for i in range(len(names)) if model.is_byte(i)], model.unk_id())


def marked_words(text: str) -> list[str]:
    """Words of a text as the tokenizer sees them; joined, they give the marked text.

    No piece crosses from one word to the next, so words can be split one by one.
    """
    return _WORDS.findall(MARK + text.replace(" ", MARK)) if text else []
