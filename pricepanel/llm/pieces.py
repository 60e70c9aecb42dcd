"""Cutting text into the pieces that byte-level tokenizers encode one by one."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

import regex

# The split pattern that belongs to the byte-level rank files.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Results a worker remembers before it starts afresh.
REMEMBERED = 400_000
T = TypeVar("T")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, each at the place of its rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


class Remembered(dict, Generic[T]):
    """A dictionary that computes missing values and never holds more than ``REMEMBERED``."""

    def __init__(self, make: Callable[[str], T]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> T:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.make(key)
        return value


class ByPiece(Generic[T]):
    """Applies a function to the pieces of texts and remembers its results for repeated words.

    Cutting a text before each space seldom changes its pieces: a piece never goes on
    from other characters to white space. Only a stretch between two spaces that holds
    nothing but white space may belong to a longer piece; such texts are cut as a whole.
    """

    def __init__(self, of_piece: Callable[[bytes], T], joined: Callable[[Iterable[T]], T]):
        self.of_piece = lambda piece: of_piece(piece.encode("utf-8", "replace"))
        self.joined = joined
        self.words = Remembered(self._of_word)

    def _of_word(self, word: str) -> T | None:
        if word.isspace():
            return None
        pieces = PIECE.findall(word)
        return self.of_piece(word) if len(pieces) == 1 else self._of_pieces(pieces)

    def _of_pieces(self, pieces: list[str]) -> T:
        parts = zip(pieces, map(self.words.__getitem__, pieces), strict=True)
        return self.joined([self.of_piece(piece) if part is None else part for piece, part in parts])

    def __call__(self, text: str) -> T:
        if "\0" in text:
            return self._of_pieces(PIECE.findall(text))
        parts = list(map(self.words.__getitem__, text.replace(" ", "\0 ").split("\0")))
        return self._of_pieces(PIECE.findall(text)) if None in parts else self.joined(parts)
