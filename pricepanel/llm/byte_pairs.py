"""Byte-pair encoding and decoding without replaying the merges.

A sequence of tokens is what merging would produce exactly when every two neighbours are
compatible: merging their joined bytes gives the same two tokens again. So a piece is
encoded by taking the longest token at each place and stepping back to a shorter one, or
to an earlier place, when it doesn't fit its left neighbour. An Aho-Corasick automaton
over the bytes, written as Latin-1 characters, finds the longest tokens of all places in
one pass; the compatibility of two tokens is computed once and remembered. The result
equals that of the merges, in time linear in the length of the piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.common import share_with_workers, table, text_or_empty
from pricepanel.llm.pieces import ByPiece, read_ranks

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pairs of tokens whose compatibility a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 300_000


class BytePairs:
    """Encoder and decoder for a list of tokens in merge order, all single bytes included."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = list(map(len, tokens))
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.shorter = [self._longest_beginning(token) for token in tokens]
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int] | None] = []
        self.fits: dict[tuple[int, int], bool] = {}
        for rank, token in enumerate(tokens):
            halves = self._halves(rank, token)
            self.halves.append(halves)
            if halves:
                self.merged[halves] = rank
        self.fits.clear()  # answers given while merges were still missing
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.packed = ByPiece(lambda piece: np.array(self.encode_piece(piece), dtype=np.int32).tobytes(), b"".join)

    def _longest_beginning(self, token: bytes) -> int | None:
        """The longest other token that ``token`` begins with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _halves(self, rank: int, token: bytes) -> tuple[int, int] | None:
        """The two earlier tokens whose merge makes this one; none for a single byte."""
        left = self.shorter[rank]
        while left is not None:
            right = self.ranks.get(token[self.lengths[left] :], rank)
            if left < rank and right < rank and self._compatible(left, right):
                return left, right
            left = self.shorter[left]
        return None

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging never joins anything across the border of these two tokens.

        Undo the merges on both sides of the border, latest first. If the two tokens that
        then meet have a merge that comes before the ones undone, merging would have taken it.
        """
        before = len(self.tokens)  # merges from this rank on come too late to matter
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            a, b = self.halves[left], self.halves[right]
            if a is None and b is None:
                return True
            # At equal ranks, merging goes from left to right, so the left token is made first.
            if b is None or (a is not None and left > right):
                before, left = left, a[1]
            else:
                before, right = right + 1, b[0]

    def compatible(self, left: int, right: int) -> bool:
        """As ``_compatible``, remembered."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self._compatible(left, right)
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece of text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        longest = [0] * len(piece)
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - self.lengths[rank]] = rank  # of one start, longer ones come later
        found: list[int] = []
        dead = bytearray(len(piece) + 1)  # places from which no sequence fits
        at, token = 0, longest[0] if piece else None
        while at < len(piece):
            end = at + self.lengths[token] if token is not None else 0
            if token is None:  # nothing fits here: take the token before back and try a shorter one
                dead[at] = 1
                token = found.pop()
                at -= self.lengths[token]
                token = self.shorter[token]
            elif not dead[end] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
            else:
                token = self.shorter[token]
        return tuple(found)

    def encode(self, text: str) -> np.ndarray:
        """The tokens of a whole text."""
        return np.frombuffer(self.packed(text), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that these tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_OF_WORKER: dict[int, BytePairs] = {}


def _worker_copy(tokens: list[bytes]) -> BytePairs:
    """The tables for these tokens, kept by the worker process for its next tasks."""
    key = hash(tuple(tokens))
    if key not in _OF_WORKER:
        _OF_WORKER.clear()
        _OF_WORKER[key] = BytePairs(tokens)
    return _OF_WORKER[key]


def encode(text: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """The token ids of each whole text, without special tokens."""
    shared = share_with_workers(spark, tokens)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = _worker_copy(shared.value)
        for texts in batches:
            yield pd.Series([pairs.encode(text) for text in texts], dtype=object)

    return ids.asNondeterministic()(text)  # so that Spark computes it once for several uses


def decode(ids: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """The bytes that each list of token ids stands for."""
    shared = share_with_workers(spark, tokens)

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for lists in batches:
            yield pd.Series([b"".join(map(known.__getitem__, found)) for found in lists], dtype=object)

    return text(ids)


def round_trip(text: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """The token ``ids`` of each whole text with the ``bytes`` that these ids stand for.

    One Python worker for each task does both, so the ids don't travel back to a second one.
    """
    shared = share_with_workers(spark, tokens)

    @F.pandas_udf("ids array<int>, bytes binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = _worker_copy(shared.value)
        for texts in batches:
            ids = [pairs.encode(text) for text in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "bytes": pd.Series(map(pairs.decode, ids), dtype=object)})

    return both.asNondeterministic()(text)  # so that Spark computes it once for several uses


def encode_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null text counts as empty and has no ids."""
    return docs.select("doc_id", encode(text_or_empty(), tokens, docs.sparkSession).alias("ids"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents, decode them again and return digests of both directions.

    ``vocabulary`` is the folder of the rank file, by default that named by TOKENIZER_DIR.
    """
    tokens = read_ranks(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    both = round_trip(text_or_empty(), tokens, spark)
    coded = table(spark, folder, "documents").select("doc_id", both.alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
