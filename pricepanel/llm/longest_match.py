"""Greedy longest-match token counts in time linear in the length of the text.

Greedy word-piece tokenizing takes the longest token at the current place, again and
again. Done plainly it reads characters several times. Here the vocabulary is a trie in
which each node also has a failure link: where matching goes on after the tokens that can
already be taken from the node's string are removed. How many tokens that is, is computed
beforehand, so the automaton adds up counts and never builds a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.common import share_with_workers, table, text_or_empty
from pricepanel.llm.pieces import ByPiece, read_ranks

RANKS_FILE = "byte_bpe_50k.tiktoken"
ROOT = 0


class LongestMatchCounter:
    """Counts greedy longest-match tokens; every single byte must be a token."""

    def __init__(self, tokens: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for token in tokens:
            node = ROOT
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends.add(node)
        if len(self.next[ROOT]) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        self.failure = [ROOT] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [ROOT]
        while level:  # nodes by depth, as links lead to nodes higher up
            children = [(parent, byte, node) for parent in level for byte, node in self.next[parent].items()]
            for parent, byte, node in children:
                if node in ends:
                    self.popped[node] = 1  # the node's whole string is the longest token
                else:
                    self.failure[node], self.popped[node] = self._step(
                        self.failure[parent], self.popped[parent], byte
                    )
            level = [node for _, _, node in children]
        self.count = ByPiece(self.count_piece, sum)

    def _step(self, node: int, count: int, byte: int) -> tuple[int, int]:
        """Follow failure links until a node goes on with ``byte``, adding the tokens removed on the way."""
        while byte not in self.next[node]:
            count += self.popped[node]
            node = self.failure[node]
        return self.next[node][byte], count

    def count_piece(self, piece: bytes) -> int:
        """Tokens in one piece of text."""
        node, count = ROOT, 0
        for byte in piece:
            node, count = self._step(node, count, byte)
        while node != ROOT:
            count += self.popped[node]
            node = self.failure[node]
        return count


_OF_WORKER: dict[int, LongestMatchCounter] = {}


def _worker_copy(tokens: list[bytes]) -> LongestMatchCounter:
    """The automaton for these tokens, kept by the worker process for its next tasks."""
    key = hash(tuple(tokens))
    if key not in _OF_WORKER:
        _OF_WORKER.clear()
        _OF_WORKER[key] = LongestMatchCounter(tokens)
    return _OF_WORKER[key]


def token_count(text: Column, tokens: list[bytes], spark: SparkSession) -> Column:
    """Greedy longest-match tokens in each whole text."""
    shared = share_with_workers(spark, tokens)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _worker_copy(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_bytes`` of every document; null texts count as empty.

    ``vocabulary`` is the folder of the rank file, by default that named by TOKENIZER_DIR.
    """
    tokens = read_ranks(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return table(spark, folder, "documents").select(
        "doc_id",
        token_count(text_or_empty(), tokens, spark).alias("n_tokens"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
