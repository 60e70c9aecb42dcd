"""Byte pairs against the tiktoken library, longest matches against a plain greedy loop."""

from __future__ import annotations

import os
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricepanel.llm.byte_pairs import RANKS_FILE, BytePairs, decode, encode_documents
from pricepanel.llm.longest_match import LongestMatchCounter, token_count
from pricepanel.llm.pieces import PIECE, read_ranks
from tests.llm.samples import documents, invented_words

TEXTS = st.text() | st.text(alphabet=" \n\t\0'slaeTh1,é中") | st.text(alphabet="aeint", max_size=40)


@cache
def tokens() -> list[bytes]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@cache
def byte_pairs() -> BytePairs:
    return BytePairs(tokens())


@cache
def counter() -> LongestMatchCounter:
    return LongestMatchCounter(tokens())


@cache
def library() -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens())}
    return tiktoken.Encoding("test", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})


def greedy_count(text: str) -> int:
    known, longest, count = library()._mergeable_ranks, 128, 0
    for piece in PIECE.findall(text):
        rest = piece.encode()
        while rest:
            rest = rest[next(n for n in range(min(len(rest), longest), 0, -1) if rest[:n] in known) :]
            count += 1
    return count


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_byte_pairs_equal_the_library(text):
    assert byte_pairs().encode(text).tolist() == library().encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_longest_match_counts_equal_the_greedy_loop(text):
    assert counter().count(text) == greedy_count(text)


def test_documents_round_trip(spark):
    texts = [" ".join(invented_words(1, 20_000)), "x" * 30_000, "", "ä\n\n  end ", None]
    docs = documents(spark, [(k, text, "a") for k, text in enumerate(texts)])
    encoded = encode_documents(docs, tokens())
    for row in encoded.select("doc_id", "ids", decode(encoded["ids"], tokens(), spark).alias("text")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library().encode_ordinary(text)
        assert bytes(row.text).decode() == text
    counts = docs.where("doc_id < 4").select("doc_id", token_count(F.col("text"), tokens(), spark).alias("n")).collect()
    assert {row.doc_id: row.n for row in counts} == {k: greedy_count(texts[k]) for k in range(4)}
