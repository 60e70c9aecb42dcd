"""The raw table outlasts runs: stops in the middle of a write lose nothing, and later runs continue it."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pricepanel import operators as op
from tests.fixtures import feed_rows

# Made-up bars: two months, a restatement, a repeat and an invalid row.
ROWS = [
    ("A.NS", "2024-01-05", 1.0, 1.0, 1.0, 1.0, 10, 1),
    ("A.NS", "2024-02-05", 2.0, 2.0, 2.0, 2.0, 10, 1),
    ("A.NS", "2024-02-05", 2.5, 2.5, 2.5, 2.5, 11, 2),
    ("A.NS", "2024-01-05", 1.0, 1.0, 1.0, 1.0, 10, 2),
    ("B-USD", "2024-01-02", 6.0, 6.0, 6.0, 6.0, 12, 2),
    ("B-USD", "2024-01-03", None, 6.0, 6.0, 6.0, 12, 3),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()))


class Stop(Exception):
    pass


def test_ledger_tells_what_each_batch_changed(spark):
    assert rows_of(op.load_ledger(feed_rows(spark, ROWS + ROWS[:1]))) == [(1, 2, 0, 0, 2), (2, 1, 1, 1, 3), (3, 0, 0, 0, 3)]
