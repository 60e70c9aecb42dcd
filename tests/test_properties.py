"""Laws the analytics must satisfy on the sf0.01 tables, whatever the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricepanel import operators as op
from pricepanel.plans import jobs


@pytest.fixture(scope="module")
def bars(spark, sf001):
    return jobs.bars(spark, sf001).cache()


@pytest.fixture(scope="module")
def returns(bars):
    return op.daily_returns(bars).cache()


def positive_symbols(bars):
    bad = bars.filter(F.col("close_price") <= 0).select("ticker_symbol").distinct()
    return bars.join(bad, "ticker_symbol", "left_anti")


def test_drawdown_lies_between_minus_one_and_zero_for_positive_closes(bars):
    dd = op.running_drawdown(positive_symbols(bars))
    row = dd.agg(F.min("drawdown_pct").alias("lo"), F.max("drawdown_pct").alias("hi")).first()
    assert -1 < row.lo <= 0 and row.hi == 0


def test_streak_lengths_sum_to_the_moving_bars(returns):
    lengths = op.streaks(returns).groupBy("ticker_symbol").agg(F.sum("streak_length").alias("s"))
    moving = returns.filter(F.col("daily_return") != 0).groupBy("ticker_symbol").agg(F.count(F.lit(1)).alias("m"))
    joined = moving.join(lengths, "ticker_symbol", "full").fillna(0).collect()
    assert all(r.s == r.m for r in joined)


def test_advancers_and_decliners_never_exceed_the_bars(returns):
    md = op.market_daily(returns)
    assert md.filter(F.col("up_count") + F.col("down_count") > F.col("tickers_count")).count() == 0
    assert md.agg(F.sum("tickers_count")).first()[0] == returns.count()


def test_correlations_are_bounded_and_pairs_unique(returns):
    pairs = op.pair_correlations(returns)
    stats = pairs.agg(
        F.min("correlation").alias("lo"), F.max("correlation").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    assert -1 - 1e-12 <= stats.lo and stats.hi <= 1 + 1e-12
    symbols = returns.select("ticker_symbol").distinct().count()
    assert stats.n <= symbols * (symbols - 1) // 2
    assert pairs.filter(F.col("ticker_a") >= F.col("ticker_b")).count() == 0
