"""Edge cases of the analytic operators, on small made-up bars."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricepanel import operators as op
from pricepanel.operators.common import rank_descending
from tests.fixtures import feed_rows

D = dt.date.fromisoformat


def staged(spark, rows):
    return op.stage_prices(op.raw_bars(feed_rows(spark, rows)))


def flat(sym, day, close, volume=10, batch=1, open_=None):
    o = close if open_ is None else open_
    return (sym, day, float(o), float(max(o, close)), float(min(o, close)), float(close), volume, batch)


def series(sym, closes, start="2024-01-01"):
    d0 = D(start)
    return [flat(sym, (d0 + dt.timedelta(days=i)).isoformat(), c) for i, c in enumerate(closes)]


def test_session_dates_across_markets_and_daylight_saving(spark):
    import pyspark.sql.types as T

    from pricepanel.functions import session_date

    rows = [
        ("X.NS", dt.datetime(2023, 12, 31, 18, 30, tzinfo=dt.timezone.utc)),
        ("CL=F", dt.datetime(2024, 1, 1, 5, 0, tzinfo=dt.timezone.utc)),
        ("CL=F", dt.datetime(2024, 7, 1, 4, 0, tzinfo=dt.timezone.utc)),
        ("Y-USD", dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("ticker", T.StringType()), T.StructField("t", T.TimestampType())]))
    got = [r.d for r in df.select(session_date("t", "ticker").alias("d")).collect()]
    assert got == [D("2024-01-01"), D("2024-01-01"), D("2024-07-01"), D("2024-01-01")]


def test_session_dates_do_not_depend_on_session_zone(spark):
    rows = [flat("X.NS", "2024-03-10", 10), flat("CL=F", "2024-03-10", 10), flat("Z-USD", "2024-03-10", 10)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        days = {r.trade_date for r in staged(spark, rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {D("2024-03-10")}


def test_classification_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("GC=F",), ("gc=f",), ("ALI=F",), ("AB.NS",), ("X-USD",), ("EURUSD=X",)], "ticker string")
    got = {r.ticker: r.asset_class for r in op.classify_symbols(df).collect()}
    assert got == {
        "GC=F": "Commodity (Precious Metal)",
        "gc=f": "Unknown",
        "ALI=F": "Commodity (Industrial Metal)",
        "AB.NS": "Equity (Nifty 50)",
        "X-USD": "Cryptocurrency",
        "EURUSD=X": "Unknown",
    }


def test_universe_trims_unicode_space_but_not_zero_width(spark):
    # Configuration lines made up for the test, with assorted white space.
    entries = ["\tGC=F", "　PA=F \t", "ALI=F​", "\xa0HO=F　", "\t", "", "GC=F", "gc=f", ";SI=F", "A,B"]
    cfg = spark.createDataFrame(list(enumerate(entries)), "line_no bigint, entry string")
    got = sorted(r.ticker for r in op.universe(cfg).collect())
    assert got == sorted(["GC=F", "PA=F", "ALI=F​", "HO=F", "gc=f", ";SI=F", "A,B"])


def test_invalid_rows_are_quarantined_and_latest_batch_wins(spark):
    rows = [
        ("A.NS", "2024-01-01", 1.0, 1.0, 1.0, 1.0, 5, 1),
        ("A.NS", "2024-01-01", 2.0, 2.0, 2.0, 2.0, 6, 3),
        ("A.NS", "2024-01-01", float("nan"), 9.0, 9.0, 9.0, 9, 4),
        ("A.NS", "2024-01-01", 1.5, 1.5, 1.5, 1.5, 7, 2),
        ("A.NS", "2024-01-02", 0.0, -1.0, 2.0, -3.0, 0, 1),
    ]
    feed = feed_rows(spark, rows).union(feed_rows(spark, rows[:2]))
    raw = {r.bar_time.date() if r.bar_time.hour == 0 else r.bar_time: r for r in op.raw_bars(feed).collect()}
    assert len(raw) == 2
    first = min(raw.values(), key=lambda r: r.bar_time)
    assert (first.batch_seq, first.close, first.volume) == (3, 2.0, 6)
    reasons = [r.reject_reason for r in op.quarantine(feed).collect()]
    assert reasons == ["open is NaN"]


def test_nearly_constant_series_have_their_true_correlation(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(days=k) for k in range(60)]
    wave = [(k * 7) % 11 for k in range(60)]
    returns = {
        "NEAR": [0.01 + 1e-9 * w for w in wave],
        "SAME": [0.02 * w for w in wave],
        "AGAINST": [0.3 - 1e-7 * w for w in wave],
        "CONSTANT": [0.01] * 60,
    }
    rows = [(name, day, value) for name, values in returns.items() for day, value in zip(days, values, strict=True)]
    rows.append(("CONSTANT", dt.date(2023, 11, 30), 0.7))  # it varies, but not on a date that it shares
    df = spark.createDataFrame(rows, "ticker_symbol string, trade_date date, daily_return double")
    found = {(r.ticker_a, r.ticker_b): r.correlation for r in op.pair_correlations(df).collect()}
    assert found[("NEAR", "SAME")] == pytest.approx(1, abs=1e-6)
    assert found[("AGAINST", "NEAR")] == pytest.approx(-1, abs=1e-6)
    assert all(value is None for pair, value in found.items() if "CONSTANT" in pair)


def test_distributed_rank_matches_a_global_rank(spark):
    from pyspark.sql import Window

    vals = [(f"S{i:03d}", None if i % 17 == 0 else float((i * 37) % 23)) for i in range(300)]
    df = spark.createDataFrame(vals, "ticker_symbol string, v double")
    ours = {r.ticker_symbol: r.rk for r in rank_descending(df, "v", "rk", partitions=7).collect()}
    ref = {
        r.ticker_symbol: r.rk
        for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert ours == ref


def test_normalize_utc_turns_local_wall_clock_into_instants(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0), "Asia/Kolkata"), (dt.datetime(2024, 7, 1, 0, 0), "America/New_York")],
        "Date timestamp_ntz, zone string",
    )
    out = op.normalize_utc(df, F.col("zone")).select(F.unix_seconds("Date").alias("s")).collect()
    expected = [
        int(dt.datetime(2023, 12, 31, 18, 30, tzinfo=dt.timezone.utc).timestamp()),
        int(dt.datetime(2024, 7, 1, 4, 0, tzinfo=dt.timezone.utc).timestamp()),
    ]
    assert [r.s for r in out] == expected


def test_combine_feeds_tags_symbol_and_class_and_keeps_repeats(spark):
    a = spark.createDataFrame([(1.0,), (1.0,)], "Close double")
    b = spark.createDataFrame([(2.0,)], "Close double")
    empty = spark.createDataFrame([], "Close double")
    out = op.combine_feeds({"GC=F": a, "Q-USD": b, "NONE.NS": empty})
    got = sorted((r.ticker, r.asset_class, r.Close) for r in out.collect())
    assert got == [
        ("GC=F", "Commodity (Precious Metal)", 1.0),
        ("GC=F", "Commodity (Precious Metal)", 1.0),
        ("Q-USD", "Cryptocurrency", 2.0),
    ]
