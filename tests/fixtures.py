"""Small hand-built inputs. All prices, symbols and dates here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources import FEED_SCHEMA

UTC = dt.timezone.utc


def local_midnight_utc(day: str, symbol: str) -> dt.datetime:
    """Bar instant as the provider stamps it: local midnight of the session date, in UTC."""
    d = dt.date.fromisoformat(day)
    if symbol.endswith(".NS"):
        return dt.datetime(d.year, d.month, d.day, tzinfo=UTC) - dt.timedelta(hours=5, minutes=30)
    if symbol.endswith("=F"):
        from zoneinfo import ZoneInfo

        return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo("America/New_York")).astimezone(UTC)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def feed_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows from (symbol, session_day, open, high, low, close, volume, batch_seq) tuples."""
    data = [
        (local_midnight_utc(day, sym), o, h, lo, c, v, 0.0, 0.0, sym, None, b)
        for sym, day, o, h, lo, c, v, b in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


# Symbol A.NS, January 2024: open, high, low, close, volume.
A_NS = [
    ("2024-01-01", 100, 101, 99, 100, 1000),
    ("2024-01-02", 103, 111, 102, 110, 800),
    ("2024-01-03", 107, 108, 98, 99, 900),
    ("2024-01-04", 99, 99, 99, 99, 0),
    ("2024-01-05", 98, 99, 87, 88, 1200),
    ("2024-01-08", 89, 112, 89, 110, 1500),
    ("2024-01-09", 110, 122, 109, 121, 700),
]
# Symbol B-USD: same dates except 01-05; open = high = low = close; volume 100.
B_USD_CLOSES = [
    ("2024-01-01", 50),
    ("2024-01-02", 55),
    ("2024-01-03", 60),
    ("2024-01-04", 58),
    ("2024-01-08", 45),
    ("2024-01-09", 40),
]


def hand_worked_feed(spark: SparkSession) -> DataFrame:
    rows = [("A.NS", d, float(o), float(h), float(lo), float(c), v, 1) for d, o, h, lo, c, v in A_NS]
    rows += [("B-USD", d, float(c), float(c), float(c), float(c), 100, 1) for d, c in B_USD_CLOSES]
    return feed_rows(spark, rows)
