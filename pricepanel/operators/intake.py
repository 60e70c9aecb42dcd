"""Taking in provider responses: exchange-local times become instants, rows get their symbol and class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import asset_class_of
from pricepanel.operators.ingest import valid_feed

RESPONSE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def take_in_responses(responses: DataFrame, universe_df: DataFrame) -> DataFrame:
    """The responses for all configured symbols as one feed, in one pass.

    ``responses`` has the ``symbol`` that was asked for, ``local_time`` as text with its UTC offset
    (``2024-03-10 00:00:00-05:00``) and the price columns. The offset settles the instant, also
    for the hour that a clock change repeats, and whatever the session's time zone is. Repeated
    rows stay repeated and values pass unchanged; responses for other symbols are left out.
    """
    asked = universe_df.select(F.col("ticker").alias("symbol")).distinct()
    return responses.join(asked, "symbol", "left_semi").select(
        F.col("local_time").cast("timestamp").alias("bar_time"),
        *RESPONSE_COLUMNS,
        F.col("symbol").alias("ticker"),
        asset_class_of("symbol").alias("asset_class"),
    )


def unanswered_symbols(responses: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Configured symbols for which the provider sent no row."""
    answered = responses.select(F.col("symbol").alias("ticker")).distinct()
    return universe_df.select("ticker").distinct().join(answered, "ticker", "left_anti")


def intraday_bars(feed: DataFrame, landing: DataFrame) -> DataFrame:
    """Hourly bars from what refreshes on demand saw of running sessions, which the daily tables overwrite.

    Each such refresh is a snapshot: the price at its time, and the volume traded so far in the session.
    The volume of an hour is what its snapshots added to the session's snapshot before, so a symbol's
    hours add up to the last volumes of its sessions. Hours are those of UTC.
    """
    manual = landing.filter(F.col("kind") == "manual").select("batch_seq", "requested_at")
    rows = valid_feed(feed).select("ticker", "bar_time", "batch_seq", "close", "volume")
    seen = rows.join(manual, "batch_seq").distinct()
    session = Window.partitionBy("ticker", "bar_time").orderBy("requested_at", "batch_seq")
    traded = F.col("volume") - F.coalesce(F.lag("volume").over(session), F.lit(0))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    order = F.struct("requested_at", "batch_seq", "bar_time")
    return (
        seen.withColumn("_traded", traded)
        .groupBy("ticker", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min_by("close", order).alias("open_price"),
            F.max("close").alias("high_price"),
            F.min("close").alias("low_price"),
            F.max_by("close", order).alias("close_price"),
            F.sum("_traded").alias("trade_volume"),
        )
    )
