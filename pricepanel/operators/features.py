"""Staged bars and the shared per-bar features every mart builds on.

All per-symbol windows use one partitioning (symbol) and one order (date), so
staging plus any chain of these features costs a single shuffle by symbol. A
symbol contributes one row per session, so even the busiest symbol's partition
holds only its daily history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import (
    by_symbol,
    direction_of,
    running,
    safe_ratio,
    session_date,
    trailing,
)
from pricepanel.operators.comoments import correlation, pair_moments

BAR_COLUMNS = [
    "ticker_symbol",
    "asset_class",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "trade_volume",
]


def stage_prices(raw: DataFrame, grain: str = "session") -> DataFrame:
    """One bar per symbol and session date, from the raw bar table.

    ``grain="session"`` dates each bar in its exchange's zone (Kolkata for
    ``.NS``, New York for ``=F``, UTC otherwise), so markets line up on the same
    calendar day. ``grain="utc"`` dates the instant in UTC instead. When two raw
    bars of a symbol fall on one date the later instant is kept; that pick runs
    as a window on the same shuffle and sort the downstream windows reuse.
    """
    if grain == "session":
        day = session_date("bar_time", "ticker")
    elif grain == "utc":
        day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("bar_time").cast("timestamp_ntz")))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    staged = raw.select(
        F.col("ticker").alias("ticker_symbol"),
        F.col("asset_class"),
        day.alias("trade_date"),
        F.col("bar_time"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        F.col("volume").alias("trade_volume"),
    )
    w = Window.partitionBy("ticker_symbol").orderBy("trade_date", "bar_time")
    last_of_day = F.coalesce(F.lead("trade_date").over(w) != F.col("trade_date"), F.lit(True))
    return staged.withColumn("_last", last_of_day).filter("_last").select(*BAR_COLUMNS)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Previous close, daily return, intraday range and opening gap on every bar.

    The previous bar is the symbol's preceding one however far back; ratios are
    NULL when their divisor is NULL or zero.
    """
    prev_close = F.lag("close_price").over(by_symbol())
    out = bars.select(*BAR_COLUMNS).withColumn("prev_close", prev_close)
    return out.select(
        *BAR_COLUMNS,
        "prev_close",
        safe_ratio(F.col("close_price") - F.col("prev_close"), "prev_close").alias("daily_return"),
        safe_ratio(F.col("high_price") - F.col("low_price"), "open_price").alias("range_pct"),
        safe_ratio(F.col("open_price") - F.col("prev_close"), "prev_close").alias("gap_pct"),
    )


def rolling_features(returns: DataFrame) -> DataFrame:
    """Trailing means of close (7, 30 bars), volume (10, 60), range (30) and 30-bar volatility.

    Frames count bars and are partial near a symbol's start.
    """
    return returns.select(
        "ticker_symbol",
        "asset_class",
        "trade_date",
        "close_price",
        "trade_volume",
        "daily_return",
        F.avg("close_price").over(trailing(7)).alias("avg_close_7d"),
        F.avg("close_price").over(trailing(30)).alias("avg_close_30d"),
        F.avg("trade_volume").over(trailing(10)).alias("avg_volume_10d"),
        F.avg("trade_volume").over(trailing(60)).alias("avg_volume_60d"),
        F.stddev_samp("daily_return").over(trailing(30)).alias("volatility_30d"),
        F.avg("range_pct").over(trailing(30)).alias("avg_range_pct_30d"),
    )


def rolling_peak_and_base(bars: DataFrame, window_bars: int = 365) -> DataFrame:
    """Highest close of the last ``window_bars`` bars and the symbol's first close."""
    return bars.select(
        "trade_date",
        "ticker_symbol",
        "asset_class",
        "close_price",
        F.max("close_price").over(trailing(window_bars)).alias("rolling_max_365d"),
        F.first("close_price").over(running()).alias("first_close_price"),
    )


def running_drawdown(bars: DataFrame) -> DataFrame:
    """Running peak close and the fractional drawdown from it (NULL at a zero peak)."""
    out = bars.select(
        "ticker_symbol",
        "asset_class",
        "trade_date",
        "close_price",
        F.max("close_price").over(running()).alias("running_peak"),
    )
    return out.withColumn(
        "drawdown_pct", safe_ratio(F.col("close_price") - F.col("running_peak"), "running_peak")
    )


def gold_silver_daily(bars: DataFrame, gold: str = "GC=F", silver: str = "SI=F") -> DataFrame:
    """Gold and silver closes and their ratio on dates where both have a bar."""
    g = bars.filter(F.col("ticker_symbol") == gold).select("trade_date", F.col("close_price").alias("gold_close"))
    s = bars.filter(F.col("ticker_symbol") == silver).select(
        "trade_date", F.col("close_price").alias("silver_close")
    )
    both = g.join(s, "trade_date", "inner")
    return both.select(
        "trade_date", "gold_close", "silver_close", safe_ratio("gold_close", "silver_close").alias("gold_silver_ratio")
    )


def market_daily(returns: DataFrame) -> DataFrame:
    """Per date: bars, advancers, decliners, total volume and mean return of the whole market."""
    return returns.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("tickers_count"),
        F.count_if(F.col("daily_return") > 0).alias("up_count"),
        F.count_if(F.col("daily_return") < 0).alias("down_count"),
        F.sum("trade_volume").cast("bigint").alias("total_volume"),
        F.avg("daily_return").alias("avg_return"),
    )


def pair_correlations(returns: DataFrame, min_overlap: int = 0, blocks: int | Column | None = None) -> DataFrame:
    """Pearson correlation of same-date returns for every unordered symbol pair (``ticker_a < ticker_b``).

    ``days_overlap`` counts shared dates even where a return is NULL; the
    correlation uses dates where both are non-NULL. Computed from blocked
    co-moments (see :mod:`pricepanel.operators.comoments`), never by emitting
    every pair for every date.
    """
    m = pair_moments(returns, "ticker_symbol", "trade_date", "daily_return", symmetric=True, blocks=blocks)
    out = m.select(
        F.col("a").alias("ticker_a"),
        F.col("b").alias("ticker_b"),
        correlation().alias("correlation"),
        F.col("overlap").alias("days_overlap"),
    )
    if min_overlap > 0:
        out = out.filter(F.col("days_overlap") >= min_overlap)
    return out


def streaks(returns: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rising (1) or falling (-1) bars per symbol.

    A flat or NULL return has direction 0: it ends a run and belongs to none.
    Calendar gaps do not end a run. The run id is a running count of direction
    changes, so the grouping stays on the symbol partitioning.
    """
    w = by_symbol()
    dirs = returns.select(
        "ticker_symbol", "asset_class", "trade_date", direction_of("daily_return").alias("direction")
    )
    changed = F.coalesce(F.lag("direction").over(w) != F.col("direction"), F.lit(True))
    marked = dirs.withColumn("_change", changed.cast("int"))
    runs = marked.withColumn("_run", F.sum("_change").over(running()))
    moving = runs.filter(F.col("direction") != 0)
    return moving.groupBy("ticker_symbol", "asset_class", "_run", "direction").agg(
        F.min("trade_date").alias("streak_start"),
        F.max("trade_date").alias("streak_end"),
        F.count(F.lit(1)).alias("streak_length"),
    ).select("ticker_symbol", "asset_class", "direction", "streak_start", "streak_end", "streak_length")


def ticker_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: date span, bar count, extreme high and low, and the last close."""
    return bars.groupBy("ticker_symbol", "asset_class").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_tracked"),
        F.max("high_price").alias("all_time_high"),
        F.min("low_price").alias("all_time_low"),
        F.max_by("close_price", "trade_date").alias("last_close"),
    )
