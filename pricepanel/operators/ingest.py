"""Ingestion transforms: validation, keep-latest deduplication, the symbol universe.

These turn landed provider rows into the raw bar table: one row per symbol and
bar instant, from the latest landing batch that carried a valid version of it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import asset_class_of, session_date, strip_unicode_space
from pricepanel.operators.dates import as_of_column, utc_date, utc_midnight

PRICE_COLUMNS = ["open", "high", "low", "close"]
RAW_COLUMNS = ["ticker", "asset_class", "bar_time", "open", "high", "low", "close", "volume", "batch_seq"]


def invalid_reason(prices=PRICE_COLUMNS, volume: str = "volume") -> Column:
    """Why a landed row cannot be loaded (NULL or NaN price, NULL volume); NULL if valid."""
    checks = []
    for c in prices:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c} is null")))
        checks.append(F.when(F.isnan(F.col(c)), F.lit(f"{c} is NaN")))
    checks.append(F.when(F.col(volume).isNull(), F.lit(f"{volume} is null")))
    return F.coalesce(*checks)


def with_validation(feed: DataFrame) -> DataFrame:
    """Feed rows with a ``reject_reason`` column (NULL for valid rows)."""
    return feed.withColumn("reject_reason", invalid_reason())


def valid_feed(feed: DataFrame) -> DataFrame:
    """Landed rows that may be loaded."""
    return feed.filter(invalid_reason().isNull())


def quarantine(feed: DataFrame) -> DataFrame:
    """Landed rows that failed validation, with their reason."""
    return with_validation(feed).filter(F.col("reject_reason").isNotNull())


def dedup_latest(
    rows: DataFrame,
    keys=("ticker", "bar_time"),
    version: str = "batch_seq",
    values=("open", "high", "low", "close", "volume"),
) -> DataFrame:
    """One row per key, taken from its highest version.

    Rows equal in key and version are identical, so each value can be picked on
    its own with ``max_by``. The buffers are fixed-width, so Spark runs this as a
    hash aggregate with a map-side partial step: repeats and superseded versions
    of a hot key collapse before the shuffle.
    """
    aggs = [F.max(version).alias(version)] + [F.max_by(v, version).alias(v) for v in values]
    return rows.groupBy(*keys).agg(*aggs)


def raw_bars(feed: DataFrame) -> DataFrame:
    """The raw bar table: valid rows, latest batch per (ticker, bar_time), class from the symbol."""
    latest = dedup_latest(valid_feed(feed))
    return latest.withColumn("asset_class", asset_class_of("ticker")).select(*RAW_COLUMNS)


def latest_session_date(feed: DataFrame):
    """The latest session date among valid landed rows, as a scalar subquery.

    Equal to the latest staged trade date (staging keeps every session date a
    valid row has), but needs only a scan and a global maximum instead of the
    deduplication and staging shuffles.
    """
    return valid_feed(feed).agg(F.max(session_date("bar_time", "ticker"))).scalar()


def classify_symbols(feed: DataFrame) -> DataFrame:
    """Every distinct landed symbol with its asset class (the landed label is ignored)."""
    return feed.select("ticker").distinct().withColumn("asset_class", asset_class_of("ticker"))


def classify_asset(df: DataFrame, symbol: str = "ticker", out: str = "asset_class") -> DataFrame:
    """Add (or replace) the asset-class column computed from the symbol."""
    return df.withColumn(out, asset_class_of(symbol))


def universe(symbol_config: DataFrame) -> DataFrame:
    """Distinct configured symbols: each entry trimmed of Unicode white space, blanks dropped.

    A whole entry is one symbol; case is kept and commas or ';' carry no meaning.
    """
    trimmed = symbol_config.select(strip_unicode_space("entry").alias("ticker"))
    return trimmed.filter(F.length("ticker") > 0).distinct()


def universe_coverage(universe_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Each configured symbol, its number of raw bars and whether it has any."""
    counts = raw.groupBy("ticker").agg(F.count(F.lit(1)).alias("bar_count"))
    joined = universe_df.join(counts, "ticker", "left")
    bar_count = F.coalesce(F.col("bar_count"), F.lit(0)).cast("bigint")
    return joined.select("ticker", bar_count.alias("bar_count"), (bar_count > 0).alias("has_data"))


def normalize_utc(feed: DataFrame, zone, local_col: str = "Date") -> DataFrame:
    """Turn exchange-local wall-clock bar times into UTC instants.

    ``zone`` is a zone name or a Column holding one per row. Offset-bearing input
    (TIMESTAMP) is already an instant and only needs a cast.
    """
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    wall = F.col(local_col).cast("timestamp_ntz")
    return feed.withColumn(local_col, F.convert_timezone(zone_col, F.current_timezone(), wall).cast("timestamp"))


def combine_feeds(feeds_by_symbol: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each symbol's feed with its symbol and class and stack them (repeats kept)."""
    tagged = [
        df.withColumn("ticker", F.lit(sym)).withColumn("asset_class", asset_class_of(F.lit(sym)))
        for sym, df in feeds_by_symbol.items()
    ]
    if not tagged:
        raise ValueError("no feeds to combine")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def history_window(raw: DataFrame, universe_df: DataFrame, as_of=None, years: int = 5) -> DataFrame:
    """Raw bars of configured symbols in [as_of - years, as_of + 1 day), midnights UTC."""
    day = as_of_column(as_of)
    start = utc_midnight(F.add_months(day, -12 * years))
    end = utc_midnight(F.date_add(day, 1))
    in_range = raw.filter((F.col("bar_time") >= start) & (F.col("bar_time") < end))
    return in_range.join(universe_df.select("ticker"), "ticker", "left_semi")


def latest_bar_per_symbol(raw: DataFrame, universe_df: DataFrame, as_of=None) -> DataFrame:
    """Each configured symbol's newest raw bar before midnight UTC after ``as_of``."""
    end = utc_midnight(F.date_add(as_of_column(as_of), 1))
    eligible = raw.filter(F.col("bar_time") < end).join(universe_df.select("ticker"), "ticker", "left_semi")
    values = ["asset_class", "open", "high", "low", "close", "volume", "batch_seq"]
    latest = eligible.groupBy("ticker").agg(
        F.max("bar_time").alias("bar_time"), *[F.max_by(v, "bar_time").alias(v) for v in values]
    )
    return latest.select(*RAW_COLUMNS)


def latest_bars_as_of(raw: DataFrame, universe_df: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Each configured symbol's newest raw bar as of many run dates, in one pass over the bars.

    A bar is the newest one from its own UTC date up to the day before the date of the symbol's
    next bar. Those days are matched with ``run_dates`` (column ``as_of_date``), which has one row
    for a calendar day at most. The result has the raw columns and ``as_of_date``.
    """
    first, last = run_dates.agg(F.min("as_of_date")).scalar(), run_dates.agg(F.max("as_of_date")).scalar()
    configured = raw.join(universe_df.select("ticker"), "ticker", "left_semi")
    next_day = F.lead(utc_date("bar_time")).over(Window.partitionBy("ticker").orderBy("bar_time"))
    spans = configured.select(
        *RAW_COLUMNS,
        F.greatest(utc_date("bar_time"), first).alias("_from"),
        F.least(F.date_sub(next_day, 1), last).alias("_to"),
    )
    days = spans.filter(F.col("_from") <= F.col("_to")).withColumn("as_of_date", F.explode(F.sequence("_from", "_to")))
    return days.join(F.broadcast(run_dates.select("as_of_date")), "as_of_date").select("as_of_date", *RAW_COLUMNS)
