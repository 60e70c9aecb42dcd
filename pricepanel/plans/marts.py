"""Materialise every analytic mart as a stored table, with a manifest of row counts.

The features many marts share (staged bars, returns, rolling features,
drawdowns, peaks, summary, pair correlations, streaks, market summary) are marts
themselves. Each is written once and read back by the others, so it is computed once,
a lost executor costs a re-read instead of a recomputation, and every mart
starts from a short plan. Those with a symbol's bars are stored in buckets of symbols,
so that the marts built on them don't shuffle the bars again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from pricepanel import operators as op
from pricepanel.operators.common import latest_trade_date


# Shared inputs with one row per bar.
BY_SYMBOL = {"staged_prices", "daily_returns", "rolling_features", "rolling_peak_and_base", "running_drawdown"}


class MartInputs:
    """Shared inputs, each written once and read back.

    An input whose mart is among ``chosen`` is that mart's table; others go to ``<out>/_shared``,
    so that marts nobody asked for keep their last build.
    """

    def __init__(self, bars: DataFrame, out_path: str, as_of=None, chosen: Iterable[str] = ()):
        self.spark: SparkSession = bars.sparkSession
        self.out = out_path.rstrip("/")
        self.chosen = set(chosen)
        self._cache: dict[str, DataFrame] = {}
        self._cache["staged_prices"] = self._store("staged_prices", bars)
        self.as_of = latest_trade_date(self.bars) if as_of == "latest" else as_of

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.out}/{name}" if name in self.chosen else f"{self.out}/_shared/{name}"
        if name not in BY_SYMBOL:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        # Only a table of the catalog knows its buckets. What is read from it stays so without the entry.
        entry = f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.write.format("parquet").mode("overwrite").option("path", path)
        writer.bucketBy(buckets, "ticker_symbol").sortBy("ticker_symbol", "trade_date").saveAsTable(entry)
        stored = self.spark.table(entry)
        self.spark.sql(f"DROP TABLE {entry}")
        return stored

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._store(name, build())
        return self._cache[name]

    def is_written(self, mart: str) -> bool:
        """Whether the mart's table was written as a shared input of this run."""
        return mart in self.chosen and mart in self._cache

    @property
    def bars(self) -> DataFrame:
        return self._cache["staged_prices"]

    @property
    def returns(self) -> DataFrame:
        return self._get("daily_returns", lambda: op.daily_returns(self.bars))

    @property
    def features(self) -> DataFrame:
        return self._get("rolling_features", lambda: op.rolling_features(self.returns))

    @property
    def peaks(self) -> DataFrame:
        return self._get("rolling_peak_and_base", lambda: op.rolling_peak_and_base(self.bars))

    @property
    def drawdown(self) -> DataFrame:
        return self._get("running_drawdown", lambda: op.running_drawdown(self.bars))

    @property
    def summary(self) -> DataFrame:
        return self._get("ticker_summary", lambda: op.ticker_summary(self.bars))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pair_correlations", lambda: op.pair_correlations(self.returns))

    @property
    def streaks(self) -> DataFrame:
        return self._get("streaks", lambda: op.streaks(self.returns))

    @property
    def market(self) -> DataFrame:
        return self._get("market_daily", lambda: op.market_daily(self.returns))

    @property
    def gold_silver(self) -> DataFrame:
        return self._get("gold_silver_daily", lambda: op.gold_silver_daily(self.bars))


# Every analytic mart, by name, built from the shared inputs with default parameters.
MARTS: dict[str, Callable[[MartInputs], DataFrame]] = {
    "staged_prices": lambda m: m.bars,
    "daily_returns": lambda m: m.returns,
    "rolling_features": lambda m: m.features,
    "rolling_peak_and_base": lambda m: m.peaks,
    "running_drawdown": lambda m: m.drawdown,
    "gold_silver_daily": lambda m: m.gold_silver,
    "market_daily": lambda m: m.market,
    "pair_correlations": lambda m: m.pairs,
    "streaks": lambda m: m.streaks,
    "ticker_summary": lambda m: m.summary,
    "asset_comparison": lambda m: op.asset_comparison(m.peaks),
    "rolling_drawdown": lambda m: op.rolling_drawdown(m.peaks),
    "gold_silver_ratio": lambda m: op.gold_silver_ratio(m.gold_silver),
    "sector_rotation": lambda m: op.sector_rotation(m.bars),
    "latest_close": lambda m: op.latest_close(m.summary),
    "missing_days": lambda m: op.missing_days(m.bars),
    "ticker_date_summary": lambda m: op.ticker_date_summary(m.summary),
    "tickers_per_asset_class": lambda m: op.tickers_per_asset_class(m.summary),
    "zero_volume_days": lambda m: op.zero_volume_days(m.bars),
    "avg_return_by_asset_class": lambda m: op.avg_return_by_asset_class(m.returns),
    "best_day": lambda m: op.best_day(m.returns),
    "worst_day": lambda m: op.worst_day(m.returns),
    "cumulative_return": lambda m: op.cumulative_return(m.bars),
    "up_streaks": lambda m: op.up_streaks(m.streaks),
    "down_streaks": lambda m: op.down_streaks(m.streaks),
    "monthly_return_by_asset_class": lambda m: op.monthly_return_by_asset_class(m.returns),
    "top_gainers_30d": lambda m: op.top_gainers_30d(m.bars),
    "top_losers_7d": lambda m: op.top_losers_7d(m.bars),
    "ytd_return": lambda m: op.ytd_return(m.bars),
    "high_52wk": lambda m: op.high_52wk(m.bars, as_of=m.as_of),
    "low_52wk": lambda m: op.low_52wk(m.bars, as_of=m.as_of),
    "above_30d_avg": lambda m: op.above_30d_avg(m.features),
    "golden_cross": lambda m: op.golden_cross(m.features),
    "death_cross": lambda m: op.death_cross(m.features),
    "gap_up": lambda m: op.gap_up(m.returns),
    "gap_down": lambda m: op.gap_down(m.returns),
    "market_wide_volume_spike": lambda m: op.market_wide_volume_spike(m.market),
    "moving_averages": lambda m: op.moving_averages(m.features),
    "volume_unusual": lambda m: op.volume_unusual(m.features),
    "choppiness": lambda m: op.choppiness(m.returns),
    "drawdown_recovery": lambda m: op.drawdown_recovery(m.drawdown),
    "drawdown_episodes": lambda m: op.drawdown_episodes(m.drawdown),
    "largest_intraday_swing": lambda m: op.largest_intraday_swing(m.returns),
    "max_drawdown": lambda m: op.max_drawdown(m.drawdown),
    "most_volatile": lambda m: op.most_volatile(m.returns),
    "near_all_time_high_low": lambda m: op.near_all_time_high_low(m.summary),
    "return_to_risk_ratio": lambda m: op.return_to_risk_ratio(m.returns),
    "risk_by_asset_class": lambda m: op.risk_by_asset_class(m.returns),
    "rolling_volatility_30d": lambda m: op.rolling_volatility_30d(m.features),
    "asset_class_index": lambda m: op.asset_class_index(m.returns),
    "asset_class_perf_6m": lambda m: op.asset_class_perf_6m(m.bars),
    "consistent_growth": lambda m: op.consistent_growth(m.returns),
    "correlated_pairs": lambda m: op.correlated_pairs(m.pairs),
    "inverse_pairs": lambda m: op.inverse_pairs(m.pairs),
    "crypto_selloff_reaction": lambda m: op.crypto_selloff_reaction(m.returns),
    "equal_weight_portfolio": lambda m: op.equal_weight_portfolio(m.bars),
    "market_breadth": lambda m: op.market_breadth(m.market),
    "risk_adjusted_return_quarter": lambda m: op.risk_adjusted_return_quarter(m.returns, as_of=m.as_of),
    "symbol_beta": lambda m: op.symbol_beta(m.returns),
    "ticker_beats_asset_class": lambda m: op.ticker_beats_asset_class(m.returns, as_of=m.as_of),
    "lead_lag": lambda m: op.lead_lag(m.returns),
    "low_vol_steady_growth_picks": lambda m: op.low_vol_steady_growth_picks(m.returns),
    "price_volume_divergence": lambda m: op.price_volume_divergence(m.returns),
    "risk_averse_avoid_asset_class": lambda m: op.risk_averse_avoid_asset_class(m.returns),
    "worst_day_recovery": lambda m: op.worst_day_recovery(m.returns),
}


def materialize_marts(bars: DataFrame, out_path: str, names: Iterable[str] | None = None, as_of=None) -> DataFrame:
    """Write the chosen marts (default all) as tables under ``out_path/<mart>``, replacing earlier builds.

    ``as_of`` is the run date of the marts that take one; ``"latest"`` means the
    latest session date in the bars.

    Each written table is also registered as a temporary view under its name.
    Returns the manifest ``mart, row_count`` (counts of the stored tables).
    """
    spark = bars.sparkSession
    chosen = list(MARTS) if names is None else list(names)
    unknown = [n for n in chosen if n not in MARTS]
    if unknown:
        raise ValueError(f"unknown marts: {unknown}")
    inputs = MartInputs(bars, out_path, as_of, chosen)
    counts = []
    for name in chosen:
        path = f"{inputs.out}/{name}"
        mart = MARTS[name](inputs)
        if not inputs.is_written(name):
            mart.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        counts.append((name, stored.count()))
    manifest = spark.createDataFrame(counts, "mart string, row_count bigint")
    manifest.write.mode("overwrite").parquet(f"{inputs.out}/_manifest")
    return spark.read.parquet(f"{inputs.out}/_manifest")
