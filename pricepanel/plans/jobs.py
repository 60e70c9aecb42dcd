"""Runnable jobs: each takes a session and the folder holding the landed tables.

The folder holds ``feed_bars``, ``symbol_config``, ``landing_batches`` and
``api_requests`` as ``<name>.parquet``. Each job reads what it needs with a
declared schema and returns a lazy DataFrame; nothing runs until the caller
acts on it. Jobs with a run date use the latest session date in the data, so
a rerun over the same landed files returns the same rows.

Jobs that write (loading, landing, refresh, marts) put their output in a new
folder under the cluster's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back. The loading jobs take a ``store`` instead: the folder
of a lasting raw table, which the next run continues.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel import operators as op
from pricepanel import streaming
from pricepanel.operators.comoments import block_count
from pricepanel.operators.dates import utc_date
from pricepanel.operators.ingest import RAW_COLUMNS
from pricepanel.plans import storage
from pricepanel.plans.marts import materialize_marts as _materialize
from pricepanel.session import run_folder
from pricepanel.sources import read_api_requests, read_feed, read_landing_batches, read_symbol_config, table_path


# -- inputs -----------------------------------------------------------------


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed provider rows, read with the declared feed schema."""
    return read_feed(spark, table_path(data_dir, "feed_bars"))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bar table: valid rows, latest batch per (ticker, bar_time), class from the symbol."""
    return op.raw_bars(feed(spark, data_dir))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and session date, from the raw bar table."""
    return op.stage_prices(raw(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous close, daily return, intraday range and opening gap on every bar."""
    return op.daily_returns(bars(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of close (7, 30 bars), volume (10, 60), range (30) and 30-bar volatility."""
    return op.rolling_features(returns(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: date span, bar count, extreme high and low, and the last close."""
    return op.ticker_summary(bars(spark, data_dir))


def peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest close of the last ``window_bars`` bars and the symbol's first close."""
    return op.rolling_peak_and_base(bars(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak close and the fractional drawdown from it (NULL at a zero peak)."""
    return op.running_drawdown(bars(spark, data_dir))


def lookup_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Percent drawdown of each close from its 365-bar high; the table the lookups read.

    With a ``store`` it is the table that ``streaming_rolling_drawdown`` keeps there.
    """
    if store:
        return streaming.current_rolling_drawdown(spark, f"{store}/drawdown")
    return op.rolling_drawdown(peaks(spark, data_dir))


def configured_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct configured symbols: each entry trimmed of Unicode white space, blanks dropped."""
    return op.universe(read_symbol_config(spark, table_path(data_dir, "symbol_config")))


def symbol_blocks(spark: SparkSession, data_dir: str):
    """Block count for the pair computations, from a one-column scan of the landed symbols."""
    return block_count(feed(spark, data_dir), "ticker")


def run_date(spark: SparkSession, data_dir: str):
    """The run date of the data-driven jobs: the latest session date among the landed bars."""
    return op.latest_session_date(feed(spark, data_dir))


# -- ingestion and audits ---------------------------------------------------


def classify_symbols(spark, data_dir):
    """Every distinct landed symbol with its asset class (the landed label is ignored)."""
    return op.classify_symbols(feed(spark, data_dir))


def universe_coverage(spark, data_dir):
    """Each configured symbol, its number of raw bars and whether it has any."""
    return op.universe_coverage(configured_universe(spark, data_dir), raw(spark, data_dir))


def staged_prices(spark, data_dir):
    """One bar per symbol and session date, from the raw bar table."""
    return bars(spark, data_dir)


def quarantined_rows(spark, data_dir):
    """Landed rows that fail validation, with the reason; they take no part in the load."""
    return op.quarantine(feed(spark, data_dir))


def restatement_audit(spark, data_dir):
    """Bars landed in more than one distinct (open, high, low, close, volume), with first and final values."""
    return op.restatement_audit(feed(spark, data_dir))


def batch_reconciliation(spark, data_dir):
    """Per requested landing: rows landed, rows rejected and raw keys whose kept version it supplies."""
    landing = read_landing_batches(spark, table_path(data_dir, "landing_batches"))
    return op.batch_reconciliation(landing, feed(spark, data_dir), raw(spark, data_dir))


def intraday_bars(spark, data_dir):
    """Hourly bars from what refreshes on demand saw of running sessions."""
    return op.intraday_bars(feed(spark, data_dir), read_landing_batches(spark, table_path(data_dir, "landing_batches")))


def daily_run_gaps(spark, data_dir):
    """Run dates between the first and last scheduled daily run with no landed daily batch."""
    return op.daily_run_gaps(read_landing_batches(spark, table_path(data_dir, "landing_batches")))


def feed_quality_report(spark, data_dir):
    """Per symbol: rows landed, exact repeats, invalid rows, suspicious valid rows and restated keys."""
    f = feed(spark, data_dir)
    return op.feed_quality_report(f, op.restatement_audit(f))


def late_arrival_profile(spark, data_dir):
    """Per landing kind: rows, rows landed more than ``late_days`` days after their session, and the maximum delay."""
    landing = read_landing_batches(spark, table_path(data_dir, "landing_batches"))
    return op.late_arrival_profile(feed(spark, data_dir), landing)


def bar_version_history(spark, data_dir):
    """Every version of every bar, with the batches and times between which it was the current one."""
    landing = read_landing_batches(spark, table_path(data_dir, "landing_batches"))
    return op.bar_version_history(feed(spark, data_dir), landing)


# -- shared features ----------------------------------------------------------


def daily_returns(spark, data_dir):
    """Previous close, daily return, intraday range and opening gap on every bar."""
    return returns(spark, data_dir)


def rolling_features(spark, data_dir):
    """Trailing means of close (7, 30 bars), volume (10, 60), range (30) and 30-bar volatility."""
    return features(spark, data_dir)


def rolling_peak_and_base(spark, data_dir):
    """Highest close of the last ``window_bars`` bars and the symbol's first close."""
    return peaks(spark, data_dir)


def running_drawdown(spark, data_dir):
    """Running peak close and the fractional drawdown from it (NULL at a zero peak)."""
    return drawdown(spark, data_dir)


def gold_silver_daily(spark, data_dir):
    """Gold and silver closes and their ratio on dates where both have a bar."""
    return op.gold_silver_daily(bars(spark, data_dir))


def market_daily(spark, data_dir):
    """Per date: bars, advancers, decliners, total volume and mean return of the whole market."""
    return op.market_daily(returns(spark, data_dir))


def pair_correlations(spark, data_dir):
    """Pearson correlation of same-date returns for every unordered symbol pair (``ticker_a < ticker_b``)."""
    return op.pair_correlations(returns(spark, data_dir), blocks=symbol_blocks(spark, data_dir))


def streaks(spark, data_dir):
    """Maximal runs of consecutive rising (1) or falling (-1) bars per symbol."""
    return op.streaks(returns(spark, data_dir))


def ticker_summary(spark, data_dir):
    """Per symbol: date span, bar count, extreme high and low, and the last close."""
    return summary(spark, data_dir)


# -- cross-asset --------------------------------------------------------------


def asset_comparison(spark, data_dir):
    """Every close rebased to 100 at the symbol's first bar."""
    return op.asset_comparison(peaks(spark, data_dir))


def rolling_drawdown(spark, data_dir):
    """Percent drawdown of each close from its 365-bar high; the table the lookups read."""
    return lookup_table(spark, data_dir)


def gold_silver_ratio(spark, data_dir):
    """Gold/silver ratio with its trailing mean and sample deviation over 365 rows."""
    return op.gold_silver_ratio(op.gold_silver_daily(bars(spark, data_dir)))


def sector_rotation(spark, data_dir):
    """Weekly (Sunday-start) mean close per class and its percent change from the previous observed week."""
    return op.sector_rotation(bars(spark, data_dir))


# -- data quality -------------------------------------------------------------


def latest_close(spark, data_dir):
    """Each symbol's most recent close and its date."""
    return op.latest_close(summary(spark, data_dir))


def missing_days(spark, data_dir):
    """(symbol, date) pairs in the last ``days`` days where some market traded but the symbol has no bar."""
    return op.missing_days(bars(spark, data_dir), max_date=run_date(spark, data_dir))


def ticker_date_summary(spark, data_dir):
    """History coverage per symbol."""
    return op.ticker_date_summary(summary(spark, data_dir))


def tickers_per_asset_class(spark, data_dir):
    """Exact number of distinct symbols per asset class."""
    return op.tickers_per_asset_class(summary(spark, data_dir))


def zero_volume_days(spark, data_dir):
    """Zero-volume bars on dates when at least one bar of any symbol had positive volume."""
    return op.zero_volume_days(bars(spark, data_dir))


def price_spikes(spark, data_dir):
    """Closes that jump far away and come straight back, which are probably data errors."""
    return op.price_spikes(returns(spark, data_dir))


# -- returns ------------------------------------------------------------------


def avg_return_by_asset_class(spark, data_dir):
    """Pooled mean and sample deviation of daily returns per asset class."""
    return op.avg_return_by_asset_class(returns(spark, data_dir))


def best_day(spark, data_dir):
    """The single bar with the highest daily return; ties to the lower symbol, then the earlier date."""
    return op.best_day(returns(spark, data_dir))


def worst_day(spark, data_dir):
    """The single bar with the lowest daily return; ties to the lower symbol, then the earlier date."""
    return op.worst_day(returns(spark, data_dir))


def cumulative_return(spark, data_dir):
    """Return over each symbol's whole history, first close to last close."""
    return op.cumulative_return(bars(spark, data_dir))


def up_streaks(spark, data_dir):
    """Rising runs of at least ``min_length`` consecutive bars."""
    return op.up_streaks(op.streaks(returns(spark, data_dir)))


def down_streaks(spark, data_dir):
    """Falling runs of at least ``min_length`` consecutive bars."""
    return op.down_streaks(op.streaks(returns(spark, data_dir)))


def monthly_return_by_asset_class(spark, data_dir):
    """Mean daily return per class and calendar month (not compounded)."""
    return op.monthly_return_by_asset_class(returns(spark, data_dir))


def top_gainers_30d(spark, data_dir):
    """The k symbols with the highest return over the last ``days`` days of data."""
    return op.top_gainers_30d(bars(spark, data_dir), max_date=run_date(spark, data_dir))


def top_losers_7d(spark, data_dir):
    """The k symbols with the lowest return over the last ``days`` days of data."""
    return op.top_losers_7d(bars(spark, data_dir), max_date=run_date(spark, data_dir))


def ytd_return(spark, data_dir):
    """Year-to-date return of every symbol (from 1 January of the data's latest year) and its rank."""
    return op.ytd_return(bars(spark, data_dir), max_date=run_date(spark, data_dir))


# -- technical ----------------------------------------------------------------


def high_52wk(spark, data_dir):
    """Recent bars that closed at their 252-bar high."""
    return op.high_52wk(bars(spark, data_dir), as_of=run_date(spark, data_dir))


def low_52wk(spark, data_dir):
    """Recent bars that closed at their 252-bar low."""
    return op.low_52wk(bars(spark, data_dir), as_of=run_date(spark, data_dir))


def above_30d_avg(spark, data_dir):
    """Per symbol, the latest bar that closed above its 30-bar mean (not necessarily its last bar)."""
    return op.above_30d_avg(features(spark, data_dir))


def golden_cross(spark, data_dir):
    """Bars where the 7-bar mean close crosses above the 30-bar mean."""
    return op.golden_cross(features(spark, data_dir))


def death_cross(spark, data_dir):
    """Bars where the 7-bar mean close crosses below the 30-bar mean."""
    return op.death_cross(features(spark, data_dir))


def gap_up(spark, data_dir):
    """Bars that opened more than ``threshold`` above the previous close."""
    return op.gap_up(returns(spark, data_dir))


def gap_down(spark, data_dir):
    """Bars that opened more than ``threshold`` below the previous close."""
    return op.gap_down(returns(spark, data_dir))


def market_wide_volume_spike(spark, data_dir):
    """The k dates with the largest total market volume; ties to the earlier date."""
    return op.market_wide_volume_spike(op.market_daily(returns(spark, data_dir)))


def moving_averages(spark, data_dir):
    """Every bar with its 7-bar and 30-bar mean close."""
    return op.moving_averages(features(spark, data_dir))


def volume_unusual(spark, data_dir):
    """On each symbol's last bar, 10-bar mean volume over 60-bar mean volume."""
    return op.volume_unusual(features(spark, data_dir))


# -- volatility and risk ------------------------------------------------------


def choppiness(spark, data_dir):
    """How often each symbol's direction (1, 0, -1) changes between consecutive bars."""
    return op.choppiness(returns(spark, data_dir))


def drawdown_recovery(spark, data_dir):
    """Each symbol's deepest drawdown, when the close regained the peak at that trough, and the days taken."""
    return op.drawdown_recovery(drawdown(spark, data_dir))


def drawdown_episodes(spark, data_dir):
    """Every drawdown episode of every symbol: peak, trough, depth, recovery and time under water."""
    return op.drawdown_episodes(drawdown(spark, data_dir))


def largest_intraday_swing(spark, data_dir):
    """The single bar with the largest range relative to its open."""
    return op.largest_intraday_swing(returns(spark, data_dir))


def max_drawdown(spark, data_dir):
    """Deepest fractional drawdown from the running peak per symbol."""
    return op.max_drawdown(drawdown(spark, data_dir))


def most_volatile(spark, data_dir):
    """The k symbols with the largest return volatility, NULL last, ties to the lower symbol."""
    return op.most_volatile(returns(spark, data_dir))


def near_all_time_high_low(spark, data_dir):
    """How far each last close sits from the symbol's extreme high and low, as fractions."""
    return op.near_all_time_high_low(summary(spark, data_dir))


def return_to_risk_ratio(spark, data_dir):
    """Mean daily return per unit of return volatility (not annualised, no risk-free rate)."""
    return op.return_to_risk_ratio(returns(spark, data_dir))


def risk_by_asset_class(spark, data_dir):
    """Unweighted mean of per-symbol volatilities within each class (not a pooled figure)."""
    return op.risk_by_asset_class(returns(spark, data_dir))


def rolling_volatility_30d(spark, data_dir):
    """Every bar with its trailing 30-bar return volatility."""
    return op.rolling_volatility_30d(features(spark, data_dir))


def tail_risk(spark, data_dir):
    """Historical value at risk and expected shortfall per symbol and per class basket."""
    return op.tail_risk(returns(spark, data_dir))


def crossover_backtest(spark, data_dir):
    """What trading each symbol on golden and death crosses earned, against holding it."""
    return op.crossover_backtest(features(spark, data_dir))


def momentum_backtest(spark, data_dir):
    """What holding each month's strongest recent performers earned, against holding the whole market."""
    return op.momentum_backtest(bars(spark, data_dir), max_date=run_date(spark, data_dir))


# -- portfolio ----------------------------------------------------------------


def asset_class_index(spark, data_dir):
    """Equal-weight index per class, rebalanced daily and compounded from 1."""
    return op.asset_class_index(returns(spark, data_dir))


def asset_class_perf_6m(spark, data_dir):
    """Mean per-symbol return over the last ``months`` calendar months of data, per class."""
    return op.asset_class_perf_6m(bars(spark, data_dir), max_date=run_date(spark, data_dir))


def consistent_growth(spark, data_dir):
    """Positive months, all months and the population deviation of monthly mean returns per symbol."""
    return op.consistent_growth(returns(spark, data_dir))


def correlated_pairs(spark, data_dir):
    """The k symbol pairs with the highest return correlation."""
    return op.correlated_pairs(op.pair_correlations(returns(spark, data_dir), blocks=symbol_blocks(spark, data_dir)))


def inverse_pairs(spark, data_dir):
    """The k symbol pairs with the lowest return correlation."""
    return op.inverse_pairs(op.pair_correlations(returns(spark, data_dir), blocks=symbol_blocks(spark, data_dir)))


def correlation_tree(spark, data_dir):
    """The strongest pair correlations that connect all symbols without a ring."""
    return op.correlation_tree(op.pair_correlations(returns(spark, data_dir), blocks=symbol_blocks(spark, data_dir)))


def crypto_selloff_reaction(spark, data_dir):
    """On dates when the trigger class's mean return is below ``threshold``, every other class's mean."""
    return op.crypto_selloff_reaction(returns(spark, data_dir))


def equal_weight_portfolio(spark, data_dir):
    """Value per unit invested of equal money in every symbol, each bought at its first close."""
    return op.equal_weight_portfolio(bars(spark, data_dir))


def minimum_risk_portfolio(spark, data_dir):
    """The split of money over all traded symbols whose value fluctuated least over the last 365 days."""
    return op.minimum_risk_portfolio(returns(spark, data_dir), max_date=run_date(spark, data_dir))


def market_breadth(spark, data_dir):
    """Share of bars advancing and declining on each date."""
    return op.market_breadth(op.market_daily(returns(spark, data_dir)))


def risk_adjusted_return_quarter(spark, data_dir):
    """Pooled mean over sample deviation per class for bars since ``as_of`` minus ``months`` months."""
    return op.risk_adjusted_return_quarter(returns(spark, data_dir), as_of=run_date(spark, data_dir))


def symbol_beta(spark, data_dir):
    """Each symbol's beta and correlation to its asset class's equal-weight daily return."""
    return op.symbol_beta(returns(spark, data_dir))


def ticker_beats_asset_class(spark, data_dir):
    """Symbols whose mean return since 1 January of ``as_of``'s year beats their class's pooled mean."""
    return op.ticker_beats_asset_class(returns(spark, data_dir), as_of=run_date(spark, data_dir))


# -- advanced screens ---------------------------------------------------------


def lead_lag(spark, data_dir):
    """Correlation of each leader's return with each follower's return ``offset`` bars later."""
    return op.lead_lag(returns(spark, data_dir), blocks=symbol_blocks(spark, data_dir))


def low_vol_steady_growth_picks(spark, data_dir):
    """Among symbols with a positive mean return, the k with the lowest population deviation."""
    return op.low_vol_steady_growth_picks(returns(spark, data_dir))


def price_volume_divergence(spark, data_dir):
    """Rising bars traded on strictly lower volume than the symbol's previous bar."""
    return op.price_volume_divergence(returns(spark, data_dir))


def risk_averse_avoid_asset_class(spark, data_dir):
    """Per class over the last ``days`` days: pooled population deviation of returns and the worst drawdown."""
    return op.risk_averse_avoid_asset_class(returns(spark, data_dir), max_date=run_date(spark, data_dir))


def worst_day_recovery(spark, data_dir):
    """Each symbol's worst daily drop, when the close regained the pre-drop close, and the days taken."""
    return op.worst_day_recovery(returns(spark, data_dir))


# -- lookups and overviews ----------------------------------------------------

# A typed compare list as a user might send it: mixed case, stray spaces, an
# empty item and a repeat.
DEFAULT_COMPARE_TEXT = " gc=f, Si=F ,hg=f,,GC=F "
DEFAULT_SNAPSHOT_SYMBOL = "GC=F"


def compare_tickers(
    spark, data_dir, symbols: str = DEFAULT_COMPARE_TEXT, per_symbol: bool = False, store: str | None = None
):
    """Newest drawdown rows for a typed list of symbols."""
    return op.compare_tickers(lookup_table(spark, data_dir, store), symbols, per_symbol)


def ticker_history(spark, data_dir, symbol: str = DEFAULT_SNAPSHOT_SYMBOL, days: int = 90):
    """One symbol's drawdown rows over the last ``days`` days of data."""
    since = F.date_sub(run_date(spark, data_dir), days)
    return op.ticker_history(lookup_table(spark, data_dir), symbol, start=since)


def ticker_snapshot(spark, data_dir, symbol: str = DEFAULT_SNAPSHOT_SYMBOL, store: str | None = None):
    """The newest drawdown row of one symbol, matched exactly; no row for an unknown symbol."""
    return op.ticker_snapshot(lookup_table(spark, data_dir, store), symbol)


def lookup_demand(spark, data_dir):
    """Requests, callers and latest request per requested symbol, and whether it has bars or is configured."""
    requests = read_api_requests(spark, table_path(data_dir, "api_requests"))
    return op.lookup_demand(requests, configured_universe(spark, data_dir), op.valid_feed(feed(spark, data_dir)))


def prices_when_asked(spark, data_dir):
    """The price held for each requested symbol when the request came, its age, and whether it was corrected later."""
    requests = read_api_requests(spark, table_path(data_dir, "api_requests"))
    landing = read_landing_batches(spark, table_path(data_dir, "landing_batches"))
    return op.prices_when_asked(requests, feed(spark, data_dir), landing, bars(spark, data_dir))


def lookup_request_answers(spark, data_dir):
    """Answer every logged compare and summary request in one batch."""
    requests = read_api_requests(spark, table_path(data_dir, "api_requests"))
    return op.lookup_request_answers(requests, lookup_table(spark, data_dir))


def summary_rate_limit_audit(spark, data_dir):
    """Summary requests beyond ``limit`` per caller address in one fixed UTC calendar minute."""
    return op.summary_rate_limit_audit(read_api_requests(spark, table_path(data_dir, "api_requests")))


def symbol_scorecard(spark, data_dir):
    """Coverage, cumulative return, volatility, drawdown, return-to-risk and latest 30-bar volatility per symbol."""
    return op.symbol_scorecard(bars(spark, data_dir))


def asset_class_overview(spark, data_dir):
    """Symbol count, pooled return statistics, volatility, six-month performance and index level per class."""
    b = bars(spark, data_dir)
    return op.asset_class_overview(b, op.daily_returns(b), max_date=run_date(spark, data_dir))


# -- sinks: landing, loading, refresh, marts ----------------------------------


def raw_run_date(raw_df: DataFrame):
    """Run date of the loading jobs: the latest UTC date among the raw bar instants."""
    return raw_df.agg(F.max(utc_date("bar_time"))).scalar()


def run_landing(store: str, label: str) -> str:
    """A new landing folder for the rows of one run."""
    return f"{store}/runs/{label}-{uuid.uuid4().hex[:12]}"


def refresh_store(spark, data_dir, store: str) -> None:
    """Land the batches that ``store`` lacks and stream them into its raw table."""
    storage.land_new_batches(feed(spark, data_dir), f"{store}/landing")
    streaming.incremental_refresh(spark, f"{store}/landing", f"{store}/raw", f"{store}/checkpoint", f"{store}/work")


def raw_bar_load(spark, data_dir, store: str | None = None):
    """Validate and deduplicate every landed row, replace the raw table in ``store`` and return it."""
    out = store or run_folder(spark, "raw-bar-load")
    storage.load_raw(feed(spark, data_dir), f"{out}/raw", f"{out}/quarantine")
    return storage.read_raw_table(spark, f"{out}/raw")


def history_backfill(spark, data_dir, store: str | None = None, as_of: dt.date | None = None):
    """Land five years of configured symbols' bars as one batch and load them into the raw table in ``store``.

    Returns the backfilled rows. Without ``as_of`` the run date is the latest date in the data.
    """
    out = store or run_folder(spark, "history-backfill")
    r = raw(spark, data_dir)
    rows = op.history_window(r, configured_universe(spark, data_dir), as_of=as_of or raw_run_date(r))
    landed = storage.land_and_upsert(rows, run_landing(out, "backfill"), f"{out}/raw", f"{out}/staging")
    return landed.select(*RAW_COLUMNS)


def daily_increment(spark, data_dir, store: str | None = None, as_of: dt.date | None = None):
    """Land each configured symbol's newest bar as its own batch and upsert it into the raw table in ``store``.

    Returns the increment. Without ``as_of`` the run date is the latest date in the data; a date that
    ``daily_run_gaps`` reports makes up for that day's missing run.
    """
    out = store or run_folder(spark, "daily-increment")
    r = raw(spark, data_dir)
    rows = op.latest_bar_per_symbol(r, configured_universe(spark, data_dir), as_of=as_of or raw_run_date(r))
    landed = storage.land_and_upsert(rows, run_landing(out, "increment"), f"{out}/raw", f"{out}/staging")
    return landed.select(*RAW_COLUMNS)


def missed_run_catch_up(spark, data_dir, store: str | None = None):
    """Load what each missed daily run would have loaded into the raw table in ``store``.

    Every run date that ``daily_run_gaps`` reports gets a batch folder of its own. Returns the rows with
    their run dates. Without gaps nothing is written.
    """
    out = store or run_folder(spark, "missed-runs")
    rows = op.latest_bars_as_of(
        raw(spark, data_dir), configured_universe(spark, data_dir), daily_run_gaps(spark, data_dir).select("as_of_date")
    )
    path = run_landing(out, "catch-up")
    rows.write.partitionBy("as_of_date").parquet(path)
    landed = spark.read.schema(rows.schema).parquet(path).select("as_of_date", *RAW_COLUMNS)
    storage.upsert_raw(landed.select(*RAW_COLUMNS), f"{out}/raw", f"{out}/staging")
    return landed


def take_in_responses(responses: DataFrame, universe_df: DataFrame, out: str) -> DataFrame:
    """The provider's responses as one feed; configured symbols without any bar are reported in ``out``/unanswered."""
    op.unanswered_symbols(responses, universe_df).write.mode("overwrite").parquet(f"{out}/unanswered")
    return op.take_in_responses(responses, universe_df)


def load_ledger(spark, data_dir, store: str | None = None):
    """Load batches not yet seen into the raw table in ``store``; return what each batch changed.

    The ledger is stored beside the table. A run that stopped is continued by the next one.
    """
    out = store or run_folder(spark, "load-ledger")
    refresh_store(spark, data_dir, out)
    storage.continue_ledger(storage.read_landing(spark, f"{out}/landing"), f"{out}/ledger")
    return storage.read_ledger(spark, f"{out}/ledger")


def land_batches(spark, data_dir):
    """Write every landed batch to its own folder; return the manifest of what was written."""
    out = run_folder(spark, "land-batches")
    return storage.land_batches(feed(spark, data_dir), f"{out}/landing")


def incremental_refresh(spark, data_dir, store: str | None = None):
    """Stream every batch not yet seen into the raw table in ``store``, with a checkpoint; return the table."""
    out = store or run_folder(spark, "incremental-refresh")
    refresh_store(spark, data_dir, out)
    return storage.read_raw_table(spark, f"{out}/raw")


def streaming_market_daily(spark, data_dir):
    """Stream every landed batch and keep the per-date market summary current; return it."""
    out = run_folder(spark, "streaming-market-daily")
    storage.land_new_batches(feed(spark, data_dir), f"{out}/landing")
    streaming.streaming_market_daily(
        spark, f"{out}/landing", f"{out}/raw", f"{out}/result", f"{out}/checkpoint", f"{out}/work"
    )
    return streaming.current_market_daily(spark, f"{out}/result")


def streaming_latest_close(spark, data_dir):
    """Stream every landed batch and keep each symbol's latest close current; return it."""
    out = run_folder(spark, "streaming-latest-close")
    storage.land_new_batches(feed(spark, data_dir), f"{out}/landing")
    streaming.streaming_latest_close(
        spark, f"{out}/landing", f"{out}/raw", f"{out}/result", f"{out}/checkpoint", f"{out}/work"
    )
    return streaming.current_latest_close(spark, f"{out}/result")


def streaming_rolling_drawdown(spark, data_dir, store: str | None = None):
    """Stream every batch not yet seen and keep the lookups' drawdown table in ``store`` current; return it."""
    out = store or run_folder(spark, "streaming-rolling-drawdown")
    storage.land_new_batches(feed(spark, data_dir), f"{out}/landing")
    streaming.streaming_rolling_drawdown(
        spark, f"{out}/landing", f"{out}/raw", f"{out}/drawdown", f"{out}/checkpoint", f"{out}/work"
    )
    return streaming.current_rolling_drawdown(spark, f"{out}/drawdown")


def materialize_marts(spark, data_dir):
    """Rebuild every analytic mart as a stored table; return the manifest of row counts."""
    out = run_folder(spark, "marts")
    return _materialize(bars(spark, data_dir), out, as_of="latest")
