"""Analytic transformations: lazy ``DataFrame -> DataFrame`` functions."""

from pricepanel.operators.audit import (
    bar_version_history,
    batch_reconciliation,
    daily_run_gaps,
    feed_quality_report,
    late_arrival_profile,
    load_ledger,
    restatement_audit,
)
from pricepanel.operators.features import (
    daily_returns,
    gold_silver_daily,
    market_daily,
    pair_correlations,
    rolling_features,
    rolling_peak_and_base,
    running_drawdown,
    stage_prices,
    streaks,
    ticker_summary,
)
from pricepanel.operators.ingest import (
    classify_asset,
    classify_symbols,
    combine_feeds,
    dedup_latest,
    history_window,
    latest_bar_per_symbol,
    latest_bars_as_of,
    latest_session_date,
    normalize_utc,
    quarantine,
    raw_bars,
    universe,
    universe_coverage,
    valid_feed,
)
from pricepanel.operators.intake import intraday_bars, take_in_responses, unanswered_symbols

__all__ = [name for name in dir() if not name.startswith("_")]
