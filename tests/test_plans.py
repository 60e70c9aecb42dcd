"""Physical-plan properties the jobs are designed to keep."""

from __future__ import annotations

import re

import pytest

from pricepanel.plans import jobs

# Jobs built from a chain of per-symbol windows and per-symbol aggregates: after
# the keep-latest shuffle and the shuffle by symbol, nothing else may shuffle.
SYMBOL_CHAINS = [
    "daily_returns",
    "rolling_features",
    "rolling_peak_and_base",
    "running_drawdown",
    "streaks",
    "ticker_summary",
    "golden_cross",
    "above_30d_avg",
    "volume_unusual",
    "choppiness",
    "drawdown_recovery",
    "worst_day_recovery",
    "price_volume_divergence",
    "return_to_risk_ratio",
    "consistent_growth",
    "symbol_scorecard",
]

ANALYTIC = SYMBOL_CHAINS + [
    "pair_correlations",
    "lead_lag",
    "missing_days",
    "ytd_return",
    "lookup_request_answers",
    "summary_rate_limit_audit",
    "feed_quality_report",
    "late_arrival_profile",
    "asset_class_index",
    "gold_silver_ratio",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning", plan))


@pytest.mark.parametrize("name", SYMBOL_CHAINS)
def test_symbol_chains_shuffle_twice(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert shuffles(plan) == 2, plan


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_cartesian_products_or_row_at_a_time_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, f"{node} in {name}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.return_to_risk_ratio(spark, sf0001))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "dividends" not in scanned and "stock_splits" not in scanned and "asset_class" not in scanned


def test_keep_latest_dedup_combines_map_side(spark, sf0001):
    plan = plan_of(jobs.raw(spark, sf0001))
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_date_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    plan = plan_of(jobs.feed(spark, sf0001).filter(F.col("ticker") == "GC=F").select("bar_time", "close"))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,GC=F)]" in plan


@pytest.mark.parametrize("name", ["pair_correlations", "lead_lag", "correlated_pairs", "inverse_pairs"])
def test_pairs_of_symbols_are_not_shuffled(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "FlatMapGroupsInPandas" in plan and "Exchange" not in plan.split("FlatMapGroupsInPandas")[0], plan


def test_versions_of_bars_are_grouped_by_key_once(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more batches than fit a broadcast
    try:
        plan = plan_of(jobs.bar_version_history(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(ticker", plan)) == 1
