"""Sinks and incremental loading: upserts, landing folders, restartable refresh, derived tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pricepanel.plans import jobs
from pricepanel.plans.marts import MARTS, MartInputs, materialize_marts
from tests.fixtures import feed_rows


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def small_feed(spark):
    rows = [
        ("A.NS", "2024-01-01", 1.0, 1.0, 1.0, 1.0, 10, 1),
        ("A.NS", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 10, 1),
        ("B-USD", "2024-01-01", 5.0, 5.0, 5.0, 5.0, 10, 1),
        ("A.NS", "2024-01-02", 2.5, 2.5, 2.5, 2.5, 11, 2),
        ("B-USD", "2024-01-02", 6.0, 6.0, 6.0, 6.0, 12, 2),
        ("B-USD", "2024-01-02", None, 6.0, 6.0, 6.0, 12, 3),
    ]
    return feed_rows(spark, rows)


@pytest.fixture(scope="module")
def tiny_feed(spark, sf0001):
    return jobs.feed(spark, sf0001).cache()


def test_mart_manifest_counts_equal_the_queries(spark, scratch, sf0001):
    names = ["daily_returns", "streaks", "pair_correlations", "ytd_return", "high_52wk", "worst_day_recovery"]
    bars = jobs.bars(spark, sf0001)
    manifest = {r.mart: r.row_count for r in materialize_marts(bars, scratch, names, as_of="latest").collect()}
    for name in names:
        assert manifest[name] == getattr(jobs, name)(spark, sf0001).count(), name
    assert spark.table("streaks").count() == manifest["streaks"]
    # Shared inputs that are marts are written once, others apart from the marts.
    assert sorted(os.listdir(os.path.join(scratch, "_shared"))) == ["staged_prices"]
    assert not os.path.exists(os.path.join(scratch, "staged_prices"))


def test_marts_on_stored_bars_do_not_shuffle_them_again(spark, tmp_path):
    rows = [(f"{name}-USD", "Cryptocurrency", dt.date(2024, 1, day), float(day)) for name in "ABC" for day in (1, 2, 3)]
    bars = spark.createDataFrame(rows, "ticker_symbol string, asset_class string, trade_date date, close_price double")
    for column in ("open_price", "high_price", "low_price", "trade_volume"):
        bars = bars.withColumn(column, bars.close_price)
    tables = spark.catalog.listTables()
    inputs = MartInputs(bars, str(tmp_path))
    for mart in (inputs.returns, inputs.features, MARTS["worst_day_recovery"](inputs), MARTS["choppiness"](inputs)):
        assert "Exchange" not in mart._jdf.queryExecution().executedPlan().toString()
    assert inputs.returns.count() == 9 and spark.catalog.listTables() == tables
