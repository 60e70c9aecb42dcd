"""The lowest-risk mix against a bound that any mix must respect. All returns are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pricepanel.plans import jobs

SCHEMA = "ticker_symbol string, asset_class string, trade_date date, daily_return double"
LAST = dt.date(2024, 12, 30)


def halved_covariances(series: np.ndarray) -> np.ndarray:
    both = np.atleast_2d(np.cov(series))
    return (both + np.diag(np.diag(both))) / 2


def assert_lowest(found, series: dict[str, np.ndarray]) -> None:
    names = [r.ticker_symbol for r in found]
    assert sorted(names) == sorted(series)
    c, w = halved_covariances(np.array([series[n] for n in names])), np.array([r.weight for r in found])
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    variance = w @ c @ w
    # The variance is convex, so no mix lies below its tangent at any point. The point taken here is the
    # exact solution for the symbols that have a weight.
    held = w > 1e-9
    point = np.zeros(len(w))
    point[held] = np.linalg.solve(c[np.ix_(held, held)], np.ones(held.sum()))
    point /= point.sum()
    assert variance <= 1.001**2 * (2 * (c @ point).min() - point @ c @ point)
    for row in found:
        assert row.portfolio_risk == pytest.approx(variance**0.5, rel=1e-6)
        assert row.equal_weight_risk == pytest.approx(c.sum() ** 0.5 / len(w), rel=1e-6)


def test_mix_of_stored_bars(spark, sf001):
    frame = jobs.returns(spark, sf001).toPandas()
    day = frame["trade_date"].map(lambda d: d.toordinal())
    frame = frame.assign(day=day)[day > day.max() - 365]
    wide = frame.pivot(index="ticker_symbol", columns="day", values="daily_return").fillna(0.0).astype(float)
    spans = frame.groupby("ticker_symbol")["day"].agg(["min", "max"])
    last = frame["day"].max()
    part = spans[(spans["min"] < last - 364 + 7) & (spans["max"] > last - 7)].index
    assert_lowest(jobs.minimum_risk_portfolio(spark, sf001).collect(), {name: wide.loc[name].to_numpy() for name in part})
