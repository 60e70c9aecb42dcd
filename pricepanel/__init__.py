"""pricepanel: daily price-bar analytics on Spark.

The library turns landed provider bars (open, high, low, close, volume) into a
deduplicated raw bar table, stages them as one row per symbol and session date,
and derives returns, moving averages, technical signals, volatility, drawdowns,
correlations, portfolio measures and data-quality reports from them.

Every analytic function is a lazy ``DataFrame -> DataFrame`` transformation built
from Spark's own operators, so Catalyst can prune columns, push filters into the
Parquet scan and share one shuffle by symbol across a chain of windows.

Layout:

* ``pricepanel.sources``   -- readers for the landed tables, with declared schemas.
* ``pricepanel.functions`` -- column expressions (asset classes, safe ratios, ...).
* ``pricepanel.operators`` -- the analytic transformations.
* ``pricepanel.plans``     -- sinks and multi-step jobs (loading, marts, jobs).
* ``pricepanel.streaming`` -- incremental refresh with Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
