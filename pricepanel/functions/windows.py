"""Window specifications over each symbol's bars in date order.

All per-symbol windows share one partitioning and ordering, so a chain of them
costs one shuffle by symbol and one sort.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec

SYMBOL = "ticker_symbol"
DATE = "trade_date"


def by_symbol(symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """Each symbol's bars in date order (no frame: for lag, lead, row_number)."""
    return Window.partitionBy(symbol).orderBy(order)


def trailing(n: int, symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """This bar and up to n-1 earlier bars of the same symbol (row frames, not days)."""
    return by_symbol(symbol, order).rowsBetween(-(n - 1), Window.currentRow)


def running(symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """From the symbol's first bar up to and including this one."""
    return by_symbol(symbol, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(symbol: str = SYMBOL) -> WindowSpec:
    """All bars of the symbol (unordered, unbounded frame)."""
    return Window.partitionBy(symbol)
