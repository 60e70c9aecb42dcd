"""Column expressions shared by the operators; all run inside the JVM."""

from pricepanel.functions.columns import (
    ASSET_CLASS_RULES,
    asset_class_of,
    direction_of,
    period_return,
    safe_ratio,
    session_date,
    session_zone_of,
    strip_unicode_space,
    week_start_sunday,
)
from pricepanel.functions.windows import by_symbol, running, trailing, whole

__all__ = [
    "ASSET_CLASS_RULES",
    "asset_class_of",
    "by_symbol",
    "direction_of",
    "period_return",
    "running",
    "safe_ratio",
    "session_date",
    "session_zone_of",
    "strip_unicode_space",
    "trailing",
    "week_start_sunday",
    "whole",
]
