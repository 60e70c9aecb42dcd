"""Scalar column expressions: asset classes, session dates, safe ratios and more."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset-class rule, applied in this order; the first match wins and matching is
# case-sensitive on the whole symbol. Suffix rules come first, then exact lists.
SUFFIX_CLASSES = [
    (".NS", "Equity (Nifty 50)"),
    ("-USD", "Cryptocurrency"),
]
LISTED_CLASSES = [
    (["GC=F", "SI=F", "PL=F", "PA=F"], "Commodity (Precious Metal)"),
    (["HG=F", "ALI=F"], "Commodity (Industrial Metal)"),
    (["CL=F", "BZ=F", "NG=F", "HO=F", "RB=F"], "Commodity (Energy)"),
    (["ZC=F", "ZW=F", "ZS=F", "CC=F", "KC=F"], "Commodity (Agriculture)"),
]
UNKNOWN_CLASS = "Unknown"
ASSET_CLASS_RULES = {"suffix": SUFFIX_CLASSES, "listed": LISTED_CLASSES, "default": UNKNOWN_CLASS}

# Exchange zone of a symbol's trading session: Indian equities trade in Kolkata,
# futures in New York; everything else (crypto, currencies) is dated in UTC.
SESSION_ZONES = [
    (".NS", "Asia/Kolkata"),
    ("=F", "America/New_York"),
]
DEFAULT_ZONE = "UTC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asset_class_of(symbol) -> Column:
    """Asset class of a symbol by the suffix and list rule (a pure function of the symbol)."""
    s = _col(symbol)
    expr = None
    for suffix, label in SUFFIX_CLASSES:
        cond = s.endswith(suffix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    for symbols, label in LISTED_CLASSES:
        expr = expr.when(s.isin(symbols), label)
    return expr.otherwise(UNKNOWN_CLASS)


def session_zone_of(symbol) -> Column:
    """IANA zone in which a symbol's session date is reckoned."""
    s = _col(symbol)
    expr = None
    for suffix, zone in SESSION_ZONES:
        cond = s.endswith(suffix)
        expr = F.when(cond, zone) if expr is None else expr.when(cond, zone)
    return expr.otherwise(DEFAULT_ZONE)


def session_date(instant, symbol) -> Column:
    """Calendar date of a UTC instant in the symbol's session zone.

    Independent of the session time zone: the instant is rendered as wall-clock
    time in the session zone and then truncated to its date.
    """
    wall = F.convert_timezone(F.current_timezone(), session_zone_of(symbol), _col(instant).cast("timestamp_ntz"))
    return F.to_date(wall)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the divisor is NULL or zero (never an error)."""
    return F.try_divide(_col(numerator), _col(denominator))


def direction_of(value) -> Column:
    """1 for a rise, -1 for a fall, 0 for flat or NULL."""
    v = _col(value)
    return F.when(v > 0, F.lit(1)).when(v < 0, F.lit(-1)).otherwise(F.lit(0))


def week_start_sunday(day) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def period_return(start_price, end_price) -> Column:
    """(end - start) / start, NULL when start is NULL or zero."""
    return safe_ratio(_col(end_price) - _col(start_price), _col(start_price))


# Unicode white space at either end of a text (tab, space, no-break space,
# ideographic space, ...). The zero-width space is not white space and stays.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_unicode_space(text) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")
