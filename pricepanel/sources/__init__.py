"""Readers for the landed tables, each with a declared schema."""

from pricepanel.sources.tables import (
    API_REQUESTS_SCHEMA,
    FEED_SCHEMA,
    LANDING_BATCHES_SCHEMA,
    SYMBOL_CONFIG_SCHEMA,
    read_api_requests,
    read_feed,
    read_landing_batches,
    read_symbol_config,
    table_path,
)

__all__ = [
    "API_REQUESTS_SCHEMA",
    "FEED_SCHEMA",
    "LANDING_BATCHES_SCHEMA",
    "SYMBOL_CONFIG_SCHEMA",
    "read_api_requests",
    "read_feed",
    "read_landing_batches",
    "read_symbol_config",
    "table_path",
]
