"""Declared schemas and readers for the raw inputs.

Reading with a declared schema skips inference (no extra pass over the files)
and keeps column pruning and filter pushdown: only the columns a query touches
are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Provider bars as landed: one row per bar per landing batch, uncleaned.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("batch_seq", T.LongType()),
    ]
)

# Landing manifest: one row per requested landing run.
LANDING_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("object_name", T.StringType()),
    ]
)

# Configured symbol list, one row per line of the file.
SYMBOL_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("entry", T.StringType()),
    ]
)

# Requests received by the lookup service.
API_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("symbols", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider bars (a file or a folder of batch folders)."""
    return _read(spark, path, FEED_SCHEMA)


def read_landing_batches(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, LANDING_BATCHES_SCHEMA)


def read_symbol_config(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SYMBOL_CONFIG_SCHEMA)


def read_api_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, API_REQUESTS_SCHEMA)
