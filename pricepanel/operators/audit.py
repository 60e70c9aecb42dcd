"""Audits of the landing process: restatements, batch reconciliation, run gaps, feed quality, lateness.

These read the landed rows directly. Every one aggregates before it joins, so
a hot symbol or a huge backfill batch is folded by map-side partial
aggregation instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.dates import utc_date
from pricepanel.operators.ingest import invalid_reason, valid_feed, with_validation

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def restatement_audit(feed: DataFrame) -> DataFrame:
    """Bars landed in more than one distinct (open, high, low, close, volume), with first and final values.

    Two versions differ exactly when some value's minimum and maximum differ
    across the key's valid rows, which keeps the check in fixed-width buffers.
    """
    valid = valid_feed(feed)
    spread = []
    for c in VALUE_COLUMNS:
        spread += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    per_key = valid.groupBy("ticker", "bar_time").agg(
        F.count_distinct("batch_seq").alias("versions"),
        F.min("batch_seq").alias("first_batch_seq"),
        F.max("batch_seq").alias("final_batch_seq"),
        F.min_by("close", "batch_seq").alias("first_close"),
        F.max_by("close", "batch_seq").alias("final_close"),
        F.min_by("volume", "batch_seq").alias("first_volume"),
        F.max_by("volume", "batch_seq").alias("final_volume"),
        *spread,
    )
    differs = None
    for c in VALUE_COLUMNS:
        cond = F.col(f"_min_{c}") != F.col(f"_max_{c}")
        differs = cond if differs is None else differs | cond
    return per_key.filter(differs).select(
        "ticker",
        "bar_time",
        "versions",
        "first_batch_seq",
        "final_batch_seq",
        "first_close",
        "final_close",
        "first_volume",
        "final_volume",
    )


def batch_reconciliation(landing_batches: DataFrame, feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per requested landing: rows landed, rows rejected and raw keys whose kept version it supplies."""
    landed = feed.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.count_if(invalid_reason().isNotNull()).alias("invalid_rows")
    )
    winners = raw.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("winning_keys"))
    joined = landing_batches.select("batch_seq", "kind", "status").join(landed, "batch_seq", "left").join(
        winners, "batch_seq", "left"
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "batch_seq",
        "kind",
        "status",
        F.coalesce("rows_landed", zero).alias("rows_landed"),
        F.coalesce("invalid_rows", zero).alias("invalid_rows"),
        F.coalesce("winning_keys", zero).alias("winning_keys"),
    )


def daily_run_gaps(landing_batches: DataFrame) -> DataFrame:
    """Run dates between the first and last scheduled daily run with no landed daily batch."""
    daily = landing_batches.filter(F.col("kind") == "daily")
    bounds = daily.agg(F.min("as_of_date").alias("_lo"), F.max("as_of_date").alias("_hi"))
    calendar = bounds.filter(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("as_of_date"))
    landed = daily.filter(F.col("status") == "landed").select("as_of_date").distinct()
    gaps = calendar.join(landed, "as_of_date", "left_anti")
    attempts = daily.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("requested_at", "batch_seq")).alias("last_status"),
    )
    joined = gaps.join(attempts, "as_of_date", "left")
    return joined.select(
        "as_of_date", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_status"
    )


def feed_quality_report(feed: DataFrame, restatements: DataFrame) -> DataFrame:
    """Per symbol: rows landed, exact repeats, invalid rows, suspicious valid rows and restated keys."""
    bad = invalid_reason().isNotNull()
    ok = ~bad
    flags = feed.select(
        "ticker",
        "bar_time",
        "batch_seq",
        bad.cast("int").alias("_invalid"),
        (ok & (F.col("high") < F.col("low"))).cast("int").alias("_hbl"),
        (ok & ((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0)))
        .cast("int")
        .alias("_nonpos"),
        (ok & (F.col("volume") == 0)).cast("int").alias("_zero"),
    )
    per_version = flags.groupBy("ticker", "bar_time", "batch_seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_invalid").alias("_invalid"),
        F.sum("_hbl").alias("_hbl"),
        F.sum("_nonpos").alias("_nonpos"),
        F.sum("_zero").alias("_zero"),
    )
    per_ticker = per_version.groupBy("ticker").agg(
        F.sum("_rows").alias("rows_landed"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("_invalid").alias("invalid_rows"),
        F.sum("_hbl").alias("high_below_low_rows"),
        F.sum("_nonpos").alias("non_positive_price_rows"),
        F.sum("_zero").alias("zero_volume_rows"),
    )
    restated = restatements.groupBy("ticker").agg(F.count(F.lit(1)).alias("restated_keys"))
    joined = per_ticker.join(restated, "ticker", "left")
    return joined.select(
        "ticker",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in (
                "rows_landed",
                "repeated_rows",
                "invalid_rows",
                "high_below_low_rows",
                "non_positive_price_rows",
                "zero_volume_rows",
            )
        ],
        F.coalesce("restated_keys", F.lit(0).cast("bigint")).alias("restated_keys"),
    )


def late_arrival_profile(feed: DataFrame, landing_batches: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landing kind: rows, rows landed more than ``late_days`` days after their session, and the maximum delay.

    Rows are first counted per (batch, bar date), so the join to the manifest
    sees at most one row per batch and day instead of every landed row.
    """
    per_day = feed.groupBy("batch_seq", utc_date("bar_time").alias("_bar_date")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    landed = landing_batches.filter(F.col("landed_at").isNotNull()).select(
        "batch_seq", "kind", utc_date("landed_at").alias("_landed_date")
    )
    joined = per_day.join(landed, "batch_seq")
    lateness = F.datediff("_landed_date", "_bar_date")
    return joined.groupBy("kind").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum(F.when(lateness > late_days, F.col("_rows")).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


def load_ledger(feed: DataFrame, after: int | None = None, rows_before: int = 0) -> DataFrame:
    """What each landed batch does to the raw table when batches are applied in order.

    A valid key is inserted by the lowest batch that holds it; a later batch changes it or repeats
    its latest values. ``table_rows`` is the table's size after the batch. The last window has one
    row per batch, however large the batches are.

    To continue a ledger, give its last batch as ``after`` and its last ``table_rows`` as ``rows_before``.
    Of the batches up to ``after``, only the keys that later ones hold are read again.
    """
    if after is not None:
        later = feed.filter(F.col("batch_seq") > after)
        earlier_rows = feed.filter(F.col("batch_seq") <= after)
        feed = later.unionByName(earlier_rows.join(later.select("ticker", "bar_time"), ["ticker", "bar_time"], "left_semi"))
    versions = with_validation(feed).select(
        "batch_seq",
        "ticker",
        "bar_time",
        F.when(F.col("reject_reason").isNull(), F.struct("open", "high", "low", "close", "volume")).alias("bar"),
    )
    earlier = Window.partitionBy("ticker", "bar_time").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = versions.distinct().withColumn("before", F.last("bar", ignorenulls=True).over(earlier))
    known = F.col("bar").isNotNull() & F.col("before").isNotNull()
    batches = steps.groupBy("batch_seq").agg(
        F.count_if(F.col("bar").isNotNull() & F.col("before").isNull()).alias("inserted_keys"),
        F.count_if(known & (F.col("bar") != F.col("before"))).alias("changed_keys"),
        F.count_if(known & (F.col("bar") == F.col("before"))).alias("unchanged_keys"),
    )
    if after is not None:
        batches = batches.filter(F.col("batch_seq") > after)
    return batches.withColumn("table_rows", F.sum("inserted_keys").over(Window.orderBy("batch_seq")) + rows_before)


def bar_version_history(feed: DataFrame, landing: DataFrame) -> DataFrame:
    """Every version of every bar with the batches and times between which it was the current one.

    A version begins with a key's first batch and wherever a price or the volume differs from
    the batch before; repeated rows change nothing. The versions whose ``first_batch_seq`` is at
    most B and whose ``next_batch_seq`` is null or above B are the raw table as of batch B.

    Rows get the landing time of their batch first: after that, one grouping by key serves all windows.
    """
    values = ["open", "high", "low", "close", "volume"]
    key = Window.partitionBy("ticker", "bar_time").orderBy("batch_seq")
    rows = valid_feed(feed).select("ticker", "bar_time", "batch_seq", F.struct(*values).alias("_bar"))
    dated = rows.join(landing.select("batch_seq", "landed_at"), "batch_seq", "left")
    begins = ~F.lag("_bar").over(key).eqNullSafe(F.col("_bar"))
    begun = dated.withColumn("_begins", begins).filter("_begins")
    return begun.select(
        "ticker",
        "bar_time",
        F.row_number().over(key).cast("bigint").alias("version"),
        *[F.col(f"_bar.{v}").alias(v) for v in values],
        F.col("batch_seq").alias("first_batch_seq"),
        F.lead("batch_seq").over(key).alias("next_batch_seq"),
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(key).alias("known_until"),
    )
