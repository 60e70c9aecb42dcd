"""Small building blocks shared by the marts: the data's latest date, top-k, period returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions import period_return
from pricepanel.session import run_folder


def latest_trade_date(bars: DataFrame, max_date: Column | None = None) -> Column:
    """The latest trade date over all bars, as a scalar subquery (no driver round trip).

    Callers that can compute it more cheaply (for example straight from the
    landed rows, without the deduplication shuffle) pass it as ``max_date``.
    """
    if max_date is not None:
        return max_date
    return bars.agg(F.max("trade_date")).scalar()


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows in the given order.

    ``orderBy`` next to ``limit`` plans as a distributed take-ordered: each task
    keeps its own k best rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def period_endpoints(bars: DataFrame, since: Column, keys=("ticker_symbol",)) -> DataFrame:
    """First and last close of each symbol among its bars dated on or after ``since``."""
    return (
        bars.filter(F.col("trade_date") >= since)
        .groupBy(*keys)
        .agg(
            F.min_by("close_price", "trade_date").alias("start_price"),
            F.max_by("close_price", "trade_date").alias("end_price"),
        )
        .withColumn("period_return", period_return("start_price", "end_price"))
    )


def _pin_partitions(ranged: DataFrame) -> DataFrame:
    """Tag each row with its range partition and store the result, so every later use sees the same ids.

    Range bounds come from sampling, and two evaluations of the same plan may
    sample differently; writing the tagged rows once to a new folder under the
    shared checkpoint folder fixes one assignment for the ranks and the offsets
    alike, and cuts the lineage there.
    """
    spark = ranged.sparkSession
    path = run_folder(spark, "ranked")
    ranged.withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def rank_descending(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole table by ``value`` descending (NULLs last), without one-task windows.

    A plain ``rank()`` with no partition moves every row to a single task. Here
    rows are range-partitioned by the value, so equal values share a partition
    and every earlier partition holds only strictly higher values. Each row's
    rank is its rank inside its partition plus the row count of all earlier
    partitions; that per-partition count table has one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = F.col(value).desc_nulls_last()
    spread = _pin_partitions(df.repartitionByRange(n, ordered))
    local = spread.withColumn("_local_rank", F.rank().over(Window.partitionBy("_part").orderBy(ordered)))
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out, (F.col("_local_rank") + F.col("_offset")).cast("int")).drop(
        "_part", "_local_rank", "_offset"
    )


def number_within_groups(
    df: DataFrame, groups: list[str], order: list[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """``row_number()`` within each group in the given order, without putting a hot group in one task.

    Rows are range-partitioned by (group, order), so a group larger than a
    partition spreads over neighbouring partitions. Each row is numbered inside
    its partition, then shifted by the rows of its group in earlier partitions.
    Only a group that crosses a partition boundary has a non-zero shift, so the
    shift table has fewer rows than there are partitions and is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = _pin_partitions(df.repartitionByRange(n, *[F.col(g) for g in groups], *order))
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order))
    )
    sizes = spread.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", *groups, F.sum("_size").over(earlier).alias("_shift")).filter(
        F.col("_shift") > 0
    )
    numbered = local.join(F.broadcast(shifts), ["_part", *groups], "left")
    value = (F.col("_local") + F.coalesce(F.col("_shift"), F.lit(0))).cast("bigint")
    return numbered.withColumn(out, value).drop("_part", "_local", "_shift")
