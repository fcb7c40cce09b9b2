"""Row numbers and running totals over a whole table, without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root

_ROW_MASK = (1 << 33) - 1


def with_running_total(
    df: DataFrame, order: Sequence[Column], amount: Column, position: str = "position", before: str = "before"
) -> DataFrame:
    """Add each row's 0-based place in ``order`` and the sum of ``amount`` ahead of it.

    Rows are range-partitioned and sorted in parallel, then checkpointed so
    that the places stay fixed.  A window adds up inside each partition, and
    one row per partition carries the partition totals forward; that small
    table is the only one that is broadcast.  Give ``order`` a unique last
    column, else tied rows land in any order.  Rows with a NULL ``amount`` add 0.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order).select(
        "*",
        F.coalesce(amount, F.lit(0)).cast("bigint").alias("_amount"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)).alias("_row"),
    )
    placed = placed.checkpoint()
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_amount").alias("_sum"))
        .select(
            "_part",
            F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_sum_before"),
        )
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_ahead", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(F.broadcast(starts), "_part")
        .select(
            *df.columns,
            (F.col("_rows_before") + F.col("_row")).alias(position),
            (F.col("_sum_before") + F.col("_ahead")).alias(before),
        )
    )
