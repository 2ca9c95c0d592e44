"""Global positions and running sums without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into
one task. Instead Spark sorts the frame into ranges and numbers the rows of each
partition in order. A tiny table of per-partition totals turns these numbers into
global ones. It has one row per (partition, group) pair, so it joins back by
broadcast. Rows stay in Spark's own format, so every value returns unchanged.

The numbered frame is checkpointed before the totals are taken, so both sides see
the same partition assignment even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscan.session import checkpoint_root

_AT, _PART = "_at", "_part"


def positions(df: DataFrame, order_cols: list[Column], group_cols: list[str] | None = None,
              weight_col: str | None = None) -> DataFrame:
    """Add ``position`` (1-based within each group, in ``order_cols`` order) and, with
    ``weight_col``, ``cumulative``: its exact running sum, NULL as 0, this row included.

    ``order_cols`` must give a total order within each group for positions to
    be deterministic; group columns must not be NULL.
    """
    groups = list(group_cols or [])
    checkpoint_root(df.sparkSession)
    # The id holds the partition above bit 33 and the row's place in the partition below.
    numbered = (df.orderBy(*[F.col(c).asc() for c in groups], *order_cols)
                .withColumn(_AT, F.monotonically_increasing_id()).checkpoint()
                .withColumn(_PART, F.shiftright(_AT, 33)))
    weight = F.coalesce(F.col(weight_col), F.lit(0)) if weight_col else F.lit(0)
    totals = numbered.groupBy(_PART, *groups).agg(
        F.min(_AT).alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *groups, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
                            F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_sum_before"))
    added = {"position": F.col("_rows_before") + F.col(_AT) - F.col("_first") + 1}
    if weight_col:
        here = Window.partitionBy(_PART, *groups).orderBy(_AT).rowsBetween(Window.unboundedPreceding, 0)
        numbered = numbered.withColumn("_sum_here", F.sum(weight).over(here))
        added["cumulative"] = F.col("_sum_before") + F.col("_sum_here")
    return (numbered.join(F.broadcast(offsets), [_PART, *groups])
            .select(*df.columns, *[value.alias(name) for name, value in added.items()]))
