"""Global positions and running totals without a single-task window.

``Window.orderBy`` with no partition moves every row to one task.  Instead,
rows are globally sorted (range partitioned), tagged with their partition and
place in it, and written once.  From the written table each partition is
counted and summed (one small row per partition), and a prefix sum over those
rows gives each partition its offset.  Sorting twice could cut the partitions
in other places, so both the counts and the rows come from the same write.
The sort key must be total for positions to be repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position",
                         running: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name`` (1-based position in ``order``) and running sums of ``running`` columns."""
    running = running or {}
    ordered = df.orderBy(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    for key, expr in running.items():
        tagged = tagged.withColumn(f"_v_{key}", expr.cast("bigint"))
    tagged = materialize(tagged, "positions")
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in running]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in running],
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")
    )
    if running:
        within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for k in running:
            out = out.withColumn(k, (F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(within)).cast("bigint"))
    drop = ["_mid", "_part", "_local", "_offset"] + [f"_v_{k}" for k in running] + [f"_o_{k}" for k in running]
    return out.drop(*drop)
