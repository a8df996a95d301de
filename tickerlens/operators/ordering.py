"""Global ordering and row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned by ``orderBy``; each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33), and each partition's
offset from a running sum over the per-partition counts - a table with one
row per partition, which is safe to broadcast. Rows and counts come from one
checkpoint of the sorted rows: a second sort could split them differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root

_LOW_BITS = 33


def global_positions(df: DataFrame, order, name: str = "position", start: int = 1) -> DataFrame:
    """Adds the row's position in ``order`` (``start``-based), computed across all partitions.

    ``order`` must be a total order over the rows (ties make positions
    arbitrary among equal rows, as with any sort).
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("bigint"))
        .drop("_mid", "_part", "_idx", "_offset")
    )


def number_rows(df: DataFrame, order, name: str = "position", start: int = 1) -> DataFrame:
    """Rows with their global position, returned in that order."""
    return global_positions(df, order, name, start).orderBy(name)
