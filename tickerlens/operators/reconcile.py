"""Checking delivered file lines against the quotes table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_closes(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """(line_id, ticker, date, close, settled_close, status) of every parsed line.

    ``missing``: the table has no quote of that ticker and date. ``current``:
    the line has the settled close. ``replaced``: some delivered row has it, but
    not the settled one. ``different``: none has it. A null close equals a null
    close.

    Quotes are first reduced to one row per ticker, date and close. Both joins
    match at most one row, so every line stays one row.
    """
    closes = (
        quotes.where(F.col("date").isNotNull()).groupBy("ticker", "date", "close").agg(F.max("loaded_at").alias("loaded_at"))
    )
    # Of the latest load's closes the greatest counts, and null only if there is no other.
    settled = closes.groupBy("ticker", "date").agg(F.max(F.struct("loaded_at", "close")).alias("_latest"))
    delivered = closes.select(F.col("ticker").alias("_t"), F.col("date").alias("_d"), F.col("close").alias("_c"), F.lit(True).alias("_seen"))
    same = (F.col("ticker") == F.col("_t")) & (F.col("date") == F.col("_d")) & F.col("close").eqNullSafe(F.col("_c"))
    settled_close = F.col("_latest.close")
    status = (
        F.when(F.col("_latest").isNull(), "missing")
        .when(F.col("close").eqNullSafe(settled_close), "current")
        .when(F.col("_seen"), "replaced")
        .otherwise("different")
    )
    return (
        lines.select("line_id", "ticker", "date", "close")
        .join(settled, ["ticker", "date"], "left")
        .join(delivered, same, "left")
        .select("line_id", "ticker", "date", "close", settled_close.alias("settled_close"), status.alias("status"))
    )
