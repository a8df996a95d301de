"""Settling delivered quotes to one row per ticker and trading date.

Deliveries repeat rows, revise a day's values with a later ``loaded_at`` and
arrive late. Settling keeps, for every (ticker, date), only the rows of the
greatest ``loaded_at``, merged into one: the least ``low`` and the greatest of
every other value, nulls ignored. The result does not depend on row order.

Plan: two hash aggregations, each with map-side partial aggregation. The
first, keyed by (ticker, date, loaded_at), folds exact repeats and same-load
copies before its shuffle, so even a group of copies holding a large share of
all rows leaves each map task as one row. The second, keyed by (ticker,
date), keeps the values of the latest load with ``max_by`` and shuffles data
already free of copies. Every buffer is fixed-width, so both are
``HashAggregate``. (A single shuffle by (ticker, date) without the map-side
step is slightly faster on clean data but sends every copy of a hot group to
one task; a single struct-valued aggregation needs sort-based aggregation.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("open", "close", "adj_close", "low", "high", "volume")
SETTLED_COLUMNS = ("ticker", "date", *VALUE_COLUMNS, "loaded_at")


def merge_loads(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, date, loaded_at): least low, greatest other values."""
    return (
        quotes.where(F.col("date").isNotNull())
        .groupBy("ticker", "date", "loaded_at")
        .agg(
            F.max("open").alias("open"),
            F.max("close").alias("close"),
            F.max("adj_close").alias("adj_close"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max("volume").alias("volume"),
        )
    )


def latest_load(merged: DataFrame) -> DataFrame:
    """Per (ticker, date), the merged row of the greatest loaded_at."""
    return merged.groupBy("ticker", "date").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in VALUE_COLUMNS],
        F.max("loaded_at").alias("loaded_at"),
    )


def settle_quotes(quotes: DataFrame) -> DataFrame:
    """Settled quotes: one row per (ticker, date), the latest revision winning.

    Rows without a date are dropped. Zero closes, swapped low/high and tiny
    opens are kept as delivered.
    """
    return latest_load(merge_loads(quotes)).select(*SETTLED_COLUMNS)


def merge_copies(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, date) of quotes without a load time: least low, greatest other values."""
    values = [(F.min if c == "low" else F.max)(c).alias(c) for c in VALUE_COLUMNS]
    return quotes.where(F.col("date").isNotNull()).groupBy("ticker", "date").agg(*values)


def settled_versions(quotes: DataFrame, known: F.Column) -> DataFrame:
    """Settled close and volume per (ticker, date), from all rows and from the ``known`` ones only.

    ``known`` may depend on ``date`` and ``loaded_at``. Both versions come out
    of one aggregation; ``was_known`` tells whether the second has the key.
    """
    then = F.when(known, F.col("loaded_at"))
    return (
        merge_loads(quotes)
        .groupBy("ticker", "date")
        .agg(
            F.max_by("close", "loaded_at").alias("close"),
            F.max_by("volume", "loaded_at").alias("volume"),
            F.max_by("close", then).alias("known_close"),
            F.max_by("volume", then).alias("known_volume"),
            F.max(then).isNotNull().alias("was_known"),
        )
    )
