"""Every version of every quote, with the time span in which it held.

The history answers what was known at any past moment, which a table of
settled quotes has forgotten. Deliveries that repeat the values before them add
no version, so the history grows with real revisions only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.settle import VALUE_COLUMNS, merge_loads

VERSION_COLUMNS = ("ticker", "date", "version", *VALUE_COLUMNS, "valid_from", "valid_to")


def quote_versions(quotes: DataFrame) -> DataFrame:
    """One row per version of each (ticker, date); ``valid_to`` is null for the latest.

    Copies and rows of one load are merged before the shuffle; what is left to
    order per key has one row per load.
    """
    loads = Window.partitionBy("ticker", "date").orderBy("loaded_at")
    values = F.struct(*VALUE_COLUMNS)
    return (
        merge_loads(quotes)
        .withColumn("before", F.lag(values).over(loads))
        .where(~values.eqNullSafe(F.col("before")))
        .withColumn("version", F.row_number().over(loads))
        .withColumn("valid_to", F.lead("loaded_at").over(loads))
        .withColumnRenamed("loaded_at", "valid_from")
        .select(*VERSION_COLUMNS)
    )


def quotes_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """(ticker, date, values) as they were known at ``moment``."""
    known = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(known).select("ticker", "date", *VALUE_COLUMNS)
