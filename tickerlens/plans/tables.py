"""Jobs that maintain stored tables across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators.merge import merge_quote_batches
from tickerlens.operators.versions import quote_versions
from tickerlens.session import scratch_folder
from tickerlens.sources.tables import read_quotes


def upsert_quote_revisions(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merges the delivered quotes, day batch by day batch, into a keyed quotes table.

    ``target`` is the table's location; by default a fresh folder below the
    shared checkpoint folder. Rerunning with the same target resumes where a
    stopped run left off.
    """
    target = target or scratch_folder(spark, "quote-merge")
    return merge_quote_batches(read_quotes(spark, source), target)


def quote_history(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Writes every version of every quote as a table at ``target`` and returns that table.

    ``target`` must not exist yet; by default it is a fresh folder below the
    shared checkpoint folder. Rows lie in order of ticker and date within each
    file, so reading a few tickers skips the rest.
    """
    target = target or scratch_folder(spark, "quote-history")
    quote_versions(read_quotes(spark, source)).write.parquet(target)
    return spark.read.parquet(target)
