"""Text-report jobs: the ticker summary, sector report and similar pairs as tab-separated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.operators import text
from tickerlens.plans import history, sectors, similarity


def ticker_report_text(spark: SparkSession, source: str) -> DataFrame:
    return text.ticker_report_lines(history.ticker_summary(spark, source))


def sector_report_text(spark: SparkSession, source: str) -> DataFrame:
    return text.sector_report_lines(sectors.sector_report(spark, source))


def similar_pairs_text(spark: SparkSession, source: str) -> DataFrame:
    return text.pair_lines(similarity.similar_tickers(spark, source))
