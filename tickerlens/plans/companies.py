"""Jobs over the company table: profiling, cleaning and sector imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.columns import MISSING_TOKENS
from tickerlens.operators import companies as co
from tickerlens.operators.ordering import number_rows
from tickerlens.operators.sector_model import fill_with_model
from tickerlens.sources.tables import read_listings


def clean_companies(spark: SparkSession, source: str) -> DataFrame:
    """Header copies dropped, missing spellings as null, commas replaced, sectors filled by vote."""
    return co.clean_companies(read_listings(spark, source), missing_votes=True)


def impute_sector_ignoring_missing(spark: SparkSession, source: str) -> DataFrame:
    """As clean_companies, but only known sectors vote for a company's sector."""
    return co.clean_companies(read_listings(spark, source), missing_votes=False)


def sector_mode_by_name(spark: SparkSession, source: str) -> DataFrame:
    return co.sector_mode_by_name(read_listings(spark, source))


def sector_lists_by_name(spark: SparkSession, source: str) -> DataFrame:
    return co.sector_lists_by_name(read_listings(spark, source))


def sector_fill_profile(spark: SparkSession, source: str) -> DataFrame:
    return co.sector_fill_profile(read_listings(spark, source))


def names_with_many_tickers(spark: SparkSession, source: str) -> DataFrame:
    return co.names_with_many_tickers(read_listings(spark, source))


def distinct_sector_values(spark: SparkSession, source: str) -> DataFrame:
    """Every raw sector value, spellings of missing included, with its row count."""
    return co.distinct_values(read_listings(spark, source), "sector")


def distinct_counts_listings(spark: SparkSession, source: str) -> DataFrame:
    return co.distinct_counts(read_listings(spark, source), co.COMPANY_COLUMNS)


def null_counts_listings(spark: SparkSession, source: str) -> DataFrame:
    """True nulls and missing spellings per company column, header copy included."""
    return co.null_counts(read_listings(spark, source), co.COMPANY_COLUMNS, tokens=MISSING_TOKENS).select(
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("missing").cast("bigint").alias("missing"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def clean_companies_csv(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned companies with a 0-based row index in ticker order, as written to CSV."""
    cleaned = co.clean_companies(read_listings(spark, source))
    return number_rows(cleaned, [F.col("ticker").asc()], "id", start=0).select("id", *co.COMPANY_COLUMNS)


def sector_imputation_model(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned companies whose sectors the voting rule leaves missing, filled by a text model."""
    return fill_with_model(co.clean_companies(read_listings(spark, source)))
