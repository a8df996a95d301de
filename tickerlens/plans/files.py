"""Jobs that start from raw price and company files and work on named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import sectors as sx
from tickerlens.operators.calendar import filter_years
from tickerlens.operators.companies import COMPANY_COLUMNS, DESCRIPTIVE_COLUMNS, clean_companies
from tickerlens.operators.settle import merge_copies
from tickerlens.plans.sectors import REPORT_YEARS
from tickerlens.session import scratch_folder
from tickerlens.sources import lines as ln
from tickerlens.sources.sinks import load_table
from tickerlens.sources.tables import read_quote_lines

QUOTES_TABLE, COMPANIES_TABLE = "file_quotes", "file_companies"


def load_file_tables(
    price_lines: DataFrame, company_lines: DataFrame, location: str, quotes_table: str = QUOTES_TABLE, companies_table: str = COMPANIES_TABLE
) -> None:
    """Replaces the contents of both named tables with what the raw lines hold.

    Quotes have one row per ticker and date: files carry no load time, so the
    greatest values win (the least low). Companies have one row per ticker, the
    greatest text of each column, then cleaned with missing sectors filled.
    """
    quotes = merge_copies(ln.typed_quotes(ln.price_fields(price_lines)))
    load_table(quotes, quotes_table, f"{location}/quotes")
    companies = ln.typed_companies(ln.company_fields(company_lines))
    merged = companies.groupBy("ticker").agg(*[F.max(c).alias(c) for c in DESCRIPTIVE_COLUMNS])
    load_table(clean_companies(merged).select(*COMPANY_COLUMNS), companies_table, f"{location}/companies")


def sector_report_from_tables(
    spark: SparkSession, years: tuple[int, int] = REPORT_YEARS, quotes_table: str = QUOTES_TABLE, companies_table: str = COMPANIES_TABLE
) -> DataFrame:
    """The yearly sector report over the named tables, each ticker between its own first and last dates."""
    return sx.sector_report_own(filter_years(spark.table(quotes_table), *years), spark.table(companies_table))


def sector_report_from_files(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Loads the stored raw lines into named tables and reports on them."""
    lines = read_quote_lines(spark, source)
    load_file_tables(ln.lines_of(lines, "prices_"), ln.lines_of(lines, "companies_"), scratch_folder(spark, "file-tables"))
    return sector_report_from_tables(spark, years)
