"""Submitted batch jobs: read a source location, write results to an output location.

Usage (after shipping the package with ``--py-files``)::

    spark-submit jobs.py ticker_summary --input IN --output OUT
    spark-submit jobs.py sector_report --input IN --output OUT --first-year 2009 --last-year 2018
    spark-submit jobs.py similar_tickers --input IN --output OUT --year 2017 --threshold 1
    spark-submit jobs.py sector_report_from_files --prices FILES --companies FILES --output OUT
    spark-submit jobs.py stream_sector_report --input IN --output OUT

IN holds the stored tables (and, for streams, the folder ``arrivals`` where quote
files land). Instead of it, ``--prices`` and ``--companies`` name
raw comma-separated files, which are first stored as tables under OUT.

Each job writes its table(s) as Parquet under OUT, replacing earlier contents,
plus the text or CSV file its consumers read where it has one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickerlens.operators import text
from tickerlens.plans import companies, files, history, ingest, quality, sectors, similarity
from tickerlens.session import build_session
from tickerlens.sources import sinks
from tickerlens.sources.files import store_files
from tickerlens.sources.lines import read_lines
from tickerlens.streaming import jobs as streams


def _ticker_summary(spark: SparkSession, a) -> None:
    summary = history.ticker_summary(spark, a.input)
    sinks.write_table(summary, f"{a.output}/ticker_summary")
    sinks.write_text_report(text.ticker_report_lines(summary), f"{a.output}/ticker_summary_report")


def _sector_report(spark: SparkSession, a) -> None:
    report = sectors.sector_report(
        spark, a.input, (a.first_year, a.last_year), calendar=a.calendar, ties=a.ties, dense=a.dense
    )
    sinks.write_table(report, f"{a.output}/sector_report")
    sinks.write_text_report(text.sector_report_lines(report), f"{a.output}/sector_report_text")


def _similar_tickers(spark: SparkSession, a) -> None:
    calendar = "own" if a.calendar == "own" else "market"
    pairs = similarity.similar_tickers(
        spark, a.input, a.year, a.threshold, calendar=calendar, drop_flat=a.drop_flat, both_orders=a.both_orders
    )
    sinks.write_table(pairs, f"{a.output}/similar_tickers")
    sinks.write_text_report(text.pair_lines(pairs), f"{a.output}/similar_pairs_text")


def _clean_companies(spark: SparkSession, a) -> None:
    sinks.write_table(companies.clean_companies(spark, a.input), f"{a.output}/clean_companies")
    sinks.write_companies_csv(companies.clean_companies_csv(spark, a.input), f"{a.output}/clean_companies_csv")


def _settle_quotes(spark: SparkSession, a) -> None:
    sinks.write_table(history.settle_quotes(spark, a.input), f"{a.output}/settled_quotes")


def _ingest_price_lines(spark: SparkSession, a) -> None:
    sinks.write_table(ingest.ingest_price_lines(spark, a.input), f"{a.output}/price_quotes")
    sinks.write_table(ingest.price_line_quarantine(spark, a.input), f"{a.output}/price_quarantine")


def _ingest_company_lines(spark: SparkSession, a) -> None:
    from tickerlens.sources import lines as ln
    from tickerlens.sources.tables import read_quote_lines

    accepted, rejected = ln.parse_company_lines(read_quote_lines(spark, a.input))
    sinks.write_table(accepted, f"{a.output}/companies")
    sinks.write_table(rejected, f"{a.output}/company_quarantine")


def _split_mixed_records(spark: SparkSession, a) -> None:
    records = ingest.split_mixed_records(spark, a.input)
    sinks.write_table(records.where("kind = 'quote'"), f"{a.output}/mixed_quotes")
    sinks.write_table(records.where("kind = 'company'"), f"{a.output}/mixed_companies")


def _invalid_quote_audit(spark: SparkSession, a) -> None:
    sinks.write_table(quality.invalid_quote_audit(spark, a.input), f"{a.output}/quote_quarantine")


def _upsert_quote_revisions(spark: SparkSession, a) -> None:
    from tickerlens.operators.merge import merge_quote_batches
    from tickerlens.sources.tables import read_quotes

    merge_quote_batches(read_quotes(spark, a.input), f"{a.output}/quotes_target")


def _sector_report_from_files(spark: SparkSession, a) -> None:
    tables = (a.quotes_table, a.companies_table)
    files.load_file_tables(read_lines(spark, a.prices), read_lines(spark, a.companies), f"{a.output}/tables", *tables)
    report = files.sector_report_from_tables(spark, (a.first_year, a.last_year), *tables)
    sinks.write_table(report, f"{a.output}/sector_report")


def _stream_sector_report(spark: SparkSession, a) -> None:
    """Reads what has arrived in IN/arrivals since the last run and brings the report up to date."""
    arrivals = streams.quote_arrivals(spark, f"{a.input}/arrivals")
    report = streams.sector_report_stream(
        arrivals, companies.clean_companies(spark, a.input), f"{a.output}/state", (a.first_year, a.last_year)
    )
    sinks.write_table(report, f"{a.output}/sector_report")


#: Jobs that read raw files themselves.
FROM_FILES = {"sector_report_from_files": _sector_report_from_files}
JOBS = FROM_FILES | {
    "ticker_summary": _ticker_summary,
    "sector_report": _sector_report,
    "similar_tickers": _similar_tickers,
    "clean_companies": _clean_companies,
    "settle_quotes": _settle_quotes,
    "ingest_price_lines": _ingest_price_lines,
    "ingest_company_lines": _ingest_company_lines,
    "split_mixed_records": _split_mixed_records,
    "invalid_quote_audit": _invalid_quote_audit,
    "upsert_quote_revisions": _upsert_quote_revisions,
    "stream_sector_report": _stream_sector_report,
}


def parse_args(argv=None):
    p = argparse.ArgumentParser(description="Run a tickerlens batch job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", help="location holding quotes/listings/quote_lines Parquet tables")
    p.add_argument("--prices", help="raw price files, instead of --input")
    p.add_argument("--companies", help="raw company files, instead of --input")
    p.add_argument("--quotes-table", default=files.QUOTES_TABLE, help="named table that the price files are loaded into")
    p.add_argument("--companies-table", default=files.COMPANIES_TABLE, help="named table that the company files are loaded into")
    p.add_argument("--output", required=True, help="location to write results under")
    p.add_argument("--first-year", type=int, default=2009)
    p.add_argument("--last-year", type=int, default=2018)
    p.add_argument("--year", type=int, default=2017)
    p.add_argument("--threshold", type=float, default=1.0, help="percentage points")
    p.add_argument("--calendar", choices=["market", "classified", "own"], default="market")
    p.add_argument("--ties", choices=["first", "all"], default="first")
    p.add_argument("--dense", action="store_true")
    p.add_argument("--drop-flat", action="store_true")
    p.add_argument("--both-orders", action="store_true")
    args = p.parse_args(argv)
    from_files = bool(args.prices and args.companies)
    if not (from_files or (args.input and args.job not in FROM_FILES)):
        p.error(f"{args.job} needs --prices and --companies" + ("" if args.job in FROM_FILES else ", or --input"))
    return args


def main(argv=None) -> int:
    args = parse_args(argv)
    spark = build_session(f"tickerlens-{args.job}")
    if args.input is None and args.job not in FROM_FILES:
        args.input = store_files(spark, args.prices, args.companies, f"{args.output}/source")
    JOBS[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
