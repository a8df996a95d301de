import os
from datetime import date

import duckdb

from tickerlens.plans import files, jobs
from tickerlens.plans.sql import reference_sql

PRICES = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,10,1,1,1,100,2015-01-02
AAA,1,15,1,1,1,100,2015-12-30
BBB,1,20,1,1,1,5000000000,2015-01-02
BBB,1,10,1,1,1,nan,2015-12-30
BBB,1,abc,1,1,1,7,2015-12-31
bbb,1,1,1,1,1,1,2015-12-31
CCC,1,4,1,1,1,1,2020-01-02
broken line
"""
MORE_PRICES = """﻿ticker,open,close,adj_close,low,high,volume,date
AAA,1,12,1,1,1,90,2015-12-30
AAA,1,15,1,1,1,100,2015-12-30
"""
COMPANIES = """﻿ticker,exchange,name,sector,industry
AAA,NORTHEX,"Ember, Inc.",ENERGY,Oil
AAA,NORTHEX,"Ember, Inc.",ENERGY,Oil
BBB,NORTHEX,"Ember, Inc.",nan,
DDD,NORTHEX,"Ember, Inc.",ENERGY,Oil
"""


def write_files(folder):
    """Made-up raw files, some lines repeated."""
    for name, text in {"prices/a.csv": PRICES, "prices/b.csv": MORE_PRICES, "companies/c.csv": COMPANIES}.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    return ["--prices", f"{folder}/prices", "--companies", f"{folder}/companies", "--output", f"{folder}/out"]


def test_submitted_job_loads_named_tables_and_reports(spark, workdir):
    arguments = write_files(workdir)
    for _ in range(2):  # a second run replaces the tables' contents
        jobs.main(["sector_report_from_files", *arguments, "--quotes-table", "job_quotes", "--companies-table", "job_companies"])
        assert spark.table("job_quotes").count() == 7 and spark.table("job_companies").count() == 3
    report = spark.read.parquet(f"{workdir}/out/sector_report").collect()
    assert [tuple(r) for r in report] == [("ENERGY", 2015, (25 - 30) / 30 * 100, "AAA", 50.0, "BBB", 5000000007)]
    assert report == files.sector_report_from_tables(spark, quotes_table="job_quotes", companies_table="job_companies").collect()


def test_any_job_starts_from_raw_files(spark, workdir):
    assert jobs.main(["ticker_summary", *write_files(workdir)]) == 0
    got = {r.ticker: r for r in spark.read.parquet(f"{workdir}/out/ticker_summary").collect()}
    assert got.keys() == {"AAA", "BBB", "bbb", "CCC"} and got["BBB"].last_date == date(2015, 12, 31)
