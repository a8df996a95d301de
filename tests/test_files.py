import os

from pyspark.sql import functions as F

from tickerlens.operators.companies import readable_companies
from tickerlens.operators.summary import ticker_summary
from tickerlens.sources.files import read_companies_csv, read_prices_csv, register_views
from tickerlens.sources.sinks import write_companies_csv
from tickerlens.sources.tables import read_listings, read_quotes
from tickerlens.plans.companies import clean_companies_csv

PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_prices_csv_round_trip(spark, data_root, workdir):
    quotes = read_quotes(spark, f"{data_root}/odd")
    path = os.path.join(workdir, "prices")
    quotes.select(*PRICE_COLUMNS).write.option("header", True).csv(path)
    back = read_prices_csv(spark, path)
    assert back.columns == PRICE_COLUMNS + ["loaded_at"]
    expected = quotes.where(F.col("date").isNotNull()).select(*PRICE_COLUMNS)
    assert _rows(back.select(*PRICE_COLUMNS)) == _rows(expected)


def test_concatenated_price_files_drop_inner_headers(spark, workdir):
    # Made-up price file for the test: two files concatenated, so the header repeats.
    path = os.path.join(workdir, "prices.csv")
    with open(path, "w") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\n")
        fh.write("AAA,1e-05,10.5,9.1,10,11,3000000000,2017-01-03\n")
        fh.write("ticker,open,close,adj_close,low,high,volume,date\n")
        fh.write("BBB,nan,abc,,1,2,7.5,2017-02-30\n")
        fh.write("CCC,N/A,20,19,19.5,21,100,2017-01-04\n")
    got = {r.ticker: r for r in read_prices_csv(spark, path).collect()}
    assert set(got) == {"AAA", "CCC"}
    assert got["AAA"].open == 1e-05 and got["AAA"].volume == 3000000000
    assert got["CCC"].open is None and got["CCC"].close == 20.0


def test_raw_companies_csv_keeps_quoted_commas(spark, data_root, workdir):
    listings = read_listings(spark, f"{data_root}/odd")
    path = os.path.join(workdir, "companies")
    listings.write.option("header", True).csv(path)
    back = read_companies_csv(spark, path)
    assert _rows(back) == _rows(readable_companies(listings))
    assert back.where(F.col("name").contains(",")).count() > 0


def test_cleaned_companies_csv_with_index(spark, data_root, workdir):
    indexed = clean_companies_csv(spark, f"{data_root}/odd")
    path = os.path.join(workdir, "clean")
    write_companies_csv(indexed, path)
    back = read_companies_csv(spark, path, indexed=True)
    assert _rows(back) == _rows(indexed)


def test_views_answer_sql(spark, data_root):
    source = f"{data_root}/sf0.001"
    names = register_views(spark, source, prefix="t_")
    assert names == ["t_quotes", "t_listings", "t_quote_lines", "t_settled_quotes", "t_companies"]
    by_sql = spark.sql(
        "SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM t_settled_quotes GROUP BY ticker"
    )
    by_api = ticker_summary(spark.table("t_settled_quotes")).select("ticker", "first_date", "last_date")
    assert _rows(by_sql) == _rows(by_api)
