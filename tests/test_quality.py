import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tickerlens.plans import quality

JOBS = [
    "duplicate_quote_audit",
    "revision_audit",
    "invalid_quote_audit",
    "late_quote_report",
    "missing_trading_days",
    "ticker_freshness",
    "orphan_quotes",
    "listings_without_quotes",
    "active_tickers_by_year",
    "null_counts_quotes",
    "distinct_counts_quotes",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    source = f"{data_root}/{scale}"
    compare(getattr(quality, name)(spark, source), name, source)


def test_price_rules_by_hand(spark):
    from tickerlens.operators.audits import price_rules

    # close, low, high, open, volume, adj_close and the rules that each made-up row breaks
    rows = [
        (5.0, 4.0, 6.0, 5.0, 1, 5.0, ""),
        (3.0, 4.0, None, 5.0, 1, 5.0, ""),
        (9.0, None, 6.0, 5.0, 1, 5.0, ""),
        (3.0, 4.0, 6.0, 5.0, 1, 5.0, "close_outside"),
        (None, 4.0, 6.0, 7.0, 1, 5.0, "no_close open_outside"),
        (5.0, 6.0, 4.0, None, -1, 0.0, "low_above_high close_outside bad_volume bad_adjusted"),
        (0.0, 0.0, 1.0, None, None, None, "bad_close"),
    ]
    columns = "close double, low double, high double, open double, volume long, adj_close double, expected string"
    quotes = spark.createDataFrame(rows, columns).withColumn("date", F.lit("2015-01-02").cast("date"))
    broken = F.concat_ws(" ", *[F.when(rule, F.lit(code)) for code, rule in price_rules()])
    assert all(r.got == r.expected for r in quotes.select("expected", broken.alias("got")).collect())
