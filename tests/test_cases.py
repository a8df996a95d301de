"""Hand-sized cases: each input row is written out so the expected result can be checked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlens.operators import calendar as cal
from tickerlens.operators import sectors as sx
from tickerlens.operators import similarity as sim
from tickerlens.operators.companies import clean_companies, group_mode
from tickerlens.operators.settle import settle_quotes
from tickerlens.operators.summary import ticker_summary

QUOTES = "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date date, loaded_at timestamp"
LISTINGS = "ticker string, exchange string, name string, sector string, industry string"
LOAD = dt.datetime(2018, 1, 2, 12, 0)


def quote(ticker, day, close, low, high, volume, loaded=LOAD):
    c, lo, hi = float(close), float(low), float(high)
    return (ticker, c, c, c, lo, hi, volume, dt.date.fromisoformat(day), loaded)


# Made-up tickers and prices for the test.
FIVE = [
    quote("AAA", "2017-01-03", 10, 9.5, 10.5, 100),
    quote("AAA", "2017-12-29", 12, 11.5, 12.5, 200),
    quote("BBB", "2017-01-03", 20, 19, 21, 400),
    quote("BBB", "2017-12-29", 18, 17, 19, 100),
    quote("CCC", "2017-06-01", 5, 4.5, 5.5, 50),
    quote("CCC", "2017-12-29", 15, 14, 16, 50),
    quote("DDD", "2017-01-03", 40, 39, 41, 70),
    quote("DDD", "2017-09-29", 50, 49, 51, 30),
    quote("EEE", "2008-12-31", 8, 7, 9, 10),
    quote("EEE", "2017-12-29", 6, 5, 7, 10),
]
FIVE_LISTINGS = [
    ("AAA", "EAST", "A Co", "TECH", "X"),
    ("BBB", "EAST", "B Co", "TECH", "X"),
    ("CCC", "EAST", "C Co", "TECH", "X"),
    ("DDD", "WEST", "D Co", "ENERGY", "Y"),
    ("EEE", "WEST", "E Co", None, "Z"),
]


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(FIVE, QUOTES), spark.createDataFrame(FIVE_LISTINGS, LISTINGS)


def test_summary_compares_prices_as_numbers(five):
    quotes, _ = five
    got = [tuple(r) for r in ticker_summary(settle_quotes(quotes)).collect()]
    d = dt.date.fromisoformat
    assert got == [
        ("AAA", d("2017-01-03"), d("2017-12-29"), 20.0, 9.5, 12.5),
        ("BBB", d("2017-01-03"), d("2017-12-29"), -10.0, 17.0, 21.0),
        ("CCC", d("2017-06-01"), d("2017-12-29"), 200.0, 4.5, 16.0),
        ("EEE", d("2008-12-31"), d("2017-12-29"), -25.0, 5.0, 9.0),
        ("DDD", d("2017-01-03"), d("2017-09-29"), 25.0, 39.0, 51.0),
    ]


def _report_inputs(quotes, listings):
    year = cal.filter_years(quotes, 2017, 2017)
    return settle_quotes(year), clean_companies(listings), cal.period_bounds(year, "year")


def test_sector_report_market(five):
    settled, companies, bounds = _report_inputs(*five)
    got = [tuple(r) for r in sx.sector_report(settled, companies, bounds).collect()]
    assert got == [("TECH", 2017, 50.0, "AAA", 20.0, "BBB", 500)]


def test_sector_report_dense_adds_a_row_without_gainer(spark, five):
    settled, companies, bounds = _report_inputs(*five)
    got = [tuple(r) for r in sx.sector_report_dense(settled, companies, bounds, 2017, 2017).collect()]
    assert got == [("ENERGY", 2017, None, None, None, "DDD", 100), ("TECH", 2017, 50.0, "AAA", 20.0, "BBB", 500)]


def test_sector_report_own(five):
    settled, companies, _ = _report_inputs(*five)
    got = [tuple(r) for r in sx.sector_report_own(settled, companies).collect()]
    assert got == [("ENERGY", 2017, 25.0, "DDD", 25.0, "DDD", 100), ("TECH", 2017, 50.0, "CCC", 200.0, "BBB", 500)]


def test_market_and_classified_bounds_differ(spark, five):
    quotes, listings = five
    # An extra quote of the sector-less ticker moves only the market's first date.
    extra = spark.createDataFrame([quote("EEE", "2017-01-02", 7, 6, 8, 10)], QUOTES)
    quotes = quotes.unionByName(extra)
    settled, companies, market = _report_inputs(quotes, listings)
    assert sx.sector_report(settled, companies, market).count() == 0
    classified_quotes = cal.filter_years(quotes, 2017, 2017).join(
        companies.where("sector is not null").select("ticker"), "ticker", "left_semi"
    )
    classified = cal.period_bounds(classified_quotes, "year")
    got = [tuple(r) for r in sx.sector_report(settled, companies, classified).collect()]
    assert got == [("TECH", 2017, 50.0, "AAA", 20.0, "BBB", 500)]


def test_all_ties_reports_every_combination(spark):
    rows = [
        quote("AAA", "2017-01-03", 10, 10, 10, 300),
        quote("AAA", "2017-12-29", 11, 11, 11, 0),
        quote("BBB", "2017-01-03", 20, 20, 20, 100),
        quote("BBB", "2017-12-29", 22, 22, 22, 150),
        quote("CCC", "2017-01-03", 5, 5, 5, 300),
    ]
    listings = [("AAA", "E", "A", "TECH", None), ("BBB", "E", "B", "TECH", None), ("CCC", "E", "C", "TECH", None)]
    settled, companies, bounds = _report_inputs(spark.createDataFrame(rows, QUOTES), spark.createDataFrame(listings, LISTINGS))
    got = sorted(tuple(r)[3:] for r in sx.sector_report_all_ties(settled, companies, bounds).collect())
    assert got == [("AAA", 10.0, "AAA", 300), ("AAA", 10.0, "CCC", 300), ("BBB", 10.0, "AAA", 300), ("BBB", 10.0, "CCC", 300)]
    single = [tuple(r)[3:] for r in sx.sector_report(settled, companies, bounds).collect()]
    assert single == [("AAA", 10.0, "AAA", 300)]


def test_settling_keeps_latest_load_and_merges_equal_loads(spark):
    later = dt.datetime(2018, 3, 1)
    rows = [
        ("AAA", 1.0, 10.0, 9.0, 9.0, 11.0, 100, dt.date(2017, 1, 3), LOAD),
        ("AAA", 1.0, 10.0, 9.0, 9.0, 11.0, 100, dt.date(2017, 1, 3), LOAD),
        ("AAA", 2.0, None, None, 8.5, 12.0, None, dt.date(2017, 1, 3), later),
        ("AAA", None, 10.5, 9.5, 8.0, None, 3_000_000_000, dt.date(2017, 1, 3), later),
        ("AAA", 1.0, 10.0, 9.0, 9.0, 11.0, 100, None, LOAD),
    ]
    got = settle_quotes(spark.createDataFrame(rows, QUOTES)).collect()
    assert [tuple(r) for r in got] == [("AAA", dt.date(2017, 1, 3), 2.0, 10.5, 9.5, 8.0, 12.0, 3_000_000_000, later)]


@pytest.mark.parametrize(
    "sectors, with_votes, known_only",
    [
        (["TECH", "TECH", None], "TECH", "TECH"),
        (["TECH", None], None, "TECH"),
        (["TECH", None, None], None, "TECH"),
        (["ENERGY", "ENERGY", "TECH", "TECH", None], "TECH", "TECH"),
        ([None], None, None),
    ],
)
def test_sector_fill_rules(spark, sectors, with_votes, known_only):
    # Made-up share classes of one company for the test.
    rows = [(f"T{i}", "EAST", "One, Inc.", s, None) for i, s in enumerate(sectors)]
    rows.append(("ticker", "exchange", "name", "sector", "industry"))
    listings = spark.createDataFrame(rows, LISTINGS)
    for missing_votes, expected in ((True, with_votes), (False, known_only)):
        out = {r.ticker: r for r in clean_companies(listings, missing_votes).collect()}
        assert "ticker" not in out
        for i, s in enumerate(sectors):
            r = out[f"T{i}"]
            assert r.name == "One  Inc."
            assert r.sector == (s if s is not None else expected)


def test_mode_reports_ties(spark):
    rows = [("A", "E", "N", "TECH", None), ("B", "E", "N", "ENERGY", None), ("C", "E", "M", "nan", None)]
    df = spark.createDataFrame(rows, LISTINGS)
    got = {r.name: tuple(r)[1:] for r in group_mode(df, "name", "sector").collect()}
    assert got == {"N": ("TECH", 1, True), "M": ("nan", 1, False)}


def _vectors(spark, pairs):
    """Two-ticker vectors: January given, every other month 2.000 on both sides."""
    rows = []
    for i, (a, b) in enumerate(pairs):
        rest = [2000] * 11
        if a is not None:
            rows.append((f"A{i}", [a] + rest))
        rows.append((f"B{i}", [b] + rest))
    return spark.createDataFrame(rows, "ticker string, milli array<bigint>")


def test_threshold_cases(spark):
    cases = [(1003, 2003), (1003, 2004), (-400, 500), (0, 500), (None, 500)]
    vectors = _vectors(spark, cases)
    pairs = {(r.ticker_a, r.ticker_b) for r in sim.similarity_join(vectors, 1.0).collect()}
    same_case = {p for p in pairs if p[0][1:] == p[1][1:]}
    assert same_case == {("A0", "B0"), ("A2", "B2"), ("A3", "B3")}
    flat = {(r.ticker_a, r.ticker_b) for r in sim.similarity_join(sim.drop_flat(vectors), 1.0).collect()}
    assert ("A3", "B3") not in flat and ("A0", "B0") in flat


def test_band_join_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(300):
        base = rng.choice([0, 0, 1500, -2500, 40000])
        rows.append((f"T{i:03d}", [base + rng.randint(-1500, 1500) for _ in range(12)]))
    # A flat ticker and exact duplicates of one vector.
    rows.append(("FLAT", [0] * 12))
    rows.append(("DUP1", rows[0][1]))
    rows.append(("DUP2", rows[0][1]))
    vectors = spark.createDataFrame(rows, "ticker string, milli array<bigint>").repartition(7)
    for threshold in (0.5, 1.0, 2.0):
        t = int(threshold * 1000)
        got = {(r.ticker_a, r.ticker_b) for r in sim.similarity_join(vectors, threshold).collect()}
        want = {
            (a, b)
            for a, va in rows
            for b, vb in rows
            if a < b and all(abs(x - y) <= t for x, y in zip(va, vb))
        }
        assert got == want and len(want) > 0
    for months in ((0, 6), (3, 11)):
        got = {(r.ticker_a, r.ticker_b) for r in sim.band_join_candidates(vectors, 1000, months).where(sim.within(1000)).collect()}
        want = {(a, b) for a, va in rows for b, vb in rows if a < b and all(abs(x - y) <= 1000 for x, y in zip(va, vb))}
        assert got == want
    counts = {r.threshold: r.pairs for r in sim.pair_counts(vectors, [0.5, 1, 2, 5]).collect()}
    assert counts[0.5] <= counts[1.0] <= counts[2.0] <= counts[5.0]


def test_results_ignore_row_order_and_partitioning(spark, data_root):
    from tickerlens.sources.tables import read_quotes

    quotes = read_quotes(spark, f"{data_root}/odd")
    a = sorted(tuple(r) for r in ticker_summary(settle_quotes(quotes.repartition(1))).collect())
    b = sorted(tuple(r) for r in ticker_summary(settle_quotes(quotes.orderBy(F.rand(3)).repartition(17))).collect())
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_or_nested_loops(spark, data_root):
    from tickerlens.plans import history, sectors, similarity

    src = f"{data_root}/sf0.001"
    summary_plan = _plan(history.ticker_summary(spark, src))
    assert "Join" not in summary_plan
    for df in (history.ticker_summary(spark, src), sectors.sector_report(spark, src), similarity.similar_tickers(spark, src)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_drawdown_finds_deepest_fall_from_running_peak(spark):
    from tickerlens.operators.drawdowns import yearly_drawdowns

    # Made-up closes for the test: peak 12 on 01-05 (again on 01-09), trough 9 on 01-06.
    closes = [("01-03", 10), ("01-04", 11), ("01-05", 12), ("01-06", 9), ("01-09", 12), ("01-10", 10.5)]
    rows = [quote("AAA", f"2017-{d}", c, c, c, 1) for d, c in closes]
    rows.append(quote("BBB", "2017-01-03", 5, 5, 5, 1))
    rows.append(quote("BBB", "2017-01-04", 6, 6, 6, 1))
    got = {r.ticker: tuple(r)[2:] for r in yearly_drawdowns(spark.createDataFrame(rows, QUOTES)).collect()}
    d = dt.date.fromisoformat
    assert got["AAA"] == (d("2017-01-05"), 12.0, d("2017-01-06"), 9.0, -25.0)
    assert got["BBB"] == (d("2017-01-03"), 5.0, d("2017-01-03"), 5.0, 0.0)


def test_report_options_combine(five):
    settled, companies, bounds = _report_inputs(*five)
    dense_ties = [
        tuple(r)
        for r in sx.sector_report(settled, companies, bounds, ties="all", dense=True, years=(2017, 2017)).collect()
    ]
    assert dense_ties == [("ENERGY", 2017, None, None, None, "DDD", 100), ("TECH", 2017, 50.0, "AAA", 20.0, "BBB", 500)]
    own_dense = [
        tuple(r)
        for r in sx.sector_report(settled, companies, calendar="own", dense=True, years=(2016, 2017)).collect()
    ]
    assert own_dense == [
        ("ENERGY", 2016, None, None, None, None, None),
        ("ENERGY", 2017, 25.0, "DDD", 25.0, "DDD", 100),
        ("TECH", 2016, None, None, None, None, None),
        ("TECH", 2017, 50.0, "CCC", 200.0, "BBB", 500),
    ]
    with pytest.raises(ValueError):
        sx.sector_report(settled, companies, calendar="weekly")
