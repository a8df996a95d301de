import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tickerlens.operators import market
from tickerlens.plans import sectors


def day(n):
    return datetime.date(2015, 12, 21) + datetime.timedelta(days=n)


def generated_quotes(tickers=12, days=30, base=1.0):
    """Random walks with gaps, some closes of 0 or missing."""
    chance = random.Random(8)
    rows = []
    for t in range(tickers):
        close = base * chance.uniform(5, 50)
        for n in range(chance.randrange(5), days):
            close *= 1 + chance.gauss(0, 0.02)
            if chance.random() > 0.15:
                rows.append((f"T{t:02d}", day(n), chance.choice([close] * 20 + [0.0, None])))
    return rows


def test_market_risk_equals_numpy_at_large_prices(spark):
    rows = generated_quotes(base=1e7)
    closes = {(t, d): c for t, d, c in rows if c}
    dates = sorted({d for _, d in closes})
    steps = [(t, b, closes[t, a], closes[t, b]) for a, b in zip(dates, dates[1:]) for t in sorted({k[0] for k in closes}) if (t, a) in closes and (t, b) in closes]
    sums = defaultdict(lambda: [0.0, 0.0])
    for _, d, p, c in steps:
        sums[d][0] += p
        sums[d][1] += c
    series = defaultdict(list)
    for t, d, p, c in steps:
        series[t, d.year].append(((c - p) / p * 100, (sums[d][1] - sums[d][0]) / sums[d][0] * 100))
    expected = {k: np.array(v).T for k, v in series.items() if len(v) > 1}
    got = market.ticker_market_risk(spark.createDataFrame(rows, "ticker string, date date, close double")).collect()
    assert len(got) == len(expected) > 12
    for r in got:
        own, whole = expected[r.ticker, r.year]
        assert r.returns == len(own)
        assert r.volatility == pytest.approx(np.std(own, ddof=1), rel=1e-9)
        assert r.beta == pytest.approx(np.cov(own, whole)[0, 1] / np.var(whole, ddof=1), rel=1e-7)


def test_joining_and_leaving_tickers_do_not_move_the_index(spark):
    rows = [("A", day(0), 10.0), ("A", day(1), 11.0), ("B", day(1), 900.0), ("A", day(4), 22.0), ("C", day(5), 1.0), ("B", day(6), 450.0), ("D", day(0), 0.0)]
    groups = spark.createDataFrame([(t, "X") for t in "ABCD"], "ticker string, sector string")
    for scale in (1.0, 1000.0):
        quotes = spark.createDataFrame([(t, d, scale * c) for t, d, c in rows], "ticker string, date date, close double")
        got = market.sector_index(quotes, groups).orderBy("date").collect()
        assert [(r.date, r.tickers) for r in got] == [(day(0), 1), (day(1), 2), (day(4), 1), (day(5), 1), (day(6), 1)]
        assert [r.index_level for r in got] == pytest.approx([100, 110, 220, 220, 110])


def test_winner_groups_equal_plain_ranking(spark):
    chance = random.Random(3)
    # Few distinct returns, so that many tickers tie.
    rows = [(f"T{t:03d}", y, float(chance.randrange(-20, 20))) for y in (2010, 2011, 2013) for t in range(137) if chance.random() > 0.2]
    rows += [("A", 2016, 1.0), ("B", 2016, 1.0), ("C", 2016, 2.0)]
    returns = {(t, y): p for t, y, p in rows}
    expected = defaultdict(list)
    for year in (2010, 2011, 2013, 2016):
        ranked = sorted((-p, t) for (t, y), p in returns.items() if y == year)
        for r, (p, t) in enumerate(ranked):
            expected[year, 1 + 5 * r // len(ranked)].append((-p, returns.get((t, year + 1))))
    result = market.winner_persistence(spark.createDataFrame(rows, "ticker string, year int, pct double").repartition(5))
    got = {(r.year, r.rank_group): r for r in result.collect()}
    assert got.keys() == expected.keys()
    for key, members in expected.items():
        later = [n for _, n in members if n is not None]
        assert (got[key].tickers, got[key].followed) == (len(members), len(later))
        assert got[key].pct == pytest.approx(np.mean([p for p, _ in members]))
        assert got[key].next_pct == (pytest.approx(np.mean(later)) if later else None)


def test_current_figures_are_those_of_the_sector_report(spark, data_root):
    source = f"{data_root}/sf0.01"
    changes = sectors.sector_report_restatements(spark, source).where(F.col("current_gainer").isNotNull())
    got = changes.select("sector", "year", "current_pct", "current_gainer", "current_leader", "current_volume").collect()
    report = sectors.sector_report(spark, source).select("sector", "year", "sector_pct", "top_gainer", "top_volume_ticker", "top_volume")
    assert sorted(map(tuple, got)) == sorted(map(tuple, report.collect()))


def test_reconciled_statuses(spark):
    from tickerlens.operators.reconcile import reconcile_closes

    loads = [datetime.datetime(2016, 1, n) for n in (1, 2)]
    quotes = spark.createDataFrame(
        [("A", day(0), 1.0, loads[0]), ("A", day(0), 2.0, loads[1]), ("A", day(0), None, loads[1]), ("A", day(1), 3.0, loads[0])]
        + [("A", day(1), None, loads[1]), ("A", None, 9.0, loads[1]), ("B", day(0), 5.0, loads[0])],
        "ticker string, date date, close double, loaded_at timestamp",
    )
    lines = [("A", 0, 2.0, 2.0, "current"), ("A", 0, 1.0, 2.0, "replaced"), ("A", 0, None, 2.0, "replaced"), ("A", 0, 7.0, 2.0, "different")]
    lines += [("A", 1, None, None, "current"), ("A", 1, 3.0, None, "replaced"), ("a", 0, 2.0, None, "missing"), ("A", 9, None, None, "missing")]
    lines += [("B", 0, None, 5.0, "different"), ("B", 0, None, 5.0, "different")]
    parsed = spark.createDataFrame([(n, t, day(d), c) for n, (t, d, c, *_) in enumerate(lines)], "line_id long, ticker string, date date, close double")
    got = sorted((r.line_id, r.settled_close, r.status) for r in reconcile_closes(parsed, quotes).collect())
    assert got == [(n, *line[3:]) for n, line in enumerate(lines)]
