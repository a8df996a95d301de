import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tickerlens.operators import signals
from tickerlens.operators.market import daily_returns
from tickerlens.operators.settle import VALUE_COLUMNS, settle_quotes
from tickerlens.operators.versions import quote_versions, quotes_as_of
from tickerlens.operators.volatility import volatility_forecast
from tickerlens.plans import history, tables
from tickerlens.plans.inputs import settled_quotes

JOBS = {
    "market_breadth": history,
    "trend_trades": history,
    "volume_event_study": history,
    "quote_history": tables,
}
FIRST = datetime.date(2014, 1, 1)


def day(n):
    return FIRST + datetime.timedelta(days=n)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_matches_reference_sql(spark, data_root, name, scale):
    source = f"{data_root}/{scale}"
    assert compare(getattr(JOBS[name], name)(spark, source), name, source) > 0


def test_highs_need_a_full_year_and_a_close_within_it(spark):
    rows = [("A", 0, 5.0), ("A", 364, 9.0), ("A", 365, 9.0), ("A", 366, 9.5), ("A", 367, 1.0), ("A", 800, 99.0), ("B", 365, 2.0), ("B", 366, 2.0), ("B", 367, 0.0)]
    quotes = spark.createDataFrame([(t, day(n), c) for t, n, c in rows], "ticker string, date date, close double")
    got = {r.date: tuple(r)[1:] for r in signals.market_breadth(quotes).collect()}
    assert got == {
        day(0): (1, 0, 0, 0, 0, 0),
        day(364): (1, 1, 0, 0, 0, 0),
        day(365): (2, 0, 0, 1, 0, 0),
        day(366): (2, 1, 0, 1, 1, 0),
        day(367): (1, 0, 1, 0, 0, 1),
        day(800): (1, 1, 0, 0, 0, 0),
    }


def test_trades_equal_a_plain_simulation(spark):
    chance = random.Random(5)
    rows, expected = [], []
    for t in range(6):
        # Prices in few steps, so that both averages are often equal.
        closes = [float(chance.choice([10, 10, 10, 11])) for _ in range(60)]
        rows += [(f"T{t}", day(n), c) for n, c in enumerate(closes)]
        above = [None if n < 7 else 2 * sum(closes[n - 3 : n + 1]) > sum(closes[n - 7 : n + 1]) for n in range(60)]
        for n in range(8, 60):
            if above[n] and above[n - 1] is False:
                end = next((m for m in range(n, 60) if not above[m]), None)
                sale = (None, None, None) if end is None else (day(end), closes[end], (closes[end] - closes[n]) / closes[n] * 100)
                expected.append((f"T{t}", day(n), closes[n], *sale))
    quotes = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = sorted(map(tuple, signals.trend_trades(quotes, short=4, long=8).collect()), key=lambda r: r[:2])
    assert got == expected and len(got) > 10


def test_a_jump_needs_volumes_on_all_dates_before(spark):
    steady = [("A", n, 10) for n in range(20)] + [("A", 20, 31), ("A", 21, 33), ("A", 22, None), ("A", 23, 900)]
    gap = [("B", n, 10) for n in range(20) if n != 4] + [("B", 20, 900)]
    quotes = spark.createDataFrame([(t, day(n), 1.0, v) for t, n, v in steady + gap], "ticker string, date date, close double, volume bigint")
    assert [(r.ticker, r.date) for r in signals.volume_jumps(quotes).collect()] == [("A", day(20))]
    study = signals.volume_event_study(quotes).orderBy("day_offset").collect()
    assert [r.day_offset for r in study] == list(range(-10, 21))
    assert [r.events for r in study] == [1] * 14 + [0] * 17
    assert len(signals.volume_event_study(quotes.limit(0)).collect()) == 31


def test_any_past_state_can_be_read_back(spark, data_root):
    quotes = spark.read.parquet(f"{data_root}/odd/quotes.parquet")
    versions = quote_versions(quotes.union(quotes)).persist()
    loads = [r[0] for r in quotes.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for moment in (loads[0], loads[len(loads) // 2], loads[-1]):
        then = settle_quotes(quotes.where(F.col("loaded_at") <= moment)).select("ticker", "date", *VALUE_COLUMNS)
        known = quotes_as_of(versions, moment)
        assert known.count() == then.count() > 0
        assert known.exceptAll(then).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_month_before(spark, data_root, scale):
    rows = history.volatility_forecast(spark, f"{data_root}/{scale}")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    got = rows.agg(error("forecast").alias("learned"), error("previous").alias("naive"), F.min("forecast").alias("least"), F.count("forecast").alias("n"))
    got = got.first()
    assert got.learned <= 0.9 * got.naive
    assert got.least >= 0 and got.n == rows.count() == rows.select("ticker", "month").distinct().count()


def test_later_quotes_leave_a_forecast_unchanged(spark, data_root):
    settled = settled_quotes(spark, f"{data_root}/sf0.01")
    month = datetime.date(2014, 3, 1)
    later = F.col("date") >= month
    changed = settled.withColumn("close", F.when(later, F.col("close") * (1 + F.dayofmonth("date") % 3)).otherwise(F.col("close")))
    results = [
        {(r.ticker, r.month): r.forecast for r in volatility_forecast(daily_returns(q)).where(F.col("month") <= month).collect()}
        for q in (settled, changed, settled.where(~later))
    ]
    assert len(results[0]) > 10
    for other in results[1:]:
        assert other.keys() == results[0].keys()
        assert all(other[k] == pytest.approx(v, rel=1e-9) for k, v in results[0].items())
