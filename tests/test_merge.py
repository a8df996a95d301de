import pytest
from pyspark.sql import functions as F

from tickerlens.operators.merge import finished_days, merge_quote_batches
from tickerlens.operators.settle import settle_quotes
from tickerlens.sources.tables import read_quotes


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_settling_everything(spark, data_root, workdir, scale):
    quotes = read_quotes(spark, f"{data_root}/{scale}")
    merged = merge_quote_batches(quotes, f"{workdir}/target", days_per_step=900)
    assert _rows(merged) == _rows(settle_quotes(quotes))


def test_merge_survives_stops_and_restarts(spark, data_root, workdir):
    quotes = read_quotes(spark, f"{data_root}/sf0.001")
    target = f"{workdir}/target"
    merge_quote_batches(quotes, target, days_per_step=300, stop_after_steps=1)
    first = finished_days(spark, target)
    assert 0 < len(first) < 5000
    merge_quote_batches(quotes, target, days_per_step=200, stop_after_steps=2)
    second = finished_days(spark, target)
    assert first.keys() < second.keys()
    final = merge_quote_batches(quotes, target, days_per_step=400)
    all_days = {r.d for r in quotes.select(F.to_date(F.col("loaded_at")).alias("d")).distinct().collect()}
    assert finished_days(spark, target).keys() == all_days
    assert _rows(final) == _rows(settle_quotes(quotes))
    # Running again finds nothing to do and changes nothing.
    again = merge_quote_batches(quotes, target, days_per_step=400)
    assert _rows(again) == _rows(final)


def test_earlier_load_never_replaces(spark, workdir):
    # Made-up quotes for the test: a revision, then a stale copy loaded earlier.
    schema = "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date date, loaded_at timestamp"
    rows = spark.createDataFrame(
        [
            ("AAA", 1.0, 10.0, 10.0, 9.0, 11.0, 100, "2017-01-03", "2017-01-03 23:00:00"),
            ("AAA", 1.0, 12.0, 12.0, 8.0, 13.0, 150, "2017-01-03", "2017-01-20 10:00:00"),
            ("AAA", 1.0, 11.0, 11.0, 7.5, 12.0, 120, "2017-01-03", "2017-01-20 10:00:00"),
            ("BBB", 2.0, 20.0, 20.0, 19.0, 21.0, 50, None, "2017-01-04 23:00:00"),
        ],
        "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date string, loaded_at string",
    ).selectExpr("ticker", "open", "close", "adj_close", "low", "high", "volume", "cast(date as date) date", "cast(loaded_at as timestamp) loaded_at")
    out = merge_quote_batches(rows, f"{workdir}/t", days_per_step=1).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.close, r.low, r.high, r.volume) == (12.0, 7.5, 13.0, 150)
    assert schema


def test_rows_that_arrive_later_on_a_merged_day_count(spark, workdir):
    # Made-up quotes: a morning load, then an evening revision and a new ticker on the same day.
    schema = "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, day string, at string"
    values = [("AAA", 10.0, "2017-01-04 08:00:00"), ("AAA", 12.0, "2017-01-04 19:00:00"), ("BBB", 5.0, "2017-01-04 19:00:00")]
    rows = spark.createDataFrame([(t, 1.0, c, c, 1.0, c, 7, "2017-01-03", at) for t, c, at in values], schema).selectExpr(
        "ticker", "open", "close", "adj_close", "low", "high", "volume", "cast(day as date) date", "cast(at as timestamp) loaded_at"
    )
    merge_quote_batches(rows.where("hour(loaded_at) = 8"), f"{workdir}/t")
    merged = merge_quote_batches(rows, f"{workdir}/t").collect()
    assert sorted((r.ticker, r.close) for r in merged) == [("AAA", 12.0), ("BBB", 5.0)]


def test_steps_read_only_their_own_rows(spark, workdir):
    # Made-up quotes: one a day for 40 days, merged in steps of 10 days.
    days = spark.range(40).selectExpr("date_add(date'2017-01-02', cast(id as int)) date", "id")
    rows = days.selectExpr(
        "'AAA' ticker", "1.0D open", "cast(id as double) close", "1.0D adj_close", "1.0D low", "2.0D high", "id volume", "date",
        "cast(date as timestamp) + interval 20 hours loaded_at",
    )
    rows.write.parquet(f"{workdir}/quotes")
    quotes, scans = spark.read.parquet(f"{workdir}/quotes"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scans.add(batch.num_rows)
            yield batch

    merged = merge_quote_batches(quotes.mapInArrow(counted, quotes.schema), f"{workdir}/target", days_per_step=10)
    assert _rows(merged) == _rows(settle_quotes(quotes))
    assert scans.value <= 2 * 40  # once to plan the steps, once to deal the rows out to them
