import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tickerlens.functions.columns import fixed3
from tickerlens.plans import companies, text
from tickerlens.sources.sinks import read_companies_csv, write_companies_csv, write_text_report

JOBS = ["ticker_report_text", "sector_report_text", "similar_pairs_text"]


def test_fixed3_rounds_half_away_from_zero(spark):
    values = [1.0005, -1.0005, 2.5e-4, -2.4e-4, 0.0, -0.0, 12.3456, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed3("x")).collect()]
    assert got == ["1.001", "-1.001", "0.000", "0.000", "0.000", "0.000", "12.346", None]


def test_report_file_round_trip(spark, data_root, workdir):
    lines = text.ticker_report_text(spark, f"{data_root}/sf0.001")
    out = os.path.join(workdir, "report")
    write_text_report(lines, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        written = fh.read().splitlines()
    assert written == [r.line for r in lines.orderBy("line_no").collect()]
    assert written[0].split("\t") == ["ticker", "first_date", "last_date", "pct_change", "min_price", "max_price"]


def test_companies_csv_round_trip(spark, data_root, workdir):
    indexed = companies.clean_companies_csv(spark, f"{data_root}/odd")
    out = os.path.join(workdir, "companies")
    write_companies_csv(indexed, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.readline().strip() == "id,ticker,exchange,name,sector,industry"
    back = read_companies_csv(spark, out).orderBy("id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in indexed.orderBy("id").collect()]
    assert [r.id for r in back] == list(range(len(back)))


def test_positions_hold_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).withColumn("k", (F.col("id") * 7919) % 5000)
    from tickerlens.operators.ordering import number_rows

    got = [(r.k, r.position) for r in number_rows(df, [F.col("k").desc()]).collect()]
    assert got == [(4999 - i, i + 1) for i in range(5000)]


def test_numbering_many_rows_leaves_no_gaps(spark):
    from tickerlens.operators.ordering import global_positions

    rows = spark.range(90_000).select(F.concat(F.lit("T"), F.sha2(F.col("id").cast("string"), 256)).alias("ticker"))
    numbered = global_positions(rows, [F.col("ticker").asc()])
    found = numbered.agg(F.count("*").alias("n"), F.countDistinct("position").alias("k"), F.min("position").alias("a"), F.max("position").alias("b"))
    assert tuple(found.first()) == (90_000, 90_000, 1, 90_000)
