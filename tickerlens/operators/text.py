"""Tab-separated text layouts of the reports.

A report becomes one row per output line, ``(line_no, line)``: the header is
line 1 and data lines follow in the report's order. Numbers are written from
whole thousandths (see ``fixed3``), so three-decimal rounding is half away
from zero and never prints a negative zero; a null is an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import fixed3, iso_date
from tickerlens.operators.ordering import global_positions


def text_field(c, kind: str = "text"):
    """One field's text: ``text``, ``int``, ``date``, ``fixed3`` or ``percent``; null is empty."""
    c = F.col(c) if isinstance(c, str) else c
    if kind == "date":
        v = iso_date(c)
    elif kind == "fixed3":
        v = fixed3(c)
    elif kind == "percent":
        v = F.concat(fixed3(c), F.lit("%"))
    elif kind == "int":
        v = c.cast("bigint").cast("string")
    else:
        v = c.cast("string")
    return F.coalesce(v, F.lit(""))


def tab_lines(df: DataFrame, fields, order, header: bool = True) -> DataFrame:
    """(line_no, line) of a report: optional header line, then one line per row in ``order``."""
    line = F.concat_ws("\t", *[text_field(name, kind) for name, kind in fields])
    start = 2 if header else 1
    body = global_positions(df.select(*[c for c, _ in fields]).withColumn("line", line), order, "line_no", start)
    body = body.select(F.col("line_no").cast("int").alias("line_no"), "line")
    if header:
        spark = df.sparkSession
        head = spark.createDataFrame([(1, "\t".join(name for name, _ in fields))], "line_no int, line string")
        body = head.unionByName(body)
    return body.orderBy("line_no")


TICKER_REPORT_FIELDS = (
    ("ticker", "text"),
    ("first_date", "date"),
    ("last_date", "date"),
    ("pct_change", "percent"),
    ("min_price", "fixed3"),
    ("max_price", "fixed3"),
)

SECTOR_REPORT_FIELDS = (
    ("sector", "text"),
    ("year", "int"),
    ("sector_pct", "percent"),
    ("top_gainer", "text"),
    ("top_gainer_pct", "percent"),
    ("top_volume_ticker", "text"),
    ("top_volume", "int"),
)


def ticker_report_lines(summary: DataFrame) -> DataFrame:
    return tab_lines(summary, TICKER_REPORT_FIELDS, [F.col("last_date").desc(), F.col("ticker").asc()])


def sector_report_lines(report: DataFrame) -> DataFrame:
    return tab_lines(report, SECTOR_REPORT_FIELDS, [F.col("sector").asc(), F.col("year").asc()])


def pair_lines(pairs: DataFrame) -> DataFrame:
    fields = [("ticker_a", "text"), ("ticker_b", "text")] + [
        (f"{side}_{m:02d}", "fixed3") for m in range(1, 13) for side in ("a", "b")
    ]
    return tab_lines(pairs, fields, [F.col("ticker_a").asc(), F.col("ticker_b").asc()], header=False)
