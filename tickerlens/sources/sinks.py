"""Writers for tables, text reports and the cleaned-company CSV.

Tables are Parquet datasets replaced as a whole under one schema. Reports
asked for as one ordered file are written from a single partition sorted by
line number - a report has one line per ticker or sector-year, so that one
writer handles a bounded number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Creates the table at ``path`` or replaces its contents."""
    df.write.mode("overwrite").parquet(path)


def load_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replaces the contents of the catalog table ``name`` and returns the table.

    A new table is created at ``location``, on storage that all executors
    share; an existing one keeps its place and must have the same columns.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def write_text_report(lines: DataFrame, path: str) -> None:
    """Writes (line_no, line) rows as one text file in line order."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def write_companies_csv(indexed: DataFrame, path: str) -> None:
    """One comma-separated file with a header; missing values are written as ``nan``."""
    (
        indexed.repartition(1)
        .sortWithinPartitions("id")
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "nan")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_companies_csv(spark, path: str) -> DataFrame:
    """Reads a cleaned-company CSV back, ``nan`` read as null."""
    schema = "id bigint, ticker string, exchange string, name string, sector string, industry string"
    return (
        spark.read.schema(schema).option("header", True).option("nullValue", "nan").csv(path).withColumn(
            "id", F.col("id").cast("bigint")
        )
    )
