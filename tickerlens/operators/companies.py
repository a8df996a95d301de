"""Company reference data: profiling, cleaning and sector imputation.

The raw company table carries a copied header row, several spellings of
"missing", commas inside names and missing sectors. Cleaning drops header
copies, reads the spellings as null, replaces each comma with one space and
fills a missing sector with the most frequent sector of the same company
name. Every step is a distributed DataFrame operation; no group of rows is
collected on one task except where the output row itself is that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import MISSING_TOKENS, is_missing, missing_to_null

COMPANY_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")
DESCRIPTIVE_COLUMNS = ("exchange", "name", "sector", "industry")


def drop_header_rows(df: DataFrame, column: str = "ticker") -> DataFrame:
    """Removes copied header rows, wherever concatenated files left them."""
    return df.where(F.col(column).isNull() | (F.col(column) != F.lit(column)))


def normalize_missing(df: DataFrame, columns=DESCRIPTIVE_COLUMNS, tokens=MISSING_TOKENS) -> DataFrame:
    """Reads every missing-value spelling as null."""
    return df.withColumns({c: missing_to_null(c, tokens) for c in columns})


def strip_delimiter(df: DataFrame, columns=DESCRIPTIVE_COLUMNS, delimiter: str = ",") -> DataFrame:
    """Replaces each delimiter with one space, without trimming."""
    return df.withColumns({c: F.replace(F.col(c), F.lit(delimiter), F.lit(" ")) for c in columns})


def readable_companies(listings: DataFrame) -> DataFrame:
    """Header copies dropped and missing spellings read as null (commas kept)."""
    return normalize_missing(drop_header_rows(listings))


def delimited_free_companies(listings: DataFrame) -> DataFrame:
    """Readable companies with commas replaced, before any sector is filled."""
    return strip_delimiter(readable_companies(listings)).select(*COMPANY_COLUMNS)


def value_counts(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows per (key, value), a null value counting as one value; null keys left out."""
    return df.where(F.col(key).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))


def group_mode(df: DataFrame, key: str, column: str, missing_votes: bool = True) -> DataFrame:
    """Most frequent value per group: (key, mode, votes, tied).

    With ``missing_votes`` a null is a value like any other and wins a tie;
    otherwise nulls do not vote. Among equal counts the greatest value wins.
    ``mode`` is null when null wins (or nothing voted).
    """
    counts = value_counts(df, key, column)
    if not missing_votes:
        counts = counts.where(F.col(column).isNotNull())
    ranked = counts.withColumn("_top", F.max("n").over(Window.partitionBy(key)))
    return ranked.groupBy(key).agg(
        F.max(F.struct(F.col("n"), F.col(column).isNull(), F.col(column))).alias("_w"),
        F.sum(F.when(F.col("n") == F.col("_top"), 1).otherwise(0)).alias("_ties"),
    ).select(
        F.col(key),
        F.col(f"_w.{column}").alias("mode"),
        F.col("_w.n").alias("votes"),
        (F.col("_ties") > 1).alias("tied"),
    )


def impute_by_group(df: DataFrame, key: str, column: str, missing_votes: bool = True) -> DataFrame:
    """Fills a missing ``column`` with its group's mode.

    Known values never change and filled values never vote: the mode is
    computed once, from the input, then joined back on the key.
    """
    modes = group_mode(df, key, column, missing_votes).select(key, F.col("mode").alias("_fill"))
    return (
        df.join(modes, key, "left")
        .withColumn(column, F.coalesce(F.col(column), F.col("_fill")))
        .drop("_fill")
    )


def clean_companies(listings: DataFrame, missing_votes: bool = True) -> DataFrame:
    """Cleaned companies: one row per listings row that is not a header copy."""
    return impute_by_group(delimited_free_companies(listings), "name", "sector", missing_votes).select(
        *COMPANY_COLUMNS
    )


def known_sectors(companies: DataFrame) -> DataFrame:
    """(ticker, sector) of companies whose sector is known."""
    return companies.where(F.col("sector").isNotNull()).select("ticker", "sector")


def sector_lists_by_name(listings: DataFrame) -> DataFrame:
    """Per non-null name: its row count, all sectors sorted (nulls first, repeats kept), missing count.

    Sectors are first counted per (name, sector) with map-side partial
    aggregation; the list is rebuilt from those few counts, so no aggregation
    buffer holds one entry per row.
    """
    counts = value_counts(delimited_free_companies(listings), "name", "sector")
    grouped = counts.groupBy("name").agg(
        F.sum("n").alias("tickers"),
        F.sort_array(F.collect_list(F.struct(F.col("sector"), F.col("n")))).alias("_runs"),
        F.sum(F.when(F.col("sector").isNull(), F.col("n")).otherwise(0)).alias("missing"),
    )
    sectors = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["sector"], r["n"].cast("int"))))
    return grouped.select(
        "name",
        F.col("tickers").cast("bigint").alias("tickers"),
        sectors.alias("sectors"),
        F.col("missing").cast("bigint").alias("missing"),
    )


def sector_mode_by_name(listings: DataFrame) -> DataFrame:
    """Per non-null name: the voting mode of its sectors, with its votes and whether it tied."""
    return group_mode(delimited_free_companies(listings), "name", "sector", missing_votes=True)


def names_with_many_tickers(listings: DataFrame) -> DataFrame:
    """Names owning two or more rows, with their sorted tickers and sector coverage."""
    companies = delimited_free_companies(listings).where(F.col("name").isNotNull())
    return (
        companies.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.array_sort(F.collect_list("ticker")).alias("ticker_list"),
            F.count_distinct("sector").alias("sectors"),
            F.count_if(F.col("sector").isNull()).alias("missing"),
        )
        .where(F.col("tickers") >= 2)
    )


def sector_fill_profile(listings: DataFrame) -> DataFrame:
    """Per sector value: rows before cleaning, after the voting fill and after the known-only fill.

    The three versions are tagged and unioned, then counted in one grouping;
    grouping treats the null sector as one group, so it gets its own row.
    """

    def tagged(df: DataFrame, slot: int) -> DataFrame:
        return df.select("sector", *[F.lit(1 if i == slot else 0).alias(f"_c{i}") for i in range(3)])

    versions = (
        tagged(readable_companies(listings), 0)
        .unionByName(tagged(clean_companies(listings, True), 1))
        .unionByName(tagged(clean_companies(listings, False), 2))
    )
    return versions.groupBy("sector").agg(
        F.sum("_c0").cast("bigint").alias("before"),
        F.sum("_c1").cast("bigint").alias("after_votes"),
        F.sum("_c2").cast("bigint").alias("after_known"),
    )


# ---- profiling -------------------------------------------------------------


def null_counts(df: DataFrame, columns=None, tokens=None) -> DataFrame:
    """One row per column: true nulls, optionally values that spell missing, and the row count.

    A single aggregation pass computes every count; ``stack`` turns the one
    result row into one row per column.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if tokens is not None:
            aggs.append(F.count_if(is_missing(c, tokens)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    if tokens is None:
        parts = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
        return wide.selectExpr(f"stack({len(columns)}, {parts}) as (column, nulls)", "_rows as rows")
    parts = ", ".join(f"'{c}', _n{i}, _m{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {parts}) as (column, nulls, missing)", "_rows as rows")


def distinct_counts(df: DataFrame, columns=None) -> DataFrame:
    """Exact distinct values per column, a null counting as one value if present.

    Each column is its own distinct grouping (partial aggregation shrinks it
    before the shuffle, and grouping keeps null as one value); several
    ``count_distinct`` in one aggregation would instead copy every row once
    per column.
    """
    columns = list(columns or df.columns)
    parts = [
        df.select(c).distinct().agg(F.count(F.lit(1)).alias("distinct")).select(F.lit(c).alias("column"), "distinct")
        for c in columns
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("column", F.col("distinct").cast("bigint").alias("distinct"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of a column (null as one value) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("tickers"))
