"""Sector (and industry) measures over settled quotes.

The yearly sector report needs, per (ticker, year), only three numbers: the
close on the year's first trading date, the close on its last, and the total
volume. One partial aggregation over the quotes produces that narrow table;
the company dimension is joined to it afterwards, so the fact table is never
joined to the dimension at all, and every later step runs over
tickers x years rows.

Ties for first place go to the smallest ticker: ``min(struct(-measure,
ticker))`` picks the greatest measure and, among equals, the smallest ticker
in one aggregation, without a sort-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import col, pct_change
from tickerlens.operators import calendar as cal

LEVEL_TYPE = "decimal(38,18)"
REPORT_COLUMNS = (
    "sector",
    "year",
    "sector_pct",
    "top_gainer",
    "top_gainer_pct",
    "top_volume_ticker",
    "top_volume",
)


def attach_sector(settled: DataFrame, sectors: DataFrame, group: str = "sector") -> DataFrame:
    """Inner join of quotes to the (ticker, group) dimension; tickers are unique there.

    The planner (and adaptive execution, from runtime sizes) chooses between
    a broadcast and a shuffled join; the dimension grows with the data, so no
    broadcast is forced.
    """
    return settled.join(sectors.select("ticker", group), "ticker", "inner")


def level_sum(c) -> F.Column:
    """Sum of closes as an exact decimal, so the result does not depend on partition order."""
    return F.sum(col(c).cast(LEVEL_TYPE)).cast("double")


def sector_daily_levels(with_sector: DataFrame, group: str = "sector") -> DataFrame:
    """A group's daily level: the plain sum of its non-null closes, with how many there are."""
    return with_sector.groupBy(group, "date").agg(
        level_sum("close").alias("level"),
        F.count("close").alias("tickers"),
    )


def ticker_year_facts(settled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per (ticker, year): closes on the year's market bounds and the summed volume.

    ``bounds`` has one row per year and is broadcast. Volume sums every
    settled quote of the year (nulls ignored, 0 if all are null).
    """
    d = F.col("date")
    return (
        cal.attach_bounds(settled, bounds, "year")
        .groupBy("ticker", "year")
        .agg(
            F.max(F.when(d == F.col("first_date"), F.col("close"))).alias("start_close"),
            F.max(F.when(d == F.col("last_date"), F.col("close"))).alias("end_close"),
            F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
            F.sum("volume").cast("bigint").alias("volume_sum"),
            F.count(F.lit(1)).alias("quotes"),
        )
        .withColumn(
            "pct",
            F.when(
                F.col("start_close").isNotNull() & F.col("end_close").isNotNull(),
                pct_change("start_close", "end_close"),
            ),
        )
    )


def own_ticker_year_facts(settled: DataFrame) -> DataFrame:
    """Per (ticker, year) with own bounds: return between its own first and last usable close."""
    volume = (
        settled.withColumn("year", F.year("date"))
        .groupBy("ticker", "year")
        .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))
    )
    returns = cal.own_returns(settled, "year").select("ticker", "year", "pct")
    return volume.join(returns, ["ticker", "year"], "left")


def _leader(measure: str, name: str, value_name: str, when=None):
    cond = F.col(measure).isNotNull() if when is None else when
    best = F.min(F.when(cond, F.struct((-F.col(measure)).alias("k"), F.col("ticker").alias("t"))))
    return best.alias(f"_{name}"), F.col(f"_{name}.t").alias(name), (-F.col(f"_{name}.k")).alias(value_name)


def group_year_report(facts: DataFrame, group: str = "sector", keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """Per (group, year): summed start/end closes, top gainer and top volume ticker.

    ``facts`` holds one row per (ticker, year) with ``group``, ``start_close``,
    ``end_close``, ``pct`` and ``volume``. With further ``keys``, such as a
    version, each of their values gets a report of its own.
    """
    g_best, g_name, g_val = _leader("pct", "top_gainer", "top_gainer_pct")
    v_best, v_name, v_val = _leader("volume", "top_volume_ticker", "top_volume")
    return (
        facts.groupBy(group, *keys)
        .agg(
            level_sum("start_close").alias("start_level"),
            level_sum("end_close").alias("end_level"),
            F.count("pct").alias("contenders"),
            g_best,
            v_best,
        )
        .select(
            group,
            *keys,
            "start_level",
            "end_level",
            pct_change("start_level", "end_level").alias(f"{group}_pct"),
            g_name,
            g_val,
            v_name,
            v_val.cast("bigint").alias("top_volume"),
            "contenders",
        )
    )


def sector_report_from_facts(facts: DataFrame, group: str = "sector") -> DataFrame:
    """One ordered row per (group, year) in which some ticker has a return."""
    return (
        group_year_report(facts, group)
        .where(F.col("contenders") > 0)
        .select(group, "year", f"{group}_pct", "top_gainer", "top_gainer_pct", "top_volume_ticker", "top_volume")
        .orderBy(group, "year")
    )


def with_groups(facts: DataFrame, groups: DataFrame, group: str = "sector") -> DataFrame:
    """Joins (ticker, group) onto per-(ticker, year) facts; tickers without a group drop out."""
    return facts.join(groups.where(F.col(group).isNotNull()).select("ticker", group), "ticker", "inner")


def own_group_levels(settled: DataFrame, groups: DataFrame, group: str = "sector") -> DataFrame:
    """Per (group, year): return of the group's level between its own first and last dates
    with any non-null close."""
    levels = sector_daily_levels(attach_sector(settled, groups, group), group).where(F.col("level").isNotNull())
    return (
        levels.withColumn("year", F.year("date"))
        .groupBy(group, "year")
        .agg(F.min_by("level", "date").alias("start_level"), F.max_by("level", "date").alias("end_level"))
        .select(group, "year", pct_change("start_level", "end_level").alias(f"{group}_pct"))
    )


def market_group_levels(facts: DataFrame, group: str = "sector") -> DataFrame:
    """Per (group, year): return of the summed closes on the year's two bounds."""
    return (
        facts.groupBy(group, "year")
        .agg(level_sum("start_close").alias("start_level"), level_sum("end_close").alias("end_level"))
        .select(group, "year", pct_change("start_level", "end_level").alias(f"{group}_pct"))
    )


def first_leaders(facts: DataFrame, group: str = "sector") -> DataFrame:
    """Per (group, year): one top gainer and one volume leader, ties to the smallest ticker.

    The gainer is null when no ticker of the group has a return that year.
    """
    g_best, g_name, g_val = _leader("pct", "top_gainer", "top_gainer_pct")
    v_best, v_name, v_val = _leader("volume", "top_volume_ticker", "top_volume")
    return facts.groupBy(group, "year").agg(g_best, v_best).select(
        group, "year", g_name, g_val, v_name, v_val.cast("bigint").alias("top_volume")
    )


def all_leaders(facts: DataFrame, group: str = "sector") -> DataFrame:
    """Per (group, year): every combination of a tied top gainer and a tied volume leader.

    Maxima are aggregated per (group, year) and joined back to the facts;
    exact equality on the double return and the integer volume.
    """
    best = facts.groupBy(group, "year").agg(F.max("pct").alias("_best_pct"), F.max("volume").alias("_best_volume"))
    tagged = facts.join(best, [group, "year"])
    gainers = tagged.where(F.col("pct") == F.col("_best_pct")).select(
        group, "year", F.col("ticker").alias("top_gainer"), F.col("pct").alias("top_gainer_pct")
    )
    volume = tagged.where(F.col("volume") == F.col("_best_volume")).select(
        group, "year", F.col("ticker").alias("top_volume_ticker"), F.col("volume").cast("bigint").alias("top_volume")
    )
    return volume.join(gainers, [group, "year"], "left").select(
        group, "year", "top_gainer", "top_gainer_pct", "top_volume_ticker", "top_volume"
    )


CALENDARS = ("market", "classified", "own")
TIES = ("first", "all")


def sector_report(
    settled: DataFrame,
    companies: DataFrame,
    bounds: DataFrame | None = None,
    group: str = "sector",
    calendar: str = "market",
    ties: str = "first",
    dense: bool = False,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Yearly report per sector (or industry): return of summed closes, top gainer, volume leader.

    ``calendar`` picks the year bounds: ``market`` and ``classified`` use the
    given ``bounds`` (one row per year, broadcast), ``own`` each ticker's and
    sector's own first and last usable dates. ``ties="all"`` keeps every tied
    leader. ``dense`` reports every known group and every year of ``years``,
    with nulls where a measure is missing; otherwise only group-years in which
    some ticker has a return.
    """
    if calendar not in CALENDARS or ties not in TIES:
        raise ValueError(f"calendar must be one of {CALENDARS} and ties one of {TIES}")
    groups = known_groups(companies, group)
    if calendar == "own":
        facts = with_groups(own_ticker_year_facts(settled), groups, group)
        levels = own_group_levels(settled, groups, group)
    else:
        if bounds is None:
            raise ValueError("market and classified calendars need year bounds")
        facts = with_groups(ticker_year_facts(settled, bounds), groups, group)
        levels = market_group_levels(facts, group)
    if ties == "first" and calendar != "own" and not dense:
        return sector_report_from_facts(facts, group)
    leaders = first_leaders(facts, group) if ties == "first" else all_leaders(facts, group)
    report = leaders.join(levels, [group, "year"], "left")
    if dense:
        if years is None:
            raise ValueError("a dense report needs its year range")
        grid = year_grid(groups.select(group).distinct(), *years)
        report = grid.join(report, [group, "year"], "left")
    else:
        report = report.where(F.col("top_gainer").isNotNull())
    order = [group, "year"] + (["top_gainer", "top_volume_ticker"] if ties == "all" else [])
    return report.select(
        group, "year", f"{group}_pct", "top_gainer", "top_gainer_pct", "top_volume_ticker", "top_volume"
    ).orderBy(*order)


def sector_report_own(settled: DataFrame, companies: DataFrame) -> DataFrame:
    """Yearly report where tickers and sectors use their own first and last usable dates."""
    return sector_report(settled, companies, calendar="own")


def sector_report_all_ties(settled: DataFrame, companies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Yearly report keeping every tied gainer and every tied volume leader."""
    return sector_report(settled, companies, bounds, ties="all")


def sector_report_dense(
    settled: DataFrame, companies: DataFrame, bounds: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Report over every known sector x every year of the range, nulls where a metric is missing."""
    return sector_report(settled, companies, bounds, dense=True, years=(first_year, last_year))


def known_groups(companies: DataFrame, group: str = "sector") -> DataFrame:
    return companies.where(F.col(group).isNotNull()).select("ticker", group)


def year_grid(keys: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Every key with every year of an inclusive range."""
    return keys.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))


def sector_ticker_volume(settled: DataFrame, sectors: DataFrame) -> DataFrame:
    """Total volume and quote count per (sector, year, ticker); quotes are summed before the sector is joined."""
    volumes = (
        settled.groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("quotes"),
        )
    )
    return attach_sector(volumes, sectors).select("sector", "year", "ticker", "volume", "quotes")


def top_volume_tickers(volumes: DataFrame) -> DataFrame:
    """Per (sector, year): the most traded ticker, its volume and its share of the sector."""
    best, name, value = _leader("volume", "ticker", "volume")
    return volumes.groupBy("sector", "year").agg(best, F.sum("volume").alias("_total")).select(
        "sector",
        "year",
        name,
        value.cast("bigint").alias("volume"),
        F.when(F.col("_total") != 0, value / F.col("_total")).alias("share"),
    )


def top_gainers(returns_with_sector: DataFrame) -> DataFrame:
    """Per (sector, year): the ticker with the greatest return, that return, and the contenders."""
    best, name, value = _leader("pct", "ticker", "pct")
    return returns_with_sector.groupBy("sector", "year").agg(best, F.count("pct").alias("contenders")).select(
        "sector", "year", name, value, "contenders"
    )


def group_period_returns(with_sector: DataFrame, bounds: DataFrame, period: str) -> DataFrame:
    """Per sector and period: independent sums of closes on the two market bounds."""
    pk = list(cal.period_keys(period))
    d = F.col("date")
    return (
        cal.attach_bounds(with_sector, bounds, period)
        .where((d == F.col("first_date")) | (d == F.col("last_date")))
        .groupBy("sector", *pk)
        .agg(
            level_sum(F.when(d == F.col("first_date"), F.col("close"))).alias("start_level"),
            level_sum(F.when(d == F.col("last_date"), F.col("close"))).alias("end_level"),
        )
        .where(F.col("start_level").isNotNull() & F.col("end_level").isNotNull())
        .withColumn("pct", pct_change("start_level", "end_level"))
    )
