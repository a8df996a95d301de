"""Merging quote batches into a keyed quotes table, restartably.

Deliveries are taken in batches by the UTC day of ``loaded_at``, oldest
first, and merged into a target keyed by (ticker, date): a later load
replaces the target row, an earlier one is ignored, and rows of equal
``loaded_at`` merge as in settling. Merging is associative, so consecutive
day batches may be committed together in one step; the result is the same as
settling the whole input at once.

Layout under the target location::

    steps/step=<n>/year=<y>/   settled rows of year y as of step n
    progress/step=<n>/         one row: the step's finished days with their row counts, and rewritten years
    rejected/step=<n>/         rows without a date, kept aside
    batches/<run>/batch=<k>/   pending rows, where a run has several steps

A step rewrites only the years its batch touches, so the cost of a step
follows the size of the batch and of those years, not of the whole table. A run
of several steps first writes the pending rows apart by step, so the input is
scanned for them once, however many steps there are.
The progress rows of a step are written after its data; a step whose
progress is missing is simply done again (its folder is overwritten), so a
restart neither skips nor repeats a batch. Every read comes from written
files, which keeps lineage one step long.
"""

from __future__ import annotations

import uuid
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.columns import utc_date
from tickerlens.operators.settle import SETTLED_COLUMNS, settle_quotes
from tickerlens.session import parquet_or_none

DAYS_PER_STEP = 365
PROGRESS_SCHEMA = "days array<struct<day:date,rows:bigint>>, years array<int>"


def read_progress(spark: SparkSession, target: str) -> DataFrame | None:
    return parquet_or_none(spark, f"{target}/progress")


def finished_days(spark: SparkSession, target: str) -> dict:
    """Merged load days, each with the number of rows it had (calendar-sized)."""
    progress = read_progress(spark, target)
    if progress is None:
        return {}
    days = progress.select(F.explode("days").alias("done")).groupBy("done.day").agg(F.max("done.rows").alias("rows"))
    return {r.day: r.rows for r in days.collect()}


def _latest_pieces(spark: SparkSession, target: str, years=None) -> dict[int, int]:
    """Year -> the last committed step that wrote it (a calendar-sized map)."""
    progress = read_progress(spark, target)
    if progress is None:
        return {}
    pieces = progress.select("step", F.explode("years").alias("year"))
    if years is not None:
        pieces = pieces.where(F.col("year").isin(list(years)))
    return {r.year: r.step for r in pieces.groupBy("year").agg(F.max("step").alias("step")).collect()}


def read_target(spark: SparkSession, target: str, years=None) -> DataFrame | None:
    """The merged table as of the last committed step (optionally only some years)."""
    latest = _latest_pieces(spark, target, years)
    if not latest:
        return None
    paths = [f"{target}/steps/step={step}/year={year}" for year, step in sorted(latest.items())]
    return spark.read.option("basePath", f"{target}/steps").parquet(*paths).select(*SETTLED_COLUMNS)


def _last_step(spark: SparkSession, target: str) -> int:
    progress = read_progress(spark, target)
    if progress is None:
        return 0
    row = progress.agg(F.max("step").alias("s")).collect()[0]
    return int(row.s or 0)


def load_day_runs(days: list, all_days: list) -> F.Column:
    """A filter on ``loaded_at`` selecting exactly the given load days.

    Days that follow each other in ``all_days`` (the days that have rows)
    form one run, tested as one half-open time range, so the filter is a few
    range comparisons that reach the Parquet scan; usually a step is one run.
    """
    position = {d: i for i, d in enumerate(all_days)}
    runs, start, prev = [], None, None
    for d in days:
        if start is not None and position[d] == position[prev] + 1:
            prev = d
            continue
        if start is not None:
            runs.append((start, prev))
        start = prev = d
    if start is not None:
        runs.append((start, prev))
    cond = F.lit(False)
    for first, last in runs:
        low = datetime.combine(first, time(0), tzinfo=timezone.utc)
        high = datetime.combine(last + timedelta(days=1), time(0), tzinfo=timezone.utc)
        cond = cond | ((F.col("loaded_at") >= F.lit(low)) & (F.col("loaded_at") < F.lit(high)))
    return cond


def plan_days(quotes: DataFrame) -> list:
    """Per load day: row count, years of its dated rows, whether it has undated rows.

    One aggregation; the result has one row per load day (calendar-sized).
    """
    day = utc_date("loaded_at")
    return sorted(
        quotes.groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(F.year("date"))).alias("years"),
            F.max(F.col("date").isNull()).alias("undated"),
        )
        .collect(),
        key=lambda r: r.day,
    )


def pending_batches(quotes: DataFrame, groups: list[list], all_days: list, folder: str) -> list[DataFrame]:
    """The rows of each group of load days; those of several groups are written below ``folder`` in one pass."""
    chosen = [load_day_runs(days, all_days) for days in groups]
    if len(groups) < 2:
        return [quotes.where(c) for c in chosen]
    number = F.coalesce(*(F.when(c, F.lit(k)) for k, c in enumerate(chosen)))
    quotes.withColumn("batch", number).where(F.col("batch").isNotNull()).write.partitionBy("batch").parquet(folder)
    return [quotes.sparkSession.read.schema(quotes.schema).parquet(f"{folder}/batch={k}") for k in range(len(groups))]


def merge_quote_batches(
    quotes: DataFrame,
    target: str,
    days_per_step: int = DAYS_PER_STEP,
    stop_after_steps: int | None = None,
) -> DataFrame | None:
    """Merges every new or grown load day of ``quotes`` into ``target``; returns the table.

    A step takes ``days_per_step`` load days. A day that has more rows than
    when it was merged is merged again, which changes nothing for its old rows.
    ``stop_after_steps`` ends the run early, as a
    stopped job would; calling again resumes from the progress rows.
    """
    spark = quotes.sparkSession
    done = finished_days(spark, target)
    planned = plan_days(quotes)
    pending = [d for d in planned if d.rows > done.get(d.day, 0)]
    step = _last_step(spark, target)
    latest = _latest_pieces(spark, target)
    groups = [pending[k : k + days_per_step] for k in range(0, len(pending), days_per_step)][:stop_after_steps]
    days = [[d.day for d in group] for group in groups]
    batches = pending_batches(quotes, days, [d.day for d in planned], f"{target}/batches/{uuid.uuid4().hex[:12]}")
    for group, batch in zip(groups, batches, strict=True):
        step += 1
        if any(d.undated for d in group):
            batch.where(F.col("date").isNull()).write.mode("overwrite").parquet(f"{target}/rejected/step={step}")
        years = sorted({y for d in group for y in d.years if y is not None})
        if years:
            dated = batch.where(F.col("date").isNotNull()).select(*SETTLED_COLUMNS)
            have = [y for y in years if y in latest]
            rows = dated
            if have:
                paths = [f"{target}/steps/step={latest[y]}/year={y}" for y in have]
                current = spark.read.option("basePath", f"{target}/steps").parquet(*paths).select(*SETTLED_COLUMNS)
                rows = current.unionByName(dated)
            merged = settle_quotes(rows).withColumn("year", F.year("date"))
            merged.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(
                f"{target}/steps/step={step}"
            )
        spark.createDataFrame([([(d.day, d.rows) for d in group], years)], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{target}/progress/step={step}"
        )
        latest.update({y: step for y in years})
    return read_target(spark, target)
