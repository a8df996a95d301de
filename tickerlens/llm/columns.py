"""Helpers shared by the text operators: Arrow column functions over bounded slices of rows."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SLICE = 512

_TABLES: weakref.WeakSet = weakref.WeakSet()


def emptied_after_tasks(table):
    """Register an object whose ``forget()`` frees its memory once a task ends.

    Python workers outlive tasks, so what one task looked up would otherwise
    stay beside the tables of the next stage.
    """
    _TABLES.add(table)
    return table


def forget_tables() -> None:
    for table in list(_TABLES):
        table.forget()


def per_task(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` over a task's batches, with lookup tables emptied at its end."""

    def run(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            forget_tables()

    return run


def text_function(work: Callable[[list], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function that hands ``work`` the values of at most 512 rows at a time.

    ``work`` returns one Arrow value per input value. Small slices keep a
    task's memory near the size of its longest texts, whatever Spark's batch
    size is. The rows' other columns never leave the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for batch in batches:
                if len(batch) == 0:
                    yield work([])
                for start in range(0, len(batch), ROWS_PER_SLICE):
                    yield work(batch.slice(start, ROWS_PER_SLICE).to_pylist())
        finally:
            forget_tables()

    return F.arrow_udf(run, returns)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


LARGEST_BROADCAST_ITEMS = 50_000


def join_small(rows: DataFrame, groups: DataFrame, on, items: Column | None = None) -> DataFrame:
    """Left join with a table of groups: broadcast if it proves small, else left to the planner.

    ``items`` tells how many values a group's row has, if it holds a list.
    """
    size = groups.agg(F.sum(F.lit(1) if items is None else items + 1)).first()[0] or 0
    return rows.join(F.broadcast(groups) if size <= LARGEST_BROADCAST_ITEMS else groups, on, "left")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
