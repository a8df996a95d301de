"""Connected components of an undirected graph held as an edge DataFrame.

Label propagation with pointer jumping: every vertex starts labelled with the
least among itself and its neighbours; each round it takes the least label
among its own and theirs, then jumps to its label's label. Labels stay inside the
component and only decrease, so the fixed point labels every vertex with its
component's least vertex; jumping makes long chains converge in a number of
rounds close to the logarithm of their length.

Each round is a pair of joins and an aggregation. The labels are
checkpointed to the shared checkpoint folder every round, so the lineage
stays one round long and a lost executor only recomputes that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root


def _both_directions(edges: DataFrame) -> DataFrame:
    ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    return edges.where(F.col("src") != F.col("dst")).select(ways.alias("_way")).select("_way.*")


def component_labels(edges: DataFrame) -> DataFrame:
    """(vertex, label): each vertex of ``edges`` (src, dst) with its component's least vertex.

    Rounds repeat until no label changes, however many the graph needs.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = _both_directions(edges).checkpoint()
    least = F.least("vertex", F.min("dst")).alias("label")
    labels = links.withColumnRenamed("src", "vertex").groupBy("vertex").agg(least).checkpoint()
    while True:
        offered = links.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")
        )
        lowest = (
            labels.select("vertex", "label", F.col("label").alias("_old"))
            .unionByName(offered)
            .groupBy("vertex")
            .agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        )
        hop = lowest.select(F.col("vertex").alias("_via"), F.col("label").alias("_far"))
        jumped = (
            lowest.join(hop, F.col("label") == F.col("_via"))
            .select("vertex", F.least(F.col("label"), F.col("_far")).alias("label"), "_old")
            .checkpoint()
        )
        labels = jumped.select("vertex", "label")
        if jumped.where(F.col("label") != F.col("_old")).isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per vertex: its cluster (least vertex), cluster size and edges inside the cluster."""
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    pairs = (
        edges.select("src", "dst")
        .where(F.col("src") != F.col("dst"))
        .join(labels.withColumnRenamed("vertex", "src"), "src")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return (
        labels.join(sizes, "label")
        .join(pairs, "label", "left")
        .select(
            F.col("vertex").alias("ticker"),
            F.col("label").alias("cluster"),
            F.col("size").cast("bigint").alias("size"),
            F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        )
    )
