"""Connected components of a link table, by joins and groupings only.

Links are rewired so that every node ends up attached straight to the smallest
node of its component (alternating large-star and small-star steps). Each
step shuffles the links once or twice, and the number of steps grows with the
logarithm of the longest chain. A node with very many links is pre-aggregated to
its smallest neighbour, so no task ever gathers a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def _rewired(links: DataFrame, larger_only: bool) -> DataFrame:
    """Attach neighbours of each node to the smallest node around it.

    ``links`` has rows (a, b) with a > b. The large-star step moves a node's
    larger neighbours, the small-star step its smaller ones and itself.
    """
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns a, b) to its component: rows (node, component), smallest node first.

    Links may be repeated, given in either direction, or join a node to
    itself; rows with nulls are left out. Nodes alone in their component and nodes without links give no row.
    """
    links = reliable_checkpoint(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        # settled when no node has two links and no linked-to node links on
        doubled = links.groupBy("a").count().where("count > 1").select("a")
        onward = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")
        if doubled.union(onward).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = reliable_checkpoint(_rewired(_rewired(links, larger_only=True), larger_only=False))


def with_components(rows: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add component_id and kept to ``rows``, which have a node ``key`` that ``links`` connect.

    component_id is the smallest id in all rows of a component, and kept marks
    the row of that id. Rows with a null key are components of their own.
    Rows without an id have no component_id and are kept.
    """
    own = F.col(id_column)
    rooted = rows.join(components(links).withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    least = rooted.where("component is not null").groupBy("component").agg(F.min(own).alias("least"))
    found = F.when(own.isNotNull(), F.coalesce("least", own))
    return rooted.join(least, "component", "left").withColumn("component_id", found).withColumn(
        "kept", F.coalesce(own == F.col("component_id"), F.lit(True))).drop("component", "least", "key")
