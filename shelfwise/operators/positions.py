"""Exact positions in a sorted order without funnelling rows through one task.

A window ``row_number()`` over a whole group runs in one task, so a group
holding a third of all rows would land on one executor. Instead the rows
are range-partitioned and sorted (the range bounds split even one large
group across many partitions), saved to the shared checkpoint folder so the
partition contents are fixed, counted per (partition, group), and each row's
position is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def with_positions(df: DataFrame, order_cols: list, group_cols: list[str] | None = None,
                   partitions: int | None = None, pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: 0-based position of each row in ``order_cols`` order within its group.

    ``order_cols`` must make the order total (add a unique column when it
    does not), otherwise ties get an arbitrary but consistent order.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c
                                               for c in order_cols]
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    ordered = reliable_checkpoint(ordered)
    tagged = ordered.select("*", F.spark_partition_id().alias("_wp_pid"),
                            F.monotonically_increasing_id().alias("_wp_mid"))
    counts = tagged.groupBy("_wp_pid", *group_cols).agg(F.count(F.lit(1)).alias("_wp_n"),
                                                      F.min("_wp_mid").alias("_wp_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_wp_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_wp_before", F.coalesce(F.sum("_wp_n").over(earlier), F.lit(0)))
    # null-safe match on the group columns: null labels form a group too
    counts = counts.select(F.col("_wp_pid").alias("_wp_cpid"),
                           *[F.col(c).alias(f"_wp_g{i}") for i, c in enumerate(group_cols)],
                           "_wp_first", "_wp_before")
    cond = F.col("_wp_pid") == F.col("_wp_cpid")
    for i, c in enumerate(group_cols):
        cond = cond & tagged[c].eqNullSafe(F.col(f"_wp_g{i}"))
    joined = tagged.join(counts, on=cond, how="inner")
    joined = joined.withColumn(pos_col, F.col("_wp_before") + F.col("_wp_mid") - F.col("_wp_first"))
    drop = ["_wp_pid", "_wp_cpid", "_wp_mid", "_wp_first", "_wp_before"] + [f"_wp_g{i}" for i in range(len(group_cols))]
    return joined.drop(*drop)
