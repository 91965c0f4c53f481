"""Relational building blocks: counts, positions, pages, keyed changes.

Parquet tables have no UPDATE, DELETE or MERGE, so the change operators
(overlay, delete by keys, upsert) return the new table as a DataFrame,
built from joins, for the caller to write to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import row_fingerprint
from .positions import with_positions


def review_table_counts(reviews: DataFrame, key: str = "parent_asin",
                        who: str = "user_id") -> DataFrame:
    """rows, distinct_rows, products, reviewers and (product, reviewer) pairs of reviews.

    Exact repeats are found by a row fingerprint; everything is counted from
    a per-pair summary, so wide text columns are never shuffled.
    """
    fp = row_fingerprint(reviews.columns)
    per_row = reviews.select(key, who, *fp).groupBy(key, who, "_fp1", "_fp2", "_fp_nulls").agg(
        F.count(F.lit(1)).alias("n"))
    per_pair = per_row.groupBy(key, who).agg(F.sum("n").alias("n"),
                                             F.count(F.lit(1)).alias("d"))
    return per_pair.agg(
        F.sum("n").cast("long").alias("rows"), F.sum("d").cast("long").alias("distinct_rows"),
        F.count_distinct(key).alias("products"), F.count_distinct(who).alias("reviewers"),
        F.count(F.lit(1)).alias("pairs"))


def distinct_positions(df: DataFrame, column: str, pos_col: str = "pos") -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in ascending order."""
    values = df.select(column).distinct()
    return with_positions(values, [column], pos_col=pos_col).select(pos_col, column)


def page(df: DataFrame, key: str, size: int, number: int, pos_col: str = "pos") -> DataFrame:
    """Rows ``number*size`` .. ``number*size + size - 1`` of ``df`` ordered by unique ``key``.

    Each task passes on only the rows that can still be on the page.
    """
    first = number * size
    rows = df.orderBy(key).offset(first).limit(size)
    return rows.withColumn(pos_col, F.row_number().over(Window.orderBy(key)).cast("long") + (first - 1))


def approx_distinct_per_key(df: DataFrame, key: str, value: str, approx_name: str,
                            rows_name: str, rsd: float = 0.02) -> DataFrame:
    """Per key: HyperLogLog++ estimate of distinct ``value`` and the exact row count."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("long").alias(approx_name),
                               F.count(F.lit(1)).alias(rows_name))


def delete_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys`` (null keys never match)."""
    return df.join(keys.select(*on).distinct(), on=on, how="left_anti")


def overlay(target: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """UPDATE target SET columns FROM updates WHERE key matches; other rows unchanged.

    ``updates`` must hold at most one row per key.
    """
    renamed = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_matched"))
    joined = target.join(renamed, on=key, how="left")
    out = [F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in target.columns]
    return joined.select(*out)


def latest_per_key(df: DataFrame, keys: list[str], order: str,
                   count_name: str | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` (ties: any of equal rows).

    A single aggregation with ``max_by`` keeps map-side partial aggregation,
    so a key with many versions never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in others])
    aggs = [F.max_by(payload, F.col(order)).alias("_row")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    agg = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_row.{c}").alias(c) for c in others]]
    if count_name:
        cols.append(count_name)
    return agg.select(*cols)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 order: str | None = None) -> DataFrame:
    """MERGE: source rows replace matched target rows; unmatched rows of both sides stay.

    With ``order``, a key present on both sides keeps whichever row has the
    larger ``order`` value (ties go to the source), so upserting a table into
    itself changes nothing.
    """
    cols = target.columns
    src = source.select(*cols)
    if order is None:
        kept_target = target.join(src.select(*keys), on=keys, how="left_anti")
        return kept_target.unionByName(src)
    both = target.select(*cols, F.lit(0).alias("_side")).unionByName(
        src.select(*cols, F.lit(1).alias("_side")))
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    agg = both.groupBy(*keys).agg(F.max_by(payload, F.struct(F.col(order), F.col("_side")))
                                  .alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in keys]) \
        .select(*cols)


def ensure_column(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Add column ``name`` as nulls of ``dtype`` when missing, else cast it to ``dtype``."""
    if name in df.columns:
        return df.withColumn(name, F.col(name).cast(dtype))
    return df.withColumn(name, F.lit(None).cast(dtype))


def enforce_lengths(df: DataFrame, limits: dict[str, int],
                    reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected): a value longer than its limit rejects the row.

    Values are never cut. Rejected rows carry the first failed rule in ``reason_col``.
    """
    reason: Column = F.lit(None).cast("string")
    for name, limit in reversed(list(limits.items())):
        reason = F.when(F.length(F.col(name)) > limit,
                        F.lit(f"{name} longer than {limit}")).otherwise(reason)
    tagged = df.withColumn(reason_col, reason)
    return (tagged.filter(F.col(reason_col).isNull()).drop(reason_col),
            tagged.filter(F.col(reason_col).isNotNull()))


def exists_flags(probe: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """``probe`` with ``flag`` = its key occurs in ``keys`` (exact match)."""
    present = keys.select(on).distinct().withColumn(flag, F.lit(True))
    return probe.join(present, on=on, how="left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
