"""Reproducible random draws."""

from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.generate import drawn_domains
from shelfwise.operators.sampling import draw_for_each, weighted_top


def test_every_set_is_equally_likely(spark):
    users = spark.range(6000).select(F.concat(F.lit("u"), "id").alias("user_id"))
    pool = spark.range(6).select(F.col("id").cast("string").alias("item"))
    rows = draw_for_each(users, "user_id", pool, "item", 3, 1).collect()
    sets = {}
    for r in rows:
        sets.setdefault(r.user_id, {})[r.rank] = r.item
    assert all(sorted(s) == [1, 2, 3] and len(set(s.values())) == 3 for s in sets.values()) and len(sets) == 6000
    counts = Counter(frozenset(s.values()) for s in sets.values())
    assert len(counts) == 20 and max(counts.values()) < 1.3 * min(counts.values()) + 60
    assert 800 < Counter(s[1] for s in sets.values())["5"] < 1200  # the first place is random too
    assert {tuple(r) for r in rows} == {tuple(r) for r in draw_for_each(users, "user_id", pool, "item", 3, 1).collect()}


def test_small_and_empty_pools(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    pool = spark.createDataFrame([("x",), ("y",), ("x",)], "item string")
    assert sorted(draw_for_each(users, "user_id", pool, "item", 8, 1).select("user_id", "item").collect()) == [
        ("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")]
    assert draw_for_each(users, "user_id", pool.limit(0), "item", 8, 1).count() == 0
    assert [r.domains for r in drawn_domains(users, pool.limit(0).toDF("domain"), 4, 1).collect()] == ["", ""]


def test_domains_are_drawn_freely(spark):
    users = spark.range(2000).select(F.col("id").cast("string").alias("user_id"))
    domains = spark.range(15).select(F.concat(F.lit("d"), "id").alias("domain"))
    assert len({r.domains for r in drawn_domains(users, domains, 4, 42).collect()}) > 900  # of 1,365 sets


def test_heavier_rows_are_drawn_more_often(spark):
    df = spark.range(100).withColumn("weight", F.when(F.col("id") < 50, 3.0).otherwise(1.0))
    heavy = n = 0
    for seed in range(30):
        rows = weighted_top(df, "id", F.col("weight"), 10, seed).collect()
        assert sorted(r.rank for r in rows) == list(range(1, 11)) and len({r.id for r in rows}) == 10
        heavy, n = heavy + sum(r.id < 50 for r in rows), n + 10
    assert 0.65 < heavy / n < 0.83
