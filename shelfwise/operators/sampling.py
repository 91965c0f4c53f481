"""Random draws that are reproducible for a seed and need no cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .positions import with_positions


def drawn_places(size: int, k: int, *keys: Column) -> Column:
    """``min(k, size)`` distinct numbers below ``size`` in random order, drawn anew for each value of ``keys``.

    All sets of numbers are equally likely. For each of the last k numbers i, one up
    to i is drawn; if that is taken already, i itself is (Floyd's method).
    """
    def add(picked: Column, i: Column) -> Column:
        place = F.pmod(F.xxhash64(*keys, i), i + 1)
        return F.array_append(picked, F.when(F.array_contains(picked, place), i).otherwise(place))

    last = F.array(*[F.lit(i).cast("long") for i in range(max(0, size - k), size)]).cast("array<bigint>")
    drawn = F.aggregate(last, F.array().cast("array<bigint>"), add)
    return F.array_sort(F.transform(drawn, lambda x: F.struct(F.xxhash64(x, *keys).alias("key"), x.alias("place"))))["place"]


def draw_for_each(people: DataFrame, person: str, pool: DataFrame, item: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` distinct values of ``item`` for every row of ``people``: ``person``, rank (from 1) and ``item``."""
    numbered = with_positions(pool.select(item).distinct(), [item], pos_col="_place").select(item, "_place")
    places = drawn_places(numbered.count(), k, F.col(person), F.lit(seed))
    return people.select(person, F.posexplode(places).alias("_at", "_place")).join(numbered, "_place").select(
        person, (F.col("_at") + 1).alias("rank"), item)


def weighted_top(df: DataFrame, key: str, weight: Column, k: int, seed: int) -> DataFrame:
    """``k`` rows drawn without replacement with chances in proportion to ``weight`` (above 0), and their ``rank``.

    Every row gets an exponentially distributed waiting time of rate ``weight`` from a hash
    of ``key``, and the ``k`` shortest win. Each task passes on at most ``k`` rows.
    """
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    first = df.withColumn("_wait", -F.log(uniform) / weight).orderBy("_wait", key).limit(k)
    return first.withColumn("rank", F.row_number().over(Window.orderBy("_wait", key))).drop("_wait")
