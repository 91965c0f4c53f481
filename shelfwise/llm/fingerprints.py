"""Fingerprints of documents whose likeness can be told from the fingerprints alone.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range
(and the smallest one if none is below it). What two texts share is thereby
kept or left out in both alike. So one can estimate how much of a small text a
large one contains, and the fingerprint of two texts together follows from
theirs. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a shingle.
WORDS = 5

#: One in so many shingle hashes is kept.
SCALE = 8

_LOWEST = -(1 << 63)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Sorted hashes kept of a text; empty without words, and null for a null text.

    Shingles end at every word and reach back over five, or to the beginning
    of the text, so short texts have as many shingles as words.
    """
    padded = F.concat(F.array_repeat(F.lit(""), WORDS - 1), F.array_remove(F.split(text, r"\s+"), ""))
    hashes = _with(padded, lambda words: F.when(F.size(words) >= WORDS, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, WORDS)))))
    limit = F.lit(_LOWEST + (1 << 64) // SCALE)
    kept = _with(hashes, lambda found: F.when(found.isNotNull(), _with(
        F.filter(found, lambda h: h < limit),
        lambda low: F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(found))))))
    return F.when(text.isNotNull(), F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<bigint>")))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together (but for shingles across their border)."""
    limit = F.lit(_LOWEST + (1 << 64) // SCALE)
    return _with(F.array_sort(F.array_union(a, b)), lambda both: F.when(
        F.size(F.filter(both, lambda h: h < limit)) > 0, F.filter(both, lambda h: h < limit)).otherwise(F.slice(both, 1, 1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one holds: 0 to 1; 1 for two empty texts."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document by falling ``doc_id``; after the last comes the first.

    Documents are dealt out by ranges of ids, and the first of each range also
    goes to the range before it, so texts move once and no task gets them all.
    Rows without an id come last, repeated ids in the order of a hash.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges + 1)]
    found = docs.agg(F.percentile_approx("doc_id", steps, 100 * ranges).alias("at"), F.max("doc_id").alias("top")).first()
    bounds = sorted({*(found["at"] or []), *([found["top"]] if found["top"] is not None else [])})
    known = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    own = F.size(F.filter(known, lambda bound: bound < F.coalesce("doc_id", F.lit(_LOWEST))))
    first = F.array_contains(known, F.coalesce("doc_id", F.lit(_LOWEST))) & F.col("doc_id").isNotNull()
    places = _with(own, lambda at: F.when(first, F.array(
        F.struct(at.alias("range"), F.lit(False).alias("extra")),
        F.struct(((at + 1) % max(1, len(bounds))).alias("range"), F.lit(True).alias("extra")),
    )).otherwise(F.array(F.struct(at.alias("range"), F.lit(False).alias("extra")))))
    order = Window.partitionBy("_place.range").orderBy("_place.extra", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    placed = docs.withColumn("_place", F.explode(places))
    return placed.withColumns({f"next_{c}": F.coalesce(F.lead(c).over(order), F.col(c)) for c in columns}) \
        .where("not _place.extra").drop("_place")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose second half is replaced from the next document.

    Takes ``doc_id`` and ``text`` (null: empty). Returns doc_id, text, edited,
    fingerprint, edited_fingerprint and next_fingerprint.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return paired.withColumn("edited", edited).drop("next_text").withColumn(
        "edited_fingerprint", fingerprint(F.col("edited")))
