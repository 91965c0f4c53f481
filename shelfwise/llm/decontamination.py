"""Finds passages of benchmark items in documents by a prefix-filtered join.

An item is looked for in windows of some words. A document can only hold a window if it
holds all of its shingles, so the rarest one is enough to find all candidates:

1. One pass over the documents keeps the places of shingles that the benchmark also has. A
   bit map of fixed size tells most others apart before anything is joined.
2. Shingles are ordered by how often they occur in the documents, and only each
   window's rarest is joined with its places.
3. A window must fit into the text around the place, and all its words must be there.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Words in a window; an item of fewer words is one window.
WINDOW = 10

#: Words in a shingle; a window of fewer words is one shingle.
WORDS = 5

#: 64-bit numbers in the bit map of shingles (512 KB).
BITS = 1 << 16

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z as a-z; none for a null text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _SEPARATORS), "")


def _shingle(at: Column, size: int) -> Column:
    """Hash of some words from place ``at`` of the column ``words`` on; behind the end there are none."""
    return F.xxhash64(*(F.get("words", at + i) for i in range(size)))


def benchmark_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct windows (window, words) of ``items`` (``item_id``, ``text``), and the items that have them (window, item_id)."""
    found = items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("all")).where("size(all) > 0").select(
        "item_id", F.explode(F.expr(f"transform(sequence(1, greatest(1, size(all) - {WINDOW - 1})), i -> slice(all, i, {WINDOW}))")).alias("words"))
    windows = reliable_checkpoint(found.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    return windows, found.where("item_id is not null").join(windows, "words").select("window", "item_id").distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """All shingles of each window: window, words, size (words in the shingle), offset (words before it) and shingle."""
    every = windows.select("*", F.least(F.size("words"), F.lit(WORDS)).alias("size")).select(
        "*", F.explode(F.expr("sequence(0, size(words) - size)")).alias("offset"))
    shingle = F.coalesce(*(F.when(F.col("size") == size, _shingle(F.col("offset"), size)) for size in range(1, WORDS + 1)))
    return every.withColumn("shingle", shingle)


def _bit_map(shingles: DataFrame) -> Column:
    """A value of ``BITS`` numbers in which the bits of all given shingles are set."""
    filled = shingles.groupBy(F.expr(f"pmod(shingle, {BITS})").alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(shingle, 58) as int))")).alias("bits"))
    slots = shingles.sparkSession.range(0, BITS, numPartitions=1).join(filled, "id", "left")
    return slots.agg(F.expr("transform(array_sort(collect_list(struct(id, coalesce(bits, 0L) as bits))), x -> x.bits)")).scalar()


def shingle_places(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find the places where documents may hold one of ``shingles``.

    Returns doc_id, key (equal only for equal rows), n_words, at (words before the place), found (the size and
    hash of each shingle there), before (words before it in ``around``) and around: the words of any window
    there. A document's first place is always in the result.
    """
    sizes = sorted(row.size for row in shingles.select("size").distinct().collect())  # at most WORDS
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), F.coalesce("text", F.lit(""))))
    places = docs.select(F.col("doc_id").cast("long"), key.alias("key"), words(F.col("text")).alias("words")).select(
        "*", F.explode(F.expr("sequence(0, greatest(0, size(words) - 1))")).alias("at"))

    at, bits = F.col("at"), _bit_map(shingles)
    held = at == 0
    for size in sizes:
        shingle = _shingle(at, size)
        bit = F.call_function("shiftrightunsigned", bits[F.pmod(shingle, F.lit(BITS)).cast("int")], F.shiftrightunsigned(shingle, 58).cast("int"))
        held |= bit.bitwiseAND(F.lit(1)) == 1
    found = F.array(*(F.struct(F.lit(size).alias("size"), _shingle(at, size).alias("shingle")) for size in sizes))
    before = F.least(at, F.lit(WINDOW - 1))
    return places.where(held).select(
        "doc_id", "key", F.size("words").alias("n_words"), "at", found.cast("array<struct<size:int,shingle:bigint>>").alias("found"),
        before.alias("before"), F.slice("words", at - before + 1, before + WINDOW).alias("around"))


def benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find all windows of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per document: doc_id, n_words, n_hit (words inside a window found there) and
    items (the ids of the items they are from, as sorted strings). Null and empty texts have no words.
    An item without an id is found like others but not listed; items of one id count as one.
    """
    windows, owners = benchmark_windows(items)
    shingles = reliable_checkpoint(window_shingles(windows))
    scanned = reliable_checkpoint(shingle_places(docs, shingles))
    places = scanned.select("key", "at", "before", "around", F.inline("found"))

    counts = places.groupBy("size", "shingle").count()
    rarest = shingles.join(counts, ["size", "shingle"], "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "size", "shingle", "offset", "words")).alias("least")).select("window", "least.*")
    found = reliable_checkpoint(places.join(rarest.where("count > 0"), ["size", "shingle"]).where(
        "offset <= before and before - offset + size(words) <= size(around)").where(
        "slice(around, before - offset + 1, size(words)) = words").select(
        "key", (F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("length"), "window").distinct())

    # runs of covered words: each span adds what lies behind the furthest end so far
    hit = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", F.expr("start + length").alias("end")))).alias("spans")).select(
        "key", F.expr("""aggregate(spans, named_struct('end', 0, 'n', 0), (sum, x) -> named_struct(
            'end', greatest(sum.end, x.end), 'n', sum.n + greatest(0, x.end - greatest(sum.end, x.start))), sum -> sum.n)""").alias("n_hit"))
    listed = found.select("key", "window").distinct().join(owners, "window").groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return scanned.where("at = 0").join(hit, "key", "left").join(listed, "key", "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
