"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Documents with equal shingle sets form a class; only classes are compared.
2. Banded signatures put similar classes into common buckets.
3. Within a bucket, signatures are compared a batch of hash functions at a time.
   A pair is dropped as soon as its similarity, given the matches so far, reaches
   the threshold with a probability below ``MISS``.
4. Pairs that survive are verified on their full shingle sets. Pairs already
   connected through verified links need no check of their own.

A task returns links that connect what it found connected, not every pair.

A bucket with very many classes is mostly one large group of near copies, so it is
compared in two rounds. The first splits it into blocks, compares each block
in itself, and places a few hubs in all blocks so that groups grow together across them.
The second compares only what is still apart, block against block. No pair
of classes is left out unless both are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .components import components, with_components
from .shingles import BANDS, ROWS, band_keys, shingle_sets, signature
from .words import binary_rows

#: Links need 100 * (size of intersection) >= PERCENT * (size of union).
PERCENT = 75

#: Chance to drop a pair at the threshold in one comparison of its signatures.
MISS = 1e-6

#: Hash functions compared at once.
BATCH = 32

#: Usual number of classes in a block of a large bucket.
BLOCK = 512

#: Expected number of classes of a large bucket that take part in all its blocks.
HUBS = 16

#: Most shingles copied into one batch; bounds memory for long texts with many comparisons.
COPIED = 1 << 20


def least_matches() -> list[int]:
    """Per batch end, the fewest matches with which a pair may still reach the threshold.

    From a uniform prior, the chance that the similarity is at least t after m
    matches in n comparisons is that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        t, below, m = PERCENT / 100, 0.0, 0
        while (below := below + math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)) < MISS:
            m += 1
        out.append(m)
    return out


def linked_pairs(keys: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], block: np.ndarray,
                 crossing: bool) -> list[tuple[int, int]]:
    """Verified links among some classes, leaving out links between classes already connected.

    With ``crossing`` only pairs from different blocks are compared.
    """
    parent = list(range(len(keys)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    least, out = least_matches(), []
    members: dict[int, set] = {}
    for i in range(len(keys) - 1):
        others = np.arange(i + 1, len(keys))
        if crossing:
            others = others[block[others] != block[i]]
        matches = np.zeros(len(others), dtype=np.int64)
        for step, enough in enumerate(least):
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, matches = others[matches >= enough], matches[matches >= enough]
        for j in others.tolist():
            a, b = root(i), root(j)
            if a == b:
                continue
            for k in (i, j):
                if k not in members:
                    members[k] = set(sets[k].tolist())
            common = len(members[i] & members[j])
            if 100 * common >= PERCENT * (len(members[i]) + len(members[j]) - common):
                parent[b] = a
                out.append((int(keys[i]), int(keys[j])))
    return out


def class_key(shingles: np.ndarray) -> int | None:
    """The same number for equal shingle sets; null for an empty one."""
    return int(np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1))).view(np.int64)) if len(shingles) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(class_key(shingles))
            signatures.append(signature(shingles))
        bands = band_keys(np.stack(signatures)).view(np.int64) if sizes else np.zeros((0, BANDS), np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()),
            pa.array(keys, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            batch.column(2),
        ], names=["doc_id", "n_shingles", "key", "bands", "digest"])


def _laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and shingles of each class, once for every comparison of blocks it takes part in.

    An id may come with several texts; only those of the class count.
    """
    for batch in batches:
        for key, comparisons, shingles in zip(batch.column(1).to_pylist(), batch.column(2), shingle_sets(batch.column(0))):
            if class_key(shingles) != key:
                continue
            sketch, places = signature(shingles), comparisons.values.flatten()
            step = max(1, COPIED // len(shingles))
            for at in range(0, len(places[0]), step):
                part = [column.slice(at, step) for column in places]
                n = len(part[0])
                yield pa.RecordBatch.from_arrays([
                    *part, pa.array(np.full(n, key)),
                    binary_rows(np.tile(sketch, n), np.full(n, BANDS * ROWS)).cast(pa.binary()),
                    binary_rows(np.tile(shingles, n), np.full(n, len(shingles))).cast(pa.binary()),
                ], names=["bucket", "low", "high", "own", "key", "signature", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links found in each run of rows with the same bucket and blocks."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        unique = {r[4]: r for r in rows}  # a repeated document comes more than once
        bucket, low, high, own, keys, signatures, sets = zip(*unique.values())
        found = linked_pairs(np.array(keys), np.stack([np.frombuffer(s, np.uint32) for s in signatures]),
                             [np.frombuffer(s, np.uint64) for s in sets], np.array(own), low[0] != high[0])
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    group: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if group and row[:3] != group[0][:3]:
                yield links(group)
                group = []
            group.append(row)
    if group:
        yield links(group)


def _links(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Verified links (a, b) from the comparisons that ``placed`` (key, doc_id, comparisons) lists."""
    wanted = placed.groupBy("key", "doc_id").agg(F.flatten(F.collect_list("comparisons")).alias("comparisons"))
    laid = docs.join(wanted, "doc_id").select("text", "key", "comparisons").mapInArrow(
        _laid_out, "bucket long, low long, high long, own long, key long, signature binary, shingles binary")
    return laid.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        _verified, "a long, b long")


def _first_round(members: DataFrame) -> DataFrame:
    """Comparisons of each block of a bucket in itself; hubs take part in all blocks."""
    return members.withColumn("blocks", F.expr(f"cast(ceil(size / {BLOCK}) as long)")).select("key", "doc_id", F.expr(f"""
        transform(if(blocks > 1 and pmod(xxhash64(key), size) < {HUBS}, sequence(0L, blocks - 1),
                     array(pmod(xxhash64(key, band), blocks))),
                  own -> named_struct('bucket', band, 'low', own, 'high', own, 'own', own))""").alias("comparisons"))


def _second_round(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Comparisons between classes of a bucket that the first round left apart.

    The largest connected part of a bucket needs no comparison in itself. Its
    blocks have the highest numbers and meet only the blocks of the rest.
    """
    members = members.join(joined.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "doc_id", "band", F.coalesce("component", "key").alias("part"))
    apart = members.groupBy("band", "part").count().groupBy("band").agg(
        F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("size")).where("main.count < size").select(
        "band", F.col("main.part").alias("main"), F.expr(f"cast(ceil((size - main.count) / {BLOCK}) as long)").alias("rest"),
        F.expr(f"cast(ceil(main.count / {BLOCK}) as long)").alias("most"))
    return members.join(apart, "band").withColumn("own", F.expr(
        "if(part = main, rest + pmod(xxhash64(key), most), pmod(xxhash64(key), rest))")).select("key", "doc_id", F.expr("""
        transform(sequence(0L, if(part = main, rest, rest + most) - 1),
                  other -> named_struct('bucket', band, 'low', least(own, other), 'high', greatest(own, other), 'own', own))
        """).alias("comparisons"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents (``doc_id``, ``text``).

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (true for the row of that
    id). Texts that are null or have no words link with nothing. A row
    without an id can't stand for a group: it has no component_id and is kept.
    """
    return _grouped(docs).drop("digest")


def _grouped(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with a ``digest`` of each row's text."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text", "xxhash64(text) digest")
    sketches = reliable_checkpoint(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, key long, bands array<long>, digest long"))
    classes = sketches.where("doc_id is not null and key is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select("key", "first.*")
    banded = classes.select("key", "doc_id", F.explode("bands").alias("band"))
    buckets = reliable_checkpoint(
        banded.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor("key").alias("members"))
        .where("size > 1").groupBy("size", "members").agg(F.min("band").alias("band")))  # equal buckets once
    links = _links(docs, _first_round(banded.join(buckets, "band")))
    large = buckets.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        joined = components(links)
        apart = reliable_checkpoint(_second_round(banded.join(large, "band"), joined))
        links = joined.toDF("a", "b")
        if not apart.isEmpty():
            links = links.union(_links(docs, apart))
    return with_components(sketches.drop("bands"), links, "doc_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, each repeated row once, with all columns."""
    dropped = _grouped(docs).where("not kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    same = (F.col("doc_id").cast("long") == F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    return docs.join(dropped, same, "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
