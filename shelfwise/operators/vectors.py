"""Product vectors: current versions, the vector file format, neighbour tables.

Vectors come from an external encoder; re-embedding a product adds a row
with a later ``embedded_at``, and the latest row is the current vector.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists, reliable_checkpoint
from .relational import latest_per_key, merge_upsert, top_n_per_group
from .similarity import all_pairs, best_among, top_neighbours


def current_vectors(vectors: DataFrame) -> DataFrame:
    """One row per (productid, field): the latest vector, its time and the version count."""
    cur = latest_per_key(vectors.select("productid", "field", "embedded_at", "vector"),
                         ["productid", "field"], "embedded_at", count_name="versions")
    return cur.select("productid", "field", "embedded_at", "vector", "versions")


def upsert_vectors(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge re-embedded vectors into the stored current table by (productid, field).

    Matched keys take the later ``embedded_at`` row whole (never merged
    element-wise); new keys are inserted.
    """
    cols = ["productid", "field", "embedded_at", "vector"]
    return merge_upsert(stored.select(*cols), fresh.select(*cols), ["productid", "field"],
                        order="embedded_at")


def catalogue_items(products: DataFrame, vectors: DataFrame, field: str = "description",
                    current: bool = True) -> DataFrame:
    """Every catalogue product with its current ``field`` vector (null when it has none).

    Vectors of ids that are not in the catalogue are ignored.
    """
    cur = current_vectors(vectors) if current else vectors
    vec = cur.filter(F.col("field") == field).select(F.col("productid").alias("id"),
                                                      F.col("vector").alias("vec"))
    ids = products.select(F.col("productid").alias("id")).distinct()
    return ids.join(vec, "id", "left")


def pair_similarity(items: DataFrame, blocks: int | None = None) -> DataFrame:
    """Edge table: every unordered pair (product1_id < product2_id) with its similarity."""
    return all_pairs(items, blocks=blocks)


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Both orientations of every edge, keyed by seed, for lookups from either end."""
    def edge(seed: str, other: str):
        return F.struct(F.col(seed).alias("seed_id"), F.col(other).alias("neighbour_id"), "similarity_score")

    return edges.select(F.inline(F.array(edge("product1_id", "product2_id"), edge("product2_id", "product1_id"))))


def product_neighbours(items: DataFrame, n: int = 8, blocks: int | None = None) -> DataFrame:
    """Top ``n`` other products per product by similarity desc, id asc; exact."""
    seeds = items.withColumn("depth", F.lit(n))
    nb = top_neighbours(seeds, "depth", blocks=blocks)
    return nb.select(F.col("seed_id").alias("productid"), F.col("rank").cast("int"),
                     "neighbour_id", F.col("sim").alias("similarity_score"))


def refresh_neighbours(stored: DataFrame, before: DataFrame, after: DataFrame, n: int = 8) -> DataFrame:
    """Bring a table of ``product_neighbours`` up to date after some vectors or products changed.

    ``stored`` was made from the items ``before`` (``id``, ``vec``); the result is right for ``after``. Only changed
    products are compared with all others. Every other list keeps its unchanged members and takes in changed
    products that are similar enough. That is complete as long as its last place doesn't fall behind the old one. Where it
    does, a product outside the list may follow, and the list is made anew.

    Returns the columns of ``stored``, vector_changed (the product's vector is new or another) and
    list_changed (any of its neighbours, ranks or scores changed).
    """
    old = before.select("id", F.col("vec").alias("_old"), F.lit(True).alias("_known"))
    items = reliable_checkpoint(after.join(old, "id", "left").select(
        "id", "vec", (F.col("vec").isNotNull() & ~F.col("vec").eqNullSafe(F.col("_old"))).alias("vector_changed"),
        (F.col("_known").isNull() | ~F.col("vec").eqNullSafe(F.col("_old"))).alias("_new")))
    fresh, same = items.where("_new").select("id", "vec"), items.where("not _new").select("id", "vec")

    kept = stored.join(same.select(F.col("id").alias("productid")), "productid", "left_semi").join(
        same.select(F.col("id").alias("neighbour_id")), "neighbour_id", "left_semi")
    joining = best_among(same, fresh, n).select(F.col("seed_id").alias("productid"), "neighbour_id", F.col("sim").alias("similarity_score"))
    merged = reliable_checkpoint(top_n_per_group(
        kept.select(joining.columns).unionByName(joining), ["productid"], [F.desc("similarity_score"), F.asc("neighbour_id")], n))

    def last(rows: DataFrame, name: str) -> DataFrame:
        place = F.struct((-F.col("similarity_score")).alias("score"), "neighbour_id")
        return rows.where(F.col("rank") == n).select("productid", place.alias(name))

    # shorter lists held the whole catalogue, so nothing can follow from outside
    behind = last(stored, "_before").join(last(merged, "_now"), "productid", "left").where(
        F.col("_now").isNull() | (F.col("_now") > F.col("_before"))).select(F.col("productid").alias("id"))
    anew = reliable_checkpoint(fresh.unionByName(same.join(behind, "id", "left_semi")))
    found = best_among(anew, items.select("id", "vec"), n).select(
        F.col("seed_id").alias("productid"), "neighbour_id", F.col("sim").alias("similarity_score"), "rank")
    lists = merged.join(anew.select(F.col("id").alias("productid")), "productid", "left_anti").unionByName(found)

    def listed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("productid").agg(F.array_sort(F.collect_list(F.struct(
            F.col("rank").cast("int").alias("rank"), "neighbour_id", "similarity_score"))).alias(name))

    compared = listed(lists, "_now").join(listed(stored, "_before"), "productid", "left").join(
        items.select(F.col("id").alias("productid"), "vector_changed"), "productid")
    return compared.select("productid", "vector_changed", (~F.col("_now").eqNullSafe(F.col("_before"))).alias("list_changed"),
                           F.inline("_now")).select("productid", "rank", "neighbour_id", "similarity_score", "vector_changed", "list_changed")


def neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """One ordered list of neighbour ids per product, scores aligned with them.

    Lists are bounded by the neighbour count per product (8 by default).
    """
    agg = neighbours.groupBy("productid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbour_id", "similarity_score")))
        .alias("_l"))
    return agg.select("productid", F.col("_l.neighbour_id").alias("neighbours"),
                      F.col("_l.similarity_score").alias("scores"))


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON object files ``{productid: [numbers, ...], ...}`` into rows.

    Files are read in pieces that end with a vector's closing bracket, so
    several tasks share a large one. A key repeated in a file keeps its last
    value. Missing or empty files give no rows. A piece that isn't such JSON,
    also because an id contains ``]``, stops the job with an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "productid string, vector array<double>")
    pieces = spark.read.text(path, lineSep="]").select(
        F.regexp_replace("value", r"^\s*[{,]?\s*", "").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    text = F.concat(F.lit("{"), "piece", F.when(F.col("piece").rlike(r"\}\s*$"), "").otherwise("]}"))
    entries = F.coalesce(F.from_json(text, "map<string, array<double>>"),
                         F.raise_error(F.concat(F.lit("not an object of vectors: "), F.substring("piece", 1, 200))))
    rows = pieces.where("piece != ''").select("file", "place", F.explode(entries).alias("productid", "vector"))
    return rows.groupBy("file", "productid").agg(F.max_by("vector", "place").alias("vector")).drop("file")


EMBED_SCHEMA = T.StructType([T.StructField("productid", T.StringType()),
                             T.StructField("field", T.StringType()),
                             T.StructField("embedded_at", T.TimestampType()),
                             T.StructField("vector", T.ArrayType(T.DoubleType())),
                             T.StructField("error", T.StringType())])


def hashing_encoder(texts: pd.Series, dim: int = 32) -> np.ndarray:
    """Offline encoder: counts of hashed words, scaled to unit length.

    Stands in for an external text encoder with the same output shape.
    """
    vectors = np.zeros((len(texts), dim))
    for row, text in enumerate(texts):
        for word in re.findall(r"\w{2,}", text.lower()):
            vectors[row, zlib.crc32(word.encode()) % dim] += 1
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def embed_with(products: DataFrame, encoder: Callable, field: str = "description",
               batch_size: int = 50) -> DataFrame:
    """Encode ``field`` of every product with a caller's encoder, ``batch_size`` texts per call.

    ``encoder(texts: pandas.Series)`` returns one sequence of floats per text.
    Products whose batch fails keep a row without a vector, with the reason
    in ``error``.
    """
    rows = products.filter(F.col(field).isNotNull()).select("productid", F.col(field).alias("_t"))

    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                error = None
                try:
                    vecs = [list(map(float, v)) for v in encoder(part["_t"].reset_index(drop=True))]
                    if len(vecs) != len(part):
                        raise ValueError(f"{len(vecs)} vectors for {len(part)} texts")
                except Exception as failure:
                    vecs, error = [None] * len(part), repr(failure)
                yield pd.DataFrame({"productid": part["productid"].to_numpy(), "field": field,
                                    "embedded_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                                    "vector": vecs, "error": error})

    return rows.mapInPandas(call, EMBED_SCHEMA)
