"""Vector jobs: current vectors, the pair edge table and nearest neighbours.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import vectors as vec
from ..sources.tables import read_table


def description_items(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Catalogue ids with their current ``field`` vectors."""
    return vec.catalogue_items(read_table(spark, base, "products", ["productid"]),
                               read_table(spark, base, "product_vectors"), field)


def current_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One current vector per (productid, field) with its version count."""
    return vec.current_vectors(read_table(spark, base, "product_vectors"))


CURRENT_VECTORS_SQL = """
SELECT productid, field, max(embedded_at) AS embedded_at, arg_max(vector, embedded_at) AS vector,
       count(*) AS versions
FROM product_vectors GROUP BY productid, field
"""


def pair_similarity(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Similarity of every unordered catalogue pair by current ``field`` vectors."""
    return vec.pair_similarity(description_items(spark, base, field))


# Current description vectors and the rounded, clamped cosine of every ordered pair.
_SIM_SQL = """
cv AS (SELECT productid, arg_max(vector, embedded_at) AS v FROM product_vectors
       WHERE field = 'description' GROUP BY productid),
it AS (SELECT p.productid AS id, cv.v FROM products p LEFT JOIN cv ON p.productid = cv.productid),
sim AS (SELECT a.id AS a, b.id AS b,
          CASE WHEN a.v IS NULL OR b.v IS NULL OR list_dot_product(a.v, a.v) = 0
                    OR list_dot_product(b.v, b.v) = 0 THEN 0.0
               ELSE greatest(least(round(list_dot_product(a.v, b.v)
                    / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 8),
                    1.0), 0.0) END AS s
        FROM it a JOIN it b ON a.id <> b.id)"""

PAIR_SIMILARITY_SQL = "WITH " + _SIM_SQL + """
SELECT a AS product1_id, b AS product2_id, s AS similarity_score FROM sim WHERE a < b
"""


def symmetric_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every similarity pair in both orientations, keyed by seed."""
    return vec.symmetric_edges(pair_similarity(spark, base))


SYMMETRIC_EDGES_SQL = "WITH " + _SIM_SQL + """
SELECT a AS seed_id, b AS neighbour_id, s AS similarity_score FROM sim
"""


def product_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 most similar other products for every catalogue product."""
    return vec.product_neighbours(description_items(spark, base))


PRODUCT_NEIGHBOURS_SQL = "WITH " + _SIM_SQL + """,
r AS (SELECT a, b, s, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS rk FROM sim)
SELECT a AS productid, CAST(rk AS INTEGER) AS rank, b AS neighbour_id, s AS similarity_score
FROM r WHERE rk <= 8
"""


def title_product_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 other products for every catalogue product by title, for recommenders that compare titles."""
    return vec.product_neighbours(description_items(spark, base, "title"))


TITLE_PRODUCT_NEIGHBOURS_SQL = PRODUCT_NEIGHBOURS_SQL.replace("field = 'description'", "field = 'title'")


def neighbour_lists(spark: SparkSession, base: str) -> DataFrame:
    """Ordered list of the 8 nearest neighbour ids per product, scores aligned."""
    return vec.neighbour_lists(product_neighbours(spark, base))


NEIGHBOUR_LISTS_SQL = "WITH " + _SIM_SQL + """,
r AS (SELECT a, b, s, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS rk FROM sim)
SELECT a AS productid, list(b ORDER BY rk) AS neighbours, list(s ORDER BY rk) AS scores
FROM r WHERE rk <= 8 GROUP BY a
"""


def approx_product_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top 8 neighbours per product (similar items are listed together; exact scores)."""
    from ..operators.similarity import approx_top_neighbours
    nb = approx_top_neighbours(description_items(spark, base), 8)
    return nb.select(nb["seed_id"].alias("productid"), "rank", "neighbour_id",
                     nb["sim"].alias("similarity_score"))


def embed_products(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Vectors of each product's ``field`` from an encoder called in batches (here the offline one)."""
    return vec.embed_with(read_table(spark, base, "products", ["productid", field]), vec.hashing_encoder, field)


def title_pair_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Edge table of title-vector similarity: every unordered catalogue pair."""
    return pair_similarity(spark, base, "title")


TITLE_PAIR_SIMILARITY_SQL = PAIR_SIMILARITY_SQL.replace("field = 'description'", "field = 'title'")
