"""TF-IDF jobs over product descriptions: weights, sparse vectors, similar products.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generate as gen
from ..operators import tfidf as tf
from ..sources.tables import read_table


def _weights(spark: SparkSession, base: str):
    return tf.weights(read_table(spark, base, "products", ["productid", "description"]))


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    """(productid, term, weight) for every vocabulary term present in a description."""
    w, _, _ = _weights(spark, base)
    return w.select(F.col("doc").alias("productid"), "term", "weight")


# Term counts, vocabulary and unit-length weights shared by the statements below.
_WEIGHTS_SQL = """
d AS (SELECT productid, description FROM products WHERE description IS NOT NULL),
t AS (SELECT productid, unnest(regexp_extract_all(lower(description),
                                                  '[\\p{L}\\p{N}_]{2,}')) AS term FROM d),
tf AS (SELECT productid, term, count(*) AS tf FROM t GROUP BY ALL),
v AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term
      ORDER BY total DESC, term LIMIT 10000),
n AS (SELECT count(*) AS n FROM d),
raw AS (SELECT tf.productid, tf.term, tf.tf * (ln((1 + n.n) / (1 + v.df)) + 1) AS w
        FROM tf JOIN v USING (term) CROSS JOIN n),
wt AS (SELECT productid, term, w / sqrt(sum(w * w) OVER (PARTITION BY productid)) AS weight
       FROM raw)"""

TFIDF_WEIGHTS_SQL = "WITH " + _WEIGHTS_SQL + """
SELECT productid, term, weight FROM wt
"""


def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One sparse vector per described product: vocabulary indices and weights."""
    w, vocab, docs = _weights(spark, base)
    return tf.sparse_vectors(w, vocab, docs).withColumnRenamed("doc", "productid")


TFIDF_VECTORS_SQL = "WITH " + _WEIGHTS_SQL + """,
vi AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx FROM v),
per AS (SELECT productid, list(idx ORDER BY idx) AS indices, list(weight ORDER BY idx) AS weights
        FROM wt JOIN vi USING (term) GROUP BY productid)
SELECT d.productid, (SELECT CAST(count(*) AS INTEGER) FROM v) AS size,
       coalesce(per.indices, []::INTEGER[]) AS indices,
       coalesce(per.weights, []::DOUBLE[]) AS weights
FROM d LEFT JOIN per USING (productid)
"""


def tfidf_similar(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 most similar other described products by TF-IDF cosine."""
    w, vocab, docs = _weights(spark, base)
    similar = tf.similar_documents(tf.sparse_vectors(w, vocab, docs))
    return similar.withColumnRenamed("doc", "productid")


TFIDF_SIMILAR_SQL = "WITH " + _WEIGHTS_SQL + """,
dot AS (SELECT a.productid AS a, b.productid AS b, sum(a.weight * b.weight) AS s
        FROM wt a JOIN wt b ON a.term = b.term AND a.productid <> b.productid GROUP BY ALL),
pairs AS (SELECT x.productid AS a, y.productid AS b FROM d x JOIN d y ON x.productid <> y.productid),
sim AS (SELECT pairs.a, pairs.b, round(coalesce(dot.s, 0.0), 8) AS s
        FROM pairs LEFT JOIN dot ON dot.a = pairs.a AND dot.b = pairs.b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS rk FROM sim)
SELECT a AS productid, CAST(rk AS INTEGER) AS rank, b AS similar_id, s AS similarity
FROM r WHERE rk <= 8
"""


def new_product_novelty(spark: SparkSession, base: str) -> DataFrame:
    """For each generated product idea with a title, the 8 catalogue products most like it, and its novelty."""
    concepts = gen.parse_concepts(read_table(spark, base, "concept_replies").distinct()).where("title <> ''")
    found = tf.concept_novelty(concepts, read_table(spark, base, "products", ["productid", "description"]))
    return found.select("user_id", "attempt", "created_at", "title", "rank", "similar_id", "similarity", "novelty")


NEW_PRODUCT_NOVELTY_SQL = "WITH " + _WEIGHTS_SQL + """,
s AS (SELECT *, string_split(reply, '@@@') AS parts FROM (SELECT DISTINCT * FROM concept_replies)),
c AS (SELECT row_number() OVER () AS c, user_id, attempt, created_at,
             regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS title,
             coalesce(regexp_replace(parts[4], '^\\s+|\\s+$', '', 'g'), '') AS description FROM s),
ct AS (SELECT c, unnest(regexp_extract_all(lower(description), '[\\p{L}\\p{N}_]{2,}')) AS term FROM c WHERE title <> ''),
cw AS (SELECT c, term, count(*) * (ln((1 + any_value(n.n)) / (1 + any_value(v.df))) + 1) AS w
       FROM ct JOIN v USING (term) CROSS JOIN n GROUP BY c, term),
cn AS (SELECT c, term, w / sqrt(sum(w * w) OVER (PARTITION BY c)) AS weight FROM cw),
dot AS (SELECT c, productid, sum(cn.weight * wt.weight) AS s FROM cn JOIN wt USING (term) GROUP BY ALL),
sim AS (SELECT c.*, d.productid, round(coalesce(dot.s, 0.0), 8) AS similarity
        FROM c CROSS JOIN d LEFT JOIN dot ON dot.c = c.c AND dot.productid = d.productid WHERE title <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY similarity DESC, productid) AS rk FROM sim)
SELECT user_id, attempt, created_at, title, CAST(rk AS INTEGER) AS rank, productid AS similar_id, similarity,
       1 - max(similarity) OVER (PARTITION BY c) AS novelty
FROM r WHERE rk <= 8
"""
