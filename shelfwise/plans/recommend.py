"""Recommendation jobs for all users, plus seeds, cards and cold start.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables, computed the brute-force way (every pair scored);
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate
from ..operators import recommend as rec
from ..operators import sentiment as sent
from ..operators.sampling import weighted_top
from ..sources.tables import read_table
from .reviews import _PAIR_SENTIMENT_SQL
from .vectors import _SIM_SQL, description_items


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products", ["productid", "title"])


def _trust(spark: SparkSession, base: str) -> DataFrame:
    pairs = sent.pair_sentiments(read_table(spark, base, "review_logits"), rounded=False)
    return sent.trust_scores(read_table(spark, base, "reviews"), pairs)


def recent_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 8 most recent ratings, newest first."""
    return rec.recent_ratings(_ratings(spark, base))


RECENT_RATINGS_SQL = """
SELECT user_id, CAST(rk AS INTEGER) AS rank, review_id, parent_asin, rating, favorite
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_id DESC) AS rk
      FROM ratings) WHERE rk <= 8
"""


def recommend_similar(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 1 for all users (each seed's list cut by product id)."""
    return rec.recommend_similar(description_items(spark, base, field), _ratings(spark, base), "id")


def recommend_similar_by_score(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 1 with each seed's list cut by similarity."""
    return rec.recommend_similar(description_items(spark, base, field), _ratings(spark, base), "score")


def recommend_trusted(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 2 for all users: similarity plus trust score."""
    return rec.recommend_trusted(description_items(spark, base, field), _ratings(spark, base),
                                 _trust(spark, base))


def recommend_trusted_unrated(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 2 for all users, leaving out every product that anyone has rated."""
    return rec.recommend_trusted_unrated(description_items(spark, base, field), _ratings(spark, base),
                                         _trust(spark, base))


def recommend_reranked(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 3 for all users; the ranking model, here the offline one, sees titles."""
    return rec.recommend_reranked(description_items(spark, base, field), _ratings(spark, base),
                                  ranker=rec.score_order_ranker, titles=_titles(spark, base))


def recommend_trusted_reranked(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 4 for all users; the ranking model, here the offline one, sees titles."""
    return rec.recommend_trusted_reranked(description_items(spark, base, field),
                                          _ratings(spark, base), _trust(spark, base),
                                          ranker=rec.score_order_ranker, titles=_titles(spark, base))


def rerank_with_ranker(spark: SparkSession, base: str, field: str = "description") -> DataFrame:
    """Model 3 lists reranked through the ranker plug point (offline ranker by default)."""
    items = description_items(spark, base, field)
    ratings = _ratings(spark, base)
    seeds, rated = rec.user_seeds(ratings), rec.rated_products(ratings)
    cands = rec.cut_by_id(rec.seed_candidates(items, seeds, rated, 16, split_sides=True, by_id=True), 16)
    ranked = rec.rerank(cands, rec.score_order_ranker, 4, "sim", titles=_titles(spark, base))
    return ranked.select("user_id", "seed_id", F.col("pos").alias("rank"), "neighbour_id")


def recommendation_cards(spark: SparkSession, base: str) -> DataFrame:
    """Display cards of each user's model 1 recommendations, in rank order."""
    return rec.recommendation_cards(recommend_similar(spark, base),
                                    read_table(spark, base, "products"))


def cold_start_products(spark: SparkSession, base: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Eight random catalogue products for a new user, reproducible per seed."""
    return rec.cold_start(read_table(spark, base, "products"), k, seed)


def trust_weighted_cold_start(spark: SparkSession, base: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Random catalogue products for a new user, trusted ones more often, reproducible per seed.

    The chance rises with e ** (2 * trust), so a fully trusted product is about seven times as likely as one without trust.
    """
    trust = _trust(spark, base).select(F.col("product_id").alias("productid"), "trust_score")
    rows = read_table(spark, base, "products").select("productid", "title", "image", "summary").join(trust, "productid", "left").withColumn(
        "trust_score", F.coalesce("trust_score", F.lit(0.0)))
    return weighted_top(rows, "productid", F.exp(2 * F.col("trust_score")), k, seed).select(
        "rank", "productid", "title", "image", "summary", "trust_score")


def compare_recommenders(spark: SparkSession, base: str) -> DataFrame:
    """Hit rate and mean reciprocal rank of models 1 to 4 on held-out liked products."""
    return evaluate.compare_recommenders(description_items(spark, base), _ratings(spark, base), _trust(spark, base))


# Seeds, rated sets and per-seed candidates shared by the model statements.
_SEEDS_SQL = """
r AS (SELECT * FROM ratings WHERE parent_asin IS NOT NULL),
rated AS (SELECT DISTINCT user_id, parent_asin FROM r),
rec AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_id DESC) AS rn FROM r),
top8 AS (SELECT * FROM rec WHERE rn <= 8),
seeds AS (SELECT user_id, parent_asin AS seed, coalesce(rating, 0.0) AS rating,
                 coalesce(favorite, false) AS fav
          FROM (SELECT *, row_number() OVER (PARTITION BY user_id, parent_asin
                                             ORDER BY review_id DESC) AS k FROM top8)
          WHERE k = 1),
c AS (SELECT s.user_id, s.seed, sim.b AS cand, sim.s,
             CASE WHEN sim.b > s.seed THEN 'A' ELSE 'B' END AS side
      FROM seeds s JOIN sim ON sim.a = s.seed
      WHERE NOT EXISTS (SELECT 1 FROM rated x WHERE x.user_id = s.user_id
                        AND x.parent_asin = sim.b))"""

# Score seed lists l8(user_id, seed, cand) and keep each user's best 8.
_SCORE_SQL = """
kk AS (SELECT user_id, seed, count(*) AS k FROM l8 GROUP BY ALL),
w AS (SELECT l8.user_id, l8.cand,
             s.rating * (CASE WHEN s.fav THEN 1.5 ELSE 1.0 END) * (1.0 + 0.1 * least(kk.k, 5)) AS wt
      FROM l8 JOIN kk USING (user_id, seed) JOIN seeds s USING (user_id, seed)),
sc AS (SELECT user_id, cand, round(sum(wt), 8) AS score FROM w GROUP BY ALL),
fin AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, cand) AS rank
        FROM sc)
SELECT user_id, CAST(rank AS INTEGER) AS rank, cand AS product_id, score FROM fin
WHERE rank <= 8
"""

RECOMMEND_SIMILAR_SQL = "WITH " + _SIM_SQL + "," + _SEEDS_SQL + """,
cs AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed, side ORDER BY s DESC, cand) AS rk
       FROM c),
lst AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed ORDER BY cand) AS pos
        FROM cs WHERE rk <= 8),
l8 AS (SELECT user_id, seed, cand FROM lst WHERE pos <= 8),""" + _SCORE_SQL

RECOMMEND_SIMILAR_BY_SCORE_SQL = "WITH " + _SIM_SQL + "," + _SEEDS_SQL + """,
cs AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed ORDER BY s DESC, cand) AS rk
       FROM c),
l8 AS (SELECT user_id, seed, cand FROM cs WHERE rk <= 8),""" + _SCORE_SQL

RECOMMEND_RERANKED_SQL = "WITH " + _SIM_SQL + "," + _SEEDS_SQL + """,
cs AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed, side ORDER BY s DESC, cand) AS rk
       FROM c),
lst AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed ORDER BY cand) AS pos
        FROM cs WHERE rk <= 16),
l16 AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed ORDER BY s DESC, cand) AS rr
        FROM lst WHERE pos <= 16),
l8 AS (SELECT user_id, seed, cand FROM l16 WHERE rr <= 4),""" + _SCORE_SQL

# Trust score per product, as in the trust score job.
_TRUST_SQL = _PAIR_SENTIMENT_SQL + """,
ps AS (SELECT product_id, user_id, avg(s) AS s FROM ls GROUP BY ALL),
rv AS (SELECT DISTINCT * FROM reviews),
j AS (SELECT rv.parent_asin AS product_id, coalesce(rv.helpful_vote, 0) AS v, ps.s
      FROM rv JOIN ps ON rv.parent_asin = ps.product_id AND rv.user_id = ps.user_id),
mx AS (SELECT *, max(v) OVER (PARTITION BY product_id) AS m FROM j),
trust AS (SELECT product_id, CASE WHEN max(m) = 0 THEN 0.0
                 ELSE round(avg(s * (v / m + 1) / 2), 8) END AS t FROM mx GROUP BY product_id)"""

RECOMMEND_TRUSTED_SQL = "WITH " + _SIM_SQL + "," + _TRUST_SQL + "," + _SEEDS_SQL + """,
cc AS (SELECT c.*, round(c.s + coalesce(trust.t, 0.0), 8) AS comb
       FROM c LEFT JOIN trust ON trust.product_id = c.cand),
cs AS (SELECT *, row_number() OVER (PARTITION BY user_id, seed ORDER BY comb DESC, cand) AS rk
       FROM cc),
l8 AS (SELECT user_id, seed, cand FROM cs WHERE rk <= 8),""" + _SCORE_SQL

RECOMMEND_TRUSTED_RERANKED_SQL = RECOMMEND_TRUSTED_SQL

RECOMMEND_TRUSTED_UNRATED_SQL = RECOMMEND_TRUSTED_SQL.replace("x.user_id = s.user_id\n                        AND ", "")

RECOMMENDATION_CARDS_SQL = RECOMMEND_SIMILAR_SQL.replace(
    """SELECT user_id, CAST(rank AS INTEGER) AS rank, cand AS product_id, score FROM fin
WHERE rank <= 8
""", """SELECT fin.user_id, CAST(fin.rank AS INTEGER) AS rank, p.productid, p.title, p.image,
       p.summary, to_json({'productid': p.productid, 'title': p.title, 'image': p.image,
                           'summary': p.summary})::VARCHAR AS card_json
FROM fin JOIN products p ON p.productid = fin.cand WHERE fin.rank <= 8
""")

# The four models over ratings without the held-out products.
COMPARE_RECOMMENDERS_SQL = """
WITH u AS (SELECT * FROM main.ratings WHERE parent_asin IS NOT NULL),
held AS (SELECT user_id, arg_max(parent_asin, review_id) FILTER (WHERE rating >= 4) AS held FROM u GROUP BY user_id
         HAVING count(DISTINCT parent_asin) > 1 AND count(*) FILTER (WHERE rating >= 4) > 0),
ratings AS (SELECT u.* FROM u LEFT JOIN held USING (user_id) WHERE held.held IS NULL OR held.held <> u.parent_asin),
m1 AS (""" + RECOMMEND_SIMILAR_SQL + "), m2 AS (" + RECOMMEND_TRUSTED_SQL + "), m3 AS (" + RECOMMEND_RERANKED_SQL + """),
a AS (SELECT 'model_1' AS model, * FROM m1 UNION ALL SELECT 'model_2', * FROM m2 UNION ALL
      SELECT 'model_3', * FROM m3 UNION ALL SELECT 'model_4', * FROM m2),
h AS (SELECT model, rank FROM a JOIN held ON held.user_id = a.user_id AND held.held = a.product_id)
SELECT m.model, (SELECT count(*) FROM held) AS test_users, count(h.rank) AS hits,
       count(h.rank) / nullif((SELECT count(*) FROM held), 0) AS hit_rate,
       coalesce(sum(1 / h.rank), 0) / nullif((SELECT count(*) FROM held), 0) AS mean_reciprocal_rank
FROM (VALUES ('model_1'), ('model_2'), ('model_3'), ('model_4')) AS m(model) LEFT JOIN h ON h.model = m.model GROUP BY m.model
"""
