"""Review jobs: sentiment from classifier logits, trust scores, work lists.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sentiment as sent
from ..sources.tables import read_table


def sentiment_from_logits(spark: SparkSession, base: str) -> DataFrame:
    """Per logit row: softmax probabilities and sentiment score."""
    return sent.logit_sentiments(read_table(spark, base, "review_logits"))


SENTIMENT_FROM_LOGITS_SQL = """
WITH l AS (SELECT *, greatest(logit_neg, logit_neu, logit_pos) AS m FROM review_logits),
e AS (SELECT product_id, user_id, exp(logit_neg - m) AS a, exp(logit_neu - m) AS b,
             exp(logit_pos - m) AS c FROM l)
SELECT product_id, user_id, a / (a + b + c) AS p_neg, b / (a + b + c) AS p_neu,
       c / (a + b + c) AS p_pos, round(-a / (a + b + c) + 0.5 * b / (a + b + c) + c / (a + b + c), 8)
       AS sentiment_score
FROM e
"""

# Pair sentiment over distinct logit rows, shared by the SQL statements below.
_PAIR_SENTIMENT_SQL = """
dl AS (SELECT DISTINCT * FROM review_logits),
ls AS (SELECT product_id, user_id,
              round((-exp(logit_neg) + 0.5 * exp(logit_neu) + exp(logit_pos))
                    / (exp(logit_neg) + exp(logit_neu) + exp(logit_pos)), 8) AS s FROM dl)"""


def review_sentiments(spark: SparkSession, base: str) -> DataFrame:
    """One sentiment per (product, reviewer) pair: mean over distinct logit rows."""
    return sent.pair_sentiments(read_table(spark, base, "review_logits"))


REVIEW_SENTIMENTS_SQL = "WITH " + _PAIR_SENTIMENT_SQL + """
SELECT product_id, user_id, round(avg(s), 8) AS sentiment_score, count(*) AS review_count
FROM ls GROUP BY product_id, user_id
"""


def trust_scores(spark: SparkSession, base: str) -> DataFrame:
    """Trust score per product from distinct reviews and pair sentiments."""
    reviews = read_table(spark, base, "reviews")
    pairs = sent.pair_sentiments(read_table(spark, base, "review_logits"), rounded=False)
    return sent.trust_scores(reviews, pairs)


TRUST_SCORES_SQL = "WITH " + _PAIR_SENTIMENT_SQL + """,
ps AS (SELECT product_id, user_id, avg(s) AS s FROM ls GROUP BY ALL),
r AS (SELECT DISTINCT * FROM reviews),
j AS (SELECT r.parent_asin AS product_id, coalesce(r.helpful_vote, 0) AS v, ps.s
      FROM r JOIN ps ON r.parent_asin = ps.product_id AND r.user_id = ps.user_id),
m AS (SELECT *, max(v) OVER (PARTITION BY product_id) AS mx FROM j)
SELECT product_id,
       CASE WHEN max(mx) = 0 THEN 0.0 ELSE round(avg(s * (v / mx + 1) / 2), 8) END AS trust_score,
       count(*) AS scored_reviews
FROM m GROUP BY product_id
"""


def trust_scores_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Trust score with every review row joined to every raw logit row of its pair."""
    return sent.trust_scores_fanout(read_table(spark, base, "reviews"),
                                    read_table(spark, base, "review_logits"))


TRUST_SCORES_FANOUT_SQL = """
WITH ls AS (SELECT product_id, user_id,
              round((-exp(logit_neg) + 0.5 * exp(logit_neu) + exp(logit_pos))
                    / (exp(logit_neg) + exp(logit_neu) + exp(logit_pos)), 8) AS s
            FROM review_logits),
j AS (SELECT r.parent_asin AS product_id, coalesce(r.helpful_vote, 0) AS v, ls.s
      FROM reviews r JOIN ls ON r.parent_asin = ls.product_id AND r.user_id = ls.user_id),
m AS (SELECT *, max(v) OVER (PARTITION BY product_id) AS mx FROM j)
SELECT product_id,
       CASE WHEN max(mx) = 0 THEN 0.0 ELSE round(avg(s * (v / mx + 1) / 2), 8) END AS trust_score,
       count(*) AS joined_rows
FROM m GROUP BY product_id
"""


def unscored_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review pairs still waiting for a sentiment score."""
    return sent.unscored_reviews(read_table(spark, base, "reviews"),
                                 read_table(spark, base, "review_logits"))


UNSCORED_REVIEWS_SQL = """
SELECT parent_asin, user_id, count(*) AS review_rows FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM review_logits l
                  WHERE l.product_id = r.parent_asin AND l.user_id = r.user_id)
GROUP BY parent_asin, user_id
"""


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row and distinct-key counts of the review table."""
    from ..operators.relational import review_table_counts
    return review_table_counts(read_table(spark, base, "reviews"))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM reviews) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS distinct_rows,
       (SELECT count(DISTINCT parent_asin) FROM reviews) AS products,
       (SELECT count(DISTINCT user_id) FROM reviews) AS reviewers,
       (SELECT count(*) FROM (SELECT DISTINCT parent_asin, user_id FROM reviews)) AS pairs
"""


def reviewed_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ordered distinct product ids with reviews: the trust-score job's work list."""
    from ..operators.relational import distinct_positions
    ids = read_table(spark, base, "reviews", ["parent_asin"])
    return distinct_positions(ids, "parent_asin").select(
        "pos", F.col("parent_asin").alias("product_id"))


REVIEWED_PRODUCT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY parent_asin) - 1 AS pos, parent_asin AS product_id
FROM (SELECT DISTINCT parent_asin FROM reviews)
"""


def approx_reviewers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reviewers per product with exact review row counts."""
    from ..operators.relational import approx_distinct_per_key
    return approx_distinct_per_key(read_table(spark, base, "reviews", ["parent_asin", "user_id"]),
                                   "parent_asin", "user_id", "approx_reviewers", "review_rows")


def ingest_raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated, de-duplicated reviews with their scoring document."""
    from ..operators.ingest import validate_reviews
    from ..sources.tables import read_raw_reviews, table_path
    valid, _ = validate_reviews(read_raw_reviews(spark, table_path(base, "reviews")))
    return valid


INGEST_RAW_REVIEWS_SQL = """
SELECT DISTINCT rating, title, text, images, asin, parent_asin, user_id, ts, helpful_vote,
       verified_purchase, coalesce(title, '') || chr(10) || chr(10) || coalesce(text, '')
       AS review_document
FROM reviews
WHERE rating >= 1.0 AND rating <= 5.0 AND ts IS NOT NULL
  AND regexp_replace(asin, '^\\s+|\\s+$', '', 'g') <> ''
  AND regexp_replace(parent_asin, '^\\s+|\\s+$', '', 'g') <> ''
  AND regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') <> ''
"""


def run_ingest_raw_reviews(spark: SparkSession, path: str, table: str, quarantine: str,
                           fmt: str = "parquet") -> dict:
    """Read raw review files, publish the typed table and the quarantine; return row counts.

    ``table`` and ``quarantine`` are table roots; each run publishes a new version.
    """
    from ..operators.ingest import validate_reviews
    from ..sources.sinks import publish_table
    from ..sources.tables import read_raw_reviews
    raw = read_raw_reviews(spark, path, fmt)
    valid, rejected = validate_reviews(raw)
    table_path = publish_table(valid, table)
    quarantine_path = publish_table(rejected, quarantine)
    read = raw.count()
    kept = spark.read.parquet(table_path).count()
    bad = spark.read.parquet(quarantine_path).count()
    return {"read": read, "kept": kept, "rejected": bad, "repeated": read - bad - kept}


def score_review_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Class logits per distinct review from a classifier called in batches (here the offline one)."""
    return sent.score_with(sent.review_documents(read_table(spark, base, "reviews")), sent.lexicon_scorer, "lexicon-1")


def run_refresh_sentiments(spark: SparkSession, reviews: DataFrame, new_logits: DataFrame,
                           root: str, run_id: str) -> DataFrame:
    """One incremental sentiment run against the table stored under ``root``.

    The table is the union of its versions (one per run). A run writes only
    the new rows, as version ``run_id``; a run whose version is complete is
    not recomputed, so a stopped or repeated run leaves the same table. A
    missing table starts empty. Nothing is ever deleted.
    """
    from ..sources.sinks import read_versions, version_done, write_version
    cols = ["product_id", "user_id", "sentiment_score"]
    schema = "product_id string, user_id string, sentiment_score double"
    if not version_done(spark, root, run_id):
        stored = read_versions(spark, root, schema, keep=lambda v: v != run_id).select(*cols)
        fresh = sent.refresh_sentiments(reviews, new_logits, stored).filter("origin = 'new'")
        write_version(fresh.select(*cols), root, run_id)
    table = read_versions(spark, root, schema)
    return table.select(*cols, F.when(F.col("version") == run_id, F.lit("new"))
                        .otherwise(F.lit("stored")).alias("origin"))
