"""Ratings and accounts jobs: inserts, purges, lookups and rating history.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ratings as rt
from ..sources.tables import read_table


def insert_ratings_reject(spark: SparkSession, base: str) -> DataFrame:
    """Rows a batch of submissions adds when clashing requests are refused whole."""
    return rt.insert_ratings(read_table(spark, base, "ratings"),
                             read_table(spark, base, "rating_requests"), "reject")


def insert_ratings_skip(spark: SparkSession, base: str) -> DataFrame:
    """Rows a batch of submissions adds when only clashing items are skipped."""
    return rt.insert_ratings(read_table(spark, base, "ratings"),
                             read_table(spark, base, "rating_requests"), "skip")


# Inserted items of skip mode, without the review ids (their assignment is open).
INSERT_RATINGS_SKIP_ITEMS_SQL = """
WITH v AS (SELECT * FROM rating_requests WHERE parent_asin IS NOT NULL),
i AS (SELECT request_id, user_id, parent_asin,
             arg_min(rating, (submitted_at, rating, favorite)) AS rating,
             arg_min(favorite, (submitted_at, rating, favorite)) AS favorite,
             min(submitted_at) AS ts FROM v GROUP BY ALL),
o AS (SELECT *, min(ts) OVER (PARTITION BY request_id) AS first FROM i),
f AS (SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = o.user_id
                                        AND r.parent_asin = o.parent_asin)),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, parent_asin
                                   ORDER BY first, request_id) AS k FROM f)
SELECT request_id, user_id, parent_asin, rating, favorite FROM w WHERE k = 1
"""


def heavy_raters(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` stored ratings."""
    return rt.heavy_raters(read_table(spark, base, "ratings"), threshold)


HEAVY_RATERS_SQL = """
SELECT user_id, count(*) AS rating_count FROM ratings GROUP BY user_id HAVING count(*) > 100
"""


def purge_heavy_raters(spark: SparkSession, base: str, threshold: int = 100) -> DataFrame:
    """Ratings left after deleting every rating of users above ``threshold``."""
    return rt.purge_heavy_raters(read_table(spark, base, "ratings"), threshold)


PURGE_HEAVY_RATERS_SQL = """
SELECT review_id, user_id, parent_asin, rating, favorite FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 100)
"""


def insert_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts to create for new sign-ups."""
    return rt.insert_accounts(read_table(spark, base, "accounts"),
                              read_table(spark, base, "signups"))


INSERT_ACCOUNTS_SQL = """
WITH f AS (SELECT * FROM signups s
           WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = s.user_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY requested_at, email ASC NULLS LAST) AS n FROM f)
SELECT user_id, email, requested_at AS created_at FROM k WHERE n = 1
"""


def account_exists_flags(spark: SparkSession, base: str) -> DataFrame:
    """For every user submitting ratings: whether an account exists."""
    return rt.account_exists_flags(read_table(spark, base, "accounts"),
                                   read_table(spark, base, "rating_requests"))


ACCOUNT_EXISTS_FLAGS_SQL = """
SELECT r.user_id, bool_or(a.user_id IS NOT NULL) AS has_account, count(*) AS request_rows
FROM rating_requests r LEFT JOIN accounts a ON a.user_id = r.user_id GROUP BY r.user_id
"""


def unrated_products(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue products nobody has rated yet."""
    return rt.unrated_products(read_table(spark, base, "products"),
                               read_table(spark, base, "ratings"))


UNRATED_PRODUCTS_SQL = """
SELECT productid FROM products p
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.parent_asin = p.productid)
"""


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Each user's rated products with catalogue text."""
    return rt.user_history(read_table(spark, base, "ratings"),
                           read_table(spark, base, "products"))


USER_HISTORY_SQL = """
SELECT r.review_id, r.user_id, p.productid, p.title, r.rating, p.summary, p.description
FROM ratings r JOIN products p ON r.parent_asin = p.productid
"""


def sample_history(spark: SparkSession, base: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``k`` random history items per user, ranked by rating."""
    return rt.sample_history(user_history(spark, base), k, seed).select(
        "user_id", "rank", "review_id", "rating")
