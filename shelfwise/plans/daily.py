"""The daily job: take in new accounts and ratings, then give every account its products.

Every step stores its result as the version of the run before the next step reads it. A run that was stopped
goes on after its last complete step when it is started again with the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ratings as rt
from ..operators import recommend as rec
from ..operators.sampling import draw_for_each
from ..session import work_path
from ..sources.sinks import committed_attempt, write_version
from ..sources.tables import read_table
from .recommend import _trust
from .vectors import description_items


def recommend_or_draw(accounts: DataFrame, personal: DataFrame, ratings: DataFrame, products: DataFrame, k: int, seed: int) -> DataFrame:
    """Recommendations for every account: its ``personal`` ones, or ``k`` random products if it has rated none.

    Returns user_id, rank, product_id, source (``personal`` or ``cold_start``) and score, which is null for drawn products.
    """
    ids = accounts.select("user_id").distinct()
    raters = rec.usable_ratings(ratings).select("user_id").distinct()
    drawn = draw_for_each(ids.join(raters, "user_id", "left_anti"), "user_id", products, "productid", k, seed)
    own = personal.join(ids, "user_id", "left_semi").select("user_id", "rank", "product_id", F.lit("personal").alias("source"), "score")
    return own.unionByName(drawn.select("user_id", F.col("rank").cast("int"), F.col("productid").alias("product_id"),
                                        F.lit("cold_start").alias("source"), F.lit(None).cast("double").alias("score")))


def run_daily_recommendations(spark: SparkSession, base: str, root: str, run: str, k: int = 8, seed: int = 42) -> dict[str, str]:
    """Run all steps for the tables in ``base``; the path of each stored table by name.

    Tables: new_ratings, accounts and ratings (old and new rows), refused (ids of refused requests), quarantine
    (submitted items without a product) and recommendations.
    """
    paths: dict[str, str] = {}

    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        place = f"{root.rstrip('/')}/{name}"
        paths[name] = committed_attempt(spark, place, run) or write_version(build(), place, run)
        return spark.read.parquet(paths[name])

    stored, requests = read_table(spark, base, "ratings"), read_table(spark, base, "rating_requests")
    old_accounts, products = read_table(spark, base, "accounts"), read_table(spark, base, "products", ["productid"])
    accounts = step("accounts", lambda: old_accounts.unionByName(rt.insert_accounts(old_accounts, read_table(spark, base, "signups"))))
    new = step("new_ratings", lambda: rt.insert_ratings(stored, requests, "reject"))
    ratings = step("ratings", lambda: stored.unionByName(new.select(stored.columns)))
    step("refused", lambda: requests.where("parent_asin is not null").select("request_id").distinct().join(new, "request_id", "left_anti"))
    step("quarantine", lambda: rt.quarantined_items(requests))
    step("recommendations", lambda: recommend_or_draw(
        accounts, rec.recommend_trusted(description_items(spark, base), ratings, _trust(spark, base), k), ratings, products, k, seed))
    return paths


def daily_recommendation_run(spark: SparkSession, base: str) -> DataFrame:
    """Products for every account after the day's sign-ups and ratings were taken in."""
    return spark.read.parquet(run_daily_recommendations(spark, base, work_path(spark, "daily"), "today")["recommendations"])
