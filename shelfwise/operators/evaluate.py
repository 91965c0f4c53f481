"""Compares the recommenders by liked products that were held out of the users' histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .recommend import (TOP_N, cut_by_id, cut_by_score, rated_products, score_lists, seed_candidates, usable_ratings, user_seeds,
                        with_trust)

#: Neighbours fetched for each seed: what the reranked models need, of which the others take the best 8.
FETCH, PER_SEED = 16, 8


def hold_out(ratings: DataFrame, liked: float = 4.0) -> tuple[DataFrame, DataFrame]:
    """(held, history): each test user's newest liked product, and the test users' ratings without it.

    Test users have a rating of ``liked`` or more and at least two distinct products.
    """
    usable = usable_ratings(ratings)
    held = usable.groupBy("user_id").agg(
        F.max_by("parent_asin", F.when(F.col("rating") >= liked, F.col("review_id"))).alias("product_id"),
        F.min("parent_asin").alias("_first"), F.max("parent_asin").alias("_last"),
        F.max(F.col("rating") >= liked).alias("_liked")).where("_liked and _first < _last").select("user_id", "product_id")
    history = usable.join(held, "user_id").where("parent_asin <> product_id").select(ratings.columns)
    return held, history


def compare_recommenders(items: DataFrame, ratings: DataFrame, trust: DataFrame, n: int = TOP_N) -> DataFrame:
    """How often each model recommends the held-out product, and how high.

    Models 1 and 3 share one pass over the neighbours of all seeds, models 2 and 4 another. Returns model, test_users, hits,
    hit_rate and mean_reciprocal_rank; the last two are null without test users.
    """
    held, history = hold_out(ratings)
    held, history = reliable_checkpoint(held), reliable_checkpoint(history)
    seeds, rated = user_seeds(history), rated_products(history)
    alike = reliable_checkpoint(seed_candidates(items, seeds, rated, FETCH, split_sides=True, by_id=True))
    trusted = reliable_checkpoint(seed_candidates(with_trust(items, trust), seeds, rated, FETCH, bonus_col="trust"))
    lists = {
        "model_1": cut_by_id(alike.where(F.col("pos") <= PER_SEED), PER_SEED),
        "model_2": trusted.where(F.col("pos") <= PER_SEED),
        "model_3": cut_by_score(cut_by_id(alike, FETCH), n // 2, "sim"),
        "model_4": cut_by_score(trusted, n, "score"),
    }
    users, found = held.count(), None
    for model, own in lists.items():
        hits = score_lists(own, seeds, n).join(held, ["user_id", "product_id"]).agg(
            F.count("*").alias("hits"), F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0)).alias("_sum"))
        row = hits.select(F.lit(model).alias("model"), F.lit(users).cast("long").alias("test_users"), "hits",
                          F.try_divide(F.col("hits").cast("double"), F.lit(users)).alias("hit_rate"),
                          F.try_divide("_sum", F.lit(users)).alias("mean_reciprocal_rank"))
        found = row if found is None else found.unionByName(row)
    return found
