"""Recommenders against brute-force SQL, laws, and the ranker plug point."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import recommend as rec
from shelfwise.operators.similarity import top_neighbours
from shelfwise.plans import recommend as P
from tests.conftest import assert_same_rows

CASES = [
    (P.recent_ratings, P.RECENT_RATINGS_SQL),
    (P.recommend_similar, P.RECOMMEND_SIMILAR_SQL),
    (P.recommend_similar_by_score, P.RECOMMEND_SIMILAR_BY_SCORE_SQL),
    (P.recommend_reranked, P.RECOMMEND_RERANKED_SQL),
    (P.recommend_trusted, P.RECOMMEND_TRUSTED_SQL),
    (P.recommend_trusted_unrated, P.RECOMMEND_TRUSTED_UNRATED_SQL),
    (P.recommend_trusted_reranked, P.RECOMMEND_TRUSTED_RERANKED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_recommender_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_recommender_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_no_rated_product_recommended(spark, base):
    recs = P.recommend_similar(spark, base)
    ratings = spark.read.parquet(f"{base}/ratings.parquet")
    clash = recs.join(ratings, (recs.user_id == ratings.user_id)
                      & (recs.product_id == ratings.parent_asin), "inner")
    assert clash.count() == 0
    assert recs.groupBy("user_id").count().filter("count > 8").count() == 0


def _brute_model1_by_score(items, ratings, per_seed, n):
    import math
    vec = dict(items)

    def cos(a, b):
        va, vb = vec[a], vec[b]
        na, nb = math.sqrt(sum(x * x for x in va)), math.sqrt(sum(x * x for x in vb))
        return min(max(round(sum(x * y for x, y in zip(va, vb)) / (na * nb), 8), 0.0), 1.0)

    out = {}
    for user in {r[1] for r in ratings}:
        rows = sorted([r for r in ratings if r[1] == user and r[2]], key=lambda r: -r[0])
        rated = {r[2] for r in rows}
        seeds = {}
        for r in rows[:8]:
            seeds.setdefault(r[2], r)
        scores = {}
        for seed, r in seeds.items():
            if seed not in vec:
                continue
            cands = sorted((-cos(seed, o), o) for o in vec if o != seed and o not in rated)
            lst = [o for _, o in cands[:per_seed]]
            w = (r[3] or 0.0) * (1.5 if r[4] else 1.0) * (1 + 0.1 * min(len(lst), 5))
            for o in lst:
                scores[o] = scores.get(o, 0.0) + w
        ranked = sorted((-round(v, 8), o) for o, v in scores.items())[:n]
        out[user] = [o for _, o in ranked]
    return out


def test_deep_exclusion_stays_exact(spark):
    # one user rated most of a small catalogue: the answer needs deep neighbour lists
    items = [(f"p{i:02d}", [1.0 + (i % 4), (i * 7 % 11) / 10.0]) for i in range(20)]
    ratings = ([(i, "u1", f"p{i:02d}", 4.0, i == 3) for i in range(15)]
               + [(100, "u2", "p00", 5.0, None), (101, "u2", None, 2.0, True)])
    items_df = spark.createDataFrame(items, "id string, vec array<double>")
    ratings_df = spark.createDataFrame(
        ratings, "review_id long, user_id string, parent_asin string, rating double, "
                 "favorite boolean")
    got = {}
    for r in rec.recommend_similar(items_df, ratings_df, "score", n=8, per_seed=3).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["product_id"]))
    expect = _brute_model1_by_score(items, ratings, 3, 8)
    for user, lst in expect.items():
        assert [p for _, p in sorted(got.get(user, []))] == lst, user


def test_failing_ranker_falls_back_to_first_half(spark, base):
    items = P.description_items(spark, base)
    ratings = spark.read.parquet(f"{base}/ratings.parquet")

    def broken(prompts):
        raise RuntimeError("ranker unavailable")

    seeds, rated = rec.user_seeds(ratings), rec.rated_products(ratings)
    cands = rec.cut_by_id(rec.seed_candidates(items, seeds, rated, 16, split_sides=True), 16)
    out = rec.rerank(cands, broken, 4, "sim")
    sizes = cands.groupBy("user_id", "seed_id").agg(F.count("*").alias("n"))
    got = out.groupBy("user_id", "seed_id").agg(F.count("*").alias("m"))
    bad = sizes.join(got, ["user_id", "seed_id"], "left").filter(
        F.coalesce(F.col("m"), F.lit(0)) != F.least(F.floor(F.col("n") / 2), F.lit(4)))
    assert bad.count() == 0


def test_candidates_are_neither_sorted_for_titles_nor_listed_one_by_one(spark):
    cands = spark.createDataFrame([("u", "S", "A", 0.5, 1), ("u", "S", "B", 0.25, 2), ("u", "S", "C", 0.125, 3)],
                                  "user_id string, seed_id string, neighbour_id string, score double, pos int")
    titles = spark.createDataFrame([("S", "Toy\n train"), ("A", "Red\t\tkite"), ("B", None)], "productid string, title string")

    def last_if_tidy(prompts):
        told = "product: Toy train\n" in prompts[0] and prompts[0].endswith("\n\nA\t0.5\tRed kite\nB\t0.25\t\nC\t0.125\t")
        return prompts.map(lambda _: "C, A" if told else None)

    out = rec.rerank(cands, last_if_tidy, 4, titles=titles)
    assert [(r.neighbour_id, r.pos) for r in out.orderBy("pos").collect()] == [("C", 1), ("A", 2)]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    joined = next(line for line in plan.splitlines() if "Join" in line and "[neighbour_id" in line)
    assert "ShuffledHashJoin" in joined
    # whole lists are made from rows that were dealt by user and seed before
    assert plan.index("partial_collect_list") < plan.index("REPARTITION_BY_COL")


def test_offline_ranker_equals_default_rerank(spark, base):
    a = {(r[0], r[1], r[2]) for r in P.rerank_with_ranker(spark, base)
         .select("user_id", "seed_id", "neighbour_id").collect()}
    items = P.description_items(spark, base)
    ratings = spark.read.parquet(f"{base}/ratings.parquet")
    seeds, rated = rec.user_seeds(ratings), rec.rated_products(ratings)
    cands = rec.cut_by_id(rec.seed_candidates(items, seeds, rated, 16, split_sides=True), 16)
    b = {(r[0], r[1], r[2]) for r in rec.cut_by_score(cands, 4, "sim")
         .select("user_id", "seed_id", "neighbour_id").collect()}
    assert a == b


def test_cards_and_cold_start(spark, base):
    cards = P.recommendation_cards(spark, base)
    assert_same_rows(cards, base, P.RECOMMENDATION_CARDS_SQL)
    a = P.cold_start_products(spark, base, seed=7).collect()
    b = P.cold_start_products(spark, base, seed=7).collect()
    c = P.cold_start_products(spark, base, seed=8).collect()
    assert a == b and len(a) == 8 and len({r["productid"] for r in a}) == 8
    assert [r["rank"] for r in a] == list(range(1, 9)) and a != c


def _brute_model1_by_id(items, ratings, per_seed, n):
    import math
    vec = dict(items)

    def cos(a, b):
        va, vb = vec[a], vec[b]
        na, nb = math.sqrt(sum(x * x for x in va)), math.sqrt(sum(x * x for x in vb))
        return min(max(round(sum(x * y for x, y in zip(va, vb)) / (na * nb), 8), 0.0), 1.0)

    out = {}
    for user in {r[1] for r in ratings}:
        rows = sorted([r for r in ratings if r[1] == user and r[2]], key=lambda r: -r[0])
        rated = {r[2] for r in rows}
        seeds = {}
        for r in rows[:8]:
            seeds.setdefault(r[2], r)
        scores = {}
        for seed, r in seeds.items():
            sides = []
            for keep in (lambda o: o > seed, lambda o: o < seed):
                ranked = sorted((-cos(seed, o), o) for o in vec if keep(o) and o not in rated)
                sides += [o for _, o in ranked[:per_seed]]
            lst = sorted(sides)[:per_seed]
            w = (r[3] or 0.0) * (1.5 if r[4] else 1.0) * (1 + 0.1 * min(len(lst), 5))
            for o in lst:
                scores[o] = scores.get(o, 0.0) + w
        ranked = sorted((-round(v, 8), o) for o, v in scores.items())[:n]
        out[user] = [o for _, o in ranked]
    return out


def test_side_cut_with_heavy_rater_stays_exact(spark):
    items = [(f"p{i:02d}", [1.0 + (i % 5), (i * 7 % 13) / 10.0, (i % 3) * 0.5])
             for i in range(30)]
    ratings = ([(i, "u1", f"p{i:02d}", 3.0 + (i % 2), i % 4 == 0) for i in range(0, 30, 2)]
               + [(100 + i, "u2", f"p{i:02d}", 5.0, False) for i in (5, 17, 29)])
    items_df = spark.createDataFrame(items, "id string, vec array<double>")
    ratings_df = spark.createDataFrame(
        ratings, "review_id long, user_id string, parent_asin string, rating double, "
                 "favorite boolean")
    got = {}
    for r in rec.recommend_similar(items_df, ratings_df, "id", n=8, per_seed=3).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["product_id"]))
    for user, lst in _brute_model1_by_id(items, ratings, 3, 8).items():
        assert [p for _, p in sorted(got.get(user, []))] == lst, user


@pytest.mark.parametrize("order", ["id", "score"])
def test_single_candidates_are_not_dealt_anew(spark, order):
    """Lists stay whole until each user's sums, so what is shuffled doesn't grow with the neighbours read per seed."""
    items = spark.createDataFrame([(f"p{i}", [1.0, float(i)]) for i in range(9)], "id string, vec array<double>")
    ratings = spark.createDataFrame([(1, "u", "p1", 5.0, True), (2, "v", "p4", 3.0, False)],
                                    "review_id long, user_id string, parent_asin string, rating double, favorite boolean")
    plan = rec.recommend_similar(items, ratings, order)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\([^)]*neighbour_id", plan)


def test_seeds_are_compared_with_given_members_only(spark):
    items = spark.createDataFrame([("a", [1.0, 0.0], 1), ("b", [1.0, 0.1], None), ("c", [0.0, 1.0], None)], "id string, vec array<double>, depth int")
    found = top_neighbours(items, members=items.where("id = 'c'").select("id")).collect()
    assert [(r["seed_id"], r["neighbour_id"], r["sim"]) for r in found] == [("a", "c", 0.0)]
