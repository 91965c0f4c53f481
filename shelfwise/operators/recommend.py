"""Recommenders for all users in one job.

Every model follows the same shape:

1. seeds: each user's most recent ratings (distinct products of the last 8);
2. neighbours of each seed from vector similarity (optionally plus the
   candidate's trust score), excluding products the user has rated;
3. a per-seed list (cut by id, by score, or by a ranker);
4. candidate score = sum over seeds listing it of
   rating * (1.5 if favorite else 1) * (1 + 0.1 * min(k, 5)), k = list length;
5. each user's top n by score desc, product id asc.

Exactness without caps: excluding a user's rated products removes at most
R_u candidates (R_u = number of products the user rated), so the best
``fetch + R_u`` neighbours of a seed always hold the best ``fetch``
unrated ones; when larger and smaller ids are ranked apart, each side
needs only ``fetch`` plus the user's rated products on that side. Each seed's neighbour depth is the largest such need among
its users. It is kept as one ordered array, of which a (user, seed) reads only
its own first ``fetch + R_u`` entries, so candidates become rows only after the
user's rated products are out: at most ``fetch`` for each (user, seed) and side.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import round8
from .relational import top_n_per_group
from .similarity import top_neighbours

RECENT = 8
TOP_N = 8


def recent_ratings(ratings: DataFrame, n: int = RECENT) -> DataFrame:
    """Each user's ``n`` ratings with the largest review_id, newest first (all columns)."""
    ranked = top_n_per_group(ratings, ["user_id"], [F.desc("review_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "review_id", "parent_asin",
                         "rating", "favorite")


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that name a product."""
    return ratings.filter(F.col("parent_asin").isNotNull())


def rated_products(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs a user has rated."""
    return usable_ratings(ratings).select(
        "user_id", F.col("parent_asin").alias("product_id")).distinct()


def user_seeds(ratings: DataFrame, n: int = RECENT) -> DataFrame:
    """Distinct products among each user's ``n`` newest ratings, with the newest row's values."""
    recent = top_n_per_group(usable_ratings(ratings), ["user_id"], [F.desc("review_id")], n)
    newest = top_n_per_group(recent.drop("rank"), ["user_id", "parent_asin"],
                             [F.desc("review_id")], 1)
    return newest.select("user_id", F.col("parent_asin").alias("seed_id"),
                         F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
                         F.coalesce(F.col("favorite"), F.lit(False)).alias("favorite"))


def seed_candidates(items: DataFrame, seeds: DataFrame, rated: DataFrame, fetch: int,
                    split_sides: bool = False, bonus_col: str | None = None,
                    blocks: int | None = None, members: DataFrame | None = None, by_id: bool = False) -> DataFrame:
    """Per (user, seed[, side]) the best ``fetch`` neighbours the user has not rated.

    items: id, vec (and ``bonus_col``) for every catalogue product. With ``members`` (``id``) only those are neighbours.
    Output: user_id, seed_id, side, neighbour_id, sim, score, pos (1..fetch).

    ``by_id`` is for split sides of which ``cut_by_id`` keeps at most ``fetch``. Smaller ids come first there, so larger ones
    are compared only with seeds that have too few unrated products with a smaller id.
    """
    own = rated.groupBy("user_id").agg(F.collect_list("product_id").alias("_rated"))
    mine = seeds.select("user_id", "seed_id").join(own, "user_id", "left").withColumn(
        "_rated", F.coalesce("_rated", F.array().cast("array<string>")))
    if split_sides:
        # per side, only the user's rated products on that side of the seed can be excluded
        excluded = {"A": F.size(F.filter("_rated", lambda p: p > F.col("seed_id"))),
                    "B": F.size(F.filter("_rated", lambda p: p < F.col("seed_id")))}
    else:
        excluded = {"": F.size("_rated")}
    mine = mine.select("*", *[(F.lit(fetch) + n).alias(f"_need{side}") for side, n in excluded.items()])
    first, last = f"_need{min(excluded)}", f"_need{max(excluded)}"
    depth = mine.groupBy(F.col("seed_id").alias("id")).agg(F.max(first).alias("_depth"), F.max(last).alias("_depth_b"))
    nb = top_neighbours(items.join(depth, "id", "left"), "_depth", bonus_col=bonus_col, split_sides=split_sides,
                        blocks=blocks, depth_b_col="_depth_b", members=members, fill_up=by_id)
    near = nb.groupBy("seed_id").agg(*[F.array_sort(F.collect_list(F.when(
        F.col("side") == side, F.struct("rank", "neighbour_id", "sim", "score")))).alias(f"_near{side}") for side in excluded])

    def unrated(side: str) -> Column:
        reach = F.slice(f"_near{side}", F.lit(1), F.col(f"_need{side}"))
        free = F.array_except(F.transform(reach, lambda x: x["neighbour_id"]), F.col("_rated"))
        return F.struct(F.lit(side).alias("side"), reach.alias("_near"), F.slice(free, 1, fetch).alias("_free"))

    found = mine.join(near, "seed_id").select("user_id", "seed_id", F.inline(F.array(*map(unrated, excluded))))
    best = found.select("user_id", "seed_id", "side", F.posexplode(
        F.filter("_near", lambda x: F.array_contains("_free", x["neighbour_id"]))).alias("_at", "_n"))
    return best.select("user_id", "seed_id", "side", "_n.neighbour_id", "_n.sim", "_n.score", (F.col("_at") + 1).alias("pos"))


def cut_by_id(cands: DataFrame, n: int) -> DataFrame:
    """Merge a seed's candidate sides, order by product id, keep the first ``n``."""
    return top_n_per_group(cands.drop("pos"), ["user_id", "seed_id"],
                           [F.asc("neighbour_id")], n, "pos")


def cut_by_score(cands: DataFrame, n: int, score: str = "score") -> DataFrame:
    """Keep a seed's ``n`` best candidates by ``score`` desc, id asc."""
    return top_n_per_group(cands.drop("pos"), ["user_id", "seed_id"],
                           [F.desc(score), F.asc("neighbour_id")], n, "pos")


def score_lists(lists: DataFrame, seeds: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sum seed weights per candidate and keep each user's ``n`` best.

    Seed weight = rating * (1.5 if favorite else 1) * (1 + 0.1 * min(k, 5)),
    k the length of that seed's list.
    """
    own = lists.groupBy("user_id", "seed_id").agg(F.collect_list("neighbour_id").alias("_list")).join(seeds, ["user_id", "seed_id"])
    weight = (F.col("rating") * F.when(F.col("favorite"), F.lit(1.5)).otherwise(F.lit(1.0))
              * (F.lit(1.0) + F.lit(0.1) * F.least(F.size("_list"), F.lit(5))))
    # whole lists are dealt by user, which serves the sums as well as the ranks
    weighted = own.select("user_id", "_list", weight.alias("_w")).repartition("user_id").select(
        "user_id", "_w", F.explode("_list").alias("neighbour_id"))
    scores = weighted.groupBy("user_id", "neighbour_id").agg(round8(F.sum("_w")).alias("score"))
    top = top_n_per_group(scores, ["user_id"], [F.desc("score"), F.asc("neighbour_id")], n)
    return top.select("user_id", F.col("rank").cast("int"),
                      F.col("neighbour_id").alias("product_id"), "score")


def exclude_rated(cands: DataFrame, ratings: DataFrame, scope: str = "user",
                  product_col: str = "neighbour_id") -> DataFrame:
    """Drop candidates already rated: by that user (``scope='user'``) or by anyone.

    Null product ids in the ratings never match (an anti-join, not NOT IN,
    so one null cannot empty the result).
    """
    rated = usable_ratings(ratings)
    if scope == "user":
        keys = rated.select("user_id", F.col("parent_asin").alias(product_col)).distinct()
        return cands.join(keys, ["user_id", product_col], "left_anti").select(*cands.columns)
    if scope == "anyone":
        keys = rated.select(F.col("parent_asin").alias(product_col)).distinct()
        return cands.join(keys, product_col, "left_anti").select(*cands.columns)
    raise ValueError("scope must be 'user' or 'anyone'")


def with_titles(cands: DataFrame, products: DataFrame,
                product_col: str = "neighbour_id") -> DataFrame:
    """Candidates with their catalogue title; candidates missing from the catalogue drop."""
    titles = products.select(F.col("productid").alias(product_col), "title")
    return cands.join(titles, product_col, "inner")


def with_trust(items: DataFrame, trust: DataFrame) -> DataFrame:
    """Attach each candidate's trust score (null when it has none)."""
    return items.join(trust.select(F.col("product_id").alias("id"),
                                   F.col("trust_score").alias("trust")), "id", "left")


def recommend_similar(items: DataFrame, ratings: DataFrame, order: str = "id",
                      n: int = TOP_N, per_seed: int = 8) -> DataFrame:
    """Model 1: seeds' vector neighbours, rated products excluded, top ``n`` per user.

    ``order='id'`` takes each side's best ``per_seed`` (larger ids, smaller
    ids) and keeps the first ``per_seed`` of them by product id;
    ``order='score'`` keeps the ``per_seed`` most similar.
    """
    seeds, rated = user_seeds(ratings), rated_products(ratings)
    if order == "id":
        cands = seed_candidates(items, seeds, rated, per_seed, split_sides=True, by_id=True)
        lists = cut_by_id(cands, per_seed)
    else:
        lists = seed_candidates(items, seeds, rated, per_seed)
    return score_lists(lists, seeds, n)


def recommend_trusted_unrated(items: DataFrame, ratings: DataFrame, trust: DataFrame,
                              n: int = TOP_N, per_seed: int = 8) -> DataFrame:
    """Model 2 over products that nobody has rated yet.

    Seeds are compared only with products that have no rating, often a small part of the catalogue.
    """
    seeds = user_seeds(ratings)
    lists = seed_candidates(with_trust(items, trust), seeds, rated_products(ratings.limit(0)), per_seed, bonus_col="trust",
                            members=exclude_rated(items.select("id"), ratings, "anyone", "id"))
    return score_lists(lists, seeds, n)


def recommend_trusted(items: DataFrame, ratings: DataFrame, trust: DataFrame,
                      n: int = TOP_N, per_seed: int = 8) -> DataFrame:
    """Model 2: neighbours ranked by similarity + trust score (0 when absent)."""
    seeds, rated = user_seeds(ratings), rated_products(ratings)
    lists = seed_candidates(with_trust(items, trust), seeds, rated, per_seed, bonus_col="trust")
    return score_lists(lists, seeds, n)


def recommend_reranked(items: DataFrame, ratings: DataFrame, n: int = TOP_N,
                       fetch: int = 16, keep: int | None = None,
                       ranker: Callable | None = None, titles: DataFrame | None = None) -> DataFrame:
    """Model 3: over-fetch ``fetch`` per seed (both sides, cut by id), rerank, keep ``n // 2``.

    Without a ``ranker``, Spark orders by similarity desc, id asc. A
    ``ranker`` runs through ``rerank`` and sees the products' ``titles``.
    """
    keep = n // 2 if keep is None else keep
    seeds, rated = user_seeds(ratings), rated_products(ratings)
    cands = cut_by_id(seed_candidates(items, seeds, rated, fetch, split_sides=True, by_id=True), fetch)
    if ranker is None:
        lists = cut_by_score(cands, keep, "sim")
    else:
        lists = rerank(cands, ranker, keep, "sim", titles)
    return score_lists(lists, seeds, n)


def recommend_trusted_reranked(items: DataFrame, ratings: DataFrame, trust: DataFrame,
                               n: int = TOP_N, fetch: int = 16, keep: int | None = None,
                               ranker: Callable | None = None, titles: DataFrame | None = None) -> DataFrame:
    """Model 4: model 2 candidates over-fetched to ``fetch``, reranked, ``n`` kept per seed."""
    keep = n if keep is None else keep
    seeds, rated = user_seeds(ratings), rated_products(ratings)
    cands = seed_candidates(with_trust(items, trust), seeds, rated, fetch, bonus_col="trust")
    if ranker is None:
        lists = cut_by_score(cands, keep, "score")
    else:
        lists = rerank(cands, ranker, keep, "score", titles)
    return score_lists(lists, seeds, n)


RANKED_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                              T.StructField("seed_id", T.StringType()),
                              T.StructField("neighbour_id", T.StringType()),
                              T.StructField("pos", T.IntegerType())])


def one_line(text: Column) -> Column:
    """Text with each run of white space as one space."""
    return F.regexp_replace(text, r"\s+", " ")


def rank_prompt(seed_title: Column, cands: Column) -> Column:
    """Prompt text asking a ranking model to order candidate ids, one tab-separated line per candidate.

    Titles hold no line breaks or tabs; missing ones are left empty.
    """
    def known(title: Column) -> Column:
        return F.coalesce(title, F.lit(""))

    lines = F.transform(cands, lambda c: F.concat_ws("\t", c["neighbour_id"], c["score"].cast("string"), known(c["title"])))
    return F.concat(
        F.lit("A customer liked this product: "), known(seed_title),
        F.lit("\nBelow are other products, one per line, as id, likeness and title. Answer only with their ids, "
              "the best suggestion for this customer first, with commas between them.\n\n"),
        F.array_join(lines, "\n"))


def rerank(cands: DataFrame, ranker: Callable, keep: int, score: str = "score",
           titles: DataFrame | None = None, batch_size: int = 10) -> DataFrame:
    """Rerank each (user, seed) candidate list with an external ranking model.

    ``ranker(prompts: pandas.Series) -> pandas.Series`` returns one reply per
    prompt: product ids separated by commas (None on failure). Replies are
    parsed, unknown and repeated ids dropped, and the first ``keep`` kept.
    A failed or empty reply falls back to the first half of the list in its
    given order, of which at most ``keep`` are kept. Prompts are sent
    ``batch_size`` at a time, and a failure concerns only its own batch. Lists are
    bounded by the fetch size, so collecting one list per (user, seed) is safe.
    """
    c = cands
    if titles is not None:
        # white space is tidied once per product here, not once per candidate in the prompts
        titles = titles.groupBy("productid").agg(one_line(F.max("title")).alias("title"))
        # titles are few beside candidates, which then needn't be sorted to find theirs
        c = c.join(titles.select(F.col("productid").alias("neighbour_id"), "title").hint("shuffle_hash"),
                   "neighbour_id", "left")
    else:
        c = c.withColumn("title", F.lit(None).cast("string"))
    seed_titles = (titles.select(F.col("productid").alias("seed_id"),
                                 F.col("title").alias("seed_title"))
                   if titles is not None else None)
    # dealt as rows: lists begun before would hold one candidate each
    grouped = c.repartition("user_id", "seed_id").groupBy("user_id", "seed_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("pos"), F.col("neighbour_id"), F.col(score).alias("score"), F.col("title"))))
        .alias("cands"))
    if seed_titles is not None:
        grouped = grouped.join(seed_titles, "seed_id", "left")
    else:
        grouped = grouped.withColumn("seed_title", F.lit(None).cast("string"))
    prompts = grouped.select("user_id", "seed_id", F.col("cands.neighbour_id").alias("ids"),
                             rank_prompt(F.col("seed_title"), F.col("cands")).alias("prompt"))

    def apply_ranker(batches):
        for pdf in batches:
            replies = []
            for start in range(0, len(pdf), batch_size):
                part = pdf["prompt"].iloc[start:start + batch_size].reset_index(drop=True)
                try:
                    replies += list(ranker(part))
                except Exception:
                    replies += [None] * len(part)
            users, seeds, nbrs, poss = [], [], [], []
            for user, seed, ids, reply in zip(pdf["user_id"], pdf["seed_id"], pdf["ids"],
                                              replies):
                ids = list(ids)
                known = set(ids)
                picked: list[str] = []
                if reply:
                    for token in str(reply).split(","):
                        pid = token.strip()
                        if pid in known and pid not in picked:
                            picked.append(pid)
                picked = (picked or ids[:len(ids) // 2])[:keep]
                for i, pid in enumerate(picked):
                    users.append(user)
                    seeds.append(seed)
                    nbrs.append(pid)
                    poss.append(i + 1)
            yield pd.DataFrame({"user_id": users, "seed_id": seeds, "neighbour_id": nbrs,
                                "pos": pd.Series(poss, dtype="int32")})

    return prompts.mapInPandas(apply_ranker, RANKED_SCHEMA)


def score_order_ranker(prompts: pd.Series) -> pd.Series:
    """Offline ranker: orders the prompt's candidates by score desc, then id asc."""
    out = []
    for text in prompts:
        found = []
        for line in str(text).partition("\n\n")[2].split("\n"):
            pid, score, _ = line.split("\t", 2)
            found.append((-float(score), pid))
        out.append(", ".join(pid for _, pid in sorted(found)))
    return pd.Series(out, dtype=object)


def recommendation_cards(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Display cards in rank order: product fields and a compact JSON object per row.

    Rows without a catalogue product are dropped; nulls are written as null.
    """
    cards = recs.join(products.select("productid", "title", "image", "summary"),
                      recs["product_id"] == products["productid"], "inner")
    card = F.to_json(F.struct("productid", "title", "image", "summary"),
                     {"ignoreNullFields": "false"})
    return cards.select("user_id", "rank", "productid", "title", "image", "summary",
                        card.alias("card_json"))


def cold_start(products: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """``k`` catalogue products drawn uniformly for a new user, reproducible per seed.

    Each product gets a pseudo-random key from a hash of its id and the seed;
    the ``k`` smallest keys win (a distributed top-k, no full sort).
    """
    key = F.xxhash64(F.col("productid"), F.lit(seed))
    picked = products.select("productid", "title", "image", "summary", key.alias("_key"))
    top = picked.orderBy("_key", "productid").limit(k)
    w = Window.orderBy("_key", "productid")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "productid", "title",
                      "image", "summary")
