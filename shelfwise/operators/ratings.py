"""App ratings and accounts: keyed inserts, purges, lookups and history.

Rating submissions arrive as requests of several items. An item clashes
when its (user, product) is already stored or was inserted by an earlier
request. ``skip`` drops clashing items; ``reject`` refuses a clashing
request whole, which makes later requests depend on earlier decisions.

The reject rule is resolved exactly without ordering all requests in one
task: requests touching only uncontested pairs (a pair in one request only)
are decided at once; the rest are decided in rounds, keyed by (user,
product) pair. In each round a request is refused once an earlier inserted
request shares a pair with it, and inserted once all earlier requests that
share one are refused. So however often a pair is submitted, two rounds
decide it unless the requests are chained by other pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .positions import with_positions
from .relational import top_n_per_group

ITEM_COLUMNS = ["request_id", "user_id", "parent_asin", "rating", "favorite"]


def quarantined_items(requests: DataFrame) -> DataFrame:
    """Submitted items without a product id, kept aside with a reason."""
    return requests.filter(F.col("parent_asin").isNull()).withColumn(
        "reason", F.lit("missing parent_asin"))


def request_items(requests: DataFrame) -> DataFrame:
    """Valid items, one per (request, user, product), with the request's order key.

    A repeated item keeps its earliest submission, then lowest rating, then
    favorite false first. Requests are ordered by their earliest
    submission, ties by request id.
    """
    valid = requests.filter(F.col("parent_asin").isNotNull())
    best = F.min(F.struct("submitted_at", "rating", "favorite"))
    items = valid.groupBy("request_id", "user_id", "parent_asin").agg(best.alias("_b"))
    items = items.select("request_id", "user_id", "parent_asin",
                         F.col("_b.submitted_at").alias("submitted_at"),
                         F.col("_b.rating").alias("rating"),
                         F.col("_b.favorite").alias("favorite"))
    first = F.min("submitted_at").over(Window.partitionBy("request_id"))
    return items.withColumn("_first", first)


def _stored_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("parent_asin").isNotNull()).select(
        "user_id", "parent_asin").distinct()


def _order(df: DataFrame):
    return F.struct(F.col("_first"), F.col("request_id"))


def decide_skip(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Skip mode: each new pair is inserted by the earliest request that submits it."""
    fresh = items.join(stored, ["user_id", "parent_asin"], "left_anti")
    first = fresh.groupBy("user_id", "parent_asin").agg(
        F.min(F.struct(_order(fresh).alias("o"), F.col("request_id").alias("r"))).alias("_w"))
    return fresh.join(first.select("user_id", "parent_asin", F.col("_w.r").alias("_win")),
                      ["user_id", "parent_asin"]).filter(F.col("request_id") == F.col("_win"))


def decide_reject(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject mode: (request_id, inserted) for every request with valid items."""
    requests = items.select("request_id", "_first").distinct()
    refused_stored = items.join(stored, ["user_id", "parent_asin"], "left_semi").select(
        "request_id").distinct().withColumn("inserted", F.lit(False))
    multiplicity = items.groupBy("user_id", "parent_asin").agg(
        F.count(F.lit(1)).alias("_n"))
    tagged = items.join(multiplicity, ["user_id", "parent_asin"])
    contested_reqs = tagged.filter(F.col("_n") > 1).select("request_id").distinct()
    free = (requests.select("request_id")
            .join(contested_reqs, "request_id", "left_anti")
            .join(refused_stored, "request_id", "left_anti")
            .withColumn("inserted", F.lit(True)))
    # contested items; requests refused for a stored clash are already decided
    contested = tagged.filter(F.col("_n") > 1).join(contested_reqs, "request_id", "left_semi")
    contested = reliable_checkpoint(contested.select("request_id", "user_id", "parent_asin",
                                                     "_first"))
    decided = reliable_checkpoint(refused_stored.join(contested_reqs, "request_id", "left_semi"))
    pair = Window.partitionBy("user_id", "parent_asin").orderBy(
        "_first", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    while True:  # each round decides at least the earliest open request
        state = contested.join(decided, "request_id", "left")
        flags = state.select(
            "request_id", "inserted",
            F.max(F.when(F.col("inserted").isNull(), 1).otherwise(0)).over(pair).alias("_wait"),
            F.max(F.when(F.col("inserted"), 1).otherwise(0)).over(pair).alias("_clash"))
        per_req = flags.filter(F.col("inserted").isNull()).groupBy("request_id").agg(
            F.max(F.coalesce("_wait", F.lit(0))).alias("_wait"),
            F.max(F.coalesce("_clash", F.lit(0))).alias("_clash"))
        ready = per_req.filter((F.col("_wait") == 0) | (F.col("_clash") == 1)).select(
            "request_id", (F.col("_clash") == 0).alias("inserted"))
        ready = reliable_checkpoint(ready)
        if ready.isEmpty():
            break
        decided = reliable_checkpoint(decided.unionByName(ready))
    outcome = free.unionByName(refused_stored).unionByName(decided).distinct()
    return outcome


def insert_ratings(ratings: DataFrame, requests: DataFrame, mode: str = "reject") -> DataFrame:
    """Rows to append to the ratings table for a batch of submissions.

    Output: request_id, user_id, parent_asin, rating, favorite, review_id;
    review ids are new, distinct and larger than every stored one.
    """
    stored = _stored_pairs(ratings)
    items = request_items(requests)
    if mode == "skip":
        rows = decide_skip(items, stored)
    elif mode == "reject":
        outcome = decide_reject(items, stored)
        rows = items.join(outcome.filter("inserted").select("request_id"), "request_id",
                          "left_semi")
    else:
        raise ValueError("mode must be 'reject' or 'skip'")
    top = ratings.agg(F.coalesce(F.max("review_id"), F.lit(0)).alias("m")).first()["m"]
    rows = rows.select(*ITEM_COLUMNS, "_first")
    numbered = with_positions(rows, ["_first", "request_id", "parent_asin"], pos_col="_pos")
    return numbered.select(*ITEM_COLUMNS,
                           (F.lit(int(top) + 1) + F.col("_pos")).cast("long").alias("review_id"))


def refused_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Request ids refused in reject mode."""
    outcome = decide_reject(request_items(requests), _stored_pairs(ratings))
    return outcome.filter(~F.col("inserted")).select("request_id")


def heavy_raters(ratings: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` stored ratings (all rows counted)."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return counts.filter(F.col("rating_count") > threshold)


def purge_heavy_raters(ratings: DataFrame, threshold: int = 100) -> DataFrame:
    """All ratings of users with at most ``threshold`` ratings, unchanged."""
    return ratings.join(heavy_raters(ratings, threshold).select("user_id"), "user_id",
                        "left_anti").select(*ratings.columns)


def insert_accounts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """New accounts: sign-ups whose id has no account, one per id.

    A repeated id keeps its earliest request, then smallest email (nulls last).
    """
    fresh = signups.join(accounts.select("user_id"), "user_id", "left_anti")
    best = F.min(F.struct("requested_at", F.col("email").isNull().alias("_null"), "email"))
    one = fresh.groupBy("user_id").agg(best.alias("_b"))
    return one.select("user_id", F.col("_b.email").alias("email"),
                      F.col("_b.requested_at").alias("created_at"))


def refused_signups(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Sign-up ids refused because an account already exists."""
    return signups.select("user_id").distinct().join(accounts.select("user_id"), "user_id",
                                                     "left_semi")


def account_exists_flags(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per user submitting ratings: whether an account exists, and the row count."""
    per_user = requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("request_rows"))
    known = accounts.select("user_id").distinct().withColumn("has_account", F.lit(True))
    out = per_user.join(known, "user_id", "left")
    return out.select("user_id", F.coalesce(F.col("has_account"), F.lit(False))
                      .alias("has_account"), "request_rows")


def unrated_products(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue products nobody has rated (null product ids in ratings are ignored)."""
    rated = ratings.filter(F.col("parent_asin").isNotNull()).select(
        F.col("parent_asin").alias("productid"))
    return products.select("productid").join(rated, "productid", "left_anti")


def user_history(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Each rating joined to its catalogue product's title, summary and description."""
    prods = products.select("productid", "title", "summary", "description")
    joined = ratings.join(prods, ratings["parent_asin"] == prods["productid"], "inner")
    return joined.select("review_id", "user_id", "productid", "title", "rating", "summary",
                         "description")


def sample_history(history: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Up to ``k`` uniformly drawn history rows per user, ranked by rating desc, nulls last.

    The draw orders rows by a hash of (review_id, seed): reproducible per seed,
    and a per-user group limit keeps at most ``k`` rows per user per map task.
    """
    keyed = history.withColumn("_key", F.xxhash64(F.col("review_id"), F.lit(seed)))
    drawn = top_n_per_group(keyed, ["user_id"], [F.asc("_key"), F.asc("review_id")], k, "_d")
    ranked = top_n_per_group(drawn, ["user_id"],
                             [F.desc_nulls_last("rating"), F.asc("_key")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "review_id", "rating",
                         "productid", "title", "summary", "description")
