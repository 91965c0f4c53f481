"""Review sentiment and product trust scores.

A classifier gives three logits per review; the sentiment of a review is
-p_neg + 0.5*p_neu + p_pos of their softmax. A product's trust score is the
mean sentiment of its reviews weighted by normalised helpful votes:
mean(s * (v/m + 1) / 2), m the product's largest vote count (0 when m = 0).

The trust score is computed in one pass of sums per product,
(sum(s*v)/m + sum(s)) / (2*count), so map-side partial aggregation handles
a product holding a large share of all reviews. Both sides of the review to
sentiment join are reduced to one row per (product, reviewer) first, so
repeated reviews never fan out into k*k joined rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round8, row_fingerprint, softmax3, sentiment_from_logits

LOGIT_COLUMNS = ["product_id", "user_id", "logit_neg", "logit_neu", "logit_pos",
                 "model_version", "scored_at"]
REVIEW_COLUMNS = ["rating", "title", "text", "images", "asin", "parent_asin", "user_id", "ts",
                  "helpful_vote", "verified_purchase"]


def logit_sentiments(logits: DataFrame) -> DataFrame:
    """Per logit row: class probabilities and the sentiment score (8 decimals)."""
    p_neg, p_neu, p_pos = softmax3("logit_neg", "logit_neu", "logit_pos")
    return logits.select(
        "product_id", "user_id", p_neg.alias("p_neg"), p_neu.alias("p_neu"),
        p_pos.alias("p_pos"),
        sentiment_from_logits("logit_neg", "logit_neu", "logit_pos").alias("sentiment_score"))


def pair_sentiments(logits: DataFrame, rounded: bool = True) -> DataFrame:
    """One sentiment per (product_id, user_id): mean over the pair's distinct logit rows.

    ``rounded`` stores the mean with 8 decimals, as the sentiment table does;
    the trust score uses the exact mean.
    """
    # one shuffle by pair serves the dedupe and the per-pair mean
    distinct_rows = logits.select(*LOGIT_COLUMNS).repartition("product_id", "user_id").distinct()
    scored = distinct_rows.select(
        "product_id", "user_id",
        sentiment_from_logits("logit_neg", "logit_neu", "logit_pos").alias("s"))
    return scored.groupBy("product_id", "user_id").agg(
        (round8(F.avg("s")) if rounded else F.avg("s")).alias("sentiment_score"),
        F.count(F.lit(1)).alias("review_count"))


def distinct_review_votes(reviews: DataFrame) -> DataFrame:
    """Distinct review rows reduced to (parent_asin, user_id, helpful_vote).

    Repeats are found by a fingerprint of all ten columns, so the dedupe
    shuffle carries a few small columns instead of the review text.
    """
    fp = row_fingerprint(REVIEW_COLUMNS)
    keyed = reviews.select("parent_asin", "user_id", "helpful_vote", *fp)
    # one shuffle by pair serves the dedupe, the per-pair sums and the sentiment join
    keyed = keyed.repartition("parent_asin", "user_id")
    return keyed.distinct().select("parent_asin", "user_id", "helpful_vote")


def _votes_per_pair(review_votes: DataFrame) -> DataFrame:
    v = F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("long")
    return review_votes.groupBy("parent_asin", "user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(v).alias("sum_v"), F.max(v).alias("max_v"))


def _trust_from_pairs(pairs: DataFrame, count_name: str, base_weight: float = 1.0) -> DataFrame:
    """pairs: product_id, rows (joined rows), s_sum (sum s), sv_sum (sum s*v), max_v.

    mean(s * (v/m + w) / (1 + w)) = (sum(s*v)/m + w*sum(s)) / ((1 + w) * n).
    """
    agg = pairs.groupBy("product_id").agg(
        F.sum("rows").alias(count_name), F.sum("s_sum").alias("s_sum"),
        F.sum("sv_sum").alias("sv_sum"), F.max("max_v").alias("m"))
    w = F.lit(float(base_weight))
    score = F.when(F.col("m") == 0, F.lit(0.0)).otherwise(
        (F.col("sv_sum") / F.col("m") + w * F.col("s_sum"))
        / ((F.lit(1.0) + w) * F.col(count_name)))
    return agg.select("product_id", round8(score).alias("trust_score"),
                      F.col(count_name).cast("long").alias(count_name))


def trust_scores(reviews: DataFrame, sentiments: DataFrame,
                 base_weight: float = 1.0) -> DataFrame:
    """Trust score per product from distinct reviews and pair sentiments.

    sentiments: product_id, user_id, sentiment_score (one row per pair).
    Each review weighs (v/m + base_weight) / (1 + base_weight). Products with
    no review joined to a sentiment are absent.
    """
    per_pair = _votes_per_pair(distinct_review_votes(reviews))
    joined = per_pair.join(
        sentiments.select(F.col("product_id").alias("parent_asin"), "user_id",
                          F.col("sentiment_score").alias("s")),
        on=["parent_asin", "user_id"], how="inner")
    pairs = joined.select(
        F.col("parent_asin").alias("product_id"), F.col("n_reviews").alias("rows"),
        (F.col("s") * F.col("n_reviews")).alias("s_sum"),
        (F.col("s") * F.col("sum_v")).alias("sv_sum"), "max_v")
    return _trust_from_pairs(pairs, "scored_reviews", base_weight)


def trust_scores_fanout(reviews: DataFrame, logits: DataFrame) -> DataFrame:
    """Trust score joining every review row to every raw logit row of its pair.

    A pair with k reviews and k logit rows stands for k*k joined rows; the
    sums are formed from per-pair totals, so those rows are never built.
    """
    per_pair = _votes_per_pair(reviews.select("parent_asin", "user_id", "helpful_vote"))
    per_logit_pair = logits.select(
        F.col("product_id").alias("parent_asin"), "user_id",
        sentiment_from_logits("logit_neg", "logit_neu", "logit_pos").alias("s")
    ).groupBy("parent_asin", "user_id").agg(F.count(F.lit(1)).alias("n_logits"),
                                            F.sum("s").alias("s_total"))
    joined = per_pair.join(per_logit_pair, on=["parent_asin", "user_id"], how="inner")
    pairs = joined.select(
        F.col("parent_asin").alias("product_id"),
        (F.col("n_reviews") * F.col("n_logits")).alias("rows"),
        (F.col("s_total") * F.col("n_reviews")).alias("s_sum"),
        (F.col("s_total") * F.col("sum_v")).alias("sv_sum"), "max_v")
    return _trust_from_pairs(pairs, "joined_rows")


def unscored_reviews(reviews: DataFrame, logits: DataFrame) -> DataFrame:
    """Distinct (parent_asin, user_id) review pairs without any logit row, with row counts."""
    pairs = reviews.groupBy("parent_asin", "user_id").agg(
        F.count(F.lit(1)).alias("review_rows"))
    scored = logits.select(F.col("product_id").alias("parent_asin"), "user_id")
    return pairs.join(scored, on=["parent_asin", "user_id"], how="left_anti")


def refresh_sentiments(reviews: DataFrame, new_logits: DataFrame,
                       stored: DataFrame) -> DataFrame:
    """The sentiment table after one incremental run.

    Pending pairs are distinct review pairs without a stored row (anti-join);
    they are scored from ``new_logits``; pairs without new logits stay pending.
    Stored rows are kept unchanged (origin 'stored'), new rows get origin 'new'.
    """
    stored = stored.select("product_id", "user_id", "sentiment_score")
    pending = (reviews.select(F.col("parent_asin").alias("product_id"), "user_id").distinct()
               .join(stored.select("product_id", "user_id"), ["product_id", "user_id"],
                     "left_anti"))
    fresh = (pair_sentiments(new_logits)
             .join(pending, ["product_id", "user_id"], "left_semi")
             .select("product_id", "user_id", "sentiment_score"))
    return (stored.withColumn("origin", F.lit("stored"))
            .unionByName(fresh.withColumn("origin", F.lit("new"))))


# Offline scorer lexicon: words that lean a review positive or negative.
POSITIVE_WORDS = ["love", "loves", "loved", "great", "fun", "excellent", "perfect", "awesome",
                  "amazing", "sturdy", "happy", "favorite", "best", "good", "enjoy", "enjoyed",
                  "charming", "cheerful", "durable", "handy", "recommend", "beautiful", "nice"]
NEGATIVE_WORDS = ["broke", "broken", "bad", "poor", "cheap", "disappointed", "disappointing",
                  "waste", "missing", "terrible", "awful", "worst", "flimsy", "boring", "return",
                  "returned", "defective", "useless", "not", "never", "hate"]
LOGIT_SCHEMA = ("product_id string, user_id string, logit_neg double, logit_neu double, "
                "logit_pos double, model_version string, scored_at timestamp, error string")


def review_documents(reviews: DataFrame) -> DataFrame:
    """Distinct reviews as (product_id, user_id, document) to score."""
    from ..functions.columns import review_document
    return reviews.select(F.col("parent_asin").alias("product_id"), "user_id",
                          review_document("title", "text").alias("document")).distinct()


def lexicon_scorer(documents: pd.Series) -> np.ndarray:
    """Offline classifier: logits from the numbers of positive and negative words in whole documents.

    Stands in for an external model with the same output.
    """
    logits = np.full((len(documents), 3), 0.5)
    for row, text in enumerate(documents):
        words = re.findall(r"(?:[^\W\d_]|')+", text.lower())
        logits[row, 0] = 0.7 * sum(word in NEGATIVE_WORDS for word in words)
        logits[row, 2] = 0.7 * sum(word in POSITIVE_WORDS for word in words)
    return logits


def score_with(docs: DataFrame, scorer: Callable, model_version: str, batch_size: int = 500) -> DataFrame:
    """Run a caller's classifier over documents in batches, one logit row per document.

    ``scorer(documents: pandas.Series) -> array of shape (n, 3)`` returns
    negative, neutral and positive logits. Documents of a failing batch keep a
    row without logits, with the reason in ``error``; store only rows without
    one, so that the next refresh tries the others again.
    """
    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part, error = pdf.iloc[start:start + batch_size], None
                try:
                    logits = np.asarray(scorer(part["document"].reset_index(drop=True)), dtype=float)
                    if logits.shape != (len(part), 3):
                        raise ValueError(f"logits of shape {logits.shape} for {len(part)} documents")
                except Exception as failure:
                    logits, error = np.full((len(part), 3), None), repr(failure)
                yield pd.DataFrame({
                    "product_id": part["product_id"].to_numpy(), "user_id": part["user_id"].to_numpy(),
                    "logit_neg": logits[:, 0], "logit_neu": logits[:, 1], "logit_pos": logits[:, 2],
                    "model_version": model_version,
                    "scored_at": pd.Timestamp.now(tz="UTC").tz_localize(None), "error": error})

    return docs.mapInPandas(call, LOGIT_SCHEMA)


def trust_score_changes(reviews: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Trust score of each product by an earlier and a later sentiment table, to watch it drift.

    One row per product with a scored review in the later table;
    ``score_before`` and ``change`` are null if the earlier one has none.
    """
    old, new = (trust_scores(reviews, table).select("product_id", F.col("trust_score").alias(f"score_{when}"),
                                                    F.col("scored_reviews").alias(f"reviews_{when}"))
                for table, when in ((before, "before"), (after, "after")))
    return new.join(old, "product_id", "left").select(
        "product_id", "score_before", "score_after",
        round8(F.col("score_after") - F.col("score_before")).alias("change"),
        F.coalesce("reviews_before", F.lit(0)).cast("long").alias("reviews_before"), "reviews_after")
