"""Catalogue clean-up and enrichment.

* blocked-phrase purge: flag products whose text contains a blocked phrase;
* main image: reduce the image JSON list to one URL;
* text fill: apply external completer replies to pending descriptions and
  summaries; empty replies leave a product pending;
* prompts for the completer, built from catalogue columns;
* summary sentences split at emoji runs for display;
* object-store locations for main images.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import emoji_segments, is_blank, main_image, row_fingerprint, strip_ws, url_extension
from .relational import ensure_column

TEXT_COLUMNS = ["title", "store", "original_description", "original_features"]


def normalise_phrases(lines: DataFrame, column: str = "phrase") -> DataFrame:
    """Trim white space, lower-case, drop blank lines and repeats."""
    norm = F.lower(strip_ws(F.col(column)))
    return lines.select(norm.alias("phrase")).filter(
        F.col("phrase").isNotNull() & (F.col("phrase") != "")).distinct()


def read_phrases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a phrase list (a parquet table with a ``phrase`` column, or a text file).

    A missing source gives an empty list, not an error.
    """
    from ..session import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], "phrase string")
    if fmt == "text":
        lines = spark.read.text(path).withColumnRenamed("value", "phrase")
    else:
        lines = spark.read.parquet(path).select("phrase")
    return normalise_phrases(lines)


def flag_inappropriate(products: DataFrame, phrases: DataFrame,
                       columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Per product: flagged, and the sorted distinct blocked phrases found.

    A phrase matches as a substring of the lower-cased value of any of
    ``columns`` (each tested alone; nulls never match), so short phrases hit
    inside longer words too. The phrase list, one value for the whole query,
    reaches every task as a scalar subquery.
    """
    return _with_phrases_found(products, phrases, columns).select(
        "productid", (F.size("_matched") > 0).alias("flagged"), F.col("_matched").alias("matched"))


def _with_phrases_found(products: DataFrame, phrases: DataFrame, columns: list[str]) -> DataFrame:
    listed = phrases.agg(F.collect_set("phrase")).scalar()
    found = F.array_sort(F.filter("_phrases", lambda phrase: F.greatest(F.lit(False), F.lit(False), *[
        F.coalesce(F.contains(F.lower(F.col(c)), phrase), F.lit(False)) for c in columns])))
    return products.withColumn("_phrases", listed).withColumn("_matched", found).drop("_phrases")


def purge_inappropriate(products: DataFrame, phrases: DataFrame,
                        columns: list[str] = TEXT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(kept catalogue with all columns unchanged, per-product removed flags)."""
    found = _with_phrases_found(products, phrases, columns)
    return found.where("size(_matched) = 0").drop("_matched"), found.select(
        "productid", (F.size("_matched") > 0).alias("removed"))


def extract_main_image(products: DataFrame) -> DataFrame:
    """Per product: the main image URL and whether it differs from the stored value."""
    new = main_image(F.col("image"))
    return products.select("productid", new.alias("image"),
                           (~new.eqNullSafe(F.col("image"))).alias("changed"))


def apply_main_image(products: DataFrame) -> DataFrame:
    """The catalogue with its image column reduced to the main image URL."""
    return products.withColumn("image", main_image(F.col("image")))


def chosen_replies(completions: DataFrame, field: str) -> DataFrame:
    """Per product, the reply to use for ``field``: non-blank, latest, then smallest text.

    Exact repeated replies are the same candidate, so they need no dedupe.
    One aggregation (min over (-created_at, text)) keeps map-side partial
    aggregation for products with many replies.
    """
    usable = completions.filter((F.col("field") == field) & ~is_blank("text"))
    age = F.coalesce(-F.unix_micros("created_at"), F.lit((1 << 63) - 1))  # undated replies come last
    best = F.min(F.struct(age.alias("k"), F.col("text").alias("t")))
    return usable.groupBy("productid").agg(best.alias("_b")).select(
        "productid", F.col("_b.t").alias("reply"))


def fill_text(products: DataFrame, completions: DataFrame, field: str) -> DataFrame:
    """Per product: ``field`` after applying replies to pending rows, and a status.

    status: 'kept' (already written; replies ignored), 'filled' (pending,
    reply applied) or 'pending' (no usable reply; stays null).
    """
    base = products if field in products.columns else products.withColumn(
        field, F.lit(None).cast("string"))
    replies = chosen_replies(completions, field)
    joined = base.select("productid", F.col(field).alias("_old")).join(
        replies, "productid", "left")
    value = F.coalesce(F.col("_old"), F.col("reply"))
    status = (F.when(F.col("_old").isNotNull(), F.lit("kept"))
              .when(F.col("reply").isNotNull(), F.lit("filled")).otherwise(F.lit("pending")))
    return joined.select("productid", value.alias(field), status.alias("status"))


def apply_text(products: DataFrame, completions: DataFrame, field: str) -> DataFrame:
    """The catalogue with pending values of ``field`` filled from replies (column added when missing)."""
    base = ensure_column(products, field, T.StringType())
    replies = chosen_replies(completions, field).withColumnRenamed("reply", "_reply")
    return base.join(replies, "productid", "left").withColumn(
        field, F.coalesce(field, "_reply")).select(base.columns)


def popular_products(reviews: DataFrame, products: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` catalogue products with the most distinct reviews, ties by id.

    Returns rank, productid, title, image, summary, review_count and reviewer_count. Repeated reviews are told by a
    fingerprint of the whole row, so their texts aren't shuffled.
    """
    once = reviews.select(F.col("parent_asin").alias("productid"), "user_id", *row_fingerprint(reviews.columns)).distinct()
    counts = once.groupBy("productid", "user_id").count().groupBy("productid").agg(
        F.sum("count").alias("review_count"), F.count("user_id").alias("reviewer_count"))
    best = products.select("productid", "title", "image", "summary").join(counts, "productid").orderBy(F.desc("review_count"), "productid").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("review_count"), "productid"))
    return best.select(rank.alias("rank"), "productid", "title", "image", "summary", "review_count", "reviewer_count")


def reviews_of(reviews: DataFrame, chosen: DataFrame) -> DataFrame:
    """All reviews of a bounded set of ``chosen`` products (``productid``), each distinct row once."""
    ids = F.broadcast(chosen.select(F.col("productid").alias("parent_asin")))
    return reviews.join(ids, "parent_asin", "left_semi").select(reviews.columns).distinct()


def pending_products(products: DataFrame) -> DataFrame:
    """Products whose description or summary is not yet written (empty counts as written)."""
    return products.filter(F.col("description").isNull() | F.col("summary").isNull()).select(
        "productid", F.col("description").isNull().alias("needs_description"),
        F.col("summary").isNull().alias("needs_summary"))


def _field(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def description_prompt() -> Column:
    """Prompt asking for a description by which shoppers can find the product."""
    return F.concat(
        F.lit("Describe this catalogue item so that a search for its kind finds it.\nTitle: "), _field("title"),
        F.lit("\nSold by: "), _field("store"),
        F.lit("\nCategory: "), _field("main_category"),
        F.lit("\nSeller's text: "), _field("original_description"),
        F.lit("\nSeller's feature list: "), _field("original_features"),
        F.lit("\nSpecifications: "), _field("details"),
        F.lit("\nUse plain sentences and only facts found above. Leave out what is not stated."))


def summary_prompt() -> Column:
    """Prompt asking for a summary in the form that ``split_summary_on_emoji`` takes apart."""
    return F.concat(
        F.lit("The app shows every product as a handful of short sentences, and each begins with an emoji that fits it. "
              "Write them for a shopper who sees this product for the first time.\n\nProduct: "), _field("title"),
        F.lit("\nPrice: "), _field("price"),
        F.lit("\nAbout it: "), F.coalesce(F.col("description"), F.col("original_description"), F.lit("")),
        F.lit("\nGood to know: "), _field("original_features"))


def build_prompts(products: DataFrame) -> DataFrame:
    """One prompt per pending (product, field): description and/or summary."""
    desc = products.filter(F.col("description").isNull()).select(
        "productid", F.lit("description").alias("field"), description_prompt().alias("prompt"))
    summ = products.filter(F.col("summary").isNull()).select(
        "productid", F.lit("summary").alias("field"), summary_prompt().alias("prompt"))
    return desc.unionByName(summ)


COMPLETION_SCHEMA = T.StructType([T.StructField("productid", T.StringType()),
                                  T.StructField("field", T.StringType()),
                                  T.StructField("text", T.StringType()),
                                  T.StructField("created_at", T.TimestampType())])


def complete_prompts(prompts: DataFrame, completer: Callable[[pd.Series], pd.Series],
                     batch_size: int = 10) -> DataFrame:
    """Send prompts to an external text completer in batches; one reply row per prompt.

    ``completer(prompts) -> replies`` is called once per batch of
    ``batch_size`` prompts; a failed batch yields empty replies, which leave
    the products pending.
    """
    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                try:
                    replies = list(completer(part["prompt"].reset_index(drop=True)))
                except Exception:
                    replies = [""] * len(part)
                yield pd.DataFrame({"productid": part["productid"].to_numpy(),
                                    "field": part["field"].to_numpy(),
                                    "text": [r if r is not None else "" for r in replies],
                                    "created_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})

    return prompts.mapInPandas(call, COMPLETION_SCHEMA)


def template_completer(prompts: pd.Series) -> pd.Series:
    """Offline completer: echoes the prompt's title line into a short reply."""
    out = []
    for text in prompts:
        title = ""
        for line in str(text).split("\n"):
            if line.startswith("Title: "):
                title = line[len("Title: "):].strip()
                break
        out.append(f"✨ {title}" if title else "")
    return pd.Series(out, dtype=object)


def split_summary(products: DataFrame) -> DataFrame:
    """One row per display sentence of each summary, pos from 0 in text order."""
    segs = products.filter(~is_blank("summary")).select(
        "productid", F.posexplode(emoji_segments(F.col("summary"))).alias("pos", "segment"))
    return segs.select("productid", F.col("pos").cast("int"), "segment")


def image_locations(products: DataFrame, bucket: str = "product-images",
                    store_host: str = "s3.amazonaws.com") -> DataFrame:
    """Object-store key and public URL of each product's main image (http(s) URLs only)."""
    src = main_image(F.col("image"))
    rows = products.select("productid", src.alias("source_url")).filter(
        F.col("source_url").startswith("http://") | F.col("source_url").startswith("https://"))
    key = F.concat(F.lit("product_images/"), F.col("productid"), url_extension("source_url"))
    return rows.select("productid", "source_url", key.alias("object_key"),
                       F.concat(F.lit(f"https://{bucket}.{store_host}/"), key).alias("url"))
