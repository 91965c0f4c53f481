"""TF-IDF over product descriptions.

Text is lower-cased and split into tokens of two or more word characters
(Unicode letters, Unicode digits, underscore). The vocabulary is the
``max_features`` terms with the highest corpus count (ties by term). A
document's weights are raw term counts times ln((1+N)/(1+df)) + 1, scaled
to unit Euclidean length.

The vocabulary is bounded by ``max_features``, so it is the one table here
that is broadcast. Similar documents are found by inverted lists in blocks, without
a join on terms: a very common term cannot turn into a quadratic hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .inverted import most_similar

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_FEATURES = 10_000


def documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with text: (doc, text)."""
    return df.filter(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"))


def term_counts(docs: DataFrame) -> DataFrame:
    """(doc, term, tf): raw count of each token in each document."""
    tokens = docs.select("doc", F.explode(
        F.regexp_extract_all(F.lower(F.col("text")), F.lit(TOKEN_PATTERN), 0)).alias("term"))
    return tokens.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(tf: DataFrame, n_docs: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """(term, index, idf) of the ``max_features`` most frequent terms; index in term order.

    The limit runs as a distributed top-k; the result is at most
    ``max_features`` rows.
    """
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ordered = Window.orderBy("term")
    return top.select("term", (F.row_number().over(ordered) - 1).cast("int").alias("index"),
                      idf.alias("idf"))


def weights(df: DataFrame, id_col: str = "productid", text_col: str = "description",
            max_features: int = MAX_FEATURES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(weights (doc, term, index, weight), vocabulary, documents)."""
    docs = documents(df, id_col, text_col)
    n_docs = docs.count()
    tf = term_counts(docs)
    vocab = reliable_checkpoint(vocabulary(tf, n_docs, max_features))
    return weigh(tf, vocab), vocab, docs


def weigh(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc, term, index, weight): unit-length weights of ``term_counts`` rows, for the terms in ``vocab``."""
    raw = tf.join(F.broadcast(vocab), "term").select(
        "doc", "term", "index", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc")))
    return raw.select("doc", "term", "index", (F.col("w") / norm).alias("weight"))


def sparse_vectors(weights_df: DataFrame, vocab: DataFrame, docs: DataFrame) -> DataFrame:
    """One sparse vector per document: size, ascending indices and aligned weights.

    Documents without vocabulary terms get empty arrays.
    """
    size = vocab.count()
    per_doc = weights_df.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_v"))
    out = docs.select("doc").join(per_doc, "doc", "left")
    return out.select(
        "doc", F.lit(size).cast("int").alias("size"),
        F.coalesce(F.col("_v.index"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("_v.weight"), F.array().cast("array<double>")).alias("weights"))


def similar_documents(vectors: DataFrame, n: int = 8) -> DataFrame:
    """Top ``n`` other documents per document by cosine (8 decimals), then id."""
    vectors = reliable_checkpoint(vectors)
    found = most_similar(vectors.withColumnRenamed("doc", "query"), vectors, n + 1).where("doc <> query")
    others = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("rank")))
    return others.where(F.col("rank") <= n).select(
        F.col("query").alias("doc"), "rank", F.col("doc").alias("similar_id"), "similarity")


def concept_novelty(concepts: DataFrame, products: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` described products most like each concept, and how new that makes it.

    Takes ``concepts`` with a ``description`` and any other columns, and ``products`` (productid, description).
    Adds rank, similar_id, similarity and novelty: 1 less the similarity of the most similar product.
    Vocabulary and inverse document frequencies are the products' alone. Concepts of equal description are searched once.
    A description without known terms is like no product: all similarities are 0. Without described products there are no rows.
    """
    weighted, vocab, docs = weights(products)
    concepts = concepts.withColumn("_text", F.sha2(F.coalesce("description", F.lit("")), 256))
    texts = concepts.groupBy(F.col("_text").alias("doc")).agg(F.coalesce(F.first("description"), F.lit("")).alias("text"))
    asked = reliable_checkpoint(sparse_vectors(weigh(term_counts(texts), vocab), vocab, texts).withColumnRenamed("doc", "query"))
    found = most_similar(asked, reliable_checkpoint(sparse_vectors(weighted, vocab, docs)), n).groupBy(F.col("query").alias("_text")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("doc").alias("similar_id"), "similarity"))).alias("_found"))
    return concepts.join(found, "_text").withColumn("novelty", 1 - F.col("_found")[0]["similarity"]).select(
        *[F.col(c) for c in concepts.columns if c != "_text"], F.inline("_found"), "novelty")
