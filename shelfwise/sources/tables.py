"""Typed readers for the shop's tables.

Every table has one explicit schema. Readers select only the columns a job
asks for, so Catalyst prunes the parquet scan (``ReadSchema``) and pushes
filters down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # raw review dump: the ten declared columns of the review files
    "reviews": _schema(("rating", D), ("title", S), ("text", S), ("images", S), ("asin", S),
                       ("parent_asin", S), ("user_id", S), ("ts", TS), ("helpful_vote", I),
                       ("verified_purchase", B)),
    "products": _schema(("productid", S), ("title", S), ("details", S), ("store", S),
                        ("main_category", S), ("original_description", S),
                        ("original_features", S), ("description", S), ("price", D),
                        ("summary", S), ("image", S)),
    "product_vectors": _schema(("productid", S), ("field", S), ("embedded_at", TS),
                               ("vector", T.ArrayType(D))),
    "review_logits": _schema(("product_id", S), ("user_id", S), ("logit_neg", D),
                             ("logit_neu", D), ("logit_pos", D), ("model_version", S),
                             ("scored_at", TS)),
    "ratings": _schema(("review_id", L), ("user_id", S), ("parent_asin", S), ("rating", D),
                       ("favorite", B)),
    "rating_requests": _schema(("request_id", L), ("user_id", S), ("parent_asin", S),
                               ("rating", D), ("favorite", B), ("submitted_at", TS)),
    "accounts": _schema(("user_id", S), ("email", S), ("created_at", TS)),
    "signups": _schema(("user_id", S), ("email", S), ("requested_at", TS)),
    "api_events": _schema(("event_id", L), ("ts", TS), ("service", S), ("kind", S),
                          ("method", S), ("endpoint", S), ("status", S), ("error_type", S),
                          ("query_type", S), ("model_endpoint", S), ("latency_s", D)),
    "completions": _schema(("productid", S), ("field", S), ("text", S), ("created_at", TS)),
    "concept_replies": _schema(("user_id", S), ("attempt", I), ("reply", S),
                               ("created_at", TS)),
    "new_listings": _schema(("listing_id", L), ("title", S), ("store", S), ("original_description", S),
                            ("original_features", S)),
    "blocked_phrases": _schema(("phrase", S)),
}

# Output tables written by the jobs.
SENTIMENT_SCHEMA = _schema(("product_id", S), ("user_id", S), ("sentiment_score", D))
TRUST_SCHEMA = _schema(("product_id", S), ("trust_score", D), ("scored_reviews", L))
EDGE_SCHEMA = _schema(("product1_id", S), ("product2_id", S), ("similarity_score", D))
GENERATED_PRODUCT_SCHEMA = _schema(("productid", S), ("user_id", S), ("created_at", TS),
                                   ("title", S), ("summary", S), ("description", S),
                                   ("image_url", S))


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, optionally only some columns.

    A declared column missing from older files of the table (for example a
    text column added later) reads as nulls of its declared type.
    """
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        have = set(df.columns)
        df = df.select(*[(F.col(f.name) if f.name in have else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in schema.fields])
    if columns:
        df = df.select(*columns)
    return df


def read_raw_reviews(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Read raw review files with the declared ten-column schema (no inference)."""
    reader = spark.read.schema(SCHEMAS["reviews"]).options(**(options or {}))
    return reader.format(fmt).load(path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``; stands in for a table not yet written."""
    return spark.createDataFrame([], schema)
