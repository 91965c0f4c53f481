"""New-product generation jobs: prompts, completer calls, parsing, new rows.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generate as gen
from ..operators import ratings as rt
from ..session import reliable_checkpoint
from ..sources.sinks import append_rows, publish_table, read_or_empty
from ..sources.tables import GENERATED_PRODUCT_SCHEMA, read_table


def parse_concepts(spark: SparkSession, base: str) -> DataFrame:
    """Title, summary and description parsed from every completer reply."""
    return gen.parse_concepts(read_table(spark, base, "concept_replies"))


PARSE_CONCEPTS_SQL = """
WITH s AS (SELECT *, string_split(reply, '@@@') AS parts FROM concept_replies)
SELECT user_id, attempt, created_at,
       coalesce(regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g'), '') AS title,
       coalesce(regexp_replace(parts[3], '^\\s+|\\s+$', '', 'g'), '') AS summary,
       coalesce(regexp_replace(parts[4], '^\\s+|\\s+$', '', 'g'), '') AS description
FROM s
"""


def new_products(spark: SparkSession, base: str) -> DataFrame:
    """Accepted new product rows with fresh 12-character ids."""
    rows, _ = gen.new_products(gen.parse_concepts(read_table(spark, base, "concept_replies")),
                               read_table(spark, base, "products"))
    return rows


# Accepted candidates without their ids (the id values are open).
NEW_PRODUCTS_ROWS_SQL = "WITH p AS (" + PARSE_CONCEPTS_SQL + """)
SELECT user_id, created_at, title, summary, description, NULL::VARCHAR AS image_url FROM p
WHERE title <> '' AND length(summary) <= 1024 AND length(description) <= 2048
"""


def run_new_products(spark: SparkSession, replies: DataFrame, table: str, rejected: str,
                     run_prefix: str = "G") -> dict:
    """Append accepted concepts to the generated-products table (created when missing).

    Rejected candidates are published under the ``rejected`` root with their
    reason. New ids go on after those in the table; runs at the same time need
    different prefixes.
    """
    existing = read_or_empty(spark, table, GENERATED_PRODUCT_SCHEMA)
    rows, bad = gen.new_products(gen.parse_concepts(replies), existing, run_prefix)
    rows = reliable_checkpoint(rows)
    append_rows(rows, table, GENERATED_PRODUCT_SCHEMA)
    rejected_path = publish_table(bad, rejected)
    return {"appended": rows.count(),
            "rejected": spark.read.parquet(rejected_path).count()}


def _history_sample(spark: SparkSession, base: str, k: int = 10, seed: int = 42) -> DataFrame:
    history = rt.user_history(read_table(spark, base, "ratings"),
                              read_table(spark, base, "products"))
    return rt.sample_history(history, k, seed)


def concept_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One new-product prompt per user from sampled history and four random domains."""
    categories = read_table(spark, base, "products").select(F.col("main_category").alias("domain"))
    return gen.concept_prompts(_history_sample(spark, base), categories, 4, 42)


def generate_product_concepts(spark: SparkSession, base: str) -> DataFrame:
    """Completer replies per user prompt (offline echo completer by default)."""
    return gen.generate_concepts(concept_prompts(spark, base), gen.echo_concept_completer)
