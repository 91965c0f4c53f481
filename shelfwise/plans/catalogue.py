"""Catalogue jobs: phrase purge, main images, text fill, prompts, display splits.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogue as cat
from ..operators import disguise
from ..session import work_path
from ..sources.sinks import complete_version, new_version, write_version
from ..sources.tables import read_table


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def _phrases(spark: SparkSession, base: str) -> DataFrame:
    return cat.normalise_phrases(read_table(spark, base, "blocked_phrases"))


def load_blocked_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The normalised blocked-phrase list (missing table gives an empty list)."""
    from ..sources.tables import table_path
    return cat.read_phrases(spark, table_path(base, "blocked_phrases"))


LOAD_BLOCKED_PHRASES_SQL = """
SELECT DISTINCT lower(regexp_replace(phrase, '^\\s+|\\s+$', '', 'g')) AS phrase
FROM blocked_phrases
WHERE regexp_replace(phrase, '^\\s+|\\s+$', '', 'g') <> ''
"""


def flag_inappropriate_products(spark: SparkSession, base: str) -> DataFrame:
    """Per product: flagged and the sorted blocked phrases found in its text."""
    return cat.flag_inappropriate(_products(spark, base), _phrases(spark, base))


_PHRASES_SQL = """
ph AS (SELECT DISTINCT lower(regexp_replace(phrase, '^\\s+|\\s+$', '', 'g')) AS p
       FROM blocked_phrases WHERE regexp_replace(phrase, '^\\s+|\\s+$', '', 'g') <> ''),
hits AS (SELECT pr.productid, ph.p FROM products pr JOIN ph
         ON contains(lower(pr.title), ph.p) OR contains(lower(pr.store), ph.p)
         OR contains(lower(pr.original_description), ph.p)
         OR contains(lower(pr.original_features), ph.p)),
m AS (SELECT productid, list(DISTINCT p ORDER BY p) AS matched FROM hits GROUP BY productid)"""

FLAG_INAPPROPRIATE_PRODUCTS_SQL = "WITH " + _PHRASES_SQL + """
SELECT pr.productid, m.matched IS NOT NULL AS flagged,
       coalesce(m.matched, []::VARCHAR[]) AS matched
FROM products pr LEFT JOIN m USING (productid)
"""


def purge_inappropriate_products(spark: SparkSession, base: str) -> DataFrame:
    """Per product: whether the purge removes it."""
    _, flags = cat.purge_inappropriate(_products(spark, base), _phrases(spark, base))
    return flags


PURGE_INAPPROPRIATE_PRODUCTS_SQL = "WITH " + _PHRASES_SQL + """
SELECT pr.productid, m.matched IS NOT NULL AS removed
FROM products pr LEFT JOIN m USING (productid)
"""


def extract_main_image(spark: SparkSession, base: str) -> DataFrame:
    """Per product: main image URL and whether it changed."""
    return cat.extract_main_image(_products(spark, base))


_MAIN_IMAGE_SQL = """
CASE WHEN image IS NULL THEN NULL
     WHEN json_valid(image) AND json_type(image) = 'ARRAY' AND json_array_length(image) > 0
          AND json_type(image, '$[0]') = 'OBJECT'
     THEN coalesce(
          CASE WHEN json_type(image, '$[0].hi_res') = 'VARCHAR'
               THEN json_extract_string(image, '$[0].hi_res') END,
          CASE WHEN json_type(image, '$[0].large') = 'VARCHAR'
               THEN json_extract_string(image, '$[0].large') END)
     ELSE image END"""

EXTRACT_MAIN_IMAGE_SQL = """
WITH x AS (SELECT productid, image AS old, """ + _MAIN_IMAGE_SQL + """ AS image FROM products)
SELECT productid, image, image IS DISTINCT FROM old AS changed FROM x
"""


def fill_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Pending descriptions filled from completer replies, with a status per product."""
    return cat.fill_text(_products(spark, base), read_table(spark, base, "completions"),
                         "description")


def fill_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Pending summaries filled from completer replies, with a status per product."""
    return cat.fill_text(_products(spark, base), read_table(spark, base, "completions"),
                         "summary")


FILL_DESCRIPTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM completions
           WHERE field = 'description' AND NOT regexp_matches(text, '^\\s*$')),
b AS (SELECT productid, text FROM (SELECT *, row_number() OVER (PARTITION BY productid
      ORDER BY created_at DESC, text) AS k FROM c) WHERE k = 1)
SELECT p.productid, coalesce(p.description, b.text) AS description,
       CASE WHEN p.description IS NOT NULL THEN 'kept'
            WHEN b.text IS NOT NULL THEN 'filled' ELSE 'pending' END AS status
FROM products p LEFT JOIN b USING (productid)
"""

FILL_SUMMARIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM completions
           WHERE field = 'summary' AND NOT regexp_matches(text, '^\\s*$')),
b AS (SELECT productid, text FROM (SELECT *, row_number() OVER (PARTITION BY productid
      ORDER BY created_at DESC, text) AS k FROM c) WHERE k = 1)
SELECT p.productid, coalesce(p.summary, b.text) AS summary,
       CASE WHEN p.summary IS NOT NULL THEN 'kept'
            WHEN b.text IS NOT NULL THEN 'filled' ELSE 'pending' END AS status
FROM products p LEFT JOIN b USING (productid)
"""


def pending_products(spark: SparkSession, base: str) -> DataFrame:
    """Products still needing a description or a summary."""
    return cat.pending_products(_products(spark, base))


PENDING_PRODUCTS_SQL = """
SELECT productid, description IS NULL AS needs_description, summary IS NULL AS needs_summary
FROM products WHERE description IS NULL OR summary IS NULL
"""


def build_text_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One description prompt and one summary prompt per pending product."""
    return cat.build_prompts(_products(spark, base))


def complete_product_text(spark: SparkSession, base: str) -> DataFrame:
    """Pending products' prompts sent to the completer (offline template completer)."""
    return cat.complete_prompts(cat.build_prompts(_products(spark, base)),
                                cat.template_completer)


def split_summary_on_emoji(spark: SparkSession, base: str) -> DataFrame:
    """Display sentences of each summary, each led by its emoji run."""
    return cat.split_summary(_products(spark, base))


SPLIT_SUMMARY_ON_EMOJI_SQL = """
WITH s AS (SELECT productid, regexp_replace(summary, '[\\x{2640}\\x{2642}\\x{26A7}]', '', 'g') AS t
           FROM products WHERE summary IS NOT NULL),
e AS (SELECT productid, regexp_extract_all(t,
        '([\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}\\x{1F900}-\\x{1F9FF}\\x{2600}-\\x{26FF}\\x{2700}-\\x{27BF}\\x{200D}\\x{FE0F}]+[^\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}\\x{1F900}-\\x{1F9FF}\\x{2600}-\\x{26FF}\\x{2700}-\\x{27BF}\\x{200D}\\x{FE0F}]*|[^\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}\\x{1F900}-\\x{1F9FF}\\x{2600}-\\x{26FF}\\x{2700}-\\x{27BF}\\x{200D}\\x{FE0F}]+)') AS segs
      FROM s),
u AS (SELECT productid, regexp_replace(unnest(segs), '^\\s+|\\s+$', '', 'g') AS segment,
             generate_subscripts(segs, 1) AS i FROM e),
f AS (SELECT * FROM u WHERE segment <> '')
SELECT productid, CAST(row_number() OVER (PARTITION BY productid ORDER BY i) - 1 AS INTEGER) AS pos,
       segment FROM f
"""


def image_locations(spark: SparkSession, base: str) -> DataFrame:
    """Object-store key and public URL of each product's main image."""
    return cat.image_locations(_products(spark, base))


IMAGE_LOCATIONS_SQL = """
WITH x AS (SELECT productid, """ + _MAIN_IMAGE_SQL + """ AS source_url FROM products),
h AS (SELECT * FROM x WHERE starts_with(source_url, 'http://') OR starts_with(source_url, 'https://')),
s AS (SELECT *, regexp_extract(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1),
                               '([^/]*)$', 1) AS seg FROM h),
k AS (SELECT productid, source_url,
             'product_images/' || productid ||
             CASE WHEN strpos(substr(seg, 2), '.') > 0 THEN regexp_extract(seg, '(\\.[^.]*)$', 1)
                  ELSE '.png' END AS object_key FROM s)
SELECT productid, source_url, object_key,
       'https://product-images.s3.amazonaws.com/' || object_key AS url FROM k
"""


REFRESH_COLUMNS = ["productid", "title", "store", "price", "image", "description", "summary"]


def refreshed_catalogue(products: DataFrame, phrases: DataFrame,
                        completions: DataFrame) -> DataFrame:
    """Purge, main image, then description and summary fill, as one plan."""
    kept, _ = cat.purge_inappropriate(products, phrases)
    imaged = cat.apply_main_image(kept)
    return cat.apply_text(cat.apply_text(imaged, completions, "description"), completions, "summary")


def catalogue_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refreshed catalogue: kept products with main image and filled text."""
    out = refreshed_catalogue(_products(spark, base), _phrases(spark, base),
                              read_table(spark, base, "completions"))
    return out.select(*REFRESH_COLUMNS)


def run_catalogue_refresh(spark: SparkSession, products: DataFrame, phrases: DataFrame,
                          completions: DataFrame, root: str) -> dict:
    """Run the catalogue job stage by stage, writing each stage under ``root``.

    A stage whose output is complete is not run again, so a stopped job
    resumes from the last written stage. Returns row counts per stage.
    """
    stages = []

    def stage(name: str, build):
        path = write_version(build(), root, name)
        stages.append(name)
        return spark.read.parquet(path)

    kept = stage("1_purged", lambda: cat.purge_inappropriate(products, phrases)[0])
    removed = stage("1_removed_ids", lambda: cat.purge_inappropriate(products, phrases)[1]
                    .filter("removed").select("productid"))
    imaged = stage("2_images", lambda: cat.apply_main_image(kept))
    described = stage("3_descriptions", lambda: cat.apply_text(imaged, completions, "description"))
    final = stage("4_summaries", lambda: cat.apply_text(described, completions, "summary"))
    counts = final.agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.col("description").isNotNull().cast("int")).alias("descriptions_written"),
        F.sum(F.col("description").isNull().cast("int")).alias("descriptions_pending"),
        F.sum(F.col("summary").isNotNull().cast("int")).alias("summaries_written"),
        F.sum(F.col("summary").isNull().cast("int")).alias("summaries_pending")).first()
    report = counts.asDict()
    report["removed"] = removed.count()
    report["stages"] = stages
    return report


def page_rows(spark: SparkSession, base: str, size: int = 500, number: int = 0) -> DataFrame:
    """Page ``number`` of the catalogue ordered by product id, ``size`` rows per page."""
    from ..operators.relational import page
    rows = read_table(spark, base, "products", ["productid", "title", "store"])
    return page(rows, "productid", size, number).select("pos", "productid", "title", "store")


PAGE_ROWS_SQL = """
SELECT pos, productid, title, store FROM (
  SELECT row_number() OVER (ORDER BY productid) - 1 AS pos, productid, title, store
  FROM products) WHERE pos < 500
"""


def run_popular_catalogue(spark: SparkSession, base: str, root: str, n: int = 1000) -> str:
    """Publish the ``n`` most reviewed products and all their reviews as one version; returns its path.

    The version holds the tables ``products`` and ``reviews``. The second is filtered by the stored first, and readers see both or none.
    """
    reviews, path = read_table(spark, base, "reviews"), new_version(root)
    cat.popular_products(reviews, read_table(spark, base, "products"), n).write.parquet(f"{path}/products")
    cat.reviews_of(reviews, spark.read.parquet(f"{path}/products")).write.parquet(f"{path}/reviews")
    return complete_version(spark, path)


def popular_product_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The 1,000 most reviewed products, stored together with their reviews."""
    return spark.read.parquet(run_popular_catalogue(spark, base, work_path(spark, "popular-catalogue")) + "/products")


POPULAR_PRODUCT_CATALOGUE_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT parent_asin, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count FROM r GROUP BY parent_asin),
k AS (SELECT CAST(row_number() OVER (ORDER BY review_count DESC, productid) AS INTEGER) AS rank, productid, title, image, summary,
             CAST(review_count AS BIGINT) AS review_count, reviewer_count
      FROM products JOIN c ON parent_asin = productid)
SELECT * FROM k WHERE rank <= 1000
"""


def flag_disguised_words(spark: SparkSession, base: str) -> DataFrame:
    """New listings that hold a blocked phrase as whole words, also where look-alike characters disguise it."""
    return disguise.flag_disguised(read_table(spark, base, "new_listings"), "listing_id", cat.TEXT_COLUMNS,
                                   cat.normalise_phrases(read_table(spark, base, "blocked_phrases")))
