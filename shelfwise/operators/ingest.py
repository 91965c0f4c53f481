"""Raw review ingestion: typed read, validation, exact-repeat removal, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import review_document, strip_ws
from .sentiment import REVIEW_COLUMNS


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_ws(F.col(c)) == "")


def rejection_reason() -> Column:
    """First failed rule of a raw review row, null when the row is valid."""
    rating = F.col("rating")
    return (F.when(rating.isNull() | F.isnan(rating) | (rating < 1.0) | (rating > 5.0),
                   F.lit("rating not in 1..5"))
            .when(F.col("ts").isNull(), F.lit("missing ts"))
            .when(_blank("asin"), F.lit("missing asin"))
            .when(_blank("parent_asin"), F.lit("missing parent_asin"))
            .when(_blank("user_id"), F.lit("missing user_id")))


def validate_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows with review_document, rejected rows with reason).

    Values are kept exactly as read; the document is title, a blank line,
    then text, with null parts empty.
    """
    tagged = raw.select(*REVIEW_COLUMNS).withColumn("reason", rejection_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
    valid = valid.withColumn("review_document", review_document("title", "text"))
    rejected = tagged.filter(F.col("reason").isNotNull())
    return valid, rejected
