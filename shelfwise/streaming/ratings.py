"""Streaming ingestion of rating submissions, exactly once across restarts.

A request's items may arrive in any micro-batch and at any distance, and an
earlier request can refuse a later one. So each micro-batch only lands its
items, as a version named by its batch id: those with a product id under
``landed/``, the others under ``quarantine/``. When the source is drained, all landed
requests are decided together by the batch rule (``insert_ratings`` in reject
mode) and stored under ``inserted/`` as the version of the last batch.

The newest version holds the rows to add to the stored ratings. A replayed
batch finds its committed version, and when more files arrive later, the next
run replaces the decision by one over everything, so stopping and restarting
changes nothing in the final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ratings import insert_ratings, quarantined_items
from ..sources.sinks import committed_versions, read_version, read_versions, version_done, write_version
from ..sources.tables import SCHEMAS

_INSERTED = ("request_id bigint, user_id string, parent_asin string, rating double, "
             "favorite boolean, review_id bigint")


def rating_request_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of rating submissions from the files in ``path`` (explicit schema)."""
    return (spark.readStream.schema(SCHEMAS["rating_requests"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def land_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch's items, those without a product id apart."""
    items = batch.select(*SCHEMAS["rating_requests"].fieldNames())
    write_version(quarantined_items(items), f"{root}/quarantine", batch_id)
    write_version(items.filter(F.col("parent_asin").isNotNull()), f"{root}/landed", batch_id)


def _last_version(spark: SparkSession, path: str) -> int | None:
    return max(map(int, committed_versions(spark, path)), default=None)


def decide_landed(spark: SparkSession, stored: DataFrame, root: str) -> None:
    """Decide all landed requests against the stored ratings, unless that is done already."""
    last = _last_version(spark, f"{root}/landed")
    if last is not None and not version_done(spark, f"{root}/inserted", last):
        landed = read_versions(spark, f"{root}/landed", SCHEMAS["rating_requests"]).drop("version")
        write_version(insert_ratings(stored, landed, "reject"), f"{root}/inserted", last)


def run_rating_ingest(spark: SparkSession, stream: DataFrame, stored: DataFrame, root: str,
                      checkpoint: str) -> DataFrame:
    """Run the ingestion stream until drained and return the rows to insert.

    ``stored`` must stay the same between runs with the same ``root``: the ratings
    without the rows inserted here.
    """
    root = root.rstrip("/")
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(root, batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    decide_landed(spark, stored, root)
    return inserted_rows(spark, root)


def inserted_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows to insert by the newest decision."""
    path = f"{root.rstrip('/')}/inserted"
    last = _last_version(spark, path)
    return spark.createDataFrame([], _INSERTED) if last is None else read_version(spark, path, last, _INSERTED)
