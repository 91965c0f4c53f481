"""Each user's newest ratings, kept current from a stream.

What is kept of a user between two files is at most the rows that are wanted, however many ratings the user has
and in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.recommend import RECENT, recent_ratings
from ..sources.sinks import committed_versions, read_version, write_version
from ..sources.tables import SCHEMAS

_RESULT = "user_id string, rank int, review_id bigint, parent_asin string, rating double, favorite boolean"


def rating_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of ratings from the files in ``path`` (explicit schema)."""
    return spark.readStream.schema(SCHEMAS["ratings"]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def merge_recent(kept: DataFrame, fresh: DataFrame, n: int = RECENT) -> DataFrame:
    """The ``n`` ratings with the largest review_id of every user in ``kept`` or ``fresh``; a repeated review_id counts once."""
    values = F.struct("parent_asin", "rating", "favorite")
    rows = kept.select("user_id", "review_id", values.alias("row"), F.lit(0).alias("late")).unionByName(
        fresh.select("user_id", "review_id", values.alias("row"), F.lit(1).alias("late")))
    once = rows.groupBy("user_id", "review_id").agg(F.min_by("row", "late").alias("row"))
    return recent_ratings(once.select("user_id", "review_id", "row.*"), n)


def run_recent_ratings(ratings: DataFrame, root: str, checkpoint: str, n: int = RECENT) -> DataFrame:
    """Take in what the stream of ratings has new, and return every user's newest ratings.

    Each micro-batch is merged into the rows kept by the one before and stored as a new version under ``root``. Restarting with
    the same folders resumes after the last committed micro-batch, and a replayed one finds its version and changes nothing.
    """
    spark = ratings.sparkSession

    def kept(before: float = float("inf")) -> DataFrame:
        versions = [int(v) for v in committed_versions(spark, root) if int(v) < before]
        return read_version(spark, root, max(versions, default=-1), _RESULT)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_version(merge_recent(kept(batch_id), batch, n), root, batch_id)

    ratings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return kept()
