"""Service metrics as Structured Streaming jobs.

Events are read from a folder of files with an explicit schema. No event is
dropped as late, however much the files overlap in time: counts per group and
window are kept as running results, and a re-delivered event is recognised by
its id. The state therefore holds every event id and every window.

Each micro-batch stores the results that it changed as a version named by its
batch id, so a batch replayed after a restart finds its committed version. The
newest version of each result is the current one. A window is closed once it
ended two hours before the latest event of any kind; it is then appended to a sink.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import LATENCY_BUCKETS, WINDOW, WINDOW_SECONDS, bucket_counts, \
    p90_from_buckets
from ..operators.relational import latest_per_key
from ..sources.sinks import read_versions, version_done, write_version
from ..sources.tables import SCHEMAS

# Windows that ended this long before the latest event count as closed.
LATENESS = "2 hours"


def event_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of event rows from the files in ``path`` (explicit schema, file order)."""
    return (spark.readStream.schema(SCHEMAS["api_events"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def deduplicated(events: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Events of ``kinds`` with re-deliveries dropped."""
    df = events
    if kinds is not None:
        df = df.filter(F.col("kind").isin(*kinds))
    return df.dropDuplicates(["event_id"])


def _window(df: DataFrame, *labels: str):
    return df.groupBy(F.window("ts", WINDOW).alias("w"), *labels)


def recommendation_rate_stream(events: DataFrame) -> DataFrame:
    """Recommendations per second per endpoint and 5-minute window."""
    agg = _window(deduplicated(events, ["recommendation"]), "endpoint").agg(
        F.count(F.lit(1)).alias("events"))
    return agg.select("endpoint", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "events",
                      (F.col("events") / F.lit(float(WINDOW_SECONDS))).alias("rate_per_s"))


def error_rate_stream(events: DataFrame) -> DataFrame:
    """Error percentage per endpoint and 5-minute window."""
    agg = _window(deduplicated(events, ["error", "recommendation"]), "endpoint").agg(
        F.sum(F.when(F.col("kind") == "error", 1).otherwise(0)).cast("long").alias("errors"),
        F.sum(F.when(F.col("kind") == "recommendation", 1).otherwise(0)).cast("long")
        .alias("recommendations"))
    return agg.select("endpoint", F.col("w.start").alias("window_start"), "errors",
                      "recommendations",
                      F.try_divide(F.col("errors") * F.lit(100.0), F.col("recommendations"))
                      .alias("error_percent"))


def db_query_p90_stream(events: DataFrame) -> DataFrame:
    """Histogram p90 of database query latency per endpoint, query type and window."""
    df = deduplicated(events, ["db_query"]).filter(F.col("latency_s").isNotNull())
    agg = _window(df, "endpoint", "query_type").agg(*bucket_counts())
    return agg.select("endpoint", "query_type", F.col("w.start").alias("window_start"),
                      F.col("_le_inf").alias("observations"), p90_from_buckets().alias("p90_s"))


def model_call_p90_stream(events: DataFrame) -> DataFrame:
    """Histogram p90 of the latency of external model calls per model endpoint and window."""
    df = deduplicated(events, ["model_call"]).filter(F.col("latency_s").isNotNull())
    agg = _window(df, "model_endpoint").agg(*bucket_counts())
    return agg.select("model_endpoint", F.col("w.start").alias("window_start"),
                      F.col("_le_inf").alias("observations"), p90_from_buckets().alias("p90_s"))


def request_totals_stream(events: DataFrame) -> DataFrame:
    """Running request counts per endpoint and status (update mode)."""
    df = deduplicated(events, ["request"])
    return df.groupBy("endpoint", "status").agg(F.count(F.lit(1)).alias("requests"))


def run_closed_windows(events: DataFrame, build, out_root: str, checkpoint: str) -> DataFrame:
    """Bring a windowed metric up to date with the source, append newly closed windows to its sink, and return the sink.

    ``build`` is one of the window streams above. Restarting with the same folders resumes after the last committed
    micro-batch, and each window is appended once, when it closes. An event that comes later than ``LATENESS``
    allows still counts in the running results under ``windows``, but no longer changes the sink.

    The latest event time is taken before the windows are counted. So files that arrive meanwhile
    can add to windows, but never close one whose events aren't all counted.
    """
    spark, stream, sink = events.sparkSession, build(events), f"{out_root}/closed"
    run_running_totals(events.agg(F.max("ts").alias("latest")), f"{out_root}/latest", f"{checkpoint}/latest")
    latest = read_versions(spark, f"{out_root}/latest", "latest timestamp").agg(F.unix_micros(F.max("latest"))).first()[0]
    run_running_totals(stream, f"{out_root}/windows", f"{checkpoint}/windows")
    if latest is not None and not version_done(spark, sink, latest):
        keys = [c for c in ("endpoint", "query_type", "model_endpoint", "window_start") if c in stream.columns]
        edge = F.timestamp_micros(F.lit(latest)) - F.expr(f"INTERVAL {LATENESS}")
        closed = current_totals(spark, f"{out_root}/windows", keys, stream.schema).where(
            F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") <= edge)
        sent = read_versions(spark, sink, stream.schema).select(*[F.col(c).alias(f"_{c}") for c in keys])
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
        write_version(closed.join(sent, same, "left_anti"), sink, latest)
    return read_versions(spark, sink, stream.schema).drop("version")


def run_running_totals(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Store each micro-batch's updated totals as version ``<batch id>`` under ``out_root``.

    A replayed batch finds its committed version and writes nothing, so
    restarts never double count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_root, batch_id)

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_totals(spark: SparkSession, out_root: str, keys: list[str],
                   schema: str = "endpoint string, status string, requests bigint") -> DataFrame:
    """Current totals: per key, the row of the latest micro-batch that updated it."""
    rows = read_versions(spark, out_root, schema).withColumn(
        "batch", F.col("version").cast("long")).drop("version")
    latest = latest_per_key(rows, keys, "batch")
    return latest.drop("batch")


__all__ = ["event_stream", "deduplicated", "recommendation_rate_stream", "error_rate_stream",
           "db_query_p90_stream", "model_call_p90_stream", "request_totals_stream", "run_closed_windows",
           "run_running_totals", "current_totals", "LATENESS", "LATENCY_BUCKETS"]
