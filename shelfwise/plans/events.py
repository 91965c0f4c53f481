"""Service-metric reports over the ``api_events`` table.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame. The ``*_SQL`` constants state the same reports in
DuckDB SQL over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..session import work_path
from ..sources.sinks import publish_table
from ..sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_events")


def request_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct request event with endpoint, method, status and latency."""
    return ev.request_events(_events(spark, base)).select(
        "event_id", "ts", "method", "endpoint", "status", "latency_s")


REQUEST_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, ts, method, endpoint, status, latency_s
FROM api_events WHERE kind = 'request'
"""


def request_totals(spark: SparkSession, base: str) -> DataFrame:
    """Requests per endpoint and status over the whole event table."""
    return ev.kind_totals(_events(spark, base), "request", ["endpoint", "status"], "requests")


REQUEST_TOTALS_SQL = """
SELECT endpoint, status, count(DISTINCT event_id) AS requests
FROM api_events WHERE kind = 'request' GROUP BY endpoint, status
"""


def recommendation_totals(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations generated per endpoint."""
    return ev.kind_totals(_events(spark, base), "recommendation", ["endpoint"],
                          "recommendations")


RECOMMENDATION_TOTALS_SQL = """
SELECT endpoint, count(DISTINCT event_id) AS recommendations
FROM api_events WHERE kind = 'recommendation' GROUP BY endpoint
"""


def error_totals(spark: SparkSession, base: str) -> DataFrame:
    """Recommendation errors per endpoint and error type."""
    return ev.kind_totals(_events(spark, base), "error", ["endpoint", "error_type"], "errors")


ERROR_TOTALS_SQL = """
SELECT endpoint, error_type, count(DISTINCT event_id) AS errors
FROM api_events WHERE kind = 'error' GROUP BY endpoint, error_type
"""


def error_rate_percent(spark: SparkSession, base: str) -> DataFrame:
    """Error percentage per endpoint: errors over recommendations generated, times 100."""
    return ev.error_rate(_events(spark, base)).select(
        "endpoint", "errors", "recommendations", "error_percent")


ERROR_RATE_PERCENT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, kind, endpoint FROM api_events
           WHERE kind IN ('error', 'recommendation'))
SELECT endpoint,
       count(*) FILTER (WHERE kind = 'error') AS errors,
       count(*) FILTER (WHERE kind = 'recommendation') AS recommendations,
       CASE WHEN count(*) FILTER (WHERE kind = 'recommendation') = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE kind = 'error')
                 / count(*) FILTER (WHERE kind = 'recommendation') END AS error_percent
FROM e GROUP BY endpoint
"""


def recommendation_rate_5m(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations per second per endpoint over 5-minute windows."""
    return ev.recommendation_rate(_events(spark, base))


RECOMMENDATION_RATE_5M_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, endpoint, ts FROM api_events
           WHERE kind = 'recommendation'),
w AS (SELECT endpoint, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start FROM e)
SELECT endpoint, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS events, count(*) / 300.0 AS rate_per_s
FROM w GROUP BY endpoint, window_start
"""


def db_query_latency_p90(spark: SparkSession, base: str) -> DataFrame:
    """Histogram p90 of database query latency per endpoint, query type and window."""
    return ev.latency_p90(_events(spark, base), "db_query", ["endpoint", "query_type"])


def model_call_latency_p90(spark: SparkSession, base: str) -> DataFrame:
    """Histogram p90 of external model call latency per model endpoint and window."""
    return ev.latency_p90(_events(spark, base), "model_call", ["model_endpoint"])


def request_latency_p90(spark: SparkSession, base: str) -> DataFrame:
    """Histogram p90 of request latency per endpoint and window.

    Recommendation latency is exported as a summary, which has no buckets,
    so only request events answer.
    """
    return ev.latency_p90(_events(spark, base), "request", ["endpoint"])


# Bucket bounds of the latency histograms as a DuckDB table: index, upper, lower.
_BUCKETS_SQL = """
b(i, upper, lower) AS (VALUES (1, 0.005, 0.0), (2, 0.01, 0.005), (3, 0.025, 0.01),
  (4, 0.05, 0.025), (5, 0.075, 0.05), (6, 0.1, 0.075), (7, 0.25, 0.1), (8, 0.5, 0.25),
  (9, 0.75, 0.5), (10, 1.0, 0.75), (11, 2.5, 1.0), (12, 5.0, 2.5), (13, 7.5, 5.0),
  (14, 10.0, 7.5), (15, 'inf'::DOUBLE, 10.0))"""

DB_QUERY_LATENCY_P90_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_events WHERE kind = 'db_query'),
o AS (SELECT endpoint, query_type, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
             latency_s FROM e WHERE latency_s IS NOT NULL),
""" + _BUCKETS_SQL + """,
c AS (SELECT endpoint, query_type, window_start, i, upper, lower,
             count(*) FILTER (WHERE latency_s <= upper) AS cum
      FROM o CROSS JOIN b GROUP BY ALL),
g AS (SELECT *, max(cum) OVER (PARTITION BY endpoint, query_type, window_start) AS n,
             coalesce(lag(cum) OVER (PARTITION BY endpoint, query_type, window_start ORDER BY i), 0)
             AS below FROM c),
f AS (SELECT *, row_number() OVER (PARTITION BY endpoint, query_type, window_start ORDER BY i) AS k
      FROM g WHERE cum >= 0.9 * n)
SELECT endpoint, query_type, window_start, n AS observations,
       CASE WHEN upper = 'inf'::DOUBLE THEN 10.0
            ELSE lower + (upper - lower) * (0.9 * n - below) / (cum - below) END AS p90_s
FROM f WHERE k = 1
"""

MODEL_CALL_LATENCY_P90_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_events WHERE kind = 'model_call'),
o AS (SELECT model_endpoint, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
             latency_s FROM e WHERE latency_s IS NOT NULL),
""" + _BUCKETS_SQL + """,
c AS (SELECT model_endpoint, window_start, i, upper, lower,
             count(*) FILTER (WHERE latency_s <= upper) AS cum
      FROM o CROSS JOIN b GROUP BY ALL),
g AS (SELECT *, max(cum) OVER (PARTITION BY model_endpoint, window_start) AS n,
             coalesce(lag(cum) OVER (PARTITION BY model_endpoint, window_start ORDER BY i), 0)
             AS below FROM c),
f AS (SELECT *, row_number() OVER (PARTITION BY model_endpoint, window_start ORDER BY i) AS k
      FROM g WHERE cum >= 0.9 * n)
SELECT model_endpoint, window_start, n AS observations,
       CASE WHEN upper = 'inf'::DOUBLE THEN 10.0
            ELSE lower + (upper - lower) * (0.9 * n - below) / (cum - below) END AS p90_s
FROM f WHERE k = 1
"""

REQUEST_LATENCY_P90_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_events WHERE kind = 'request'),
o AS (SELECT endpoint, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
             latency_s FROM e WHERE latency_s IS NOT NULL),
""" + _BUCKETS_SQL + """,
c AS (SELECT endpoint, window_start, i, upper, lower,
             count(*) FILTER (WHERE latency_s <= upper) AS cum
      FROM o CROSS JOIN b GROUP BY ALL),
g AS (SELECT *, max(cum) OVER (PARTITION BY endpoint, window_start) AS n,
             coalesce(lag(cum) OVER (PARTITION BY endpoint, window_start ORDER BY i), 0)
             AS below FROM c),
f AS (SELECT *, row_number() OVER (PARTITION BY endpoint, window_start ORDER BY i) AS k
      FROM g WHERE cum >= 0.9 * n)
SELECT endpoint, window_start, n AS observations,
       CASE WHEN upper = 'inf'::DOUBLE THEN 10.0
            ELSE lower + (upper - lower) * (0.9 * n - below) / (cum - below) END AS p90_s
FROM f WHERE k = 1
"""


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of request latency per endpoint."""
    return ev.latency_percentiles(_events(spark, base))


LATENCY_PERCENTILES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_events WHERE kind = 'request')
SELECT endpoint, count(latency_s) AS requests,
       quantile_cont(latency_s, 0.5) AS p50_s, quantile_cont(latency_s, 0.9) AS p90_s,
       quantile_cont(latency_s, 0.99) AS p99_s
FROM e WHERE latency_s IS NOT NULL GROUP BY endpoint
"""


def latency_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request latency per endpoint."""
    return ev.latency_percentiles_approx(_events(spark, base))


def sliding_recommendation_rate(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations per second per endpoint over the last 5 minutes, renewed every 15 seconds."""
    return ev.sliding_recommendation_rate(read_table(spark, base, "api_events"))


SLIDING_RECOMMENDATION_RATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, endpoint, ts FROM api_events WHERE kind = 'recommendation'),
w AS (SELECT endpoint, unnest(generate_series(1, 20)) + CAST(floor(epoch(ts) / 15) AS BIGINT) AS e15 FROM e)
SELECT endpoint, to_timestamp(e15 * 15 - 300) AS window_start, to_timestamp(e15 * 15) AS window_end,
       count(*) AS events, count(*) / 300.0 AS rate_per_s
FROM w GROUP BY endpoint, e15
"""


def run_latency_rollup(spark: SparkSession, base: str, root: str) -> str:
    """Publish the hourly latency summaries of all endpoints; returns their path."""
    return publish_table(ev.hourly_latency(read_table(spark, base, "api_events")), root)


def latency_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Request latency percentiles per endpoint for every day and for the whole time, from stored hourly summaries."""
    hours = spark.read.parquet(run_latency_rollup(spark, base, work_path(spark, "latency-summaries")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int")).cast("string")
    return ev.latency_over(hours, day).unionByName(ev.latency_over(hours, F.lit("all")))
