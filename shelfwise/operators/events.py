"""Service-metric analytics over event rows.

Each metric the services export (request counter, recommendation counter,
error counter, latency histograms) is a query over ``api_events``.
Re-delivered events carry the same ``event_id`` and are counted once.
Counts use partial (map-side) aggregation, so a hot endpoint does not
overload one task; exact percentiles use range-partitioned positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import histogram_quantile
from .positions import with_positions

# Latency histogram bucket upper bounds in seconds (+Inf is implied last).
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0,
                   2.5, 5.0, 7.5, 10.0]
WINDOW = "5 minutes"
WINDOW_SECONDS = 300


def events_once(events: DataFrame, kinds: list[str] | None, columns: list[str]) -> DataFrame:
    """Events of ``kinds`` with re-deliveries removed, projected to ``columns``.

    Re-delivered events are identical rows sharing one ``event_id``, so the
    dedupe shuffle is keyed by ``event_id`` alone and spreads evenly.
    """
    df = events
    if kinds is not None:
        df = df.filter(F.col("kind").isin(*kinds))
    keep = ["event_id"] + [c for c in columns if c != "event_id"]
    return df.select(*keep).dropDuplicates(["event_id"])


def request_events(events: DataFrame) -> DataFrame:
    """One row per distinct request event: ts, method, endpoint, status, latency as stored."""
    return events_once(events, ["request"],
                       ["ts", "method", "endpoint", "status", "latency_s"])


def kind_totals(events: DataFrame, kind: str, by: list[str], name: str) -> DataFrame:
    """Count distinct events of ``kind`` per ``by`` columns; null labels are a group."""
    df = events_once(events, [kind], by)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def error_rate(events: DataFrame, by: list = ("endpoint",)) -> DataFrame:
    """Recommendation errors over recommendations generated, in percent, per ``by``.

    Null when no recommendation was generated (errors over all requests is
    a different, wrong, figure).
    """
    by = list(by)
    cols = [c for c in by if isinstance(c, str)]
    df = events_once(events, ["error", "recommendation"], ["kind", *cols, "ts"])
    out = df.groupBy(*by).agg(
        F.sum(F.when(F.col("kind") == "error", 1).otherwise(0)).cast("long").alias("errors"),
        F.sum(F.when(F.col("kind") == "recommendation", 1).otherwise(0)).cast("long")
        .alias("recommendations"))
    return out.withColumn("error_percent",
                          F.try_divide(F.col("errors") * F.lit(100.0), F.col("recommendations")))


def windowed(ts: str = "ts"):
    """5-minute tumbling window of ``ts``, aligned to whole 5 minutes since the epoch."""
    return F.window(F.col(ts), WINDOW)


def recommendation_rate(events: DataFrame) -> DataFrame:
    """Recommendations per second per endpoint and 5-minute window."""
    df = events_once(events, ["recommendation"], ["endpoint", "ts"])
    out = df.groupBy("endpoint", windowed().alias("w")).agg(F.count(F.lit(1)).alias("events"))
    return out.select("endpoint", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "events",
                      (F.col("events") / F.lit(float(WINDOW_SECONDS))).alias("rate_per_s"))


def bucket_counts(latency: str = "latency_s") -> list:
    """Cumulative histogram bucket counts as aggregate expressions (+Inf last)."""
    aggs = [F.sum(F.when(F.col(latency) <= F.lit(b), 1).otherwise(0)).alias(f"_le{i}")
            for i, b in enumerate(LATENCY_BUCKETS)]
    aggs.append(F.count(F.col(latency)).alias("_le_inf"))
    return aggs


def p90_from_buckets() -> F.Column:
    names = [f"_le{i}" for i in range(len(LATENCY_BUCKETS))] + ["_le_inf"]
    return histogram_quantile([F.col(n) for n in names], LATENCY_BUCKETS, 0.9,
                              LATENCY_BUCKETS[-1])


def latency_p90(events: DataFrame, kind: str, labels: list[str]) -> DataFrame:
    """Histogram-interpolated 90th-percentile latency per labels and 5-minute window.

    One aggregation builds all bucket counts at once; the quantile is then a
    column expression over them.
    """
    df = events_once(events, [kind], [*labels, "ts", "latency_s"])
    df = df.filter(F.col("latency_s").isNotNull())
    agg = df.groupBy(*labels, windowed().alias("w")).agg(*bucket_counts())
    return agg.select(*labels, F.col("w.start").alias("window_start"),
                      F.col("_le_inf").alias("observations"),
                      p90_from_buckets().alias("p90_s"))


PERCENTILES = [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of request latency per endpoint.

    Linear interpolation between closest ranks: x_f + (q(n-1) - f)(x_{f+1} - x_f).
    Rows get exact positions within their endpoint through a range-partitioned
    sort, so no endpoint is gathered into one task.
    """
    df = events_once(events, ["request"], ["endpoint", "latency_s"])
    df = df.filter(F.col("latency_s").isNotNull())
    ranked = with_positions(df, ["latency_s", "event_id"], ["endpoint"])
    sizes = ranked.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    wanted = []
    for q, name in PERCENTILES:
        h = F.lit(q) * (F.col("requests") - 1)
        f = F.floor(h)
        wanted.append(F.struct(F.lit(name).alias("name"), f.cast("long").alias("f"),
                               (h - f).alias("frac")))
    targets = sizes.select("endpoint", "requests", F.explode(F.array(*wanted)).alias("t"))
    targets = targets.select("endpoint", "requests", "t.name", "t.f", "t.frac")
    # each target rank f needs the rows at positions f and f+1 of its endpoint
    pairs = targets.select("*", F.explode(F.array(F.col("f"), F.col("f") + 1)).alias("_at"))
    rows = ranked.select(F.col("endpoint").alias("_e"), "pos", "latency_s")
    hits = pairs.join(rows, on=(pairs["endpoint"].eqNullSafe(rows["_e"])
                                & (pairs["_at"] == rows["pos"])), how="inner")
    per = hits.groupBy("endpoint", "requests", "name", "frac").agg(
        F.min_by("latency_s", "pos").alias("lo"), F.max_by("latency_s", "pos").alias("hi"))
    per = per.withColumn("value", F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
    out = per.groupBy("endpoint", "requests").pivot("name", [n for _, n in PERCENTILES]).agg(
        F.first("value"))
    return out.select("endpoint", "requests", *[n for _, n in PERCENTILES])


def latency_percentiles_approx(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per endpoint, rank error <= 1/accuracy.

    Uses mergeable quantile summaries, so it aggregates map-side and holds a
    bounded sketch per endpoint however large the endpoint is.
    """
    df = events_once(events, ["request"], ["endpoint", "latency_s"])
    df = df.filter(F.col("latency_s").isNotNull())
    qs = F.percentile_approx("latency_s", [q for q, _ in PERCENTILES], accuracy)
    out = df.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), qs.alias("_q"))
    return out.select("endpoint", "requests",
                      *[F.col("_q")[i].alias(n) for i, (_, n) in enumerate(PERCENTILES)])


def sliding_recommendation_rate(events: DataFrame, slide: int = 15) -> DataFrame:
    """Recommendations per second over the last 5 minutes, for every ``slide`` seconds.

    Events are first counted in slots of ``slide`` seconds. Each slot's count, not each event, is then added to the windows that it lies in.
    """
    df = events_once(events, ["recommendation"], ["endpoint", "ts"])
    slot = F.floor(F.unix_micros("ts") / (slide * 1_000_000)).alias("slot")
    counts = df.groupBy("endpoint", slot).agg(F.count("*").alias("n"))
    ends = F.sequence(F.col("slot") + 1, F.col("slot") + WINDOW_SECONDS // slide)
    sums = counts.select("endpoint", "n", F.explode(ends).alias("end")).groupBy("endpoint", "end").agg(F.sum("n").alias("events"))
    return sums.select("endpoint", F.timestamp_seconds(F.col("end") * slide - WINDOW_SECONDS).alias("window_start"),
                       F.timestamp_seconds(F.col("end") * slide).alias("window_end"), "events",
                       (F.col("events") / F.lit(float(WINDOW_SECONDS))).alias("rate_per_s"))


#: Size parameter of the latency sketches: ranks are right to about 0.1% of the observations.
SKETCH_K = 3000


def hourly_latency(events: DataFrame) -> DataFrame:
    """One mergeable summary of request latency per endpoint and UTC hour: endpoint, hour, requests and sketch."""
    df = events_once(events, ["request"], ["endpoint", "ts", "latency_s"]).where("latency_s is not null")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600).alias("hour")
    return df.groupBy("endpoint", hour).agg(F.count("*").alias("requests"), F.kll_sketch_agg_double("latency_s", SKETCH_K).alias("sketch"))


def latency_over(summaries: DataFrame, period: F.Column) -> DataFrame:
    """Latency percentiles per endpoint and ``period`` (an expression over ``hour``), from ``hourly_latency`` alone."""
    merged = summaries.groupBy("endpoint", period.alias("period")).agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("_sketch"))
    return merged.select("endpoint", "period", "requests",
                         *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for q, name in PERCENTILES])
