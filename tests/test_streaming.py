"""Streaming jobs equal their batch forms, also across a restart."""

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.operators import ratings as rt
from shelfwise.operators.recommend import recent_ratings
from shelfwise.streaming import metrics as sm
from shelfwise.streaming import ratings as sr
from shelfwise.streaming import recent


def _write_files(df, folder, files):
    """Write ``df`` in row order as ``files`` files with increasing file times."""
    n = df.count()
    tmp = tempfile.mkdtemp(prefix="split-")
    df.coalesce(1).write.option("maxRecordsPerFile", -(-n // files)).mode("overwrite") \
        .parquet(tmp)
    parts = sorted(glob.glob(os.path.join(tmp, "part-*.parquet")))
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 100
    for i, p in enumerate(parts):
        dest = os.path.join(folder, f"f{i:03d}-{os.path.basename(p)}")
        os.link(p, dest)
        os.utime(dest, (start + i, start + i))
    return [os.path.join(folder, os.path.basename(p)) for p in parts]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.mark.parametrize("overlapping", [False, True])
def test_window_streams_equal_batch_on_closed_windows(spark, base, overlapping):
    events = spark.read.parquet(f"{base.replace('sf0.01', 'sf0.001') if overlapping else base}/api_events.parquet")
    src = tempfile.mkdtemp(prefix="events-")
    # overlapping: each file spans the whole time, in time order
    _write_files(events.orderBy(F.pmod("event_id", F.lit(4)), "ts") if overlapping else events, src, 4)
    edge = events.agg(F.max("ts")).first()[0]
    cases = [(sm.recommendation_rate_stream, ev.recommendation_rate(events),
              ["endpoint", "window_start", "events"]),
             (sm.error_rate_stream, ev.error_rate(events, ["endpoint", ev.windowed().alias("w")])
              .select("endpoint", F.col("w.start").alias("window_start"), "errors",
                      "recommendations"),
              ["endpoint", "window_start", "errors", "recommendations"]),
             (sm.db_query_p90_stream, ev.latency_p90(events, "db_query",
                                                     ["endpoint", "query_type"]),
              ["endpoint", "query_type", "window_start", "observations", "p90_s"]),
             (sm.model_call_p90_stream, ev.latency_p90(events, "model_call", ["model_endpoint"]),
              ["model_endpoint", "window_start", "observations", "p90_s"])]
    for build, batch, cols in cases:
        out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
        got = sm.run_closed_windows(sm.event_stream(spark, src), build, out, ckpt)
        closed = batch.filter(F.col("window_start") + F.expr("INTERVAL 5 MINUTES")
                              <= F.lit(edge) - F.expr("INTERVAL 2 HOURS"))
        assert _rows(got, cols) == _rows(closed, cols)


def test_totals_stream_survives_restart(spark, base):
    events = spark.read.parquet(f"{base}/api_events.parquet")
    staging = tempfile.mkdtemp(prefix="stage-")
    _write_files(events, staging, 6)
    files = sorted(glob.glob(os.path.join(staging, "f*")))
    src = tempfile.mkdtemp(prefix="events-")
    out, ckpt = tempfile.mkdtemp(prefix="tot-"), tempfile.mkdtemp(prefix="ckpt-")
    for f in files[:3]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    sm.run_running_totals(sm.request_totals_stream(sm.event_stream(spark, src)), out, ckpt)
    later = time.time() + 10
    for i, f in enumerate(files[3:]):
        dest = os.path.join(src, os.path.basename(f))
        os.link(f, dest)
        os.utime(dest, (later + i, later + i))
    sm.run_running_totals(sm.request_totals_stream(sm.event_stream(spark, src)), out, ckpt)
    got = sm.current_totals(spark, out, ["endpoint", "status"])
    expect = ev.kind_totals(events, "request", ["endpoint", "status"], "requests")
    cols = ["endpoint", "status", "requests"]
    assert _rows(got.fillna("~"), cols) == _rows(expect.fillna("~"), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_stream_equals_batch_insert_across_restarts(spark, base, folder):
    base = base.replace("sf0.01", folder)
    ratings = spark.read.parquet(f"{base}/ratings.parquet")
    requests = spark.read.parquet(f"{base}/rating_requests.parquet")
    staging, src = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="requests-")
    _write_files(requests, staging, 6)
    root, ckpt = tempfile.mkdtemp(prefix="ingest-"), tempfile.mkdtemp(prefix="ckpt-")
    files = sorted(glob.glob(os.path.join(staging, "f*")))
    for part in (files[:3], files[3:], []):  # the last run finds nothing new
        for i, f in enumerate(part):
            dest = os.path.join(src, os.path.basename(f))
            os.link(f, dest)
            os.utime(dest, (time.time() + i, time.time() + i))
        got = sr.run_rating_ingest(spark, sr.rating_request_stream(spark, src), ratings, root, ckpt)
    expect = rt.insert_ratings(ratings, requests, "reject")
    cols = ["request_id", "user_id", "parent_asin", "rating", "favorite"]
    assert sorted(_rows(got, cols), key=str) == sorted(_rows(expect, cols), key=str)
    ids = [r[0] for r in got.select("review_id").collect()]
    assert len(ids) == len(set(ids))


def _add(files, src):
    """Link files into a stream's folder, each newer than the last."""
    start = time.time() + 5 * len(os.listdir(src))
    for i, f in enumerate(files):
        dest = os.path.join(src, os.path.basename(f))
        os.link(f, dest)
        os.utime(dest, (start + i, start + i))


def test_closed_windows_are_appended_once(spark, base, monkeypatch):
    events = spark.read.parquet(f"{base}/api_events.parquet")
    staging, src = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="events-")
    _write_files(events, staging, 6)
    files = sorted(glob.glob(os.path.join(staging, "f*")))
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    _add(files[:2], src)
    plain, waiting = sm.run_running_totals, [files[2:4]]

    def with_arrival(stream, root, checkpoint):  # files arrive between the two reads of the source
        plain(stream, root, checkpoint)
        if waiting:
            _add(waiting.pop(), src)

    monkeypatch.setattr(sm, "run_running_totals", with_arrival)

    def run():
        return {(r.endpoint, r.window_start): r.events for r in sm.run_closed_windows(
            sm.event_stream(spark, src), sm.recommendation_rate_stream, out, ckpt).collect()}

    first = run()
    _add(files[4:], src)
    last = run()
    assert first.items() <= last.items() and len(first) < len(last)
    edge = F.lit(events.agg(F.max("ts")).first()[0]) - F.expr("INTERVAL 2 HOURS")
    batch = ev.recommendation_rate(events).where(F.col("window_end") <= edge)
    assert last == {(r.endpoint, r.window_start): r.events for r in batch.collect()}
    sink = sm.run_closed_windows(sm.event_stream(spark, src), sm.recommendation_rate_stream, out, ckpt)
    assert sink.count() == len(last)  # a run without news appends nothing


def test_recent_ratings_stream_equals_batch_across_restarts(spark, base, odd):
    for folder in (base, odd):
        ratings = spark.read.parquet(f"{folder}/ratings.parquet")
        staging, src = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="ratings-")
        again = ratings.unionByName(ratings.where("review_id % 5 = 0")).orderBy(F.xxhash64("review_id", "rating"))
        _write_files(again, staging, 4)
        files = sorted(glob.glob(os.path.join(staging, "f*")))
        out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
        for part in (files[:2], files[2:], []):
            _add(part, src)
            found = recent.run_recent_ratings(recent.rating_stream(spark, src), out, ckpt)
        columns = ["user_id", "rank", "review_id", "parent_asin", "rating", "favorite"]
        assert _rows(found, columns) == _rows(recent_ratings(ratings), columns)
