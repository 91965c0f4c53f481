"""Small hand-made rows for column functions and model edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.columns import emoji_segments, url_extension
from shelfwise.operators import events as ev
from shelfwise.operators import recommend as rec


def test_emoji_segments(spark):
    rows = [("a", "🎲 Roll it! 🧩🎉 Puzzles too."), ("b", "No emoji here."),
            ("c", "Intro. 👩‍🔬 Science ♀️ fun"), ("d", "   "), ("e", None)]
    df = spark.createDataFrame(rows, "id string, s string")
    got = {r[0]: r[1] for r in df.select("id", emoji_segments("s").alias("x")).collect()}
    assert got["a"] == ["🎲 Roll it!", "🧩🎉 Puzzles too."]
    assert got["b"] == ["No emoji here."]
    assert got["c"] == ["Intro.", "👩‍🔬 Science", "️ fun"]
    assert got["d"] == [] and got["e"] is None


def test_url_extension(spark):
    rows = [("https://x.org/a/b.JPG?x=1#f",), ("https://x.org/a/.hidden",), ("http://x.org/",),
            ("https://x.org/a/b.c.webp",), ("https://x.org/file.",)]
    df = spark.createDataFrame(rows, "u string")
    got = [r[0] for r in df.select(url_extension("u")).collect()]
    assert got == [".JPG", ".png", ".png", ".webp", "."]


def test_p90_in_inf_bucket_and_single_window(spark):
    base = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base, "db_query", "/e", "select", 12.0 + i) for i in range(5)]
    rows += [(10, base, "db_query", "/e", "insert", 0.004), (11, base, "db_query", "/e", "insert", None)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp, kind string, endpoint string, "
                                   "query_type string, latency_s double")
    out = {r["query_type"]: (r["observations"], r["p90_s"])
           for r in ev.latency_p90(events, "db_query", ["endpoint", "query_type"]).collect()}
    assert out["select"] == (5, 10.0)
    # one observation of 0.004 s: rank 0.9 in the first bucket (0, 0.005]
    assert out["insert"][0] == 1 and abs(out["insert"][1] - 0.0045) < 1e-12


def test_reranked_with_one_recommendation_keeps_nothing(spark):
    items = spark.createDataFrame([(f"p{i}", [1.0, float(i)]) for i in range(6)],
                                  "id string, vec array<double>")
    ratings = spark.createDataFrame([(1, "u", "p0", 4.0, True)],
                                    "review_id long, user_id string, parent_asin string, "
                                    "rating double, favorite boolean")
    assert rec.recommend_reranked(items, ratings, n=1).count() == 0
    assert rec.recommend_reranked(items, ratings, n=2).count() == 1
