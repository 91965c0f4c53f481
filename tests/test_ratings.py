"""Ratings and accounts jobs against SQL, brute force and laws."""

from datetime import datetime
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ratings as rt
from shelfwise.plans import ratings as P
from tests.conftest import assert_same_rows

CASES = [
    (P.heavy_raters, P.HEAVY_RATERS_SQL),
    (P.purge_heavy_raters, P.PURGE_HEAVY_RATERS_SQL),
    (P.insert_accounts, P.INSERT_ACCOUNTS_SQL),
    (P.account_exists_flags, P.ACCOUNT_EXISTS_FLAGS_SQL),
    (P.unrated_products, P.UNRATED_PRODUCTS_SQL),
    (P.user_history, P.USER_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ratings_job_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ratings_job_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def _brute_insert(stored, requests, mode):
    """Apply requests one at a time, the direct way."""
    taken = {(u, p) for u, p in stored if p is not None}
    items = {}
    for rid, user, prod, rating, fav, ts in requests:
        if prod is None:
            continue
        key = (rid, user, prod)
        cand = (ts, rating, fav)
        if key not in items or cand < items[key]:
            items[key] = cand
    by_req = {}
    for (rid, user, prod), (ts, rating, fav) in items.items():
        by_req.setdefault(rid, []).append((user, prod, rating, fav, ts))
    order = sorted(by_req, key=lambda r: (min(i[4] for i in by_req[r]), r))
    out = set()
    for rid in order:
        its = by_req[rid]
        clash = [(u, p) in taken for u, p, *_ in its]
        if mode == "reject" and any(clash):
            continue
        for (u, p, rating, fav, _), c in zip(its, clash):
            if not c:
                taken.add((u, p))
                out.add((rid, u, p, rating, fav))
    return out


@pytest.mark.parametrize("mode", ["reject", "skip"])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_insert_ratings_matches_sequential_rule(spark, mode, where):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    requests = spark.read.parquet(f"{folder}/rating_requests.parquet")
    got = rt.insert_ratings(ratings, requests, mode).collect()
    expect = _brute_insert([(r[0], r[1]) for r in ratings.select("user_id", "parent_asin")
                            .collect()],
                           [tuple(r) for r in requests.select(
                               "request_id", "user_id", "parent_asin", "rating", "favorite",
                               "submitted_at").collect()], mode)
    assert {tuple(r)[:5] for r in got} == expect
    ids = [r["review_id"] for r in got]
    top = ratings.agg(F.max("review_id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top


def test_chained_requests_resolve_in_order(spark):
    stored = spark.createDataFrame([(1, "u", "P0", 5.0, False)],
                                   "review_id long, user_id string, parent_asin string, "
                                   "rating double, favorite boolean")
    rows = [(10, "u", "P1", 1.0, False, "2026-01-01 00:00:00"),
            (11, "u", "P1", 2.0, False, "2026-01-01 00:01:00"),   # refused by 10
            (11, "u", "P2", 2.0, False, "2026-01-01 00:01:00"),
            (12, "u", "P2", 3.0, True, "2026-01-01 00:02:00"),    # allowed: 11 refused
            (13, "u", "P0", 3.0, True, "2026-01-01 00:03:00"),    # stored clash
            (13, "u", "P3", 3.0, True, "2026-01-01 00:03:00"),
            (14, "u", "P3", 3.0, True, "2026-01-01 00:04:00"),    # allowed: 13 refused
            (14, "u", "P3", 1.0, True, "2026-01-01 00:04:00"),    # repeat inside a request
            (15, "u", None, 3.0, True, "2026-01-01 00:05:00")]
    requests = spark.createDataFrame(rows, "request_id long, user_id string, parent_asin "
                                     "string, rating double, favorite boolean, submitted_at "
                                     "string").withColumn("submitted_at",
                                                          F.to_timestamp("submitted_at"))
    got = {(r[0], r[2], r[3]) for r in rt.insert_ratings(stored, requests, "reject").collect()}
    assert got == {(10, "P1", 1.0), (12, "P2", 3.0), (14, "P3", 1.0)}


def test_skip_items_match_sql(spark, base):
    got = P.insert_ratings_skip(spark, base).drop("review_id")
    assert_same_rows(got, base, P.INSERT_RATINGS_SKIP_ITEMS_SQL)


def test_sample_history_laws(spark, base):
    hist = {r[0]: r for r in P.user_history(spark, base).select("review_id", "user_id",
                                                                "rating").collect()}
    sample = P.sample_history(spark, base).collect()
    assert sample == P.sample_history(spark, base).collect()
    per_user = {}
    for r in sample:
        assert hist[r["review_id"]][1] == r["user_id"]
        per_user.setdefault(r["user_id"], []).append((r["rank"], r["rating"]))
    sizes = {}
    for rid, user, _ in hist.values():
        sizes[user] = sizes.get(user, 0) + 1
    for user, rows in per_user.items():
        rows.sort()
        assert len(rows) == min(10, sizes[user])
        vals = [v for _, v in rows]
        nn = [v for v in vals if v is not None]
        assert nn == sorted(nn, reverse=True) and vals[:len(nn)] == nn


def test_pair_submitted_many_times_is_decided_in_few_rounds(spark, monkeypatch):
    requests = spark.createDataFrame([(i, "u", "p", 1.0, None, datetime(2024, 1, 1, 0, i)) for i in range(50)],
                                     "request_id long, user_id string, parent_asin string, rating double, "
                                     "favorite boolean, submitted_at timestamp")
    ratings = spark.createDataFrame([], "review_id long, user_id string, parent_asin string, rating double, favorite boolean")
    saved = []
    monkeypatch.setattr(rt, "reliable_checkpoint", lambda df, save=rt.reliable_checkpoint: saved.append(1) or save(df))
    assert [r.request_id for r in rt.insert_ratings(ratings, requests, "reject").collect()] == [0]
    assert len(saved) <= 8
