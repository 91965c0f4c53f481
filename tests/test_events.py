"""Event reports against their SQL statements, plus percentile laws."""

import pytest

from shelfwise.plans import events as P
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (P.request_events, P.REQUEST_EVENTS_SQL),
    (P.request_totals, P.REQUEST_TOTALS_SQL),
    (P.recommendation_totals, P.RECOMMENDATION_TOTALS_SQL),
    (P.error_totals, P.ERROR_TOTALS_SQL),
    (P.error_rate_percent, P.ERROR_RATE_PERCENT_SQL),
    (P.recommendation_rate_5m, P.RECOMMENDATION_RATE_5M_SQL),
    (P.db_query_latency_p90, P.DB_QUERY_LATENCY_P90_SQL),
    (P.model_call_latency_p90, P.MODEL_CALL_LATENCY_P90_SQL),
    (P.request_latency_p90, P.REQUEST_LATENCY_P90_SQL),
    (P.latency_percentiles, P.LATENCY_PERCENTILES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_event_report_matches_sql(spark, base, fn, sql):
    assert_same_rows(fn(spark, base), base, sql)


@pytest.mark.parametrize("fn,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_event_report_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_approx_percentiles_within_rank_error(spark, base):
    got = {r["endpoint"]: r for r in P.latency_percentiles_approx(spark, base).collect()}
    _, rows = duck_rows(base, """
        WITH e AS (SELECT DISTINCT ON (event_id) * FROM api_events WHERE kind = 'request')
        SELECT endpoint, list(latency_s ORDER BY latency_s) FROM e
        WHERE latency_s IS NOT NULL GROUP BY endpoint""")
    for endpoint, values in rows:
        r = got[endpoint]
        n = len(values)
        assert r["requests"] == n
        for q, name in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (endpoint, name)
