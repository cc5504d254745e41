"""The estimating queries against exact answers computed in DuckDB."""

import math
import os

import pytest

from compare import duckdb_rows
from powertrail.plans import reports
from powertrail.plans.sessions import SESSION_CTES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_devices_per_city_day_within_error(spark, tables):
    exact = {(c, d): n for c, d, n in duckdb_rows(
        f"WITH {SESSION_CTES} SELECT city, substr(start_time, 1, 10), count(DISTINCT device_id) "
        "FROM sessions_v2 GROUP BY ALL", tables)}
    got = {(r.city, r.day): r.n_devices_est
           for r in reports.approx_devices_per_city_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n), k


def test_duration_quantiles_within_rank_error(spark, tables):
    values = {}
    for p, d in duckdb_rows(f"WITH {SESSION_CTES} SELECT province, "
                            "date_diff('minute', start_ts, end_ts) FROM durations "
                            "WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL", tables):
        values.setdefault(p, []).append(d)
    got = {r.province: r for r in reports.approx_duration_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for p, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[p].n == n
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (p, q, v)


def test_top_cities_within_error(spark, tables):
    exact = dict(duckdb_rows(f"WITH {SESSION_CTES} SELECT city, count(*) FROM sessions_v2 "
                             "WHERE city IS NOT NULL GROUP BY city", tables))
    total = sum(exact.values())
    got = {r.city: r.n_sessions_est for r in reports.approx_top_cities(spark, tables).collect()}
    assert len(got) <= 10
    for c, n in got.items():
        assert abs(n - exact[c]) <= 0.01 * total
    counts = sorted(exact.values(), reverse=True)
    if len(counts) <= 10:
        assert set(got) == set(exact)
    else:
        tenth = counts[9]
        for c, n in exact.items():
            if n > tenth + 0.02 * total:
                assert c in got


def test_usage_segments_cover_every_device_once(spark, tables):
    seg = reports.device_usage_segments(spark, tables).collect()
    devices = [r.device_id for r in seg]
    assert len(devices) == len(set(devices))
    exact = duckdb_rows(f"WITH {SESSION_CTES} SELECT count(DISTINCT coalesce(device_id, '<null>')) "
                        "FROM sessions_v2", tables)[0][0]
    assert len(devices) == exact
    assert {r.segment.split("_")[0] for r in seg} <= {"light", "regular", "heavy"}
