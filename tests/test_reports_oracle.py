"""Punctuality reports against independent DuckDB statements, and the approximate reports
against exact answers within their stated error."""

from __future__ import annotations

import pytest

from railpulse import queries
from railpulse.operators.sqlfiles import duckdb_statement
from tests.compare import duck_rows

REPORTS = [
    "delay_rate",
    "delay_rate_by_date",
    "delay_rate_by_weekday",
    "train_punctuality",
    "worst_routes",
    "station_delays",
    "hourly_delay_profile",
    "delay_distribution",
    "segment_delay_gained",
    "worst_segments",
    "terminus_punctuality",
    "origin_departure_delays",
    "dwell_times",
    "trip_travel_times",
]


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    """The value's 1-based rank lies within q*n +- 0.01*n, widened to the nearest whole ranks
    (for small groups no whole rank may lie inside the exact band)."""
    import math

    n = len(values)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    return any(lo <= r <= hi for r in ranks)


def test_station_quantiles_within_rank_error(spark, sf_medium):
    got = {r.station_code: r for r in queries.approx_station_delay_quantiles(spark, sf_medium).collect()}
    _, rows = duck_rows(
        sf_medium,
        duckdb_statement("stop_delay_series").replace(
            "FROM series", "FROM series WHERE delay_minutes IS NOT NULL"
        ),
    )
    groups: dict[str, list[float]] = {}
    for r in rows:
        groups.setdefault(r[3], []).append(r[9])
    assert set(got) == set(groups)
    for code, values in groups.items():
        row = got[code]
        assert row.n == len(values)
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert _rank_ok(values, q, v), (code, q, v)


def test_route_quantiles_within_rank_error(spark, sf_medium):
    trips = queries.trip_delays(spark, sf_medium).collect()
    groups: dict[tuple, list[float]] = {}
    for t in trips:
        groups.setdefault((t.departing_location, t.final_arrival_destination), []).append(
            t.delay_minutes
        )
    got = queries.approx_route_delay_quantiles(spark, sf_medium).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row.departing_location, row.final_arrival_destination)]
        assert row.n == len(values)
        assert _rank_ok(values, 0.5, row.p50) and _rank_ok(values, 0.9, row.p90)


def test_distinct_trips_per_day_exact_when_small(spark, sf_medium):
    got = {r.train_instance_date: r for r in queries.approx_distinct_trips_per_day(spark, sf_medium).collect()}
    _, rows = duck_rows(
        sf_medium,
        """
        SELECT CAST(strptime(instance, '%Y-%m-%d') AS DATE) AS d, count(DISTINCT train_id), count(*)
        FROM snapshot_records
        WHERE regexp_full_match(instance, '\\d{4}-\\d{2}-\\d{2}')
          AND try_strptime(instance, '%Y-%m-%d') IS NOT NULL
          AND regexp_full_match(array_to_string(string_split(collected_at, '_')[1:3], '_'),
                                '\\d{4}-\\d{2}-\\d{2}_\\d{2}_\\d{2}')
          AND try_strptime(array_to_string(string_split(collected_at, '_')[1:3], '_'),
                           '%Y-%m-%d_%H_%M') IS NOT NULL
        GROUP BY 1
        """,
    )
    assert len(got) == len(rows)
    for d, exact, n in rows:
        r = got[d]
        assert r.n_rows == n
        if exact < 100:
            assert r.approx_trips == exact
        else:
            assert abs(r.approx_trips - exact) <= 0.05 * exact
