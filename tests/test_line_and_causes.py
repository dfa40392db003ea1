"""Jobs that follow trains along their line, through time and through each other's delays, compared
with independent statements or with plain versions that hold everything in memory."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse import queries
from railpulse.operators import marts, periods, reports, restatements, stop_order, summaries
from railpulse.operators.observations import stop_observations
from railpulse.operators.sqlfiles import duckdb_statement
from railpulse.session import scratch_path
from railpulse.sources.snapshots import read_snapshot_records
from railpulse.sources.warehouse import Warehouse
from tests.compare import duck_rows


def regional(data_dir: str, statement: str) -> list[dict]:
    sql = duckdb_statement(statement).replace("snapshot_records", "regional_records")
    columns, rows = duck_rows(data_dir, sql)
    return [dict(zip(columns, r)) for r in rows]


# --- one stop order per train ----------------------------------------------------------------


def plain_order(trips: list[list[str]]) -> list[tuple[str, bool]]:
    codes = sorted({c for t in trips for c in t})
    ahead = {(a, b) for t in trips for i, a in enumerate(t) for b in t[i + 1 :]}
    for via in codes:
        ahead |= {(a, b) for a in codes for b in codes if (a, via) in ahead and (via, b) in ahead}
    blocks = {tuple(sorted({a} | {b for b in codes if (a, b) in ahead and (b, a) in ahead})) for a in codes}
    order = []
    while blocks:
        free = [b for b in blocks if not any((o, c) in ahead for other in blocks - {b} for o in other for c in b)]
        blocks.remove(chosen := min(free))
        order += [(c, len(chosen) > 1) for c in chosen]
    return order


def test_merged_orders_equal_those_from_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(200):
        trips = [[chr(97 + c) for c in rng.permutation(9)[: rng.integers(1, 5)]] for _ in range(rng.integers(1, 6))]
        pairs = {(a, b) for t in trips for a, b in zip(t, t[1:])}
        blocks = stop_order.merge_orders(sorted({c for t in trips for c in t}), sorted(pairs))
        assert [(c, len(b) > 1) for b in blocks for c in b] == plain_order(trips)


# --- causes of delays -------------------------------------------------------------------------


def test_first_causes(spark, sf_medium):
    series = regional(sf_medium, "stop_delay_series")
    key = lambda s: (s["train_id"], s["train_instance_date"], s["stop_number"])
    late = {key(s): s for s in series if s["delay_minutes"] is not None and s["delay_minutes"] > 5}
    trips = defaultdict(list)
    for s in sorted(series, key=key):
        trips[key(s)[:2]].append(s)
    cause = {}
    for rows in trips.values():
        for before, s in zip([None, *rows], rows):
            if key(s) not in late or before is None:
                continue
            if key(before) in late:
                cause[key(s)] = key(before), 0
            elif before["departure_scheduled"] and before["departure_estimated"]:
                met = [
                    o for k, o in late.items()
                    if o["station_code"] == before["station_code"] and k[:2] != key(s)[:2]
                    and before["departure_scheduled"] < o["arrival_eta"] <= before["departure_estimated"]
                ]
                if met:
                    latest = max(o["arrival_eta"] for o in met)
                    cause[key(s)] = min(key(o) for o in met if o["arrival_eta"] == latest), 1
    want = set()
    for start in late:
        at, handovers, seen = start, 0, set()
        while at in cause and at not in seen:
            seen.add(at)
            at, step = cause[at]
            handovers += step
        want.add((*start, *((None,) * 4 if at in seen else (*at, handovers))))
    got = {tuple(r) for r in queries.delay_first_causes(spark, sf_medium).collect()}
    assert got == want and any(w[-1] for w in want)


def test_delays_that_cause_each_other_have_no_first_cause(spark):
    # Made up for the test: two trains that each waited for the other, a third one behind them, and a loner.
    at = lambda minute: dt.datetime(2024, 3, 1, 8) + dt.timedelta(minutes=minute)
    day = dt.date(2024, 3, 1)
    rows = [
        ("A", day, 1, "X", None, at(0), at(50), None), ("A", day, 2, "Y", at(40), at(60), at(61), 30.0),
        ("B", day, 1, "Y", None, at(0), at(50), None), ("B", day, 2, "X", at(40), at(60), at(61), 30.0),
        ("A", day, 3, "Z", at(90), at(95), at(96), 30.0), ("C", day, 7, "Z", at(20), at(20), at(25), 9.0),
    ]
    names = "train_id string, train_instance_date date, stop_number int, station_code string, arrival_eta timestamp, "
    df = spark.createDataFrame(rows, names + "departure_scheduled timestamp, departure_estimated timestamp, delay_minutes double")
    from railpulse.operators.causes import first_causes

    got = {(r.train_id, r.stop_number): (r.cause_train_id, r.n_handovers) for r in first_causes(df).collect()}
    assert got == {("A", 2): (None, None), ("B", 2): (None, None), ("A", 3): (None, None), ("C", 7): ("C", 0)}


# --- quantiles from stored summaries ----------------------------------------------------------


def test_rolling_quantiles_within_one_percent(spark, sf_medium):
    values = defaultdict(list)
    for s in regional(sf_medium, "stop_delay_series"):
        if s["delay_minutes"] is not None:
            values[s["station_code"], s["train_instance_date"]].append(s["delay_minutes"])
    got = {(r.station_code, r.train_instance_date): r for r in queries.rolling_station_delay_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(values)
    for (code, day), row in got.items():
        group = sorted(v for back in range(7) for v in values.get((code, day - dt.timedelta(days=back)), []))
        assert_quantiles(row, group)


def assert_quantiles(row, group: list[float]) -> None:
    n = len(group)
    assert row.n == n
    for q, found in ((0.5, row.p50), (0.9, row.p90)):
        low, high = max(1, math.floor(q * n - 0.01 * n)), min(n, math.ceil(q * n + 0.01 * n))
        assert found in group[low - 1 : high]


def test_new_arrivals_change_only_their_own_date(spark):
    # Made up for the test: 30,000 arrivals a day at one station.
    def series(day: int, shift: int):
        delay = (F.col("id") * 7919 % 30_011 + shift).cast("double")
        date = F.lit(dt.date(2024, 3, day))
        return spark.range(30_000).select(date.alias("train_instance_date"), F.lit("X").alias("station_code"), delay.alias("delay_minutes"))

    wh = Warehouse(spark, scratch_path(spark, "test-summaries"))
    summaries.store_summaries(wh, series(1, 0).unionByName(series(2, 50_000)))
    first = {r.train_instance_date: r for r in wh.read("marts", summaries.TABLE).collect()}
    summaries.store_summaries(wh, series(2, 10_000))
    second = {r.train_instance_date: r for r in wh.read("marts", summaries.TABLE).collect()}
    assert first[dt.date(2024, 3, 1)] == second[dt.date(2024, 3, 1)]
    values = sorted(i * 7919 % 30_011 + shift for shift in (0, 10_000) for i in range(30_000))
    rows = {r.train_instance_date: r for r in summaries.rolling_quantiles(wh.read("marts", summaries.TABLE)).collect()}
    assert_quantiles(rows[dt.date(2024, 3, 2)], values)


# --- steady periods ----------------------------------------------------------------------------


def plain_split(delays: list[float]) -> list[int]:
    """The best of all ways to split, tried one by one."""
    n = len(delays)
    spread = lambda part: sum((d - sum(part) / len(part)) ** 2 for d in part)
    ways = [[0]]
    for way in ways:
        ways += [[*way, s] for s in range(way[-1] + 3, n - 2)]
    price = 2 * spread(delays) / n * math.log(n)
    cost = lambda way: sum(spread(delays[a:b]) for a, b in zip(way, [*way[1:], n])) + price * (len(way) - 1)
    least = min(map(cost, ways))
    return min((w for w in ways if cost(w) <= least + 1e-7), key=lambda w: (len(w), w))


def test_splits_are_the_cheapest():
    rng = np.random.default_rng(8)
    for n in [3, 5, 6, 7, 12, 14]:
        for level in (0, 20):
            delays = rng.integers(0, 8, n) + level * (np.arange(n) >= n // 2)
            assert periods.split_points(delays.astype(float)) == plain_split(delays.tolist())
    assert periods.split_points(np.full(40, 7.0)) == [0]
    planted = np.concatenate([rng.normal(2, 1, 60), rng.normal(14, 1, 30), rng.normal(5, 1, 50)])
    assert periods.split_points(planted) == [0, 60, 90]


def test_periods_cover_all_trips(spark, sf_medium):
    delays = defaultdict(list)
    for t in sorted(regional(sf_medium, "stop_delay_series"), key=lambda s: s["stop_number"]):
        delays[t["train_id"], t["train_instance_date"]] = t["delay_minutes"]
    trips = defaultdict(list)
    for (train, day), delay in sorted(delays.items()):
        if delay is not None:
            trips[train].append((day, delay))
    want = set()
    for train, known in trips.items():
        begins = plain_split([d for _, d in known]) if len(known) > 5 else [0]
        for period, (a, b) in enumerate(zip(begins, [*begins[1:], len(known)]), 1):
            part = [d for _, d in known[a:b]]
            rate = sum(d > 5 for d in part) / len(part)
            want.add((train, period, known[a][0], known[b - 1][0], len(part), round(sum(part) / len(part), 6), rate))
    got = {(*r[:5], round(r.avg_delay, 6), r.late_rate) for r in queries.punctuality_periods(spark, sf_medium).collect()}
    assert got == want


# --- journeys and restated rates -----------------------------------------------------------------


def test_restated_rates_match_the_state_of_each_date(spark, sf_medium):
    records = read_snapshot_records(spark, sf_medium)
    # Made up for the test: files land on one of four dates or not at all, by the hour of their poll.
    turn = F.substring("file_name", 22, 2).cast("int") % 7
    listing = records.select("file_name").distinct().where(turn < 6).select(
        F.concat(F.lit("processed/"), "file_name").alias("path"),
        F.expr("timestamp '2024-03-01 23:59:00' + make_interval(0, 0, 0, cast(substring(file_name, 22, 2) AS int) % 7 % 4)").alias("landed_at"),
    )
    want, before = [], {}
    for day in range(4):
        state = records.where((turn < 6) & (turn % 4 <= day))
        trips = marts.trip_delays(marts.stop_delay_series(marts.fact_rows(stop_observations(state))))
        now = {r.train_instance_date: (r.n_trips, r.n_late) for r in reports.delay_rate_by_date(trips).collect()}
        for date in now.keys() | before.keys():
            if now.get(date, (0, 0)) != before.get(date, (0, 0)):
                want.append((date, dt.date(2024, 3, 1 + day), *now.get(date, (0, 0))))
        before = now
    got = restatements.delay_rate_restatements(records, listing).collect()
    assert sorted((r.train_instance_date, r.known_on, r.n_trips, r.n_late) for r in got) == sorted(want)
    for r in got:
        assert r.version == sum(w[0] == r.train_instance_date and w[1] <= r.known_on for w in want)
        assert r.late_rate == (r.n_late / r.n_trips if r.n_trips else None)
    assert len(want) > len(before)
