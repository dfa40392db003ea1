"""One order of a train's stops over all its trips.

Trips of a train may skip stops or run another way round. Each trip says which stop comes before
which; these partial orders are merged, and stops whose orders contradict each other are reported.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.schemas import TRIP_KEY


def _finish_order(after: dict[str, list[str]], codes: list[str]) -> list[str]:
    """The codes in the order in which a depth-first walk along ``after`` leaves them."""
    seen, done = set(), []
    for start in codes:
        walk = [] if start in seen else [(start, iter(after[start]))]
        seen.add(start)
        while walk:
            code, following = walk[-1]
            step = next((c for c in following if c not in seen), None)
            if step is None:
                done.append(walk.pop()[0])
            else:
                seen.add(step)
                walk.append((step, iter(after[step])))
    return done


def merge_orders(codes: list[str], pairs: list[tuple[str, str]]) -> list[list[str]]:
    """Blocks of codes in an order that keeps every pair (earlier, later).

    Codes that come before each other form one block. Of several blocks that could come next, the
    one with the smallest code does.
    """
    after, before = defaultdict(list), defaultdict(list)
    for a, b in pairs:
        after[a].append(b)
        before[b].append(a)
    # What a walk against the pairs reaches from the code left last belongs to its block.
    block_of: dict[str, str] = {}
    blocks = {}
    for start in reversed(_finish_order(after, codes)):
        if start not in block_of:
            members, waiting = [], [start]
            block_of[start] = start
            while waiting:
                members.append(code := waiting.pop())
                new = {c for c in before[code] if c not in block_of}
                block_of |= dict.fromkeys(new, start)
                waiting += new
            blocks[start] = sorted(members)
    links = {(block_of[a], block_of[b]) for a, b in pairs if block_of[a] != block_of[b]}
    following, missing = defaultdict(list), dict.fromkeys(blocks, 0)
    for a, b in links:
        following[a].append(b)
        missing[b] += 1
    ready = [(blocks[b][0], b) for b, n in missing.items() if n == 0]
    heapify(ready)
    order = []
    while ready:
        _, block = heappop(ready)
        order.append(blocks[block])
        for b in following[block]:
            missing[b] -= 1
            if missing[b] == 0:
                heappush(ready, (blocks[b][0], b))
    return order


def train_stop_order(stops: DataFrame) -> DataFrame:
    """(train_id, code, stop_order, in_conflict, n_trips): each train's codes in one order.

    Only the distinct pairs of successive stops of a train are gathered, as many as its line has,
    however many trips it ran. The result does not depend on the order of the trips.
    """
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("stop_number")
    pairs = stops.withColumn("next_code", F.lead("code").over(by_trip)).groupBy("train_id", "code", "next_code").agg(
        F.count("*").alias("n")
    )

    def ordered(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(name).to_pylist() for name in ("code", "next_code", "n"))))
        trips = defaultdict(int)
        for code, _, n in rows:
            trips[code] += n
        blocks = merge_orders(sorted(trips), [(a, b) for a, b, _ in rows if b is not None])
        placed = [(code, len(block) > 1) for block in blocks for code in block]
        return pa.table(
            {
                "train_id": pa.array([table.column("train_id")[0].as_py()] * len(placed), pa.string()),
                "code": pa.array([code for code, _ in placed], pa.string()),
                "stop_order": pa.array(range(1, len(placed) + 1), pa.int32()),
                "in_conflict": pa.array([conflict for _, conflict in placed], pa.bool_()),
                "n_trips": pa.array([trips[code] for code, _ in placed], pa.int64()),
            }
        )

    return pairs.groupBy("train_id").applyInArrow(
        ordered, "train_id string, code string, stop_order int, in_conflict boolean, n_trips long"
    )
