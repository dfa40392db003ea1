"""When a train's punctuality changed for good: its history is split into steady periods."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.reports import LATE_MINUTES

LEAST_TRIPS = 3
PENALTY = 2.0  # for each period after the first, in variances times the logarithm of the number of trips


def split_points(delays: np.ndarray, least: int = LEAST_TRIPS, penalty: float = PENALTY) -> list[int]:
    """Where the periods begin that describe the delays with the least cost.

    The cost is the sum of squared differences from each period's mean plus the penalty. Of equal costs the
    fewest periods win, then the earliest changes.
    """
    n = len(delays)
    if n < 2 * least:
        return [0]
    sums = np.concatenate(([0.0], np.cumsum(delays)))
    squares = np.concatenate(([0.0], np.cumsum(delays**2)))

    def spread(starts: np.ndarray | int, end: int) -> np.ndarray:
        return squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)

    price = penalty * log(n) * spread(0, n) / n
    slack = 1e-9 * (1 + squares[n])  # costs that differ by rounding alone are equal
    best: list[tuple[float, list[int]] | None] = [(-price, [])] + [None] * n
    for end in range(least, n + 1):
        starts = np.array([s for s in range(end - least + 1) if best[s]])
        costs = np.array([best[s][0] for s in starts]) + spread(starts, end) + price
        equal = starts[costs <= costs.min() + slack]
        begins = min(([*best[s][1], int(s)] for s in equal), key=lambda b: (len(b), b))
        best[end] = (float(costs.min()), begins)
    return best[n][1]


def punctuality_periods(trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Steady periods of each train from its trips' known delays, in order of service date.

    A train has one trip a date, so its whole history is a short list of numbers.
    """

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("train_instance_date")
        delays = table.column("delay_minutes").to_numpy()
        dates = table.column("train_instance_date").to_pylist()
        begins = split_points(delays - delays.mean())
        spans = list(zip(begins, [*begins[1:], len(delays)]))
        return pa.table(
            {
                "train_id": pa.array([table.column("train_id")[0].as_py()] * len(spans), pa.string()),
                "period": pa.array(range(1, len(spans) + 1), pa.int32()),
                "first_date": pa.array([dates[a] for a, _ in spans], pa.date32()),
                "last_date": pa.array([dates[b - 1] for _, b in spans], pa.date32()),
                "n_trips": pa.array([b - a for a, b in spans], pa.int64()),
                "avg_delay": pa.array([float(delays[a:b].mean()) for a, b in spans], pa.float64()),
                "late_rate": pa.array([float((delays[a:b] > threshold).mean()) for a, b in spans], pa.float64()),
            }
        )

    known = trips.where("delay_minutes IS NOT NULL").select("train_id", "train_instance_date", "delay_minutes")
    return known.groupBy("train_id").applyInArrow(
        split,
        "train_id string, period int, first_date date, last_date date, n_trips long, avg_delay double, late_rate double",
    )
