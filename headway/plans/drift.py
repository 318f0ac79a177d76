"""When passenger counters and fare boxes began to disagree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.operators.facts import passenger_fares
from headway.plans.apc import stop_facts
from headway.plans.jobs import job
from headway.sources.tables import TransitData

PENALTY = 25.0


def steady_periods(boards: np.ndarray, fares: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """First and last place of each period that days of boardings and fares are best split into.

    The best split has the smallest sum of ``penalty`` for each period, and for each day its boardings times the squared
    distance of its fares per boarding from the period's. It is found exactly, from the best splits of all earlier days.
    """
    count = len(boards)
    b, f = (np.concatenate(([0.0], np.cumsum(x, dtype=np.float64))) for x in (boards, fares))
    squares = np.concatenate(([0.0], np.cumsum(fares.astype(np.float64) ** 2 / boards)))
    best, begin = np.zeros(count + 1), np.zeros(count + 1, dtype=int)
    for end in range(1, count + 1):
        spread = squares[end] - squares[:end] - (f[end] - f[:end]) ** 2 / (b[end] - b[:end])
        total = best[:end] + penalty + spread
        begin[end] = total.argmin()
        best[end] = total[begin[end]]
    periods, end = [], count
    while end:
        periods.append((int(begin[end]), end - 1))
        end = int(begin[end])
    return periods[::-1]


def counter_drift(data: TransitData, scope: Scope = DEFAULT_SCOPE, penalty: float = PENALTY) -> DataFrame:
    """Periods in which each route's fares per counted boarding held steady; a new one begins where a counter or fare box
    changed. A higher ``penalty`` finds fewer of them.

    Fares count where the visit they name has a count. Days without boardings are left out. Only the days of a route, one
    row each, come together in one task.
    """
    visits = stop_facts(data, scope).where("board_count is not null").select("stop_event_key", "route_short_name", "full_date", "board_count")
    paid = passenger_fares(data.fare_event, scope).groupBy("stop_event_key").agg(F.sum("fare_count").alias("fares"))
    days = visits.join(paid, "stop_event_key", "left").groupBy("route_short_name", "full_date").agg(
        F.sum("board_count").alias("boards"), F.coalesce(F.sum("fares"), F.lit(0)).alias("fares")
    )

    def split(days: pa.Table) -> pa.Table:
        days = days.sort_by("full_date")
        boards, fares = days.column("boards").to_numpy(), days.column("fares").to_numpy()
        rows = []
        for first, last in steady_periods(boards, fares, penalty):
            own = slice(first, last + 1)
            rows.append((days.column("route_short_name")[0].as_py(), days.column("full_date")[first].as_py(), days.column("full_date")[last].as_py(), last - first + 1, int(boards[own].sum()), int(fares[own].sum())))
        names = ["route_short_name", "first_date", "last_date", "day_count", "boards", "fares"]
        return pa.table(dict(zip(names, map(list, zip(*rows)))))

    periods = days.where("boards > 0").groupBy("route_short_name").applyInArrow(
        split, "route_short_name string, first_date date, last_date date, day_count long, boards long, fares long"
    )
    return periods.withColumn("fares_per_boarding", F.col("fares") / F.col("boards"))


counter_drift_job = job(counter_drift)
