"""Reports on riders who change buses, and on where riders of a pattern get on and off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_SCOPE, Scope
from headway.functions.arithmetic import pct
from headway.functions.time import clock_seconds
from headway.operators.facts import labelled_visits
from headway.plans.apc import stop_facts
from headway.plans.jobs import job
from headway.sources.tables import TransitData

SHORTEST_WAIT = 120
LONGEST_WAIT = 1800
WALK = 60
LEAST_RIDERS = 0.001


def missed_connections(
    data: TransitData, scope: Scope = DEFAULT_SCOPE, shortest: int = SHORTEST_WAIT, longest: int = LONGEST_WAIT, walk: int = WALK
) -> DataFrame:
    """Scheduled transfers to another route at the same stop, and those that riders lost, per month of arrival, stop,
    pair of routes and direction.

    A transfer is the first departure of a route and direction that is scheduled ``shortest`` to ``longest`` seconds
    after the arrival. It is missed if the bus left less than ``walk`` seconds after the other one came. Arrivals that
    were recorded twice count twice.

    Visits meet by stop and stretch of time, as long as a rider may wait: an arrival looks into its own stretch, and each
    departure lies in its own and in the one before. So a busy stop is dealt over as many tasks as it has stretches.
    """
    times = ["scheduled_arrive", "actual_arrive", "scheduled_depart", "actual_depart"]
    complete = " and ".join(f"{c} is not null" for c in ("stop_code", *times))
    visits = stop_facts(data, scope).where(f"{complete} and in_between <> 1").select(
        "stop_event_key", "month_number", "month_name", "stop_code", "route_short_name", "direction", *[clock_seconds(F.col(c)).alias(c) for c in times]
    )
    length = longest - shortest + 1
    from_time = F.col("scheduled_arrive") + shortest
    arrivals = visits.select(
        "stop_code", F.floor(from_time / length).alias("stretch"), "month_number", "month_name", F.col("stop_event_key").alias("arrival"),
        F.col("route_short_name").alias("from_route"), from_time.alias("from_time"), "actual_arrive",
    )
    own = F.floor(F.col("scheduled_depart") / length)
    departures = visits.select(
        "stop_code", F.explode(F.array(own, own - 1)).alias("stretch"), F.col("route_short_name").alias("to_route"),
        F.col("direction").alias("to_direction"), "scheduled_depart", "stop_event_key", "actual_depart",
    )
    met = arrivals.join(departures, ["stop_code", "stretch"]).where(
        f"from_route <> to_route and scheduled_depart between from_time and from_time + {length - 1}"
    )
    # The keys include those of the join, so the pairs stay where they are.
    grain = ["month_number", "month_name", "stop_code", "from_route", "to_route", "to_direction"]
    first = F.min(F.struct("scheduled_depart", "stop_event_key", "actual_depart"))
    taken = met.groupBy("stretch", "arrival", "actual_arrive", *grain).agg(first.alias("departure"))
    totals = taken.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("departure.actual_depart") - F.col("actual_arrive") < walk).alias("missed"),
    )
    names = data.table("stop").groupBy("stop_code").agg(F.min_by("stop_name", "stop_key").alias("stop_name"))
    return totals.join(names, "stop_code", "left").select(
        *grain[:3], "stop_name", *grain[3:], "connections", "missed", pct(F.col("missed"), F.col("connections")).alias("pct_missed")
    )


def passenger_flows(data: TransitData, scope: Scope = DEFAULT_SCOPE, least: float = LEAST_RIDERS) -> DataFrame:
    """Estimated riders between each two points of a trip pattern per month, from the boardings and alightings there.

    Each point is passed in order: of the riders from every earlier point the same share gets off, all of them at most,
    and then new ones get on. Pairs under ``least`` riders are left out. Counts are summed first, so that only the
    points of a pattern, one row each, come together.
    """
    points = data.lookup("pattern_point", data.pattern_point.select("pattern_key", "pattern_point_key", "point_sequence", "stop_code"))
    counted = labelled_visits(data, scope).where("board_count is not null and alight_count is not null")
    sums = counted.groupBy("month_number", "month_name", "pattern_key", "pattern_point_key").agg(
        F.sum("board_count").alias("boards"), F.sum("alight_count").alias("alights")
    )
    rows = sums.join(points, ["pattern_key", "pattern_point_key"])
    ordered = F.array_sort(F.collect_list(F.struct("point_sequence", "pattern_point_key", "stop_code", "boards", "alights")))
    lines = rows.groupBy("month_number", "month_name", "pattern_key").agg(ordered.alias("points"))

    pairs = F.aggregate("points", _empty_bus(), _passed, lambda s: F.filter(s.flows, lambda f: f.riders >= least))
    return lines.select("month_number", "month_name", "pattern_key", F.inline(pairs))


# Riders on board by the point where they got on, their sum as a whole number, and the pairs so far.
_RIDERS = "array<struct<point: bigint, stop: string, riders: double>>"
_FLOWS = "array<struct<from_point_key: bigint, to_point_key: bigint, from_stop_code: string, to_stop_code: string, riders: double>>"


def _empty_bus() -> Column:
    return F.struct(F.array().cast(_RIDERS).alias("aboard"), F.lit(0).cast("long").alias("total"), F.array().cast(_FLOWS).alias("flows"))


def _passed(bus: Column, point: Column) -> Column:
    """The bus after a point where ``alights`` riders got off and then ``boards`` got on."""
    share = F.when(bus.total > 0, F.least(F.lit(1.0), point.alights / bus.total)).otherwise(F.lit(0.0))
    left = F.transform(bus.aboard, lambda r: F.struct(r.point, point.pattern_point_key, r.stop, point.stop_code, r.riders * share))
    stayed = F.transform(bus.aboard, lambda r: F.struct(r.point, r.stop, r.riders * (1 - share))).cast(_RIDERS)
    boarded = F.array(F.struct(point.pattern_point_key, point.stop_code, point.boards.cast("double"))).cast(_RIDERS)
    return F.struct(
        F.filter(F.concat(stayed, boarded), lambda r: r.riders > 0).alias("aboard"),
        (F.greatest(bus.total - point.alights, F.lit(0)) + point.boards).alias("total"),
        F.concat(bus.flows, left.cast(_FLOWS)).alias("flows"),
    )


missed_connections_job = job(missed_connections)
passenger_flows_job = job(passenger_flows)
