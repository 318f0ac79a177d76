"""Declared schemas of the eleven input tables.

Reports rely on these names and types. Loading checks each stored table against them and
fails on a missing or mistyped column rather than letting a bad feed produce wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()
_ODO = T.DecimalType(10, 1)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


STOP_EVENT = _struct(
    ("stop_event_key", _L),
    ("arrive_date_key", _L),
    ("route_key", _L),
    ("route_short_name", _S),
    ("pattern_key", _L),
    ("direction_key", _L),
    ("pattern_point_key", _L),
    ("trip_name", _S),
    ("stop_code", _S),
    ("stop_name", _S),
    ("scheduled_arrive", _TS),
    ("actual_arrive", _TS),
    ("scheduled_depart", _TS),
    ("actual_depart", _TS),
    ("board_count", _I),
    ("alight_count", _I),
    ("passenger_load", _I),
    ("wheelchair_cycles", _I),
    ("in_between", _I),
)

FARE_EVENT = _struct(
    ("event_date_key", _L),
    ("completed_key", _L),
    ("stop_event_key", _L),
    ("fare_type_key", _L),
    ("fare_count", _I),
)

SCHEDULED_WORK = _struct(
    ("work_item_key", _L),
    ("scheduled_date_key", _L),
    ("route_key", _L),
    ("pattern_key", _L),
    ("block_key", _L),
    ("block_item_type_key", _L),
    ("trip_name", _S),
    ("scheduled_start", _TS),
    ("scheduled_end", _TS),
)

COMPLETED_WORK = _struct(
    ("completed_key", _L),
    ("work_item_key", _L),
    ("route_key", _L),
    ("pattern_key", _L),
    ("actual_start", _TS),
    ("actual_end", _TS),
    ("odometer_start", _ODO),
    ("odometer_end", _ODO),
)

CALENDAR = _struct(
    ("date_key", _L),
    ("full_date", _D),
    ("year", _I),
    ("month_number", _I),
    ("month_name", _S),
    ("day_name", _S),
)

ROUTE = _struct(("route_key", _L), ("route_short_name", _S), ("route_name", _S))

TRIP_PATTERN = _struct(
    ("pattern_key", _L), ("route_key", _L), ("direction_key", _L), ("pattern_name", _S)
)

DIRECTION = _struct(("direction_key", _L), ("direction_name", _S))

PATTERN_POINT = _struct(
    ("pattern_point_key", _L),
    ("pattern_key", _L),
    ("point_sequence", _I),
    ("stop_code", _S),
    ("is_time_point", _B),
)

BLOCK_ITEM_TYPE = _struct(
    ("block_item_type_key", _L), ("block_item_type_code", _I), ("description", _S)
)

FARE_TYPE = _struct(("fare_type_key", _L), ("fare_type_name", _S))

TABLES: dict[str, T.StructType] = {
    "stop_event": STOP_EVENT,
    "fare_event": FARE_EVENT,
    "scheduled_work": SCHEDULED_WORK,
    "completed_work": COMPLETED_WORK,
    "calendar": CALENDAR,
    "route": ROUTE,
    "trip_pattern": TRIP_PATTERN,
    "direction": DIRECTION,
    "pattern_point": PATTERN_POINT,
    "block_item_type": BLOCK_ITEM_TYPE,
    "fare_type": FARE_TYPE,
}

# Tables that single reports read; the others do without them.
EXTRA_TABLES: dict[str, T.StructType] = {
    "stop": _struct(("stop_key", _L), ("stop_code", _S), ("stop_name", _S)),
    "visit_trip": _struct(("stop_event_key", _L), ("completed_key", _L)),
    "trip_vehicle": _struct(("completed_key", _L), ("vehicle_type", _S), ("seat_count", _I)),
}

# Facts grow with the agency's history; reference tables have a fixed, small size.
FACT_TABLES: tuple[str, ...] = ("stop_event", "fare_event", "scheduled_work", "completed_work")
REFERENCE_TABLES: tuple[str, ...] = tuple(t for t in TABLES if t not in FACT_TABLES)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif by_name[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
