"""The input tables of every report, loaded by declared schema.

``TransitData`` is the single handle a report receives. It holds one lazy DataFrame per table
and knows which reference tables are proven small enough to broadcast.
"""

from __future__ import annotations

from copy import copy

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.sources.schemas import EXTRA_TABLES, REFERENCE_TABLES, TABLES, check_schema
from headway.sources.store import complete_versions, partition_columns, path_exists

# A reference table is broadcast only after a bounded count proves it has at most this many rows;
# above it, the join is left to the optimizer (sort-merge, or a runtime broadcast chosen by
# adaptive execution from measured sizes).
BROADCAST_MAX_ROWS = 200_000


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of a table under ``root``: a ``name.parquet`` file or folder, else ``name``.

    A remote root (``scheme://``) is checked through the session's file system when one is
    given; without a session, ``name.parquet`` is assumed there.
    """
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root:
        if spark is None or path_exists(spark, candidate):
            return candidate
    elif os.path.exists(candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, checking its stored schema against the declared one.

    ``path`` holds Parquet files, or versions of a curated table written by this library, of
    which the newest complete one is read. Only the declared columns are selected, in declared
    order, so extra stored columns are ignored and never reach a scan.
    """
    declared = (TABLES | EXTRA_TABLES)[name]
    versions = complete_versions(spark, path)
    if versions:
        # A curated table: written with the declared schema, its date folders hold one column.
        return spark.read.schema(declared).parquet(f"{path.rstrip('/')}/{versions[-1]}").select(
            *declared.fieldNames()
        )
    df = spark.read.parquet(path)
    # Values in partition folder names carry no type; Spark infers the narrowest that fits
    # (int for a yyyymmdd key), so an integral partition column is widened to its declared type.
    found = {f.name: f.dataType for f in df.schema.fields}
    widened = {
        c: declared[c].dataType
        for c in partition_columns(spark, path)
        if c in found and c in declared.fieldNames()
        and isinstance(found[c], T.IntegralType) and isinstance(declared[c].dataType, T.IntegralType)
    }
    if widened:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in widened.items()})
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class _StoredTables(dict):
    """Tables by name that are opened on first use."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark, self.root = spark, root

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self.spark, table_path(self.root, name, self.spark), name)
        return self[name]

    def __copy__(self) -> _StoredTables:
        out = _StoredTables(self.spark, self.root)
        out.update(self)
        return out


class TransitData:
    """The eleven tables a report reads, with size-checked broadcast of reference tables."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        missing = set() if isinstance(frames, _StoredTables) else set(TABLES) - set(frames)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self.spark = spark
        self._frames = copy(frames)
        self._small: dict[str, bool] = {}
        self._stored: dict[str, tuple[DataFrame, object]] = {}
        self._key_ranges: dict[object, tuple[int, int] | None] = {}

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> TransitData:
        """The tables stored under ``root`` (one Parquet file or folder per table), each opened
        when it is first used."""
        return cls(spark, _StoredTables(spark, root))

    def table(self, name: str) -> DataFrame:
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES and "_frames" in self.__dict__:
            return self._frames[name]
        raise AttributeError(name)

    def is_small(self, name: str) -> bool:
        """True when the table has at most BROADCAST_MAX_ROWS rows (checked once, by a bounded count)."""
        if name not in self._small:
            df = self._frames[name]
            self._small[name] = df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
        return self._small[name]

    def date_key_range(self, window) -> tuple[int, int] | None:
        """Smallest and largest calendar ``date_key`` of the days in ``window`` (None when it
        holds no calendar day); one small aggregate over the calendar, computed once."""
        if window not in self._key_ranges:
            cal = self._frames["calendar"]
            row = (
                cal.where(
                    (F.col("full_date") >= F.lit(window.start))
                    & (F.col("full_date") < F.lit(window.end))
                )
                .agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
                .first()
            )
            self._key_ranges[window] = None if row["lo"] is None else (row["lo"], row["hi"])
        return self._key_ranges[window]

    def fare_visit_range(self, window, fares: DataFrame) -> tuple[int, int]:
        """Smallest and largest ``stop_event_key`` of ``fares``, the fare rows in ``window``; one
        scan of that column, computed once. An empty range (0, -1) when there are none."""
        if ("fares", window) not in self._key_ranges:
            row = fares.agg(F.min("stop_event_key"), F.max("stop_event_key")).first()
            self._key_ranges["fares", window] = (0, -1) if row[0] is None else tuple(row)
        return self._key_ranges["fares", window]

    def lookup(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A reference table (or a DataFrame derived from it by filters and projections) ready
        to join: broadcast when the table is proven small, otherwise left to the optimizer."""
        frame = self._frames[name] if df is None else df
        return F.broadcast(frame) if name in REFERENCE_TABLES and self.is_small(name) else frame

    def replace(self, **frames: DataFrame) -> TransitData:
        """A copy with some tables replaced, e.g. a deduplicated stop_event."""
        merged = copy(self._frames)
        merged.update(frames)
        out = TransitData(self.spark, merged)
        out._small = {k: v for k, v in self._small.items() if k not in frames}
        if "calendar" not in frames:
            kept = self._key_ranges.items()
            out._key_ranges = {k: v for k, v in kept if "fare_event" not in frames or not isinstance(k, tuple)}
        return out

    def with_stored_facts(self, name: str, frame: DataFrame, scope: object) -> TransitData:
        """A copy that serves the fact table ``name`` from ``frame``, already built for ``scope``.

        Fact builders then filter ``frame`` to a report's narrower window and routes instead of
        repeating the joins, so a batch of reports pays for each large join once.
        """
        out = TransitData(self.spark, self._frames)
        out._small = self._small
        out._key_ranges = self._key_ranges
        out._stored = {**self._stored, name: (frame, scope)}
        return out

    def stored_facts(self, name: str) -> tuple[DataFrame, object] | None:
        return self._stored.get(name)
