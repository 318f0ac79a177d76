"""Feed quality checks run before the reports: row counts and key health, null profiles,
references to missing parents, repeated stop visits and double-posted fare rows, and visits whose
copied labels disagree with the reference tables.

Each check reads a table once, projects only the columns it needs and reduces with built-in
aggregates, so the large fact tables are combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.sizing import broadcast_if_small
from headway.plans.jobs import job
from headway.sources.schemas import REFERENCE_TABLES, TABLES
from headway.sources.store import job_dir, latest, publish, work_dir
from headway.sources.tables import TransitData

# Every reference between tables checked for orphans: child table, child column, parent table,
# parent column.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("stop_event", "arrive_date_key", "calendar", "date_key"),
    ("stop_event", "route_key", "route", "route_key"),
    ("stop_event", "pattern_key", "trip_pattern", "pattern_key"),
    ("stop_event", "direction_key", "direction", "direction_key"),
    ("stop_event", "pattern_point_key", "pattern_point", "pattern_point_key"),
    ("fare_event", "event_date_key", "calendar", "date_key"),
    ("fare_event", "completed_key", "completed_work", "completed_key"),
    ("fare_event", "stop_event_key", "stop_event", "stop_event_key"),
    ("fare_event", "fare_type_key", "fare_type", "fare_type_key"),
    ("scheduled_work", "scheduled_date_key", "calendar", "date_key"),
    ("scheduled_work", "route_key", "route", "route_key"),
    ("scheduled_work", "pattern_key", "trip_pattern", "pattern_key"),
    ("scheduled_work", "block_item_type_key", "block_item_type", "block_item_type_key"),
    ("completed_work", "work_item_key", "scheduled_work", "work_item_key"),
    ("completed_work", "route_key", "route", "route_key"),
    ("completed_work", "pattern_key", "trip_pattern", "pattern_key"),
    ("trip_pattern", "route_key", "route", "route_key"),
    ("trip_pattern", "direction_key", "direction", "direction_key"),
    ("pattern_point", "pattern_key", "trip_pattern", "pattern_key"),
)

# Tables without a key column; their repeats are whole repeated rows.
KEYLESS_TABLES: tuple[str, ...] = ("fare_event",)

STOP_EVENT_KEY = "stop_event_key"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_health(df: DataFrame, name: str) -> DataFrame:
    if name in KEYLESS_TABLES:
        # Rows minus distinct rows, nulls equal: group by every column, then count the groups.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return groups.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("long").alias("row_count"),
            F.lit(0).cast("long").alias("key_nulls"),
            (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("key_repeats"),
        )
    key = df.columns[0]
    # Count per key value first, so a repeated key is combined map-side; then one small total.
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    is_null = F.col(key).isNull()
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(is_null, F.col("_n"))), F.lit(0)).cast("long").alias("key_nulls"),
        F.coalesce(F.sum(F.when(~is_null, F.col("_n") - 1)), F.lit(0)).cast("long").alias(
            "key_repeats"
        ),
    )


def table_validation(data: TransitData) -> DataFrame:
    """Per input table: rows, rows with a null key, and rows repeating another row's key (for
    the keyless fare_event: rows repeating a whole other row)."""
    return _union([_key_health(data.table(name), name) for name in TABLES])


def null_profile(data: TransitData) -> DataFrame:
    """Per table and declared column: the table's rows and the rows where the column is null.
    One scan per table computes every column's count; the single result row is then unpivoted."""
    parts = []
    for name in TABLES:
        df = data.table(name)
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            F.col("_rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.col("_c.nulls").cast("long").alias("null_count"),
            )
        )
    return _union(parts)


def _orphans_by_shuffle(
    data: TransitData, child: str, column: str, parent: str, parent_column: str
) -> DataFrame:
    """One reference to a large parent: child values are counted per distinct value before the
    join, so a value shared by many rows (a busy trip or stop visit) crosses the shuffle once."""
    values = (
        data.table(child)
        .where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parent_keys = data.table(parent).select(F.col(parent_column).alias("_p")).distinct()
    joined = values.join(parent_keys, values["_v"] == parent_keys["_p"], "left")
    return joined.agg(
        F.lit(child).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(
            "orphan_rows"
        ),
    )


def _orphans_by_lookup(
    data: TransitData, child: str, refs: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Every reference of ``child`` to a small parent in one scan of the child: each parent's
    distinct keys are broadcast with a marker, joined by lookup, and counted by one aggregate."""
    rows = data.table(child).select(*sorted({ref[1] for ref in refs}))
    measures = []
    for i, (_, column, parent, parent_column) in enumerate(refs):
        keys = data.lookup(
            parent,
            data.table(parent)
            .select(F.col(parent_column).alias(f"_k{i}"))
            .distinct()
            .withColumn(f"_found{i}", F.lit(True)),
        )
        rows = rows.join(keys, rows[column] == keys[f"_k{i}"], "left").drop(f"_k{i}")
        measures += [
            F.count(column).alias(f"_rows{i}"),
            F.count_if(F.col(column).isNotNull() & F.col(f"_found{i}").isNull()).alias(
                f"_orphans{i}"
            ),
        ]
    counts = rows.agg(*measures)
    per_ref = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("child_column"),
                    F.lit(parent).alias("parent_table"),
                    F.lit(parent_column).alias("parent_column"),
                    F.col(f"_rows{i}").cast("long").alias("child_rows"),
                    F.col(f"_orphans{i}").cast("long").alias("orphan_rows"),
                )
                for i, (_, column, parent, parent_column) in enumerate(refs)
            ]
        )
    )
    return counts.select(per_ref.alias("_r")).select(
        F.lit(child).alias("child_table"),
        "_r.child_column",
        "_r.parent_table",
        "_r.parent_column",
        "_r.child_rows",
        "_r.orphan_rows",
    )


def orphan_references(data: TransitData) -> DataFrame:
    """Per reference between tables: child rows with a value, and those matching no parent row.

    References to reference tables proven small are all checked in one scan of each child by
    broadcast lookups; references to large tables shuffle pre-counted child values against the
    parent's distinct keys.
    """
    small, large = {}, []
    for ref in REFERENCES:
        child, _, parent, _ = ref
        if parent in REFERENCE_TABLES and data.is_small(parent):
            small.setdefault(child, []).append(ref)
        else:
            large.append(ref)
    parts = [_orphans_by_lookup(data, child, refs) for child, refs in small.items()]
    parts += [_orphans_by_shuffle(data, *ref) for ref in large]
    return _union(parts)


def _content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != STOP_EVENT_KEY]


def duplicate_stop_visits(data: TransitData) -> DataFrame:
    """Stop visits equal in every column but the key (nulls equal, text exact): one row per
    repeat other than the group's smallest key, with the kept key and the group's size.

    Whole rows are compared only among suspects, so stop_event is scanned twice and never shuffled
    as whole rows. First each visit is reduced to two independent 64- and 32-bit fingerprints of
    its content, and only fingerprints seen more than once make their visits suspects; the full
    comparison then groups the suspects by every column, so a fingerprint collision can never
    merge different visits. A group of identical visits, however large, is combined map-side.
    """
    stored = data.stored_facts("duplicate_stop_visits")
    if stored is not None:
        return stored[0]
    visits = data.stop_event
    content = _content_columns(visits)
    fingerprints = [F.xxhash64(*content).alias("_h1"), F.hash(*reversed(content)).alias("_h2")]
    # Fingerprints seen more than once, written once (one scan of stop_event): they are as many
    # as the repeated visits, and the size check and the join below both read the written copy.
    work_dir(data.spark)
    repeated = (
        visits.select(*fingerprints)
        .groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_h1", "_h2")
        .checkpoint()
    )
    # Full rows of the suspects (a second scan), written once for the exact comparison.
    suspects = (
        visits.select("*", *fingerprints)
        .join(broadcast_if_small(repeated), ["_h1", "_h2"], "left_semi")
        .select(*visits.columns)
        .checkpoint()
    )
    groups = (
        suspects.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(content)])
        .agg(F.min(STOP_EVENT_KEY).alias("kept_key"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(content)]
    paired = suspects.join(groups, cond, "inner")
    return paired.where(F.col(STOP_EVENT_KEY) != F.col("kept_key")).select(
        F.col(STOP_EVENT_KEY).alias("duplicate_key"),
        F.col("kept_key").cast("long"),
        F.col("copies").cast("long"),
    )


def stop_event_dedup(data: TransitData) -> DataFrame:
    """stop_event without repeated recordings: each repeat group keeps its smallest key."""
    repeats = duplicate_stop_visits(data).select(F.col("duplicate_key").alias(STOP_EVENT_KEY))
    return data.stop_event.join(broadcast_if_small(repeats), STOP_EVENT_KEY, "left_anti")


def fare_event_dedup(data: TransitData) -> DataFrame:
    """Distinct fare rows (all five columns, nulls equal) with how often each occurs."""
    fares = data.fare_event
    return fares.groupBy(*fares.columns).agg(F.count(F.lit(1)).alias("copies"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def label_mismatches(data: TransitData) -> DataFrame:
    """Stop visits whose copied route short name differs from the route table's, or whose
    direction differs from their pattern's (exact text; two nulls agree, one null differs)."""
    routes = data.lookup(
        "route",
        data.route.select("route_key", F.col("route_short_name").alias("route_table_short_name")),
    )
    patterns = data.lookup(
        "trip_pattern",
        data.trip_pattern.select(
            "pattern_key", F.col("direction_key").alias("pattern_direction_key")
        ),
    )
    visits = data.stop_event.select(
        STOP_EVENT_KEY, "route_key", "pattern_key", "route_short_name", "direction_key"
    )
    labelled = visits.join(routes, "route_key", "left").join(patterns, "pattern_key", "left")
    name_differs = _differs(F.col("route_short_name"), F.col("route_table_short_name"))
    direction_differs = _differs(F.col("direction_key"), F.col("pattern_direction_key"))
    return labelled.where(name_differs | direction_differs).select(
        STOP_EVENT_KEY,
        "route_short_name",
        "route_table_short_name",
        "direction_key",
        "pattern_direction_key",
        name_differs.alias("short_name_mismatch"),
        direction_differs.alias("direction_mismatch"),
    )


def write_table_validation(data: TransitData, target: str) -> DataFrame:
    """Write the validation table as a new version at ``target`` and return it."""
    publish(table_validation(data).coalesce(1), target)
    return latest(data.spark, target)


def write_stop_event_dedup(data: TransitData, target: str, quarantine: str) -> DataFrame:
    """Write the repeats to a quarantine table, then the deduplicated visits; returns the
    deduplicated table as stored."""
    repeats_folder = publish(duplicate_stop_visits(data), quarantine)
    repeats = data.spark.read.parquet(repeats_folder).select(
        F.col("duplicate_key").alias(STOP_EVENT_KEY)
    )
    kept = data.stop_event.join(broadcast_if_small(repeats), STOP_EVENT_KEY, "left_anti")
    publish(kept, target)
    return latest(data.spark, target, TABLES["stop_event"])


def table_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the tables under ``root`` and store the result in the session's work folder."""
    return write_table_validation(
        TransitData.load(spark, root), job_dir(spark, "table_validation", root)
    )


def duplicate_stop_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Find repeated stop visits under ``root`` and store them as a quarantine table."""
    target = job_dir(spark, "duplicate_stop_visits", root)
    publish(duplicate_stop_visits(TransitData.load(spark, root)), target)
    return latest(spark, target)


def stop_event_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Store deduplicated stop visits, and the removed keys as a quarantine table."""
    base = job_dir(spark, "stop_event_dedup", root)
    return write_stop_event_dedup(
        TransitData.load(spark, root), f"{base}/stop_event", f"{base}/quarantine"
    )


null_profile_job = job(null_profile)
orphan_references_job = job(orphan_references)
fare_event_dedup_job = job(fare_event_dedup)
label_mismatches_job = job(label_mismatches)
