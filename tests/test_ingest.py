"""Landing raw files as curated tables: exact round trip, reruns, interrupted runs, bad schemas,
and reports over the curated tables equal to reports over the raw ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from headway.plans import apc, profiles
from headway.sources import ingest
from headway.sources.schemas import TABLES, SchemaMismatch
from headway.sources.store import complete_versions
from headway.sources.tables import TransitData, read_table, table_path


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["stop_event", "fare_event"])
def test_round_trip_is_exact(spark, odd_dir, scratch, name):
    raw = table_path(odd_dir, name)
    target = f"{scratch}/{name}"
    stored = ingest.ingest(spark, name, raw, target)
    assert stored.schema == TABLES[name]
    assert _multiset(stored) == _multiset(read_table(spark, raw, name))
    date_column = ingest.LAYOUT[name][0]
    (version,) = complete_versions(spark, target)
    folders = os.listdir(f"{target}/{version}")
    assert any(f.startswith(f"{date_column}=") for f in folders)


def test_rerun_replaces_and_never_duplicates(spark, odd_dir, scratch):
    raw = table_path(odd_dir, "fare_event")
    target = f"{scratch}/fare_event"
    first = ingest.ingest_fare_events(spark, raw, target).count()
    second = ingest.ingest_fare_events(spark, raw, target)
    assert second.count() == first == read_table(spark, raw, "fare_event").count()
    assert len(complete_versions(spark, target)) == 2


def test_interrupted_run_is_invisible(spark, odd_dir, scratch):
    """A version folder without its completion marker, as a stopped run leaves it, is ignored."""
    raw = table_path(odd_dir, "stop_event")
    target = f"{scratch}/stop_event"
    stopped = f"{target}/version=99999999999999999999-stopped"
    read_table(spark, raw, "stop_event").limit(5).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    stored = ingest.ingest_stop_events(spark, raw, target)
    assert stored.count() == read_table(spark, raw, "stop_event").count()


def test_mistyped_column_fails_before_writing(spark, odd_dir, scratch):
    # A deliberately mistyped copy, made up for the test.
    bad = f"{scratch}/raw"
    (
        read_table(spark, table_path(odd_dir, "stop_event"), "stop_event")
        .withColumn("board_count", F.col("board_count").cast("string"))
        .write.parquet(bad)
    )
    with pytest.raises(SchemaMismatch):
        ingest.ingest_stop_events(spark, bad, f"{scratch}/stop_event")
    assert complete_versions(spark, f"{scratch}/stop_event") == []


def test_reports_over_curated_tables_match_raw(spark, sf001, scratch):
    frames = {n: read_table(spark, table_path(sf001, n), n) for n in TABLES}
    for name in ingest.LAYOUT:
        ingest.ingest(spark, name, table_path(sf001, name), f"{scratch}/{name}")
        frames[name] = read_table(spark, f"{scratch}/{name}", name)
    curated = TransitData(spark, frames)
    raw = TransitData.load(spark, sf001)
    assert _multiset(apc.apc_route(curated)) == _multiset(apc.apc_route(raw))
    assert _multiset(profiles.daily_fares(curated)) == _multiset(profiles.daily_fares(raw))
