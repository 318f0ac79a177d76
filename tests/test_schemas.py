"""Tables are read by their declared schemas: a missing or mistyped column fails the load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway.sources.schemas import TABLES, SchemaMismatch
from headway.sources.tables import read_table, table_path


def test_declared_columns_in_declared_order(spark, sf0001):
    for name, declared in TABLES.items():
        df = read_table(spark, table_path(sf0001, name), name)
        assert df.schema == declared, name


def test_mistyped_column_fails(spark, sf0001, scratch):
    # A deliberately mistyped copy, made up for the test.
    path = f"{scratch}/route"
    routes = spark.read.parquet(table_path(sf0001, "route"))
    routes.withColumn("route_key", F.col("route_key").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="route_key"):
        read_table(spark, path, "route")


def test_missing_column_fails(spark, sf0001, scratch):
    # A copy with a column deliberately removed, made up for the test.
    path = f"{scratch}/fare_event"
    spark.read.parquet(table_path(sf0001, "fare_event")).drop("fare_count").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="fare_count"):
        read_table(spark, path, "fare_event")


def test_extra_stored_columns_are_ignored(spark, sf0001, scratch):
    path = f"{scratch}/direction"
    spark.read.parquet(table_path(sf0001, "direction")).withColumn("note", F.lit("x")).write.parquet(
        path
    )
    assert read_table(spark, path, "direction").columns == TABLES["direction"].fieldNames()


def test_hive_partitioned_folder_reads_by_declared_schema(spark, sf0001, scratch):
    """A raw folder stored by date: the partition column's inferred type is widened to bigint."""
    path = f"{scratch}/stop_event"
    raw = read_table(spark, table_path(sf0001, "stop_event"), "stop_event")
    raw.write.partitionBy("arrive_date_key").parquet(path)
    stored = read_table(spark, path, "stop_event")
    assert stored.schema == TABLES["stop_event"]
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(
        map(tuple, raw.collect()), key=repr
    )


def test_tables_found_by_file_system_for_scheme_roots(spark, sf0001, scratch):
    """A root given as a URI finds both ``name.parquet`` and plain ``name`` folders."""
    from headway.sources.tables import table_path

    plain = f"{scratch}/tables"
    spark.read.parquet(table_path(sf0001, "route")).write.parquet(f"{plain}/route")
    assert table_path(f"file://{plain}", "route", spark) == f"file://{plain}/route"
    assert table_path(f"file://{sf0001}", "route", spark) == f"file://{sf0001}/route.parquet"
