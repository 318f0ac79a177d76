"""Land raw feed files as curated tables stored by service date.

The raw files are read by the declared schema (a missing or mistyped column fails the run before
anything is written) and written as a new complete version of the curated table, partitioned by
date. Rows are range-partitioned on (date, key) before the write: each task then writes few date
folders, and a busy date is split over several tasks instead of landing in one.

Reruns and restarts follow the version protocol of ``headway.sources.store``: a run that stops
midway leaves no visible rows, and a rerun on the same input publishes the same rows again in a
newer version, which replaces the old one for every reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.sources.schemas import TABLES
from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import read_table, table_path

# Rows per stored file: a few hundred megabytes of Parquet for these tables.
MAX_ROWS_PER_FILE = 5_000_000

# Table -> (date column it is stored by, further columns that order rows within a date).
LAYOUT: dict[str, tuple[str, tuple[str, ...]]] = {
    "stop_event": ("arrive_date_key", ("stop_event_key",)),
    "fare_event": ("event_date_key", ("completed_key", "stop_event_key", "fare_type_key")),
}


def ingest(spark: SparkSession, name: str, raw_path: str, target: str) -> DataFrame:
    """Land the raw files of table ``name`` at ``raw_path`` as a new version at ``target``;
    returns the stored table (all rows, values unchanged, declared column order)."""
    date_column, order = LAYOUT[name]
    rows = read_table(spark, raw_path, name)
    laid_out = rows.repartitionByRange(date_column, *order)
    publish(laid_out, target, partition_by=(date_column,), max_records_per_file=MAX_ROWS_PER_FILE)
    return latest(spark, target, TABLES[name])


def ingest_stop_events(spark: SparkSession, raw_path: str, target: str) -> DataFrame:
    """Curated stop visits stored by arrival date (visits without one are kept too)."""
    return ingest(spark, "stop_event", raw_path, target)


def ingest_fare_events(spark: SparkSession, raw_path: str, target: str) -> DataFrame:
    """Curated fare box rows stored by fare date, repeated rows kept as often as they occur."""
    return ingest(spark, "fare_event", raw_path, target)


def ingest_stop_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Land ``root``'s stop_event into the session's work folder."""
    raw = table_path(root, "stop_event", spark)
    return ingest_stop_events(spark, raw, job_dir(spark, "ingest_stop_events", raw))


def ingest_fare_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Land ``root``'s fare_event into the session's work folder."""
    raw = table_path(root, "fare_event", spark)
    return ingest_fare_events(spark, raw, job_dir(spark, "ingest_fare_events", raw))
