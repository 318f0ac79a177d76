"""Turn a report over ``TransitData`` into a job over a folder of stored tables."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headway.sources.store import job_dir, latest, publish
from headway.sources.tables import TransitData


def job(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``report(data, **params)`` as ``run(spark, root, **params)``, loading the tables stored
    under ``root`` by their declared schemas."""

    @functools.wraps(report)
    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        return report(TransitData.load(spark, root), **params)

    run.__name__ = f"{report.__name__}_job"
    run.__qualname__ = run.__name__
    return run


def stored_job(report: Callable[..., DataFrame], by: tuple[str, ...] = ()) -> Callable[..., DataFrame]:
    """As ``job``, but the report is written as a table, partitioned ``by`` some columns, and the
    stored table is returned. It lies under the session's work folder; a rerun replaces it."""
    compute = job(report)

    @functools.wraps(report)
    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        rows = compute(spark, root, **params)
        target = job_dir(spark, report.__name__, root, *(f"{k}={v}" for k, v in sorted(params.items())))
        # Rows of one partition value are brought together, and large ones are split again.
        publish(rows.hint("rebalance", *by) if by else rows, target, by)
        return latest(spark, target, rows.schema)

    run.__name__ = f"{report.__name__}_job"
    run.__qualname__ = run.__name__
    return run
