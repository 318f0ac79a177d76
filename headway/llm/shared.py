"""Intermediate tables in the shared folder that the session names, so that a lost executor loses none of them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.sources.store import work_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """A reliable checkpoint, in a folder of its own where the session names none."""
    work_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a new Parquet table, which is smaller than a checkpoint."""
    path = f"{work_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def lowest(rows: DataFrame, turn: str, count: int) -> DataFrame:
    """The rows whose `turn`, a hash, is among the `count` lowest.

    Only that column is ordered, and on the executors: no other part of rows that are left out is moved.
    """
    last = rows.select(turn).orderBy(turn).limit(count).agg(F.max(turn)).first()[0]
    return rows.where(F.lit(False) if last is None else F.col(turn) <= last)


def row_key(docs: DataFrame, key: str) -> Column:
    """Tells rows apart whose `key` is null or repeated: only rows alike in every column share one.

    Ordered by `key`, rows without one last. Maps, which Spark does not hash, are not looked at.
    """
    hashed = [F.col(name) for name, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    return F.struct(F.col(key).isNull().alias("lacking"), F.col(key).alias("key"), F.xxhash64(*hashed).alias("row"))


def set_apart(docs: DataFrame) -> DataFrame:
    """`docs` with `own_` before each column's name, so that an operator's new columns replace none."""
    return docs.toDF(*(f"own_{c}" for c in docs.columns))
