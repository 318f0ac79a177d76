"""Where jobs keep the tables they write, and how a written table becomes visible.

Every write of a table goes to a new version folder under the table's location, and Spark's commit
protocol marks the folder complete (``_SUCCESS``) only once all of its files are in place. Readers
take the newest complete version. A run that stops midway leaves a folder no reader sees; running
again writes a fresh version, so a stored table is never read half-written nor with rows twice.
Older versions stay in place for the operator's retention policy to remove.

Jobs that need a place of their own take it from the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for such state.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version="


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its own; a cluster session
    without it is an error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state and outputs")
    folder = tempfile.mkdtemp(prefix="headway-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs``: the same inputs always map to the same
    folder, so a rerun or restart finds the state and outputs of earlier runs."""
    digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/headway/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the session can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system the session can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``name=value`` folder levels under ``path`` (a Hive-style partitioned
    table), outermost first; empty for a file or an unpartitioned folder."""
    fs, current = _fs(spark, path)
    names: list[str] = []
    while fs.exists(current) and fs.getFileStatus(current).isDirectory():
        levels = [
            st.getPath()
            for st in fs.listStatus(current)
            if st.isDirectory()
            and "=" in st.getPath().getName()
            and not st.getPath().getName().startswith(("_", "."))
        ]
        if not levels:
            break
        names.append(levels[0].getName().split("=", 1)[0])
        current = levels[0]
    return names


def complete_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the complete version folders under ``target``, in the order they were completed."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            mark = status.getPath().suffix("/_SUCCESS")
            if fs.exists(mark):
                names.append((fs.getFileStatus(mark).getModificationTime(), name))
    return [name for _, name in sorted(names)]


def new_version(tag: str | None = None) -> str:
    """A new version name: ``tag`` (e.g. a stream batch id) or the current time, plus a random
    suffix per attempt. Versions count in the order they are completed, whatever their tags."""
    order = tag if tag is not None else f"{time.time_ns():020d}"
    return f"{VERSION_PREFIX}{order}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    target: str,
    partition_by: tuple[str, ...] = (),
    tag: str | None = None,
    max_records_per_file: int | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``target``; returns the version folder.
    ``max_records_per_file`` splits a task's output into files of at most that many rows."""
    folder = f"{target.rstrip('/')}/{new_version(tag)}"
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def latest(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete version of the table at ``target``, columns in ``schema`` order."""
    versions = complete_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {target}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(f"{target.rstrip('/')}/{versions[-1]}")
    return df if schema is None else df.select(*schema.fieldNames())
