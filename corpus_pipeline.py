"""Turns a table of documents into a training mix: good, distinct, unrepeated and free of test items.

Each stage takes the session, the documents that the stage before kept and the folder of tables, and is written
as Parquet before the next one reads it. The stages before the mix tell rows apart whose doc_id is null or repeated, and
leave columns of any other name as they are. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.decontaminate import without_items
from headway.llm.mixing import mixed_texts
from headway.llm.quality import accepted, fit_quality, labelled_documents
from headway.llm.shared import written
from headway.llm.simhash import without_near_duplicates
from headway.llm.suffix_dedup import without_repeats


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    model = fit_quality(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return accepted(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; one without an id only if none has one."""
    return without_near_duplicates(docs)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the passages that an earlier one, or itself, already holds."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: in each slot the stretches of documents that fill it, sources in their target shares."""
    return mixed_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_documents),
    ("test items", clean_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix after all stages, to be read by rising slot. Each stage's table goes to a new folder in `spark.checkpoint.dir`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"corpus-{number}")
    return docs
