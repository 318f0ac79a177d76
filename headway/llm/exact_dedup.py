"""Exact duplicates: texts that are the same after lower-casing A to Z, found by two passes of Bloom filters.

In the first pass the hashes of all texts are dealt over slices, and each slice puts its hashes into a Bloom filter
one after the other: a hash that the filter already holds is possibly repeated, and goes into a second, smaller
filter. In the second pass every row asks that filter. A row that it does not hold has no copy and passes straight
through; only the others are shuffled and compared by the SHA-256 of their text, so that a wrong guess of a filter
costs time but no correctness.

The second filters are sent to all tasks and take FILTER_BYTES at most. Beyond that size of input they get fuller and
let more rows through to the shuffle, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.shared import written

#: Hashes in one slice, about, and bits that its first filter has for each.
SLICE = 1 << 20
SEEN_BITS = SLICE * 16
#: Bits of a slice's second filter at most, and bytes of all of them together.
AGAIN_BITS = SLICE * 4
FILTER_BYTES = 64 << 20
#: Bits set for each hash.
PROBES = 4
#: A group is dealt apart from the others if it holds this share of all rows, and LARGE rows.
SHARE, LARGE = 1e-5, 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_sha256(text: str = "text") -> Column:
    """SHA-256 (binary) of a text in UTF-8, lower-cased in A to Z; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits that each hash sets in a filter of `bits`, a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & np.uint64(bits - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits do not depend on the slice that they are in."""
    h = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each hash of a stretch of rows once, with whether it came more often: very frequent ones shrink here."""
    held: list[np.ndarray] = []

    def out() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts > 1)], ["hash", "many"])

    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        if sum(map(len, held)) >= SLICE:
            yield out()
            held = []
    if held:
        yield out()


def possibly_repeated(hashes: DataFrame, rows: int):
    """A function from a column of hashes to whether each may occur more than once in `hashes`, a table of one
    column of longs. It is wrong only in one direction: a repeated hash is always found."""
    slices = 1 + rows // SLICE
    bits = 1 << int(np.log2(max(64, min(AGAIN_BITS, FILTER_BYTES * 8 // slices))))

    def second_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, again = None, None, None
        for batch in batches:
            numbers = batch.column(2).to_numpy()
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(numbers)]):
                if first == last:
                    continue
                if numbers[first] != current:
                    if current is not None:
                        yield packed(current, again)
                    current, seen, again = int(numbers[first]), np.zeros(SEEN_BITS, dtype=bool), np.zeros(bits, dtype=bool)
                part = batch.slice(first, last - first)
                own, counts = np.unique(part.column(0).to_numpy(), return_counts=True)
                many = part.column(1).to_numpy(zero_copy_only=False)
                own_hashes = _mixed(own)
                places = _places(own_hashes, SEEN_BITS)
                repeated = seen[places].all(axis=1) | (counts > 1) | np.isin(own, part.column(0).to_numpy()[many])
                seen[places] = True
                again[_places(own_hashes[repeated], bits)] = True
        if current is not None:
            yield packed(current, again)

    def packed(number: int, again: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"slice": number, "bits": np.packbits(again).tobytes()}])

    dealt = hashes.toDF("hash").mapInArrow(_merged, "hash long, many boolean").withColumn("slice", F.pmod("hash", F.lit(slices)))
    filters = dealt.repartition("slice").sortWithinPartitions("slice").mapInArrow(second_filters, "slice long, bits binary")
    held = np.zeros((slices, bits // 8), dtype=np.uint8)
    for row in filters.collect():  # FILTER_BYTES at most
        held[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    sent = hashes.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def asked(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        places = _places(_mixed(values), bits)
        own = sent.value[np.mod(values, slices)[:, None], places >> np.uint64(3)]
        return pa.array((own >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1).all(axis=1))

    return asked


def text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `keep_id`, `group_size`, `kept` and `text_sha256` (binary) of every row.

    Of equal texts the row with the largest key stays, and `keep_id` is that key. A null key is smaller than any
    other; of rows that repeat both key and text one stays. The digests are written once, and both passes read them.
    """
    digests = written(docs.select(F.col(key).alias("key"), text_sha256(text).alias("sha")).withColumn("row", F.monotonically_increasing_id()), "digests")
    rows = digests.count()
    repeated = possibly_repeated(digests.select(F.xxhash64("sha")), rows)
    marked = digests.withColumn("repeated", repeated(F.xxhash64("sha")))
    alone = marked.where(~F.col("repeated")).select("key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("size"), F.lit(True).alias("kept"), "sha")
    others = written(marked.where("repeated").drop("repeated"), "possible-copies")
    groups = written(others.groupBy("sha").agg(F.count("*").alias("size"), F.max(F.struct("key", "row")).alias("last")), "copy-groups")
    # There are at most 1 / SHARE large groups, so they can be sent to the rows; no task gets all rows of one.
    large = groups.where(F.col("size") >= max(LARGE, int(rows * SHARE)))
    grouped = others.join(F.broadcast(large), "sha").unionByName(
        others.join(F.broadcast(large.select("sha")), "sha", "left_anti").join(groups, "sha")
    )
    found = grouped.select("key", F.col("last.key").alias("keep"), "size", (F.col("row") == F.col("last.row")).alias("kept"), "sha")
    return alone.union(found).toDF(key, "keep_id", "group_size", "kept", "text_sha256")


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, that stay when of equal texts only the one with the largest key does.

    Rows whose text has no copy are not shuffled. Of the others each task first keeps one row of each text.
    """
    hashed = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), text_sha256(text).alias("sha"))
    hashes = written(hashed.select(F.xxhash64("sha").alias("hash")), "hashes")
    marked = hashed.withColumn("repeated", possibly_repeated(hashes, hashes.count())(F.xxhash64("sha")))
    turn = F.row_number().over(Window.partitionBy("sha").orderBy(F.desc("key")))
    lasts = marked.where("repeated").withColumn("turn", turn).where("turn = 1")
    return marked.where(~F.col("repeated")).select("row.*").union(lasts.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's SHA-256 in hex."""
    groups = text_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("text_sha256", F.lower(F.hex("text_sha256")))
