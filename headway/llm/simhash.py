"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint bit is the majority of that bit over the XXH64 values (seed 42) of the text's word shingles.
Equal fingerprints are merged first, so copies cost nothing further. Two fingerprints at most `radius` bits
apart agree in all but `radius` of their bands of bits; every choice of agreeing bands deals the fingerprints
into buckets. Sorted by bucket and population count, the fingerprints are compared exactly in tiles: exclusive-or and
bit counts of whole numpy arrays, without the tile pairs of different buckets and those whose population counts
differ by more than the radius. A large bucket is spread over many tasks, one for each pair of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from headway.llm.buffers import LOWER, chunks, utf8
from headway.llm.links import components
from headway.llm.shared import checkpointed, row_key, set_apart

SEED = 42
#: Fingerprints in one part of a bucket, about; larger buckets are split.
PART = 4096
#: Fingerprints on either side of one exclusive-or.
TILE = 256


def _majority(values: Iterator[int], count: int) -> int:
    """The bits set in over half of `count` 64-bit values."""
    totals = np.zeros(64, dtype=np.int64)
    for first in range(0, count, 1 << 16):
        part = np.fromiter(values, dtype=np.uint64, count=min(1 << 16, count - first))
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        totals += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        totals += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * totals > count).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """`key` and `fingerprint` (a long holding the 64 bits) of every row.

    Words are runs of anything but ASCII white space, lower-cased in A-Z. A text of fewer than `shingle` words
    is one shingle; one without words, or null, has fingerprint 0.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            offsets, data = utf8(batch.column(1))
            found = []
            for first, last in zip(offsets[:-1], offsets[1:]):
                own = LOWER[data[first:last]].tobytes().split()
                line = memoryview(b" ".join(own))
                ends = np.cumsum([len(w) + 1 for w in own]) - 1
                n = max(1, len(own) - shingle + 1) if own else 0
                starts = [0, *(ends[: n - 1] + 1).tolist()]
                stops = ends[min(shingle, len(own)) - 1 :].tolist() if own else []
                found.append(_majority((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)), n))
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], [key, "fingerprint"])

    kept = docs.select(key, F.col(text).alias("text"))
    return kept.mapInArrow(prints, docs.select(key, F.lit(0).cast("long").alias("fingerprint")).schema)


def _masks(radius: int) -> list[int]:
    """The choices of bands that two fingerprints within `radius` bits agree in, at least one of them."""
    bands = np.array_split(np.arange(64), 2 * radius if radius > 1 else radius + 1)
    bits = [sum(1 << int(b) for b in band) for band in bands]
    return [sum(x) for x in combinations(bits, len(bands) - radius)]


def _tiles(ones: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[slice, slice]]:
    """Pairs of tiles to compare, of rows sorted by bucket and by `ones`, their numbers of set bits.

    A tile may hold many small buckets. It meets itself and the later tiles that go on with its last bucket, up to
    the first whose rows all have over `radius` bits more.
    """
    place = bucket * 128 + ones
    ends = np.searchsorted(place, place + radius, side="right")
    for i in range(0, len(ones), TILE):
        last = min(i + TILE, len(ones))
        for j in range(i, int(ends[last - 1]), TILE):
            yield slice(i, last), slice(j, min(j + TILE, len(ones)))


def _near_pairs(values: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of pairs at most `radius` bits apart: all within the same one of the numbered buckets, and maybe others."""
    ones = np.bitwise_count(values).astype(np.int64)
    order = np.lexsort((ones, bucket))
    values = values[order]
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for rows, columns in _tiles(ones[order], bucket[order], radius):
        x, y = np.nonzero(np.bitwise_count(values[rows][:, None] ^ values[columns][None, :]) <= radius)
        left.append(order[rows.start + x])
        right.append(order[columns.start + y])
    return np.concatenate(left), np.concatenate(right)


def _forest(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each linked value the smallest that it reaches, roots left out: the same groups in fewer links."""
    root = np.arange(len(values))
    while True:
        new = root.copy()
        np.minimum.at(new, root[left], root[right])
        np.minimum.at(new, root[right], root[left])
        new = new[new]
        if (new == root).all():
            moved = np.flatnonzero(root != np.arange(len(values)))
            return values[moved], values[root[moved]]
        root = new


def near_links(prints: DataFrame, radius: int = 2, fingerprint: str = "fingerprint") -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints at most `radius` bits apart.

    Of a group within one bucket only the links of a spanning forest are returned; none is lost between groups.
    """
    distinct = prints.select(F.col(fingerprint).alias("value")).where("value is not null").distinct()
    masks = [np.uint64(m).view(np.int64).item() for m in _masks(radius)]
    band = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(m).alias("bucket")) for i, m in enumerate(masks))))
    dealt = distinct.select("value", band.alias("at")).select("value", "at.*")
    sizes = dealt.groupBy("mask", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int").alias("parts")
    shared = dealt.join(sizes.select("mask", "bucket", parts), ["mask", "bucket"])
    part = F.pmod(F.xxhash64("value"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, "part").alias("x"), F.greatest(k, "part").alias("y")))
    shared = shared.withColumn("part", part).select("mask", "bucket", "value", F.explode(pairs).alias("pair")).select("mask", "bucket", "value", "pair.*")
    where = ["mask", "bucket", "x", "y"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = np.stack([now.column(c).to_numpy().astype(np.int64) for c in where])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from links(now.slice(0, last), keys[:, :last])
            rest = now.slice(last)
        if rest is not None and rest.num_rows:
            yield from links(rest, np.stack([rest.column(c).to_numpy().astype(np.int64) for c in where]))

    def links(rows: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        values = rows.column("value").to_numpy()
        bucket = np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        a, b = _near_pairs(values.view(np.uint64), bucket, radius)
        distinct, place = np.unique(values, return_inverse=True)
        a, b = _forest(distinct, place[a], place[b])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = shared.repartition(*where).sortWithinPartitions(*where)
    return ordered.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """`key`, `fingerprint` and `component_id`, the smallest key that a row reaches over near fingerprints.

    Rows with equal fingerprints are linked, those of texts without words (fingerprint 0) among them. The
    fingerprints are checkpointed, as every later step reads them.
    """
    prints = checkpointed(fingerprints(docs, key, text, shingle))
    groups = components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).join(groups, "fingerprint", "left")
    root = F.coalesce("root", "fingerprint").alias("root")
    firsts = firsts.select("fingerprint", "first", root)
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(firsts.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Of each group of near duplicates the row with the smallest key, its columns unchanged.

    Rows without a key, or that share one, are rows of their own; a row without a key stays only where its group has
    no other. Null texts and texts without words are one group.
    """
    own = set_apart(docs)
    own = own.withColumn("row_key", row_key(own, f"own_{key}"))
    groups = near_duplicates(own, "row_key", f"own_{text}", shingle, radius)
    firsts = checkpointed(groups.where("row_key = component_id").groupBy("row_key").agg(F.count("*").alias("copies")))
    once = own.join(firsts.where("copies = 1"), "row_key", "left_semi")
    more = own.join(firsts.where("copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return once.union(more).drop("row_key").toDF(*docs.columns)


def hexadecimal(fingerprint: str) -> Column:
    """The 64 bits of a long as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", hexadecimal("fingerprint").alias("fingerprint"), "component_id")
