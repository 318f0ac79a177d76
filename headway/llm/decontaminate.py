"""Benchmark decontamination: short test items found inside long documents.

Texts are sets of shingles, runs of five lower-cased words. Of each item the shingles with the lowest hashes are
kept, more of them for larger items: its containment sketch. If a share c of an item's shingles is in a document,
each sketched shingle is there with probability c, so that the chance of missing an item with a share of 0.8 by
all of its sketch is 0.2 to the power of the sketch's size. Items are partitioned by size; a document is searched
only for partitions that it is large enough to contain. Candidates are verified by comparing all of the item's
shingles, as text, with the document's.

Items are handled in blocks of bounded size, each sent to the tasks that read the documents, so documents are
never shuffled and any number of items can be searched for.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.buffers import LOWER, chunks, shingle_hashes, utf8, word_hashes, words
from headway.llm.shared import row_key, set_apart

SHINGLE = 5
CONTAINMENT = 0.8
#: Shingles in a sketch at least; large items keep an eighth of theirs.
SKETCH = 16
#: Bytes of item text that are sent to the tasks at once, about.
BLOCK_BYTES = 16 << 20


def _shingles(tokens: list[bytes], n: int) -> set[bytes]:
    return {b" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}


class _Items:
    """A block of items by shingle length (under SHINGLE words: the whole item) and power of two of their size."""

    def __init__(self, rows: list[tuple[int, str]], containment: float):
        self.shingles: dict[int, tuple[int, set[bytes]]] = {}
        partitions: dict[tuple[int, int], list[tuple[np.uint64, int]]] = defaultdict(list)
        for item, text in rows:
            data = text.encode()
            tokens = data.translate(LOWER.tobytes()).split()
            if not tokens:
                continue
            n = min(SHINGLE, len(tokens))
            whole = _shingles(tokens, n)
            self.shingles[item] = n, whole
            raw = np.frombuffer(data, dtype=np.uint8)
            starts, ends, _ = words(np.array([0, len(raw)]), raw)
            sketch = np.unique(shingle_hashes(word_hashes(raw, starts, ends), n))
            kept = sketch[: max(SKETCH, len(sketch) // 8)]
            partitions[n, len(whole).bit_length()] += [(h, item) for h in kept]
        self.partitions = []
        for (n, power), pairs in sorted(partitions.items()):
            pairs.sort()
            hashes, owners = (np.array(x) for x in zip(*pairs))
            self.partitions.append((n, containment * 2 ** (power - 1), hashes.astype(np.uint64), owners))


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """`key`, `item_key` and `containment`, the share of the item's shingles in the document, for each pair that
    reaches the threshold.

    Null texts and texts without words contain nothing and are contained in nothing. An item of fewer than five
    words is one shingle and must occur as it is. Repeated items are reported under each of their keys; of rows
    that repeat a key all texts count, and the pair's largest share is returned once for each document row.
    """
    wanted = items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    out = None
    for block in range(blocks):
        rows = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        found = _search(docs, rows, key, item_key, text, containment, dict(items.dtypes)[item_key])
        out = found if out is None else out.union(found)
    return out


def _search(docs: DataFrame, rows: list, key: str, item_key: str, text: str, containment: float, item_type: str) -> DataFrame:
    numbered = [(i, t) for i, (_, t) in enumerate(rows)]
    names = [r[0] for r in rows]
    sent = docs.sparkSession.sparkContext.broadcast((_Items(numbered, containment), names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, names = sent.value
        for batch in chunks(batches, "text"):
            offsets, data = utf8(batch.column(1))
            starts, ends, borders = words(offsets, data)
            hashes = word_hashes(data, starts, ends)
            counts = np.diff(borders)
            pairs: set[tuple[int, int]] = set()
            by_length = {n: shingle_hashes(hashes, n) for n in {p[0] for p in block.partitions}}
            for n, least, sketch, owners in block.partitions:
                runs = by_length[n]
                first = np.searchsorted(sketch, runs)
                for at in np.flatnonzero(sketch[np.minimum(first, len(sketch) - 1)] == runs):
                    row = int(np.searchsorted(borders, at, side="right")) - 1
                    if at + n <= borders[row + 1] and counts[row] - n + 1 >= least:
                        for k in range(first[at], int(np.searchsorted(sketch, runs[at], side="right"))):
                            pairs.add((row, int(owners[k])))
            found: dict[tuple[int, object], float] = {}
            own: dict[int, set[bytes]] = {}
            last = None
            for row, item in sorted(pairs):
                if row != last:
                    own, last = {}, row
                    tokens = LOWER[data[offsets[row] : offsets[row + 1]]].tobytes().split()
                n, whole = block.shingles[item]
                if n not in own:
                    own[n] = _shingles(tokens, n)
                share = len(whole & own[n]) / len(whole)
                if share >= containment:
                    found[row, names[item]] = max(share, found.get((row, names[item]), 0))
            picked = batch.column(0).take(pa.array([r for r, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([picked, pa.array([i for _, i in found], schema_item), pa.array(list(found.values()), pa.float64())], [key, item_key, "containment"])

    schema_item = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    schema = docs.select(F.col(key), F.lit(None).cast(item_type).alias(item_key), F.lit(0.0).alias("containment")).schema
    return docs.select(key, F.col(text).alias("text")).mapInArrow(search, schema)


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that contain none of `items`. Rows without a key, or that share one, are judged by themselves."""
    own = set_apart(docs)
    own = own.withColumn("row_key", row_key(own, f"own_{key}"))
    found = contained_items(own.select("row_key", F.col(f"own_{text}").alias(text)), items, "row_key", text=text).select("row_key").distinct()
    return own.join(found, "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds four fifths or more of a benchmark item's shingles, with the item."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
