"""Exact top-k inner products of integer vectors by MaxScore.

Components are terms and vectors are documents: a term's postings are its components in all vectors. What a term
adds to a score lies between two bounds, its query weight times the smallest and the largest posting. Terms are
ordered by the usual distance of their bounds. As long as the first ones, all at their upper bounds, cannot lift a vector
whose other terms are at their lower bounds over the k-th score so far, they are non-essential: only the essential
terms' postings are traversed, and the others are probed, a few at a time, for the vectors that still compete.

Vectors are dealt into shards and queries into blocks; every block meets every shard in a task of its own, which
returns each query's k best, and these are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, about.
SHARD, BLOCK = 8192, 2048
#: Vectors that are traversed before the threshold is raised, and terms that are probed at once.
STRIDE, PROBES = 2048, 8


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _search(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, smallest: np.ndarray, largest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best. `postings` has a row per term, those with close bounds first, and a column per
    vector, by rising id."""
    lower, upper = np.minimum(query * smallest, query * largest), np.maximum(query * smallest, query * largest)
    apart, least = np.cumsum(upper - lower), lower.sum()
    above = np.concatenate(([0], np.cumsum(upper)))  # what the first terms add at most
    found, scores = ids[:0], postings[0, :0]
    for first in range(0, len(ids), STRIDE):
        part, names = postings[:, first : first + STRIDE], ids[first : first + STRIDE]
        full = len(scores) == k
        split = int(apart.searchsorted(scores[-1] - least, side="right")) if full else 0
        sums = query[split:] @ part[split:]
        for stop in range(split, 0, -PROBES):
            # Later vectors have larger ids, so that a tie with the k-th score is lost.
            alive = np.flatnonzero(sums + above[stop] > scores[-1])
            if len(alive) < len(sums) // 2:
                part, names, sums = part[:stop, alive], names[alive], sums[alive]
            start = max(0, stop - PROBES)
            sums = sums + query[start:stop] @ part[start:stop]
        keep = names != own
        if full:
            keep &= sums > scores[-1]
        found, scores = np.concatenate((found, names[keep])), np.concatenate((scores, sums[keep]))
        best = _best(found, scores, k)
        found, scores = found[best], scores[best]
    return found, scores


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    empty = np.zeros(0, dtype=np.int64)
    owners, ids, scores = [empty], [empty], [empty]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        width = max([1, *(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (queries, shard))])
        asked, vectors = _matrix(queries.column("vector"), width), _matrix(shard.column("vector"), width)
        most = float(np.abs(asked).max()) * float(np.abs(vectors).max()) * width
        exact = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64  # the fastest that is
        order = np.argsort(np.abs(asked).mean(axis=0) * np.ptp(vectors, axis=0))
        asked, vectors = asked[:, order].astype(exact), vectors[:, order].astype(exact)
        postings, names = np.ascontiguousarray(vectors.T), shard.column("id").to_numpy()
        smallest, largest = postings.min(axis=1), postings.max(axis=1)
        for own, query in zip(queries.column("id").to_numpy(), asked):
            found, score = _search(query, own, names, postings, smallest, largest, k)
            owners.append(np.full(len(found), own))
            ids.append(found)
            scores.append(score.astype(np.int64))
    return pa.table({"query_id": np.concatenate(owners), "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the k vectors with the highest inner products with each
    query, ties to the smaller id. A vector is never a result of the query with its own id.

    Vectors are arrays of longs, whose products' sums must fit in a long; the shorter of two is filled up with
    zeros. Null vectors and ones that hold null take no part.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    rows, asked = (t.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(whole) for t in (vectors, queries))
    shards, blocks = 1 + rows.count() // SHARD, 1 + asked.count() // BLOCK
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(_numbers(blocks)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(_numbers(shards)))

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(queries, shard, k)

    met = asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
    found = met.applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vector: str, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); null if the vector holds null or a value that is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
