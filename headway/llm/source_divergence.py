"""How far the word use of sources of one language lies apart, and by which terms.

Terms are counted in tasks, in numpy arrays of whole stretches of text, by length: terms of up to 8 bytes are packed
into one 64-bit word and those of up to 16 into two, which are radix-sorted and counted by runs; longer terms go to
buckets of their own, by power of two of their length, and are sorted as bytes. Spark then sums the counts of all tasks.

A group is a pair of language and source. Its probability of a term, in billionths, is
1 + floor(10^9 * (count + SMOOTHING) / (N + SMOOTHING * V)), with N occurrences of the language's V terms in the group.
Two probabilities p and q differ by floor((p - q)^2 / (p + q)), a triangular discrimination. All of it is done in
integers, so the result does not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.buffers import LOWER, chunks, utf8, words
from headway.llm.shared import written
from headway.operators.sizing import broadcast_if_small

#: Documents of its language that a term must occur in.
MIN_DOCUMENTS = 10
SMOOTHING = 2
UNIT = 1_000_000_000
#: Terms that are listed for each group.
TOP = 10
#: Probabilities (sources times terms) that are compared at once, about.
BLOCK = 2_000_000

# Terms consist of letters A to Z and of everything beyond ASCII; all other bytes separate them.
_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 97


def _radix(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """`order` sorted by unsigned `values`, rows of equal values as before: 16 bits at a time from the lowest."""
    width = int(values.max()).bit_length() if len(values) else 0
    for shift in range(0, width, 16):
        digit = (values >> np.asarray(shift, values.dtype)).astype(np.uint16)
        order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes 0 to 8 from each start as a big-endian number, without those beyond the length."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(8):
        inside = k < lengths
        out[inside] |= data[starts[inside] + k].astype(np.uint64) << np.uint64(56 - 8 * k)
    return out


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    """Start and end of one occurrence, group, occurrences and rows of each distinct pair of term and group.

    Occurrences come ordered by group and row.
    """
    lengths = ends - starts
    bucket = np.where(lengths <= 8, 0, np.where(lengths <= 16, 1, np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)))
    for number in np.unique(bucket):
        at = np.flatnonzero(bucket == number)
        first, size = starts[at], lengths[at]
        order = np.arange(len(at))
        if number < 2:
            keys = [_packed(data, first + 8 * k, size - 8 * k) for k in range(number + 1)]
            for key in reversed(keys):
                order = _radix(order, key)
        else:
            texts = np.array([data[a : a + n].tobytes() for a, n in zip(first, size)], dtype=object)
            keys = [np.unique(texts, return_inverse=True)[1]]
            order = np.argsort(keys[0], kind="stable")
        term = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        at = at[order]
        group = term | (groups[at][1:] != groups[at][:-1])
        row = group | (rows[at][1:] != rows[at][:-1])
        cuts = np.concatenate(([0], np.flatnonzero(group) + 1))
        new_rows = np.concatenate(([1], row.astype(int)))
        yield starts[at[cuts]], ends[at[cuts]], groups[at[cuts]], np.diff(np.append(cuts, len(at))), np.add.reduceat(new_rows, cuts)


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """`lang`, `source`, `term`, `count` and `documents`: how often each term occurs in each group, and in how many
    of its documents. Null texts, languages and sources count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            offsets, data = utf8(batch.column(2))
            starts, ends, borders = words(offsets, _LETTER[data])
            if not len(starts):
                continue
            pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"]).to_pylist()
            names = {name: i for i, name in enumerate(dict.fromkeys((p["lang"], p["source"]) for p in pairs))}
            group = np.array([names[p["lang"], p["source"]] for p in pairs], dtype=np.uint32)
            rows = np.repeat(np.arange(len(pairs)), np.diff(borders))
            order = _radix(np.arange(len(starts)), group[rows])
            lower = LOWER[data]
            found = [np.concatenate(x) for x in zip(*_runs(lower, starts[order], ends[order], rows[order], group[rows][order]))]
            first, last, owner, occurrences, documents = found
            lengths = last - first
            places = np.cumsum(lengths)
            picked = np.repeat(first - (places - lengths), lengths) + np.arange(int(places[-1]))
            term = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(np.append(0, places).astype(np.int64)), pa.py_buffer(lower[picked])])
            of = pa.array(owner.astype(np.int64))
            columns = [batch.column(c).take(pa.array([int(np.argmax(group == g)) for g in range(len(names))])).take(of) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, term.cast(pa.string()), pa.array(occurrences), pa.array(documents)], ["lang", "source", "term", "count", "documents"])

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = texts.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _probability(count: str, total: str, terms: str):
    """In billionths; decimals, since the product exceeds 64 bits from nine billion occurrences on."""
    wide = f"cast({UNIT} as decimal(38, 0)) * ({count} + {SMOOTHING})"
    return F.expr(f"1 + ({wide}) div ({total} + {SMOOTHING} * {terms})")


def _distances(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a block of one language's terms, the summed differences of each source from each other one."""
    table = pa.Table.from_batches(rows)
    base = table.filter(pc.is_null(table.column("term")))
    counted = table.filter(pc.is_valid(table.column("term")))
    sources = {name: i for i, name in enumerate(base.column("source").to_pylist())}
    terms, place = np.unique(counted.column("term").to_numpy(), return_inverse=True)
    owner = np.array([sources[s] for s in counted.column("source").to_pylist()], dtype=int)
    p = np.repeat(base.column("p").to_numpy()[:, None], len(terms), axis=1)
    p[owner, place] = counted.column("p").to_numpy()
    names = pa.array(list(sources), pa.string())
    lang = table.column("lang")[0].as_py()
    for i in range(len(sources)):
        others = np.flatnonzero(np.arange(len(sources)) != i)
        if len(others):
            value = ((p[others] - p[i]) ** 2 // (p[others] + p[i])).sum(axis=1)
            columns = [pa.array([lang] * len(others), pa.string()), pa.repeat(names[i], len(others)), names.take(pa.array(others)), pa.array(value, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value` and `rank` for each group that occurs, even without any term.

    Part `pair` has every other source of the language, by falling distance over all terms that occur in at least
    `min_documents` of the language's documents. Part `term` has the `top` terms that the group uses more than its
    language does. Ties rank by the item's bytes. Nulls count as empty text; an empty table gives no rows.
    The pairs grow with the square of a language's sources, not with its documents.
    """
    counts = written(term_counts(docs, lang, source, text), "term-counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"))
    kept = written(whole.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    used = written(counts.drop("documents").join(kept, ["lang", "term"]), "used-terms")
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()
    groups = groups.join(sizes, ["lang", "source"], "left").join(of_lang, "lang", "left")
    blocks = F.expr(f"1 + count(*) over (partition by lang) * terms div {BLOCK}").alias("blocks")
    groups = written(groups.na.fill(0, ["size", "terms", "lang_size"]).select("*", blocks), "groups")

    each = used.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("p", _probability("count", "size", "terms"))
    far = each.withColumn("q", _probability("total", "lang_size", "terms")).where("p > q")
    listed = far.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    placed = each.select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", "p")
    unused = F.when(F.col("terms") > 0, _probability("0", "size", "greatest(terms, 1)")).otherwise(1).alias("p")
    bases = groups.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "source", F.lit(None).cast("string").alias("term"), unused)
    parts = placed.union(bases).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(listed.select("*", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of `documents` lie apart in each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
