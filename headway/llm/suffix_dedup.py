"""Removal of passages that occur before: every byte inside a run of 100 bytes that starts earlier somewhere.

Equal runs of bytes hold equal grams, so they have the same lowest gram hash. Texts are cut into pieces of
neighbouring runs with one lowest gram, and pieces are dealt by it: all copies of a run meet. Only hashes that
occur more than once matter, and equal pieces are merged into their first occurrence before they are moved. The
pieces that meet are indexed by a Burrows-Wheeler transform, whose interval expansion stops at the length of a run
and yields the groups of equal ones (see `repeats`). In the end each text is cut where a group has an earlier member.

Texts are dealt into chunks by a hash of their key. That shuffle serves all passes over the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.buffers import mixed, utf8
from headway.llm.repeats import earliest_windows
from headway.llm.shared import set_apart, written

LENGTH = 100
GRAM = 24
#: Bytes of text in a chunk, and of pieces that are indexed at once, about.
CHUNK, INDEX = 8 << 20, 1 << 20

_CODES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes whose grams are hashed at once, few enough for a processor's cache; _PLACES numbers their places.
SLICE = 1 << 16
_PLACES = np.uint64(2 * SLICE - 1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM = 16 + 8 bytes from each place on."""
    h = _CODES[data]
    for width in (1, 2, 4, 8):
        eight = h
        h = h[:-width] * _STEP + h[width:]
        h ^= h >> np.uint64(29)
    return mixed(h[: len(h) - 8] * _STEP + eight[16 : len(h) + 8])


def pieces(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of runs and lowest hash of the pieces that cover all runs of `length` bytes within a row."""
    inside = np.ones(max(0, len(data) - length + 1), dtype=bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        inside[max(start, end - length + 1) : end] = False
    found = []
    for first in range(0, len(inside), SLICE):
        hashes = _gram_hashes(data[first : first + SLICE + length - 1])
        # Places in the low bits: of equal grams the first one counts.
        low = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)
        width, span = 1, length - GRAM + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < span:
            low = np.minimum(low[: len(low) - span + width], low[span - width :])
        own = inside[first : first + len(low)]
        fresh = np.ones(len(low), dtype=bool)
        fresh[1:] = (low[1:] != low[:-1]) | (own[1:] != own[:-1])
        starts = np.flatnonzero(fresh)
        sizes = np.diff(starts, append=len(low))
        kept = own[starts]
        found.append((first + starts[kept], sizes[kept], hashes[low[starts[kept]] & _PLACES]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and bytes of a chunk's texts by rising key, and their keys. Rows of one key are one text, in order
    of their content."""
    return *utf8(table.column("text").combine_chunks()), table.column("id").to_numpy()


def _ordered(table: pa.Table) -> pa.Table:
    return table.append_column("at", pa.array(np.arange(table.num_rows))).sort_by([("id", "ascending"), ("text", "ascending"), ("at", "ascending")])


def _marked(docs: DataFrame, others: list[str], key: str, text: str, length: int) -> tuple[DataFrame, DataFrame]:
    """The texts in chunks, with `others` packed in `rest`; and for each chunk the hashes whose pieces go, and the
    runs within such pieces that stay, by key and place."""
    last = F.lit(2**63 - 1)
    texts = docs.select(F.coalesce(F.col(key).cast("long"), last).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.struct(*others).alias("rest"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).repartition("chunk")

    def hashes(table: pa.Table) -> pa.Table:
        table = _ordered(table)
        _, _, low = pieces(*_texts(table)[:2], length)
        distinct, counts = np.unique(low, return_counts=True)
        chunk = np.full(len(distinct), table.column("chunk")[0].as_py())
        return pa.table({"chunk": chunk, "low": distinct.view(np.int64), "again": counts > 1})

    found = texts.groupBy("chunk").applyInArrow(hashes, "chunk long, low long, again boolean")
    everywhere = Window.partitionBy("low")
    several = (F.count("*").over(everywhere) > 1) | F.max("again").over(everywhere)
    repeated = written(found.select("chunk", "low", several.alias("several")).where("several").select("chunk", "low"), "repeated")

    def cut(table: pa.Table, lows: pa.Table) -> pa.Table:
        first: dict[bytes, tuple[int, int, int]] = {}
        if table.num_rows and lows.num_rows:
            offsets, data, ids = _texts(_ordered(table))
            starts, sizes, low = pieces(offsets, data, length)
            some = np.isin(low, lows.column("low").to_numpy().view(np.uint64))
            starts, sizes, low = starts[some], sizes[some], low[some]
            base = _bases(ids, offsets)
            rows = np.searchsorted(offsets, starts, side="right") - 1
            whole = data.tobytes()
            for a, b, row, hashed in zip(starts.tolist(), (starts + sizes + length - 1).tolist(), rows.tolist(), low.view(np.int64).tolist()):
                first.setdefault(whole[a:b], (hashed, int(ids[row]), a - int(base[row])))
        values = list(zip(*first.values())) or [[], [], []]
        columns = [pa.array(list(first), pa.binary()), *(pa.array(v, pa.int64()) for v in values)]
        return pa.Table.from_arrays(columns, ["piece", "low", "id", "start"])

    cuts = texts.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut, "piece binary, low long, id long, start long")
    firsts = cuts.groupBy("low", "piece").agg(F.min(F.struct("id", "start")).alias("first"))
    indexes = 1 + size // INDEX
    firsts = firsts.select(F.pmod("low", F.lit(indexes)).alias("index"), "low", "piece", "first.*")

    def index(table: pa.Table) -> pa.Table:
        # A piece that no other shares its lowest gram with has nothing to be compared with.
        _, place, kinds = np.unique(table.column("low").to_numpy(), return_inverse=True, return_counts=True)
        shared = kinds[place] > 1
        single, table = table.filter(pa.array(~shared)), table.filter(pa.array(shared))
        alone = [single.column("id"), single.column("start"), pc.subtract(pc.binary_length(single.column("piece")).cast(pa.int64()), length - 1)]
        alone = pa.Table.from_arrays(alone, ["id", "start", "runs"])
        return pa.concat_tables([alone, stays(table)]) if table.num_rows else alone

    def stays(table: pa.Table) -> pa.Table:
        ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
        strings = table.column("piece").to_pylist()
        keys = (np.unique(ids, return_inverse=True)[1] << 40) + starts
        earlier = earliest_windows(strings, keys, length)
        counts = np.array([len(s) - length + 1 for s in strings])
        begins = np.cumsum(counts) - counts
        fresh = np.zeros(len(earlier), dtype=bool)
        fresh[begins] = True
        fresh[1:] |= earlier[1:] != earlier[:-1]
        at = np.flatnonzero(fresh)
        owner = np.repeat(np.arange(len(strings)), counts)[at]
        kept = ~earlier[at]  # runs that stay: the first of their kind
        sizes = np.diff(at, append=len(earlier))
        return pa.table({"id": ids[owner][kept], "start": (starts[owner] + at - begins[owner])[kept], "runs": sizes[kept]})

    stay = firsts.groupBy("index").applyInArrow(index, "id long, start long, runs long")
    stay = stay.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"), F.lit(None).cast("long").alias("low"), "id", "start", "runs")
    none = F.lit(None).cast("long")
    return texts, repeated.select("chunk", "low", none.alias("id"), none.alias("start"), none.alias("runs")).union(stay)


def _bases(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each row's key begins in the chunk: rows of one key count on."""
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = ids[1:] != ids[:-1]
    return offsets[:-1][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]


def _removed(table: pa.Table, marks: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and bytes of an ordered chunk, and whether each byte goes."""
    offsets, data, ids = _texts(table)
    change = np.zeros(len(data) + 1, dtype=np.int32)
    if marks.num_rows:
        lows = marks.column("low").drop_null().to_numpy().view(np.uint64)
        starts, sizes, low = pieces(offsets, data, length)
        some = np.isin(low, lows)
        runs = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(runs, starts[some], 1)
        np.add.at(runs, (starts + sizes)[some], -1)
        gone = np.cumsum(runs[:-1], dtype=np.int8) > 0
        stay = marks.filter(pc.is_valid(marks.column("id")))
        where = np.searchsorted(ids, stay.column("id").to_numpy())
        begin = _bases(ids, offsets)[where] + stay.column("start").to_numpy() if len(ids) else where
        kept = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(kept, begin, 1)
        np.add.at(kept, begin + stay.column("runs").to_numpy(), -1)
        gone &= np.cumsum(kept[:-1]) == 0
        edges = np.diff(gone.astype(np.int8), prepend=0, append=0)
        np.add.at(change, np.flatnonzero(edges > 0), 1)
        np.add.at(change, np.flatnonzero(edges < 0) + length - 1, -1)
    return offsets, data, np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, whole_letters: bool = False) -> DataFrame:
    """`docs` without its text, with `kept` (the bytes that stay), `n_bytes`, `n_removed` and `n_spans`.

    A byte goes if it lies in a run of `length` bytes that also starts earlier: in a row of a smaller key, or before
    in the same one. Runs never cross rows; overlapping ones all count. Null texts are empty, null keys come last.
    Rows that share a key come in the order of their texts. With `whole_letters` what is left of a letter that was
    cut in two is dropped from `kept`, but not counted. Existing columns of these four names are replaced.
    """
    new = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    others = [c for c in docs.columns if c != text and c not in new]
    texts, marks = _marked(docs, others, key, text, length)

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        if table.num_rows:
            table = _ordered(table)
            offsets, data, gone = _removed(table, marks, length)
        else:
            offsets, data, gone = np.zeros(1, np.int64), np.zeros(0, np.uint8), np.zeros(0, bool)
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        borders = offsets[1:-1][offsets[1:-1] < len(data)]
        first[borders] = gone[borders]
        sums = [np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, first)]
        left, ends = data[~gone].tobytes(), offsets - sums[0]
        kept = [left[a:b] for a, b in zip(ends[:-1], ends[1:])]
        if whole_letters:
            kept = [x.decode("utf-8", "ignore").encode() for x in kept]
        columns = [table.column("rest").combine_chunks(), pa.array(kept, pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, *sums))]
        return pa.Table.from_arrays(columns, ["rest", *new])

    schema = texts.select("rest", *(F.lit(None).cast(kind).alias(name) for name, kind in new.items())).schema
    found = texts.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(cut, schema)
    return found.select(*(F.col("rest")[c].alias(c) for c in others), *new)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """`docs` with the texts that `cut_repeats` leaves, whole letters only; other columns are unchanged."""
    kept = cut_repeats(set_apart(docs), f"own_{key}", f"own_{text}", length, whole_letters=True)
    return kept.select(*(F.col("kept").cast("string").alias(c) if c == text else F.col(f"own_{c}").alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs before in runs of 100 bytes, and a checksum of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
