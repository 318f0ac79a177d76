"""Language-model scores of texts: how likely each one is, under word counts and under a self-attention model.

Tokens are words (runs of anything but ASCII white space, lower-cased in A-Z) and one end per text. The base model
has a word's share of the learning texts, smoothed by one. The other model reads the text as subword ids: a small
causal attention model (see `attention`) says from what comes before which class of subword begins the next word, and
a learned word has its share of all learning tokens that begin with that class. A new word is spelled out, subword by
subword. New words have as much of the probability as words that occur once have of the learning texts. A token's
score mixes this probability with that of the word counts, which rate a new word higher than its spelling does.

The counts cover all learning texts, however many words they have: texts are dealt into chunks, each chunk asks for
the counts of its own words, and nothing is gathered but those answers. The attention model learns from all of them too: its classes come from sums
over the texts' subwords, and its weights from training on one part of the texts, then on all others side by side,
whose weights are averaged. A task holds the texts of one part at a time, and only sums by token reach the driver.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.attention import WIDTH, AttentionModel, log10_probabilities, neighbour_signs, neighbour_sums, train, untrained
from headway.llm.buffers import LOWER, chunks, utf8, word_hashes, words
from headway.llm.language_id import in_fold
from headway.llm.shared import written

CHUNK = 8 << 20
#: Words that are hashed at once, which takes many times their length in memory.
HASHED = 1 << 17
#: The share of the attention model in a token's probability; the rest is the word counts'.
ATTENTION = 0.8
#: Passes over the first part of the texts, from random weights, and the rates of learning there and in the others.
PASSES, RATES = 3, (0.01, 0.003)
#: Weights are summed as whole multiples of 1 / STEPS, so that their sum does not depend on an order.
STEPS = 1 << 12
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Subword ids of words, from a file of base64 byte strings and ranks; `end` is the first free id."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.coding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})
        self.end = max(pairs.values()) + 1
        self.lengths = np.zeros(self.end, dtype=np.int64)
        for token, rank in pairs.items():
            self.lengths[rank] = len(token)

    def __reduce__(self) -> tuple:
        return Subwords, (self.ranks,)

    def spell(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a blank before it, and where each word's ids begin (one more than words)."""
        return self.cut(b" ".join([b"", *found]), np.fromiter(map(len, found), np.int64, len(found)) + 1)

    def cut(self, text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same of a text of words with a blank before each, that have `sizes` bytes with it."""
        ids = np.array(self.coding.encode_ordinary(text.decode()), dtype=np.int32)
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]) - self.lengths[ids], np.concatenate(([0], np.cumsum(sizes))))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `sizes` of them."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _lowered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Words of `sizes` bytes, lower-cased, each with a blank before it."""
    low = LOWER[data[_ranges(starts - 1, sizes + 1)]]
    low[np.cumsum(sizes + 1) - sizes - 1] = 32
    return low.tobytes()


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    cuts = range(0, max(1, len(starts)), HASHED)
    return np.concatenate([word_hashes(data, starts[i : i + HASHED], ends[i : i + HASHED]) for i in cuts])


def _tokens(texts: pa.Array, subwords: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes; each text's tokens as places in them (one past them for the end) and their borders; and
    the subword ids of all tokens with their borders."""
    offsets, data = utf8(texts)
    starts, ends, borders = words(offsets, data)
    distinct, first, place = np.unique(_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[first]
    ids, cuts = subwords.cut(_lowered(data, starts[first], sizes), sizes + 1)
    ids, cuts = np.append(ids, subwords.end).astype(np.int32), np.append(cuts, len(ids) + 1)
    tokens = np.insert(place, borders[1:], len(distinct))
    sizes = np.diff(cuts)[tokens]
    return distinct, tokens, borders + np.arange(len(borders)), ids[_ranges(cuts[tokens], sizes)], np.concatenate(([0], np.cumsum(sizes)))


def _sum_columns(width: int) -> list[str]:
    return ["place", *(f"v{i}" for i in range(width))]


def _rows(places: np.ndarray, values: np.ndarray) -> pa.Table:
    return pa.table([pa.array(places), *map(pa.array, values.T)], _sum_columns(values.shape[1]))


def _schema(width: int) -> str:
    return ", ".join(f"{name} long" for name in _sum_columns(width))


def _summed(rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """An array of `shape` that adds up `rows` by place."""
    table = rows.groupBy("place").agg(*(F.sum(name).alias(name) for name in _sum_columns(shape[1])[1:])).toArrow()
    total = np.zeros(shape, dtype=np.int64)
    total[table.column("place").to_numpy()] = np.stack([column.to_numpy() for column in table.columns[1:]], axis=1)
    return total


def fit_model(learning: DataFrame, subwords: Subwords, key: str = "doc_id", text: str = "text", part: int = CHUNK) -> AttentionModel:
    """An attention model of all the texts, in parts of about `part` bytes; of none, it is a model of empty texts."""
    end = subwords.end
    sent = learning.sparkSession.sparkContext.broadcast(subwords)
    texts = learning.select(F.xxhash64(key, text).alias("turn"), F.coalesce(text, F.lit("")).alias("text"))
    signs = neighbour_signs(end + 1)
    width = 2 + 2 * signs.shape[1]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((end + 1, width), dtype=np.int64)
        for batch in chunks(batches):
            _, _, _, ids, cuts = _tokens(batch.column("text"), sent.value)
            seen, sums = neighbour_sums(ids, end, signs)
            total[seen, :-1] += sums
            total[:, -1] += np.bincount(ids[cuts[:-1]], minlength=end + 1)
        seen = np.flatnonzero(total[:, 0])
        yield from _rows(seen, total[seen]).to_batches()

    sums = _summed(texts.select("text").mapInArrow(neighbours, _schema(width)), (end + 1, width))
    model = untrained(sums[:, :-1], sums[:, -1])
    count = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part
    parts = texts.withColumn("part", F.pmod("turn", F.lit(count)))
    first = parts.agg(F.min("part")).first()[0]
    model = _trained(model, parts.where(F.col("part") == first), sent, PASSES, RATES[0])
    return _trained(model, parts.where(F.col("part") > first), sent, 1, RATES[1])


def _trained(model: AttentionModel, parts: DataFrame, subwords: Broadcast, passes: int, rate: float) -> AttentionModel:
    """The model with the mean of the weights that training on each part gives. A token's vector counts as often as
    the part holds the token, other weights as often as it holds any."""
    sent, end = parts.sparkSession.sparkContext.broadcast(model), subwords.value.end
    others = [name for name in model.weights if name != "token"]

    def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([weights["token"], *(weights[name].reshape(-1, WIDTH) for name in others)])

    def changes(table: pa.Table) -> pa.Table:
        texts = table.sort_by([("turn", "ascending"), ("text", "ascending")]).column("text").combine_chunks()
        _, _, borders, ids, cuts = _tokens(texts, subwords.value)
        seen, weights = train(sent.value, ids, cuts[borders], end, passes, rate)
        before = flat(sent.value.weights | {"token": sent.value.weights["token"][seen]})
        times = np.full(len(before), len(ids))
        times[: len(seen)] = np.bincount(ids, minlength=end + 1)[seen]
        places = np.concatenate((seen, np.arange(end + 1, end + 1 + len(before) - len(seen))))
        moved = np.rint((flat(weights) - before).astype(np.float64) * times[:, None] * STEPS)
        return _rows(places, np.column_stack((times, moved.astype(np.int64))))

    old = flat(model.weights)
    total = _summed(parts.groupBy("part").applyInArrow(changes, _schema(1 + WIDTH)), (len(old), 1 + WIDTH))
    new = (old + total[:, 1:] / STEPS / np.maximum(total[:, :1], 1)).astype(np.float32)
    weights, at = {"token": new[: end + 1]}, end + 1
    for name in others:
        size = model.weights[name].size // WIDTH
        weights[name] = new[at : at + size].reshape(model.weights[name].shape)
        at += size
    return replace(model, weights=weights)


def score_texts(docs: DataFrame, learn: str, subwords: Subwords, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every row; scores are log10.

    `learn` names a boolean column that marks the rows to learn from. Null texts are empty: one token, the end.
    `n_known` counts the tokens that occur in the learning texts.
    """
    model = fit_model(docs.where(learn), subwords, key, text)
    sent = docs.sparkSession.sparkContext.broadcast((model, subwords))
    texts = docs.select(F.col(key).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))
    size, ends = texts.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    pieces = 1 + (size or 0) // CHUNK
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(pieces))).repartition("chunk")

    def count(table: pa.Table) -> pa.Table:
        offsets, data = utf8(table.column("text").combine_chunks())
        starts, stops, borders = words(offsets, data)
        distinct, place = np.unique(_hashes(data, starts, stops), return_inverse=True)
        learned = np.repeat(table.column("learn").to_numpy(), np.diff(borders))
        counts = np.bincount(place[learned], minlength=len(distinct))
        return pa.table({"chunk": np.full(len(distinct), table.column("chunk")[0].as_py()), "word": distinct.view(np.int64), "n": counts})

    everywhere = Window.partitionBy("word")
    counted = texts.select("chunk", "learn", "text").groupBy("chunk").applyInArrow(count, "chunk long, word long, n long")
    counted = counted.select("chunk", "word", "n", F.sum("n").over(everywhere).alias("c"), (F.min("chunk").over(everywhere) == F.col("chunk")).alias("once"))
    counted = written(counted.where("c > 0"), "word-counts")
    total, kinds, single = counted.agg(F.sum("n"), F.count_if("once"), F.count_if(F.col("c") == 1)).first()
    total, kinds = ends + (total or 0), (ends > 0) + kinds
    new = (1 + single) / (2 + total)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        model, subwords = sent.value
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in (("id", table.schema.field("id").type), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))})
        distinct, tokens, borders, ids, cuts = _tokens(table.column("text").combine_chunks(), subwords)
        seen = np.zeros(len(distinct) + 1)
        seen[-1] = ends
        seen[np.searchsorted(distinct, counts.column("word").to_numpy().view(np.uint64))] = counts.column("c").to_numpy()
        base = (seen + 1) / (total + kinds + 1)
        each = log10_probabilities(model, ids, cuts[borders], subwords.end)
        begin = ids[cuts[:-1]]
        share = seen[tokens] / np.maximum(model.begun[model.classes[begin]], 1)
        known = (1 - new) * share * 10.0 ** (each[cuts[:-1]] - model.within[begin])
        spelled = new * 10.0 ** np.add.reduceat(each, cuts[:-1], dtype=np.float64)
        both = np.log10(ATTENTION * (known + spelled) + (1 - ATTENTION) * base[tokens])
        sums = [np.add.reduceat(x, borders[:-1]) for x in ((seen > 0)[tokens].astype(np.int64), np.log10(base)[tokens], both)]
        return pa.table([table.column("id"), pa.array(np.diff(borders)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    schema = texts.select("id", *(F.lit(0).cast(kind).alias(name) for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")))).schema
    scored = texts.groupBy("chunk").cogroup(counted.select("chunk", "word", "c").groupBy("chunk")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of every document, learned from six sevenths of them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        subwords = Subwords(file.read())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~in_fold("doc_id", 7, 2)).alias("learn"))
    scored = score_texts(docs, "learn", subwords)
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), *scored.columns[1:])
