"""Text quality by naive Bayes support vectors.

A text is the set of its byte n-grams, hashed into FEATURES places, and of the lengths up to which it repeats
one word in a row. Each place is scaled by the log of how
much more often good texts hold it than bad ones, and a linear hinge-loss model is fitted on the scaled sets
by dual coordinate descent. A logistic curve, fitted on texts that the weights have not seen, turns margins
into probabilities.

The model is fitted on at most `max_texts` labelled texts, those whose ids hash lowest; each reaches the
driver as a bitmap of FEATURES / 8 bytes, however long it is. Scoring reads each text once, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.buffers import CHUNK_BYTES, chunks, utf8, word_hashes, words
from headway.llm.language_id import in_fold
from headway.llm.shared import lowest, set_apart

FEATURES = 1 << 16
NGRAMS = (1, 2, 3)
#: Runs of one repeated word that are told apart; they take the first places.
RUNS = range(2, 10)
#: Labelled texts that a model is fitted on at most.
MAX_TEXTS = 6000


@dataclass(frozen=True)
class QualityModel:
    """A text's probability is the logistic of `slope` * (mean weight over the root of its set's size) + `offset`."""

    weights: np.ndarray
    slope: float
    offset: float


def _longest_runs(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """How often at most each text repeats one word in a row."""
    starts, ends, borders = words(offsets, data)
    hashes = word_hashes(data, starts, ends)
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[borders[:-1][borders[:-1] < len(hashes)]] = True
    first = np.flatnonzero(fresh)
    longest = np.zeros(len(offsets) - 1, dtype=np.int64)
    np.maximum.at(longest, np.searchsorted(borders, first, side="right") - 1, np.diff(first, append=len(hashes)))
    return longest


def _present(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, a vector of FEATURES zeros and ones; the same array each time."""
    offsets, data = utf8(column)
    flags = np.zeros(FEATURES, dtype=np.float32)
    for start, end, run in zip(offsets[:-1], offsets[1:], _longest_runs(offsets, data)):
        flags[:] = 0
        for first in range(start, end, CHUNK_BYTES):
            part = data[first : min(end, first + CHUNK_BYTES + max(NGRAMS) - 1)].astype(np.uint32)
            gram = np.zeros(len(part), dtype=np.uint32)
            for n in range(1, max(NGRAMS) + 1):
                if len(part) < n:
                    break
                gram = (gram[: len(part) - n + 1] << np.uint32(8)) | part[n - 1 :]
                if n in NGRAMS:
                    flags[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(16)] = 1
        flags[: len(RUNS)] = run >= np.array(RUNS)
        yield flags


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", max_texts: int = MAX_TEXTS) -> QualityModel:
    """A model of `label` (1 good, 0 bad); rows without a label or text are left out.

    With labels of one kind only, or none, the model gives every text the same probability: the share of good
    texts smoothed by one of each kind.
    """

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bits = [np.packbits(f > 0).tobytes() for f in _present(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), *batch.columns[1:]], ["bits", "label", "turn"])

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(F.col(key)).alias("turn"))
    rows = lowest(rows.where("text is not null and label in (0, 1)"), "turn", max_texts)
    sample = sorted(rows.mapInArrow(bitmaps, "bits binary, label int, turn long").limit(max_texts).collect(), key=lambda r: (r["turn"], r["label"], r["bits"]))
    good = np.array([r["label"] for r in sample], dtype=bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES, dtype=np.float32), 0.0, float(np.log(share / (1 - share))))
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8))).astype(np.uint16) for r in sample]
    del sample
    unseen = np.arange(len(sets)) % 5 == 0
    weights = _fit_margins([s for s, u in zip(sets, unseen) if not u], good[~unseen])
    margins = np.array([weights[s].sum() / max(len(s), 1) ** 0.5 for s in sets])
    slope, offset = _fit_logistic(margins[unseen], good[unseen])
    return QualityModel(weights.astype(np.float32), slope, offset)


def _fit_margins(sets: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights per feature, log-count ratios included, that minimise the hinge loss by dual coordinate descent."""
    counts = np.ones((2, FEATURES))
    for own, kind in zip(sets, good):
        counts[int(kind), own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(good, 1.0, -1.0)
    values = [(ratio[s] / max(len(s), 1) ** 0.5).astype(np.float32) for s in sets]
    squares = np.array([v @ v for v in values]) + 1e-9
    limits = cost * len(sets) / (2 * np.where(good, good.sum(), (~good).sum()).clip(1))  # both kinds weigh the same
    dual, weights, order = np.zeros(len(sets)), np.zeros(FEATURES), np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(sets)):
            gradient = signs[i] * (weights[sets[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), limits[i])
            if new != dual[i]:
                weights[sets[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights * ratio


def _fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of least loss, by Newton's method with a weak pull to zero."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        gradient = x.T @ (p - good) + 1e-2 * found
        found -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient), -5, 5)
    return float(found[0]), float(found[1])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """`docs` with `score`, the probability that a text is good, and `predicted`, 1 from `threshold` on.

    Null and empty texts have no n-gram and get the curve's value for margin 0. Existing columns of these two
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    place = kept.index(text)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            margins = np.array([f @ model.weights / max(f.sum(), 1) ** 0.5 for f in _present(batch.column(place))], dtype=float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*kept, "score", "predicted"])

    return docs.select(*kept).mapInArrow(scores, docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)


def accepted(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of `docs` whose texts are predicted to be good, their columns unchanged."""
    found = score_quality(set_apart(docs), model, f"own_{text}").where("predicted = 1")
    return found.select(*(F.col(f"own_{c}").alias(c) for c in docs.columns))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and quality label of the documents that may be learned from; of repeated labels the largest counts."""
    usable = labels.where(~in_fold("doc_id", 5, 0)).groupBy("doc_id").agg(F.max("quality").alias("label")).where("label is not null")
    return docs.select("doc_id", "text").join(usable, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    held = in_fold("doc_id", 5, 0).alias("held_out")
    return score_quality(docs.select("doc_id", held, "text"), model).drop("text")
