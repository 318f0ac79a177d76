"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram of letters is bound by multiplying its letters'
vectors, each permuted by its place; a text is the bundle (sum) of its trigrams. A language's prototype
bundles the texts labelled with it, each weighing the same, less what all languages have in common. A text
gets the language whose prototype has the largest cosine with it.

Learning keeps one vector per language and task, so a language with most of the texts costs no more than
another, and prediction reads each text once, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.buffers import chunks, code_points, utf8

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letters share this many vectors; 0 stands for a gap between words.
LETTERS = 4096
#: Distinct trigrams whose vectors are held at once.
BLOCK = 16384


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The vector number of every code point; 0 for all but letters."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(letter, 1 + np.arange(0x110000) % (LETTERS - 1), 0)


@lru_cache(1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    one = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
    return np.roll(one, 2, axis=1), np.roll(one, 1, axis=1), one


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, trigram and count for each distinct trigram of each text; gaps mark where words begin and end."""
    offsets, points = code_points(*utf8(pc.utf8_lower(column.fill_null(""))))
    symbols = np.zeros(len(points) + 2 * len(column), dtype=np.int64)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    symbols[np.arange(len(points)) + 2 * rows + 1] = _symbols()[points]  # a gap before and after each text
    owner = np.repeat(np.arange(len(column)), np.diff(offsets) + 2)
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0  # of a run of gaps one is kept
    kept[:-1] |= (symbols[1:] > 0) & (symbols[:-1] == 0)
    symbols, owner = symbols[kept], owner[kept]
    a, b, c = symbols[:-2], symbols[1:-1], symbols[2:]
    whole = (b > 0) & (owner[:-2] == owner[2:])
    keys, counts = np.unique(((owner[:-2] << 36) | (a << 24) | (b << 12) | c)[whole], return_counts=True)
    return keys >> 36, keys & (2**36 - 1), counts


def _bound(grams: np.ndarray) -> np.ndarray:
    first, second, third = _letter_vectors()
    return first[grams >> 24] * second[(grams >> 12) & 4095] * third[grams & 4095]


def _bundles(rows: np.ndarray, grams: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` rows the weighted sum of its trigrams' vectors; zeros where it has none.

    At most BLOCK distinct trigrams are bound at once, so that memory doesn't grow with their number.
    """
    distinct, place = np.unique(grams, return_inverse=True)
    out = np.zeros((count, DIMENSIONS), dtype=np.float32)
    for low in range(0, len(distinct), BLOCK):
        bound = _bound(distinct[low : low + BLOCK]).astype(np.float32)
        own = np.flatnonzero((place >= low) & (place < low + BLOCK))
        borders = np.searchsorted(rows[own], np.arange(count + 1))
        for row in np.flatnonzero(np.diff(borders)):
            part = own[borders[row] : borders[row + 1]]
            out[row] += weights[part].astype(np.float32) @ bound[place[part] - low]
    return out


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language of the rows that have one; rows without letters add nothing.

    The driver receives DIMENSIONS numbers per language, whatever the number of rows.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in chunks(batches, "text"):
            rows, grams, counts = _trigrams(batch.column(0))
            weights = counts / np.bincount(rows, counts, batch.num_rows)[rows]
            names = np.array(batch.column(1).to_pylist(), dtype=object)[rows]
            for name in set(names):
                own, place = np.unique(grams[names == name], return_inverse=True)
                vector = _bundles(np.zeros(len(own), int), own, np.bincount(place, weights[names == name]), 1)[0]
                sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            columns = [pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "value"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(partial, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for name, place, value in sums.collect():
        found.setdefault(name, np.zeros(DIMENSIONS))[place] = value
    units = {name: v / max(np.linalg.norm(v), 1e-12) for name, v in sorted(found.items())}
    common = np.mean(list(units.values()), axis=0) if len(units) > 1 else 0
    return {name: (v - common) / max(np.linalg.norm(v - common), 1e-12) for name, v in units.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """`docs` without its text, with `lang_pred` and `score`.

    `score` is the cosine with the best prototype, 0 where it is negative. A text that is null or has no
    letter gets `und` and 0, as does every text if no prototype was learned. Of languages with equal
    cosines the first by name wins. Existing columns of these two names are replaced.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            vectors = _bundles(*_trigrams(batch.column(len(others))), batch.num_rows)
            norms = np.linalg.norm(vectors, axis=1)
            known = (norms > 0) & bool(names)
            cosines = vectors @ matrix.T / np.maximum(norms, 1e-12)[:, None] if names else np.zeros((len(norms), 1))
            best = cosines.argmax(axis=1)
            labels = np.where(known, np.array([*names, UNKNOWN], dtype=object)[best], UNKNOWN)
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(labels, pa.string()), pa.array(score)], [*others, "lang_pred", "score"])

    kept = docs.select(*others, text)
    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(predict, schema)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of `folds` parts, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prototypes = learn_prototypes(docs.where(~in_fold("doc_id", 4, 2)))
    return identify_language(docs.select("doc_id", "text", in_fold("doc_id", 4, 2).alias("held_out")), prototypes)
