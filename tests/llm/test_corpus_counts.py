"""Exact copies, source divergence and spelling variants on small tables made up for these tests, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from headway.llm import exact_dedup, source_divergence, spelling

RANDOM = random.Random(11)
COLUMNS = "doc_id long, text string, lang string, source string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERMS = ["sun", "Über", "a", "naïve", "eightlet", "eightlets", "sixteenlettersxx", "seventeenletterss", "x" * 40, "日本語", "Sun", "ß"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(RANDOM.choices(TERMS, k=RANDOM.randint(1, 60))) for _ in range(70)]
    texts += [texts[1].upper(), texts[1], texts[2].swapcase(), "", None, "ÜBER", "über", "12 !", "long " * 9000] + ["Same"] * 1100
    rows = [(i, t, None if i % 7 == 0 else "xx" if i % 3 else "yy", None if i % 5 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, texts[3], "zz", "lone"), (None, texts[4], "", ""), (None, "no key", "zz", "lone")], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def normal(text: str | None) -> str:
    return (text or "").translate(LOWER)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[normal(r["text"])].append(r["doc_id"])
    expected = Counter()
    for text, keys in groups.items():
        keys.sort(key=lambda k: -1 if k is None else k)
        digest = hashlib.sha256(text.encode()).digest()
        expected.update((k, keys[-1], len(keys), i == len(keys) - 1, digest) for i, k in enumerate(keys))
    assert Counter((*r[:4], bytes(r[4])) for r in exact_dedup.text_groups(docs).collect()) == expected


def test_rows_without_copies_keep_their_columns(docs, empty):
    extra = docs.withColumns({"sha": F.lit("own"), "repeated": F.lit(1), "row": F.lit(2.0)})
    kept = exact_dedup.distinct_texts(extra)
    assert kept.schema == extra.schema
    rows = kept.collect()
    assert len(rows) == len({normal(r["text"]) for r in docs.collect()}) == len({normal(r["text"]) for r in rows})
    assert exact_dedup.distinct_texts(empty).count() == exact_dedup.text_groups(empty).count() == 0


def test_repeated_hashes_are_always_found(spark):
    hashes = spark.range(3000).selectExpr("xxhash64(id) as hash").union(spark.range(500).selectExpr("xxhash64(id)"))
    asked = exact_dedup.possibly_repeated(hashes, 3500)
    rows = spark.range(3000).select("id", asked(F.xxhash64("id")).alias("may")).collect()
    assert all(r["may"] for r in rows if r["id"] < 500)
    assert sum(r["may"] for r in rows if r["id"] >= 500) < 50


def divergence(rows, least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        own = {g: c for g, c in counts.items() if g[0] == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        shared = shares(sum(own.values(), Counter()))
        p = {g: shares(c) for g, c in own.items()}
        for g in own:
            pairs = [(-sum((p[g][t] - p[h][t]) ** 2 // (p[g][t] + p[h][t]) for t in kept), h[1].encode()) for h in own if h != g]
            terms = [(-((p[g][t] - shared[t]) ** 2 // (p[g][t] + shared[t])), t.encode()) for t in kept if own[g][t] and p[g][t] > shared[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(*g, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_divergence(docs, empty, monkeypatch):
    rows = [tuple(r) for r in docs.collect()]
    expected = divergence(rows, 10, 4)
    assert {r[3] for r in expected} > {"x" * 40, "日本語"}
    assert {tuple(r) for r in source_divergence.source_divergence(docs, top=4).collect()} == expected
    monkeypatch.setattr(source_divergence, "BLOCK", 5)  # a few terms at a time
    assert {tuple(r) for r in source_divergence.source_divergence(docs, top=4).collect()} == expected
    assert source_divergence.source_divergence(empty).count() == 0


def near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_groups(spark, empty, monkeypatch):
    base = ["".join(RANDOM.choices("abé", k=RANDOM.randint(7, 11))) for _ in range(60)] + ["z" * 300, "z" * 301]
    words = {w: 10 ** RANDOM.randint(0, 4) + 1 for w in base}
    for w in base[:40]:
        i = RANDOM.randrange(len(w))
        for changed in (w[:i] + w[i + 1 :], w[:i] + "ñ" + w[i:], w[:i] + "ñ" + w[i + 1 :]):
            words.setdefault(changed, RANDOM.randint(2, 30))
    words |= {"qqqqqqq": 5000, "qqqqqqr": 300, "qqqqqrr": 20}
    words = {w: n for w, n in words.items() if len(w) >= 7}
    others = {w: [o for o in words if o != w and near(w, o)] for w in words}
    forms = {w: min(o, key=lambda x: (-words[x], x)) for w, o in others.items() if o}
    forms = {w: f for w, f in forms.items() if words[f] >= 10 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    expected = {(w, forms.get(w), root(w), n, len(others[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert any(root(w) != f for w, f in forms.items())
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_groups(table).collect()} == expected
    monkeypatch.setattr(spelling, "LARGE", 1)  # every shared part is split
    found = spelling.spelling_groups(table).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert spelling.spelling_groups(spelling.word_counts(empty)).count() == 0


def test_words_are_counted_by_longest_runs(spark):
    rows = [("Zürich's Bahnhof, BAHNHOF bahnhofs", ), ("bahnhof ÉCOLIERS écoliers", ), (None, ), ("Écoliers éco liers", )]
    found = spelling.word_counts(spark.createDataFrame(rows, "text string"))
    assert {tuple(r) for r in found.collect()} == {("bahnhof", 3), ("Écoliers", 2)}
