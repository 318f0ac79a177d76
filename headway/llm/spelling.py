"""Spelling variants: words one edit apart, grouped under their most frequent form.

Near words are found by asymmetric chunks. A word is cut into two disjoint chunks, its halves; one inserted, deleted or
replaced character leaves at least one half as it was, moved by one place at most. Of the other half, cut again, one
quarter is left in the same way, and is joined to the first to tell more words apart. Every word also gives the
positional grams that these parts of a word of its own length, or one shorter, can match there. Parts and grams are
joined, and the words of each match verified by their edit distance. Parts that very many words share are split over
many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.shared import written

#: Characters that a word has at least, and occurrences.
LENGTH = 7
COUNT = 2
#: How much more frequent a word must be than another one to be its form.
RATIO = 10
#: Different words that a task counts before it passes them on.
HELD = 200_000
#: A part is split over tasks if so many words have it and it has this share of all parts.
LARGE, SHARE = 1000, 1e-5


def word_counts(docs: DataFrame, text: str = "text", length: int = LENGTH, count: int = COUNT) -> DataFrame:
    """`word` and `n`, its occurrences: longest runs of letters A to Z, lower-cased, and U+00C0 to U+00FF, as they are.

    Words of fewer than `length` characters or `count` occurrences are left out. A null text has no words.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{length},}}")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for line in pc.ascii_lower(batch.column(0)):
                if line.is_valid:
                    counts.update(run.findall(line.as_py()))
                if len(counts) >= HELD:
                    yield passed(counts)
                    counts = Counter()
        yield passed(counts)

    def passed(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def _parts(word: str) -> list[Column]:
    """`gram`, a hash of what is left of a word of `size` characters when a quarter of it is taken out, last quarter
    first, and `before`: a word that has these characters in front kept an earlier one too (0: there is none).

    For a longer word the part behind the quarter is read from its end, so it may be moved by one place.
    """
    a = "(size div 2)"
    b, c = f"({a} div 2)", f"({a} + (size - {a}) div 2)"
    kept = (f"left({word}, {c})", f"concat(left({word}, {a}), right({word}, size - {c}))", f"concat(left({word}, {b}), right({word}, size - {a}))", f"right({word}, size - {b})")
    rows = [f"struct(xxhash64(size, {i}, {k}) as gram, {n} as before)" for i, (k, n) in enumerate(zip(kept, (0, c, a, b)))]
    return [F.expr(f"inline(array({', '.join(rows)}))")]


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `other` and `other_n` for each two rows of `words` (distinct `word`, and `n`) exactly one
    inserted, deleted or replaced character apart, in both directions."""
    cut = words.withColumn("size", F.length("word")).select("word", "n", *_parts("word"))
    sized = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.expr("explode(array(length(word) - 1, length(word)))").alias("size"))
    grams = sized.select("other", "other_n", *_parts("other"))
    cut = cut.drop("before")

    limit = max(LARGE, int(4 * words.count() * SHARE))
    common = cut.groupBy("gram").agg(F.count("*").alias("size")).where(F.col("size") > limit)  # 1 / SHARE rows at most
    common = F.broadcast(common.select("gram", F.ceil(F.col("size") / limit).cast("int").alias("parts")))
    every = "explode(sequence(0, coalesce(parts, 1) - 1))"
    dealt = "cast(pmod(xxhash64({0}), coalesce(parts, 1)) as int) as {1}"
    cut = cut.join(common, "gram", "left").selectExpr("word", "n", "gram", dealt.format("word", "x"), f"{every} as y")
    grams = grams.join(common, "gram", "left").selectExpr("other", "other_n", "gram", "before", dealt.format("other", "y"), f"{every} as x")

    # An edit between two quarters keeps more than one key; the pair is taken by the first of them alone.
    first = "before = 0 or left(word, before) <> left(other, before)"
    found = cut.join(grams, ["gram", "x", "y"]).where(first).where(F.levenshtein("word", "other", 1) == 1)
    # A pair of unequal length was found from the shorter word only.
    here = "struct(word, n, other, other_n)"
    back = "struct(other as word, other_n as n, word as other, n as other_n)"
    return found.select(F.expr(f"inline(if(length(word) = length(other), array({here}), array({here}, {back})))"))


def spelling_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` for every row of `words`, a table of distinct `word` and `n`.

    A word's form is its most frequent near word (of equals the first by character codes), if that one occurs `ratio`
    times as often or more, else null. Its root is where its forms end, the word itself if it has none. `n_near` counts
    its near words. As counts rise with every form, each chain ends.
    """
    words = written(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "near-words")

    roots, moved = near.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:  # each pass doubles the steps that are followed
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = written(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
