"""Licence statements in texts, found by their likeness to templates: notices of a sentence and full licence texts.

A text is normalised to lower-case words of letters and digits, across its line breaks. The likeness of a stretch of
words to a template is the Dice coefficient of their word bigrams, 2 * shared / (length + length); a bigram is shared
as often as both have it. A coefficient of t needs t / (2 - t) of the template's bigrams within (2 - t) / t times its
length, so a template is only compared where a text holds so many of them that close together.

There every beginning is tried with every end. A stretch gains by each bigram of the template next to it that it does
not yet hold often enough, so the best ones never begin between two neighbouring bigrams that both occur no more often
nearby than in the template: a copy of a long licence has few beginnings to try. All steps are DataFrame operations on
one read of the texts, without a shuffle. The templates are part of the plan, so there should be hundreds at most.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual wordings of licence notices, and the full texts.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
TEMPLATES |= {f"{path.stem} text": path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
LIKENESS = 0.8


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "), " "), lambda w: w != "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _listed(grams: list[str]) -> str:
    return ", ".join(f"'{gram}'" for gram in grams)


def _apart(found: Column) -> Column:
    """Of an array of stretches, best first, those that overlap none before them."""
    def add(kept: Column, x: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] <= x["last"]) & (x["first"] <= k["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(x)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def _statements(name: str, grams: list[str], likeness: float) -> Column:
    """The stretches of `held`, a text's bigrams with their places, that are like one template; null if none can be."""
    size = len(grams)
    longest = math.floor(size * (2 - likeness) / likeness + 1e-9)
    least = math.ceil(size * likeness / (2 - likeness) - 1e-9)
    levels: dict[int, list[str]] = {}
    for gram, count in sorted(Counter(grams).items()):
        levels.setdefault(count, []).append(gram)
    most = " ".join(f"when x.gram in ({_listed(own)}) then {count}" for count, own in sorted(levels.items()))
    own = F.expr(f"filter(transform(held, x -> struct(x.gram, x.at, case {most} end as most)), x -> x.most is not null)")

    def crowded(own: Column) -> Column:
        near = F.exists(F.transform(own, lambda x, i: F.get(own, i + (least - 1))["at"] < x["at"] + longest), lambda x: F.coalesce(x, F.lit(False)))
        return F.when(near, _bound(F.sort_array(own), placed))

    def placed(own: Column) -> Column:
        """Adds to each place where its bigram has occurred, and will have, as often again as in the template."""
        def same(x: Column, other: Column, none: int) -> Column:
            return F.when(other["gram"] == x["gram"], other["at"]).otherwise(none)

        around = F.transform(own, lambda x, i: F.struct(x["at"].alias("at"), same(x, F.get(own, i - x["most"]), -1 - longest).alias("back"), same(x, F.get(own, i + x["most"]), 2**31 - 1).alias("ahead")))
        return _bound(F.sort_array(around), compared)

    def compared(hits: Column) -> Column:
        def best(x: Column, i: Column) -> Column:
            before = F.get(hits, i - 1)
            joined = (before["at"] == x["at"] - 1) & (before["ahead"] > before["at"] + longest) & (x["back"] < x["at"] - longest)
            enough = F.get(hits, i + (least - 1))["at"] < x["at"] + longest
            return F.when(enough & ~F.coalesce(joined, F.lit(False)), ends(x["at"], F.slice(hits, i + 1, longest)))

        def ends(start: Column, following: Column) -> Column:
            def add(a: Column, x: Column) -> Column:
                shared = a["shared"] + F.when(x["back"] < start, 1).otherwise(0)
                dice = 2 * shared / (x["at"] - start + (1 + size))
                better = (x["at"] < start + longest) & (dice > -a["unlike"])
                kept = F.when(better, F.struct((-dice).alias("unlike"), start.alias("first"), x["at"].alias("last"), (-shared).alias("order"))).otherwise(a["best"])
                return F.struct(shared.alias("shared"), F.when(better, -dice).otherwise(a["unlike"]).alias("unlike"), kept.alias("best"))

            nothing = F.struct(F.lit(0.0).alias("unlike"), start.alias("first"), start.alias("last"), F.lit(0).alias("order"))
            return F.aggregate(following, F.struct(F.lit(0).alias("shared"), F.lit(0.0).alias("unlike"), nothing.alias("best")), add, lambda a: a["best"])

        # Sorted upwards, the most similar comes first.
        like = F.array_sort(F.filter(F.transform(hits, best), lambda x: x["unlike"] <= -likeness))
        return F.transform(_bound(like, _apart), lambda x: F.struct(x["order"].alias("order"), x["unlike"].alias("unlike"), F.lit(name).alias("license"), x["first"].alias("first"), x["last"].alias("last")))

    return F.when(F.size("held") >= least, _bound(own, crowded))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, likeness: float = LIKENESS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `line` (from 0), `license` and `likeness` of each licence statement; `line` is where it begins.

    Of stretches like one template that overlap, the most similar counts, then the first. Of different templates' that
    overlap, the one that shares most with its template counts, then the most similar, then the first by name. Null
    texts and texts or templates of fewer than two words are like nothing; repeated statements and rows are reported
    each time.
    """
    known = {name: grams for name, grams in ((n, _bigrams(t)) for n, t in sorted(templates.items())) if grams}
    if not known:
        return docs.select(key, F.lit(0).alias("line"), F.lit("").alias("license"), F.lit(0.0).alias("likeness")).where(F.lit(False))

    # A generator of one row keeps the optimizer from repeating costly expressions where their results are read.
    rows = docs.select(key, F.col(text).alias("said"), F.explode(F.array(_words(F.col(text)))).alias("words")).where("size(words) > 1")
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    rows = rows.select(key, "said", F.explode(F.array(pairs)).alias("pairs"))
    held = F.expr(f"filter(transform(pairs, (gram, at) -> struct(gram, at)), x -> x.gram in ({_listed(sorted(set().union(*known.values())))}))")
    rows = rows.select(key, "said", F.explode(F.array(held)).alias("held")).where("size(held) > 0")
    found = F.flatten(F.filter(F.array(*(_statements(n, g, likeness) for n, g in known.items())), lambda x: x.isNotNull()))
    rows = rows.select(key, "said", F.explode(F.array(F.array_sort(found))).alias("found")).where("size(found) > 0")
    rows = rows.select(key, "said", F.explode(_apart(F.col("found"))).alias("found"))
    sizes = F.transform(F.split("said", "\n"), lambda line: F.size(_words(line)))
    # Words are counted off line by line until the statement's first one is reached.
    begin = F.struct(F.col("found.first").alias("left"), F.lit(0).alias("line"))
    passed = F.aggregate(sizes, begin, lambda a, size: F.when(a["left"] >= size, F.struct((a["left"] - size).alias("left"), (a["line"] + 1).alias("line"))).otherwise(F.struct(F.lit(-1).alias("left"), a["line"].alias("line"))))
    return rows.select(key, passed["line"].alias("line"), F.col("found.license").alias("license"), (-F.col("found.unlike")).alias("likeness"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
