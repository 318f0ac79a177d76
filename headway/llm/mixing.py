"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's rows are shuffled by a hash of their key and laid end to end, and this line of tokens is cut into
blocks of equal length. The multiples of the golden ratio, modulo 1, fill the unit interval evenly; each falls on
the target share of one source, so the sequence says which source comes next, and any stretch of it is close to
the targets. The n-th slot of a source takes its n-th block, starting anew at the end of the line. Slots that
a source lacks for its target, as small ones may, are added at hashed places, and its last slot is shortened.

A source may hold most rows: running totals are taken within hashed buckets of a source and over the buckets'
sums, never over a source in one task. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.shared import checkpointed

GOLDEN = 0.6180339887498949
#: Tokens in a block, whatever the size of the input.
BLOCK = 1024
#: Hashed parts of each source for running totals, and cells of the unit interval that slots are looked up in.
PARTS = 1024
CELLS = 1024


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column, total_times: float = 1.0, most_times: int = 3) -> DataFrame:
    """Adds `target` to one row per source with `number` and `source_size`.

    Targets share `total_times` the sum of all sizes by weight. None exceeds `most_times` its source's size;
    what is left over is shared again by weight among the others, until none does.
    """
    rows = sizes.withColumn("weight", weights).withColumn("cap", F.col("source_size") * F.lit(most_times))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_times - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    # Taken by rising ratio, the sources before the first open one are at their cap; its level holds for the rest.
    rows = rows.withColumn("level", level).withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    first = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "number", F.col("level").alias("level")))).over(everything)
    return rows.withColumn("target", F.when(F.col("open"), first["level"] * F.col("weight")).otherwise(F.col("cap")).cast("double")).drop("weight", "cap", "level", "open")


def running_total(rows: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds `name`, the sum of `value` over the rows of the same `group` that come before: by `part`, then `order`."""
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("part_sum"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, part, F.coalesce(F.sum("part_sum").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(sums, [group, part]).withColumn(name, start).drop("part_start")


def mix(sizes: DataFrame, targets: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix as rows of `slot`, `key`, `first` and `length`: which stretch of which row comes when.

    `sizes` has `key`, `number` (of the source) and `size` in tokens; `targets` has `number`, `source_size` and
    `target`. The sum of a source's lengths is its target, rounded. An added slot has the number of another, and
    belongs beside it. Rows of size 0 are never taken. Rows with equal keys and sizes take turns in an order of no consequence.
    """
    shares = targets.where("target > 0").withColumn("end", F.sum("target").over(Window.orderBy("number")))
    total = F.sum("target").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    block = F.lit(BLOCK).cast("long")
    shares = shares.select("number", "source_size", F.round("target").cast("long").alias("take"), ((F.col("end") - F.col("target")) / total).alias("low"), (F.col("end") / total).alias("high"), block.alias("block"), F.ceil(total / block).alias("slots"))
    cell = F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell")
    cells = shares.select("*", cell)

    # Slots are numbered in runs of PARTS, each run made where it is used.
    runs = shares.agg(F.max("slots").alias("slots")).select("slots", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("slots") / PARTS))).alias("run"))
    slots = runs.repartition("run").select("run", "slots", F.explode(F.sequence(F.col("run") * PARTS, F.col("run") * PARTS + (PARTS - 1))).alias("slot")).where("slot < slots").drop("slots")
    point = F.col("slot") * F.lit(GOLDEN) - F.floor(F.col("slot") * F.lit(GOLDEN))
    slots = slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
    slots = slots.join(cells, "cell").where("point >= low and (point < high or high >= 1)")
    ranked = running_total(slots.withColumn("one", F.lit(1).cast("long")), "number", "run", ["slot"], "one", "rank")
    ranked = ranked.select("number", "slot", "source_size", "block", "take", "rank")
    given = slots.groupBy("number").agg(F.count("*").alias("given"))
    needed = F.ceil(F.col("take") / F.col("block"))
    lacking = shares.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0).cast("long"))).where(F.col("given") < needed)
    lacking = lacking.select("*", F.explode(F.sequence("given", needed - 1)).alias("rank"))
    ranked = ranked.unionByName(lacking.select("number", F.pmod(F.xxhash64("number", "rank"), "slots").alias("slot"), "source_size", "block", "take", "rank"))
    begin = F.col("rank") * F.col("block")
    ranked = ranked.select("number", "slot", "source_size", "block", begin.alias("begin"), F.least(begin + F.col("block"), "take").alias("end")).where("begin < end")
    # A slot that runs over the end of its source's line continues at the line's start.
    lap = F.explode(F.sequence(F.floor(F.col("begin") / F.col("source_size")), F.floor((F.col("end") - 1) / F.col("source_size")))).alias("lap")
    ranked = ranked.select("*", lap).select("number", "slot", "block", F.greatest(F.col("begin") - F.col("lap") * F.col("source_size"), F.lit(0)).alias("begin"), F.least(F.col("end") - F.col("lap") * F.col("source_size"), "source_size").alias("end"))
    wanted = ranked.select("*", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block")), F.floor((F.col("end") - 1) / F.col("block")))).alias("piece"))

    shuffled = sizes.where("size > 0").withColumn("turn", F.xxhash64(F.col(key), F.lit("order"))).withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    line = running_total(shuffled, "number", "part", ["turn", key, "size"], "size", "start")
    line = line.join(shares.select("number", "block"), "number")
    pieces = line.select("number", key, "start", "size", F.explode(F.sequence(F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block")))).alias("piece"))
    first = F.greatest("begin", "start", F.col("piece") * F.col("block"))
    last = F.least("end", F.col("start") + F.col("size"), (F.col("piece") + 1) * F.col("block"))
    both = wanted.join(pieces, ["number", "piece"])
    return both.select("slot", key, (first - F.col("start")).alias("first"), (last - first).alias("length")).where("length > 0")


def _mixed(docs: DataFrame, key: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The rows' sizes with their sources' targets, and the mix. The sizes are checkpointed, so that texts are read once."""
    rows = checkpointed(docs.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    targets = source_targets(totals, (F.col("number") - 1) % 3 + 1)
    numbered = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(key, "number", "size", "source_size", "target")
    return numbered, mix(numbered.select(key, "number", "size"), targets.select("number", "source_size", "target"), key)


def mixed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself, weighed as in `mix_sources`: `slot`, `key`, `first` and `text` of every stretch it takes.

    A stretch begins with word `first` of its row (from 0) and keeps the white space between its words. Sorted by
    `slot`, the rows are in the order of the mix; words taken several times are there as often.
    """
    _, stretches = _mixed(docs, key, text, source)
    # All stretches of a row meet its text once.
    taken = stretches.groupBy(key).agg(F.collect_list(F.struct("slot", "first", "length")).alias("stretches"))
    words = F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    rows = docs.select(key, text).join(taken, key).select(key, "stretches", F.explode(F.array(words)).alias("words"))
    rows = rows.select(key, "words", F.explode("stretches").alias("stretch"))
    said = F.array_join(F.slice("words", F.col("stretch.first").cast("int") + 1, F.col("stretch.length").cast("int")), "")
    return rows.select("stretch.slot", key, "stretch.first", F.regexp_replace(said, r"[\x20\x09-\x0D]+$", "").alias(text))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """`key`, `size`, `source_size`, `target` and `taken` of every row, mixed with the weights 1, 2, 3 in turn.

    Sources are weighed in the order of their names by code point; rows without one are a source of their own,
    the last. Sizes are word counts, 0 for null texts. `taken` counts the words that the mix takes from a row,
    repeats included: at most three times its size.
    """
    numbered, stretches = _mixed(docs, key, text, source)
    taken = stretches.groupBy(key).agg(F.sum("length").alias("taken"))
    return numbered.join(taken, key, "left").select(key, "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of all documents takes each document's words."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
