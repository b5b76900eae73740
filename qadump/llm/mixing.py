"""Mix sources to target weights: how many times each document enters the training mix.

A source's target is a share of all words by its weight, at most three times
its own size.  Every document first gets the whole copies that are certain
for its source.  What is missing is filled by Pareto order sampling: documents
are ranked by random odds divided by their inclusion odds, and the first ones
are taken until the source has its words.  Inclusion odds grow with the square
root of a document's length, since longer texts hold more connected writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qadump.workspace import new_run_dir, stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
RANK_PARTS = 4096
# The odds of the shortest and longest documents, as multiples of those of a document of mean length.
LENGTH_ODDS = (0.25, 4.0)
FILLS = 3


def mix_documents(spark, folder: str) -> DataFrame:
    """Words that the mix takes from every document of a landing folder."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """One row per row of docs with its size in words, its source's size and target, and its copies.

    Sources in code point order, the null source last, get the weights in
    turn.  A null or blank text has no words and no copies beyond the certain
    ones.  The random odds depend on doc_id and seed alone, so reruns agree and
    repeated rows share their fate unless the last free word lies between them.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    rows = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), f"{folder}/sizes")
    targets = source_targets(rows, weights)
    share = F.col("target") / F.col("source_size")
    chance = F.col("chance")
    rows = (
        _on_source(rows, targets)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(share)).otherwise(0))
        .withColumn("chance", F.when(F.col("source_size") > 0, share - F.col("copies")).otherwise(0.0))
        .withColumn("odds", chance / (1 - chance))
        .withColumn("rank", F.when((chance > 0) & (F.col("size") > 0), random_odds(seed) / (F.col("odds") * length_odds())))
        .withColumn("sampled", F.lit(0))
    )
    rows = stage(rows, f"{folder}/ranked")
    for fill in range(FILLS):
        rows = stage(_take(rows), f"{folder}/fill{fill}")
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("sampled")).alias("copies"))


def random_odds(seed: int) -> Column:
    """Odds u / (1 - u) of a number u between 0 and 1 that doc_id and seed decide."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return u / (1 - u)


def length_odds() -> Column:
    """By how much a document's inclusion odds exceed those of a document of its source's mean size."""
    least, most = LENGTH_ODDS
    return F.greatest(F.lit(least), F.least(F.lit(most), F.sqrt(F.col("size") / F.col("mean_size"))))


def source_targets(rows: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Per source its size, the mean size of its texts with words, and its target: weight times a common level, at most three times the size.

    The level is the one at which all targets add up to all words.  Sources
    are capped in the order of cap over weight, so it follows from running
    sums over the (few) sources.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - spent) / open_weight
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    sources = sources.withColumn("level", F.max(fits).over(everything))
    return sources.select("source", "source_size", "mean_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["_source"]), "left").drop("_source")


def _take(rows: DataFrame) -> DataFrame:
    """Add a copy of the best-ranked documents that fit into the words their source still lacks.

    Ranks are cut into parts, so the running sum of one large source is
    computed by many tasks.  Documents longer than the gap are passed over,
    which lets the next round close it with shorter ones.
    """
    missing = rows.groupBy("source").agg(
        (F.max("target") - F.sum((F.col("copies") + F.col("sampled")) * F.col("size"))).alias("missing")
    )
    rows = _on_source(rows, missing)
    spread = F.col("rank") * F.col("odds")  # in the same order within a source, but evenly dealt over the parts
    fits = F.col("rank").isNotNull() & (F.col("sampled") == 0) & (F.col("size") <= F.col("missing"))
    rows = rows.withColumn("wanted", F.when(fits, F.col("size")).otherwise(0)).withColumn(
        "part", F.coalesce(F.floor(spread / (1 + spread) * RANK_PARTS), F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)))
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("wanted").alias("words")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    running = F.sum("wanted").over(Window.partitionBy("source", "part").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.withColumn("running", running).join(
        parts, rows["source"].eqNullSafe(parts["_source"]) & (rows["part"] == parts["_part"])
    )
    taken = (F.col("wanted") > 0) & (F.col("before") + F.col("running") <= F.col("missing"))
    return joined.withColumn("sampled", F.when(taken, 1).otherwise(F.col("sampled"))).drop(
        "missing", "wanted", "part", "running", "before", "_source", "_part"
    )
