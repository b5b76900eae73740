"""Deal a corpus into shards of nearly equal bytes, keeping equal texts together.

Equal texts form one atomic group, so exact copies can be removed shard by
shard.  Groups stand in the order of their text's hash and each shard takes a
contiguous stretch of that order.  The cuts minimise the largest shard: a
binary search finds the smallest capacity with which filling shard after shard
greedily still places every group.

The search never needs all groups at once.  It starts from sums over coarse
stretches of the order and refines only the stretches in which a cut can
fall, until every cut lies between two known groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qadump.workspace import new_run_dir, stage

ROW_OVERHEAD_BYTES = 8
FIRST_BITS, MORE_BITS = 12, 8
SLOT_PARTS = 1024


def shard_documents(spark, folder: str) -> DataFrame:
    """The shard and the position in it of every document of a landing folder, for 24 shards."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 24)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of docs: shard 0 to shards - 1 and slot 0, 1, ... within the shard.

    A row's size is the UTF-8 length of its text plus 8; a null text counts as
    an empty one.  Equal texts form a group and share a shard.  A group larger than an
    even share gets a shard of its own and the rest is dealt over the others.
    Repeated rows and null ids are kept, each with a slot.  An empty table
    gives no rows; columns besides doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    folder = new_run_dir(docs.sparkSession, "sharding")
    rows = stage(rows, f"{folder}/rows")
    groups = stage(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), f"{folder}/groups")

    large = _oversized(groups, shards)
    cuts = _cut_keys(groups.where(~F.col("text_key").isin(large)), shards - len(large))
    key = F.col("text_key")
    shard = sum((F.when(key > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for number, own in enumerate(large, shards - len(large)):
        shard = F.when(key == own, number).otherwise(shard)
    return _with_slots(rows.withColumn("shard", shard.cast("int"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _oversized(groups: DataFrame, shards: int) -> list[int]:
    """Keys of the groups above an even share of what the smaller groups leave; at most shards - 1."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = []
    for row in groups.orderBy(F.desc("bytes"), "text_key").limit(shards - 1).collect():
        if row["bytes"] * (shards - len(large)) <= total:
            break
        large.append(row["text_key"])
        total -= row["bytes"]
    return large


def _cut_keys(groups: DataFrame, shards: int) -> list[int]:
    """The last key of each shard but the final one."""
    stretches, bits = _stretches(groups, FIRST_BITS), FIRST_BITS
    while True:
        ends = list(accumulate(s["bytes"] for s in stretches))
        if not ends:
            return []
        single = [s["groups"] == 1 or bits >= 64 for s in stretches]
        least = _smallest_capacity(ends, single, shards, divisible=True)
        most = _smallest_capacity(ends, single, shards, divisible=False)
        if least == most:
            cuts = _fill(ends, single, shards, most, divisible=False)
            return [stretches[bisect_left(ends, cut)]["last"] for cut in cuts[:-1]]
        # With capacity `most`, the k-th cut leaves room for what follows and holds no more than k shards.
        open_ends = [(ends[-1] - (shards - k) * most, k * most) for k in range(1, shards)]
        unsure = {
            i for low, high in open_ends
            for i in range(bisect_left(ends, low), min(bisect_right(ends, high) + 1, len(ends))) if not single[i]
        }
        finer = _stretches(groups.where(F.shiftright("text_key", 64 - bits).isin([stretches[i]["last"] >> (64 - bits) for i in unsure])), min(64, bits + MORE_BITS))
        known = [s for i, s in enumerate(stretches) if i not in unsure]
        stretches = sorted(known + finer, key=lambda s: s["last"])
        bits = min(64, bits + MORE_BITS)


def _stretches(groups: DataFrame, bits: int) -> list:
    """Bytes and number of the groups that share the first bits of their key, in key order."""
    return groups.groupBy(F.shiftright("text_key", 64 - bits).alias("prefix")).agg(
        F.max("text_key").alias("last"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("groups")
    ).orderBy("last").collect()


def _fill(ends: list[int], single: list[bool], shards: int, capacity: int, divisible: bool) -> list[int] | None:
    """Where shards end when each takes all it can hold; None if something is left over.

    With divisible, stretches of several groups may be cut anywhere, which
    bounds the capacity from below.
    """
    at, cuts = 0, []
    for _ in range(shards):
        full = at + capacity
        i = bisect_right(ends, full)
        at = full if divisible and i < len(ends) and not single[i] else max(at, ends[i - 1] if i else 0)
        cuts.append(at)
        if at >= ends[-1]:
            return cuts
    return None


def _smallest_capacity(ends: list[int], single: list[bool], shards: int, divisible: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, single, shards, middle, divisible) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, a shard being spread over many tasks."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_key"))
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).withColumn(
        "slot", F.col("offset") + F.col("within") - 1
    )
