"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document is the set of its five-word shingles.  One permutation scatters the
shingles, a second one, shifted by 0, 1, 2, ..., gives all coordinates of the
signature.  Documents that agree in a band of four coordinates are candidates
and are compared on their full sets.

A bucket of a thousand near copies would hold half a million pairs.  So each
member is first compared with one document of the bucket only, in a few rounds
with different ones.  Pairs of members that are still in different components
after that are compared themselves, unless bounds on what they share rule a link out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qadump.llm.components import components
from qadump.llm.hashing import mix, shingle_hashes, texts, word_hashes
from qadump.llm.joins import small
from qadump.workspace import new_run_dir, stage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
COORDINATES = BANDS * BAND_ROWS
PARITY_BITS = 1024
PIVOT_ROUNDS = 2
_BLOCK = 1024


def link_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of a landing folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, letters A-Z counting as a-z."""
    return np.unique(shingle_hashes(word_hashes(text, lower=True), SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each shift k, the smallest value of the second permutation at (first permutation + k)."""
    places = (mix(shingles + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(COORDINATES, dtype=np.uint32)[:, None]
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(places), _BLOCK):
        x = places[None, i : i + _BLOCK] + shifts
        other = np.empty_like(x)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=other)
            np.bitwise_xor(x, other, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links, and only that
    document is kept.  Texts without words, null ones included, have no
    shingles and are linked with nothing; a text of fewer than five words is
    one shingle.  Rows that repeat a doc_id share its component.  Columns
    besides doc_id and text are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "minhash")
    sketches = stage(_sketches(docs), f"{folder}/sketches")
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")
    )
    classes = stage(classes.select("set_key", F.col("first.doc_id").alias("id"), "first.bands"), f"{folder}/classes")
    labels = _link_classes(docs, classes, folder)

    components_of = classes.select("set_key", "id").join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    rows = sketches.select("doc_id", "n_shingles", "set_key").join(components_of, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row its set's size and digest, and the hashes of its signature's bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in texts(batch["text"]):
                shingles = shingle_set(text)
                values = signature(shingles).astype(np.uint64).reshape(BANDS, BAND_ROWS)
                band = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _link_classes(docs: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Components (id, component) of the classes of equal sets that have a link."""
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stage(members.join(shared, "band"), f"{folder}/members")
    known = stage(members.select("id").distinct(), f"{folder}/involved")
    sets = stage(_sets(docs, known), f"{folder}/sets")

    links = labels = None
    for step in range(PIVOT_ROUNDS + 1):
        placed = known.withColumn("component", F.col("id")).withColumn("links", F.lit(0)) if links is None else _place(known, links, labels)
        placed = stage(members.join(placed, "id"), f"{folder}/placed{step}")
        pairs = _with_pivot(placed, step) if step < PIVOT_ROUNDS else _apart(placed, sets, folder)
        found = stage(_similar(pairs, sets), f"{folder}/links{step}")
        if links is None:
            links, labels = found, components(found, f"{folder}/components{step}")
        elif not found.isEmpty():
            links, joined = links.union(found), found.union(labels.select("id", "component"))
            labels = components(joined, f"{folder}/components{step}")
    return labels


def _place(known: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document with its component and its number of links so far."""
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    return known.join(labels, "id", "left").join(ends, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links")
    )


def _with_pivot(placed: DataFrame, step: int) -> DataFrame:
    """Pairs of each bucket's pivot and the members outside its component.

    The pivot is the document with most links, which in a group of edited
    copies is close to their original; every other round it is any document.
    """
    chance = F.xxhash64("id", "band", F.lit(step))
    rank = F.struct(F.col("links") if step % 2 else chance, chance.alias("chance"), F.col("id").alias("pivot"), F.col("component").alias("pivot_component"))
    pivots = placed.groupBy("band").agg(F.max(rank).alias("top")).select("band", "top.pivot", "top.pivot_component")
    return placed.join(pivots, "band").where("component != pivot_component").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets (id, shingles, parity) of the documents with the given ids.

    Bit i of parity tells whether an odd number of shingles falls on i.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text).view(np.int64) for text in texts(batch["text"])]
            odd = [np.packbits(np.bincount(x & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1).view(np.int64) for x in found]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))], ["id", "shingles", "parity"])

    rows = docs.select(F.col("doc_id").alias("id"), "text").join(small(ids), "id", "left_semi")
    return rows.mapInArrow(run, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>, parity array<long>")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - F.col("common")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", common.alias("common")).where(
        100 * F.col("common") >= SIMILAR_PERCENT * union
    ).select("a", "b")


def _apart(placed: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Pairs that share a bucket but no component and may still be similar.

    Most members of a bucket are by now in one component.  One of the two is
    always outside it, so only those few are matched with the bucket's members.
    Two exact bounds on what a pair shares spare most comparisons: a document
    shares no shingle that only it has, and two sets differ in at least as many
    shingles as their parities differ in bits.
    """
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    placed = stage(placed.join(main.select("band", F.col("top.component").alias("main")), "band"), f"{folder}/apart")

    able = stage(_able(sets, placed.select("id").distinct()), f"{folder}/able")
    placed = placed.join(able, "id")

    side = lambda x: [F.col("id").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("component", "parity", "n", "shared")), (F.col("component") != F.col("main")).alias(f"{x}_outside")]
    outside, others = placed.where("component != main").select("band", *side("a")), placed.select("band", *side("b"))
    once = ~F.col("b_outside") | (F.col("a") < F.col("b"))
    most, total = F.least("a_shared", "b_shared"), F.col("a_n") + F.col("b_n")
    able = 100 * most >= SIMILAR_PERCENT * (total - most)
    # Of total = 2 * common + differing, a link leaves differing at most this share.
    close = (100 + SIMILAR_PERCENT) * _differing_bits("a_parity", "b_parity") <= (100 - SIMILAR_PERCENT) * total
    return outside.join(others, "band").where(
        (F.col("a_component") != F.col("b_component")) & once & able & close
    ).select("a", "b").distinct()


def _able(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of the ids that can be similar to another, with their set's size and parity and what of it others have too."""
    rows = sets.join(ids.select("id"), "id", "left_semi")
    own = rows.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("times"), F.min("id").alias("id")
    ).where("times = 1").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    shared = rows.select("id", "parity", F.size("shingles").alias("n")).join(own, "id", "left").select("id", "parity", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))
    return shared.where(100 * F.col("shared") >= SIMILAR_PERCENT * F.col("n"))


def _differing_bits(a: str, b: str) -> Column:
    total = F.lit(0)
    for i in range(PARITY_BITS // 64):
        total += F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return total
