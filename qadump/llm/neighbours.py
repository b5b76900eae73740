"""Near-duplicate vectors by NN-descent: a neighbour graph refined through neighbours of neighbours.

Equal vectors are one node.  The first graph links nodes that share a
random-projection bucket with one of the bucket's two representatives.  In each
round a node meets the neighbours of its neighbours and keeps the best.  A list
that is full of links is saturated: its node may have any number of them.  Such
nodes search again among other components only, until no list is saturated, so
a dense group cannot hide its links to another one.  The members of a component
are then compared block by block, so that links are counted and never listed.
Recall is audited against an exact search for a few vectors, and more buckets
are added while it is too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qadump.llm.components import components
from qadump.llm.joins import small
from qadump.workspace import new_run_dir, stage

SIMILAR = 0.98
NEAR = 0.9
LIST_SIZE = 8
REFINEMENTS = 2
MISSED = 0.003
AUDITED = 200
LEAST_RECALL = 0.98
MOST_AUDITS = 4
BLOCK_ROWS = 512


def link_embeddings(spark, folder: str) -> DataFrame:
    """Links and components of all vectors of a landing folder."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of vectors: vec_id, n_links, component_id and kept.

    Vectors of one label are linked from a cosine of 0.98.  Vectors without
    a label, null or zero ones, and those with null or non-finite components
    have no links, nor have rows without an id.  Vectors of different length
    are never compared.  Rows that repeat an id count as one vector.
    """
    folder = new_run_dir(vectors.sparkSession, "neighbours")
    units = stage(_units(vectors), f"{folder}/units")
    twins = stage(_twins(units), f"{folder}/twins")
    nodes = _nodes(units, twins)
    most = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    labels = lists = None
    for audit in range(MOST_AUDITS):
        labels, lists = _search(nodes, most, audit, labels, lists, f"{folder}/search{audit}")
        counts = stage(_count_links(nodes, labels), f"{folder}/counts{audit}")
        found = recall(nodes, counts, audit)
        if found >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"only {found:.3f} of a vector's links were found on average after {MOST_AUDITS} searches; {LEAST_RECALL} are needed")
    linked = small(labels.join(counts, "id").withColumnRenamed("id", "node"))
    members = units.join(small(twins), "twin_key", "left").select("id", F.coalesce("first", "id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"))
    known = members.join(linked, "node", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("component", "node").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def _units(vectors: DataFrame) -> DataFrame:
    """The comparable vectors, scaled to unit length in double precision."""
    values = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").alias("id"), F.col("label").cast("string").alias("label"), values.alias("values"))
    rows = rows.withColumn("length", length).where("length > 0 and length < double('infinity')")
    scaled = F.transform("values", lambda x: x / F.col("length"))
    rows = rows.select("id", F.concat_ws("/", "label", F.size("values")).alias("label"), scaled.alias("unit")).dropDuplicates(["id"])
    return rows.withColumn("twin_key", F.struct(F.xxhash64("label", "unit").alias("x"), F.xxhash64("unit", "label").alias("y")))


def _twins(units: DataFrame) -> DataFrame:
    """Per vector that occurs more than once in a label its key, its smallest id and its number of copies."""
    return units.groupBy("twin_key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")


def _nodes(units: DataFrame, twins: DataFrame) -> DataFrame:
    """The distinct vectors (id, label, unit, copies), under the smallest id of their copies."""
    return units.join(small(twins), "twin_key", "left").where("first is null or first = id").select(
        "id", "label", "unit", F.coalesce("copies", F.lit(1)).alias("copies")
    )


def _search(units: DataFrame, most: int, seed: int, labels: DataFrame | None, lists: DataFrame | None, folder: str) -> tuple[DataFrame, DataFrame]:
    """Components after one more search from all vectors, and the lists of neighbours found so far.

    A vector whose list is full of links searches again outside its component.
    All links of such a list join components, so this comes to an end.
    """
    searching, turn = None, 0
    while True:
        graph = _descend(units, most, seed, searching, labels, lists, f"{folder}/graph{turn}")
        links = stage(graph.where(F.col("cosine") >= SIMILAR).select("a", "b"), f"{folder}/links{turn}")
        if labels is None:
            labels = components(links, f"{folder}/components{turn}")
        elif not links.isEmpty():
            labels = components(links.union(labels.select("id", "component")), f"{folder}/components{turn}")
        lists = graph if lists is None else lists.union(graph)
        searching = stage(links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LIST_SIZE).select("id"), f"{folder}/saturated{turn}")
        if searching.isEmpty():
            return labels, lists
        turn += 1


def _descend(units: DataFrame, most: int, seed: int, searching: DataFrame | None, labels: DataFrame | None, lists: DataFrame | None, folder: str) -> DataFrame:
    """Neighbours (a, b, cosine) in other components than a's, after the refinements; a is one of searching, or any vector."""
    graph = stage(_best(_with_cosine(_bucket_pairs(units, most, seed, searching, labels), units)), f"{folder}/start")
    for step in range(REFINEMENTS):
        further = (graph if lists is None else graph.union(lists)).select(F.col("a").alias("via"), F.col("b").alias("c"))
        pairs = graph.join(further, F.col("b") == F.col("via")).where("a != c").select("a", F.col("c").alias("b")).distinct()
        pairs = _apart(pairs.join(graph, ["a", "b"], "left_anti"), labels)
        graph = stage(_best(graph.union(_with_cosine(pairs, units))), f"{folder}/round{step}")
    return graph


def _apart(pairs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The pairs (a, b) that are not in one component."""
    if labels is None:
        return pairs
    for x in ("a", "b"):
        pairs = pairs.join(small(labels.select(F.col("id").alias(x), F.col("component").alias(f"{x}_component"))), x, "left")
    return pairs.where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b")


def _bucket_pairs(units: DataFrame, most: int, seed: int, searching: DataFrame | None, labels: DataFrame | None) -> DataFrame:
    """Pairs of a vector and a representative of its bucket, for enough projections to miss few links.

    A bucket's two representatives are of different components, and no pair is within one.
    """
    bits = min(60, math.ceil(math.log2(most + 1)) + 1)
    same = (1 - math.acos(SIMILAR) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - same))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch["unit"]):
                planes = np.random.default_rng([seed, matrix.shape[1]]).standard_normal((matrix.shape[1], tables * bits))
                signs = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64))
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([chosen["id"], chosen["label"], pa.array(list(codes), pa.list_(pa.int64()))], ["id", "label", "codes"])

    coded = units.mapInArrow(project, f"id {units.schema['id'].dataType.simpleString()}, label string, codes array<long>")
    coded = coded.withColumn("component", F.col("id")) if labels is None else coded.join(small(labels), "id", "left").withColumn("component", F.coalesce("component", "id"))
    buckets = coded.select("id", "component", "label", F.posexplode("codes").alias("table", "code"))
    keys = ["label", "table", "code"]
    rank = F.struct(F.xxhash64("component", "table", F.lit(seed)).alias("x"), "component", F.xxhash64("id", "table", F.lit(seed)).alias("y"), "id")
    ends = buckets.groupBy(*keys).agg(F.min(rank).alias("low"), F.max(rank).alias("high")).where("low.component != high.component")
    ends = ends.select(*keys, F.array(*(F.struct(f"{x}.id", f"{x}.component") for x in ("low", "high"))).alias("ends"))
    members = buckets if searching is None else buckets.join(small(searching), "id", "left_semi")
    pairs = members.join(ends, keys).select(F.col("id").alias("a"), "component", F.explode("ends").alias("end"))
    return pairs.where("component != end.component").select("a", F.col("end.id").alias("b")).distinct()


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.values.to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def _with_cosine(pairs: DataFrame, units: DataFrame) -> DataFrame:
    left, right = (units.select(F.col("id").alias(x), F.col("unit").alias(f"{x}_unit")) for x in ("a", "b"))
    products = F.zip_with("a_unit", "b_unit", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return pairs.join(left, "a").join(right, "b").select("a", "b", cosine.alias("cosine")).where(F.col("cosine") >= NEAR)


def _best(graph: DataFrame) -> DataFrame:
    """Each vector's nearest neighbours, LIST_SIZE at most; the rest of a saturated list is found in its component."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return graph.withColumn("place", place).where(F.col("place") <= LIST_SIZE).drop("place")


def _count_links(units: DataFrame, labels: DataFrame) -> DataFrame:
    """n_links of every vector that has a component: all its links to other vectors in there, found block against block."""
    placed = units.join(labels, "id").select("component", "id", "unit", "copies")
    sizes = placed.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = placed.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = placed.withColumn("other", F.explode(others))
    # Each pair of blocks (i, j) is one group: its vectors of block i are counted against those of block j.
    counted = rows.select("component", F.col("block").alias("i"), F.col("other").alias("j"), "id", "unit", "copies", F.lit(True).alias("counts"))
    against = rows.select("component", F.col("other").alias("i"), F.col("block").alias("j"), "id", "unit", "copies", F.lit(False).alias("counts"))
    pairs = counted.union(against).groupBy("component", "i", "j").agg(F.collect_list(F.struct("counts", "id", "unit", "copies")).alias("members")).select("members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                counts, ids, vectors, copies = (members.values.field(i) for i in range(4))
                counts, ids = counts.to_numpy(zero_copy_only=False), ids.to_numpy()
                matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
                linked = (matrix[counts] @ matrix[~counts].T >= SIMILAR) & (ids[counts][:, None] != ids[~counts])
                yield pa.RecordBatch.from_arrays([pa.array(ids[counts]), pa.array(linked @ copies.to_numpy()[~counts])], ["id", "n"])

    found = pairs.mapInArrow(compare, f"id {units.schema['id'].dataType.simpleString()}, n long")
    return found.groupBy("id").agg(F.sum("n").alias("n_links"))


def recall(units: DataFrame, counts: DataFrame, seed: int = 0) -> float:
    """Mean over AUDITED vectors of the share of their links, found by comparing them with every vector, that counts holds.

    Each vector that has links weighs the same, however many it has.
    """
    sample = units.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(AUDITED).collect()
    by_label: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for label in {row["label"] for row in sample}:
        own = [row for row in sample if row["label"] == label]
        by_label[label] = np.array([row["id"] for row in own]), np.array([row["unit"] for row in own])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = np.array(batch["label"].to_pylist()), batch["id"].to_numpy()
            for rows, matrix in _matrices(batch["unit"]):
                for label in set(labels[rows]) & by_label.keys():
                    own = labels[rows] == label
                    queries, vectors = by_label[label]
                    linked = (vectors @ matrix[own].T >= SIMILAR) & (queries[:, None] != ids[rows][own])
                    yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(linked @ batch["copies"].to_numpy()[rows][own])], ["id", "n"])

    exact = units.mapInArrow(search, f"id {units.schema['id'].dataType.simpleString()}, n long").groupBy("id").agg(F.sum("n").alias("n"))
    share = F.least("n", F.coalesce("n_links", F.lit(0))) / F.col("n")
    mean = exact.where("n > 0").join(counts, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if mean is None else mean
