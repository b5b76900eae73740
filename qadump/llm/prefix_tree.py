"""The tree of prefixes that conversations share, from double-array tries.

Conversations with the same first turns share their start.  Distinct
conversations are sorted by their turns and cut into shards; each shard packs
its turns, numbered densely, into a trie of two arrays: the child of node s by
turn t lies at BASE[s] + t, where CHECK holds s.  Nodes near the root occur in
many shards, so their figures are merged over all shards.

Turns are known by digests, so texts never leave the JVM.  A conversation is
one row of 32 bytes and a length per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qadump.workspace import new_run_dir, stage

DIGEST = 32  # characters that stand for a turn
SHARD_TURNS = 100_000  # turns in a trie, unless one conversation has more
CHUNK_IDS = 50_000
FREE = -1

NODE = "shard long, node long, parent long, key string, depth long, chars long, members long, least long, inner boolean"


class Trie:
    """A double-array trie over sorted sequences of dense numbers."""

    def __init__(self, sequences: list[list[int]]):
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = 0  # the root is its own parent
        self.free = 1
        waiting = [(0, 0, len(sequences), 0)]
        while waiting:
            node, low, high, depth = waiting.pop()
            while low < high and len(sequences[low]) == depth:
                low += 1
            starts = [i for i in range(low, high) if i == low or sequences[i][depth] != sequences[i - 1][depth]]
            if starts:
                self._place(node, np.array([sequences[i][depth] for i in starts]))
                for i, end in zip(starts, [*starts[1:], high]):
                    waiting.append((int(self.base[node]) + sequences[i][depth], i, end, depth + 1))

    def _place(self, node: int, labels: np.ndarray) -> None:
        """Find the first base that puts all children into free cells."""
        while self.free < len(self.check) and self.check[self.free] != FREE:
            self.free += 1
        at = self.free
        while True:
            cells = at - labels[0] + labels
            if cells[-1] >= len(self.check):
                more = max(len(self.check), int(cells[-1]) + 1)
                self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
                self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])
            if (self.check[cells] == FREE).all():
                break
            at += 1
        self.base[node] = at - labels[0]
        self.check[cells] = node

    def walk(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence's prefixes, the root first; KeyError where it leaves the trie."""
        nodes = [0]
        for label in sequence:
            node = int(self.base[nodes[-1]]) + label
            if not 0 < node < len(self.check) or self.check[node] != nodes[-1]:
                raise KeyError(label)
            nodes.append(node)
        return nodes


def _shard_nodes(shard: int, rows: list[tuple[str, list[int], int, int]]) -> pa.RecordBatch:
    """NODE rows of one shard; rows are path, chars, members and least conv_id, sorted by path."""
    turns = [[path[i : i + DIGEST] for i in range(0, len(path), DIGEST)] for path, *_ in rows]
    numbers = {turn: i for i, turn in enumerate(sorted({turn for path in turns for turn in path}))}
    trie = Trie([[numbers[turn] for turn in path] for path in turns])
    found: dict[int, list] = {}
    for path, (_, chars, members, least) in zip(turns, rows):
        digest, nodes = hashlib.md5(), trie.walk([numbers[turn] for turn in path])
        for depth, node in enumerate(nodes):
            if depth:
                digest.update(path[depth - 1].encode())
            if node not in found:
                found[node] = [shard, node, nodes[depth - 1] if depth else None, digest.hexdigest(), depth, chars[depth - 1] if depth else 0, 0, least, False]
            seen = found[node]
            seen[6] += members
            seen[7] = min(seen[7], least)
            seen[8] |= depth < len(path)
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[kind]) for v, (_, kind) in zip(zip(*found.values()), fields)], [name for name, _ in fields])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conv_id its turns' digests as one string (path) and their texts' code points (chars)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(
        "turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"), F.length(text).cast("long").alias("chars"),
    )
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.chars").alias("chars"))


def _tries(paths: DataFrame) -> DataFrame:
    """The nodes of every shard's trie, with the shard's part of their figures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                turns += len(row[1]) + 1
                if turns >= SHARD_TURNS:
                    yield _shard_nodes(shard, rows)
                    shard, rows, turns = shard + 1, [], 0
        if rows:
            yield _shard_nodes(shard, rows)

    distinct = paths.groupBy("path", "chars").agg(F.count("*").alias("members"), F.min("conv_id").cast("long").alias("least"))
    start = F.substring("path", 1, 64 * DIGEST)
    dealt = distinct.repartitionByRange(start).sortWithinPartitions("path")
    return dealt.select("path", "chars", "members", "least").mapInArrow(run, NODE)


def _sum_up(shard: pd.DataFrame) -> pd.DataFrame:
    """Add every node's own figures to all nodes above it, within one shard.

    A node counts in one shard only: in that of the member with the least conv_id.
    """
    shard = shard.sort_values("depth", ignore_index=True)
    rows = pd.Series(shard.index, shard["node"])
    parent = rows.reindex(shard["parent"].fillna(0)).to_numpy()
    owned = (shard["least"] == shard["conv_id"]).to_numpy()
    depth = shard["depth"].to_numpy()
    leaves = (owned & ~shard["inner"].to_numpy()).astype(np.int64)
    saved = np.where(owned, (shard["n_convs"] - 1) * shard["chars"], 0)
    children = np.zeros(len(shard), np.int64)
    np.add.at(children, parent[depth > 0], owned[depth > 0])
    bounds = np.searchsorted(depth, np.arange(depth[-1] + 2))
    for low, high in zip(bounds[-2:0:-1], bounds[:1:-1]):
        np.add.at(leaves, parent[low:high], leaves[low:high])
        np.add.at(saved, parent[low:high], saved[low:high])
    above = shard["conv_id"].to_numpy()[parent]
    return pd.DataFrame({
        "key": shard["key"], "conv_id": shard["conv_id"], "depth": depth, "parent_conv_id": pd.Series(above, dtype="Int64").mask(depth == 0),
        "n_convs": shard["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    })


def digest_ids(groups: DataFrame) -> DataFrame:
    """Per key, the SHA-256 of its conv_ids in ascending order, joined by commas.

    Tasks sort and join even parts of all ids, so that one task only has to
    hash the text of a large group, part by part.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"key": batch["key"].to_pylist(), "conv_id": batch["conv_id"].to_pylist()})
            frame["part"] = frame.index // CHUNK_IDS
            parts = frame.groupby(["key", "part"], sort=False)["conv_id"].agg(["first", lambda ids: ",".join(map(str, ids))])
            keys = parts.index.get_level_values("key")
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(parts.iloc[:, 0], pa.int64()), pa.array(parts.iloc[:, 1], pa.string())], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            out = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key != current:
                    if state:
                        out.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digests(out)
        if state:
            yield _digests([(current, state.hexdigest())])

    parts = groups.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(join, "key string, first long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(digest, "key string, ends_sha256 string")


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    keys, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], ["key", "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of conversations, from the empty one at depth 0.

    turns has conv_id, turn, role and text; rows stand by turn (null first),
    role and text, copies stay, and null roles and texts are empty.
    conversations may name more conv_ids, which have no turns.  Without any
    conversation there is no row.

    conv_id is the least one that starts with the prefix, parent_conv_id that
    of the prefix one turn shorter.  n_convs conversations start with it,
    n_children prefixes are one turn longer, and n_leaves of those below (or it
    itself) go no further.  saved_tokens adds up the characters that storing
    each shared turn once would save from here on.  ends_sha256 is the digest
    of the conv_ids that end here.
    """
    folder = new_run_dir(turns.sparkSession, "prefixes")
    paths = stage(conversation_paths(turns, conversations), f"{folder}/paths")
    tries = stage(_tries(paths), f"{folder}/tries")
    same = Window.partitionBy("key")
    merged = tries.select(
        "shard", "node", "parent", "key", "depth", "chars", "least",
        F.sum("members").over(same).alias("n_convs"), F.min("least").over(same).alias("conv_id"), F.max("inner").over(same).alias("inner"),
    )
    sums = "key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    parts = merged.groupBy("shard").applyInPandas(_sum_up, sums)
    nodes = parts.groupBy("key", "conv_id", "depth", "parent_conv_id", "n_convs").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = digest_ids(paths.select(F.md5("path").alias("key"), F.col("conv_id").cast("long").alias("conv_id")))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("key")
