"""Remove passages that occur earlier in the corpus: every byte covered by a 100-byte string seen before.

Sorting all suffixes of a large corpus is too much for a shuffle.  Each
100-byte window is therefore assigned to its anchor, the 50-byte string inside
it with the smallest hash.  Equal windows have equal anchors, so only windows
whose anchor occurs twice can repeat, and neighbouring windows with one anchor
travel together as a piece of text of at most 150 bytes.

Within an anchor's pieces, windows are put in suffix order, equal ones by
position.  A window's longest previous factor reaches 100 bytes exactly if the
window above it is equal, which then is its previous smaller position.

An anchor with very many pieces is split: windows that reach far to its left
are told apart by the bytes there, all others by the bytes to its right.  Each
piece so becomes two shorter ones with longer anchors, which spread over many
groups, until every group is small enough to be sorted by one task.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.llm.hashing import BLOCK_BYTES, ByteSums, texts
from qadump.llm.joins import small
from qadump.workspace import new_run_dir, stage

MATCH_BYTES = 100
ANCHOR_BYTES = 50
# The most pieces that are sorted together; larger groups are split first.
SORTED_TOGETHER = 200
_POSITION_BITS = np.uint64(21)
_SORTED_AT_ONCE = 20_000


def cut_documents(spark, folder: str) -> DataFrame:
    """What remains of every document of a landing folder, in figures and as a digest."""
    return cut_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept_text")


def cut_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Per row of docs: doc_id, n_bytes, n_removed, n_spans and kept_sha256; with_text adds kept_text.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Matches are judged on the input and never cross documents.  Null texts
    are empty; rows with a null id lose nothing; rows that repeat an id and its
    text are one document.  kept_text leaves out characters of which only some
    bytes remain, and is null where nothing was removed.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    facts = stage(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), f"{folder}/facts")
    long = facts.where((F.col("n_bytes") >= MATCH_BYTES) & F.col("doc_id").isNotNull())
    firsts = long.groupBy("sha").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stage(long.join(firsts, "sha").where("doc_id > first").select("doc_id").distinct(), f"{folder}/copies")
    singles = docs.where((F.octet_length("text") >= MATCH_BYTES) & F.col("doc_id").isNotNull()).join(small(copies), "doc_id", "left_anti")

    spans = stage(_spans(singles, folder), f"{folder}/spans")
    cut = stage(_cut(singles, spans, with_text), f"{folder}/cut")

    nothing = hashlib.sha256(b"").hexdigest()
    rows = facts.join(copies.withColumn("copy", F.lit(True)), "doc_id", "left").join(cut, "doc_id", "left")
    copy = F.coalesce("copy", F.lit(False))
    return rows.select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, nothing).otherwise(F.coalesce("kept_sha", "sha")).alias("kept_sha256"),
        F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
    )


def pieces(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor, content, start, windows, before) of the pieces of a text, block by block.

    A piece is a run of windows with the same leftmost anchor: windows that
    start at start, start + 1, ...  anchor and content are hashes; before is
    the number of the piece's bytes in front of its anchor.
    """
    for at in range(0, len(text) - MATCH_BYTES + 1, BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES + MATCH_BYTES - 1]
        sums = ByteSums(block)
        grams = sums.hashes(np.arange(len(block) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
        places = np.arange(len(grams), dtype=np.uint64)
        ranked = (grams >> _POSITION_BITS << _POSITION_BITS) | places
        least = _sliding_least(ranked, MATCH_BYTES - ANCHOR_BYTES + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        windows = np.diff(np.append(starts, len(least)))
        found = (least[starts] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
        yield grams[found], sums.hashes(starts, windows + MATCH_BYTES - 1), starts + at, windows, (found - starts).astype(np.int32)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - span : width - span + n])


def _spans(docs: DataFrame, folder: str) -> DataFrame:
    """Stretches (doc_id, start, end) that consist of repeated windows; they may overlap."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                for anchors, contents, starts, windows, before in pieces(text):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(np.full(len(starts), doc_id)), pa.array(starts), pa.array(windows), pa.array(before)],
                        ["anchor", "content", "doc_id", "start", "windows", "before"],
                    )

    found = docs.mapInArrow(_joined(cut_up), f"anchor long, content long, doc_id {id_type}, start long, windows long, before int")
    repeated = stage(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), f"{folder}/anchors")
    found = stage(found.join(small(repeated, 2_000_000), "anchor", "left_semi"), f"{folder}/pieces")

    different = stage(found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows", "before")).alias("first")), f"{folder}/different")
    spans = found.join(different, ["anchor", "content"]).where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + MATCH_BYTES - 1).alias("end")
    )
    crowds = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mixed = stage(_with_bytes(docs, different.join(crowds, "anchor").select("anchor", "first.*", "n")), f"{folder}/mixed").withColumn("core", F.lit(ANCHOR_BYTES))
    for split in itertools.count(1):
        groups = mixed.where(F.col("n") <= SORTED_TOGETHER).groupBy("anchor").agg(F.collect_list(F.struct("doc_id", "start", "bytes")).alias("pieces")).select("pieces")
        spans = spans.union(groups.mapInArrow(_compare_pieces, f"doc_id {id_type}, start long, end long"))
        crowded = mixed.where(F.col("n") > SORTED_TOGETHER)
        if crowded.isEmpty():
            return spans
        repeated, mixed = _split(crowded, f"{folder}/split{split}")
        spans = spans.union(repeated)


def _split(pieces: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Spans of pieces that repeat an earlier one after the split, and the different pieces that are left.

    All windows of a group hold its core, at first the anchor.  Equal windows
    hold it at the same place, so they stay together if those with at least
    half of their other bytes in front of the core are grouped by these, and
    the rest by as many bytes behind it.  After six splits the core is the window.
    """
    pieces = pieces.withColumn("more", F.expr(f"({MATCH_BYTES + 1} - core) div 2").cast("int")).withColumn("all", F.octet_length("bytes") - (MATCH_BYTES - 1))
    pieces = pieces.withColumn("left", F.expr("least(`all`, greatest(0, before - more + 1))"))
    halves = pieces.withColumn("half", F.explode(F.expr(f"""array(
        struct(0 as skip, `left` as windows, before - more as core_at, core + more as core),
        struct(`left` as skip, `all` - `left` as windows, before as core_at, {MATCH_BYTES + 1} - more as core))"""))).where("half.windows > 0")
    halves = halves.select(
        F.expr("xxhash64(substring(bytes, half.core_at + 1, half.core))").alias("anchor"), "doc_id", (F.col("start") + F.col("half.skip")).alias("start"),
        (F.col("half.core_at") - F.col("half.skip")).alias("before"), "half.core", F.expr(f"substring(bytes, half.skip + 1, half.windows + {MATCH_BYTES - 1})").alias("bytes"),
    )
    halves = stage(halves.withColumn("content", F.md5("bytes")), f"{folder}/halves")
    place = F.struct("doc_id", "start")
    first = stage(halves.groupBy("anchor", "content").agg(F.min(place).alias("first")), f"{folder}/first")
    crowds = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = halves.join(first, ["anchor", "content"]).where(place > F.col("first")).select("doc_id", "start", (F.col("start") + F.octet_length("bytes")).alias("end"))
    different = halves.join(first.join(crowds, "anchor"), ["anchor", "content"]).where(place == F.col("first"))
    return repeated, stage(different.select("anchor", "doc_id", "start", "before", "n", "bytes", "core"), f"{folder}/different")


def _joined(cut_up):
    """Gather the small batches of many texts into larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in cut_up(batches):
            held.append(batch)
            rows += len(batch)
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _with_bytes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the bytes of each piece (anchor, doc_id, start, windows, before, n)."""
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "before", "n")).alias("places"))
    rows = docs.join(small(by_doc.select("doc_id")), "doc_id", "left_semi").join(by_doc, "doc_id")
    rows = rows.select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("places").alias("place"))
    return rows.select("doc_id", "place.anchor", "place.start", "place.before", "place.n", F.expr(f"substring(text, cast(place.start as int) + 1, cast(place.windows as int) + {MATCH_BYTES - 1})").alias("bytes"))


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that repeat an earlier window of the same anchor."""
    for batch in batches:
        held, windows = [], 0
        for row in batch["pieces"]:
            group = [(p["doc_id"], p["start"], p["bytes"]) for p in row.as_py()]
            held += group
            windows += sum(len(b) - MATCH_BYTES + 1 for *_, b in group)
            if windows >= _SORTED_AT_ONCE:
                yield _repeated_windows(held)
                held, windows = [], 0
        if held:
            yield _repeated_windows(held)


def _repeated_windows(group: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    group = sorted(set(group))  # a repeated row of docs brings its pieces twice
    data = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(b, np.uint8), MATCH_BYTES) for *_, b in group])
    counts = [len(b) - MATCH_BYTES + 1 for *_, b in group]
    ids = np.repeat([doc_id for doc_id, *_ in group], counts)
    starts = np.concatenate([np.arange(start, start + n) for (_, start, _), n in zip(group, counts)])
    place = np.lexsort((starts, ids))
    suffixes = np.ascontiguousarray(data[place]).view(f"V{MATCH_BYTES}").ravel()
    order = np.argsort(suffixes, kind="stable")
    above_equal = np.append(False, suffixes[order[1:]] == suffixes[order[:-1]])
    again = place[order[above_equal]]
    again = again[np.lexsort((starts[again], ids[again]))]
    ids, starts = ids[again], starts[again]
    new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1))) if len(again) else again
    last = np.append(new[1:], len(again)) - 1 if len(again) else again
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(starts[new]), pa.array(starts[last] + MATCH_BYTES)], ["doc_id", "start", "end"])


def _cut(docs: DataFrame, spans: DataFrame, with_text: bool) -> DataFrame:
    """Per document with spans: bytes removed, maximal runs removed, and digest and bytes of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(texts(batch["text"]), batch["spans"]):
                change = np.zeros(len(text) + 1, dtype=np.int32)
                for i, step in ((0, 1), (1, -1)):
                    np.add.at(change, found.values.field(i).to_numpy(), step)
                gone = np.cumsum(change[:-1]) > 0
                kept = text[~gone].tobytes()
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
            removed, runs, shas, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(shas, pa.string()), pa.array(kept, pa.string())],
                ["doc_id", "removed", "spans", "kept_sha", "kept_text"],
            )

    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.join(small(spans.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"]).join(by_doc, "doc_id").select("doc_id", "text", "spans")
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, removed long, spans long, kept_sha string, kept_text string")
