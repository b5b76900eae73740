"""Quality rules: plain text counts, then a likelihood ratio against a trusted part of the corpus.

Every n-gram is counted under its own 64-bit hash, over all documents and over
the documents that a label trusts.  A document passes if the mean log ratio of
its n-grams, trusted over raw, reaches a fixed threshold.  The few n-grams that
make up most of any text are looked up in memory, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.llm.hashing import shingle_hashes, texts, word_bounds, word_hashes
from qadump.llm.joins import small
from qadump.llm.ngrams import ngram_hashes
from qadump.workspace import new_run_dir, stage

# At most 4,194,304 n-grams can each have this share, which is 64 MB in memory however large the corpus.
COMMON_SHARE = 1 / (1 << 22)
BLOCK_NGRAMS = 1 << 22
SMOOTHING = 1.0
LEAST_RATIO = -1.0
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_WORD_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(spark, folder: str) -> DataFrame:
    """Counts and verdict for every document of a landing folder, trusting its documents of quality 1."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(docs, log_ratios(docs, labels.where("quality = 1")))


def text_counts(text: np.ndarray) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for the UTF-8 bytes of one text.

    word_chars counts code points within words; n_dup_lines the lines with a
    word that equal an earlier line; n_repeat_words the words in any run of
    three words that occurs twice or more, its first occurrence included.
    """
    starts, ends = word_bounds(text)
    if not len(starts):
        return 0, 0, int(_SYMBOLS[text].sum()), 0, 0
    is_start = _WORD_STARTS_CHARACTER[text]
    white = int(is_start.sum()) - int(np.add.reduceat(np.append(is_start, False).astype(np.int64), np.column_stack([starts, ends]).ravel())[::2].sum())
    seen, duplicates = set(), 0
    for line in text.tobytes().split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line.strip(b" \t\n\r\v\f"):
            seen.add(line)
    repeated = 0
    if len(starts) > 3:
        _, which, times = np.unique(shingle_hashes(word_hashes(text), 3), return_inverse=True, return_counts=True)
        twice = times[which] > 1
        inside = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            inside[k : len(inside) - 2 + k] |= twice
        repeated = int(inside.sum())
    return len(starts), int(is_start.sum()) - white, int(_SYMBOLS[text].sum()), duplicates, repeated


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per n-gram its hash, log_ratio and whether it is common: of at least COMMON_SHARE of all n-grams.

    log_ratio compares how often the trusted documents hold the n-gram with
    how often they would at its share in all documents, both smoothed, so an
    n-gram seen once says little.  Every document is counted.  Without a trusted
    document all ratios are zero and every document reaches the threshold.
    """
    marks = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    rows = docs.select("doc_id", "text").join(small(marks), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], []), 0
        for batch in batches:
            for text, trust in zip(texts(batch["text"]), batch["trusted"].to_pylist()):
                held[trust].append(ngram_hashes(text))
                size += len(held[trust][-1])
                if size >= BLOCK_NGRAMS:
                    yield _summed(*held)
                    held, size = ([], []), 0
        if size:
            yield _summed(*held)

    found = rows.mapInArrow(add_up, "ngram long, n long, trusted long").groupBy("ngram").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted"))
    found = stage(found, f"{new_run_dir(docs.sparkSession, 'quality')}/ngrams")
    total, trusted_total = found.agg(F.sum("n"), F.sum("trusted")).first()
    expected = F.col("n") * ((trusted_total or 0) / (total or 1))
    return found.select(
        "ngram", F.log((F.col("trusted") + SMOOTHING) / (expected + SMOOTHING)).alias("log_ratio"), (F.col("n") >= COMMON_SHARE * (total or 0)).alias("common")
    )


def _summed(others: list[np.ndarray], trusted: list[np.ndarray]) -> pa.RecordBatch:
    """Each n-gram of the two lists once, with its number in both and in trusted."""
    none = np.array([], np.uint64)
    # Each list is sorted by itself; only what is left of it needs the slower search for equals.
    (plain, n_plain), (good, n_good) = (np.unique(np.concatenate([none, *part]), return_counts=True) for part in (others, trusted))
    ngrams, which = np.unique(np.concatenate([plain, good]), return_inverse=True)
    n, n_trusted = np.zeros((2, len(ngrams)), np.int64)
    n[which[: len(plain)]] = n_plain
    n_trusted[which[len(plain) :]] = n_good
    return pa.RecordBatch.from_arrays([pa.array(ngrams.view(np.int64)), pa.array(n + n_trusted), pa.array(n_trusted)], ["ngram", "n", "trusted"])


def judge(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row per document with its counts, its mean log ratio and whether it is kept.

    Null and empty texts have no words and fail the plain rules, as do texts
    of fewer than 50 words and texts of which more than half the words are
    repeated.  Repeated rows are judged alike; other columns are ignored.
    """
    common = ratios.where("common").orderBy("ngram").select("ngram", "log_ratio").toArrow()
    # The last entry is never met: it lets every search end inside the arrays.
    known = np.append(common["ngram"].to_numpy(), np.iinfo(np.int64).max), np.append(common["log_ratio"].to_numpy(), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, values = shared.value
        for batch in batches:
            rows, rare = [], []
            for text in texts(batch["text"]):
                own = ngram_hashes(text).view(np.int64)
                at = np.searchsorted(ngrams[:-1], own)
                met = ngrams[at] == own
                rare.append(own[~met])
                rows.append((*text_counts(text), len(own), float(values[at[met]].sum())))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]] or [pa.array([], pa.int64())] * (len(COUNTS) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array([r[-1] for r in rows], pa.float64()), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", *COUNTS, "n_ngrams", "common_sum", "rare"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, n_ngrams long, common_sum double, rare array<long>"
    measured = docs.select("doc_id", "text").mapInArrow(measure, schema).withColumn("row", F.monotonically_increasing_id())
    measured = stage(measured, f"{new_run_dir(docs.sparkSession, 'quality')}/measured")
    rare = measured.select("row", F.explode("rare").alias("ngram")).join(ratios.where("not common"), "ngram").groupBy("row").agg(F.sum("log_ratio").alias("rare_sum"))
    # Sums in another order differ in their last digits; rounding makes reruns and repeated rows agree.
    mean = F.round((F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0))) / F.col("n_ngrams"), 9)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(rare, "row", "left")
        .select("doc_id", *COUNTS, F.when(F.col("n_ngrams") > 0, mean).otherwise(0.0).alias("log_ratio"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_RATIO))
    )
