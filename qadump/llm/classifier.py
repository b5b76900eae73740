"""Quality classifier: logistic regression over hashed word n-grams.

Features are the hashed words of a whole text and runs of one to three word
shapes, scaled to unit length.  The weights are learnt by follow-the-regularised-leader updates, one
document at a time, in a single task over a bounded sample of labelled
documents; every document is then scored as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from qadump.llm.hashing import texts
from qadump.llm.ngrams import ngram_buckets

FEATURE_BITS = 18
SAMPLE_ROWS = 20_000
EPOCHS = 3
ACCEPT = 0.7


def score_documents(spark, folder: str) -> DataFrame:
    """Score every document of a landing folder, learning from three quarters of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = train(docs, labels.where(~held_out("doc_id")))
    return score(docs, weights, ["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )


def held_out(doc_id: str):
    """True for the quarter of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and values of a text's hashed word n-grams; the last bucket is the constant."""
    buckets, counts = np.unique(ngram_buckets(text, FEATURE_BITS), return_counts=True)
    values = np.log1p(counts).astype(np.float32)
    values /= np.linalg.norm(values) or 1
    return np.append(buckets, np.int32(1 << FEATURE_BITS)), np.append(values, np.float32(0.1))


class FollowTheLeader:
    """Per-coordinate FTRL-proximal updates of logistic regression weights."""

    def __init__(self, size: int, rate: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        step = (self.beta + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / step, 0.0)

    def update(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(buckets)
        gradient = (_sigmoid(w @ values) - label) * values
        grown = self.n[buckets] + gradient**2
        self.z[buckets] += gradient - (np.sqrt(grown) - np.sqrt(self.n[buckets])) / self.rate * w
        self.n[buckets] = grown


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from the quality labels of at most sample_rows documents.

    The sample is the labels whose hashed doc_id is smallest, so reruns agree.
    Labels without a quality or a document are ignored; without any label all
    weights are zero and every score is one half.
    """
    order = F.xxhash64("doc_id")
    sample = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(order.alias("place"), "quality", "text")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["quality"].cast(pa.int32()), pa.array([b.tobytes() for b, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary())],
                ["place", "quality", "buckets", "values"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (place, quality, buckets, values)
            for batch in batches
            for place, quality, buckets, values in zip(*(batch[c].to_pylist() for c in ("place", "quality", "buckets", "values")))
        )
        model = FollowTheLeader((1 << FEATURE_BITS) + 1)
        for _ in range(EPOCHS):
            for _, quality, buckets, values in rows:
                model.update(np.frombuffer(buckets, np.int32), np.frombuffer(values, np.float32), quality)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())], ["weights"])

    found = rows.mapInArrow(featurise, "place long, quality int, buckets binary, values binary").repartition(1).mapInArrow(fit, "weights binary")
    return np.frombuffer(found.first()["weights"], np.float32)


def score(docs: DataFrame, weights: np.ndarray, columns: list[str] | None = None) -> DataFrame:
    """The named columns of docs, or all, with a score from 0 to 1: how likely a quality label would be 1.

    Every text is read whole.  Null and empty texts get the score of the
    constant feature alone.  A column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in columns or docs.columns if c != "score"]

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            scores = []
            for text in texts(batch["text"]):
                buckets, values = features(text)
                scores.append(float(_sigmoid(float(w[buckets] @ values))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    schema = StructType([docs.schema[c] for c in kept] + [StructField("score", DoubleType())])
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(add_scores, schema)
