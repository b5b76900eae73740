"""From raw documents to tokens: filter, deduplicate, cut repeats, mix sources, encode.

Each stage takes what the one before it kept, as a table with the columns of
documents; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm import bpe, classifier, minhash, mixing, repeats
from qadump.llm.joins import small
from qadump.workspace import new_run_dir, stage

REJECT_BELOW = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and source beside the whole row, so that no other column can clash with a stage's own."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not; copies, empty and null texts are scored alike."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~classifier.held_out("doc_id"))
    scored = classifier.score(_packed(docs), classifier.train(docs.select("doc_id", "text"), labels), ["row"])
    return scored.where(F.col("score") >= REJECT_BELOW).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = stage(minhash.near_duplicates(docs).where("not kept").select("doc_id"), f"{new_run_dir(spark, 'pipeline')}/dropped")
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = repeats.cut_repeats(docs, with_text=True).where("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    row, kept = F.col("row"), F.col("kept_text")
    changed = row.withField("text", kept)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(kept).cast(docs.schema["n_chars"].dataType))
    rows = _packed(docs).join(cut, "doc_id", "left").where("kept_text is null or kept_text != ''")
    return rows.select(F.when(kept.isNull(), row).otherwise(changed).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    copies = mixing.mix_sources(docs).select("doc_id", F.col("copies").cast("int").alias("copies")).where("doc_id is not null").dropDuplicates(["doc_id"])
    copies = stage(copies, f"{new_run_dir(spark, 'pipeline')}/copies")
    rows = _packed(docs).join(small(copies), "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of every document of the mix, with digests to verify them by."""
    return bpe.encode(docs, with_ids=True)


STAGES = [
    ("quality classifier", filter_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a landing folder; each result is written and read again."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, function) in enumerate(STAGES, 1):
        docs = stage(function(spark, docs, folder), f"{written}/stage{number}")
    return docs
