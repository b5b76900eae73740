"""Stream newly landed posts dump lines into the Posts table.

Landed line files (Parquet with site, line_no, line, landed_at) are read as a
file stream in arrival order, many files per micro-batch.  Each batch is parsed
and typed like a batch load, then only keys the table has not seen yet are
appended, so a replayed batch after a restart writes nothing twice and a later
line never replaces an earlier one with the same Id.

Generated ids are ``2^32 + line_no``: unique within a site, above every
32-bit unsigned id the dump can hold, and the same on every replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump import schema
from qadump.operators import conform, keys
from qadump.plans.sinks import path_exists
from qadump.sources import dumps
from qadump.workspace import cluster_for_write

LINE_SCHEMA = "site string, line_no bigint, line string, landed_at timestamp_ntz"
REJECTS_SCHEMA = "source string, site string, line_no bigint, line string, reason string, Id bigint"
GENERATED_ID_BASE = 1 << 32
POSTS_COLUMNS = ["site"] + schema.POSTS.names


def _typed_posts(lines: DataFrame) -> DataFrame:
    typed = conform.type_records(dumps.scan_xml_rows(lines, schema.POSTS), schema.POSTS)
    missing = F.col("Id").isNull() | (F.col("Id") == 0)
    return typed.withColumn(
        "Id", F.when(missing, F.lit(GENERATED_ID_BASE) + F.col("line_no")).otherwise(F.col("Id"))
    )


def ingest_batch(batch: DataFrame, table: str, rejects: str) -> None:
    """Append one micro-batch of landed lines; safe to run twice."""
    spark = batch.sparkSession
    typed = _typed_posts(batch).persist()
    first = keys.keep_first_by_key(typed, ["site", "Id"])
    stored = first.select(*POSTS_COLUMNS).schema
    seen = None
    if path_exists(spark, table):
        seen = spark.read.schema(stored).parquet(table).select("site", "Id")
    if path_exists(spark, rejects):
        old = spark.read.schema(REJECTS_SCHEMA).parquet(rejects).where(F.col("Id").isNotNull()).select("site", "Id")
        seen = old if seen is None else seen.unionByName(old)
    if seen is not None:
        first = first.join(seen.distinct(), ["site", "Id"], "left_anti")
    first = first.persist()
    good = first.where(F.col("CreationDate").isNotNull()).select(*POSTS_COLUMNS)
    if not good.isEmpty():  # an empty write would leave a file outside the partitions
        cluster_for_write(good, ["site"]).write.mode("append").partitionBy("site").parquet(table)

    bad_dates = first.where(F.col("CreationDate").isNull()).select(
        "site", "line_no", "Id", F.lit("bad_date").alias("reason")
    ).join(batch.select("site", "line_no", "line"), ["site", "line_no"], "inner")
    malformed = dumps.xml_line_rejects(batch, schema.POSTS).select(
        "site", "line_no", F.lit(None).cast("bigint").alias("Id"),
        F.lit("malformed").alias("reason"), "line",
    )
    new_rejects = bad_dates.unionByName(malformed).select(
        F.lit(schema.POSTS.source).alias("source"), "site", "line_no", "line", "reason", "Id"
    )
    if path_exists(spark, rejects):
        new_rejects = new_rejects.join(
            spark.read.schema(REJECTS_SCHEMA).parquet(rejects).select("site", "line_no"), ["site", "line_no"], "left_anti"
        )
    new_rejects.write.mode("append").parquet(rejects)
    first.unpersist()
    typed.unpersist()


def ingest_new_dumps(spark: SparkSession, landing: str, table: str, rejects: str,
                     checkpoint: str, files_per_batch: int = 1000) -> None:
    """Process every landed file not yet processed, then stop.

    Progress lives in ``checkpoint``; run again after more files land, or
    after a stop, and only unprocessed files are read.
    """
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, table, rejects))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_posts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*POSTS_COLUMNS)
