"""Stored size of published catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Storage folder of a table, read from the table's detailed description.

    Only rows after the detail header count: a data column may itself be
    called ``Location``.
    """
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()
    detail = False
    for r in rows:
        if r["col_name"] == "# Detailed Table Information":
            detail = True
        elif detail and r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{database}.{table} has no location")


def scan_table_sizes(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Bytes of each table's data files over all partitions; index bytes are 0.

    Files are listed with the binary-file source without reading their
    content; only Parquet data files count, not commit markers.
    """
    parts = []
    for t in tables:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(table_location(spark, database, t))
            .select("length")
        )
        parts.append(files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("data_length"))
                     .select(F.lit(t).alias("table_name"), "data_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("index_length", F.lit(0).cast("bigint"))
