"""Keep all seven tables right while dump lines keep arriving.

Late lines can change rows that are published already: an orphan's user may
land, a record with a smaller line number may replace the one that had won its
Id, and a larger Id moves the generated ones up.  So a batch's lines join those
kept before, and every site that they belong to is loaded anew from all of its
lines.  Other sites are not touched.

A site's tables change over together when its batch is complete.  A batch that
is replayed after a stop takes the place of what the stopped try left.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qadump import schema
from qadump.plans import importer
from qadump.plans.loads import Landing
from qadump.plans.releases import SiteStore
from qadump.sources import dumps
from qadump.streaming.ingest import LINE_SCHEMA
from qadump.workspace import together

KEPT_LINES = "site string, line_no long, line string, landed_at timestamp_ntz, release string, dump string"
REJECTS = "source string, site string, line_no long, line string, reason string"


def update_batch(store: SiteStore, batch: DataFrame, number: int) -> None:
    """Load anew the sites of a batch of lines, which name their dump table in ``dump``."""
    spark, kept, release = store.spark, f"{store.root}/_lines", store.new_release(number)
    batch.write.partitionBy("dump").parquet(f"{kept}/release={release}")
    sites = [r["site"] for r in batch.select("site").distinct().collect()]
    if not sites:
        return

    # One complete try of every earlier batch, and this one.
    earlier = store.log().where(F.col("release") < f"{number:012d}").groupBy(F.substring("release", 1, 12)).agg(F.max("release").alias("release"))
    known = earlier.select("release").unionByName(spark.createDataFrame([(release,)], "release string"))
    lines = spark.read.schema(KEPT_LINES).parquet(kept).join(F.broadcast(known), "release", "left_semi")
    landing = Landing.of(spark, lambda spec: dumps.spread(lines.where(F.col("dump") == spec.table).select(*dumps.LINE_COLUMNS)), "upkeep", sites)
    importer.clean_tables(landing)
    together(spark, *[functools.partial(store.write, table, landing.traced(table), release) for table in schema.PUBLISHED])
    store.write("Rejects", landing.rejects(), release)
    store.commit(sites, release)


def keep_tables_current(store: SiteStore, arrivals: dict[str, str], checkpoint: str, files_per_batch: int = 1000) -> None:
    """Process all files of dump lines that arrived since the last run, then stop.

    arrivals maps each dump table (``users_xml``, ...) to the pattern of its
    files.  Progress is in ``checkpoint``; after a stop, just run it again.
    """
    streams = [
        store.spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path).withColumn("dump", F.lit(table))
        for table, path in arrivals.items()
    ]
    query = (
        functools.reduce(DataFrame.unionByName, streams)
        .writeStream.foreachBatch(lambda batch, number: update_batch(store, batch, number))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_current(store: SiteStore, table: str) -> DataFrame:
    """A table's current rows with the line_no that each comes from."""
    return store.read(table, T.StructType([*schema.published(table).fields, T.StructField("line_no", T.LongType())]))


def read_rejects(store: SiteStore) -> DataFrame:
    """Lines that could not be loaded, with the reason."""
    return store.read("Rejects", store.spark.createDataFrame([], REJECTS).schema)
