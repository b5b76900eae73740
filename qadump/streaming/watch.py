"""Keep the download manifest current while index pages arrive as a stream.

Each micro-batch of pages yields its candidate links (first link per file
within the batch), which are kept under the batch's id, so a replay after a
restart takes their place.  The manifest is written from the candidates of all
batches - the link first by (page_id, link_pos, type_pos) wins, whatever the
arrival order - without the files already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.operators import discovery

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"
STORE_SCHEMA = "file_name string, file_url string, page_id bigint, link_pos int, type_pos int, batch int"
STORE_COLUMNS = ["file_name", "file_url", "page_id", "link_pos", "type_pos"]
MANIFEST_COLUMNS = ["file_name", "file_url", "page_id", "link_pos"]


def _candidates(pages: DataFrame, types: str) -> DataFrame:
    matched = discovery.match_file_types(discovery.file_urls(discovery.extract_links(pages)), types)
    return discovery.first_url_per_file(matched)


def watch_batch(batch: DataFrame, batch_id: int, present: DataFrame, store: str,
                manifest: str, types: str) -> None:
    spark = batch.sparkSession
    found = _candidates(batch, types).select(*STORE_COLUMNS)
    found.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
    kept = discovery.first_url_per_file(spark.read.schema(STORE_SCHEMA).parquet(store))
    have = present.select("file_name").distinct()
    kept.join(have, "file_name", "left_anti").select(*MANIFEST_COLUMNS).write.mode("overwrite").parquet(manifest)


def watch_index_pages(spark: SparkSession, pages: str, present: DataFrame, store: str,
                      manifest: str, checkpoint: str, types: str = "7z",
                      files_per_batch: int = 1000) -> None:
    """Process every page file not yet processed, then stop.

    Every batch writes the manifest anew, so many small files are best taken together.
    """
    stream = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pages)
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: watch_batch(df, batch_id, present, store, manifest, types)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    return spark.read.parquet(manifest).select(*MANIFEST_COLUMNS)
