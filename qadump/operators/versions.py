"""Post texts over time, from the history of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.operators import keys
from qadump.workspace import new_run_dir, stage

BODY_TYPES = (2, 5, 8)  # history types that carry a whole text: first version, edit, rollback


def post_text_versions(history: DataFrame, body_types: tuple[int, ...] = BODY_TYPES) -> DataFrame:
    """Every version of each post's text, numbered from 1, with the period it was current.

    valid_to is the start of the next version, NULL for the last.  Of versions
    with equal times the later Id holds; the others get an empty period.
    Numbering and the search for the next version deal rows out by post and
    time, so a post with very many edits is spread over many tasks.
    """
    texts = history.where(F.col("PostHistoryTypeId").isin(*body_types)).select(
        "site", "PostId", F.col("Id").alias("HistoryId"), "UserId", F.col("CreationDate").alias("valid_from"), "Text"
    )
    numbered = keys.number_rows(texts, ["site", "PostId"], [F.col("valid_from").asc(), F.col("HistoryId").asc()], "version")
    numbered = stage(numbered.withColumn("version", F.col("version").cast("int")), f"{new_run_dir(history.sparkSession, 'versions')}/numbered")
    following = numbered.select("site", "PostId", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["site", "PostId", "version"], "left").select(
        "site", "PostId", "version", "HistoryId", "UserId", "valid_from", "valid_to", "Text"
    )


def texts_as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The text that each post had at a moment: at most one row per post."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
