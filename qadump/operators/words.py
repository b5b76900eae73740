"""Full-text index of posts: which words stand where, and how often."""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from qadump.workspace import new_run_dir, stage

# Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
TAG = "<[^>]*>"


@F.pandas_udf(StringType())
def common_form(text: pd.Series) -> pd.Series:
    """Lower case with composed accents."""
    return text.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


@F.pandas_udf(StringType())
def common_form_of_html(text: pd.Series) -> pd.Series:
    """The same, after character references are replaced."""
    return text.map(lambda t: unicodedata.normalize("NFC", html.unescape(t).lower()), na_action="ignore")


def word_index(posts: DataFrame) -> DataFrame:
    """Write the index of all posts and return it: per site, word and post its count in title and body.

    Tags of the body separate words.  word_posts is the number of the site's
    posts with the word.  The index is sorted by site and word, so looking up
    a word skips all files and row groups but those that hold it.
    """
    folder = new_run_dir(posts.sparkSession, "words")
    body = common_form_of_html(F.regexp_replace("Body", TAG, " "))
    texts = posts.select("site", F.col("Id").alias("PostId"), common_form("Title").alias("title"), body.alias("body"))
    found = [
        texts.select("site", F.explode(F.regexp_extract_all(name, F.lit(WORD), F.lit(0))).alias("word"), "PostId", *(F.lit(int(name == n)).alias(n) for n in ("title", "body")))
        for name in ("title", "body")
    ]
    counts = found[0].union(found[1]).groupBy("site", "word", "PostId").agg(F.sum("title").alias("in_title"), F.sum("body").alias("in_body"))
    counts = stage(counts, f"{folder}/counts")
    # Counted before the join: a word that most posts hold is added up by many tasks.
    totals = counts.groupBy("site", "word").agg(F.count(F.lit(1)).alias("word_posts"))
    rows = counts.join(totals, ["site", "word"]).repartitionByRange("site", "word", "PostId").sortWithinPartitions("site", "word", "PostId")
    return stage(rows, f"{folder}/index")
