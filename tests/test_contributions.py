"""Contribution reports on small tables with results written out, and against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from qadump.plans import jobs

POSTS = "site string, Id bigint, PostTypeId smallint, ParentId bigint, AcceptedAnswerId bigint, OwnerUserId int, Score int, Tags string, AnswerCount int, CommentCount int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def some_posts(spark):
    return spark.createDataFrame([
        ("a", 1, 1, None, 2, 7, 5, "<sql><sql><Spark>", 2, 1),
        ("a", 2, 2, 1, None, 8, 3, "<own>", 0, 0),
        ("a", 3, 2, 1, None, 7, -1, "", 0, 2),
        ("a", 4, 2, 99, None, 8, 4, "", 0, 0),
        ("a", 5, 1, None, 2, None, 1, "", 1, 0),
        ("a", 6, 4, None, None, 8, 9, "", 3, 0),
        ("b", 1, 1, None, None, 7, 0, "<sql>", 0, 0),
    ], POSTS)


def test_awards_and_contributions_account_for_every_badge(spark, small):
    awards = jobs.badge_award_counts(spark, small).groupBy().sum("awards").first()[0]
    assert awards == jobs.normalize_badges(spark, small).count()
