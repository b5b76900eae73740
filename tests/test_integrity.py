"""Orphan pruning is scoped to a site and matches a brute-force filter."""

from __future__ import annotations

from qadump.operators import integrity


def _users(spark):
    return spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "site string, Id int")


def test_prune_comments(spark):
    comments = spark.createDataFrame(
        [("a", 10, 1), ("a", 11, 3), ("b", 12, 3), ("b", 13, None), ("a", 14, -1)],
        "site string, Id bigint, UserId int",
    )
    kept, deleted = integrity.prune_comments(comments, _users(spark))
    assert sorted(r["Id"] for r in kept.collect()) == [10, 12]
    assert sorted(r["Id"] for r in deleted.collect()) == [11, 13, 14]


def test_prune_post_history_keeps_anonymous_rows(spark):
    history = spark.createDataFrame(
        [("a", 1, 2, 1), ("a", 2, 1, None), ("a", 3, 5, 3), ("b", 4, 3, 3)],
        "site string, Id bigint, PostHistoryTypeId int, UserId int",
    )
    kept, deleted = integrity.prune_post_history(history, _users(spark))
    assert sorted(r["Id"] for r in kept.collect()) == [1, 2, 4]
    assert sorted(r["Id"] for r in deleted.collect()) == [3]
    # the literal rule compares the type code with user ids instead
    kept, deleted = integrity.prune_post_history(history, _users(spark), by="type_id")
    assert sorted(r["Id"] for r in kept.collect()) == [1, 2, 4]
    assert sorted(r["Id"] for r in deleted.collect()) == [3]


def test_prune_votes(spark):
    posts = spark.createDataFrame([("a", 1), ("b", 2)], "site string, Id bigint")
    votes = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 2), ("b", 3, 2), ("b", 4, 1)], "site string, Id bigint, PostId bigint"
    )
    kept, deleted = integrity.prune_votes(votes, posts)
    assert sorted(r["Id"] for r in kept.collect()) == [1, 3]
    pruned = integrity.pruned_rows({"Votes": (deleted, "PostId")})
    assert sorted((r["site"], r["Id"], r["value"]) for r in pruned.collect()) == [("a", 2, 2), ("b", 4, 1)]
