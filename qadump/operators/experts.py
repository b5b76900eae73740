"""Ranking members by whom they help."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.operators import entities
from qadump.workspace import new_run_dir, stage

FOLLOW = 0.85  # share of a member's rank that goes to those who answered them


def answer_links(posts: DataFrame) -> DataFrame:
    """How many questions of an asker each other member answered: site, asker, UserId, links."""
    asked = entities.questions(posts).where("OwnerUserId is not null").select("site", F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("asker"))
    given = entities.answers(posts).where("OwnerUserId is not null").select("site", "ParentId", F.col("OwnerUserId").alias("UserId"))
    return given.join(asked, ["site", "ParentId"]).where("asker != UserId").groupBy("site", "asker", "UserId").agg(F.count("*").alias("links"))


def expert_rank(posts: DataFrame, rounds: int = 20) -> DataFrame:
    """site, UserId, answers and expertise of every member who asked or answered someone else.

    Expertise starts equal and sums to 1 on each site.  In each round a member
    hands it on to those who answered their questions, in proportion to the
    answers; members who asked nothing share theirs out among all.  Every
    round is written, so plans stay short and a lost task repeats one round.
    """
    folder = new_run_dir(posts.sparkSession, "experts")
    links = stage(answer_links(posts), f"{folder}/links")
    asked = links.groupBy("site", "asker").agg(F.sum("links").alias("asked"))
    shares = stage(links.join(asked, ["site", "asker"]).select("site", "asker", "UserId", (F.col("links") / F.col("asked")).alias("share")), f"{folder}/shares")

    ends = links.select("site", "UserId", F.col("links").alias("answers"), F.lit(False).alias("asks")).unionByName(
        links.select("site", F.col("asker").alias("UserId"), F.lit(0).cast("long").alias("answers"), F.lit(True).alias("asks"))
    )
    members = ends.groupBy("site", "UserId").agg(F.sum("answers").alias("answers"), F.max("asks").alias("asks"))
    sizes = members.groupBy("site").agg(F.count("*").alias("n"))
    ranks = stage(members.join(sizes, "site").withColumn("expertise", 1 / F.col("n")), f"{folder}/round0")

    for number in range(1, rounds + 1):
        received = shares.join(ranks.select("site", F.col("UserId").alias("asker"), "expertise"), ["site", "asker"]).groupBy("site", "UserId").agg(
            F.sum(F.col("expertise") * F.col("share")).alias("received")
        )
        idle = ranks.where("not asks").groupBy("site").agg(F.sum("expertise").alias("idle"))
        handed = F.coalesce("received", F.lit(0.0)) + F.coalesce("idle", F.lit(0.0)) / F.col("n")
        ranks = ranks.join(received, ["site", "UserId"], "left").join(idle, "site", "left").select(
            "site", "UserId", "answers", "asks", "n", ((1 - FOLLOW) / F.col("n") + FOLLOW * handed).alias("expertise")
        )
        ranks = stage(ranks, f"{folder}/round{number}")
    return ranks.select("site", "UserId", "answers", "expertise")
