"""Expert ranks and text versions against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from qadump.operators import experts, versions


def plain_ranks(posts, rounds):
    questions = {(s, i): owner for s, i, kind, parent, owner in posts if kind == 1}
    links = defaultdict(list)
    for site, _, kind, parent, owner in posts:
        asker = questions.get((site, parent))
        if kind == 2 and None not in (asker, owner) and asker != owner:
            links[site].append((asker, owner))
    out = {}
    for site, pairs in links.items():
        members = {user for pair in pairs for user in pair}
        asked, n = Counter(a for a, _ in pairs), len(members)
        rank = dict.fromkeys(members, 1 / n)
        for _ in range(rounds):
            idle = sum(rank[m] for m in members if not asked[m])
            got = dict.fromkeys(members, 0.0)
            for asker, owner in pairs:
                got[owner] += rank[asker] / asked[asker]
            rank = {m: 0.15 / n + 0.85 * (got[m] + idle / n) for m in members}
        out |= {(site, m): (sum(b == m for _, b in pairs), rank[m]) for m in members}
    return out


def test_expert_ranks(spark):
    rng = random.Random(1)
    posts = []
    for site in ("a", "b"):
        posts += [(site, i, 1, None, rng.choice([None, *range(12)])) for i in range(60)]
        posts += [(site, 100 + i, rng.choice([2, 2, 2, 4]), rng.randrange(70), rng.choice([None, *range(8)])) for i in range(150)]
    posts += [("c", 1, 1, None, 1), ("c", 2, 2, 1, 1)]
    table = spark.createDataFrame(posts, "site string, Id long, PostTypeId short, ParentId long, OwnerUserId int")
    found = {(r["site"], r["UserId"]): (r["answers"], r["expertise"]) for r in experts.expert_rank(table, rounds=7).collect()}
    wanted = plain_ranks(posts, 7)
    assert found.keys() == wanted.keys()
    assert all(found[k][0] == wanted[k][0] and abs(found[k][1] - wanted[k][1]) < 1e-12 for k in wanted)
    assert abs(sum(rank for (site, _), (_, rank) in found.items() if site == "a") - 1) < 1e-12


def test_one_version_of_a_text_holds_at_any_time(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 6)]
    history = [  # Id, type, post, day, text
        (1, 2, 1, day[0], "first"), (2, 1, 1, day[0], "a title"), (3, 5, 1, day[2], "edit"), (5, 8, 1, day[2], "edit"), (4, 5, 1, day[2], None), (6, 5, 1, day[4], "last"), (7, 2, 2, day[1], "other post"),
    ]
    table = spark.createDataFrame([("s", i, kind, post, when, None, text) for i, kind, post, when, text in history], "site string, Id long, PostHistoryTypeId short, PostId long, CreationDate timestamp_ntz, UserId int, Text string")
    found = versions.post_text_versions(table)
    rows = sorted((r["PostId"], r["version"], r["HistoryId"], r["valid_from"], r["valid_to"], r["Text"]) for r in found.where("Text is not null or HistoryId = 4").collect())
    assert rows == [
        (1, 1, 1, day[0], day[2], "first"), (1, 2, 3, day[2], day[2], "edit"), (1, 3, 4, day[2], day[2], None),
        (1, 4, 5, day[2], day[4], "edit"), (1, 5, 6, day[4], None, "last"), (2, 1, 7, day[1], None, "other post"),
    ]
    for when in ("2020-01-01 00:00:00", "2020-01-03 00:00:00", "2020-01-04 12:00:00", "2021-01-01 00:00:00"):
        assert versions.texts_as_of(found, when).where(F.col("PostId") == 1).count() == 1
