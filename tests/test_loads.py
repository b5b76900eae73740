"""Loads of made-up dumps against written-out rows."""

from __future__ import annotations

import datetime as dt

import pytest
from landing import land, row

from qadump import schema, workspace
from qadump.operators import entities
from qadump.plans import jobs
from qadump.plans.loads import Landing

USER = {"Reputation": 5, "CreationDate": 1, "LastAccessDate": 2}
AWARDS = [  # names that compare equal share a number
    ("Editor", 1), ("editor", 1), ("Édïtor", 1), ("Éditor", 1), ("Editor ", 2), ("x²", 3), ("x2", 4), ("x2​", 5), ("EDITOR", 1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return land(spark, str(tmp_path_factory.mktemp("dumps")), {
        "users_xml": [
            ("a-b", 0, "<users>"),
            ("a-b", 0, row(Id=7, DisplayName="Ann", **USER)),
            ("a-b", 0, row(Id=7, DisplayName="later copy", **USER)),
            ("a-b", 0, row(DisplayName="no id", **USER)),
            ("a-b", 0, row(Id=9, CreationDate="2020", LastAccessDate=1)),
            ("a-b", 0, "<row Id="),
            ("full", 0, row(Id=2147483647, **USER)),
            ("full", 0, row(DisplayName="no room", **USER)),
            ("full", 0, row(DisplayName="no room either", **USER)),
        ],
        "badges_xml": [("a-b", 0, row(Id=i, UserId=7, Name=name, Date=3, TagBased="False")) for i, (name, _) in enumerate(AWARDS, 1)]
        + [("a-b", 0, row(Id=90, UserId=7, Name="Editor", Date="never", TagBased="TRUE"))],
        "votes_xml": [
            ("a-b", 0, row(Id=1, PostId=1, VoteTypeId=2, CreationDate=1)),
            ("a-b", 0, row(Id=2, PostId=1, VoteTypeId=2, UserId="x", CreationDate=1)),
            ("a-b", 0, row(Id=3, PostId=1, VoteTypeId=2, UserId="x")),
        ],
        "posts_xml": [("a-b", 0, row(Id=1, PostTypeId=1, CreationDate=1, OwnerUserId=7))],
    })


def test_users_and_their_rejects(spark, folder):
    users = jobs.load_users(spark, folder).select("site", "Id", "DisplayName").collect()
    assert sorted(map(tuple, users)) == [("a-b", 7, "Ann"), ("a-b", 10, "no id"), ("full", 2147483647, "")]
    landing = Landing.open(spark, folder, "test")
    rejected = landing.write_rejects(schema.USERS).select("source", "site", "line_no", "reason", "line").collect()
    assert sorted(r[:4] for r in rejected) == [
        ("Users.xml", "a-b", 5, "bad_date"), ("Users.xml", "a-b", 6, "malformed"),
        ("Users.xml", "full", 8, "bad_integer"), ("Users.xml", "full", 9, "bad_integer"),
    ]
    assert all(r["line"].startswith("<row ") for r in rejected)


def test_reading_few_columns_loads_and_rejects_the_same_lines(spark, folder):
    whole, few = Landing.open(spark, folder, "whole"), Landing.open(spark, folder, "few")
    few.columns = {"Users": ["DisplayName"]}
    assert "AboutMe" not in few.parsed(schema.USERS).columns + few.users().flagged.columns
    for rows in (lambda landing: landing.users().traced.select("site", "Id", "DisplayName", "line_no"), lambda landing: landing.rejects(schema.USERS)):
        assert sorted(rows(few).collect()) == sorted(rows(whole).collect()) != []


@pytest.mark.parametrize("job", [jobs.audit_post_counts, jobs.user_contributions, jobs.integrity_summary])
def test_reports_on_keys_and_counts_store_no_long_texts(spark, folder, monkeypatch, job):
    stored, stage = set(), workspace.stage

    def noted(df, *rest):
        stored.update(df.columns)
        return stage(df, *rest)

    monkeypatch.setattr(workspace, "stage", noted)
    job(spark, folder)
    assert "OwnerUserId" in stored or "ParentId" in stored
    assert not stored & {"Body", "Text", "AboutMe"}


def test_votes_and_their_rejects(spark, folder):
    assert [r["Id"] for r in jobs.load_votes(spark, folder).collect()] == [1]
    rejected = Landing.open(spark, folder, "test").rejects(schema.VOTES).collect()
    assert sorted((r["line_no"], r["reason"]) for r in rejected) == [(2, "bad_integer"), (3, "bad_date")]


def test_badge_names_compare_without_case_and_accents_only(spark, folder):
    types = {r["Id"]: (r["Description"], r["TagBased"]) for r in jobs.badge_types(spark, folder).collect()}
    assert types == {1: ("Editor", False), 2: ("Editor ", False), 3: ("x²", False), 4: ("x2", False), 5: ("x2​", False), 6: ("Editor", True)}
    awards = {r["Id"]: (r["BadgeTypeId"], r["CreationDate"]) for r in jobs.normalize_badges(spark, folder).collect()}
    day = dt.datetime(2020, 1, 3)
    assert awards == {i: (number, day) for i, (_, number) in enumerate(AWARDS, 1)} | {90: (6, None)}
    by_name = sorted((r["Id"], r["BadgeTypeId"]) for r in jobs.normalize_badges_by_name(spark, folder).collect())
    assert by_name == sorted([(i, n) for i, (_, n) in enumerate(AWARDS, 1)] + [(i, 6) for i, (_, n) in enumerate(AWARDS, 1) if n == 1] + [(90, 1), (90, 6)])
    assert entities.fold_badge_name("STRASSE") == entities.fold_badge_name("Straße")


def test_import_publishes_views_of_any_site_key(spark, folder):
    views = {(r["view_name"], r["rows"]) for r in jobs.site_views(spark, folder).collect() if r["rows"]}
    assert views == {
        ("a-b_Users", 2), ("a-b_BadgeTypes", 6), ("a-b_Badges", 10), ("a-b_Posts", 1), ("a-b_Questions", 1), ("a-b_Votes", 1), ("full_Users", 1),
    }
    assert spark.sql("select DisplayName from `a-b_Users` where Id = 7").first()[0] == "Ann"


def test_estimates_are_near_exact_statistics(spark, small):
    key = ["site", "table_name", "column_name", "row_count", "non_null"]
    exact = {tuple(r[c] for c in key): r["distinct_values"] for r in jobs.table_stats(spark, small).collect()}
    found = {tuple(r[c] for c in key): r["distinct_estimate"] for r in jobs.table_stats_approx(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
