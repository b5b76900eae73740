"""Jobs over one small made-up landing folder against written-out rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from landing import DAY, land, row

from qadump.plans import jobs, sinks

PERSON = {"CreationDate": 1, "LastAccessDate": 2}
LINES = {
    "users_xml": [
        ("s", 0, row(Id=1, Reputation=-5, DisplayName="Ann", Views=3, **PERSON)), ("s", 0, row(Id=2, Reputation="", DisplayName="", **PERSON)),
        ("s", 0, row(Id=2, **PERSON)), ("s", 0, row(Id="x", Reputation=5000000000, UpVotes="-1", **PERSON)), ("t", 0, row(Id=2, **PERSON)),
    ],
    "badges_xml": [("s", 0, row(Id=1, UserId=1, Name="B", Date=3, Class=1, TagBased="1")), ("s", 0, row(Id=2, UserId=9, Name="b"))],
    "posts_xml": [
        ("s", 0, row(Id=1, PostTypeId=1, AcceptedAnswerId=2, OwnerUserId=1, CreationDate=1, Tags="&lt;b&gt;&lt;a&gt;&lt;b&gt;")),
        ("s", 0, row(Id=2, PostTypeId=2, ParentId=1, OwnerUserId=2, CreationDate=2, Tags="|a|")),
        ("s", 0, row(Id=3, PostTypeId=5, CreationDate=3)),
        ("s", 0, row(Id=4, PostTypeId=1, AcceptedAnswerId=99, CreationDate=4, Tags="&lt;c&gt;")),
        ("s", 0, row(Id=5, PostTypeId=2, ParentId=98, OwnerUserId=8, CreationDate=5)),
    ],
    "comments_xml": [("s", 0, row(Id=i, PostId=post, CreationDate=1, **user)) for i, post, user in [(1, 1, {"UserId": 1}), (2, 77, {"UserId": 1}), (3, 1, {"UserId": 9}), (4, 1, {})]],
    "history_xml": [("s", 0, row(Id=i, PostHistoryTypeId=kind, PostId=1, CreationDate=1, **user)) for i, kind, user in [(1, 2, {"UserId": 1}), (2, 99, {}), (3, 1, {"UserId": 9})]],
    "votes_xml": [("s", 0, row(Id=i, PostId=post, VoteTypeId=kind, CreationDate=1, **user)) for i, post, kind, user in [(1, 1, 2, {}), (2, 55, 2, {}), (3, 1, 77, {"UserId": 9})]],
}
PAGE = "<a href='../'>up</a> <A HREF=a.7z>a</A> <a href='a.7z'>again</a> <a href=\"b.7z?x=1\">b</a> <!-- <a href='c.7z'> --> <a href='dir.7z/'>d</a> <a name=x> <a href='D.7Z'>"
FILES = {  # bytes by path below the landing folder
    "a.example.net-Posts.7z": 90, "a.example.net-Users.7z": 10, "b.example.net.7z": 90, "c.example.net.7z": 0, "c.meta.example.net.7z": 500,
    "d.example.net.7z": 70, "d.example.net.7z.part": 5, "retry/e.example.net.7z": 7, "F.7Z": 1,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = land(spark, str(tmp_path_factory.mktemp("jobs")), LINES)
    tables = {
        "index_pages": ([(1, "http://h/d/", PAGE, DAY), (2, "http://k", "<a href='/b.7z?x=1'>", DAY)], "page_id long, url string, html string, fetched_at timestamp_ntz"),
        "archive_files": ([(f"/data/landing/{path}", path.split("/")[-1], size, DAY) for path, size in FILES.items()] + [("/data/landing/a.7z.old/a.7z", "a.7z", 1, DAY)], "path string, file_name string, bytes long, modified_at timestamp_ntz"),
        "load_log": ([(1, "b", DAY, DAY, "failed"), (2, "b", DAY, None, "running"), (3, "d", DAY, DAY, "failed"), (4, "d", DAY, DAY, "ok")], "run_id long, site string, started_at timestamp_ntz, finished_at timestamp_ntz, status string"),
        "table_sizes": ([("sample_rep", "s_Posts", 5000, 0), ("sample_rep", "s_Votes", 4000, 1000), ("sample_rep", "s_Questions", None, None), ("other", "x", 9999999, 1)], "table_schema string, table_name string, data_length long, index_length long"),
    }
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).write.parquet(f"{root}/{name}.parquet")
    return root


def day(number):
    return dt.datetime(2020, 1, number)


def archives(*names):
    return {(f"/data/landing/{name}", name, FILES[name]) for name in names}


LISTED = [name for name in FILES if name.endswith(".7z") and "/" not in name]
A, B, C, D = "a.example.net-Posts.7z", "b.example.net.7z", "c.example.net.7z", "d.example.net.7z"
MATCHES = {
    (1, 2, 1, "7z", "a.7z", "http://h/d/a.7z", "a.7z"), (1, 3, 1, "7z", "a.7z", "http://h/d/a.7z", "a.7z"), (1, 4, 1, "7z", "b.7z?x=1", "http://h/d/b.7z?x=1", "b.7z?x=1"),
    (1, 5, 1, "7z", "dir.7z/", "http://h/d/dir.7z/", ""), (2, 1, 1, "7z", "/b.7z?x=1", "http://k/b.7z?x=1", "b.7z?x=1"),
}
EXPECTED = {
    "fill_required": {("s", 1, 0, "Ann", 3, 0, 0), ("s", 2, 1, "", 0, 0, 0), ("s", 3, 1, "", 0, 0, 0), ("s", 4, 4294967295, "", 0, 0, 0), ("t", 5, 1, "", 0, 0, 0)},
    "check_primary_key": {("Users.xml", "s", 2, 2), ("Users.xml", "s", None, 1)},
    "stage_badges": {("s", 1, 1, "B", "2020-01-03T00:00:00.000", 1, "1"), ("s", 2, 9, "b", None, 0, "")},
    "user_badges": {("s", 1, 1, 1, "B", False, day(3)), ("s", 9, 2, 1, "B", False, None)},
    "accepted_answers": {("s", 1, 2, 1, 2, day(1), day(2))},
    "tags": {("s", 1, "a"), ("s", 2, "b"), ("s", 3, "c")},
    "post_tags": {("s", 1, 1), ("s", 1, 2), ("s", 4, 3)},
    "pruned_rows": {("s", "Comments", 3, 9), ("s", "Comments", 4, 0), ("s", "PostHistory", 3, 9), ("s", "Votes", 2, 55)},
    "check_foreign_keys": {("s", "Badges.UserId", 2, 9), ("s", "Posts.OwnerUserId", 5, 8), ("s", "Comments.PostId", 2, 77), ("s", "Votes.UserId", 3, 9)},
    "check_self_references": {("s", "Posts.AcceptedAnswerId", 4, 99), ("s", "Posts.ParentId", 5, 98)},
    "check_lookup_codes": {("s", "Posts.PostTypeId", 3, 5), ("s", "Votes.VoteTypeId", 3, 77), ("s", "PostHistory.PostHistoryTypeId", 2, 99)},
    "extract_links": {(1, i, href) for i, href in enumerate(["../", "a.7z", "a.7z", "b.7z?x=1", "dir.7z/", "D.7Z"], 1)} | {(2, 1, "/b.7z?x=1")},
    "file_urls": {row[:2] + row[5:] for row in MATCHES} | {(1, 1, "http://h/d/../", ""), (1, 6, "http://h/d/D.7Z", "D.7Z")},
    "match_file_types": MATCHES,
    "missing_files": {row for row in MATCHES if row[-1] == "b.7z?x=1"},
    "first_url_per_file": {("a.7z", "http://h/d/a.7z", 1, 2, 1), ("b.7z?x=1", "http://h/d/b.7z?x=1", 1, 4, 1)},
    "fetch_manifest": {("b.7z?x=1", "http://h/d/b.7z?x=1", 1, 4)},
    "list_archives": archives(*LISTED),
    "exclude_meta": archives(A, "a.example.net-Users.7z", B, C, D),
    "largest_archive_per_site": {(name[0], *rest) for name in (A, B, C, D) for rest in archives(name)},
    "pending_sites": {(name[0], *rest) for name in (A, B, C) for rest in archives(name)},
    "archives_by_size": {(i, *rest) for i, name in enumerate(["c.meta.example.net.7z", A, B, D, "a.example.net-Users.7z", C], 1) for rest in archives(name)},
    "import_manifest": {(i, name[0], *rest) for i, name in enumerate([A, B, C], 1) for rest in archives(name)},
    "site_status": {
        ("a", f"/data/landing/{A}", DAY, None, 0, "pending"), ("b", f"/data/landing/{B}", DAY, None, 0, "pending"), ("c", f"/data/landing/{C}", DAY, None, 0, "pending"),
        ("d", f"/data/landing/{D}", DAY, DAY, 0, "incomplete"), ("s", None, None, None, 2, "pending"),
    },
    "user_retention": {("s", dt.date(2020, 1, 1), 0, 3, 2)},
    "size_rollup": {("s_Posts", Decimal("0.00")), ("s_Votes", Decimal("0.00")), ("s_Questions", None), ("TOTAL", Decimal("0.01"))},
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, folder, job):
    rows = getattr(jobs, job)(spark, folder).collect()
    assert {tuple(r) for r in rows} == EXPECTED[job]
    assert len(rows) == len(EXPECTED[job])


@pytest.mark.parametrize(("job", "ids"), [("questions", [1, 4]), ("answers", [2, 5]), ("prune_comments", [1, 2]), ("prune_post_history", [1, 2]), ("prune_post_history_literal", [1, 3]), ("prune_votes", [1, 3])])
def test_ids(spark, folder, job, ids):
    assert sorted(r["Id"] for r in getattr(jobs, job)(spark, folder).collect()) == ids


def test_summary_tells_failed_from_passed(spark, folder):
    found = {(r["site"], r["constraint_name"]): (r["violations"], r["status"]) for r in jobs.integrity_summary(spark, folder).collect()}
    assert len(found) == 30
    failed = {key: count for key, (count, status) in found.items() if status == "failed"}
    checks = EXPECTED["check_foreign_keys"] | EXPECTED["check_self_references"] | EXPECTED["check_lookup_codes"]
    assert failed == {row[:2]: 1 for row in checks}


def test_replaced_sites_and_no_others(spark, tmp_path):
    kind, place = "Id long, site string", str(tmp_path / "T")
    sinks.ensure_database(spark, "replaced", str(tmp_path))

    def replace(rows, sites):
        full = sinks.replace_sites(spark.createDataFrame(rows, kind), "replaced", "T", sites, place)
        return sorted(map(tuple, spark.table(full).select("site", "Id").collect()))

    assert replace([(1, "a b"), (2, "c%"), (3, "d")], ["a b", "c%", "d"]) == [("a b", 1), ("c%", 2), ("d", 3)]
    for _ in range(2):
        assert replace([(9, "a b")], ["a b", "c%", "never seen"]) == [("a b", 9), ("d", 3)]


def test_stored_tables_take_space(spark, folder):
    sizes = {r["table_name"]: (r["data_length"] > 0, r["index_length"]) for r in jobs.scan_table_sizes(spark, folder).collect()}
    assert sizes == dict.fromkeys(["Users", "BadgeTypes", "Badges", "Posts", "Comments", "PostHistory", "Votes"], (True, 0))


def test_tables_replaced_side_by_side(spark, tmp_path):
    mode, names = spark.conf.get(sinks.OVERWRITE_MODE), [f"T{i}" for i in range(4)]
    places = {name: str(tmp_path / name) for name in names}
    sinks.ensure_database(spark, "side_by_side", str(tmp_path / "db"))
    for number, sites in enumerate((["a", "b"], ["b"])):
        tables = {name: spark.createDataFrame([(site, number) for site in sites], "site string, n int") for name in names}
        full = sinks.replace_tables(tables, "side_by_side", sites, places)
    for name in names:
        assert sorted((r["site"], r["n"]) for r in spark.table(full[name]).collect()) == [("a", 0), ("b", 1)]
    assert spark.conf.get(sinks.OVERWRITE_MODE) == mode
