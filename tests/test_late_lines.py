"""Lines that land later: what they change, and tables that follow them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from landing import DAY, land, row

from qadump import schema
from qadump.plans import jobs
from qadump.plans.loads import Landing
from qadump.plans.releases import SiteStore
from qadump.sources import dumps
from qadump.streaming import upkeep

DATES = {"CreationDate": 1, "LastAccessDate": 1}
LINES = {
    "users_xml": [
        ("s", 0, row(Id=1, DisplayName="one", **DATES)), ("s", 9, row(Id=2, DisplayName="first in the file, landed late", **DATES)),
        ("s", 0, row(Id=2, DisplayName="two", **DATES)), ("s", 0, row(DisplayName="no id", **DATES)), ("s", 9, row(Id=5, **DATES)),
        ("quiet", 0, row(Id=1, **DATES)), ("new", 9, row(Id=1, **DATES)),
    ],
    "posts_xml": [("s", 0, row(Id=1, PostTypeId=1, CreationDate=1))],
    "comments_xml": [("s", 0, row(Id=1, PostId=1, UserId=5, CreationDate=1)), ("s", 0, row(Id=2, PostId=1, UserId=1, CreationDate=1))],
    "badges_xml": [("s", 0, row(Id=4, UserId=1, Name="B", TagBased="False")), ("s", 9, row(Id=2, UserId=1, Name="b", TagBased="False"))],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = land(spark, str(tmp_path_factory.mktemp("late")), LINES)
    runs = [(1, "s", DAY, "ok"), (2, "s", DAY + dt.timedelta(days=1), "ok"), (3, "s", DAY + dt.timedelta(days=20), "failed"), (4, "quiet", DAY, "ok")]
    spark.createDataFrame(runs, "run_id long, site string, started_at timestamp_ntz, status string").write.parquet(f"{root}/load_log.parquet")
    return root


def test_changes_since_load(spark, folder):
    found = {tuple(r) for r in jobs.changes_since_load(spark, folder).collect()}
    assert found == {
        ("new", "Users", 1, "added"),
        ("s", "Users", 2, "changed"), ("s", "Users", 3, "removed"), ("s", "Users", 5, "added"), ("s", "Users", 6, "added"),
        ("s", "Comments", 1, "added"),  # its user landed late
        ("s", "BadgeTypes", 1, "changed"), ("s", "Badges", 2, "added"),
    }


def expected(spark, folder):
    landing = Landing.open(spark, folder, "expected")
    return {table: sorted(map(tuple, landing.traced(table).collect()), key=str) for table in schema.PUBLISHED}


def test_tables_follow_lines_in_any_order_of_arrival(spark, folder, tmp_path):
    lines = [(spec.table, *r) for spec in schema.DUMPS for r in dumps.read_table(spark, folder, spec.table).select(*dumps.LINE_COLUMNS).collect()]
    random.Random(2).shuffle(lines)
    store = SiteStore(spark, str(tmp_path / "store"))

    def batch(rows):
        return spark.createDataFrame([(*r[1:], r[0]) for r in rows], f"{upkeep.LINE_SCHEMA}, dump string")

    upkeep.update_batch(store, batch(lines[:7]), 0)
    upkeep.update_batch(store, batch(lines[:7]), 0)  # replayed after a stop
    upkeep.update_batch(store, batch([]), 1)
    upkeep.update_batch(store, batch(lines[7:]), 2)
    found = {table: sorted(map(tuple, upkeep.read_current(store, table).collect()), key=str) for table in schema.PUBLISHED}
    assert found == expected(spark, folder)
    assert upkeep.read_rejects(store).count() == 0


def test_stopped_reload_leaves_the_old_tables(spark, tmp_path):
    store = SiteStore(spark, str(tmp_path / "store"))
    kind = "site string, Id long"

    def write(table, ids, release):
        store.write(table, spark.createDataFrame([(site, i) for site, i in ids], kind), release)

    def read(table):
        return sorted(map(tuple, store.read(table, spark.createDataFrame([], kind).schema).collect()))

    assert read("T") == []
    first = store.new_release()
    write("T", [("007", 1), ("b c", 2)], first)
    assert read("T") == []
    store.commit(["007", "b c"], first)
    write("T", [("007", 3)], store.new_release())  # stopped before the second table
    assert read("T") == [("007", 1), ("b c", 2)]
    last = store.new_release()
    write("T", [("007", 4)], last)
    store.commit(["007"], last)
    assert read("T") == [("007", 4), ("b c", 2)]


def test_sites_of_a_release_share_its_files(spark, tmp_path):
    store, sites = SiteStore(spark, str(tmp_path / "store")), [f"s{i}" for i in range(40)]
    rows = spark.createDataFrame([(site, i) for i, site in enumerate(sites)], "site string, Id long").coalesce(2)
    release = store.new_release()
    store.write("T", rows, release)
    store.commit(sites, release)
    assert len(list((tmp_path / "store" / "T").rglob("*.parquet"))) <= 2
    assert sorted(map(tuple, store.read("T", rows.schema).collect())) == sorted((site, i) for i, site in enumerate(sites))


def test_chosen_sites_are_not_named_one_by_one_in_the_plan(spark, folder):
    landing = Landing.open(spark, folder, "chosen", ["s", *(f"absent{i}" for i in range(300))])
    lines = landing.lines(schema.USERS)
    assert "absent7" not in lines._jdf.queryExecution().optimizedPlan().toString()
    assert {r["site"] for r in lines.collect()} == {"s"}
