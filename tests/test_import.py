"""Imports account for every dump record, and resume after a stop."""

from __future__ import annotations

import uuid

import pytest
from landing import DAY, land
from pyspark.sql import functions as F

from qadump import workspace
from qadump.plans import importer, jobs, sinks
from qadump.sources import dumps


def test_every_record_is_loaded_or_accounted_for(spark, small):
    counts = jobs.import_sites(spark, small)
    dumps = counts.where(F.col("table_name") != "BadgeTypes")
    off = dumps.where(
        F.col("records") != F.col("duplicates") + F.col("rejected") + F.col("pruned") + F.col("loaded")
    )
    assert off.count() == 0
    assert dumps.where(F.col("loaded") < 0).count() == 0
    loaded_posts = counts.where(F.col("table_name") == "Posts").agg(F.sum("loaded")).first()[0]
    assert loaded_posts == jobs.load_posts(spark, small).count()


def test_stopped_import_redoes_only_unfinished_sites(spark, small, tmp_path, monkeypatch):
    log = dumps.read_table(spark, small, "load_log")

    def run():
        counts = importer.import_pending_sites(spark, small, log, "resumed", str(tmp_path), sites_at_once=1)
        return {r["site"] for r in counts.select("site").distinct().collect()}

    define_views, calls = sinks.define_views, []

    def stop_at_second_site(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        define_views(*args)

    monkeypatch.setattr(sinks, "define_views", stop_at_second_site)
    with pytest.raises(InterruptedError):
        run()
    assert run() == {"peljor2"}
    assert run() == set()
    assert {r["site"] for r in spark.table("resumed.Posts").select("site").distinct().collect()} == {"elis1", "peljor2"}


def test_many_pending_sites_are_imported_in_few_groups(spark, tmp_path, monkeypatch):
    sites = [f"s{i:04d}" for i in range(2401)]
    folder = land(spark, str(tmp_path / "landing"), {"users_xml": [(site, 0, "") for site in sites]})
    log = spark.createDataFrame([("s0000", DAY, DAY, "ok")], importer.LOG_SCHEMA)
    counts, groups = spark.createDataFrame([], ", ".join(f"{c} string" for c in importer.COUNT_COLUMNS)), []

    def take(*args):
        groups.append(args[-1])
        return importer.ImportResult("", "", counts, {}, counts)

    monkeypatch.setattr(importer, "import_sites", take)
    importer.import_pending_sites(spark, folder, log, "grouped", str(tmp_path))
    assert len(groups) == 4
    assert [site for group in groups for site in group] == sites[1:]


def test_statistics_of_many_sites_take_few_tasks(spark):
    most = 4 * spark.sparkContext.defaultParallelism
    sites, database = max(most, 32) + 8, f"stats_{uuid.uuid4().hex[:8]}"
    folder = workspace.new_run_dir(spark, "stats-test")
    sinks.ensure_database(spark, database, folder)
    rows = spark.range(2 * sites).selectExpr("id as Id", f"concat('s', id % {sites}) as site")
    table = sinks.replace_sites(rows, database, "Users", [], f"{folder}/Users")

    spark.sparkContext.setJobGroup(database, "statistics")
    try:
        sinks.analyze_tables(spark, {table: ["Id"]})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(database)]
    listings = [stage.numTasks for job in jobs for stage in map(tracker.getStageInfo, job.stageIds) if stage]
    assert listings and max(listings) <= most
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    assert f"{2 * sites} rows" in described["Statistics"]
