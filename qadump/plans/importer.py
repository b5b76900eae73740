"""The import job: six dump files per site to seven published tables.

Stages: parse every dump once (staged Parquet) -> type, generate ids, keep
the first record per key -> prune orphans -> write the clean tables to the
run folder -> run the key and code checks on them -> replace the loaded sites'
partitions of the published tables -> views, statistics and the load log.
A site is marked loaded only after all of its writes succeeded.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump import schema, workspace
from qadump.functions import values
from qadump.operators import discovery, integrity, keys, stats
from qadump.plans import sinks
from qadump.plans.loads import Landing
from qadump.sources import dumps

# Clean tables that are plain filters or projections of staged loads.
READ_FROM_LOADS = {"Users", "Posts", "BadgeTypes"}

COUNT_COLUMNS = ["site", "table_name", "records", "duplicates", "rejected", "pruned", "loaded"]


@dataclass
class ImportResult:
    database: str
    warehouse: str
    counts: DataFrame
    tables: dict[str, str]  # published table name -> catalog name
    summary: DataFrame


def clean_tables(landing: Landing, history_rule: str = "user") -> dict[str, DataFrame]:
    """The seven cleaned tables (lazy), over loads that run side by side."""
    workspace.together(landing.spark, landing.users, landing.posts, landing.comments, landing.post_history, landing.votes, landing.badge_types)
    return {table: landing.clean(table, history_rule) for table in schema.PUBLISHED}


def _per_site_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("site").agg(F.count(F.lit(1)).alias(name))


def _duplicates(records: DataFrame, generated_ids: bool) -> DataFrame:
    """Records dropped as later copies of a present key, per site."""
    if generated_ids:
        present = records.where(F.col("Id").isNotNull() & (F.col("Id") != 0))
    else:
        present = records.withColumn("Id", F.coalesce(F.col("Id"), F.lit(0)))
    per_key = keys.first_by_key(present, ["site", "Id"])
    return per_key.groupBy("site").agg(F.sum(F.col("records") - 1).alias("duplicates"))


def import_counts(landing: Landing, written: dict[str, DataFrame], rejects: DataFrame,
                  pruned: DataFrame, sites: DataFrame) -> DataFrame:
    """records = duplicates + rejected + pruned + loaded, per site and table."""
    spark = landing.spark
    parts = []
    for spec in schema.DUMPS:
        scanned, id_field = landing.records(spec), replace(landing.typed(spec).field("Id"), nullable=True)
        ids = scanned.select("site", "line_no", values.conform_integer(F.col("Id"), id_field).alias("Id"))
        rec = _per_site_counts(scanned, "records")
        dup = _duplicates(ids, spec.entity != "Comments")
        rej = _per_site_counts(
            rejects.where((F.col("source") == spec.source) & (F.col("reason") != "malformed")), "rejected"
        )
        pru = _per_site_counts(pruned.where(F.col("table_name") == spec.entity), "pruned")
        loaded = _per_site_counts(written[spec.entity], "loaded")
        part = (
            sites.join(rec, "site", "left").join(dup, "site", "left").join(rej, "site", "left")
            .join(pru, "site", "left").join(loaded, "site", "left")
            .select("site", F.lit(spec.entity).alias("table_name"), "records", "duplicates",
                    "rejected", "pruned", "loaded")
        )
        parts.append(part)
    types_loaded = _per_site_counts(written["BadgeTypes"], "loaded")
    parts.append(
        sites.join(types_loaded, "site", "left").select(
            "site", F.lit("BadgeTypes").alias("table_name"), F.lit(0).alias("records"),
            F.lit(0).alias("duplicates"), F.lit(0).alias("rejected"), F.lit(0).alias("pruned"), "loaded",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "site", "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS[2:]],
    )


LOG_SCHEMA = "site string, started_at timestamp_ntz, finished_at timestamp_ntz, status string"


def import_sites(spark: SparkSession, root: str, database: str = "sample_rep",
                 warehouse: str | None = None, lookup: DataFrame | None = None,
                 sites: list[str] | None = None, on_violation: str = "report",
                 history_rule: str = "user", refresh_stats: bool = True,
                 read_lines: Callable[[schema.DumpSpec], DataFrame] | None = None,
                 unaltered: bool = False) -> ImportResult:
    """Import every site (or the named ``sites``) of a landing folder.

    ``read_lines`` gives the lines of each dump kind where they do not come
    from the folder's tables.

    ``lookup`` is the (kind, code) table of valid type codes; without it the
    three code checks are reported as skipped.  ``on_violation="raise"``
    fails before anything is published when a check finds violations.
    """
    started = dt.datetime.now()
    landing = Landing.of(spark, read_lines, "import", sites) if read_lines else Landing.open(spark, root, "import", sites)
    landing.unaltered = unaltered
    run = landing.run_dir
    warehouse = (warehouse or f"{run}/warehouse").rstrip("/")
    site_list = landing.sites_with_lines()
    site_names = sorted(r["site"] for r in site_list.collect())
    site_list = spark.createDataFrame([(s,) for s in site_names], "site string")

    tables = clean_tables(landing, history_rule)
    # Tables built by joins are staged once, as checks, publishing and counts
    # all read them; the others only filter loads that are staged already.
    joined = [name for name in tables if name not in READ_FROM_LOADS]
    staged = workspace.together(spark, *[functools.partial(workspace.stage, tables[name], f"{run}/clean/{name}") for name in joined])
    clean = tables | dict(zip(joined, staged))
    rejects = landing.write_rejects()
    pruned = workspace.stage(integrity.pruned_rows(landing.deleted(history_rule)), f"{run}/pruned")

    if lookup is None:
        lookup = spark.createDataFrame([], "kind string, code smallint, name string")
    violations = integrity.check_foreign_keys(clean).unionByName(
        integrity.check_self_references(clean["Posts"])
    ).unionByName(integrity.check_lookup_codes(clean, lookup))
    summary = workspace.stage(integrity.integrity_summary(site_list, violations, lookup), f"{run}/checks")
    if on_violation == "raise":
        integrity.raise_on_violations(summary)

    db_location = f"{warehouse}/{database}.db"
    sinks.ensure_database(spark, database, db_location)
    outcome = clean | {"_rejects": rejects}
    published = sinks.replace_tables(outcome, database, site_names, {name: f"{db_location}/{name}" for name in outcome})
    sinks.define_views(spark, database)
    if refresh_stats:
        sinks.analyze_tables(spark, {published[name]: stats.key_columns(name) for name in schema.PUBLISHED})

    finished = dt.datetime.now()
    log = spark.createDataFrame(
        [(s, started, finished, "ok") for s in site_names],
        LOG_SCHEMA,
    )
    log.write.mode("append").parquet(f"{db_location}/_load_log")

    counts = import_counts(landing, clean, rejects, pruned, site_list)
    counts = workspace.stage(counts, f"{run}/counts")
    return ImportResult(database, warehouse, counts, published, summary)


def import_pending_sites(spark: SparkSession, root: str, load_log: DataFrame, database: str, warehouse: str,
                         lookup: DataFrame | None = None, sites_at_once: int | None = None) -> DataFrame:
    """Import the sites that neither ``load_log`` nor this database's own log has as loaded.

    Sites are imported in groups of ``sites_at_once``, and each group is logged
    after all its writes.  A rerun after a stop redoes only unfinished groups.
    Every group reads the lines of all sites, so by default there are four
    groups at most, of 500 sites or more.
    Returns the counts of the sites imported by this call.
    """
    own_log = f"{warehouse}/{database}.db/_load_log"
    loaded = discovery.loaded_sites(load_log)
    if sinks.path_exists(spark, own_log):
        loaded = loaded.union(discovery.loaded_sites(spark.read.schema(LOG_SCHEMA).parquet(own_log)))
    found = dumps.sites_with_lines([dumps.read_dump_lines(spark, root, spec) for spec in schema.DUMPS])
    pending = sorted(r["site"] for r in found.join(loaded, "site", "left_anti").collect())

    sites_at_once = sites_at_once or max(500, -(-len(pending) // 4))
    counts = spark.createDataFrame([], ", ".join(f"{c} {'string' if c in ('site', 'table_name') else 'bigint'}" for c in COUNT_COLUMNS))
    for i in range(0, len(pending), sites_at_once):
        group = import_sites(spark, root, database, warehouse, lookup, pending[i : i + sites_at_once])
        counts = counts.union(group.counts.select(*COUNT_COLUMNS))
    return counts
