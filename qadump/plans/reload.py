"""Loading sites again while others read them, and keeping their statistics."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump import schema
from qadump.operators import stats
from qadump.plans import importer
from qadump.plans.loads import Landing
from qadump.plans.releases import SiteStore
from qadump.workspace import of_sites

STATISTICS = "Statistics"


def reload_sites(store: SiteStore, landing: Landing, sites: list[str]) -> str:
    """Load these sites anew; readers see all seven tables change over together.

    Run it again after a stop: nothing of the stopped load is visible.
    """
    release, tables = store.new_release(), importer.clean_tables(landing)
    for table in schema.PUBLISHED:
        store.write(table, of_sites(tables[table], sites), release)
    store.commit(sites, release)
    return release


def count_rows(store: SiteStore) -> DataFrame:
    """Rows that a reader finds per site and table."""
    counts = [
        store.read(table, schema.published(table)).groupBy("site").agg(F.count("*").alias("rows")).select("site", F.lit(table).alias("table_name"), "rows")
        for table in schema.PUBLISHED
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def refresh_statistics(store: SiteStore, landing: Landing, sites: list[str]) -> DataFrame:
    """Count these sites anew and return the totals over all sites, from what is stored alone.

    landing must hold all lines of these sites, and may hold no others.
    """
    if sites:
        release = store.new_release()
        store.write(STATISTICS, stats.site_sketches(importer.clean_tables(landing)), release)
        store.commit(sites, release)
    stored = store.read(STATISTICS, store.spark.createDataFrame([], stats.SKETCHES).schema)
    return stats.total(stored).withColumn("recounted_sites", F.lit(len(sites)).cast("long"))
