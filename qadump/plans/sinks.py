"""Writing results: site-partitioned catalog tables, per-site views, JDBC.

Published tables are Parquet tables in a catalog database, partitioned by
``site``.  Writes replace only the sites they name: a dynamic partition
overwrite for sites with rows, and a static ``INSERT OVERWRITE ... PARTITION``
for named sites that had rows and now have none, so these are cleared too.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump import workspace

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def ensure_table(spark: SparkSession, database: str, table: str, example: DataFrame, location: str) -> str:
    """Create ``database.table`` partitioned by site if it is missing."""
    full = f"{_quote(database)}.{_quote(table)}"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        cols = [f for f in example.schema.fields if f.name != "site"]
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in cols)
        spark.sql(
            f"CREATE TABLE {full} ({ddl}, site string) USING parquet "
            f"PARTITIONED BY (site) LOCATION '{location}'"
        )
        if path_exists(spark, location):
            spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return full


def replace_sites(df: DataFrame, database: str, table: str, sites: list[str], location: str) -> str:
    """Replace the named sites' rows of a site-partitioned table; others stay.

    ``df`` must hold rows of the named sites only.  Re-running with the same
    input gives the same table.
    """
    return replace_tables({table: df}, database, sites, {table: location})[table]


def replace_tables(tables: dict[str, DataFrame], database: str, sites: list[str], locations: dict[str, str]) -> dict[str, str]:
    """Replace the named sites' rows of several tables side by side."""
    spark = next(iter(tables.values())).sparkSession
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")  # once for all writes, as they share the session
    try:
        jobs = [functools.partial(_replace_sites, df, database, name, sites, locations[name]) for name, df in tables.items()]
        return dict(zip(tables, workspace.together(spark, *jobs)))
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)


def _replace_sites(df: DataFrame, database: str, table: str, sites: list[str], location: str) -> str:
    spark = df.sparkSession
    full = ensure_table(spark, database, table, df, location)
    stored = {unquote(r["partition"].removeprefix("site=")) for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
    target_cols = [f.name for f in spark.table(full).schema.fields]
    workspace.cluster_for_write(df.select(*target_cols), ["site"]).write.insertInto(full, overwrite=True)
    replaced = stored.intersection(sites)
    empty = replaced - {r["site"] for r in df.select("site").distinct().collect()} if replaced else set()
    if empty:
        data_cols = [c for c in target_cols if c != "site"]
        view = f"_empty_{table}"
        df.select(*data_cols).limit(0).createOrReplaceTempView(view)
        for s in sorted(empty):
            lit = s.replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {full} PARTITION (site = '{lit}') "
                f"SELECT {', '.join(_quote(c) for c in data_cols)} FROM {view}"
            )
    spark.catalog.refreshTable(full)
    return full


def define_views(spark: SparkSession, database: str) -> None:
    """The Questions and Answers views over Posts."""
    db = _quote(database)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.Questions AS SELECT * FROM {db}.Posts WHERE PostTypeId = 1")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.Answers AS SELECT * FROM {db}.Posts WHERE PostTypeId = 2")


def site_views(spark: SparkSession, database: str, tables: list[str], sites: list[str]) -> list[tuple[str, str, str]]:
    """Register ``<site>_<Table>`` temporary views; returns (site, table, view).

    A site key may hold characters that a view name needs quotes for.
    """
    whole = {t: spark.table(f"{_quote(database)}.{_quote(t)}") for t in tables}

    def define(table: str) -> None:
        for s in sites:
            whole[table].where(F.col("site") == s).createOrReplaceTempView(_quote(f"{s}_{table}"))

    workspace.together(spark, *[functools.partial(define, t) for t in tables])
    return [(s, t, f"{s}_{t}") for s in sites for t in tables]


def analyze(spark: SparkSession, full_name: str, columns: list[str]) -> None:
    """Store row counts and column statistics with the table."""
    cols = ", ".join(_quote(c) for c in columns)
    spark.sql(f"ANALYZE TABLE {full_name} COMPUTE STATISTICS FOR COLUMNS {cols}")


def analyze_tables(spark: SparkSession, columns: dict[str, list[str]]) -> None:
    """Store the statistics of several tables, given by name with their columns, side by side.

    By default the folder of every site is listed by a task of its own, which
    takes longer to start than to run; here each task lists many.
    """
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(tasks), 4 * spark.sparkContext.defaultParallelism)))
    try:
        workspace.together(spark, *[functools.partial(analyze, spark, name, names) for name, names in columns.items()])
    finally:
        spark.conf.set(LISTING_TASKS, tasks)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 partitions: int = 8) -> None:
    """Write ``df`` to a relational table reached by JDBC, replacing it."""
    props = dict(properties or {})
    df.repartition(partitions).write.mode("overwrite").jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              key: str | None = None, partitions: int = 8) -> DataFrame:
    """Read a relational table; with a numeric ``key``, in as many tasks, each with its range of keys.

    The ranges span the least and greatest key.  Rows without a key come with
    the first range.
    """
    source = {"url": url, "preferTimestampNTZ": "true", **(properties or {})}
    ranges = {}
    if key is not None:
        ends = spark.read.format("jdbc").options(**source, query=f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}')
        low, high = ends.load().first()
        if low is not None and low < high:
            ranges = {"partitionColumn": f'"{key}"', "lowerBound": low, "upperBound": high, "numPartitions": partitions}
    return spark.read.format("jdbc").options(**source, **ranges, dbtable=table).load()
