"""Tables whose sites change over as a whole.

Every load of a site writes all of its tables beside the old ones, as a new
release.  Readers see the release that the log names last for a site, and the
log gains its line only after all tables are written, in one new file.  So a
reader never finds tables of two loads, and a stopped load changes nothing.

The rows of all sites of a release share its files, so that their number grows
with the rows and not with the sites.

Files of earlier releases and of stopped loads stay; nothing is deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qadump.plans.sinks import path_exists

LOG = "site string, release string"


@dataclass
class SiteStore:
    spark: SparkSession
    root: str

    def write(self, table: str, rows: DataFrame, release: str) -> None:
        """Write a table's rows of one release beside all others."""
        rows.write.parquet(f"{self.root}/{table}/release={release}")

    def commit(self, sites: Iterable[str], release: str) -> None:
        """Make a release the current one of these sites, all at once."""
        rows = self.spark.createDataFrame([(site, release) for site in sites], LOG)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def log(self) -> DataFrame:
        """Every site of every release whose tables are complete."""
        if not path_exists(self.spark, f"{self.root}/_log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.root}/_log")

    def new_release(self, number: int | None = None) -> str:
        """A name that no other try has.  It sorts by number: the given one, or one above all in the log."""
        if number is None:
            last = self.log().agg(F.max("release")).first()[0]
            number = int(last.split("-")[0]) + 1 if last else 1
        return f"{number:012d}-{uuid.uuid4().hex[:8]}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """A table's current rows; reads only the folders of releases that are current for some site."""
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("release", T.StringType())])
        current = self.log().groupBy("site").agg(F.max("release").alias("release"))
        rows = self.spark.read.schema(full).parquet(f"{self.root}/{table}")
        return rows.join(current, ["site", "release"], "left_semi").select(*schema.names)
