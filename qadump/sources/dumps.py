"""Dump lines as a table and the records parsed from them.

A landing folder holds one table per dump file kind (``users_xml``,
``posts_xml``, ...), each with one row per text line of one site's file:
``site``, ``line_no`` (file order), ``line`` and ``landed_at``.  Real XML files
can be read into the same shape with :func:`read_dump_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qadump.functions import xmlrows
from qadump.schema import DumpSpec
from qadump.workspace import stage

LINE_COLUMNS = ["site", "line_no", "line", "landed_at"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_dump_lines(spark: SparkSession, root: str, spec: DumpSpec) -> DataFrame:
    """The landed lines of one dump kind, spread over all cores.

    Large inputs split into many tasks by themselves; a landed table that
    scans as fewer tasks than there are cores is spread round-robin first, so
    the per-line parse runs in parallel.
    """
    return spread(read_table(spark, root, spec.table).select(*LINE_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_dump_files(spark: SparkSession, root: str, spec: DumpSpec, run_dir: str) -> DataFrame:
    """Lines of the XML files ``<root>/<site>/<File>.xml``, in the shape of a landed table.

    A file may also be a folder of that name with parts, cut between lines,
    whose names sort in line order.  ``line_no`` grows with the position in the
    whole file: bytes of earlier parts, plus the offset of the split, plus the
    row in the split.  A line takes a byte at least, so this never repeats, and
    large files are read by many tasks.  ``run_dir`` holds the list of parts.
    """
    path = F.col("_metadata.file_path")
    name = r"([^/]+)/" + spec.source.replace(".", r"\.") + r"(?:/[^/]+)?\z"
    site = F.regexp_replace(F.url_decode(F.replace(F.regexp_extract(path, name, 1), F.lit("+"), F.lit("%2B"))), "^site=", "")

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).where(path.rlike(name))
    earlier = Window.partitionBy("site").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.select(path.alias("path"), F.col("_metadata.file_size").alias("bytes"), site.alias("site")).select(
        "path", "site", F.coalesce(F.sum(F.col("bytes") + 1).over(earlier), F.lit(0)).alias("start")
    )
    parts = stage(parts, f"{run_dir}/parts/{spec.table}")

    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root).where(path.rlike(name)).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
    # Rows are numbered through all splits that a task reads, so each split's first row is taken off.
    lines = stage(lines, f"{run_dir}/lines/{spec.table}")
    splits = lines.groupBy("path", "block").agg(F.min("row").alias("first")).join(parts, "path").select(
        "path", "block", "site", (F.col("start") + F.col("block") + F.when(F.col("block") > 0, 1).otherwise(0) - F.col("first")).alias("offset")
    )
    return lines.join(stage(splits, f"{run_dir}/splits/{spec.table}"), ["path", "block"]).select(
        "site", (F.col("offset") + F.col("row")).alias("line_no"), "line", "landed_at"
    )


def parse_dump_lines(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """Classify every line and decode the spec's fields of each record.

    Adds ``kind`` (structure, record or malformed) and one text column per
    field; fields are NULL on lines that are not records.
    """
    kind = F.when(F.col("_usual"), F.when(xmlrows.all_differ(F.col("_names")), "record").otherwise("malformed")).otherwise(
        xmlrows.line_kind(F.col("_clean"), spec.root)
    )
    staged = _split_lines(lines.select("*", xmlrows.clean_line(F.col("line")).alias("_clean"))).select("*", kind.alias("kind"))
    staged = staged.select(*lines.columns, "kind", F.when(F.col("kind") == "record", _attributes()).alias("_attrs"))
    fields = [xmlrows.attribute(F.col("_attrs"), n).alias(n) for n in spec.names]
    return staged.select(*lines.columns, "kind", *fields)


def _split_lines(clean: DataFrame) -> DataFrame:
    """Add whether the line ``_clean`` is of the usual form, and then its items and attribute names."""
    usual = clean.select("*", xmlrows.is_usual(F.col("_clean")).alias("_usual"))
    items = usual.select("*", F.when(F.col("_usual"), xmlrows.usual_items(F.col("_clean"))).alias("_items"))
    return items.select("*", xmlrows.usual_names(F.col("_items")).alias("_names"))


def _attributes() -> Column:
    """Map of a record's attributes, from the columns of _split_lines."""
    usual = F.map_from_arrays(F.col("_names"), xmlrows.usual_values(F.col("_items")))
    return F.when(F.col("_usual"), usual).otherwise(xmlrows.attribute_map(F.col("_clean")))


def scan_xml_rows(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """One row of text fields per record line: site, line_no and the fields.

    The record test runs first, as a filter, and attributes are decoded only
    for the lines that pass it.
    """
    clean = lines.select("site", "line_no", xmlrows.clean_line(F.col("line")).alias("_clean"))
    records = clean.where(
        ~xmlrows.is_structure(F.col("_clean"), spec.root) & xmlrows.is_record(F.col("_clean"))
    )
    attrs = _split_lines(records).select("site", "line_no", _attributes().alias("_attrs"))
    return attrs.select(
        "site", "line_no", *[xmlrows.attribute(F.col("_attrs"), n).alias(n) for n in spec.names]
    )


def xml_line_rejects(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """Lines that are neither records nor skippable structure, untouched."""
    clean = xmlrows.clean_line(F.col("line"))
    kind = xmlrows.line_kind(clean, spec.root)
    return lines.where(kind == "malformed").select(
        F.lit(spec.source).alias("source"), "site", "line_no", "line"
    )


def sites_with_lines(line_tables: list[DataFrame]) -> DataFrame:
    """Distinct sites that have at least one line in any dump table."""
    out = None
    for t in line_tables:
        s = t.select("site").distinct()
        out = s if out is None else out.unionByName(s)
    return out.distinct()
