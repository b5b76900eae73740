"""Finding work: links on index pages, files still to fetch, sites to import.

Index pages are a table of raw HTML.  Links are read with Python's lenient
HTML parser inside an Arrow-batched pandas UDF (one call per batch of pages);
everything after that - type matching, file names, first link per file,
presence checks and archive selection - is plain DataFrame work.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qadump import schema
from qadump.functions import values
from qadump.operators import keys


# The link reader runs on executors; ship this module with the function so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _LinkParser(HTMLParser):
    """Collects the href of every ``a`` element, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                self.hrefs.append("" if value is None else value)
                return


def page_links(html: str | None) -> list[str]:
    """Every anchor href of one HTML page; comments and scripts hold none."""
    if html is None:
        return []
    parser = _LinkParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@F.pandas_udf(T.ArrayType(T.StringType()))
def _links_udf(html: pd.Series) -> pd.Series:
    return html.map(page_links)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link: page_id, link_pos (1-based, document order), href."""
    with_links = pages.select("page_id", "url", _links_udf(F.col("html")).alias("_hrefs"))
    return with_links.select(
        "page_id", "url", F.posexplode("_hrefs").alias("_pos", "href")
    ).select("page_id", "url", (F.col("_pos") + 1).cast("int").alias("link_pos"), "href")


def file_urls(links: DataFrame) -> DataFrame:
    """Adds file_url (page url + href, unresolved) and file_name (after last /)."""
    url = values.file_url(F.col("url"), F.col("href"))
    return links.withColumn("file_url", url).withColumn(
        "file_name", values.url_file_name(F.col("file_url"))
    )


def match_file_types(links: DataFrame, types: str = "7z") -> DataFrame:
    """One row per (link, type) whose href contains '.' + type, case-sensitively.

    The type list is a parameter, split on commas with empty items kept; it is
    expanded onto each link in place, so no join is needed.
    """
    typed = links.select("*", F.posexplode(values.split_file_types(F.lit(types))).alias("_tpos", "type"))
    return typed.where(
        F.instr(F.col("href"), F.concat(F.lit("."), F.col("type"))) > 0
    ).select(
        "page_id", "link_pos", (F.col("_tpos") + 1).cast("int").alias("type_pos"), "type",
        "href", "file_url", "file_name",
    )


def missing_files(matched: DataFrame, present: DataFrame) -> DataFrame:
    """Matched links whose non-empty file name is not among present files."""
    have = present.select("file_name").distinct()
    return matched.where(F.col("file_name") != "").join(have, "file_name", "left_anti").select(
        *matched.columns
    )


def first_url_per_file(matched: DataFrame) -> DataFrame:
    """Per non-empty file name, the matched row first by page, link and type."""
    first = (
        matched.where(F.col("file_name") != "")
        .groupBy("file_name")
        .agg(F.min(F.struct("page_id", "link_pos", "type_pos", "file_url")).alias("_f"))
    )
    return first.select(
        "file_name", F.col("_f.file_url").alias("file_url"), F.col("_f.page_id").alias("page_id"),
        F.col("_f.link_pos").alias("link_pos"), F.col("_f.type_pos").alias("type_pos"),
    )


def fetch_manifest(pages: DataFrame, present: DataFrame, types: str = "7z") -> DataFrame:
    """Every wanted file not yet present, with the one address to fetch it from."""
    matched = match_file_types(file_urls(extract_links(pages)), types)
    first = first_url_per_file(missing_files(matched, present))
    return first.select("file_name", "file_url", "page_id", "link_pos")


# ---------------------------------------------------------------- archives


def _glob_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def list_archives(files: DataFrame, folder: str = "/data/landing", pattern: str = "*.7z") -> DataFrame:
    """Files lying directly in ``folder`` whose name matches the glob ``pattern``."""
    prefix = folder.rstrip("/") + "/"
    return files.where(
        (F.col("path") == F.concat(F.lit(prefix), F.col("file_name")))
        & F.col("file_name").rlike(_glob_regex(pattern))
    ).select("path", "file_name", "bytes")


def exclude_meta(archives: DataFrame) -> DataFrame:
    """Drops archives of meta sites: names containing ``.meta.``."""
    return archives.where(~F.col("file_name").contains(".meta."))


def largest_archive_per_site(archives: DataFrame) -> DataFrame:
    """Per site key, the archive with most bytes; ties to the smaller file name."""
    best = (
        archives.withColumn("site", values.site_key(F.col("file_name")))
        .groupBy("site")
        .agg(F.min(F.struct((-F.col("bytes")).alias("nb"), "file_name", "path", "bytes")).alias("_b"))
    )
    return best.select(
        "site", F.col("_b.path").alias("path"), F.col("_b.file_name").alias("file_name"),
        F.col("_b.bytes").alias("bytes"),
    )


def loaded_sites(load_log: DataFrame) -> DataFrame:
    """Sites with at least one successful load run."""
    return load_log.where(F.col("status") == "ok").select("site").distinct()


def pending_sites(chosen: DataFrame, load_log: DataFrame) -> DataFrame:
    """Chosen archives whose site has not been loaded successfully."""
    return chosen.join(loaded_sites(load_log), "site", "left_anti").select(*chosen.columns)


def archives_by_size(archives: DataFrame) -> DataFrame:
    """Archives ranked from 1: bytes descending, then file name, then path."""
    ranked = keys.number_rows(
        archives, [],
        [F.col("bytes").desc(), F.col("file_name").asc(), F.col("path").asc()], "pos",
    )
    return ranked.select(F.col("pos").cast("int").alias("pos"), "path", "file_name", "bytes")


def import_manifest(files: DataFrame, load_log: DataFrame, folder: str = "/data/landing",
                    pattern: str = "*.7z") -> DataFrame:
    """One archive per pending site, meta sites excluded, ranked largest first."""
    chosen = largest_archive_per_site(exclude_meta(list_archives(files, folder, pattern)))
    pending = pending_sites(chosen, load_log)
    ranked = keys.number_rows(
        pending, [], [F.col("bytes").desc(), F.col("file_name").asc(), F.col("site").asc()], "pos"
    )
    return ranked.select(
        F.col("pos").cast("int").alias("pos"), "site", "path", "file_name", "bytes"
    )


def site_status(files: DataFrame, log: DataFrame, sizes: DataFrame, database: str = "sample_rep") -> DataFrame:
    """Every site with an archive, a load run or tables, and whether it must be loaded again.

    state is pending without a successful run, incomplete with fewer than all
    seven tables, outdated if the archive is newer than the last successful
    run, else current.
    """
    times = files.groupBy("path").agg(F.max("modified_at").alias("archived_at"))
    archives = largest_archive_per_site(exclude_meta(list_archives(files))).select("site", "path").join(times, "path").select(
        "site", F.col("path").alias("archive"), "archived_at"
    )
    runs = log.groupBy("site").agg(F.max(F.when(F.col("status") == "ok", F.col("started_at"))).alias("loaded_at"))
    name = f"^(.*)_(?:{'|'.join(schema.PUBLISHED)})\\z"
    stored = sizes.where((F.col("table_schema") == database) & F.col("table_name").rlike(name)).groupBy(
        F.regexp_extract("table_name", name, 1).alias("site")
    ).agg(F.count_distinct("table_name").cast("int").alias("tables"))
    state = (
        F.when(F.col("loaded_at").isNull(), "pending").when(F.col("tables") < len(schema.PUBLISHED), "incomplete")
        .when(F.col("archived_at") > F.col("loaded_at"), "outdated").otherwise("current")
    )
    known = archives.join(runs, "site", "full").join(stored, "site", "full").withColumn("tables", F.coalesce("tables", F.lit(0)))
    return known.select("site", "archive", "archived_at", "loaded_at", "tables", state.alias("state"))


# Reference SQL (DuckDB dialect, over the landed tables as views) that states
# what the archive-selection steps return; tests compare the jobs with it.
LIST_ARCHIVES_SQL = """
SELECT path, file_name, bytes
FROM archive_files
WHERE path = '/data/landing/' || file_name AND ends_with(file_name, '.7z')
"""

EXCLUDE_META_SQL = f"""
SELECT * FROM ({LIST_ARCHIVES_SQL}) WHERE strpos(file_name, '.meta.') = 0
"""

SITE_KEY_SQL = """
SELECT path, file_name, split_part(file_name, '.', 1) AS site FROM archive_files
"""

LARGEST_ARCHIVE_PER_SITE_SQL = f"""
SELECT site, path, file_name, bytes FROM (
  SELECT split_part(file_name, '.', 1) AS site, path, file_name, bytes,
         row_number() OVER (PARTITION BY split_part(file_name, '.', 1)
                            ORDER BY bytes DESC, file_name) AS rn
  FROM ({EXCLUDE_META_SQL})
) WHERE rn = 1
"""

PENDING_SITES_SQL = f"""
SELECT * FROM ({LARGEST_ARCHIVE_PER_SITE_SQL})
WHERE site NOT IN (SELECT site FROM load_log WHERE status = 'ok')
"""

ARCHIVES_BY_SIZE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, file_name, path) AS INTEGER) AS pos,
       path, file_name, bytes
FROM ({LIST_ARCHIVES_SQL})
"""

IMPORT_MANIFEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, file_name) AS INTEGER) AS pos,
       site, path, file_name, bytes
FROM ({PENDING_SITES_SQL})
"""
