"""Unpack dump archives in parallel into member lines.

Archives are listed first; each (archive, member) pair then becomes its own
unit of work, so the members of one large archive are read by many tasks.
Members are streamed line by line inside the task with an opener for the
archive format: ``zip`` and ``tar`` (also gzip/bz2/xz compressed) are read
with the standard library; ``7z`` needs the optional ``py7zr`` package.
"""

from __future__ import annotations

import sys
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors get this module with the functions that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "site string, path string, member string"
LINE_SCHEMA = "site string, member string, line_no bigint, line string"
BATCH_ROWS = 4096


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _members(path: str) -> list[str]:
    p = _local(path)
    if zipfile.is_zipfile(p):
        with zipfile.ZipFile(p) as z:
            return [i.filename for i in z.infolist() if not i.is_dir()]
    if tarfile.is_tarfile(p):
        with tarfile.open(p) as t:
            return [m.name for m in t.getmembers() if m.isfile()]
    if p.endswith(".7z"):
        import py7zr

        with py7zr.SevenZipFile(p) as z:
            return [n for n in z.getnames()]
    raise ValueError(f"unknown archive format: {path}")


def _open_member(path: str, member: str):
    p = _local(path)
    if zipfile.is_zipfile(p):
        z = zipfile.ZipFile(p)
        return z.open(member)
    if tarfile.is_tarfile(p):
        t = tarfile.open(p)
        return t.extractfile(member)
    if p.endswith(".7z"):
        import io

        import py7zr

        with py7zr.SevenZipFile(p) as z:
            data = z.read([member])[member]
        return io.BytesIO(data.read())
    raise ValueError(f"unknown archive format: {path}")


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(s, p, m) for s, p in zip(pdf["site"], pdf["path"]) for m in _members(p)]
        yield pd.DataFrame(rows, columns=["site", "path", "member"])


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for site, path, member in zip(pdf["site"], pdf["path"], pdf["member"]):
            buf: list[tuple] = []
            with _open_member(path, member) as fh:
                for n, raw in enumerate(fh, start=1):
                    text = raw.decode("utf-8", errors="replace")
                    if text.endswith("\n"):
                        text = text[:-1]
                    buf.append((site, member, n, text))
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=["site", "member", "line_no", "line"])
                        buf = []
            if buf:
                yield pd.DataFrame(buf, columns=["site", "member", "line_no", "line"])


def expand_archives(archives: DataFrame, members: list[str] | None = None) -> DataFrame:
    """One row per member line: site, member, line_no (1-based), line.

    ``archives`` has ``site`` and ``path`` (on storage every executor can
    read).  ``members`` keeps only the named member files.

    The number of tasks is given, as the lists are small and would else be
    merged into few tasks, however large the archives are.
    """
    spark = archives.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    listed = archives.select("site", "path").repartition(tasks, "path").mapInPandas(_list, MEMBER_SCHEMA)
    if members is not None:
        listed = listed.where(F.col("member").isin(members))
    return listed.repartition(tasks, "path", "member").mapInPandas(_expand, LINE_SCHEMA)
