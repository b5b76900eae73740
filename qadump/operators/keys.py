"""Key handling: numbering, generated ids, first-record-wins and key checks.

All of these are written to stay balanced when one site, or one key value,
holds a large share of the rows: grouping is done with partial (map-side)
aggregation, and numbering within a group uses a range-partitioned sort with
per-partition offsets instead of one window task per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qadump.workspace import new_run_dir, stage


def number_rows(df: DataFrame, group_cols: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, in ``order``; no gaps, no ties.

    The rows are range-partitioned on (group, order) and sorted inside each
    partition, so a large group spans many tasks.  They are written in that
    layout with their partition and position, since a second evaluation could
    draw other partition bounds.  A small table of per-(partition, group)
    counts, read from the same files, gives the offsets.
    ``order`` must make the numbering deterministic when it matters (add a
    unique column as the last key).
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_nr_pid"),
        F.monotonically_increasing_id().alias("_nr_seq"),
    )
    tagged = stage(tagged, new_run_dir(df.sparkSession, "numbering"))
    blocks = tagged.groupBy("_nr_pid", *group_cols).agg(
        F.min("_nr_seq").alias("_nr_first"), F.count(F.lit(1)).alias("_nr_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_nr_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "_nr_pid", *[F.col(c).alias(f"_nr_g_{c}") for c in group_cols], "_nr_first",
        F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_offset"),
    )
    cond = [tagged["_nr_pid"] == blocks["_nr_pid"]] + [
        tagged[c].eqNullSafe(blocks[f"_nr_g_{c}"]) for c in group_cols
    ]
    joined = tagged.join(blocks, cond, "inner")
    position = F.col("_nr_seq") - F.col("_nr_first") + F.lit(1) + F.col("_nr_offset")
    return joined.select(*[tagged[c] for c in df.columns], position.alias(name))


def assign_missing_ids(records: DataFrame, id_col: str = "Id", site: str = "site",
                       order: str = "line_no", out: str = "Id") -> DataFrame:
    """Give records whose ``id_col`` is NULL or 0 new ids above the site maximum.

    Per site, m is the largest present id (0 when there is none, or when every
    present id is negative); the k-th id-less record in ``order`` gets m + k.
    Returns every record with ``out`` filled in and ``id_generated`` set; a new
    id beyond 64 bits is NULL.
    """
    missing = F.col(id_col).isNull() | (F.col(id_col) == 0)
    top = records.where(~missing).groupBy(site).agg(F.max(id_col).alias("_nr_m"))
    need = records.where(missing)
    numbered = number_rows(need, [site], [F.col(order).asc()], "_nr_k")
    numbered = numbered.join(top, site, "left").select(
        *[c for c in records.columns if c != out],
        F.try_add(F.greatest(F.coalesce(F.col("_nr_m").cast("bigint"), F.lit(0)), F.lit(0)), F.col("_nr_k")).alias(out),
        F.lit(True).alias("id_generated"),
    )
    present = records.where(~missing).select(
        *[c for c in records.columns if c != out],
        F.col(id_col).cast("bigint").alias(out),
        F.lit(False).alias("id_generated"),
    )
    return present.unionByName(numbered)


def first_by_key(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """Per key, the smallest ``order`` value and how many rows carry the key."""
    return df.groupBy(*keys).agg(
        F.min(order).alias(f"first_{order}"), F.count(F.lit(1)).alias("records")
    )


def keep_first_by_key(df: DataFrame, keys: list[str], order: str = "line_no",
                      site: str = "site") -> DataFrame:
    """Keep, per key, only the row that comes first in ``order``.

    The winners are found by a partial aggregate on the keys.  All other rows
    are listed by (site, order), which is unique, and taken out, so a key
    carried by many rows never lands in one task.  The list is written first:
    where few keys repeat, it is small and the rows themselves need no shuffle.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias(order)).select(site, order)
    later = df.select(site, order).join(firsts, [site, order], "left_anti")
    later = stage(later, new_run_dir(df.sparkSession, "later-copies"))
    return df.join(later, [site, order], "left_anti")


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by two or more rows, or NULL; with their row count."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    return counts.where((F.col("records") > 1) | null_key)
