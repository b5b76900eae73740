"""Orphan pruning and key checks between the published tables.

Every relationship is scoped to a site: a child row matches a parent only on
the same site.  Checks return their violations as rows instead of failing a
load half way; :func:`raise_on_violations` turns them into an error before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump import schema

CHECK_COLUMNS = ["site", "constraint_name", "Id", "value"]


def _parent_ids(parent: DataFrame, alias: str = "_pid") -> DataFrame:
    return parent.select(F.col("site").alias("_psite"), F.col("Id").cast("bigint").alias(alias))


def _matches(child: DataFrame, column: str, parent: DataFrame, how: str) -> DataFrame:
    p = _parent_ids(parent)
    cond = (child["site"] == p["_psite"]) & (child[column].cast("bigint") == p["_pid"])
    return child.join(p, cond, how)


def prune_comments(comments: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted): comments whose UserId names a user of the same site.

    Anonymous comments carry UserId 0, which no user has.  They are many, so
    they are deleted without a join on that one key.
    """
    named = comments.where("UserId != 0")
    anonymous = comments.where("UserId is null or UserId = 0")
    return (
        _matches(named, "UserId", users, "left_semi"),
        _matches(named, "UserId", users, "left_anti").unionByName(anonymous),
    )


def prune_post_history(history: DataFrame, users: DataFrame, by: str = "user") -> tuple[DataFrame, DataFrame]:
    """(kept, deleted) history rows.

    ``by="user"`` keeps rows whose UserId is NULL or names a user of the same
    site.  ``by="type_id"`` is the literal rule of the original load: it keeps
    rows whose PostHistoryTypeId equals some user's Id, whatever the UserId.
    """
    if by == "type_id":
        return (
            _matches(history, "PostHistoryTypeId", users, "left_semi"),
            _matches(history, "PostHistoryTypeId", users, "left_anti"),
        )
    if by != "user":
        raise ValueError(by)
    anonymous = history.where(F.col("UserId").isNull())
    named = history.where(F.col("UserId").isNotNull())
    kept = anonymous.unionByName(_matches(named, "UserId", users, "left_semi"))
    return kept, _matches(named, "UserId", users, "left_anti")


def prune_votes(votes: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted): votes whose PostId names a post of the same site."""
    return (
        _matches(votes, "PostId", posts, "left_semi"),
        _matches(votes, "PostId", posts, "left_anti"),
    )


def pruned_rows(deleted: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Deleted rows of each pruned table with the value that failed the check."""
    out = None
    for table, (rows, column) in deleted.items():
        part = rows.select(
            "site", F.lit(table).alias("table_name"), F.col("Id").cast("bigint").alias("Id"),
            F.col(column).cast("bigint").alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _without_parent(keys: list[tuple[str, DataFrame, str]], parent: DataFrame) -> DataFrame:
    """Rows of (table name, rows, key column) whose non-NULL key is no Id of parent."""
    values = _union([
        rows.where(F.col(column).isNotNull()).select(
            "site", F.lit(f"{name}.{column}").alias("constraint_name"), F.col("Id").cast("bigint").alias("Id"),
            F.col(column).cast("bigint").alias("value"),
        )
        for name, rows, column in keys
    ])
    return _matches(values, "value", parent, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every child row whose non-NULL key names no parent row on its site.

    The keys of all children of a parent are checked in one anti join.
    """
    parents = dict.fromkeys(parent for _, _, parent in schema.FOREIGN_KEYS)
    return _union([
        _without_parent([(child, tables[child], column) for child, column, named in schema.FOREIGN_KEYS if named == parent], tables[parent])
        for parent in parents
    ])


def check_self_references(posts: DataFrame) -> DataFrame:
    """Posts whose AcceptedAnswerId or ParentId names no post of the site."""
    return _without_parent([(table, posts, column) for table, column in schema.SELF_REFERENCES], posts)


def check_lookup_codes(tables: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """Type codes missing from the global lookup of (kind, code).

    The lookup holds one row per valid code, a small fixed dimension, so it is
    broadcast.
    """
    parts = []
    for table, column, kind in schema.LOOKUP_CODES:
        codes = lookup.where(F.col("kind") == kind).select(
            F.col("code").cast("bigint").alias("_code")
        ).distinct()
        rows = tables[table]
        parts.append(
            rows.join(F.broadcast(codes), rows[column].cast("bigint").eqNullSafe(codes["_code"]), "left_anti")
            .select(
                "site", F.lit(f"{table}.{column}").alias("constraint_name"),
                F.col("Id").cast("bigint").alias("Id"), F.col(column).cast("bigint").alias("value"),
            )
        )
    return _union(parts)


def all_constraint_names() -> list[str]:
    return (
        [f"{c}.{col}" for c, col, _ in schema.FOREIGN_KEYS]
        + [f"{t}.{col}" for t, col in schema.SELF_REFERENCES]
        + [f"{t}.{col}" for t, col, _ in schema.LOOKUP_CODES]
    )


def integrity_summary(sites: DataFrame, violations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per site and check: violations and passed / failed / skipped.

    A lookup check whose kind has no rows in the lookup is skipped, with
    violations NULL, never reported as passed.
    """
    spark = sites.sparkSession
    lookup_kind = spark.createDataFrame(
        [(f"{t}.{c}", k) for t, c, k in schema.LOOKUP_CODES], "constraint_name string, kind string"
    )
    present_kinds = lookup.select("kind").distinct().withColumn("_has", F.lit(True))
    skipped = lookup_kind.join(present_kinds, "kind", "left").select(
        "constraint_name", F.col("_has").isNull().alias("_skipped")
    )
    counts = violations.groupBy("site", "constraint_name").agg(F.count(F.lit(1)).alias("_n"))
    grid = sites.select(
        "site", F.explode(F.array(*[F.lit(n) for n in all_constraint_names()])).alias("constraint_name")
    )
    out = (
        grid.join(counts, ["site", "constraint_name"], "left")
        .join(F.broadcast(skipped), "constraint_name", "left")
        .select(
            "site", "constraint_name",
            F.when(F.coalesce(F.col("_skipped"), F.lit(False)), F.lit(None).cast("bigint"))
            .otherwise(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).alias("violations"),
        )
    )
    return out.withColumn(
        "status",
        F.when(F.col("violations").isNull(), F.lit("skipped"))
        .when(F.col("violations") == 0, F.lit("passed"))
        .otherwise(F.lit("failed")),
    )


def raise_on_violations(summary: DataFrame) -> None:
    """Fail when any check has violations; run before anything is written."""
    failed = summary.where(F.col("status") == "failed").limit(1).collect()
    if failed:
        r = failed[0]
        raise ValueError(f"integrity check {r['constraint_name']} failed on site {r['site']}")
