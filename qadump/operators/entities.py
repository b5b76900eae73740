"""Entity loads: dump records to the typed tables, plus the badge dimension.

Every load follows one recipe driven by the table's spec: scan the records,
type them, generate missing ids, keep the first record per (site, Id) in file
order, then reject survivors whose required values cannot be stored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qadump import schema
from qadump.functions import values
from qadump.operators import conform, keys
from qadump.schema import DumpSpec

# Published column order and Spark types of the tables whose rows differ from
# their dump records.
VOTES_COLUMNS = ["site", "Id", "PostId", "VoteTypeId", "UserId", "CreationDate"]


@dataclass
class Loaded:
    """One entity load: its typed records and the outcome of every survivor.

    ``flagged`` holds the first record per (site, Id) with ``_reason`` NULL
    when it loads, else why it is rejected.
    """

    spec: DumpSpec
    records: DataFrame  # typed records with final Id, one per record line
    flagged: DataFrame
    columns: list[str]  # published columns

    @property
    def rows(self) -> DataFrame:
        return self.traced.drop("line_no")

    @property
    def traced(self) -> DataFrame:
        """The rows with the line_no they come from."""
        return self.flagged.where(F.col("_reason").isNull()).select(*self.columns, "line_no")

    @property
    def rejected(self) -> DataFrame:
        """source, site, line_no, line and reason of each rejected survivor."""
        return self.flagged.where(F.col("_reason").isNotNull()).select(
            F.lit(self.spec.source).alias("source"), "site", "line_no", "line", F.col("_reason").alias("reason")
        )

    def with_flagged(self, flagged: DataFrame) -> "Loaded":
        return Loaded(self.spec, self.records, flagged, self.columns)


def typed_records(scanned: DataFrame, spec: DumpSpec, generate_ids: bool = True) -> DataFrame:
    """Typed records with the final Id: generated where missing, else as read.

    A generated Id beyond the range of its type is NULL.
    """
    typed = conform.type_records(scanned, spec)
    if generate_ids:
        out = keys.assign_missing_ids(typed)
    else:
        out = typed.withColumn("Id", F.coalesce(F.col("Id"), F.lit(0)).cast("bigint")).withColumn(
            "id_generated", F.lit(False)
        )
    id_type = schema.INT_KINDS[spec.field("Id").kind][0]
    return out.withColumn("Id", F.col("Id").try_cast(id_type))


def _survivors(records: DataFrame) -> DataFrame:
    """The first record of each Id; records for which no Id was left all stay."""
    alone = records.withColumn("_alone", F.when(F.col("Id").isNull(), F.col("line_no")))
    return keys.keep_first_by_key(alone, ["site", "Id", "_alone"]).drop("_alone")


def _load(records: DataFrame, spec: DumpSpec, reject_reason: Column,
          columns: list[str] | None = None) -> Loaded:
    if "line" not in records.columns:
        records = records.withColumn("line", F.lit(None).cast("string"))
    no_id = F.when(F.col("Id").isNull(), F.lit("bad_integer"))
    flagged = _survivors(records).withColumn("_reason", F.coalesce(reject_reason, no_id))
    return Loaded(spec, records, flagged, columns or ["site", *spec.names])


def _bad_date(*names: str) -> Column:
    bad = None
    for n in names:
        c = F.col(n).isNull()
        bad = c if bad is None else (bad | c)
    return F.when(bad, F.lit("bad_date"))


def load_users(scanned: DataFrame, spec: DumpSpec = schema.USERS) -> Loaded:
    records = typed_records(scanned, spec)
    return _load(records, spec, _bad_date("CreationDate", "LastAccessDate"))


def load_posts(scanned: DataFrame, spec: DumpSpec = schema.POSTS) -> Loaded:
    records = typed_records(scanned, spec)
    return _load(records, spec, _bad_date("CreationDate"))


def load_comments(scanned: DataFrame, spec: DumpSpec = schema.COMMENTS) -> Loaded:
    records = typed_records(scanned, spec, generate_ids=False)
    return _load(records, spec, _bad_date("CreationDate"))


def load_post_history(scanned: DataFrame, spec: DumpSpec = schema.POST_HISTORY) -> Loaded:
    records = typed_records(scanned, spec)
    return _load(records, spec, _bad_date("CreationDate"))


def stage_badges(scanned: DataFrame, spec: DumpSpec = schema.BADGES) -> DataFrame:
    """Badge awards with typed ids; Name, Date and TagBased stay (cut) text.  Keeps line_no."""
    return _survivors(typed_records(scanned, spec)).select("site", *spec.names, "line_no")


def load_votes(scanned: DataFrame, spec: DumpSpec = schema.VOTES) -> Loaded:
    """Votes with UserId and CreationDate converted strictly from staged text."""
    staged, time = typed_records(scanned, spec), values.parse_dump_timestamp
    user_id, ok = values.parse_int_strict(F.col("UserId"))
    if spec.field("Id").kind == "i64":
        user_id, time = F.when(F.col("UserId").rlike(values.INTEGER_SHAPE), F.col("UserId").try_cast("bigint")), values.parse_exact_timestamp
        ok = F.coalesce(F.col("UserId").rlike(values.INTEGER_SHAPE), F.lit(True))
    records = staged.select(
        *[c for c in staged.columns if c not in ("UserId", "CreationDate")],
        user_id.alias("UserId"),
        time(F.col("CreationDate")).alias("CreationDate"),
        ok.alias("_user_ok"),
    )
    reason = F.when(F.col("CreationDate").isNull(), F.lit("bad_date")).when(
        ~F.col("_user_ok"), F.lit("bad_integer")
    )
    return _load(records, spec, reason, VOTES_COLUMNS)


# ---------------------------------------------------------------- badges


def fold_badge_name(name: str) -> str:
    """What badge names compare by: without case and accents, all other characters count."""
    letters = unicodedata.normalize("NFD", name)
    return unicodedata.normalize("NFC", "".join(c for c in letters if not unicodedata.combining(c)).casefold())


def _badge_names(staged: DataFrame) -> DataFrame:
    """Every spelling of a badge name per site and flag, with its first award and what it compares by."""

    @F.pandas_udf("string")
    def folded(names: pd.Series) -> pd.Series:
        return names.map(fold_badge_name)

    spellings = staged.groupBy("site", "Name", values.parse_flag(F.col("TagBased")).alias("TagBased")).agg(
        F.min("Id").alias("first_award"), F.min_by("line_no", "Id").alias("line_no")
    )
    return spellings.withColumn("name_key", folded("Name"))


def badge_types(staged: DataFrame) -> DataFrame:
    """Distinct (name, flag) pairs per site, numbered by their first award.

    Description keeps the spelling of the group's lowest award Id.  Returns
    site, Id, Description, TagBased, the comparison key ``name_key`` and the
    ``line_no`` of the award whose spelling the type bears.
    """
    grouped = _badge_names(staged).groupBy("site", "name_key", "TagBased").agg(
        F.min_by("Name", "first_award").alias("Description"), F.min_by("line_no", "first_award").alias("line_no"),
        F.min("first_award").alias("first_award"),
    )
    numbered = keys.number_rows(grouped, ["site"], [F.col("first_award").asc()], "Id")
    return numbered.select(
        "site", F.col("Id").cast("int").alias("Id"), "Description", "TagBased", "name_key", "line_no"
    )


def normalize_badges(staged: DataFrame, types: DataFrame, match: str = "name_and_flag",
                     time: Callable[[Column], Column] = values.parse_dump_timestamp) -> DataFrame:
    """Badges: each award's name replaced by its type id, the date typed.

    ``match="name_and_flag"`` joins on both parts of the type key, one type
    per award.  ``match="name"`` joins on the name alone, as a literal reading
    of the original load does, which doubles awards whose name has both flags.

    Types are found for each spelling first, so awards join on plain text.
    """
    on = {"name_and_flag": ["site", "name_key", "TagBased"], "name": ["site", "name_key"]}[match]
    names = _badge_names(staged).select("site", "Name", "TagBased", "name_key")
    spelled = names.join(types.select(*on, F.col("Id").alias("BadgeTypeId")), on).select(
        "site", "Name", F.col("TagBased").alias("flag"), "BadgeTypeId"
    )
    awards = staged.select(
        "site", "Id", "UserId", "Name", values.parse_flag(F.col("TagBased")).alias("flag"),
        time(F.col("Date")).alias("CreationDate"), "line_no",
    )
    return awards.join(spelled, ["site", "Name", "flag"]).select(
        "site", "Id", "BadgeTypeId", "UserId", "CreationDate", "line_no"
    )


def user_badges(badges: DataFrame, types: DataFrame) -> DataFrame:
    """Every award with its badge type's description and flag."""
    t = types.select(
        F.col("site"), F.col("Id").alias("BadgeTypeId"), "Description", "TagBased"
    )
    return badges.join(t, ["site", "BadgeTypeId"], "inner").select(
        "site", "UserId", "Id", "BadgeTypeId", "Description", "TagBased", "CreationDate"
    )


# ---------------------------------------------------------------- posts


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1)


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 2)


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Each question paired with the answer its AcceptedAnswerId names."""
    q = questions(posts).where(F.col("AcceptedAnswerId").isNotNull()).select(
        "site", F.col("Id").alias("QuestionId"), F.col("AcceptedAnswerId").alias("AnswerId"),
        F.col("OwnerUserId").alias("QuestionOwnerUserId"),
        F.col("CreationDate").alias("QuestionCreationDate"),
    )
    a = answers(posts).select(
        "site", F.col("Id").alias("AnswerId"),
        F.col("OwnerUserId").alias("AnswerOwnerUserId"),
        F.col("CreationDate").alias("AnswerCreationDate"),
    )
    return q.join(a, ["site", "AnswerId"], "inner").select(
        "site", "QuestionId", "AnswerId", "QuestionOwnerUserId", "AnswerOwnerUserId",
        "QuestionCreationDate", "AnswerCreationDate",
    )


# Tag lists are runs of <name> items; text outside items is ignored.
TAG_ITEM = r"<([^<>]+)>"


def post_tag_names(posts: DataFrame) -> DataFrame:
    """One row per post and distinct tag of its tag list."""
    names = F.regexp_extract_all(F.col("Tags"), F.lit(TAG_ITEM), 1)
    cut = F.transform(names, lambda n: F.substring(n, 1, 32))
    return posts.select("site", F.col("Id").alias("PostId"), F.explode(F.array_distinct(cut)).alias("Tag"))


def tags(posts: DataFrame) -> DataFrame:
    """Tag dimension per site, numbered in code-point order of the tag."""
    distinct = post_tag_names(posts).select("site", "Tag").distinct()
    # Binary string order is code-point order.
    numbered = keys.number_rows(distinct, ["site"], [F.col("Tag").asc()], "Id")
    return numbered.select("site", F.col("Id").cast("int").alias("Id"), "Tag")


def post_tags(posts: DataFrame, tag_dim: DataFrame) -> DataFrame:
    """Bridge of posts to tags, one row per post and distinct tag."""
    items = post_tag_names(posts)
    return items.join(tag_dim, ["site", "Tag"], "inner").select(
        "site", "PostId", F.col("Id").alias("TagId")
    ).distinct()
