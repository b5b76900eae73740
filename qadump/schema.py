"""Declared table layouts of the dump loader.

One spec per dump file drives scanning, typing, defaults, text limits and key
checks, so every operator works for every table.  Unsigned integer types of the
relational target widen one step in Spark and keep their range here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Integer kinds: Spark type and the inclusive range the target column accepts.
INT_KINDS = {
    "i32": (T.IntegerType(), -2147483648, 2147483647),
    "i16": (T.ShortType(), -32768, 32767),
    "u32": (T.LongType(), 0, 4294967295),
    "u16": (T.IntegerType(), 0, 65535),
    "u8": (T.ShortType(), 0, 255),
    "i64": (T.LongType(), -(1 << 63), (1 << 63) - 1),
}

# Text kinds: (unit, limit) where unit is "bytes" (UTF-8) or "chars" (code points).
TEXT_KINDS = {
    "tiny": ("bytes", 255),
    "text": ("bytes", 65535),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # i32 i16 u32 u16 u8 i64, ts or exact (times), tiny text str(n) whole raw
    nullable: bool = False
    default: object = None

    @property
    def is_int(self) -> bool:
        return self.kind in INT_KINDS

    @property
    def is_text(self) -> bool:
        return self.kind in TEXT_KINDS or self.kind == "whole" or self.kind.startswith("str(")

    @property
    def char_limit(self) -> int | None:
        if self.kind.startswith("str("):
            return int(self.kind[4:-1])
        return None


@dataclass(frozen=True)
class DumpSpec:
    entity: str  # table name in the published catalog
    source: str  # file name inside a site's dump
    table: str  # name of the landed line table
    root: str  # XML root tag
    fields: tuple[Field, ...] = field(default_factory=tuple)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def only(self, names: Iterable[str]) -> "DumpSpec":
        """The same dump with the named fields and those that decide whether a record loads."""
        if self.entity in ("Badges", "Votes"):  # nearly all of their fields decide it, and all are short
            return self
        kept = {"Id", *names}
        return replace(self, fields=tuple(f for f in self.fields if f.name in kept or (f.kind == "ts" and not f.nullable)))

    def unaltered(self) -> "DumpSpec":
        """The same dump with types that hold every value as it is: no clamped numbers, cut texts or rounded times."""

        def wide(f: Field) -> Field:
            return replace(f, kind="i64" if f.is_int else "exact" if f.kind == "ts" else "whole" if f.is_text else f.kind)

        return replace(self, fields=tuple(wide(f) for f in self.fields))


USERS = DumpSpec("Users", "Users.xml", "users_xml", "users", (
    Field("Id", "i32"),
    Field("Reputation", "u32", default=1),
    Field("CreationDate", "ts"),
    Field("DisplayName", "tiny", default=""),
    Field("LastAccessDate", "ts"),
    Field("WebsiteUrl", "str(200)", nullable=True),
    Field("Location", "tiny", nullable=True),
    Field("Age", "u8", nullable=True),
    Field("AboutMe", "text", nullable=True),
    Field("Views", "u32", default=0),
    Field("UpVotes", "u32", default=0),
    Field("DownVotes", "u32", default=0),
))

BADGES = DumpSpec("Badges", "Badges.xml", "badges_xml", "badges", (
    Field("Id", "u32"),
    Field("UserId", "i32", default=0),
    Field("Name", "tiny", default=""),
    Field("Date", "tiny", nullable=True),
    Field("Class", "u16", default=0),
    Field("TagBased", "tiny", default=""),
))

POSTS = DumpSpec("Posts", "Posts.xml", "posts_xml", "posts", (
    Field("Id", "u32"),
    Field("PostTypeId", "u8", default=0),
    Field("AcceptedAnswerId", "u32", nullable=True),
    Field("ParentId", "u32", nullable=True),
    Field("CreationDate", "ts"),
    Field("Score", "i16", default=0),
    Field("ViewCount", "u32", default=0),
    Field("Body", "text", default=""),
    Field("OwnerUserId", "i32", nullable=True),
    Field("LastEditorUserId", "i32", nullable=True),
    Field("LastEditDate", "ts", nullable=True),
    Field("LastActivityDate", "ts", nullable=True),
    Field("Title", "tiny", default=""),
    Field("Tags", "tiny", default=""),
    Field("AnswerCount", "u16", default=0),
    Field("CommentCount", "u16", default=0),
    Field("FavoriteCount", "u16", default=0),
    Field("ClosedDate", "ts", nullable=True),
))

COMMENTS = DumpSpec("Comments", "Comments.xml", "comments_xml", "comments", (
    Field("Id", "u32", default=0),
    Field("PostId", "u32", default=0),
    Field("Score", "i32", default=0),
    Field("Text", "text", default=""),
    Field("CreationDate", "ts"),
    Field("UserId", "i32", default=0),
))

POST_HISTORY = DumpSpec("PostHistory", "PostHistory.xml", "history_xml", "posthistory", (
    Field("Id", "u32"),
    Field("PostHistoryTypeId", "u8", default=0),
    Field("PostId", "u32", default=0),
    Field("RevisionGUID", "str(36)", default=""),
    Field("CreationDate", "ts"),
    Field("UserId", "i32", nullable=True),
    Field("Text", "text", nullable=True),
))

# Votes stage UserId and CreationDate as text and convert them strictly later.
VOTES = DumpSpec("Votes", "Votes.xml", "votes_xml", "votes", (
    Field("Id", "u32"),
    Field("PostId", "u32", default=0),
    Field("VoteTypeId", "u8", default=0),
    Field("UserId", "raw", nullable=True),
    Field("CreationDate", "tiny", nullable=True),
))

DUMPS = (USERS, BADGES, POSTS, COMMENTS, POST_HISTORY, VOTES)
BY_TABLE = {d.table: d for d in DUMPS}
BY_ENTITY = {d.entity: d for d in DUMPS}

# The seven published tables, in load order.
PUBLISHED = ("Users", "BadgeTypes", "Badges", "Posts", "Comments", "PostHistory", "Votes")
VIEWS = ("Questions", "Answers")


def published(table: str) -> T.StructType:
    """Columns of a published table."""
    text, number, time = T.StringType(), T.IntegerType(), T.TimestampNTZType()
    if table == "BadgeTypes":
        columns = {"Id": number, "Description": text, "TagBased": T.BooleanType()}
    elif table == "Badges":
        columns = {"Id": T.LongType(), "BadgeTypeId": number, "UserId": number, "CreationDate": time}
    else:
        columns = {f.name: INT_KINDS[f.kind][0] if f.is_int else time if f.kind == "ts" else text for f in BY_ENTITY[table].fields}
        if table == "Votes":
            columns |= {"UserId": number, "CreationDate": time}
    return T.StructType([T.StructField(name, kind) for name, kind in {"site": text, **columns}.items()])

# Cross-table foreign keys: (child table, child column, parent table).  Every
# parent key is Id on the same site; NULL passes.
FOREIGN_KEYS = (
    ("Badges", "BadgeTypeId", "BadgeTypes"),
    ("Badges", "UserId", "Users"),
    ("Posts", "OwnerUserId", "Users"),
    ("Posts", "LastEditorUserId", "Users"),
    ("Comments", "PostId", "Posts"),
    ("Comments", "UserId", "Users"),
    ("PostHistory", "PostId", "Posts"),
    ("PostHistory", "UserId", "Users"),
    ("Votes", "PostId", "Posts"),
    ("Votes", "UserId", "Users"),
)

# Posts referring to posts.
SELF_REFERENCES = (
    ("Posts", "AcceptedAnswerId"),
    ("Posts", "ParentId"),
)

# Type codes checked against the global lookup: (table, column, lookup kind).
LOOKUP_CODES = (
    ("Posts", "PostTypeId", "post"),
    ("Votes", "VoteTypeId", "vote"),
    ("PostHistory", "PostHistoryTypeId", "history"),
)
