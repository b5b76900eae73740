"""Entity loads over a landing folder, each dump parsed once and staged."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump import schema, workspace
from qadump.functions import values
from qadump.operators import entities, integrity
from qadump.schema import DumpSpec
from qadump.sources import dumps


@dataclass
class Landing:
    """Parsed dump lines, staged once per dump kind.

    ``read_lines`` gives the lines of a dump kind: site, line_no, line and,
    where known, landed_at.  ``unaltered`` keeps every value as the dump has it.
    ``columns`` names per table what a job reads of it, so that long texts which
    it does not read are not stored; other tables are whole.
    """

    spark: SparkSession
    read_lines: Callable[[DumpSpec], DataFrame]
    run_dir: str
    sites: list[str] | None = None
    unaltered: bool = False
    columns: dict[str, Iterable[str]] = field(default_factory=dict)
    _parsed: dict[str, DataFrame] = field(default_factory=dict)
    _loads: dict[str, object] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str, sites: list[str] | None = None) -> "Landing":
        """The lines of a landing folder's tables."""
        return cls.of(spark, lambda spec: dumps.read_dump_lines(spark, root, spec), name, sites)

    @classmethod
    def of(cls, spark: SparkSession, read_lines: Callable[[DumpSpec], DataFrame], name: str, sites: list[str] | None = None) -> "Landing":
        return cls(spark, read_lines, workspace.new_run_dir(spark, name), sites)

    def lines(self, spec: DumpSpec) -> DataFrame:
        df = self.read_lines(spec)
        if self.sites is not None:
            df = workspace.of_sites(df, self.sites)
        return df

    def parsed(self, spec: DumpSpec) -> DataFrame:
        """kind, fields as text and, for lines that may be rejected only, the line."""
        if spec.table not in self._parsed:
            spec = self.read(spec)
            p = dumps.parse_dump_lines(self.lines(spec).select("site", "line_no", "line"), spec)
            p = p.select(
                "site", "line_no", "kind",
                F.when((F.col("kind") == "malformed") | _may_be_rejected(spec), F.col("line")).alias("line"),
                *spec.names,
            )
            self._parsed[spec.table] = workspace.stage(p, f"{self.run_dir}/parsed/{spec.table}")
        return self._parsed[spec.table]

    def records(self, spec: DumpSpec) -> DataFrame:
        return self.parsed(spec).where(F.col("kind") == "record").select("site", "line_no", "line", *self.read(spec).names)

    def malformed(self, spec: DumpSpec) -> DataFrame:
        return self.parsed(spec).where(F.col("kind") == "malformed").select(
            F.lit(spec.source).alias("source"), "site", "line_no", "line", F.lit("malformed").alias("reason")
        )

    def read(self, spec: DumpSpec) -> DumpSpec:
        """The dump with the fields that are read."""
        return spec.only(self.columns[spec.entity]) if spec.entity in self.columns else spec

    def typed(self, spec: DumpSpec) -> DumpSpec:
        return self.read(spec).unaltered() if self.unaltered else self.read(spec)

    # -- entity loads -------------------------------------------------------

    def users(self) -> entities.Loaded:
        return self._load("users", lambda: entities.load_users(self.records(schema.USERS), self.typed(schema.USERS)))

    def posts(self) -> entities.Loaded:
        return self._load("posts", lambda: entities.load_posts(self.records(schema.POSTS), self.typed(schema.POSTS)))

    def comments(self) -> entities.Loaded:
        return self._load("comments", lambda: entities.load_comments(self.records(schema.COMMENTS), self.typed(schema.COMMENTS)))

    def post_history(self) -> entities.Loaded:
        return self._load("history", lambda: entities.load_post_history(self.records(schema.POST_HISTORY), self.typed(schema.POST_HISTORY)))

    def votes(self) -> entities.Loaded:
        return self._load("votes", lambda: entities.load_votes(self.records(schema.VOTES), self.typed(schema.VOTES)))

    def staged_badges(self) -> DataFrame:
        return self._load("badges", lambda: entities.stage_badges(self.records(schema.BADGES), self.typed(schema.BADGES)))

    def badge_types(self) -> DataFrame:
        return self._load("badge_types", lambda: entities.badge_types(self.staged_badges()))

    def badges(self, match: str = "name_and_flag") -> DataFrame:
        return entities.normalize_badges(self.staged_badges(), self.badge_types(), match).drop("line_no")

    def _load(self, key, build):
        """Build a load once per run; its outcome is staged as Parquet."""
        if key not in self._loads:
            built = build()
            path = f"{self.run_dir}/loads/{key}"
            if isinstance(built, entities.Loaded):
                built = built.with_flagged(workspace.stage(built.flagged, path))
            else:
                built = workspace.stage(built, path)
            self._loads[key] = built
        return self._loads[key]

    # -- cleaned tables -----------------------------------------------------

    def pruned_comments(self):
        return integrity.prune_comments(self.comments().rows, self.users().rows)

    def pruned_post_history(self, by: str = "user"):
        return integrity.prune_post_history(self.post_history().rows, self.users().rows, by)

    def pruned_votes(self):
        return integrity.prune_votes(self.votes().rows, self.posts().rows)

    def clean(self, table: str, history_rule: str = "user") -> DataFrame:
        """One of the seven tables as an import publishes it; parses only the dumps that it needs."""
        return self.traced(table, history_rule).drop("line_no")

    def traced(self, table: str, history_rule: str = "user") -> DataFrame:
        """A cleaned table with the line_no of the dump line that each row comes from."""
        return {
            "Users": lambda: self.users().traced,
            "BadgeTypes": lambda: self.badge_types().select("site", "Id", "Description", "TagBased", "line_no"),
            "Badges": lambda: entities.normalize_badges(
                self.staged_badges(), self.badge_types(), time=values.parse_exact_timestamp if self.unaltered else values.parse_dump_timestamp
            ),
            "Posts": lambda: self.posts().traced,
            "Comments": lambda: integrity.prune_comments(self.comments().traced, self.users().rows)[0],
            "PostHistory": lambda: integrity.prune_post_history(self.post_history().traced, self.users().rows, history_rule)[0],
            "Votes": lambda: integrity.prune_votes(self.votes().traced, self.posts().rows)[0],
        }[table]()

    def deleted(self, history_rule: str = "user") -> dict[str, tuple[DataFrame, str]]:
        """The rows that each prune deletes, and the column that failed."""
        return {
            "Comments": (self.pruned_comments()[1], "UserId"),
            "PostHistory": (self.pruned_post_history(history_rule)[1], "UserId"),
            "Votes": (self.pruned_votes()[1], "PostId"),
        }

    def sites_with_lines(self) -> DataFrame:
        return dumps.sites_with_lines([self.lines(s) for s in schema.DUMPS])

    # -- rejects ------------------------------------------------------------

    def rejects(self, *specs: DumpSpec) -> DataFrame:
        """Malformed lines and rejected survivors of these dump files (default: all), with reasons."""
        loads = {
            schema.USERS: self.users, schema.POSTS: self.posts, schema.COMMENTS: self.comments,
            schema.POST_HISTORY: self.post_history, schema.VOTES: self.votes,
        }
        out = None
        for spec in specs or schema.DUMPS:
            part = self.malformed(spec)
            if spec in loads:
                part = part.unionByName(loads[spec]().rejected)
            out = part if out is None else out.unionByName(part)
        return out

    def write_rejects(self, *specs: DumpSpec) -> DataFrame:
        """The rejects table of this run, written and read back."""
        return workspace.stage(self.rejects(*specs), f"{self.run_dir}/rejects")


def _may_be_rejected(spec: DumpSpec) -> Column:
    """Records whose Id is missing or that lack a value without which they cannot be stored."""
    _, low, high = schema.INT_KINDS[spec.field("Id").kind]
    doubts = F.coalesce(values.integer_or_null(F.col("Id"), low, high), F.lit(0)) == 0
    times = [f.name for f in spec.fields if f.kind == "ts" and not f.nullable]
    if spec is schema.VOTES:
        times = ["CreationDate"]
        doubts |= ~values.parse_int_strict(F.col("UserId"))[1]
    for name in times:
        doubts |= values.parse_dump_timestamp(F.col(name)).isNull()
    return doubts
