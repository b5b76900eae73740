"""Jobs over a landing folder: each takes (spark, root) and returns a DataFrame.

``root`` is a folder of landed tables (``users_xml.parquet``, ...,
``index_pages.parquet``, ``archive_files.parquet``, ``load_log.parquet``,
``table_sizes.parquet``, ``type_codes.parquet``).  Jobs that publish data
write under a fresh run folder of the session's checkpoint directory and
return what they wrote, read back.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump import schema, workspace
from qadump.functions import values
from qadump.operators import changes, conform, contributions, discovery, entities, experts, integrity, keys, reports, routing, stats, versions, words
from qadump.plans import importer, sinks
from qadump.plans.loads import Landing
from qadump.sources import catalog, dumps

USERS_COLUMNS = ["site"] + schema.USERS.names
POSTS_COLUMNS = ["site"] + schema.POSTS.names
COMMENTS_COLUMNS = ["site"] + schema.COMMENTS.names
HISTORY_COLUMNS = ["site"] + schema.POST_HISTORY.names
VOTES_COLUMNS = entities.VOTES_COLUMNS
BADGES_COLUMNS = ["site", "Id", "BadgeTypeId", "UserId", "CreationDate"]
BADGE_TYPES_COLUMNS = ["site", "Id", "Description", "TagBased"]
TABLE_COLUMNS = {
    "Users": USERS_COLUMNS, "BadgeTypes": BADGE_TYPES_COLUMNS, "Badges": BADGES_COLUMNS,
    "Posts": POSTS_COLUMNS, "Comments": COMMENTS_COLUMNS, "PostHistory": HISTORY_COLUMNS,
    "Votes": VOTES_COLUMNS, "Questions": POSTS_COLUMNS, "Answers": POSTS_COLUMNS,
}


# Keys and type codes, which are all that key checks and statistics read.
LINKS = {
    table: {column for named, column, *_ in schema.FOREIGN_KEYS + schema.SELF_REFERENCES + schema.LOOKUP_CODES if named == table}
    for table in schema.PUBLISHED
}


def _landing(spark: SparkSession, root: str, name: str, columns: dict[str, Iterable[str]] | None = None) -> Landing:
    landing = Landing.open(spark, root, name)
    landing.columns = columns or {}
    return landing


def _scan(spark: SparkSession, root: str, spec) -> DataFrame:
    return dumps.scan_xml_rows(dumps.read_dump_lines(spark, root, spec), spec)


def _publish(landing: Landing, table: str, df: DataFrame, columns: list[str],
             database: str | None = None) -> DataFrame:
    """Write ``df`` as a site-partitioned table of a run database; read it back."""
    spark = landing.spark
    database = database or f"qadump_{uuid.uuid4().hex[:12]}"
    location = f"{landing.run_dir}/warehouse/{database}.db"
    sinks.ensure_database(spark, database, location)
    full = sinks.replace_sites(df, database, table, [], f"{location}/{table}")  # a new table holds no old rows
    return spark.table(full).select(*columns)


# ------------------------------------------------------------ scalar readings


def scan_xml_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every posts record as text fields, with site and line position."""
    return _scan(spark, root, schema.POSTS)


def xml_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all six dumps that are neither records nor structure."""
    parts = [
        dumps.xml_line_rejects(dumps.read_dump_lines(spark, root, spec), spec) for spec in schema.DUMPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_integers(spark: SparkSession, root: str) -> DataFrame:
    """Posts integer fields typed and clamped."""
    return conform.conform_integers(_scan(spark, root, schema.POSTS), schema.POSTS)


def fill_required(spark: SparkSession, root: str) -> DataFrame:
    """User fields that are NOT NULL, with declared defaults filled in."""
    names = ["Reputation", "DisplayName", "Views", "UpVotes", "DownVotes"]
    return conform.fill_required(_scan(spark, root, schema.USERS), schema.USERS, names)


def limit_text(spark: SparkSession, root: str) -> DataFrame:
    """User text fields cut to their byte or character limits."""
    names = ["DisplayName", "Location", "WebsiteUrl", "AboutMe"]
    return conform.limit_text(_scan(spark, root, schema.USERS), schema.USERS, names)


def parse_dump_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Posts CreationDate text and its zone-less timestamp."""
    return _scan(spark, root, schema.POSTS).select(
        "site", "line_no", F.col("CreationDate").alias("CreationDate_text"),
        values.parse_dump_timestamp(F.col("CreationDate")).alias("CreationDate"),
    )


def parse_flag(spark: SparkSession, root: str) -> DataFrame:
    """Badge TagBased text and the flag it stands for."""
    return _scan(spark, root, schema.BADGES).select(
        "site", "line_no", "TagBased", values.parse_flag(F.col("TagBased")).alias("flag")
    )


def parse_int_strict(spark: SparkSession, root: str) -> DataFrame:
    """Vote UserId text converted strictly, with whether it converted."""
    scanned = _scan(spark, root, schema.VOTES)
    value, ok = values.parse_int_strict(F.col("UserId"))
    return scanned.select(
        "site", "line_no", F.col("UserId").alias("UserId_text"), value.alias("UserId"), ok.alias("ok")
    )


def megabytes(spark: SparkSession, root: str) -> DataFrame:
    """Size of each catalog table in MB, two places."""
    return reports.table_megabytes(dumps.read_table(spark, root, "table_sizes"))


def site_key(spark: SparkSession, root: str) -> DataFrame:
    """The site key of every landed file."""
    files = dumps.read_table(spark, root, "archive_files")
    return files.select("path", "file_name", values.site_key(F.col("file_name")).alias("site"))


# ------------------------------------------------------------ keys


def _ids(scanned: DataFrame, spec) -> DataFrame:
    _, lo, hi = schema.INT_KINDS[spec.field("Id").kind]
    return scanned.select("site", "line_no", values.integer_or_null(F.col("Id"), lo, hi).alias("Id"))


def keep_first_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per user Id and site, the first record's line and the record count."""
    ids = _ids(_scan(spark, root, schema.USERS), schema.USERS)
    ids = ids.where(F.col("Id").isNotNull() & (F.col("Id") != 0))
    return keys.first_by_key(ids, ["site", "Id"]).select(
        "site", F.col("Id").cast("int").alias("Id"), "first_line_no", "records"
    )


def assign_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """New ids for posts records lacking one, numbered in file order."""
    ids = workspace.stage(_ids(_scan(spark, root, schema.POSTS), schema.POSTS), f"{workspace.new_run_dir(spark, 'ids')}/posts")
    assigned = keys.assign_missing_ids(ids)
    return assigned.where(F.col("id_generated")).select("site", "line_no", "Id")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Missing or repeated Id values in each site's raw dump files."""
    parts = []
    for spec in schema.DUMPS:
        ids = _ids(_scan(spark, root, spec), spec).withColumn("source", F.lit(spec.source))
        parts.append(keys.check_primary_key(ids, ["source", "site", "Id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "site", F.col("Id").cast("bigint").alias("Id"), "records")


# ------------------------------------------------------------ entity loads


def _load(landing: Landing, spec: schema.DumpSpec, columns: list[str]) -> DataFrame:
    """A dump file's typed rows; its rejected lines go to the run's rejects table."""
    loads = {
        "Users": landing.users, "Posts": landing.posts, "Comments": landing.comments,
        "PostHistory": landing.post_history, "Votes": landing.votes,
    }
    rows = loads[spec.entity]().rows.select(*columns)
    landing.write_rejects(spec)
    return rows


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The typed Users table."""
    return _load(_landing(spark, root, "users"), schema.USERS, USERS_COLUMNS)


def load_posts(spark: SparkSession, root: str) -> DataFrame:
    """The typed Posts table, written partitioned by site."""
    landing = _landing(spark, root, "posts")
    return _publish(landing, "Posts", _load(landing, schema.POSTS, POSTS_COLUMNS), POSTS_COLUMNS)


def load_comments(spark: SparkSession, root: str) -> DataFrame:
    """The typed Comments table before orphan pruning."""
    return _load(_landing(spark, root, "comments"), schema.COMMENTS, COMMENTS_COLUMNS)


def load_post_history(spark: SparkSession, root: str) -> DataFrame:
    """The typed PostHistory table before orphan pruning."""
    return _load(_landing(spark, root, "history"), schema.POST_HISTORY, HISTORY_COLUMNS)


def load_votes(spark: SparkSession, root: str) -> DataFrame:
    """The typed Votes table, user and date converted strictly."""
    return _load(_landing(spark, root, "votes"), schema.VOTES, VOTES_COLUMNS)


def stage_badges(spark: SparkSession, root: str) -> DataFrame:
    """Badge awards with typed ids; name, date and flag kept as text."""
    return _landing(spark, root, "badges").staged_badges().drop("line_no")


def badge_types(spark: SparkSession, root: str) -> DataFrame:
    """The badge type dimension per site, written partitioned by site."""
    landing = _landing(spark, root, "badge-types")
    return _publish(landing, "BadgeTypes", landing.badge_types().select(*BADGE_TYPES_COLUMNS),
                    BADGE_TYPES_COLUMNS)


def normalize_badges(spark: SparkSession, root: str) -> DataFrame:
    """The Badges table: awards with their type id, written partitioned by site."""
    landing = _landing(spark, root, "badges")
    return _publish(landing, "Badges", landing.badges(), BADGES_COLUMNS)


def normalize_badges_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Awards joined to badge types on the name alone."""
    return _landing(spark, root, "badges-by-name").badges(match="name")


def user_badges(spark: SparkSession, root: str) -> DataFrame:
    """Every award with its badge type, per site."""
    landing = _landing(spark, root, "user-badges")
    return entities.user_badges(landing.badges(), landing.badge_types())


def questions(spark: SparkSession, root: str) -> DataFrame:
    """The Questions view over a published Posts table."""
    return _posts_view(spark, root, "Questions")


def answers(spark: SparkSession, root: str) -> DataFrame:
    """The Answers view over a published Posts table."""
    return _posts_view(spark, root, "Answers")


def _posts_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    landing = _landing(spark, root, view.lower())
    database = f"qadump_{uuid.uuid4().hex[:12]}"
    _publish(landing, "Posts", landing.posts().rows, POSTS_COLUMNS, database)
    sinks.define_views(spark, database)
    return spark.table(f"`{database}`.`{view}`").select(*POSTS_COLUMNS)


def accepted_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each question with the answer it accepted, on the same site."""
    return entities.accepted_answers(_landing(spark, root, "accepted").posts().rows)


def tags(spark: SparkSession, root: str) -> DataFrame:
    """Each site's tag dimension, written partitioned by site."""
    landing = _landing(spark, root, "tags")
    return _publish(landing, "Tags", entities.tags(landing.posts().rows), ["site", "Id", "Tag"])


def post_tags(spark: SparkSession, root: str) -> DataFrame:
    """Posts bridged to their tags, written partitioned by site."""
    landing = _landing(spark, root, "post-tags")
    posts = landing.posts().rows
    tag_dim = workspace.stage(entities.tags(posts), f"{landing.run_dir}/tags")
    bridge = entities.post_tags(posts, tag_dim)
    return _publish(landing, "PostTags", bridge, ["site", "PostId", "TagId"])


# ------------------------------------------------------------ pruning and checks


def prune_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments of known users, written partitioned by site."""
    landing = _landing(spark, root, "prune-comments")
    kept, _ = landing.pruned_comments()
    return _publish(landing, "Comments", kept, COMMENTS_COLUMNS)


def prune_post_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows of known or no users, written partitioned by site."""
    landing = _landing(spark, root, "prune-history")
    kept, _ = landing.pruned_post_history("user")
    return _publish(landing, "PostHistory", kept, HISTORY_COLUMNS)


def prune_post_history_literal(spark: SparkSession, root: str) -> DataFrame:
    """History pruned by comparing the history type code with user ids."""
    kept, _ = _landing(spark, root, "prune-history-literal").pruned_post_history("type_id")
    return kept.select(*HISTORY_COLUMNS)


def prune_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes on existing posts, written partitioned by site."""
    landing = _landing(spark, root, "prune-votes")
    kept, _ = landing.pruned_votes()
    return _publish(landing, "Votes", kept, VOTES_COLUMNS)


def pruned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row the three orphan prunes delete, with the failing value."""
    return integrity.pruned_rows(_landing(spark, root, "pruned").deleted())


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return dumps.read_table(spark, root, "type_codes")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the ten cross-table keys of the tables an import publishes."""
    return integrity.check_foreign_keys(importer.clean_tables(_landing(spark, root, "fk", LINKS)))


def check_self_references(spark: SparkSession, root: str) -> DataFrame:
    """Accepted answers and parents that name no post of the site."""
    return integrity.check_self_references(_landing(spark, root, "self-refs", LINKS).posts().rows)


def check_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """Post, vote and history type codes missing from type_codes."""
    landing = _landing(spark, root, "codes", LINKS)
    tables = {
        "Posts": landing.posts().rows,
        "Votes": landing.pruned_votes()[0],
        "PostHistory": landing.pruned_post_history("user")[0],
    }
    return integrity.check_lookup_codes(tables, _lookup(spark, root))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site, every check's outcome: passed, failed or skipped."""
    landing = _landing(spark, root, "summary", LINKS)
    tables = importer.clean_tables(landing)
    lookup = _lookup(spark, root)
    violations = (
        integrity.check_foreign_keys(tables)
        .unionByName(integrity.check_self_references(tables["Posts"]))
        .unionByName(integrity.check_lookup_codes(tables, lookup))
    )
    return integrity.integrity_summary(landing.sites_with_lines(), violations, lookup)


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined dump lines with the reason, written as the rejects table."""
    return _landing(spark, root, "rejects").write_rejects()


# ------------------------------------------------------------ import


def _import(spark: SparkSession, root: str, **kw) -> importer.ImportResult:
    database = kw.pop("database", f"qadump_{uuid.uuid4().hex[:12]}")
    return importer.import_sites(spark, root, database=database, lookup=_lookup(spark, root), **kw)


def import_sites(spark: SparkSession, root: str) -> DataFrame:
    """Import every site; per site and table, where each record went."""
    return _import(spark, root).counts.select(*importer.COUNT_COLUMNS)


def import_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Import every site with all values as they are in the dump; the Posts table."""
    return spark.table(_import(spark, root, unaltered=True).tables["Posts"]).select(*POSTS_COLUMNS)


def import_dump_files(spark: SparkSession, files: str, lookup: DataFrame | None = None) -> DataFrame:
    """Import every site from XML files, ``<files>/<site>/Posts.xml`` and so on, whole or in parts.

    ``lookup`` is the table of valid type codes.
    """
    run = workspace.new_run_dir(spark, "files")
    read: dict[str, DataFrame] = {}

    def lines(spec: schema.DumpSpec) -> DataFrame:
        if spec.table not in read:
            read[spec.table] = dumps.read_dump_files(spark, files, spec, run)
        return read[spec.table]

    database = f"qadump_{uuid.uuid4().hex[:12]}"
    return importer.import_sites(spark, files, database, lookup=lookup, read_lines=lines).counts.select(*importer.COUNT_COLUMNS)


def import_pending_sites(spark: SparkSession, root: str, database: str | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Import only the sites without a successful load run.

    Name a lasting database and warehouse folder to resume a stopped import;
    without them each call publishes to a database of its own.
    """
    return importer.import_pending_sites(
        spark, root, dumps.read_table(spark, root, "load_log"),
        database or f"qadump_{uuid.uuid4().hex[:12]}",
        warehouse or f"{workspace.new_run_dir(spark, 'pending')}/warehouse", _lookup(spark, root),
    )


def changes_since_load(spark: SparkSession, root: str) -> DataFrame:
    """Keys of all published rows that were added, removed or changed since each site's last successful load.

    The added and changed rows themselves are written in full per table.
    Sites without lines that landed since then cannot differ and are skipped.
    """
    loaded = dumps.read_table(spark, root, "load_log").where("status = 'ok'").groupBy("site").agg(F.max("started_at").alias("cut_off"))
    loaded = workspace.stage(loaded, f"{workspace.new_run_dir(spark, 'cut-offs')}/sites")

    def lines(spec: schema.DumpSpec) -> DataFrame:
        return dumps.read_dump_lines(spark, root, spec).join(loaded, "site", "left")

    late = F.col("cut_off").isNull() | (F.col("landed_at") > F.col("cut_off"))
    late_lines = functools.reduce(DataFrame.unionByName, [lines(spec).where(late).select("site") for spec in schema.DUMPS])
    stale = workspace.stage(late_lines.distinct(), f"{workspace.new_run_dir(spark, 'stale')}/sites")

    old = Landing.of(spark, lambda spec: lines(spec).where("landed_at <= cut_off").join(stale, "site", "left_semi").select(*dumps.LINE_COLUMNS), "before")
    new = Landing.of(spark, lambda spec: lines(spec).join(stale, "site", "left_semi").select(*dumps.LINE_COLUMNS), "after")
    before, after = importer.clean_tables(old), importer.clean_tables(new)

    def compare(table: str) -> DataFrame:
        found = workspace.stage(changes.changed_keys(before[table], after[table]), f"{new.run_dir}/changed-keys/{table}")
        workspace.stage(changes.changed_rows(found, after[table]), f"{new.run_dir}/changed-rows/{table}", ["site"])
        return found.select("site", F.lit(table).alias("table_name"), F.col("Id").cast("long").alias("Id"), "change")

    return functools.reduce(DataFrame.unionByName, workspace.together(spark, *[functools.partial(compare, table) for table in schema.PUBLISHED]))


def _published_tables(spark: SparkSession, result: importer.ImportResult) -> dict[str, DataFrame]:
    return {
        name: spark.table(result.tables[name]).select(*TABLE_COLUMNS[name]) for name in schema.PUBLISHED
    }


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts and key cardinalities of the published tables."""
    result = _import(spark, root)
    return stats.table_stats(_published_tables(spark, result), exact=True)


def table_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Row counts with estimated key cardinalities of the published tables."""
    return stats.table_stats(importer.clean_tables(_landing(spark, root, "stats-approx", LINKS)), exact=False)


def scan_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes stored per published table after an import."""
    result = _import(spark, root, refresh_stats=False)
    return catalog.scan_table_sizes(spark, result.database, list(schema.PUBLISHED))


def site_views(spark: SparkSession, root: str) -> DataFrame:
    """Per-site views ``<site>_<Table>`` over an import, with their row counts."""
    result = _import(spark, root, refresh_stats=False)
    sinks.define_views(spark, result.database)
    sites = [r["site"] for r in result.counts.select("site").distinct().collect()]
    names = list(schema.PUBLISHED) + list(schema.VIEWS)
    sinks.site_views(spark, result.database, names, sites)
    site_df = spark.createDataFrame([(s,) for s in sites], "site string")
    parts = []
    for t in names:
        per_site = spark.table(f"`{result.database}`.`{t}`").groupBy("site").agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            site_df.join(per_site, "site", "left").select(
                "site", F.lit(t).alias("table_name"),
                F.concat(F.col("site"), F.lit("_"), F.lit(t)).alias("view_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_site(spark: SparkSession, root: str) -> DataFrame:
    """Two writes of Users; the second replaces site kestrel and the last site.

    kestrel gets the users of its first landed chunk only, the greatest other
    site key gets no rows, and every other site keeps its first-write rows.
    """
    landing = _landing(spark, root, "replace-site")
    database = f"qadump_{uuid.uuid4().hex[:12]}"
    location = f"{landing.run_dir}/warehouse/{database}.db"
    sinks.ensure_database(spark, database, location)
    users = landing.users().rows.select(*USERS_COLUMNS)
    all_sites = [r["site"] for r in users.select("site").distinct().collect()]
    line_sites = sorted(r["site"] for r in landing.lines(schema.USERS).select("site").distinct().collect())
    sinks.replace_sites(users, database, "Users", all_sites, f"{location}/Users")

    lines = dumps.read_dump_lines(spark, root, schema.USERS).where(F.col("site") == "kestrel")
    first = lines.agg(F.min("landed_at").alias("t"))
    chunk = lines.join(first, lines["landed_at"] == first["t"], "left_semi")
    kestrel = entities.load_users(dumps.scan_xml_rows(chunk, schema.USERS)).rows
    others = [s for s in line_sites if s != "kestrel"]
    replaced = ["kestrel"] + ([others[-1]] if others else [])
    for _ in range(2):
        sinks.replace_sites(kestrel.select(*USERS_COLUMNS), database, "Users", replaced,
                            f"{location}/Users")
    return spark.table(f"`{database}`.`Users`").select(*USERS_COLUMNS)


def publish_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Questions landed in an embedded relational database and read back."""
    q = entities.questions(_landing(spark, root, "jdbc").posts().rows).select(*POSTS_COLUMNS)
    url = f"jdbc:derby:memory:qadump_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.publish_jdbc(q, url, "QUESTIONS", props)
    back = sinks.read_jdbc(spark, url, "QUESTIONS", props, "Id")
    types = {f.name: f.dataType for f in q.schema.fields}
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in POSTS_COLUMNS])


# ------------------------------------------------------------ reports


def size_rollup(spark: SparkSession, root: str) -> DataFrame:
    """MB per table of the loads' database plus a TOTAL row."""
    return reports.size_rollup(dumps.read_table(spark, root, "table_sizes"), "sample_rep")


def site_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Questions, answers, comments and votes created per site and month."""
    landing = _landing(spark, root, "activity", {"Users": (), "Posts": ["PostTypeId"], "Comments": ["UserId"]})
    return reports.site_monthly_activity(landing.clean("Posts"), landing.clean("Comments"), landing.clean("Votes"))


def vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Votes per post and vote type, over the published Votes table."""
    kept, _ = _landing(spark, root, "vote-counts", {"Posts": ()}).pruned_votes()
    return reports.vote_counts(kept)


def top_users_by_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the ten users of highest reputation."""
    return reports.top_users_by_reputation(_landing(spark, root, "top-users").users().rows)


def post_answer_latency(spark: SparkSession, root: str) -> DataFrame:
    """Median time to the first answer, per site and month."""
    return contributions.post_answer_latency(_landing(spark, root, "latency", {"Posts": ["PostTypeId", "ParentId"]}).posts().rows)


def badge_award_counts(spark: SparkSession, root: str) -> DataFrame:
    """Awards and recipients of every badge type."""
    landing = _landing(spark, root, "awards")
    return contributions.badge_award_counts(landing.badges(), landing.badge_types())


def edit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Revisions and editors of every post with a history."""
    kept, _ = _landing(spark, root, "edits").pruned_post_history()
    return contributions.edit_activity(kept)


def comment_density(spark: SparkSession, root: str) -> DataFrame:
    """Comments per question and per answer of each site."""
    landing = _landing(spark, root, "density", {"Users": (), "Posts": ["PostTypeId"], "Comments": ["PostId", "UserId"]})
    kept, _ = landing.pruned_comments()
    return contributions.comment_density(landing.posts().rows, kept)


def user_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Everything each user contributed to their site, in counts."""
    landing = _landing(spark, root, "contributions", {
        "Users": ["DisplayName"], "Posts": ["PostTypeId", "AcceptedAnswerId", "OwnerUserId", "Score"], "Comments": ["UserId"],
    })
    kept, _ = landing.pruned_comments()
    return contributions.user_contributions(landing.users().rows, landing.posts().rows, kept, landing.badges())


def user_tag_scores(spark: SparkSession, root: str) -> DataFrame:
    """Who answers best on which tag of a site."""
    return contributions.user_tag_scores(_landing(spark, root, "tag-scores").posts().rows)


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """The five members best placed to answer each open question."""
    landing = _landing(spark, root, "routes")
    return routing.route_questions(landing.posts().rows, landing.users().rows)


def word_index(spark: SparkSession, root: str) -> DataFrame:
    """A full-text index of all posts."""
    return words.word_index(_landing(spark, root, "words").posts().rows)


def audit_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose stored counts disagree with the published rows."""
    landing = _landing(spark, root, "post-counts", {
        "Users": (), "Posts": ["PostTypeId", "ParentId", "AnswerCount", "CommentCount"], "Comments": ["PostId", "UserId"],
    })
    kept, deleted = landing.pruned_comments()
    return contributions.audit_post_counts(landing.posts().rows, kept, deleted)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many members of each sign-up month were still writing in later months."""
    landing = _landing(spark, root, "retention", {"Users": (), "Posts": ["OwnerUserId"], "Comments": ["UserId"]})
    return contributions.user_retention(landing.clean("Users"), landing.clean("Posts"), landing.clean("Comments"))


def expert_rank(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked by whom they help."""
    return experts.expert_rank(_landing(spark, root, "experts").posts().rows)


def post_text_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each post's text with its period."""
    return versions.post_text_versions(_landing(spark, root, "text-versions").clean("PostHistory"))


# ------------------------------------------------------------ discovery


def _pages(spark, root):
    return dumps.read_table(spark, root, "index_pages")


def _files(spark, root):
    return dumps.read_table(spark, root, "archive_files")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link target on every index page, in document order."""
    return discovery.extract_links(_pages(spark, root)).select("page_id", "link_pos", "href")


def file_urls(spark: SparkSession, root: str) -> DataFrame:
    """Download address and file name of every link."""
    return discovery.file_urls(discovery.extract_links(_pages(spark, root))).select(
        "page_id", "link_pos", "file_url", "file_name"
    )


def _matched(spark, root, types="7z"):
    return discovery.match_file_types(discovery.file_urls(discovery.extract_links(_pages(spark, root))), types)


def match_file_types(spark: SparkSession, root: str) -> DataFrame:
    """Links whose target mentions the wanted file type."""
    return _matched(spark, root)


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Matched links whose file is not in the landing folder."""
    return discovery.missing_files(_matched(spark, root), _files(spark, root))


def first_url_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The first matched link of each file name."""
    return discovery.first_url_per_file(_matched(spark, root))


def fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The download work list, written as the manifest table."""
    manifest = discovery.fetch_manifest(_pages(spark, root), _files(spark, root))
    return workspace.stage(manifest, workspace.new_run_dir(spark, "fetch-manifest"))


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives directly in the landing folder, as the loader's pattern selects."""
    return discovery.list_archives(_files(spark, root))


def exclude_meta(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives without the meta sites."""
    return discovery.exclude_meta(discovery.list_archives(_files(spark, root)))


def largest_archive_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The largest archive of each site key."""
    return discovery.largest_archive_per_site(discovery.exclude_meta(discovery.list_archives(_files(spark, root))))


def pending_sites(spark: SparkSession, root: str) -> DataFrame:
    """Chosen archives of sites not yet loaded successfully."""
    chosen = discovery.largest_archive_per_site(
        discovery.exclude_meta(discovery.list_archives(_files(spark, root)))
    )
    return discovery.pending_sites(chosen, dumps.read_table(spark, root, "load_log"))


def site_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each known site is loaded, complete and up to date."""
    return discovery.site_status(_files(spark, root), dumps.read_table(spark, root, "load_log"), dumps.read_table(spark, root, "table_sizes"))


def archives_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives ranked largest first."""
    return discovery.archives_by_size(discovery.list_archives(_files(spark, root)))


def import_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The import work list, written as the manifest table."""
    manifest = discovery.import_manifest(_files(spark, root), dumps.read_table(spark, root, "load_log"))
    return workspace.stage(manifest, workspace.new_run_dir(spark, "import-manifest"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Discover, select and import every site, then report the stored sizes.

    Downloading and unpacking happen outside Spark; the two work lists say
    what they must do.  The result is the size report of the database the
    import wrote, in MB per table plus a TOTAL row.
    """
    fetch_manifest(spark, root)
    import_manifest(spark, root)
    result = _import(spark, root, refresh_stats=False)
    sizes = catalog.scan_table_sizes(spark, result.database, list(schema.PUBLISHED))
    report = sizes.select(
        F.lit(result.database).alias("table_schema"), "table_name", "data_length", "index_length"
    )
    return reports.size_rollup(report, result.database)
