"""Real XML files, whole and in parts."""

from __future__ import annotations

from landing import row

from qadump import schema
from qadump.plans import jobs
from qadump.sources import dumps


def test_lines_keep_their_order_over_splits_and_parts(spark, tmp_path):
    texts = {site: [f"{site} line {i} " + "x" * (i % 50) for i in range(900)] for site in ("one", "in+parts", "site two")}
    texts["one"][3] = texts["one"][5] = ""
    for site, lines in texts.items():
        place = tmp_path / "files" / site
        place.mkdir(parents=True)
        if site == "in+parts":
            (place / "Posts.xml").mkdir()
            for number, (low, high) in enumerate([(0, 100), (100, 100), (100, 101), (101, 900)]):
                (place / "Posts.xml" / f"part-{number}").write_text("".join(f"{line}\n" for line in lines[low:high]))
        else:
            (place / "Posts.xml").write_text("".join(f"{line}\n" for line in lines))
            (place / "OtherPosts.xml").write_text("no dump\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = dumps.read_dump_files(spark, str(tmp_path / "files"), schema.POSTS, str(tmp_path / "run")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len({(r["site"], r["line_no"]) for r in rows}) == len(rows)
    found = {site: [r["line"] for r in sorted(rows, key=lambda r: r["line_no"]) if r["site"] == site] for site in texts}
    assert found == texts
    assert dumps.read_dump_files(spark, str(tmp_path / "files"), schema.VOTES, str(tmp_path / "run")).count() == 0


def test_import_reads_files_alone(spark, tmp_path):
    place = tmp_path / "files" / "a"
    (place / "Users.xml").mkdir(parents=True)
    dates = {"CreationDate": 1, "LastAccessDate": 1}
    (place / "Users.xml" / "part-0").write_text(f"<users>\n{row(Id=1, **dates)}\n{row(**dates)}\n")
    (place / "Users.xml" / "part-1").write_text(f"{row(Id=1, **dates)}\n{row(Id=8, **dates)}\nbroken\n</users>\n")
    (place / "Comments.xml").write_text(f"{row(Id=5, PostId=1, UserId=9, CreationDate=1)}\n{row(Id=6, PostId=1, UserId=77, CreationDate=1)}\n")
    counts = {r["table_name"]: tuple(r)[2:] for r in jobs.import_dump_files(spark, str(tmp_path / "files")).collect()}
    assert counts["Users"] == (4, 1, 0, 0, 3)  # the one without an Id gets 9
    assert counts["Comments"] == (2, 0, 0, 1, 1)
    assert counts["Votes"] == (0, 0, 0, 0, 0)
