"""Row numbering, generated ids and key checks, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from qadump.operators import keys


def test_number_rows_spans_partitions(spark):
    rng = random.Random(7)
    # one hot group holding most rows, plus a long tail
    rows = [("hot" if rng.random() < 0.6 else f"s{rng.randrange(20)}", i) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, o bigint").repartition(6)
    got = {(r["g"], r["o"]): r["n"] for r in keys.number_rows(df, ["g"], [F.col("o").asc()], "n").collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for n, o in enumerate(sorted(o for gg, o in rows if gg == g), start=1):
            expected[(g, o)] = n
    assert got == expected


def test_assign_missing_ids(spark):
    rows = [
        ("a", 1, "5"), ("a", 2, None), ("a", 3, "0"), ("a", 4, "9"), ("a", 5, None),
        ("b", 1, None), ("b", 2, "-3"),
        ("c", 1, "2"),
    ]
    df = spark.createDataFrame(rows, "site string, line_no bigint, Id string").withColumn(
        "Id", F.col("Id").cast("bigint")
    )
    out = keys.assign_missing_ids(df)
    got = {(r["site"], r["line_no"]): (r["Id"], r["id_generated"]) for r in out.collect()}
    assert got == {
        ("a", 1): (5, False), ("a", 2): (10, True), ("a", 3): (11, True), ("a", 4): (9, False),
        ("a", 5): (12, True), ("b", 1): (1, True), ("b", 2): (-3, False), ("c", 1): (2, False),
    }


def test_first_by_key_keeps_earliest_line(spark):
    rows = [("a", 3, 1, "late"), ("a", 1, 1, "first"), ("a", 2, 2, "only"), ("b", 9, 1, "other site")]
    df = spark.createDataFrame(rows, "site string, line_no bigint, Id bigint, v string")
    got = sorted((r["site"], r["Id"], r["v"]) for r in keys.keep_first_by_key(df, ["site", "Id"]).collect())
    assert got == [("a", 1, "first"), ("a", 2, "only"), ("b", 1, "other site")]
    summary = {(r["site"], r["Id"]): (r["first_line_no"], r["records"])
               for r in keys.first_by_key(df, ["site", "Id"]).collect()}
    assert summary == {("a", 1): (1, 2), ("a", 2): (2, 1), ("b", 1): (9, 1)}


def test_check_primary_key_reports_missing_and_repeated(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 3, None), ("a", 4, 2), ("b", 1, 1)]
    df = spark.createDataFrame(rows, "site string, line_no bigint, Id bigint")
    found = keys.check_primary_key(df, ["site", "Id"]).collect()
    assert len(found) >= 2
    flat = [tuple(r) for r in found]
    assert any("a" in t and 1 in t for t in flat)
    assert not any("b" in t for t in flat)
