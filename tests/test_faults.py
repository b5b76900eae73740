"""Inputs that are easy to misread: long references, line feeds after numbers, wide rows, first empty batches."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from qadump.functions import values, xmlrows
from qadump.operators import keys
from qadump.streaming import ingest, watch


def test_number_rows_keeps_every_wide_row(spark):
    site = F.when(F.col("id") % 10 < 6, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 3))
    rows = spark.range(400_000).select(site.alias("site"), F.col("id").alias("line_no"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    numbered = keys.number_rows(rows, ["site"], [F.col("line_no").asc()], "n")
    sums = numbered.groupBy("site").agg(F.count("*").alias("rows"), F.min("n").alias("low"), F.max("n").alias("high"), F.count_distinct("n").alias("ids")).collect()
    assert sum(r["rows"] for r in sums) == 400_000
    assert all(r["low"] == 1 and r["high"] == r["ids"] == r["rows"] for r in sums)


def test_numbers_and_times_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("5\n", "2020-01-01T00:00:00.000\n")], "n string, t string").select(
        values.integer_or_null(F.col("n"), 0, 9).alias("n"), values.parse_int_strict(F.col("n"))[1].alias("ok"), values.parse_dump_timestamp(F.col("t")).alias("t")
    ).first()
    assert tuple(row) == (None, False, None)


def test_megabytes_round_once(spark):
    sizes = [26_214, 26_215, 5_243, 1_048_576, 9_223_372_036_854_775_807]
    found = spark.createDataFrame([(s,) for s in sizes], "b long").select(values.megabytes(F.col("b"))).collect()
    assert [r[0] for r in found] == [Decimal(x) for x in ("0.02", "0.03", "0.01", "1.00", "8796093022208.00")]


@pytest.mark.parametrize("reference", ["&#x00000000000000041;", "&#0000000000000000000065;", "&#x41;"])
def test_long_character_references(spark, reference):
    assert spark.range(1).select(xmlrows.decode_text(F.lit(f"<{reference}>"))).first()[0] == "<A>"


def test_posts_stream_survives_a_first_batch_without_posts(spark, tmp_path):
    table, rejects = str(tmp_path / "posts"), str(tmp_path / "rejects")
    # Made-up dump lines.
    lines = ["<posts>", '<row Id="7" PostTypeId="1" CreationDate="2020-01-01T00:00:00.000" Body="b"/>']
    for number, line in enumerate(lines):
        batch = spark.createDataFrame([("site", number, line, None)], ingest.LINE_SCHEMA)
        ingest.ingest_batch(batch, table, rejects)
    ingest.ingest_batch(batch, table, rejects)
    assert [r["Id"] for r in ingest.read_posts(spark, table).collect()] == [7]


def test_page_stream_survives_a_first_page_without_archives(spark, tmp_path):
    store, manifest = str(tmp_path / "store"), str(tmp_path / "manifest")
    present = spark.createDataFrame([], "file_name string")
    # Made-up pages.
    for number, html in enumerate(["<a href='x.txt'>", "<a href='a.7z'>"]):
        page = spark.createDataFrame([(number, "http://example.net/", html, None)], watch.PAGE_SCHEMA)
        watch.watch_batch(page, number, present, store, manifest, "7z")
    assert [r["file_name"] for r in watch.read_manifest(spark, manifest).collect()] == ["a.7z"]


def test_page_stream_keeps_each_candidate_once(spark, tmp_path):
    store, manifest = str(tmp_path / "store"), str(tmp_path / "manifest")
    present = spark.createDataFrame([("b.7z",)], "file_name string")
    # Made-up pages; the last one is replayed after a stop.
    for number, html in enumerate(["<a href='c.7z'>", "<a href='b.7z'>", "<a href='a.7z'><a href='c.7z'>"]):
        page = spark.createDataFrame([(9 - number, "http://example.net/", html, None)], watch.PAGE_SCHEMA)
        watch.watch_batch(page, number, present, store, manifest, "7z")
    watch.watch_batch(page, number, present, store, manifest, "7z")
    assert sorted(r["file_name"] for r in spark.read.parquet(store).collect()) == ["a.7z", "b.7z", "c.7z", "c.7z"]
    assert sorted((r["file_name"], r["page_id"]) for r in watch.read_manifest(spark, manifest).collect()) == [("a.7z", 7), ("c.7z", 7)]


def test_posts_stream_writes_few_files(spark, tmp_path):
    table, rejects = str(tmp_path / "posts"), str(tmp_path / "rejects")
    # Made-up dump lines.
    line = '<row Id="{}" PostTypeId="1" CreationDate="2020-01-01T00:00:00.000" Body="b"/>'
    batch = spark.createDataFrame([(f"s{i % 2}", i, line.format(i + 1), None) for i in range(64)], ingest.LINE_SCHEMA).repartition(8)
    ingest.ingest_batch(batch, table, rejects)
    assert ingest.read_posts(spark, table).count() == 64
    assert len(list((tmp_path / "posts").glob("site=*/*.parquet"))) == 2
