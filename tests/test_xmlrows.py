"""Classifying and decoding one-record-per-line XML dump lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from qadump import schema
from qadump.functions import xmlrows
from qadump.sources import dumps

# Made-up dump lines, including the kinds of damage real dumps carry.
LINES = [
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>",             # prolog with byte-order mark
    "<posts>",
    "",
    '  <row Id="1" PostTypeId="1" Title="a &amp; b" Body="&lt;p&gt;x&#xA;y&lt;/p&gt;" />\r',
    "<row Id='2' Title='it&apos;s' Tags=\"&lt;a&gt;&lt;b&gt;\"/>",
    '<row Id="3" Title="bare & amp" />',                             # bare ampersand
    '<row Id="4" Title="bad &#x1; ref" />',                          # forbidden character reference
    '<row Id="5" Title="cut off',                                     # truncated line
    '<row Id="6" Id="7" />',                                          # attribute twice
    '<row Id="8" Title="" Unknown="z" />',                            # empty and unknown attributes
    "</posts>",
    '<row Id="9" Title="&#233;&#x4E2D;" ></row>',
]


def _lines(spark):
    rows = [("s", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "site string, line_no bigint, line string")


def test_records_are_decoded(spark):
    got = {
        r["line_no"]: r
        for r in dumps.scan_xml_rows(_lines(spark), schema.POSTS).collect()
    }
    assert sorted(got) == [4, 5, 10, 12]
    assert got[4]["Id"] == "1"
    assert got[4]["Title"] == "a & b"
    assert got[4]["Body"] == "<p>x\ny</p>"
    assert got[5]["Title"] == "it's"
    assert got[5]["Tags"] == "<a><b>"
    assert got[10]["Title"] == ""
    assert got[10]["Body"] is None
    assert got[12]["Title"] == "é中"


def test_rejects_are_the_malformed_lines(spark):
    rejects = dumps.xml_line_rejects(_lines(spark), schema.POSTS)
    got = sorted(r["line_no"] for r in rejects.collect())
    assert got == [6, 7, 8, 9]
    assert {r["source"] for r in rejects.collect()} == {"Posts.xml"}


def test_every_line_is_structure_record_or_rejected(spark):
    lines = _lines(spark)
    parsed = dumps.parse_dump_lines(lines, schema.POSTS)
    kinds = {r["line_no"]: r["kind"] for r in parsed.collect()}
    assert len(kinds) == len(LINES)
    assert [n for n, k in sorted(kinds.items()) if k == "structure"] == [1, 2, 3, 11]
    assert parsed.where(F.col("kind") == "record").count() == 4


def test_references_are_decoded_once(spark):
    # Made-up texts: decoded ampersands must not start further references.
    texts = {
        "&amp;lt;": "&lt;", "&amp;amp;#xA;": "&amp;#xA;", "&#38;lt;&#xA;": "&lt;\n", "&amp;#65;": "&#65;",
        "&lt;&gt;&quot;&apos;&amp;&#xD;": "<>\"'&\r", "&#xa;&#9;&#x4E2D;": "\n\t中",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["d"] for r in df.select("t", xmlrows.decode_text(F.col("t")).alias("d")).collect()} == texts


def test_usual_lines_are_split_as_all_others(spark):
    # Made-up lines: each has the form that is read quickly, and once more with two spaces, which is not.
    lines = [
        '<row Id="1" Title=" a=" Body="b &amp;quot; &quot;c&quot; &amp;lt;&#xA;" />', '<row Id="2" Title="/&gt;" Body=""/>',
        '<row Id="3" Title="x" Title="y" />', '<row Id="4" Title="it\'s é中" Body="\t=" />', '<row Id="5" Title="\uffff" />', '<row Id="6" Title="\x01" />',
    ]
    rows = [(form, n, line) for n, line in enumerate(lines) for form, line in (("usual", line), ("wide", line.replace("<row ", "<row  ")))]
    parsed = dumps.parse_dump_lines(spark.createDataFrame(rows, "site string, line_no bigint, line string"), schema.POSTS)
    usual = F.col("line").rlike(xmlrows.USUAL_RECORD)
    assert {r["site"] for r in parsed.where(usual).collect()} == {"usual"}
    got = {form: [tuple(r) for r in parsed.where(F.col("site") == form).drop("site", "line").orderBy("line_no").collect()] for form in ("usual", "wide")}
    assert got["usual"] == got["wide"]
    records = parsed.where("kind = 'record' and site = 'usual'").orderBy("line_no").collect()
    assert [(r["Id"], r["Title"], r["Body"]) for r in records] == [
        ("1", " a=", 'b &quot; "c" &lt;\n'), ("2", "/>", ""), ("4", "it's é中", "\t="),
    ]
