"""Values that must come through unchanged: the import without losses, and a relational copy."""

from __future__ import annotations

import datetime as dt

from landing import land, row
from pyspark.sql import functions as F

from qadump.plans import jobs, sinks


def test_unaltered_values(spark, tmp_path):
    time = "2020-01-01T23:59:59.500"
    post = {"PostTypeId": 1, "CreationDate": time}
    folder = land(spark, str(tmp_path), {"posts_xml": [
        ("s", 0, row(Id=5000000000, Score=40000, ViewCount=-1, Title="é" * 300, **post)),
        ("s", 0, row(Score="99999999999999999999", AnswerCount="x", **post)),
        ("s", 0, row(Id="-3", CreationDate="2020")),
        ("end", 0, row(Id=9223372036854775807, **post)), ("end", 0, row(**post)),
    ]})
    found = {(r["site"], r["Id"]): r for r in jobs.import_lossless(spark, folder).collect()}
    assert found.keys() == {("s", 5000000000), ("s", 5000000001), ("end", 9223372036854775807)}
    first, second = found["s", 5000000000], found["s", 5000000001]
    assert (first["Score"], first["ViewCount"], first["Title"], first["CreationDate"]) == (40000, -1, "é" * 300, dt.datetime(2020, 1, 1, 23, 59, 59, 500000))
    assert (second["Score"], second["AnswerCount"], second["Title"]) == (0, 0, "")


def test_relational_copy_reads_back_in_several_tasks(spark):
    rows = spark.range(-50, 950).select("id", F.concat(F.lit("Ж\n"), F.col("id")).alias("text"))
    place = ("jdbc:derby:memory:kept;create=true", "KEPT", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    for copy in (rows, rows.limit(1), rows.limit(0)):
        sinks.publish_jdbc(copy, *place)
        back = sinks.read_jdbc(spark, *place, "id", 4)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, copy.collect()))
    sinks.publish_jdbc(rows, *place)
    assert sinks.read_jdbc(spark, *place, "id", 4).select(F.spark_partition_id()).distinct().count() == 4
