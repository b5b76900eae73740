"""The stages of the corpus pipeline one after the other."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from qadump.workspace import new_run_dir, stage

OWN = ("score", "copies", "kept_text", "row", "quality")  # names that stages use themselves


def test_stages_keep_columns_of_any_name(spark, small):
    first = spark.read.parquet(f"{small}/documents.parquet")
    docs = first.withColumns({name: F.concat(F.lit(name), "doc_id") for name in OWN})
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = stage(function(spark, docs, small), f"{new_run_dir(spark, 'test')}/docs")
        assert kept.columns == docs.columns
        assert kept.where(" or ".join(f"{c} != concat('{c}', doc_id)" for c in OWN)).count() == 0
        assert kept.where("n_chars != length(text)").count() == docs.where("n_chars != length(text)").count()
        assert 0 < kept.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()
        docs = kept
