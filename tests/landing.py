"""Writes small landing folders from made-up dump lines."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession

from qadump import schema

DAY = dt.datetime(2025, 1, 1)


def row(**fields) -> str:
    """A record line; dates may be given as a day of 2020-01."""
    dated = {name: f"2020-01-{value:02d}T00:00:00.000" if name.endswith("Date") and isinstance(value, int) else value for name, value in fields.items()}
    return "<row " + " ".join(f'{name}="{value}"' for name, value in dated.items()) + "/>"


def land(spark: SparkSession, folder: str, lines: dict[str, list[tuple[str, int, str]]]) -> str:
    """Write dump tables; lines have per table their site, the day on which they landed, and the text, in file order."""
    for spec in schema.DUMPS:
        numbers = itertools.count(1)
        rows = [(site, next(numbers), line, DAY + dt.timedelta(days=day)) for site, day, line in lines.get(spec.table, [])]
        spark.createDataFrame(rows, "site string, line_no long, line string, landed_at timestamp_ntz").write.parquet(f"{folder}/{spec.table}.parquet")
    codes = [("post", 1, "question"), ("post", 2, "answer"), ("vote", 2, "up"), ("history", 2, "first text")]
    spark.createDataFrame(codes, "kind string, code short, name string").write.parquet(f"{folder}/type_codes.parquet")
    return folder
