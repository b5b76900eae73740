"""Typed conversions of dump text: dates, flags, integers, text limits, sizes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from qadump.functions import values


def _one_column(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def test_parse_dump_timestamp(spark):
    texts = [
        "2020-02-03T04:05:06.123",
        "2020-02-03T04:05:06.500",   # a half rounds up
        "2020-12-31T23:59:59.999",   # rounding crosses into the next year
        "2020-02-03T04:05:06",       # no fraction
        "2020-02-30T00:00:00.000",   # impossible date
        "2020",
        "2020-02-03 04:05:06.000",   # space for T
        "03-02-2020T04:05:06.000",   # day first
        "",
        None,
    ]
    got = _one_column(spark, texts, values.parse_dump_timestamp)
    assert got == [
        dt.datetime(2020, 2, 3, 4, 5, 6),
        dt.datetime(2020, 2, 3, 4, 5, 7),
        dt.datetime(2021, 1, 1, 0, 0, 0),
        dt.datetime(2020, 2, 3, 4, 5, 6),
        None, None, None, None, None, None,
    ]


def test_parse_flag(spark):
    texts = ["True", "TRUE", "true", "False", "FALSE", "1", "0", "yes", "", None, "True "]
    got = _one_column(spark, texts, values.parse_flag)
    assert got == [True, True, True, False, False, False, False, False, False, False, False]


def test_parse_int_strict(spark):
    texts = ["42", "-1", "+7", "007", "x", "", None, "2147483647", "2147483648", "99999999999999999999"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "i int, t string")
    value, ok = values.parse_int_strict(F.col("t"))
    got = [(r[0], r[1]) for r in df.orderBy("i").select(value, ok).collect()]
    assert got == [
        (42, True), (-1, True), (7, True), (7, True), (None, False), (None, False),
        (None, True), (2147483647, True), (None, False), (None, False),
    ]


def test_integer_clamp(spark):
    texts = ["40000", "-40000", "12", "abc", "", None, "99999999999999999999999", "-99999999999999999999999"]
    got = _one_column(spark, texts, lambda c: values.integer_or_null(c, -32768, 32767))
    assert got == [32767, -32768, 12, None, None, None, 32767, -32768]


def test_limit_bytes_never_splits_a_character(spark):
    # Made-up names mixing one-, two- and three-byte characters.
    texts = ["abcdef", "ééééé", "日本語テキスト", "aé日", None]
    for limit in range(0, 12):
        got = _one_column(spark, texts, lambda c: values.limit_bytes(c, limit))
        for text, cut in zip(texts, got):
            if text is None:
                assert cut is None
                continue
            # brute force: longest prefix whose UTF-8 form fits
            best = ""
            for n in range(len(text) + 1):
                if len(text[:n].encode("utf-8")) <= limit:
                    best = text[:n]
            assert cut == best, (text, limit)


def test_limit_chars_counts_code_points(spark):
    texts = ["abc", "𝔘𝔫𝔦𝔠𝔬𝔡𝔢", "Привет мир"]
    got = _one_column(spark, texts, lambda c: values.limit_chars(c, 4))
    assert got == ["abc", "𝔘𝔫𝔦𝔠", "Прив"]


def test_megabytes_rounds_half_up(spark):
    df = spark.createDataFrame([(0,), (1048576,), (5242,), (15729,), (None,)], "b bigint")
    got = [r[0] for r in df.select(values.megabytes(F.col("b"))).collect()]
    assert got == [Decimal("0.00"), Decimal("1.00"), Decimal("0.00"), Decimal("0.02"), None]


def test_site_key(spark):
    names = ["kestrel.example.net.7z", "es.example.net.7z", "plain", "a-Posts.7z"]
    got = _one_column(spark, names, values.site_key)
    assert got == ["kestrel", "es", "plain", "a-Posts"]
