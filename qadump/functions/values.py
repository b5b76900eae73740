"""Typed conversions of dump text, matching how the relational target stores it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qadump.schema import INT_KINDS, Field

# Dump times: ISO-8601 local time with an optional fraction of 1 to 6 digits.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def parse_exact_timestamp(text: Column) -> Column:
    """Zone-less timestamp with its fraction; NULL where parse_dump_timestamp is."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def parse_dump_timestamp(text: Column) -> Column:
    """Zone-less timestamp rounded to the whole second, halves up; else NULL.

    The shape is checked first, so ``2020``, a space for ``T`` or a zone suffix
    give NULL; impossible dates also give NULL.  Rounding adds one second when
    the first fraction digit is 5 or more, so no time zone is ever involved.
    """
    shaped = text.rlike(TIMESTAMP_SHAPE)
    base = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    round_up = F.substring(text, 21, 1) >= F.lit("5")
    rounded = F.when(round_up, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    return F.when(shaped, rounded)


def parse_flag(text: Column) -> Column:
    """True exactly when the text is ``true`` in any letter case; never NULL."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def integer_or_null(text: Column, lo: int, hi: int) -> Column:
    """Integer text clamped to [lo, hi] as a bigint; NULL when not integer text.

    Text beyond the 64-bit range casts to NULL and clamps by its sign.
    """
    wide = text.try_cast("bigint")
    beyond = F.when(text.startswith("-"), F.lit(lo)).otherwise(F.lit(hi))
    # least/greatest skip NULLs, so the out-of-range case is tested first.
    clamped = F.when(wide.isNull(), beyond).otherwise(F.greatest(F.least(wide, F.lit(hi)), F.lit(lo)))
    return F.when(text.rlike(INTEGER_SHAPE), clamped.cast("bigint"))


def conform_integer(text: Column, field: Field) -> Column:
    """Text to the field's integer type, clamped; absent gives default or NULL.

    A 64-bit field is not clamped: a larger number counts as absent.
    """
    spark_type, lo, hi = INT_KINDS[field.kind]
    value = F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint")) if field.kind == "i64" else integer_or_null(text, lo, hi)
    if not field.nullable:
        value = F.coalesce(value, F.lit(field.default if field.default is not None else 0))
    return value.cast(spark_type)


def parse_int_strict(text: Column) -> tuple[Column, Column]:
    """(value, ok): absent is (NULL, true); bad or out-of-range text is (NULL, false)."""
    shaped = text.rlike(INTEGER_SHAPE)
    digits = F.regexp_replace(text, r"^[+-]?0*", "")
    fits = shaped & (F.length(digits) <= 10)
    wide = F.when(fits, F.regexp_replace(text, r"^\+", "")).cast("bigint")
    in_range = wide.between(-2147483648, 2147483647)
    value = F.when(fits & in_range, wide).cast("int")
    ok = text.isNull() | F.coalesce(fits & in_range, F.lit(False))
    return value, ok


def limit_bytes(text: Column, limit: int) -> Column:
    """Longest prefix of at most ``limit`` UTF-8 bytes that splits no character.

    ``n`` counts the characters that start inside the first ``limit`` bytes;
    the n-character prefix fits unless its last character was cut, and then
    n - 1 characters do.
    """
    n = F.char_length(F.substring(F.encode(text, "UTF-8"), 1, limit).cast("string"))
    head = F.substring(text, F.lit(1), n)
    fitted = F.when(F.octet_length(head) <= limit, head).otherwise(F.substring(text, F.lit(1), n - 1))
    return F.when(F.octet_length(text) <= limit, text).otherwise(fitted)


def limit_chars(text: Column, limit: int) -> Column:
    """First ``limit`` characters, counted as Unicode code points."""
    return F.when(F.char_length(text) <= limit, text).otherwise(F.substring(text, 1, limit))


def conform_text(text: Column, field: Field) -> Column:
    """Cut text to the field's limit; absent required text takes its default."""
    limit = field.char_limit
    if field.kind == "whole":
        value = text
    elif limit is not None:
        value = limit_chars(text, limit)
    else:
        unit, n = {"tiny": ("bytes", 255), "text": ("bytes", 65535)}[field.kind]
        value = limit_bytes(text, n)
    if not field.nullable:
        value = F.coalesce(value, F.lit(field.default if field.default is not None else ""))
    return value


def megabytes(byte_count: Column) -> Column:
    """Bytes / 1024 / 1024, rounded half up to two places, as decimal(20,2).

    With 20 digits for the bytes, the quotient keeps more places than two
    different sizes can differ by, so it is rounded once.
    """
    return F.round(byte_count.cast("decimal(20,0)") / F.lit(1048576), 2).cast("decimal(20,2)")


def total_label(name: Column) -> Column:
    """Names the grand-total row of a rollup ``TOTAL``."""
    return F.coalesce(name, F.lit("TOTAL"))


def site_key(file_name: Column) -> Column:
    """File name up to its first dot; the whole name when it has none."""
    return F.substring_index(file_name, ".", 1)


def file_url(base: Column, href: Column) -> Column:
    """Plain concatenation of page address and link target, no URL resolution."""
    return F.concat(base, href)


def url_file_name(url: Column) -> Column:
    """Text after the last slash, query string kept; '' after a trailing slash."""
    return F.substring_index(url, "/", -1)


def split_file_types(types: Column) -> Column:
    """Comma list of file types to an array; no trimming, empty items kept."""
    return F.split(types, ",", -1)
