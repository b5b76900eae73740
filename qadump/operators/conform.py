"""Typing dump records: integers, required defaults, text limits and times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qadump.functions import values
from qadump.schema import DumpSpec, Field


def conform_field(text: Column, field: Field) -> Column:
    if field.is_int:
        return values.conform_integer(text, field)
    if field.kind == "ts":
        return values.parse_dump_timestamp(text)
    if field.kind == "exact":
        return values.parse_exact_timestamp(text)
    if field.is_text:
        return values.conform_text(text, field)
    if field.kind == "raw":  # converted later, so never cut
        return text
    raise ValueError(field.kind)


def conform_integers(records: DataFrame, spec: DumpSpec) -> DataFrame:
    """Integer fields of each record typed and clamped to their declared range."""
    ints = [f for f in spec.fields if f.is_int and f.name != "Id"]
    return records.select(
        "site", "line_no", *[conform_field(F.col(f.name), f).alias(f.name) for f in ints]
    )


def fill_required(records: DataFrame, spec: DumpSpec, names: list[str]) -> DataFrame:
    """Named fields typed with their declared defaults filled in."""
    return records.select(
        "site", "line_no", *[conform_field(F.col(n), spec.field(n)).alias(n) for n in names]
    )


def limit_text(records: DataFrame, spec: DumpSpec, names: list[str]) -> DataFrame:
    """Named text fields cut to their byte or character limits; NULL stays NULL."""
    out = []
    for n in names:
        f = spec.field(n)
        if f.char_limit is not None:
            out.append(values.limit_chars(F.col(n), f.char_limit).alias(n))
        else:
            limit = 255 if f.kind == "tiny" else 65535
            out.append(values.limit_bytes(F.col(n), limit).alias(n))
    return records.select("site", "line_no", *out)


def type_records(records: DataFrame, spec: DumpSpec, keep_text: list[str] = ()) -> DataFrame:
    """All fields typed per the spec; ``keep_text`` fields also stay as ``<f>_text``."""
    typed = [conform_field(F.col(f.name), f).alias(f.name) for f in spec.fields]
    extra = [F.col(n).alias(f"{n}_text") for n in keep_text]
    passthrough = [c for c in records.columns if c not in spec.names]
    return records.select(*passthrough, *typed, *extra)
