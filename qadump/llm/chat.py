"""Chat formatting: records of many layouts become one training text with marked turns.

A record's layout is recognised by the fingerprint of those of its nested field
paths that concern any layout; other fields, such as an id, are ignored.
Each known layout has a declarative mapping to turns of a role and a text.
The turns are written with a template whose control strings are escaped inside
texts, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per layout: the list that holds the turns with its role and text fields, or the role of each field.
LAYOUTS = [
    {"turns": "messages", "role": "role", "text": "content"},
    {"turns": "conversations", "role": "from", "text": "value"},
    {"fields": {"prompt": "user", "response": "assistant"}},
    {"fields": {"prompt": "user", "completion": "assistant"}},
    {"fields": {"system": "system", "prompt": "user", "response": "assistant"}},
    {"fields": {"instruction": "user", "output": "assistant"}},
    {"fields": {"instruction": "user", "input": "user", "output": "assistant"}},
]
ROLES = {"human": "user", "gpt": "assistant"}
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"\\|### |</turn>")
_ROLE_CONTROL = re.compile(r"\\|: |### |</turn>")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?! ))*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all leaf fields, list elements sharing one path."""
    if isinstance(value, dict):
        return {p for key, x in value.items() for p in field_paths(x, f"{path}.{key}")}
    if isinstance(value, list):
        return {p for x in value for p in field_paths(x, f"{path}[]")}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _layout_paths(layout: dict) -> set[str]:
    if "fields" in layout:
        return {f".{name}" for name in layout["fields"]}
    return {f".{layout['turns']}[].{layout[x]}" for x in ("role", "text")}


_NAMED = set().union(*map(_layout_paths, LAYOUTS))
_BY_FINGERPRINT = {fingerprint(_layout_paths(layout)): layout for layout in LAYOUTS}


def _concerns_layout(path: str) -> bool:
    """Whether a layout names the path, or a path above or below it, which shows a field of another shape."""
    return any(f"{a}.".startswith((f"{b}.", f"{b}[")) for named in _NAMED for a, b in ((path, named), (named, path)))


def turns(record: dict) -> list[tuple[str, str]] | None:
    """Role and text of each turn in order, nulls as empty strings; None for an unknown layout."""
    layout = _BY_FINGERPRINT.get(fingerprint(set(filter(_concerns_layout, field_paths(record)))))
    if layout is None:
        return None
    if "fields" in layout:
        return [(role, record[name] or "") for name, role in layout["fields"].items()]
    found = [(x.get(layout["role"]) or "", x.get(layout["text"]) or "") for x in record[layout["turns"]]]
    return [(ROLES.get(role, role), text) for role, text in found] if layout["role"] == "from" else found


def write_turns(found: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the stretches of it that a loss is computed on: the assistant's texts."""
    parts, at, mask = [], 0, []
    for role, text in found:
        head, body = f"### {_ROLE_CONTROL.sub(r'\\\g<0>', role)}: ", _CONTROL.sub(r"\\\g<0>", text)
        if role == TRAINED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def gather(rows: DataFrame) -> DataFrame:
    """One JSON record of messages per conv_id from rows of conv_id, turn, role and text.

    Rows stand by turn, null turns first, then by role and text; repeated rows
    are kept.  Rows without a conv_id form one conversation.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_records(records: DataFrame) -> DataFrame:
    """Per row of records (conv_id, record as JSON) its formatted text and loss_mask, an array of start and end.

    Records of unknown layout, broken JSON and null records give nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            for record in batch["record"].to_pylist():
                found = _parsed_turns(record)
                text, mask = (None, None) if found is None else write_turns(found)
                texts.append(text)
                masks.append(None if mask is None else [{"start": a, "end": b} for a, b in mask])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(texts, pa.string()), pa.array(masks, pa.list_(span))], ["conv_id", "formatted", "loss_mask"])

    schema = f"conv_id {records.schema['conv_id'].dataType.simpleString()}, formatted string, loss_mask array<struct<start: long, end: long>>"
    return records.select("conv_id", "record").mapInArrow(run, schema)


def _parsed_turns(record: str | None) -> list[tuple[str, str]] | None:
    try:
        value = json.loads(record or "null")
    except json.JSONDecodeError:
        return None
    return turns(value) if isinstance(value, dict) else None


def describe(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and digest of their turns, size and digest of the trained text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, mask in zip(batch["formatted"].to_pylist(), batch["loss_mask"].to_pylist()):
                found = read_turns(text or "")
                trained = "".join(unescape(text[m["start"] : m["end"]]) for m in mask or [])
                said = "".join(f"{role}\n{said}\n" for role, said in found)
                rows.append((len(found), _sha256(said), len(trained), _sha256(trained), len(text or "")))
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
