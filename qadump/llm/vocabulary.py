"""Byte-level vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def vocabulary_path(path: str | None = None) -> str:
    """path, or the byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_vocabulary(spark: SparkSession, path: str | None = None):
    """The file's text as a broadcast variable, read once by Spark's driver."""
    with open(vocabulary_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
