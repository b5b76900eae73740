"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoding.

How the merges treat a stretch of text depends on what follows, but only so
far: from the merge list one can compute a number of bytes, the sufficient
lookahead, after which no later text changes a token any more.  The encoder
holds a window of a little more than that, emits the tokens that have become
stable and moves on, so the length of a text does not matter for its memory.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from qadump.llm.vocabulary import byte_signs, share_vocabulary

# The pattern that byte-level vocabularies of this kind are trained with.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No piece spans a space that stands before a visible character.
CUT = re.compile(r" (?=\S)")
GAPS = [" " + chr(i) for i in range(0x3001) if chr(i).isspace()]
# Marks that stand alone after a word, whatever follows.
MARKS = frozenset(".,;:!?")
SEGMENT_CHARS = 1 << 18
CACHED_WORDS = 300_000
CACHED_CHARS = 40


def encode_documents(spark, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    return encode(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Per row of docs its doc_id, n_tokens, ids_sha256 and decoded_sha256; with_ids adds the ids.

    A null text is encoded as an empty one: no tokens.  Texts are encoded whole
    and rows are independent, so repeated rows give equal results.
    """
    shared = share_vocabulary(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            rows = [_digest(codec, text.as_py() or "", with_ids) for text in batch["text"]]
            counts, ids_sha, decoded_sha, ids = zip(*rows) if rows else ((), (), (), ())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


def _digest(codec: Codec, text: str, with_ids: bool) -> tuple[int, str, str, np.ndarray | None]:
    ids_sha, text_sha, decoder, n, kept = hashlib.sha256(), hashlib.sha256(), codec.decoder(), 0, []
    for ids in codec.encode(text):
        ids_sha.update(ids)
        text_sha.update(decoder(ids).encode())
        n += len(ids) // 4
        if with_ids:
            kept.append(ids)
    text_sha.update(decoder(b"", final=True).encode())
    return n, ids_sha.hexdigest(), text_sha.hexdigest(), np.frombuffer(b"".join(kept), "<u4").astype(np.int32) if with_ids else None


@lru_cache(maxsize=1)
def _codec(content: str) -> Codec:
    return Codec(content)


class Codec:
    """Encodes text to little-endian 32-bit ids and back, in pieces of bounded size."""

    def __init__(self, content: str):
        spec, signs = json.loads(content), byte_signs()
        to_bytes = lambda token: bytes(signs[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.tokens = {i: to_bytes(token) for token, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocabulary[sign]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.lookahead = sufficient_lookahead([(to_bytes(a), to_bytes(b)) for a, b in pairs])
        self.window = self.lookahead + 2 * max(map(len, self.tokens.values()))
        self.special_cut = re.compile("(" + "|".join(re.escape(x) for x in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.words = _Words(self)

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of text, in order, as byte strings of whole ids."""
        for part in self.special_cut.split(text) if self.special_cut else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + SEGMENT_CHARS)
                end = cut.start() if cut else len(part)
                first, *words = _split(part[start:end])
                # A later segment begins with the space it was cut at, so its first word is empty.
                yield self._pieces(first) + b"".join(map(self.words.__getitem__, words))
                start = end

    def _pieces(self, text: str) -> bytes:
        if len(text) <= CACHED_CHARS and text[1:].isalpha() and text[0] == " ":
            ids = self._merge(text.encode())
        else:
            ids = [i for piece in PIECES.findall(text) for i in self._stream(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stream(self, piece: bytes) -> Iterator[int]:
        """Ids of one piece; only the tokens that later bytes cannot change leave the window."""
        start = 0
        while len(piece) - start > self.window:
            stable = self.window - self.lookahead
            at = 0
            for token in self._merge(piece[start : start + self.window]):
                if at + len(self.tokens[token]) > stable:
                    break
                at += len(self.tokens[token])
                yield token
            start += at
        yield from self._merge(piece[start:])

    def _merge(self, piece: bytes) -> list[int]:
        """Apply the merges to a short piece, always the earliest of the list and the leftmost of its places."""
        ids = [self.byte_ids[b] for b in piece]
        found = self.merges.get
        none = (1 << 30, -1)
        pairs = [found(p, none) for p in zip(ids, ids[1:])]
        while pairs:
            best = min(pairs)
            if best is none:
                break
            i = pairs.index(best)
            ids[i : i + 2] = [best[1]]
            del pairs[i]
            if i:
                pairs[i - 1] = found((ids[i - 1], ids[i]), none)
            if i < len(pairs):
                pairs[i] = found((ids[i], ids[i + 1]), none)
        return ids

    def decoder(self):
        """A function from ids to text that keeps the bytes of an unfinished character for its next call."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self.tokens

        def decode(ids: bytes, final: bool = False) -> str:
            return state.decode(b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())), final)

        return decode


def _split(text: str) -> list[str]:
    """Cut text at each space before a visible character, and drop that space."""
    if text.endswith(" ") or any(gap in text for gap in GAPS):
        return CUT.split(text)
    return text.split(" ")


class _Words(dict):
    """Ids of words with a space before them; when full, words not met again since the last time are forgotten."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec, self.older = codec, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word[:-1]
            if word[-1] in MARKS and stem.isalpha():
                ids = self[stem] + self.codec._pieces(word[-1])
            else:
                ids = self.codec._pieces(" " + word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that must be known before it is certain to stay.

    Compare a text with any continuation of it.  Both are merged alike up to a
    frontier, at first the text's end.  A merge (u, v) moves the frontier back
    over u when v begins there in only one of them.  The next merge that moves
    it comes later in the list, and its v begins with that u.  The longest such
    chain bounds how far the frontier gets.
    """
    furthest: dict[bytes, int] = {}
    for u, v in merges:
        before = max((furthest.get(v[:k], 0) for k in range(1, len(v) + 1)), default=0)
        furthest[u] = max(furthest.get(u, 0), len(u) + before)
    return max(furthest.values(), default=0)
