"""Token counts by greedy longest match, without building the pieces.

A word's pieces are found by a trie over the vocabulary in one pass.  Each
node has a failure link: where matching goes on when the next byte does not
fit, and how many pieces are complete by then.  Counting a word's pieces thus
takes time in proportion to its length, however often the match falls back.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from qadump.llm.vocabulary import byte_signs, share_vocabulary

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CACHED_WORDS = 500_000
CACHED_BYTES = 40
NO_NODE = -1


def count_documents(spark, folder: str) -> DataFrame:
    """Number of words and pieces of every document of a landing folder."""
    return count_pieces(spark.read.parquet(f"{folder}/documents.parquet"))


def count_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per row of docs its doc_id, n_words and n_pieces.

    Vocabulary entries with a leading space begin words, the others continue
    them.  Every text is read whole; null and blank texts have no words.
    """
    shared = share_vocabulary(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts(shared.value)
        for batch in batches:
            words, pieces = [], []
            for text in batch["text"].cast(pa.binary()):
                n = total = 0
                for n, count in enumerate(map(known.__getitem__, _words(text.as_py() or b"")), 1):
                    total += count
                words.append(n)
                pieces.append(total)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_pieces long")


def _words(text: bytes) -> Iterator[bytes]:
    return (m[0] for m in WORD.finditer(text))


@lru_cache(maxsize=1)
def _counts(content: str) -> _Counts:
    signs = byte_signs()
    tokens = [bytes(signs[c] for c in token) for token in json.loads(content)["model"]["vocab"]]
    return _Counts(PieceCounter([t for t in tokens if t[:1] == b" "], [t for t in tokens if t[:1] != b" "]))


class _Counts(dict):
    """Pieces of short words met before; a full cache starts afresh."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        count = self.counter.count(b" " + word)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class PieceCounter:
    """Automaton for the number of greedy longest-match pieces of a word.

    first holds the pieces that may begin a word, later those that may follow.
    A word that cannot be split counts as one unknown piece.
    """

    def __init__(self, first: list[bytes], later: list[bytes]):
        self.next: list[dict[int, int]] = [{}, {}]
        self.ends = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                self._add(root, piece)
        self.fallback = [NO_NODE] * len(self.next)
        self.popped = [0] * len(self.next)
        self._link()

    def _add(self, node: int, piece: bytes) -> None:
        for byte in piece:
            if byte not in self.next[node]:
                self.next[node][byte] = len(self.next)
                self.next.append({})
                self.ends.append(False)
            node = self.next[node][byte]
        self.ends[node] = True

    def _link(self) -> None:
        """Set where each node falls back to and how many pieces that completes, shorter prefixes first."""
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if self.ends[node]:
                    self.fallback[node], self.popped[node] = 1, 1
                    continue
                at, popped = self.fallback[parent], self.popped[parent]
                while at != NO_NODE and byte not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fallback[at]
                if at != NO_NODE:
                    self.fallback[node], self.popped[node] = self.next[at][byte], popped

    def count(self, word: bytes) -> int:
        node = count = 0
        for byte in word:
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.fallback[node]
                if node == NO_NODE:
                    return 1
            node = self.next[node][byte]
        while node > 1:
            count += self.popped[node]
            node = self.fallback[node]
            if node == NO_NODE:
                return 1
        return count
