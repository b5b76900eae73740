"""Hashed word n-grams that describe how a text is written."""

from __future__ import annotations

import numpy as np

from qadump.llm.hashing import shingle_hashes, word_hashes


def _letter_classes() -> np.ndarray:
    classes = np.arange(256, dtype=np.uint8)
    classes[ord("a") : ord("z") + 1] = ord("a")
    classes[ord("A") : ord("Z") + 1] = ord("A")
    classes[ord("0") : ord("9") + 1] = ord("0")
    classes[128:] = ord("a")
    return classes


_CLASSES = _letter_classes()


def shapes(text: np.ndarray) -> np.ndarray:
    """The text with every run of capitals, other letters or digits cut to one sign, so that unseen words compare."""
    signs = _CLASSES[text]
    return signs[np.append(True, signs[1:] != signs[:-1])] if len(signs) else signs


def ngram_hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words and of runs of one to three word shapes."""
    words, forms = word_hashes(text), word_hashes(shapes(text))
    return np.concatenate([words, *(shingle_hashes(forms, n) for n in (1, 2, 3) if len(forms) >= n)])


def ngram_buckets(text: np.ndarray, bits: int) -> np.ndarray:
    """The buckets, of 2 ** bits, of a text's n-grams."""
    return (ngram_hashes(text) >> np.uint64(64 - bits)).astype(np.int32)
