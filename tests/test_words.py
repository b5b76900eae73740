"""The word index against words picked character by character, on made-up posts."""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter

from qadump.operators import words


def plain_words(text):
    kinds = ("L", "M", "Nd")
    marked = "".join(c if unicodedata.category(c).startswith(kinds) else " " for c in text)
    return Counter(unicodedata.normalize("NFC", w.lower()) for w in marked.split(" ") if w)


def test_index_equals_plain_counts(spark):
    posts = [
        ("a", 1, "Café & café x_1", "<p>CAF&Eacute;</p>one<br>two &lt;b&gt; 5 < 6"),
        ("a", 2, None, "a<b\nclass='x'>c</b> हिन्दी 中文 ٣² &amp;eacute;"),
        ("a", 3, "&eacute; <b>", None),
        ("a", 4, "", " ... "),
        ("b", 1, "one", "One ONE one's"),
    ]
    expected = {}
    for site, post, title, body in posts:
        in_title = plain_words(title or "")
        in_body = plain_words(html.unescape(re.sub(r"<[^>]*>", " ", body or "")))
        expected |= {(site, w, post): (in_title[w], in_body[w]) for w in in_title | in_body}
    holders = Counter((site, w) for site, w, _ in expected)
    index = words.word_index(spark.createDataFrame(posts, "site string, Id bigint, Title string, Body string"))
    assert index.columns == ["site", "word", "PostId", "in_title", "in_body", "word_posts"]
    found = [tuple(r) for r in index.collect()]
    assert sorted(found) == sorted((*key, *counts, holders[key[:2]]) for key, counts in expected.items())
    assert ("a", "café", 1, 2, 1, 1) in found and ("b", "one", 1, 1, 3, 1) in found
