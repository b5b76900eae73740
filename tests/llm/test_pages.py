"""Main text of pages, on made-up markup."""

from __future__ import annotations

import time

import pytest

from qadump.llm import pages

FURNITURE = "<header>Site, name.</header><nav><ul><li><a href='/a'>One</a></li></ul></nav><div class='ad'>Buy this. Now, really, do.</div>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("only text &amp; a sign", "only text & a sign"),
        (f"<body>{FURNITURE}<article><h1>Title</h1><p><b>Bold.<br><p>Next\n  line</article><footer>&copy; us</footer>", "Title\n\nBold.\n\nNext line"),
        ("<article><p>a<p>b<p>b</article>", "a\n\nb\n\nb"),
        ("<article>One <a href='x>y'>link</a> within.<script>var t='</p>';</script><!-- <p>no</p> --> End.</article>", "One link within. End."),
        ("<main><article><header><h1>T</h1></header><p>x</p><aside>more</aside></article><section class='reader-comments'><p>A long remark, indeed. Very long.</p></section></main>", "T\n\nx"),
        ("<body><h1>T</h1><div><p>Some text, here.</p><p>More. Text.</p></div><div><a href=1>l</a><a href=2>m</a></div>", "T\n\nSome text, here.\n\nMore. Text."),
        ("<div class=content><h1>T</h1><p>First, para.<table><tr><td>a<td>b</table><form>Find <input></form></div><div id=sidebar>Side, text.</div>", "T\n\nFirst, para.\n\na\n\nb"),
        ("<article>1 &lt; 2 &amp;amp; 3 &#8364; <b>bo</b>ld <p clas", "1 < 2 &amp; 3 € bold"),
    ],
)
def test_article_without_furniture(html, text):
    assert pages.main_text(html) == text


def test_broken_markup_takes_linear_time():
    began = time.perf_counter()
    for part in ("<div>a", "<i>b", "<b><p>c", "</div>x", "<a href=", "<a b='", "<td>q", "<!--", "<div class=ad>z"):
        pages.main_text(part * 50_000)
    assert time.perf_counter() - began < 30


def test_rows_keep_their_keys(spark):
    rows = [(1, "u", "<p>a", 5), (1, "u", "<p>a", 5), (2, None, None, 6)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    found = sorted(map(tuple, pages.extract_text(table).collect()), key=str)
    assert found == [(1, "u", "a", 1), (1, "u", "a", 1), (2, None, "", 0)]
    assert pages.extract_text(table.limit(0)).collect() == []
