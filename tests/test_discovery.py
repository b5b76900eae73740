"""Finding links on index pages and choosing archives to import."""

from __future__ import annotations

import datetime as dt

from qadump.operators import discovery

# A made-up directory listing with lenient, messy HTML.
PAGE = """<html><body>
<!-- <a href="commented.7z">hidden</a> -->
<script>var s = '<a href="scripted.7z">';</script>
<a name="top"></a>
<A HREF=upper.7z>upper</A>
<a href='single.7z'>single</a>
<a href="?C=M;O=A">sort</a>
<a href="../">parent</a>
<a href="x.7z.torrent">torrent</a>
<a href="mailto:someone@example.org">mail</a>
</body></html>"""


def test_page_links_in_document_order():
    assert discovery.page_links(PAGE) == [
        "upper.7z", "single.7z", "?C=M;O=A", "../", "x.7z.torrent", "mailto:someone@example.org",
    ]
    assert discovery.page_links(None) == []


def test_extract_links_numbers_positions(spark):
    pages = spark.createDataFrame([(1, "https://m.example.org/d/", PAGE)], "page_id bigint, url string, html string")
    got = [(r["link_pos"], r["href"]) for r in discovery.extract_links(pages).orderBy("link_pos").collect()]
    assert got[:2] == [(1, "upper.7z"), (2, "single.7z")]
    assert len(got) == 6


def test_largest_archive_per_site_and_meta(spark):
    t = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [
            ("/data/landing/a.example.net.7z", "a.example.net.7z", 100, t),
            ("/data/landing/a-Posts.7z", "a-Posts.7z", 50, t),
            ("/data/landing/a.meta.example.net.7z", "a.meta.example.net.7z", 900, t),
            ("/data/landing/b.example.net.7z", "b.example.net.7z", 10, t),
        ],
        "path string, file_name string, bytes bigint, modified_at timestamp",
    )
    kept = discovery.exclude_meta(files)
    assert sorted(r["file_name"] for r in kept.collect()) == [
        "a-Posts.7z", "a.example.net.7z", "b.example.net.7z",
    ]
