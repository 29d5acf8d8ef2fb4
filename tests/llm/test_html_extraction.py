"""Main text of pages that were written for these tests."""

from __future__ import annotations

import pytest

from shardwise.llm.html_extraction import extract_main_text, main_text, page_texts

STORY = "<h1>The title</h1><p>First paragraph, with a few words. And more.</p><p>Second one, a bit longer than the first.</p><p>End.</p>"
LINES = "The title\nFirst paragraph, with a few words. And more.\nSecond one, a bit longer than the first.\nEnd."

PAGES = {
    "article element": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>{STORY}</article>"
        "<footer>Footer text, with a full stop.</footer></body></html>", LINES),
    "labelled surroundings": (
        f"<body class=has-sidebar><div class='top-menu'>Menu</div><div class=post>{STORY}</div><div id=comments><p>I liked it, "
        "really. Very much so, thank you!</p></div><div class='side sidebar'><p>Other stories, all of them great.</p></div>"
        "<div id=cookie-notice>We use cookies.</div><form><p>Your address, please.</p></form></body>", LINES),
    "nothing labelled": (
        f"<div><a href=1>Home</a> <a href=2>News</a></div><div><div>{STORY}</div></div><div>Copyright</div>", LINES),
    "page inside a form": (f"<form id=page><div class=menu>a b c</div>{STORY}</form>", LINES),
    "open and misplaced tags": (
        "<article><h1>Title</h1></b><p><b>One,<br>two<p>three &amp; f&ouml;ur\n\t five</div><p>six</article><footer>no", "Title\nOne, two\nthree & föur five\nsix"),
    "lists, tables and quotes": (
        "<main><p>Some text, to begin with.</p><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>"
        "<blockquote>g</blockquote></main>", "Some text, to begin with.\na\nb\nc\nd e\nf\ng"),
    "tags inside scripts, comments and values": (
        "<p title='a > b'>x</p><script>'<p>no</p>'</script><!-- <p>no</p> --><p>3 < 4 > 2</p>", "x\n3 < 4 > 2"),
    "cut off": ("<p>Hello, <i>you</i><p>there <a href='x", "Hello, you\nthere"),
    "no markup": ("only text", "only text"),
    "only a menu": ("<ul><li><a href=a>x</a><li><a href=b>y</a></ul>", ""),
    "null": (None, ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    source, wanted = PAGES[name]
    assert main_text(source) == wanted


@pytest.mark.parametrize("piece", ["<div>", "<li>x", "<a b='", "<!--", "</p>", "<button>", "<p>x", "<"])
def test_long_broken_pages_end(piece):
    main_text(piece * 50_000)


def test_long_article_is_whole():
    paragraphs = [f"Paragraph {i}, of many." for i in range(20_000)]
    source = "<nav>x</nav><div>" + "".join(f"<p>{text}</p>" for text in paragraphs) + "</div>"
    assert main_text(source) == "\n".join(paragraphs)


def test_extraction_keeps_every_row(spark):
    source, text = PAGES["article element"]
    rows = [(1, "u", source, "x"), (1, "u", source, "x"), (None, None, None, None), (2, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert extract_main_text(pages.where("false")).count() == 0


def test_job_reads_every_page(spark, small_dir):
    found = page_texts(spark, small_dir)
    assert found.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert found.where("n_chars = 0").isEmpty()
