"""Main text of small pages; the pages are made up for the test."""

from __future__ import annotations

import pytest

from regiocusto.llm.main_text import extract_main_text, main_text

STORY = "This is the first long paragraph of the story and it has many of the words that we know."
MORE = "The second one was written for the people who read on, and it is as long as the first."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>The title</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(("html", "expected"), [
    (None, []),
    ("", []),
    ("<p>Hi", ["Hi"]),
    (page(f"<nav>{MENU}</nav><article><h1>News</h1><p>{STORY}</p><p>Yes.</p></article><footer>&copy; us</footer>"), ["News", STORY, "Yes."]),
    # Without elements that tell, links and stop words have to.
    (page(f"<div>{MENU}</div><div>Ad!</div><h1>News</h1><div>Yes.</div><div>{STORY}</div><div>Right.</div><div><a href='/'>Back to the top</a></div>"),
     ["News", "Yes.", STORY, "Right."]),
    (page(f"<article><p>{STORY}</p><aside>{MORE}</aside><p>{MORE}</p><section id='comments'><article>{STORY}</article></section></article>"),
     [STORY, MORE]),
    (page(f"<article><p>{STORY}</p><form><p>Your mail address</p><button>Send</button></form><p>End.</p></article>"), [STORY, "End."]),
    (page(f"<form id='all'><p>{STORY}</p></form>"), [STORY]),
    (page(f"<div class='ad'>Buy this and that<article><p>{STORY}</p></article>"), [STORY]),
    (page(f"<div class='content has-sidebar'><p>{STORY}</p></div><div class='sidebar left'><p>{MORE}</p></div>"), [STORY]),
    (page("<article><h1>Kurz</h1><p>Nur das.</p></article><footer>Impressum</footer>"), ["Kurz", "Nur das."]),
    (page(f"<article><p>{STORY}</p><table><tr><td>12</td><td>13</td></tr></table></article>"), [STORY, "12", "13"]),
    (page("<article><p>a &lt;b&gt;&nbsp;\n c &#x41;<br>d<!-- no --><script>if (a</p>) b()</script></p></article>"), ["a <b> c A d"]),
])
def test_pages(html, expected):
    assert main_text(html) == "\n\n".join(expected)


def test_whole_table(spark):
    long = "".join(f"<p>{STORY} {i}</p>" for i in range(5000))
    rows = [(1, "u", page(f"<main>{long}</main>"), 5), (2, None, None, 6), (None, "v", "", 7), (1, "u", "<p>é😀", 8), (1, "u", "<p>é😀", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = sorted(((r.page_id or 0, r.n_chars, r.text) for r in extract_main_text(pages).collect()))
    assert [f[:2] for f in found] == [(0, 0), (1, 2), (1, 2), (1, len(found[3][2])), (2, 0)]
    assert found[3][2].count("\n\n") == 4999
    assert extract_main_text(pages.limit(0)).count() == 0
