"""Main text of small pages made up for these tests."""

from __future__ import annotations

import pytest

from trxlens.llm.main_text import extract_main_text, main_text

LONG = "This sentence, which has a comma or two, is long enough to count as a paragraph of its own."
SHELL = "<html><head><title>T</title><script>var a='</p><p>no</p>';</script></head><body><nav><a href=/>Home</a></nav>{}<footer>(c) me</footer></body></html>"


@pytest.mark.parametrize(("body", "text"), [
    (f"<article><h1>A &amp; B</h1><p><b>{LONG}<br><p>x\n\t y&nbsp;z</p></article>", f"A & B\n{LONG}\nx y z"),
    (f"<div class='content'><p>{LONG}</p><p>Short.</p><div class=ad>Buy, buy, buy</div></div><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\nShort."),
    (f"<div><h2>Head</h2><p>{LONG}<p>{LONG}</div><aside>{LONG}</aside><form><p>{LONG}</form>", f"Head\n{LONG}\n{LONG}"),
    (f"<main class='has-sidebar'><section><p>{LONG}</p></section><section><p>{LONG}</p><ul><li>one<li>two</ul></section></main>", f"{LONG}\n{LONG}\none\ntwo"),
    (f"<div><p>{LONG}</p></div><div><ul><li><a href=1>{LONG}</a><li><a href=2>{LONG}</a></ul></div>", LONG),
    (f"<header>Site</header><article><header><h1>Title</h1></header><p>&lt;b&gt; {LONG}</p><!-- <p>no</p> --></article>", f"Title\n<b> {LONG}"),
    ("<article>1 < 2 and <i>i</i><b>b</b> &amp;amp;</article>", "1 < 2 and ib &amp;"),
    ("", ""),
])
def test_article_without_surroundings(body, text):
    assert main_text(SHELL.format(body)) == text


@pytest.mark.parametrize(("body", "text"), [
    (f"<div class='content-sidebar-wrap'><main><p>{LONG}</p></main><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    (f"<div class='notice-board'><article><p>{LONG}</p></article></div><div id=comments><article class=comment><p>{LONG}</p></article></div>", LONG),
    (f"<div class='site share-on'><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></div></div><div class=sidebar><p>{LONG}</p></div>", f"Head\n{LONG}\n{LONG}"),
    (f"<div><div class='a-widget a-widget-text'><div class='a-widget-container'><p>{LONG}</p><p>{LONG}</p></div></div><div class='a-widget a-widget-share'>Tell all</div></div>", f"{LONG}\n{LONG}"),
    (f"<div class='page comments-open'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
])
def test_wrappers_named_like_page_furniture(body, text):
    assert main_text(SHELL.format(body)) == text


@pytest.mark.parametrize(("body", "text"), [
    (f"<section>{f'<p>{LONG}</p>' * 9}</section><section><h3>End</h3><p>Bye.</p></section>", "\n".join([LONG] * 9 + ["End", "Bye."])),
    (f"<div><div><p>{LONG}</p></div></div>" * 3 + f"<div><ul><li><a href=1>{LONG}</a></ul></div>", "\n".join([LONG] * 3)),
    ("<div>" + f"<div class='a-widget a-widget-text'><div class='a-widget-container'><p>{LONG}</p></div></div>" * 3
     + "<div class='a-widget a-widget-share'>Tell all</div></div>", "\n".join([LONG] * 3)),
    (f"<h1>Title</h1><div><div><p>{LONG}</p><p>{LONG}</p></div><p>Short.</p></div>", f"Title\n{LONG}\n{LONG}\nShort."),
])
def test_all_sections_of_pages_without_an_article_element(body, text):
    assert main_text(SHELL.format(body)) == text


@pytest.mark.parametrize(("body", "text"), [
    (f"<form id=aspnetForm action=/><input type=hidden><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><label>Mail</label><select><option>1</select></div></form>", f"Head\n{LONG}\n{LONG}"),
    (f"<form id=aspnetForm><article><p>{LONG}</p></article><div class=search>Find</div></form>", LONG),
    (f"<article title='A hidden role=menu'><p title='The hidden valley'>{LONG}</p><p>See <a title='hidden gems'>gems</a></p></article>", f"{LONG}\nSee gems"),
    (f"<article><p>{LONG}</p><div style='display:none' class=more><p>{LONG}</p></div></article>", f"{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p><p class='share-price'>12.50</p><p class=share>Tell all</p></article>", f"{LONG}\n12.50"),
    (f"<article><p>{LONG}</p><ol class='commentlist'><li>{LONG}</li></ol><div id='userComments'><p>{LONG}</p></div><div id=cookieBanner>We use cookies</div></article>", LONG),
])
def test_attributes_and_forms_are_read_for_what_they_are(body, text):
    assert main_text(SHELL.format(body)) == text


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "plain words", "x"), (2, "u", "<p title=\"a>b\">" + "w, " * 50_000, "x"), (3, "u", "<div " * 3000, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(frame).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [(1, "u", 0), (2, None, 0), (None, "u", 11), (2, "u", 149_999), (3, "u", len(found[4].text))]
    assert found[3].text == ("w, " * 50_000).strip() and extract_main_text(frame.limit(0)).count() == 0
