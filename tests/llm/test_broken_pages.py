"""Main texts of pages whose markup is unusual or broken."""

from __future__ import annotations

import time

import pytest

from dispatchlens.llm.page_wrappers import article, parse

CASES = {
    "self-closed drawing": ("<p>one</p><svg/><p>two</p><svg><text>no</text></svg><p>three</p>", "one\ntwo\nthree"),
    "headline with a layout's name": ('<h1 class="page-header">Title</h1><p>text</p>', "Title\ntext"),
    "header of the site": ('<div class="page-header">Site</div><p>text</p>', "text"),
    "link in a sentence": ('<p>see <a class="related" href="/x">this study</a> for more</p>', "see this study for more"),
    "link outside of one": ('<p>text</p><div><a class="related" href="/x">Next</a></div>', "text"),
    "stray quote": ('<p class="a"">one</p><p title=\'x\'\'>two</p><p ">three</p>', "one\ntwo\nthree"),
    "bracket in a value": ('<p title="a > b">one</p><p>2 < 3</p>', "one\n2 < 3"),
    "cut off in a tag": ("<p>one</p><p class=", "one"),
    "closed twice": ("<div><p>one</p></p></div></div><p>two</p>", "one\ntwo"),
}


@pytest.mark.parametrize("name", CASES)
def test_markup_neither_hides_text_nor_shows(name):
    html, text = CASES[name]
    assert article(parse(html), set()) == text


@pytest.mark.parametrize("piece", ["<b>x", "<div>x", "<p", "<p>x<b>", "<a href='x", "</b>", '<i class="x">', "<li><span>"])
def test_long_broken_pages_take_seconds(piece):
    start = time.process_time()
    article(parse(piece * (1_000_000 // len(piece))), set())
    assert time.process_time() - start < 20
