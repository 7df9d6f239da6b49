"""Markup that must not cost a page its text, on made-up snippets."""

import time

import pytest

from starload.llm.language_id import has_letter
from starload.llm.page_text import TEXT, page_lines

ARTICLE = "<article><h1>Title</h1><p>Body text.</p></article>"


@pytest.mark.parametrize("html,text", [
    (f'<body class="no-sidebar single">{ARTICLE}</body>', ["Title", "Body text."]),
    (f'<html class="menu-open"><body>{ARTICLE}', ["Title", "Body text."]),
    (f'<div class="with-sidebar"><div class="sidebar">Links</div>{ARTICLE}</div>', ["Title", "Body text."]),
    (f'{ARTICLE}<div class="comments"><article>First!</article></div>', ["Title", "Body text."]),
    (f'<nav><article>Menu</article></nav>{ARTICLE}', ["Title", "Body text."]),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>', ["Title", "Text"]),
    ('<article><div class="section-header"><h2>Part</h2></div><p>Text</p><div class="share">Tweet</div></article>', ["Part", "Text"]),
    ("<article><figure><pre>x = 1</pre><figcaption>Listing</figcaption></figure></article>", ["x = 1", "Listing"]),
    ("<article><p title=it's>One</p><p>Two</p></article>", ["One", "Two"]),
    ('<article><p style=color:red">One</p><p class="a>b">Two</p></article>', ["One", "Two"]),
])
def test_articles_keep_their_text(html, text):
    assert [line for line, mark in page_lines(html) if mark == TEXT] == text


def test_unclosed_tags_take_linear_time():
    start = time.time()
    page_lines("<p " + "a=b=c " * 20_000)
    assert time.time() - start < 5


def test_number_signs_are_no_letters():
    assert not has_letter("½ ² ① 12_") and has_letter("½ é") and has_letter("世")
