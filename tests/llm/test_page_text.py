"""Pages whose element names mislead, and long malformed ones.  All pages are made up for these tests."""

import time

import pytest

from logloom.llm.html_text import main_text

STORY = " ".join(["A long story about something."] * 12)
PARTS = f"<h1>Title</h1><p>{STORY}</p><p>Short end.</p>"
TEXT = f"Title {STORY} Short end."
REST = "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"


@pytest.mark.parametrize("page", [
    f'{REST}<main class="with-sidebar">{PARTS}<aside class="sidebar">Latest news</aside></main>',
    f'{REST}<div class="content has-sidebar">{PARTS}</div><div class="sidebar">Latest news</div>',
    f'{REST}<article class="post social-share">{PARTS}<div class="social-share">Share this</div></article><footer>Imprint</footer>',
    f'<form action="/">{REST}{PARTS}<div class="ad">Buy</div></form>',
    f'<article>{PARTS}</article><div id="comments"><p>{STORY * 20}</p></div>',
    f'<article>{PARTS}<article class="comment"><p>{STORY * 2}</p></article></article>',
    f'<div class="widget">{PARTS}</div>{REST}',
])
def test_main_text_is_kept_whatever_its_element_is_called(page):
    assert main_text(f"<html><body>{page}</body></html>") == TEXT


def test_an_article_element_that_is_only_a_teaser_does_not_hide_the_text():
    assert main_text(f"<body><div>{PARTS}</div><article>Read more</article></body>") == f"{TEXT} Read more"


def test_a_short_article_is_not_outweighed_by_what_surrounds_it():
    page = f"<body>{REST}<div class=ad>{STORY}</div><article><h1>Brief.</h1></article><footer>{STORY}</footer>"
    assert main_text(page) == "Brief."


@pytest.mark.parametrize("part", ["<!", "<script ", "<script", "<!--", "<p", "<p '", '<a href="', "<div class=ad>", "<form>", "</div>", "<article>"])
def test_time_grows_with_the_length_of_malformed_pages(part):
    start = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start < 10
