"""What is no article is left out wherever it stands; broken markup costs little and hides nothing."""

from __future__ import annotations

import time

import pytest

from clicklens.llm.html_extract import default_model, main_text

FIRST = "The first paragraph of the story says what took place on that day."
SECOND = "The second one tells more of it, and why it matters to us all now."
EXCLUDED = [f"<div class='{name}'>%s</div>" for name in
            ("notice", "alert", "ad", "advert", "comments", "sidebar", "menu", "footer")]
EXCLUDED += ["<aside>%s</aside>", "<form><p>%s</p></form>", "<nav><ul><li>%s</li></ul></nav>",
             "<div class='notice'><p>%s</p></div>", "<section class='comments'><p>%s</p></section>"]


@pytest.fixture(scope="module")
def model():
    return default_model()


@pytest.mark.parametrize("around", ["<article>%s</article>", "<div>%s</div>", "<main>%s</main>"])
def test_excluded_blocks_before_inside_and_after_the_article(model, around):
    # made-up page texts
    for text in ("Some words here", "Subscribe to our letter and get the news of every week. It is free."):
        for piece in (e % text for e in EXCLUDED):
            p, q = f"<p>{FIRST}</p>", f"<p>{SECOND}</p>"
            for body in (piece + around % (p + q), around % (p + piece + q), around % (p + q) + piece):
                page = f"<html><body>{body}</body></html>"
                assert main_text(page, model) == f"{FIRST}\n{SECOND}", page


def test_text_after_a_closed_drawing_stays(model):
    page = f"<article><p>{FIRST} <svg/></p><svg width='1'/><p>{SECOND}<svg><text>x</text></svg></p></article>"
    assert main_text(page, model) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize("page", ['<a title="x ' * 80_000, '<a title="x ' * 80_001 + ">",
                                  "<" * 1_000_000, "<!--" * 200_000, "<p a='x" * 120_000 + "'>"])
def test_a_megabyte_of_broken_markup_takes_no_time(model, page):
    start = time.process_time()
    main_text(page, model)
    assert time.process_time() - start < 1


def test_text_after_an_unclosed_quote_stays(model):
    page = f'<article><p class="x>{FIRST}</p><p>{SECOND}</p></article>'
    assert SECOND in main_text(page, model)
