"""Labelled pages to train the extractor on: layouts whose main text is known.

Each page is put together from pieces that sites of all kinds use. The texts
are invented; what counts is where they stand. Main text begins with ``MAIN``.
"""

from __future__ import annotations

import random

MAIN = "\ue000"

#: Around the article. {w} is a few words, {t} a sentence or more.
BESIDE = """
<header><a href="/">{w}</a><p>{t}</p></header>
<div class="site-header top"><span>{w}</span></div>
<div id="masthead"><h2>{w}</h2></div>
<nav><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li></ul></nav>
<nav><ul><li>{w}</li><li>{w}</li></ul></nav>
<nav>{t}</nav>
<div class="menu navigation"><a href="/a">{w}</a> <a href="/b">{w}</a></div>
<ul class="nav navbar"><li><a href="/a">{w}</a></li><li>{w}</li></ul>
<div class="breadcrumb breadcrumbs"><a href="/">{w}</a> {w}</div>
<div class="ad">{t}</div>
<div class="ads advert advertisement"><p>{t}</p></div>
<div class="sponsored promo promotion"><h3>{w}</h3><p>{t}</p></div>
<div class="banner"><p>{t}</p></div>
<aside><h3>{w}</h3><p>{t}</p></aside>
<aside class="sidebar widget"><ul><li><a href="/a">{w}</a></li></ul><p>{t}</p></aside>
<div id="sidebar"><h3>{w}</h3><p>{t}</p><p>{t}</p></div>
<div class="cookie cookies consent"><p>{t}</p><button>{w}</button></div>
<div class="notice alert"><p>{t}</p></div>
<div class="notice">{t}</div>
<div class="alert">{t}</div>
<div class="advert">{t}</div>
<div class="comments">{t}</div>
<aside>{t}</aside>
<form>{t}</form>
<div class="popup modal overlay"><p>{t}</p></div>
<dialog><p>{t}</p></dialog>
<form action="/s"><label>{w}</label><input name="q"><p>{t}</p><button>{w}</button></form>
<div class="newsletter subscribe signup"><p>{t}</p></div>
<div class="login search"><span>{w}</span></div>
<section class="comments"><h3>{w}</h3><p>{t}</p><p>{t}</p></section>
<div id="comments"><div class="comment"><b>{w}</b><p>{t}</p></div><div class="comment"><p>{t}</p></div></div>
<ol class="comment-list"><li class="reply"><p>{t}</p></li><li><p>{t}</p></li></ol>
<div class="discussion responses disqus"><p>{t}</p></div>
<div class="related recommended"><h3>{w}</h3><a href="/a">{t}</a></div>
<div class="share social"><a href="/x">{w}</a></div>
<div class="tags meta byline"><a href="/x">{w}</a></div>
<footer><p>{t}</p></footer>
<footer>&copy; {w} &middot; {t}</footer>
<div class="footer copyright"><p>{t}</p><a href="/x">{w}</a></div>
<div role="complementary"><p>{t}</p></div>
""".strip().splitlines()

#: Where the article stands; {a} is its text.
AROUND = """
<article>{a}</article>
<article class="post entry"><header>{h}</header>{a}</article>
<main>{a}</main>
<main><article>{a}</article></main>
<div class="content"><div class="article body text">{a}</div></div>
<div id="content">{a}</div>
<div id="main"><div class="post">{a}</div></div>
<section class="story article-body">{a}</section>
<div role="main">{a}</div>
<div>{a}</div>
""".strip().splitlines()

#: Pieces of an article; {m} is main text.
INSIDE = """
<p>{m}</p>
<p>{m}</p>
<p>{m}
<p><b>{m}<br>
<h2>{m}</h2>
<ul><li>{m}</li><li>{m}</li></ul>
<blockquote><p>{m}</p></blockquote>
<pre>{m}</pre>
<table><tr><td>{m}</td><td>{m}</td></tr></table>
<div>{m}</div>
<figure><img src="x.png"><figcaption>{m}</figcaption></figure>
<p>{m} <a href="/x">link</a> more.</p>
""".strip().splitlines()

_WORDS = "time year people way day man thing woman life child world school state family".split()


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` pages; the same seed gives the same pages."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join(draw.choices(_WORDS, k=draw.randint(low, high)))

    def fill(piece: str) -> str:
        for mark, low, high in (("{w}", 1, 4), ("{t}", 3, 40), ("{m}", 1, 60)):
            while mark in piece:
                text = words(low, high).capitalize() + draw.choice(["", "."] if low < 3 else ["."])
                piece = piece.replace(mark, MAIN * (mark == "{m}") + text, 1)
        return piece

    def beside(most: int) -> str:
        return "".join(fill(draw.choice(BESIDE)) for _ in range(draw.randint(0, most)))

    pages = []
    for _ in range(n):
        title = fill("<h1>{m}</h1>")
        inside = [fill(draw.choice(INSIDE)) for _ in range(draw.randint(1, 12))]
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            inside.insert(draw.randint(1, len(inside)), fill(draw.choice(BESIDE)))
        around = draw.choice(AROUND)
        body = "".join(inside) if "{h}" in around else title + "".join(inside)
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{beside(5)}"
                     + around.replace("{h}", title).replace("{a}", body) + beside(5)
                     + "</body></html>")
    return pages
