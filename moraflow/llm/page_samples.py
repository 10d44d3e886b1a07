"""Labelled web pages from which the main-text model learns.

Pages are put together from the parts below, at random but always alike, and filled with
invented words, as the model looks at markup and at the shape of texts only.  The nearest
``data-main`` attribute tells whether a text is part of the article: ``yes`` or ``no``.

In the parts, ``{3}`` stands for three words, ``{s}`` for a sentence, ``{p}`` for a
paragraph of sentences, and ``{links}`` for a list of links.
"""

from __future__ import annotations

import random
import re

#: Above the article.
TOP = """
<header><a href="/">{2}</a><p>{5}</p></header>
<header class="site-header"><div class="logo"><a href="/">{2}</a></div><div class="tagline">{4}</div></header>
<div id="header"><h1><a href="/">{2}</a></h1><h2>{5}</h2></div>
<div class="masthead"><h1>{2}</h1><p>{s}</p></div>
<nav><ul>{links}</ul></nav>
<nav class="navbar"><ul>{links}</ul></nav>
<div class="menu"><ul>{links}</ul></div>
<div id="navigation"><ul>{links}</ul></div>
<ul class="main-menu">{links}</ul>
<table class="menu"><tr><td><a href="/a">{1}</a></td><td><a href="/b">{2}</a></td></tr></table>
<div class="breadcrumbs"><a href="/">{1}</a> &gt; <a href="/x">{2}</a> &gt; {3}</div>
<form action="/search"><label>{1}</label><input name="q"><button>{1}</button></form>
<form class="login"><p>{4}</p><input name="user"><button>{1}</button></form>
<div class="cookie-notice"><p>{s} {s}</p><button>{1}</button></div>
<div id="cookie-consent">{s} <a href="/privacy">{2}</a> <button>{2}</button></div>
<div class="notice">{s}</div>
<div class="alert" role="alert"><p>{s}</p></div>
<div class="banner"><p>{s}</p><a href="/offer">{2}</a></div>
<div class="ad">{s}</div>
<div class="ad">{s} {s} {s}</div>
<div class="advertisement"><p>{s}</p></div>
<div class="promo"><h3>{3}</h3><p>{s}</p></div>
""".strip().splitlines()

#: Beside the article or below it.
AFTER = """
<aside><h3>{2}</h3><ul>{links}</ul></aside>
<aside><p>{p}</p></aside>
<aside class="sidebar"><h3>{2}</h3><p>{s}</p></aside>
<div class="sidebar"><div class="widget"><h4>{2}</h4><p>{p}</p></div></div>
<div id="sidebar"><h3>{2}</h3><ul>{links}</ul><p>{s}</p></div>
<div class="widget"><h4>{2}</h4><ul>{links}</ul></div>
<div class="related"><h3>{2}</h3><ul>{links}</ul></div>
<section class="related-posts"><h2>{2}</h2><div><a href="/r">{6}</a><p>{s}</p></div></section>
<div class="author-bio"><h4>{2}</h4><p>{s} {s}</p></div>
<div class="newsletter"><h3>{3}</h3><p>{s}</p><form><input name="mail"><button>{1}</button></form></div>
<form class="subscribe"><p>{s}</p><input name="mail"><button>{1}</button></form>
<form><textarea></textarea><p>{s}</p><button>{1}</button></form>
<section id="comments"><h2>{2}</h2><article class="comment"><p>{s}</p></article><article class="comment"><p>{p}</p></article></section>
<section class="comments"><h3>{2}</h3><div class="comment"><b>{1}</b><p>{p}</p></div></section>
<div class="comments"><p>{p}</p><p>{s}</p></div>
<div id="comments"><ol class="comment-list"><li><cite>{1}</cite><p>{p}</p></li><li><cite>{1}</cite><p>{s}</p></li></ol></div>
<div id="disqus"><div class="reply"><p>{p}</p></div><div class="reply"><p>{s}</p></div></div>
<ul class="comments"><li>{s}</li><li>{p}</li></ul>
<div class="ad">{s}</div>
<div class="sponsored"><a href="/buy">{5}</a><p>{s}</p></div>
<div class="pagination"><a href="/1">{1}</a> <a href="/2">{1}</a></div>
<nav class="pager"><a href="/1">{3}</a></nav>
<div class="tags"><a href="/t">{1}</a> <a href="/u">{1}</a></div>
""".strip().splitlines()

#: At the end of the page.
END = """
<footer>&copy; {2} &middot; {s}</footer>
<footer><p>&copy; {3}</p><ul>{links}</ul></footer>
<footer class="site-footer"><div><p>{s}</p></div><p>&copy; 2020 {2}</p></footer>
<div id="footer"><p>{s}</p><a href="/imprint">{1}</a> | <a href="/terms">{2}</a></div>
<div class="copyright">&copy; {3}. {s}</div>
""".strip().splitlines()

#: Around the article's text.
AROUND = """
<article>|</article>
<article>|</article>
<article class="post">|</article>
<main>|</main>
<main><article>|</article></main>
<main id="main"><div class="article-body">|</div></main>
<div id="content">|</div>
<div class="content">|</div>
<div class="entry-content">|</div>
<div class="post"><div class="post-body">|</div></div>
<div class="story"><div class="text">|</div></div>
<section class="article">|</section>
<div role="main">|</div>
<div id="main">|</div>
<table><tr><td class="text">|</td></tr></table>
<div>|</div>
""".strip().splitlines()

#: The article's own parts.
TITLES = ["<h1>{6}</h1>", "<header><h1>{6}</h1></header>", "<h1 class=\"title\">{6}</h1>", "<h2>{5}</h2>", ""]
TEXTS = """
<p>{p}</p>
<p>{p} {p}</p>
<p>{p}</p>
<p>{s}</p>
<p>{s}</p>
<p>{1}.</p>
<p><b>{s}<br>
<p>{s} <a href="/more">{2}</a>, {s}</p>
<div>{p}</div>
{p}<br><br>{p}
<h2>{4}</h2>
<h3>{2}</h3>
<blockquote><p>{s}</p></blockquote>
<ul><li>{s}</li><li>{6}</li><li>{3}</li></ul>
<ol><li>{s}</li><li>{s}</li></ol>
<table><tr><th>{1}</th><th>{1}</th></tr><tr><td>{2}</td><td>{1}</td></tr></table>
<pre>{6}</pre>
<figure><img src="a.png"><figcaption>{s}</figcaption></figure>
""".strip().splitlines()

#: Inside the article, yet no part of its text, as anything of ``AFTER`` can be.
WITHIN = """
<aside><p>{s}</p></aside>
<footer>{s}</footer>
<div class="notice"><p>{s}</p></div>
<div class="sidebar"><p>{p}</p></div>
<div class="share"><a href="/s">{1}</a> <a href="/t">{1}</a></div>
<nav class="toc"><ul>{links}</ul></nav>
<aside class="related"><a href="/r">{5}</a></aside>
<div class="ad">{s}</div>
<div class="newsletter"><p>{s}</p></div>
<form><p>{s}</p><button>{1}</button></form>
<section class="comments"><p>{p}</p></section>
""".strip().splitlines()

_SYLLABLES = "ba che do eri fu gan hi jo ka len mi nor ou pra qui ro sel ta un vé wi xo ya zum ä ß que tion ing".split()
_SLOT = re.compile(r"\{(\d|s|p|links)\}")


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def _sentence(rng: random.Random) -> str:
    words = _words(rng, rng.choice([1, 2, 4, 8, 12, 20]))
    commas = [w + "," if rng.random() < 0.08 else w for w in words[:-1]]
    return " ".join([*commas, words[-1]]).capitalize() + rng.choice(".....?!")


def _fill(part: str, rng: random.Random) -> str:
    def text(slot: re.Match) -> str:
        kind = slot[1]
        if kind == "links":
            return "".join(f'<li><a href="/{w}">{w}</a></li>' for w in _words(rng, rng.randint(2, 7)))
        if kind in "sp":
            return " ".join(_sentence(rng) for _ in range(1 if kind == "s" else rng.randint(2, 9)))
        return " ".join(_words(rng, int(kind))).capitalize()

    return _SLOT.sub(text, part)


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` pages with ``data-main`` attributes."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        body = [rng.choice(TITLES), *rng.choices(TEXTS, k=rng.choice([1, 2, 4, 8, 16]))]
        # Some sites give no telling names; there, nothing could tell parts within apart.
        bare = rng.random() < 0.15
        for part in rng.sample(WITHIN + AFTER, 0 if bare else rng.choice([0, 1, 2, 3])):
            body.insert(rng.randint(1, len(body)), part.replace(">", ' data-main="no">', 1))
        opens, closes = rng.choice(AROUND).split("|")
        opens = opens.replace(">", ' data-main="yes">', 1)
        parts = [*rng.sample(TOP, rng.randint(1, 5)), opens, *body, closes, *rng.sample(AFTER, rng.randint(0, 4)), rng.choice(END)]
        page = _fill("".join(parts), rng)
        if bare:
            page = re.sub(r' (class|id)="[^"]*"', "", page)
        pages.append(f"<html><head><title>{_fill('{4}', rng)}</title></head><body>{page}</body></html>")
    return pages
