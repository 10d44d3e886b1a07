"""Main text of pages whose layouts the model has not seen.  All pages are made up."""

import html

import pytest

from moraflow.llm import page_samples, page_text

PAGES = [
    (
        """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
        <div class="top-nav"><a href="/">Home</a> <a href="/b">Blog</a></div>
        <div class="page"><div class="article-content"><h1>How we did&nbsp;it</h1>
        <p>Six months ago, nobody  would have thought so &amp; yet&hellip;</p><p>Short.</p></div>
        <div class="user-comments"><h3>2 comments</h3><div><p>I think this is wrong, really wrong.</p></div></div></div>
        <div class="site-footer">Copyright 2020 Acme</div></body></html>""",
        "How we did it Six months ago, nobody would have thought so & yet… Short.",
    ),
    (
        """<body><header><nav><a href=/>Start</a></nav></header><main><h1>Ein Titel</h1>
        <p>Der erste Absatz des Textes steht <b>hier</b>, der zweite folgt.<p>Noch einer<br>in zwei Zeilen.
        <aside><p>Jetzt kaufen und sparen.</p></aside><p>Und Schlu&szlig;.</main>
        <aside class="side">Mehr davon: <a href="/x">alles</a></aside><footer>Impressum""",
        "Ein Titel Der erste Absatz des Textes steht hier, der zweite folgt. Noch einer in zwei Zeilen. Und Schluß.",
    ),
    (
        """<div id="cookie-banner">We use cookies. <button>Fine</button></div><form><p>Log in here.</p></form>
        <article><p>Only this, and nothing else, is the text of the page.</p></article>
        <section class="comments"><article><p>First! What a great text, thank you so much.</p></article></section>""",
        "Only this, and nothing else, is the text of the page.",
    ),
]


@pytest.fixture(scope="module")
def field():
    return page_text.learn()


def test_unseen_layouts(field):
    assert [page_text.main_text(page, field) for page, _ in PAGES] == [text for _, text in PAGES]


def test_held_out_sample_pages(field):
    right = total = 0
    for page in page_samples.labelled_pages(300, seed=7):
        blocks = page_text.page_blocks(page)
        right += sum(b.main == found for b, found in zip(blocks, field.labels(blocks)))
        total += len(blocks)
    assert right / total > 0.96


def test_labels_are_the_best_row(field):
    """Viterbi against all rows of labels."""
    for page in page_samples.labelled_pages(40, seed=8):
        blocks = page_text.page_blocks(page)[:9]
        score = [sum(field.scores.get(f, 0.0) for part in b.features for f in part) for b in blocks]

        def value(row):
            labels = [row >> k & 1 for k in range(len(blocks))]
            return sum(s for s, main in zip(score, labels) if main) + sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))

        found = sum(main << k for k, main in enumerate(field.labels(blocks)))
        assert value(found) == pytest.approx(max(map(value, range(1 << len(blocks)))))


def test_pages_table(spark, field):
    deep = "<div class='a1'>" * 5000 + "<p>" + "text " * 50_000
    odd = [None, "", "no markup, just a text", "<p", "<!-- ", "<a href='", "&lt;b&gt; &#x41;&bogus;", "<br>" * 1000, deep]
    rows = [(k if k else None, None, page, "x", 3) for k, page in enumerate([*odd, *(p for p, _ in PAGES), PAGES[0][0]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int").repartition(2)
    found = {r["page_id"]: r for r in page_text.extract(pages, field).collect()}
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert found[None]["text"] == found[1]["text"] == found[3 + 1]["text"] == found[7]["text"] == ""
    assert found[2]["text"] == "no markup, just a text" and found[6]["text"] in ("", html.unescape("&lt;b&gt; &#x41;&bogus;"))
    assert found[9]["text"] == found[12]["text"] == PAGES[0][1]
    assert page_text.extract(pages.limit(0), field).count() == 0


def test_own_labelled_pages(spark):
    """A site whose articles stand in its footer, as far as its marks say."""
    page = '<p data-main="no">Nothing to see here, at all.</p><footer data-main="yes">The text, for once.</footer>'
    field = page_text.learn(spark.createDataFrame([(page,), (None,)] * 5, "html string"))
    assert page_text.main_text(page.replace("data-main", "data-x"), field) == "The text, for once."
