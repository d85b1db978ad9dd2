"""Main-text extraction on pages made up for the tests."""

import numpy as np
import pytest

from motorpool.llm import html_blocks


def test_slopes_match_small_changes():
    rng = np.random.default_rng(0)
    model = html_blocks.BlockLabeller(inputs=5, hidden=3, seed=1)
    model.weights = [w.astype(np.float64) for w in model.weights]
    pages = [rng.standard_normal((n, 5)) for n in (4, 2)]
    labels = [rng.integers(0, 2, len(p)).astype(float) for p in pages]

    def loss() -> float:
        p, y = np.concatenate(model.scores(pages)), np.concatenate(labels)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for weights, slopes in zip(model.weights, model.slopes(pages, labels), strict=True):
        place = tuple(rng.integers(0, n) for n in weights.shape)
        weights[place] += 1e-3
        up = loss()
        weights[place] -= 2e-3
        down = loss()
        weights[place] += 1e-3
        assert abs((up - down) / 2e-3 - slopes[place]) < 1e-4


@pytest.mark.parametrize("plain", [False, True])
def test_labels_of_unseen_pages(plain):
    kind = {"plain": True, "pages": html_blocks.PLAIN_TRAINING_PAGES} if plain else {}
    labeller, wrong, total = html_blocks.trained_labeller(**kind), 0, 0
    vectors = html_blocks.plain_vectors if plain else html_blocks.block_vectors
    for blocks, labels in html_blocks.labelled_pages(200, 1234, plain):
        if blocks:
            scores = labeller.scores([vectors(blocks)])[0]
            wrong, total = wrong + int(((scores > 0.5) != (labels > 0.5)).sum()), total + len(labels)
    assert wrong < 0.04 * total


def test_main_text_of_a_page(spark):
    html = ('<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
            '<div class="cookie notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First\n <b>bold</b>  words.'
            "<p>Second&nbsp;one, caf&eacute;.</p></article><div class=comments><p>Nice read!</p></div><footer>&copy; X</footer>")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (1, "u", html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("none", "text")
    got = sorted((r.page_id, r.url, r.text) for r in html_blocks.main_texts(pages).collect() if r.url)
    text = "A & B\n\nFirst bold words.\n\nSecond one, café."
    assert got == [(1, "u", text), (1, "u", text), (3, "u", "")]
    assert html_blocks.main_texts(pages.limit(0)).count() == 0


def test_a_page_without_telling_names_is_read_by_its_wording(spark):
    article = ["The bridge over the river", "The old bridge was built in the spring after two years of work, and it has been open since.",
               "It is one of the first of its kind, with a span of more than ninety metres between the towers."]
    html = ('<div class="k1"><div><a href="/">Home</a></div><div><a>About us</a></div><div><a>Contact</a></div></div>'
            '<div class="zq">We use cookies to improve your experience. Accept all</div>'
            f'<div class="ab"><h1>{article[0]}</h1><p>{article[1]}</p><p>{article[2]}</p></div>'
            '<div class="xy"><p>Great post, thanks! Reply</p><p>I agree. Posted by Ann 2 days ago</p></div>'
            '<div class="ft">Copyright 2020. All rights reserved. Privacy policy</div>')
    assert html_blocks.is_plain(html_blocks.page_blocks(html))
    assert not html_blocks.is_plain(html_blocks.page_blocks(f"<main>{html}</main>"))
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert html_blocks.main_texts(pages).first().text == "\n\n".join(article)


def test_malformed_and_nested_pages():
    # Markup made up for the test: unknown sections, unfinished tags and thousands of open elements.
    for odd in ("<![foo[x]]>", "<![>", "<![endif]-->", "<!>", "<!DOCTYPE", "<?x", "<!--", "</", "<a b='", "<![CDATA[x", "<!x[", "&#xfffffff;"):
        assert ((("p",), "before") in html_blocks.page_blocks(f"<p>before</p>{odd}")), odd
        assert html_blocks.page_blocks(f"{odd}><p>after</p>") or odd in ("<!--", "<a b='", "<![CDATA[x"), odd
    assert html_blocks.page_blocks("<![if x]><p>one</p><![endif]><p>two") == [(("p",), "one"), (("p",), "two")]
    deep = html_blocks.page_blocks("<div class='a b'>x" * 20_000)
    assert len(deep) == 20_000 and set(deep) == {(("div", "a", "b"), "x")}
    many = html_blocks.page_blocks("<div class='flex flex-col w-full p-4 bg-white mt-2 sm lg sidebar'>x")
    assert "sidebar" in many[0][0]
