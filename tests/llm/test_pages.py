import itertools
import time

import numpy as np
import pytest

from costflow.llm import pages


@pytest.fixture(scope="module")
def model():
    return pages.trained()


def test_labels_of_unseen_made_up_pages(model):
    right = []
    for page, labels in pages.labelled_pages(80, seed=99):
        right += [p == q for p, q in zip(model.article(pages.blocks(page)), labels, strict=True)]
    assert np.mean(right) > 0.97


def test_the_labels_are_the_best_of_all_sequences(model):
    for page, _ in pages.labelled_pages(30, seed=5):
        found = pages.blocks(page)[:9]
        one = [sum(model.weights.get(f, 0) for f in pages.around(b.path) | pages.inside(b)) for b in found]
        total = lambda y: sum(s for s, k in zip(one, y) if k) + sum(model.steps[a][b] for a, b in zip(y, y[1:]))
        best = max(itertools.product((0, 1), repeat=len(found)), key=total)
        assert np.isclose(total(model.article(found)), total(best))


PAGE = """<!DOCTYPE html><head><title>No</title><script>if (a < b) "</p>"</script><style>p{}</style></head><body><nav><ul><li><a href="/a>b">Home</a>
<li><a href="/x">News</a></ul></nav><div class="cookie-notice">We use cookies.</div><!-- <p>no</p> --><article><h1>Caf&eacute; &amp; more</h1>
<p>One <b>bold<br>line of the first paragraph that is long enough to read.<p>Two&nbsp;\n words and a <a href=x>link</a> in the second paragraph.
<div class=ad>Buy now</div><ul><li>An item of the article that explains something.</ul></article><form><label>Your mail</label><input></form>
<section class="comments"><p>A reader says something about it.</p></section><footer>&copy; 2024 Somebody</footer>"""


def test_a_page_and_odd_rows(spark, model):
    rows = [(1, PAGE, "own"), (2, None, "own"), (3, "", None), (4, "<<<>>> &", None), (5, PAGE, "own"), (6, "<nav>" * 3000, None)]
    found = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()}
    assert found[1].text == "\n\n".join([
        "Café & more", "One bold line of the first paragraph that is long enough to read.",
        "Two words and a link in the second paragraph.", "An item of the article that explains something.",
    ])
    assert found[5].text == found[1].text and found[2].text == found[3].text == found[6].text == "" and len(found) == 6
    assert pages.main_text(spark.createDataFrame([], "page_id long, html string"), model).count() == 0


# Malformed markup, made up for the test.
@pytest.mark.parametrize("part", ["<a ", "<a \"", "<a '\"", "<!", "<a \">\" ", "<a<", "<script ", "<title>", "</p", "<div>", "<div><p>x", "<!-- ", "<a b='>", "&lt"])
def test_a_megabyte_of_malformed_markup_takes_seconds(part):
    start = time.process_time()
    for page in (part * (1_000_000 // len(part)), part * (1_000_000 // len(part)) + ">", f"<p>Text.</p>{part * 100_000}'\">"):
        found = pages.blocks(page)
    assert time.process_time() - start < 20 and found[0].text.startswith("Text.")


def test_quotes_and_unclosed_tags():
    text = lambda page: [b.text for b in pages.blocks(page)]
    assert text("<p title='a>b'>One</p><p title=\"x>y>Two</p><p>Three") == ["One", "y>Two", "Three"]
    assert text("<p>a < b</p><p>c <b") == ["a < b", "c <b"] and text("<p>One</p><!-- <p>no") == ["One"]
