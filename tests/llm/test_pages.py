"""Page extraction: exact marginals, held-out pages in many layouts, and odd markup."""

import itertools
import time

import numpy as np
import pytest

from tillhouse.llm import pages

PAGE = """<!DOCTYPE html><title>t</title><script>var a="</p>";</script><nav><a href=/>Home</a></nav>
<article><h1>On  tea &amp; milk</h1><p><b>First<br>part.<p>Second <i>pa</i>rt &#233;.</p><div class="ad">Buy now</div>
<form><p>Sign up</p></form></article><section id="comments"><p>I liked this text a lot.</p></section><footer>&copy; me</footer>"""


def test_marginals_equal_all_labellings():
    model = pages.train()
    for page in pages.labelled_pages(60, 5):
        nodes = pages.parse(page)[:9]
        own = [sum(model.weights.get(f, 0) for f in n.features) for n in nodes]
        mass = np.zeros((len(nodes), 2))
        for labels in itertools.product((0, 1), repeat=len(nodes)):
            p = np.exp(sum(s for s, y in zip(own, labels) if y)) * np.prod([model.follow[labels[n.parent]][y] for n, y in zip(nodes[1:], labels[1:])])
            mass[range(len(nodes)), labels] += p
        assert pages.marginals(model, [nodes])[0] == pytest.approx((mass[:, 1] / mass.sum(1)).tolist())


def test_held_out_layouts():
    model, right, whole, size = pages.train(), 0, 0, 0
    for page in pages.labelled_pages(300, 77):
        nodes = pages.parse(page)
        hits = [((p >= 0.5) == n.label, n.size) for n, p in zip(nodes, pages.marginals(model, [nodes])[0]) if n.text is not None]
        right, size = right + sum(s for ok, s in hits if ok), size + sum(s for _, s in hits)
        whole += all(ok for ok, _ in hits)
    assert right / size > 0.95 and whole / 300 > 0.85


def texts(page):
    return " | ".join(n.text for n in pages.parse(page) if n.text is not None)


def test_broken_markup_loses_no_text_and_leaks_none():
    assert texts('<p title="abc>one text</p><p class="x">two</p>') == "one text | two"
    assert texts("""<p title='a > b' id="c">one</p><p title="it's">two</p>""") == "one | two"
    assert texts('<p>one<svg viewBox="0 0 1 1"/> two<svg><text>no</text></svg> three <svg> four') == "one two three four"
    assert texts("<p>one<select><option>a</select> two<noscript>three <!-- no > no --> four <!-- no") == "one twothree four"
    assert texts("<p>one</p><script>var a = '<p>';</script><p>two<style>p {}") == "one | two"
    assert texts("a < b <!doctype html><?php no ?>c <b class=x") == "a < b c"


def test_scanning_takes_linear_time():
    for part in ("<" + "a" * 40, "<a ", "<svg>", '<a b="', "<a b='>' ", "<!-", '"<i x=">" ', "<noscript>x", "</"):
        begin = time.process_time()
        pages.parse(part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 5, part


def test_text_and_odd_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<"), (5, "u", "<div>" * 20000), (6, "u", "<article><p>" + "word " * 200000), (None, "u", "</p></b>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = {r.page_id: r for r in pages.extract_pages(df).collect()}
    assert got[1].text == "On tea & milk\nFirst part.\nSecond part é." and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == got[5].text == "" and got[6].n_chars == 999999
    assert len(got) == 7 and pages.extract_pages(df.limit(0)).count() == 0
