"""Page extraction and vector search against brute force, on small invented rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from reefcast.llm import nearest
from reefcast.llm.extraction import extract_text, main_text, minimum_cut
from reefcast.llm.nearest import top_products

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Big &amp; small</h1><p>First <b>bold</b>
 text.<br>Next<p>Second.</p><aside>See also</aside><div class="ad">Buy now</div><p>Third &lt;3</p></article>
<section id="comments"><p>A long comment by a reader, longer than the article.</p></section><form>Mail <input></form><footer>&copy; me</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Big & small\n\nFirst bold text. Next\n\nSecond.\n\nThird <3"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_pages_pass_through(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (None, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, len(r.text)) for r in extract_text(pages).collect()) == [(0, 0), (1, len(main_text(PAGE))), (1, len(main_text(PAGE)))]


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 7)
        content, other = ([rng.randint(0, 5) for _ in range(n)] for _ in range(2))
        edges = [(i, j, rng.randint(0, 3)) for i in range(n) for j in range(i) if rng.random() < 0.5]
        cost = lambda kept: sum((content if kept[i] else other)[i] for i in range(n)) + sum(w for i, j, w in edges if kept[i] != kept[j])
        assert cost(minimum_cut(content, other, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


@pytest.mark.parametrize("held, query_block", [(nearest.HELD, nearest.QUERY_BLOCK), (1, 7)])
def test_top_products(spark, monkeypatch, held, query_block):
    monkeypatch.setattr(nearest, "HELD", held)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", query_block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12)).round(2)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 12), (2000, None), (2010, [float("nan")] * 12), (2020, [None] * 12), (2030, [])]
    rows += [(3000, [1.0, 2.0]), (3001, [0.5, 0.5])]  # compared with each other only
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    want = set()
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    want.add((3000, 1, 3001, 1536 * 1024))
    assert set(map(tuple, top_products(df, df.vec_id % 10 == 0).collect())) == want
    assert top_products(df.limit(0), df.vec_id % 10 == 0).count() == 0
