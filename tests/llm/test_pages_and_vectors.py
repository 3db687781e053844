"""Page text and nearest neighbours on small made-up rows."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import neighbours, pages

PAGES = {
    "<html><head><title>T</title><style>p{}</style><script>x='</p>'</script></head><body><nav><a>Menu</a></nav>"
    "<div class='ad'>Buy a lot of this now, it is very good for you</div><article><h1>Head&amp;line</h1>"
    "<p><b>First  para\n graph<br><p>No.</p><aside>Side</aside><div id='comments'><p>I disagree strongly</p></div>"
    "</article><footer>&copy; us</footer></body></html>": "Head&line\nFirst para graph\nNo.",
    "<body><header>Site</header><div><p>A long paragraph of real text in a plain page.</p><p>Short.</p></div>"
    "<form>Name <input></form></body>": "A long paragraph of real text in a plain page.\nShort.",
    "just text": "just text", "": "", "<p>": "", "<!-- only a comment -->": "", "<article><p>" + "long " * 50_000: ("long " * 50_000).strip(),
    "<article><p>cut &am": "cut &am",
}


def test_main_text(spark):
    rows = [(i, html, "x") for i, html in enumerate(PAGES)] + [(None, None, "x")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert {r["_id"]: r["text"] for r in found} == {**dict(enumerate(PAGES.values())), None: ""}


@pytest.mark.parametrize("html, text", [
    ("<div class='content has-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<article class='post category-social'><p>Text</p></article>", "Text"),
    ("<article class='post social'><p>Text</p><div class='share-buttons'>Send</div></article>", "Text"),
    ("<main><div class='layout sidebar'><h1>Head</h1><article><p>Text</p></article></div></main>", "Head\nText"),
    ("<main><article><p>Text</p></article><div class='comments-area'><article><p>I disagree</p></article></div></main>",
     "Text"),
    ("<article><p>Text <span class='ad'>Buy</span> goes on</p><div class='related'><article>More</article></div></article>",
     "Text goes on"),
])
def test_marks_never_hide_an_article(html, text):
    assert pages.main_text(html) == text


@pytest.mark.parametrize("name", ["class='header'", "id='site-header'", "class='cookie-consent'", "class='user-comments'",
                                  "class='google-ads'", "id='subscribe-cta'", "role='navigation'"])
def test_marked_elements_are_left_out(name):
    other, text = f"<div {name}><p>Words that are not part of the text</p></div>", "<p>" + "Text of the page. " * 9 + "</p>"
    assert pages.main_text(f"<body>{other}<div>{text}</div></body>") == ("Text of the page. " * 9).strip()
    assert pages.main_text(f"<body><div {name}>{text}</div></body>") == ("Text of the page. " * 9).strip()
    if "header" not in name:
        assert pages.main_text(f"<article>{text}{other}</article>") == ("Text of the page. " * 9).strip()


def test_an_article_keeps_its_own_header():
    assert pages.main_text("<div class='entry-header'><h1>Head</h1></div><p>Text</p>") == "Head\nText"
    assert pages.main_text("<article><div class='header'><h1>Head</h1></div><p>Text</p></article>") == "Head\nText"


@pytest.mark.parametrize("page", ["{}", "<body>{}</body>", "<body><div><a>Home</a> <a>News</a></div><div>{}</div></body>"])
@pytest.mark.parametrize("tag", ["section", "div"])
def test_short_sections_stay_with_long_ones(page, tag):
    sections = [["x" * n for n in sizes] for sizes in ((800, 700, 900), (40, 30, 50, 45, 35))]
    html = "".join(f"<{tag}>" + "".join(f"<p>{t}</p>" for t in s) + f"</{tag}>" for s in sections)
    assert pages.main_text(page.format(html)) == "\n".join(t for s in sections for t in s)


@pytest.mark.parametrize("n, copies", [(900, 0), (900, 300), (7, 0), (1, 0), (0, 0)])
def test_nearest(spark, n, copies):
    rng = np.random.default_rng(n + copies)
    vectors = rng.normal(size=(n, 16)).astype(np.float32)
    if copies:
        vectors[::3] = vectors[0]
    odd = [(10_000, None), (10_020, [0.0] * 16), (10_040, [float("nan")] * 16), (10_060, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(df, F.col("id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = total = 0
    exact = vectors.astype(float)
    for q in range(0, n, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:20]
        got = found.get(q, [])
        assert [r for r, _, _ in got] == list(range(1, len(best) + 1))
        assert all(s == pytest.approx(scores[i]) for _, i, s in got)
        assert got == sorted(got, key=lambda x: (-x[2], x[1]))
        hits += len({i for _, i, _ in got} & set(best))
        total += len(best)
    assert hits >= 0.9 * total and set(found) <= set(range(0, n, 20))


def test_small_leaves_give_whole_answers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(40), 10, axis=0) + rng.normal(scale=1e-3, size=(400, 40))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("id") % 20 == 0, k=20, recall=0.1).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: 20 for i in range(0, 400, 20)}


def test_many_queries_of_many_leaves_are_answered_in_bounded_memory():
    rng = np.random.default_rng(3)
    vectors, leaves = rng.normal(size=(8192, 64)), rng.integers(0, 32, 8192).astype(np.int32)
    visits = [rng.permutation(32)[:8].astype(np.int32) for _ in vectors]
    tracemalloc.start()
    query, row, score = neighbours._best(vectors, vectors, np.arange(8192), 21, leaves, visits)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    for q in (0, 5000, 8191):  # on both sides of a cut between queries
        rows = np.flatnonzero(np.isin(leaves, visits[q]))
        best = rows[np.argsort(-(vectors[rows] @ vectors[q]))][:21]
        assert list(row[query == q]) == list(best)
