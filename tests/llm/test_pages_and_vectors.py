"""Page extraction on small pages, and vector links against brute force."""

from __future__ import annotations

import time

import numpy as np
import pytest

from lexicount.llm import lattice
from lexicount.llm.extraction import extract_pages, main_text

ARTICLE = "<h1>Head</h1><p>First  &amp; longer\nparagraph of the text, with <b>bo</b>ld.</p><p>Short.<p>Last one <a href='#'>linked</a> here"


def test_article_between_page_furniture():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><div class='cookie-notice'>We use cookies on this page</div>"
        "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul><nav>Menu</nav><form>Search <input></form>"
        f"<article>{ARTICLE}<div class=\"ad\">Buy this now, it is very cheap today</div><p>After.</p></article>"
        "<section id=comments><p>A reader's long comment about the text above</p></section><footer>Imprint</footer></body></html>"
    )
    assert main_text(page) == "Head\nFirst & longer paragraph of the text, with bold.\nShort.\nLast one linked here\nAfter."


LONG = "A paragraph that is long enough to be the text of this page, with a few more words."


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "overflow-hidden"])
def test_layout_names_do_not_hide_the_text(name):
    assert main_text(f"<body><div class='{name}'><p>{LONG}</p></div></body>") == LONG
    page = f"<article><div class='entry-header'><h1>Head</h1></div><div class={name}><p>{LONG}</p><h2 id='related-work'>Related</h2><p>End.</p></div></article>"
    assert main_text(page) == f"Head\n{LONG}\nRelated\nEnd."


REMARK = "A reader's long remark on the text above, which goes on and on with a great many words about it. " * 4


@pytest.mark.parametrize(
    "page",
    [
        f"<article><p>{LONG}</p></article><article class='comment'><p>{REMARK}</p></article>",
        f"<article class='post comments-open'><p>{LONG}</p><article class='comment'><p>{REMARK}</p></article></article>",
        f"<article><p>{LONG}</p></article><section id=comments><article><p>{REMARK}</p></article></section>",
        f"<div class=post><p>{LONG}</p></div><div class='comments'><p>{REMARK}</p><p>{REMARK}</p></div>",
        f"<div class=widget><p>{LONG}</p><div class='comments'><p>{REMARK}</p></div></div>",
    ],
)
def test_reader_comments_are_left_out(page):
    assert main_text(page) == LONG


@pytest.mark.parametrize("level", ["<div class='widget'>", "<div class='widget'>x", "<div class='comment'>x", "<ul><li>x", "<p><table><div>"])
def test_time_grows_with_the_depth_of_nested_elements(level):
    def seconds(depth):
        start = time.process_time()
        main_text(level * depth + LONG * 9)
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 10 * seconds(2000) + 0.5


def test_no_pages(spark):
    schema = "page_id bigint, url string, html string, text int"
    assert extract_pages(spark.createDataFrame([], schema)).collect() == []


def test_linked_lines_of_an_article_stay():
    items = "".join(f"<li><a href=/{i}>Item {i}</a></li>" for i in range(6))
    inner = f"<h2><a href=/>Title</a></h2><p>{LONG}</p><ul>{items}</ul><p>End.</p>"
    lines = ["Title", LONG, *(f"Item {i}" for i in range(6))]
    assert main_text(f"<body><article>{inner}</article></body>") == "\n".join([*lines, "End."])
    assert main_text(f"<body><div>{inner}<p>{LONG}</p></div></body>") == "\n".join([*lines, "End.", LONG])


def test_elements_without_end_tags_keep_the_text_after_them():
    assert main_text(f"<html><head><title>T</title><meta name=a><body><p>{LONG}") == LONG
    assert main_text(f"<body><p class='notice'>Note<p>{LONG}</body>") == LONG
    assert main_text(f"<body><ul><li class='menu'>Menu<li>{LONG}</ul><p>{LONG}") == f"{LONG}\n{LONG}"
    assert main_text(f"<body><ul><li class='menu'>Menu</ul><p>{LONG}") == LONG


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<nav>only a menu</nav>"), (4, "u", f"<body><article>{ARTICLE}</p><a hre"), (5, "u", "plain")]
    rows = {r.page_id: r for r in extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [rows[i].text for i in (1, 2, 3, 5)] == ["", "", "", "plain"]
    assert rows[4].text.endswith("Last one linked here") and rows[4].n_chars == len(rows[4].text)


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).standard_normal((200, 8)) * 2
    near = lattice.nearest_points(x)
    assert (near.sum(axis=1) % 2 == 0).all() and (np.abs(x - near) ** 2).sum(axis=1).max() <= 1 + 1e-9


@pytest.mark.parametrize("block", [2048, 12])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    draw = np.random.default_rng(6)
    centers = draw.standard_normal((8, 32))
    vectors = [(centers[i % 8] + 0.08 * draw.standard_normal(32)).tolist() for i in range(90)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows = [(i, v, "label") for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, id string")).collect()}
    unit = np.array(vectors[:92], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(96)] == [*near.sum(axis=1), 0, 0, 0, 0]
    assert [got[i].component_id for i in range(96)] == [*lattice.first_reachable(near), 92, 93, 94, 95]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_near_pairs_are_found_beside_unrelated_vectors_of_their_buckets(spark, monkeypatch):
    """All vectors share every bucket, and the lowest id is unrelated to the near pair."""
    monkeypatch.setattr(lattice, "lattice_keys", lambda unit: np.zeros((len(unit), 2), np.int64) + np.arange(2))
    vectors = [*np.eye(4)[:3].tolist(), [0.0, 0.0, 1.0, 0.4]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(table).collect()}
    assert got == {0: (0, 0), 1: (0, 1), 2: (1, 2), 3: (1, 2)}


def pairs_at(cosine, n, width=64):
    """``n`` unrelated pairs of unit vectors, each pair at the given cosine; partners are ``n`` rows apart."""
    draw = np.random.default_rng(12)
    a, b = draw.standard_normal((2, n, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * b])


def test_isolated_pairs_just_above_the_limit_are_found(spark):
    vectors = pairs_at(0.901, 1000)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(table).collect()}
    assert sum(got[i + 1000] == (1, i) and got[i] == (1, i) for i in range(1000)) >= 990


def test_similar_vectors_without_links_are_not_compared_as_one_family(spark):
    """All vectors share a direction, so their cosines are near 0.65 and none reaches 0.9."""
    draw = np.random.default_rng(13)
    vectors = draw.standard_normal((1500, 64)) + 1.36
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, 0)
    assert 0.6 < cosines.mean() < 0.7 and cosines.max() < 0.88
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "id bigint, vector array<double>")
    assert lattice.candidate_families(table, 0.9).count() == 0
