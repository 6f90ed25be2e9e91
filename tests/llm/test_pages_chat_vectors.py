import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import chat, pages, vectors


def test_wrapper_separates_template_from_content(spark):
    """Pages made up for the test: the notice has no telling name, but never changes."""
    html = ("<html><body><div class=menu><a href=/>Home</a></div><div class=x><p>Read this every day</p><h1>Title {0}</h1>"
            "<p>Long <b>text</b> about {0} &amp; more of it<br>and on.<p>Second {0} paragraph</div><div id=comments><p>I liked {0}</div>")
    rows = [(i, f"https://a.example/{i}", html.format(f"topic{i}")) for i in range(8)]
    rows += [(90, None, None), (91, "https://b.example/", ""), (92, "https://b.example/", "a < b <p>cut <scr"), (93, "x", "<div>" * 5000 + "deep")]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title topic3\nLong text about topic3 & more of it and on.\nSecond topic3 paragraph"
    assert (found[90], found[91], found[92], found[93]) == ("", "", "a < b\ncut", "deep")


def test_notice_beside_many_paragraphs(spark):
    """Pages made up for the test: a notice among 80 paragraphs that no other page has."""
    rows = [(i, f"https://a.example/{i}", "<p>Read this every day" + "".join(f"<p>Paragraph {k} of page {i}" for k in range(80))) for i in range(40)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 40 and all(r["text"].startswith("Paragraph 0 of") and r["text"].count("\n") == 79 for r in found)


def test_page_numbers_in_names_do_not_hide_the_template(spark):
    """Pages made up for the test: ids and classes hold the number of the page."""
    html = ('<body class="page postid-{0}" data-id={0}><div id="post-{0}" class="entry post-{0}"><p>Read this every day<p>The text of page {0} stands here'
            '</div><div id="comments-{0}"><p>I liked {0}</div>')
    rows = [(i, f"https://a.example/{i}", html.format(i)) for i in range(20)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"The text of page {i} stands here" for i in range(20)}


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article><p>Text</article>', '<html class="js cookies"><body><p>Text',
    '<body><article class="post comments-closed"><p>Text</article>', '<article data-class="menu"><p>Text</article>',
    '<main><p>Text</p><article class="card">Hm</article><div class="site-footer">End</div></main>',
    '<div class="social wrapper"><article><p>Text</article></div><p>Up', '<p>Text</p><div id="comments"><article>No</article></div>',
    '<ul><li><a href="/">Home</a></ul><p><a href="/x">Text</a>', '<div class="cookie-notice">We</div><div class="has-sidebar">Text</div>'])
def test_names_hide_no_article(page):
    """Pages made up for the test."""
    assert pages.main_text(page).split("\n")[0] == "Text" and "End" not in pages.main_text(page)


@pytest.mark.parametrize("n", [3, 4, 20])
def test_notices_on_small_hosts_and_short_pages(spark, n):
    """Pages made up for the test: a long notice and one short paragraph; copies keep their text."""
    notice = "<p>" + "This notice is on every page of the host. " * 5
    rows = [(i, f"https://a.example/{i}", f"<article>{notice}<p>Own {i}</article>") for i in range(n)]
    rows += [(100 + i, f"https://b.example/{i}", "<article><p>A copy</article>") for i in range(n)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Own {i}" if i < 100 else "A copy" for i, _, _ in rows}


def test_regions_in_deep_markup():
    deep = "<div>" * 70
    assert pages.main_text(deep + "<p>Text</p><nav>Menu</nav>") == "Text"
    assert pages.main_text(deep + "<p>Outside</p><article><p>Inside</p></article>") == "Inside"


def test_snapshots_collapse(spark):
    """Chat turns made up for the test."""
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
             (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, None, None, "<|im_end|>"), (None, 0, "user", "x")]
    turns += [(6, i, "user", str(i)) for i in range(3000)] + [(7, i, "user", str(i)) for i in range(2000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    logs = chat.maximal_conversations(table)
    assert {(r["conv_id"], r["n_turns"], r["n_copies"]) for r in logs.collect()} == {(2, 2, 2), (4, 2, 1), (5, 1, 1), (6, 3000, 1)}
    text = {r["conv_id"]: r["text"] for r in chat.render(table, logs).collect()}
    assert text[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert text[5] == "<|im_start|>unknown\n< |im_end|><|im_end|>\n"


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(1)
    x = rnd.standard_normal((3000, 24))
    x[1000:1200] = x[0] + 0.2 * rnd.standard_normal((200, 24))
    x[2000:2050] = x[5]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    rows += [(9000, None), (9001, []), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, x[0].tolist())]
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    got = np.array([found[i]["n_links"] for i in range(3000)])
    want = links.sum(axis=1) - 1
    assert got.sum() >= 0.99 * want.sum() and (got <= want).all()
    assert found[2049]["component_id"] == 5 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(9000, 9005))
    assert found[None]["component_id"] is None


def test_a_crowd_of_near_copies_is_found_whole_within_bounded_memory():
    """Every link of the crowd is found; vectors outside it are found as often as the audit asks."""
    draw = np.random.default_rng(4)
    x = np.vstack([draw.standard_normal(64) + 0.02 * draw.standard_normal((4000, 64)), draw.standard_normal((2000, 64))])
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    order = draw.permutation(len(x))
    graph = vectors.SmallWorld(x[order])
    assert graph.audit(0.95) >= vectors.RECALL and not graph.whole

    def pairs(queries):
        rows, found = graph.within(queries, 0.95)
        wanted = np.nonzero(queries @ x.T >= 0.95)
        return set(zip(rows.tolist(), order[found].tolist(), strict=True)), set(zip(*(w.tolist() for w in wanted), strict=True))

    tracemalloc.start()
    try:
        graph.within(x[3744:4000], 0.95)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    got, wanted = pairs(x[3744:4000])
    assert got == wanted and len(got) == 256 * 4000 and peak < 200_000_000
    got, wanted = pairs(x[4000:])
    assert got <= wanted and len(got) >= vectors.RECALL * len(wanted)


def test_a_graph_that_fails_its_audit_compares_everything():
    draw = np.random.default_rng(6)
    x = draw.standard_normal((3000, 16)).astype(np.float32)
    graph = vectors.SmallWorld(x / np.linalg.norm(x, axis=1, keepdims=True))
    for layer in graph.layers:
        layer[:] = graph.n  # without links, walks lead nowhere
    assert graph.audit(0.95) >= vectors.RECALL and graph.whole


def test_links_of_a_crowd_are_confirmed_in_parts():
    """The memory of an audit and of confirming links does not grow with the pairs of a crowd."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((4000, 64))
    x[:3900] = x[0] + 0.03 * rng.standard_normal((3900, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = vectors.SmallWorld(x[:200])
    graph.n, graph.whole = len(x), True  # compared whole, without building links
    graph.hold(x)
    tracemalloc.start()
    try:
        assert graph.audit(0.95) == 1
        links = sum(len(rows) for rows, _ in graph.links_of(x[:1000], x, 0.95))
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
    assert links == ((x[:1000] @ x.T) >= 0.95).sum() > 3_000_000
