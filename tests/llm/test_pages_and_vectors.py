"""Operations on web pages and vectors, on small made-up rows."""

import hashlib
import io

import numpy as np
import pytest

from comptoir.llm import vector_dedup, warc
from comptoir.llm.main_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=x>Home</a></ul></nav><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p><b>First
 one.<br>more<p>Second&nbsp;<i>o</i>ne.</p><aside>Not this</aside><form>Nor <input> this</form><ul><li>a<li>b</ul>
<div class="comments"><p>Reader says</p></div></article><div id="cookie-notice">Cookies</div><footer>&copy; x</footer></body></html>"""


def test_main_text_of_marked_articles():
    assert main_text(PAGE) == "Head & line\n\nFirst one. more\n\nSecond one.\n\na\n\nb"
    assert main_text(None) == main_text("") == main_text("<html><nav>only a menu</nav>") == ""
    assert main_text("just words") == "just words"


def test_main_text_without_marks():
    links = "".join(f"<div><a href=x>link {k}</a></div>" for k in range(9))
    body = "".join(f"<p>Paragraph {k} with enough text to count.</p>" for k in range(4))
    assert main_text(links + body + links).split("\n\n") == [f"Paragraph {k} with enough text to count." for k in range(4)]


@pytest.mark.parametrize("names", ['class="layout has-sidebar"', 'class="no-sidebar"', 'id="search-page"', 'class="widget"'])
def test_main_text_in_a_wrapper_named_like_an_aside(names):
    article = "<article><p>A first paragraph of the text.</p><div class='share'>Share</div><p>And a second one.</p></article>"
    comments = "<div class='comments'>" + "<article><p>A reader agrees.</p></article>" * 9 + "</div>"
    expected = "A first paragraph of the text.\n\nAnd a second one."
    assert main_text(f"<body><div {names}>{article}{comments}</div><div>Imprint</div></body>") == expected
    assert main_text(f"<main><h1>Head</h1><div {names}>{article}</div></main>{comments}") == "Head\n\n" + expected
    assert main_text(f"<p>A first paragraph of the text.</p><p>And a second one.</p>{comments}") == expected


@pytest.mark.parametrize("start, end", [("<div id='text'>", "</div>"), ("", ""), ("<div><div class='part'>", "</div></div>")])
def test_main_text_goes_on_after_a_list_of_links(start, end):
    links = "<ul>" + "".join(f"<li><a href=x>Source {k}</a>" for k in range(5)) + "</ul>"
    page = f"<div id='top'>Some site{links}</div>{start}<p>A long first part of it.</p>{links}<p>The rest.</p>{end}<div id='end'>{links}Imprint</div>"
    assert main_text(page).split("\n\n") == ["A long first part of it.", *(f"Source {k}" for k in range(5)), "The rest."]


def test_main_text_of_an_article_in_parts():
    between = "".join(f"<p>Between {k}</p>" for k in range(4))
    assert main_text(f"<article><p>The first part.</p></article>{between}<article>The second.</article>") == "The first part.\n\nThe second."


def test_main_text_skips_broken_marks():
    assert main_text("<p>Before <![foo[ x ]]>and after.</p><!-- never closed <p>Hidden</p>") == "Before and after."
    assert main_text("<p>a<![if !IE]>b<![endif]>c</p><!") == "abc"


def test_main_text_is_the_same_without_the_article_mark():
    body = "<nav><a>Home</a></nav><article><h1>Head</h1><p>The first paragraph.</p><p>And the second.</p></article><div><a>More</a></div>"
    assert main_text(body) == main_text(body.replace("article", "div")) == "Head\n\nThe first paragraph.\n\nAnd the second."


def test_archives_round_trip(spark, tmp_path):
    long, copied = "é" * 150_000, "<p>" + "x" * 1200
    pages = {1: long, 2: copied, 3: "", 4: None, 5: copied, 6: "short", 7: "short", 8: copied}
    rows = [(k, None if k == 3 else f"http://example.org/{k}", html, "z") for k, html in pages.items()]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), str(tmp_path / "w"))
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert set(found) == set(pages)
    for k, html in pages.items():
        payload = (html or "").encode()
        assert (found[k]["payload_bytes"], found[k]["digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[k]["type"], found[k]["refers_to"]) == (("revisit", 8) if k in (2, 5) else ("response", None))
        assert found[k]["payload"] == (None if k in (2, 5) else payload)


def test_chunk_framing():
    assert warc.unframe_chunks(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    for size in (0, 1, warc.CHUNK, 3 * warc.CHUNK + 5):
        assert warc.unframe_chunks(warc.frame_chunks(b"a" * size)) == b"a" * size


def test_empty_page_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none)).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART", 20)  # so that filters are cut into parts
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 32))
    vectors = [centres[k % 30] + draw.normal(size=32) * 0.12 for k in range(200)] + [centres[0]] * 50
    rows = [(k, [float(x) for x in v], None if k == 7 else k % 3 % 2, "c") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows += [(300 + k, v, 0, "c") for k, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.array([-k - 1 if r[2] is None else r[2] for k, r in enumerate(rows[:len(vectors)])])
    near = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    wrong = [k for k in range(len(vectors)) if found[k]["n_links"] != near[k].sum()]
    assert sum(found[k]["n_links"] for k in range(len(vectors))) >= 0.99 * near.sum() and len(wrong) <= 5
    assert all(found[k]["n_links"] <= near[k].sum() for k in range(len(vectors)))
    assert all((found[300 + k]["n_links"], found[300 + k]["component_id"], found[300 + k]["kept"]) == (0, 300 + k, True) for k in range(len(odd)))
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vector_groups_along_chains(spark):
    """Neighbours in a chain have a cosine of 0.978, the next but one 0.914."""
    draw = np.random.default_rng(8)
    rows, ids = [], draw.permutation(200).tolist()
    for chain in range(25):
        one, other = np.linalg.qr(draw.normal(size=(32, 2)))[0].T
        members = ids[8 * chain:8 * chain + 8]
        rows += [(k, (np.cos(a) * one + np.sin(a) * other).tolist(), "x", min(members)) for k, a in zip(members, np.radians(12) * np.arange(8))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, least long")
    found = {r["vec_id"]: (r["component_id"], r["kept"]) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert found == {k: (least, k == least) for k, _, _, least in rows}
