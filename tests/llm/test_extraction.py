"""Tests for main-text extraction. The pages defined here are synthetic, including the malformed ones."""

from __future__ import annotations

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm.extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    main_text,
    train_extraction,
)
from jobatlas.llm.html_layouts import layout_examples
from jobatlas.llm.queries import page_texts, read_table
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_pages, random_text

FIRST = random_text(1, 45)
SECOND = random_text(2, 60)
NOISE = random_text(3, 25)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A title\n{FIRST}\nMore\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + "<li><a href='/'>Some section</a></li>" * 5 + "</ul>"


@pytest.fixture(scope="module")
def weights():
    return fit_weights(layout_examples())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-9, 9), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        [0, *(sum(scores[i:j]) for i, j in combinations(range(len(scores) + 1), 2))]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{menu}</header><main><article>{story}</article></main><footer><p>{noise}</footer>",
        "<div id=cookieNotice><p>{noise}</p></div><div class='post'>{story}</div><div id=comments><p>{noise}</div>",
        "<div>{menu}</div><div><div>{story}</div><div><h3>See also</h3>{menu}</div></div><div>&copy; Some site</div>",
        "<div class=a1><p>{noise}</p><button>OK</button></div><div>{menu}</div><div class=b2>{story}</div>",
        "<table><tr><td>{menu}</td><td>{story}</td></tr></table><div><a href=/>Imprint</a> | <a href=/>Help</a></div>",
        "<body class=sidebar><div class='has-sidebar'><article>{story}</article><aside>{noise}</aside></div>",
        "<p>Skip this</p><div class=content-sidebar-wrap>{story}<div class=sidebar><p>{noise}</p></div></div>",
        "<div><div>{story}</div><div><h3>3 answers</h3><div><p>{noise}</p></div><div><p>{noise}</p></div></div></div>",
        "<form><nav>{menu}</nav><article>{story}</article></form>",
        "<article>{story}<section class=comments><article><p>{noise}</p></article></section></article>",
        "<main><article>{story}</article><section><h3>3 answers</h3><div><p>{noise}</p></div></section></main>",
    ],
)
def test_extracts_article_across_layouts(weights, layout):
    assert (
        main_text(
            layout.format(story=ARTICLE_HTML, menu=MENU_HTML, noise=NOISE), weights
        )
        == ARTICLE_TEXT
    )


def test_strips_markup_and_boilerplate_inside_article(weights):
    page = f"""<!DOCTYPE html><title>No</title><ARTICLE><header><h1>Fish &amp;\n chips&#x21;</h1></header>
        <div class="share-bar"><a href=/>Share</a></div>
        <p title="a > b">Un<b>broken</b>&nbsp; words, 1 < 2<!-- <p>no -->
        <script>var no = "</p>";</script><style>p {{}}</style><span hidden>no</span><p>{FIRST}
        <div class="ad"><div>{NOISE}</div>no</div><form><label>no</label><input></form>
        <div><a href=/>Read this too</a></div><p class=notice><b>no<h2 id=related-work>Related work</h2>
        <ul><li>one<li>see <a href=x>two</a> here</ul><p>&lt;p&gt; stays<br>as text</ARTICLE>"""
    expected = [
        "Fish & chips!",
        "Unbroken words, 1 < 2",
        FIRST,
        "Related work",
        "one",
        "see two here",
    ]
    expected += ["<p> stays", "as text"]
    assert main_text(page, weights).split("\n") == expected


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<script src='a'/>", []),
        ("<script/src=a>no no no</script>", []),
        ("<script>no </scripts> no</script type=x>", []),
        ("<iframe src=//a.example/>no no no</iframe>", []),
        ("<noframes>no no no</noframes>", []),
        ("<!-->", []),
        ("<!-- no --!>", []),
        ("<span class=ad data-link=/a/>no no no</span>", []),
        ("<ul><li class=ad><div>no<li>one two three</ul>", ["one two three"]),
        (
            "<ul><li class=ad><ul><li>no<li>no no no</ul><li>one two three</ul>",
            ["one two three"],
        ),
        (
            "<table><tr class=ad><td>no<tr><th hidden><b>no<td>one two three</table>",
            ["one two three"],
        ),
        (f"<p>is &#{'0' * 5000}65; or &#{'9' * 5000};</p>", ["is A or \ufffd"]),
    ],
    ids=lambda value: value[:40] if isinstance(value, str) else "",
)
def test_detects_end_of_unusual_markup(weights, markup, lines):
    page = f"<article><h1>A title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    assert main_text(page, weights).split("\n") == ["A title", FIRST, *lines, SECOND]


def test_weights_have_expected_signs_and_generalize_to_unseen_pages(weights):
    assert all(
        (weight > 0) == (token_type == "word") and weight
        for (token_type, *_), weight in weights.items()
    )
    held_out = list(layout_examples(900))[500:]
    assert sum(
        main_text(page, weights) == text for page, text in held_out
    ) >= 0.93 * len(held_out)


def test_training_on_labelled_pages_learns_new_layout(spark, weights):
    def make_link_page(seed):
        entries = [random_text(seed + n, 1) for n in range(4)]
        links = "".join(f"<p><a href=/>{entry}</a></p>" for entry in entries)
        return f"<div>{MENU_HTML}</div><main><h1>Links</h1>{links}</main>", "\n".join(
            ["Links", *entries]
        )

    labelled_df = make_df(
        spark,
        "html string, main_text string",
        [make_link_page(10 * seed) for seed in range(300)],
    )
    page, text = make_link_page(9000)
    assert (
        main_text(page, weights) != text
        and main_text(page, train_extraction(labelled_df)) == text
    )


def test_sample_pages(spark, large_sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.sub("</?b>", "", re.split("</?article>", page)[1])
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = collect_sorted(read_table(spark, large_sample_dir, "pages"))
    texts = [extract_article_text(page) for *_, page in rows]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted(page_texts(spark, large_sample_dir)) == expected


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("</div><p>cut off<a href='x", "cut off"),
        ("<p>seen<script>never closed", "seen"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<a x='" * 50_000, ""),
        (f"<article><p>{long_text}", long_text),
    ]
    pages_df = make_pages(spark, [(None, None, page) for page, _ in cases])
    result_df = extract_main_text(pages_df, train_extraction(pages_df))
    assert [row.text for row in result_df.collect()] == [text for _, text in cases]
