"""Test main-text extraction: min-cut optimality, HTML parsing and article recovery across page layouts."""

import random
from html import escape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_article_text,
    train_block_weights,
)
from postlens.llm.html_blocks import parse_page
from postlens.llm.min_cut import minimum_cut
from tests.llm.support import random_prose, random_words, values
from tests.support import make_df

LAYOUTS = {
    "landmarks": """<header><h1>Site</h1>{menu}</header><div role="dialog"><p>{other}</p></div><main><article>
        <header><h1>{title}</h1><p class="byline">By A. Writer</p></header>{first}<aside><p>{other}</p></aside>{rest}
        <footer>{other}</footer></article><section id="comments"><h2>Replies</h2><article><p>{long}</p></article>
        <article><p>{long}</p></article></section></main><form><label>{other}</label></form><footer>{other}</footer>""",
    "class_names": """<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="cookie-bar">{other}</div>
        <div class="post tag-social"><h1>{title}</h1>{first}<div class="ad-slot">{other}</div>{rest}</div>
        <div class="sidebar"><p>{long}</p></div><div class="comment-list"><div><p>{long}</p><p>{long}</p></div></div>
        <div class="site_footer"><p>{other}</p></div></div>""",
    "no_hints": """<div class="k1">{menu}</div><div class="k2"><p>{other}</p></div><div class="k3"><div class="k4">
        <h1>{title}</h1><div class="k5">{first}{rest}</div></div><div class="k6"><h3>More</h3>{menu}<p>{other}</p></div>
        </div><div class="k7"><div class="k8"><b>ann</b><p>{other}</p></div>
        <div class="k8"><b>bo</b><p>{other}</p></div></div><div class="k9">{other}</div>""",
    "insets": """<div class="k1"><h1><a href="/">Site</a></h1>{menu}</div><div class="k2"><div class="post-header">
        <h1>{title}</h1></div>{first}<div class="k3">{other}</div><div>{rest}</div><div class="k4"><h3>3 replies</h3>
        <div><b>ann</b><p>{other}</p></div><div><b>bo</b><p>{other}</p></div></div></div>""",
    "unlike_parts": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1><div class="k3">{first}</div>
        <div class="k4">{other}</div><div class="k5">{rest}</div></div><div class="k6"><p>{other}</p></div>""",
    "listed_comments": """<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><h3>Replies</h3><ul>
        <li><b>ann</b><p>{other}<li><b>bo</b><p>{other}<li><b>cy</b><p>{other}</ul></div></div>""",
    "divs_only": """<div>{menu}</div><div><div><h2>{title}</h2>{divs}</div><div><div>{other}</div>{menu}</div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{broken}<td><p>{other}<tr><td colspan=3>{other}</table>""",
    "page_in_a_form": """<form id="all"><div class="menu">{menu}</div>
        <div><h1>{title}</h1>{first}{rest}</div></form>""",
    "split_body": """<nav>{menu}</nav><div><h1>{title}</h1><div class="txt">{first}</div>
        <div class="promo">{other}</div><div class="txt">{rest}</div></div><div><p>{other}</p></div>""",
    "announced_comments": """<nav>{menu}</nav><main><h1>{title}</h1>{first}<h3>Related articles</h3>{menu}{rest}
        <h2>Comments (2)</h2><ol><li><b>ann</b><p>{long}<li><b>bo</b><p>{long}</ol></main>""",
    "thread_in_the_article": """<nav>{menu}</nav><article><h1>{title}</h1>{first}{rest}<section><h2>Voices</h2>
        <div class="k1"><div>ann, 3 days ago</div><p>{long}</p></div>
        <div class="k1"><div>bo, today</div><p>{long}</p></div></section></article>""",
    "wrapped_paragraphs": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1>{wrapped}</div>
        <div class="k3"><p>{other}</p></div>""",
}
MALFORMED_HTML_FRAGMENTS = "<p>,</p>,<div>,</div>,<a href=x>,</a>,<h1>,<td>,<li>,<nav>,<main>,<svg>,<!--,<b x=',&,Some text.".split(
    ","
)


def make_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title = " ".join(random_words(rng, 5))
    lines = random_prose(rng, rng.randint(4, 9)).split("\n")
    lines.insert(2, "Yes & no.")
    parts = {
        "title": title,
        "first": "".join(f"<p>{escape(line)}</p>" for line in lines[:3]),
        "rest": "".join(
            "<p><a href='/x'>{}</a>\n  {}".format(*line.split(" ", 1))
            for line in lines[3:]
        ),
        "divs": "".join(f"<div>{escape(line)}</div>" for line in lines),
        "wrapped": "".join(
            f"<div class=k8><div class=k9><p>{escape(line)}</p></div></div>"
            for line in lines
        ),
        "broken": "<br><br>".join(map(escape, lines)),
        "menu": "<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in random_words(rng, 6))
        + "</ul>",
        "other": random_prose(rng, 1),
        "long": random_prose(rng, 8),
    }
    html = f"<!doctype html><html><head><title>{title} | Site</title></head><body>{LAYOUTS[layout].format(**parts)}"
    return html, "\n".join([title, *lines])


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_minimum_cut_matches_brute_force(data):
    node_scores = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    node_ids = st.integers(0, len(node_scores) - 1)
    edges = [
        edge
        for edge in data.draw(
            st.lists(st.tuples(node_ids, node_ids, st.integers(0, 6)))
        )
        if edge[0] != edge[1]
    ]

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert compute_cost(minimum_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=len(node_scores)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(25):
        html, article = make_page(layout, seed)
        assert extract_article_text(html) == article


def test_keeps_article_section_titled_comments():
    lines = [
        "A guide",
        "This sentence opens the guide.",
        "Comments",
        "A comment starts with a hash mark.",
    ]
    assert extract_article_text(
        "<article><h1>{}</h1><p>{}<h2>{}</h2><p>{}</article>".format(*lines)
    ) == "\n".join(lines)


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    line = "A sentence that is long enough to be part of the article, and more."
    html = f"<div><p>{line}</p><p>We bake cookies</p><p>{line}</p></div>"
    assert extract_article_text(html, smoothness=0) == f"{line}\n{line}"
    assert extract_article_text(html) == f"{line}\nWe bake cookies\n{line}"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp; &bogus;",
            ["a&b <i> ééé &amp; &bogus;"],
        ),
        ("<p> a \n\t b&nbsp;c </p><p> </p>", ["a b c"]),
        ("<p>un<b>bro</b>ken<br>next", ["unbroken", "next"]),
        (
            "<script>x='</p><p>no'</SCRIPT >a<style>p{}</style><!-- <p>no --><noscript>no</noscript>b",
            ["ab"],
        ),
        ("<p title='a>b' x=\"c>d\">1 < 2 <3", ["1 < 2 <3"]),
        (
            "<p>a<span hidden>no</span><i style='display: none'>no</i><button>no</button><svg><text>no</svg>b",
            ["ab"],
        ),
        ("</div></p><li>a<li>b</b><h1>c<h2>d", ["a", "b", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_parse_page_matches_browser_behavior(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert isinstance(extract_article_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    long_article = "\n".join(f"Line {i}." for i in range(20_000))
    cases = [
        (None, ""),
        ("", ""),
        (
            "<nav><a href=/>Home</a></nav><article></article><footer>Only a footer is here.</footer>",
            "",
        ),
        ("Plain text without markup.", "Plain text without markup."),
        ("<div>" * 20_000 + "Deep down.", "Deep down."),
        (
            "<div class=box>" * 20_000 + "<h1>Title</h1><p>Deep down.",
            "Title\nDeep down.",
        ),
        ("<article><p>" + long_article.replace("\n", "<p>"), long_article),
    ]
    pages = make_df(
        spark,
        [(page_id, None, html) for page_id, (html, _) in enumerate(cases)],
        "page_id int, url string, html string",
    )
    assert values(extract_main_text(pages), "text", "page_id") == [
        text for _, text in cases
    ]


def test_training_adapts_classifier_to_labelled_pages(spark):
    pages = [make_page(layout, seed) for layout in LAYOUTS for seed in range(12)]
    without_headlines = [(html, article.partition("\n")[2]) for html, article in pages]
    weights = train_block_weights(
        make_df(
            spark, [*without_headlines[::2], (None, None)], "html string, text string"
        )
    )
    held_out = without_headlines[1::2]
    assert sum(
        extract_article_text(html, weights) == text for html, text in held_out
    ) >= 0.9 * len(held_out)
    assert (
        train_block_weights(make_df(spark, [], "html string, text string"))
        == PRIOR_WEIGHTS
    )
