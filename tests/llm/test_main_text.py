"""Test main text extraction on unseen layouts and malformed markup."""

import random

import pytest

from tallyworks.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    estimate_token_probabilities,
    extract_article_text,
)
from tests.comparing import assert_rows
from tests.llm.samples import PAGES, generate_text

# These pages, including their user comments and malformed markup, are synthetic test data.
LAYOUTS = {
    "marked": """<html><head><title>{line}</title><script>var a = "</p>";</script></head><body>
        <header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{line}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{line}</div>{rest}
        <section id="comments"><article><p>{long}</p></article></section></article></main>
        <aside><article><p>{long}</p></article></aside><footer>{line}</footer>""",
    "named": """<body class="has-sidebar"><form><div id="header"><h1>Site</h1>{menu}</div>
        <div class="sidebar-layout"><div class="post"><h1>{title}</h1>{body}
        <form><label>{line}</label><input></form>{rest}</div>
        <div class="userComments"><p>{long}<p>{long}</div><div id="sidebar"><p>{long}</div></div>
        <div class="footer">{line}</div></form>""",
    "blog": """<div class="main-header"><h1>Site</h1>{line}</div><div class="post tag-social">
        <header class="entry-header"><h2>{title}</h2></header>{body}{rest}</div>
        <ol class="comment-list"><li>{long}<li>{long}<li>{long}</ol>""",
    "unnamed": """<div><div>{menu}</div><div>{line}</div><div><h1>{title}</h1>{body}{rest}</div>
        <div><div><b>Kim</b><p>{line}</p></div><div><b>Sam</b><p>{line}</p></div></div>
        <div>{line}</div></div>""",
    "tabular": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}{rest}<td>{line}</table>{line}""",
}


def generate_page(seed, layout):
    lengths = random.Random(seed).choices(range(1, 80), k=4)
    title, *lines = (
        " ".join(generate_text(10 * seed + n, k).split())
        for n, k in enumerate([4, *lengths])
    )
    parts = {
        "title": title,
        "body": f"<p>{lines[0]}</p>\n<p><em>{lines[1]}</em>",
        "rest": f"<p>{lines[2]}</p><ul><li>{lines[3]}</ul>",
        "menu": "<ul>" + "<li><a href='/a>b'>Link text</a>" * 8 + "</ul>",
        "line": generate_text(-seed, 14),
        "long": generate_text(-seed, 150),
    }
    return LAYOUTS[layout].format(**parts), "\n".join([title, *lines])


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = rng.choices(range(-5, 5), k=rng.randrange(12))
        bounds = range(len(scores) + 1)
        start, end = find_max_subarray(scores)
        assert sum(scores[start:end]) == max(
            sum(scores[a:b]) for a in bounds for b in bounds
        )
    assert find_max_subarray([2, -5, 2]) == (0, 1)


def test_extracts_held_out_pages_in_all_layouts(cluttered):
    training_rows = [(n, None, generate_page(n, "marked")[0]) for n in range(100)]
    probabilities = estimate_token_probabilities(
        label_by_markup(cluttered([*training_rows, (None,) * 3], PAGES))
    )
    held_out = [
        (n, layout, *generate_page(n, layout))
        for layout in LAYOUTS
        for n in range(200, 230)
    ]
    long_text = " ".join(generate_text(0, 300_000).split())
    held_out += [
        (None, None, None, ""),
        *[(1, "", "", "")] * 2,
        (2, "", long_text, long_text),
    ]
    result_df = extract_main_text(
        cluttered([row[:3] for row in held_out], PAGES), probabilities
    )
    assert_rows(result_df, [(n, url, text, len(text)) for n, url, _, text in held_out])


def test_training_labels_determine_article_boundaries(table):
    page = "<article><h1>Title here</h1><p>The story itself.</p><dl><dt>By someone</dl></article>"
    labelled_rows = [(page, page.index("<p>"), page.index("<dl>"))] * 500
    probabilities = estimate_token_probabilities(
        table("html string, article_start long, article_end long", labelled_rows)
    )
    assert extract_article_text(page, {}) == "Title here\nThe story itself.\nBy someone"
    assert extract_article_text(page, probabilities) == "The story itself."


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> A &amp;amp; b&#233;&#x1F642;\n\t&lt;c&gt; un<b>cu</b>t",
            "A &amp; bé🙂 <c> uncut",
        ),
        ("<P>one<BR/>two</p></div></p><p>&nbsp;</p><p>1 < 2</P>", "one\ntwo\n1 < 2"),
        (
            "<p>shown<span hidden>no</span> <!-- <p>no --> too<script>never closed",
            "shown too",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Only furniture</footer>", ""),
        (
            "<nav>Menu<article><h1>Title</h1><p>Nav left open</article>",
            "Title\nNav left open",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + '<a b="' * 50_000, "deep"),
    ],
    ids=[
        "references",
        "breaks",
        "hidden",
        "furniture",
        "unclosed",
        "number",
        "hostile",
    ],
)
def test_markup_edge_cases(markup, text):
    assert extract_article_text(markup, {}) == text


def test_empty_table(cluttered):
    pages_df = cluttered([], PAGES)
    assert (
        extract_main_text(
            pages_df, estimate_token_probabilities(label_by_markup(pages_df))
        ).collect()
        == []
    )
