"""Tests that main-text extraction recovers the exact article text from synthetic sites."""

import random
import re
from collections import Counter, defaultdict
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliofleet.llm import markup
from heliofleet.llm.html_extraction import (
    Template,
    extract_main_text,
    select_main_blocks,
)
from heliofleet.llm.markup import END, START, ParsedPage
from heliofleet.llm.templates import iter_class_instances, infer_templates
from heliofleet.toolkit import joins
from tests.llm.corpus import collect_dicts, prose, with_conflicting_columns
from tests.support import table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Layouts with semantic tags or class names, so the article can be extracted from a single page.
NAMED_LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{advert}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{teaser}</aside><div class="ad-slot">{advert}</div><section id=comments>{comments}
        </section></article></main><form><label>Mail</label><input><p>Sign up</form><footer>{teaser}</footer>""",
    "classes": """<form><div class="page with-sidebar"><div id="top-menu">{menu}</div><div class="content-sidebar-wrap">
        <h1>{title}</h1><div class="entry post-{number}">{body}</div><div class=sidebar><p>{teaser}</div></div>
        <div class="comment-list">{comments}</div><div class='cookie notice'>{advert}</div></div></form>""",
}
# Layouts whose boilerplate can only be detected by comparing pages from the same host.
ANONYMOUS_LAYOUTS = {
    "opaque": """<div class=a>{menu}</div><div class=b><p>{constant}</div><div class=c><h1>{title}</h1>{body}
        <div class=d>{advert}</div><p>Thanks for reading.</p><div class=e>{comments}</div></div>
        <div class=f><p>{teaser}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{constant}<p>{teaser}</table>
        <div>{comments}</div>""",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{constant}</div>",
}


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)

    def random_line(n_words: int) -> str:
        return " ".join(prose(rng.getrandbits(32), n_words).split())

    title = random_line(5)
    paragraphs = [f"{random_line(30)} <é> & co" for _ in range(rng.randint(1, 6))]
    html = layout.format(
        number=seed,
        title=title,
        body="".join(
            f"<p>{escape(paragraph).replace(' ', ' \n ', 1)}</p>"
            for paragraph in paragraphs
        ),
        menu="<ul>"
        + "".join(
            f'<li><a href="/{i}">{random_line(2)}</a>' for i in range(rng.randint(3, 6))
        )
        + "</ul>",
        comments="".join(
            f"<div class=k><div>{random_line(1)}</div><p>{random_line(35)}</div>"
            for _ in range(seed % 5)
        ),
        advert=prose(seed % 2, 12),
        constant=prose(0, 400),
        teaser=random_line(9),
    )
    return f"<html><head><title>{title} | Site</title></head><body>{html}", "\n\n".join(
        [title, *paragraphs]
    )


def extract_without_template(html: str) -> list[str]:
    return [
        block.text for block in select_main_blocks(ParsedPage(html), Template.of([]))
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("just  text", ["just text"]),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no</p> --><P>a&amp;lt;&#233;&nbsp;b',
            ["a&lt;é b"],
        ),
        (
            '<p><b>un<i title="a > b">closed<br>line<p>1 < 2<hr>rest',
            ["unclosed line", "1 < 2", "rest"],
        ),
        (
            "<p>a <span class=ad><span>buy</span> it</span>b<button>go</button><p hidden>c<p>d",
            ["a b", "d"],
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><blockquote><p>d</blockquote><table><tr><td>e<td>f</table>",
            list("abcdef"),
        ),
        (
            '<article><p><a href="/">only a link</a><p>text<ul><li><a href="/">next</a></ul>',
            ["only a link", "text"],
        ),
        (
            "<nav><p>menu</nav><article></article><footer>a long line of small print</footer>",
            [],
        ),
        (
            "<div><p>note</div><div><article><p>a <span class=comment># b</span></article></div>",
            ["a # b"],
        ),
        ("<p>cut <a href='", ["cut"]),
    ],
)
def test_parses_markup_like_a_browser(html, blocks):
    assert extract_without_template(html) == blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            '< > </ div p li td a svg span form h1 article hidden <!-- <script> " = / x'.split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    tags = "".join(
        f"<{fragment}>{i}" if i % 3 else f"</{fragment}>"
        for i, fragment in enumerate(fragments)
    )
    assert all(
        text == text.strip() != ""
        for html in ("".join(fragments), tags)
        for text in extract_without_template(html)
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<a ", '<a b="', "<!--", "<script ", "</div>", "<p hidden>", "<<"],
)
def test_parses_long_malformed_pages_in_linear_time(unit):
    assert extract_without_template("<p>start</p>" + unit * 30_000)


def test_detects_interleaved_and_reordered_classes():
    token_to_class = {1: 10, 2: 10, 3: 20, 4: 20}
    nested, reordered, interleaved = (
        list(
            iter_class_instances(
                sequence, token_to_class, Counter(token_to_class.values())
            )
        )
        for sequence in ([1, 3, 9, 4, 3, 4, 2], [1, 4, 3, 2], [1, 3, 2, 4])
    )
    assert [(class_id, parent) for class_id, parent, _ in nested] == [
        (20, 10),
        (20, 10),
        (10, None),
    ]
    assert nested[0] == nested[1] != reordered[0] and interleaved[0] == (20, 10, None)


def test_template_nests_repeated_and_optional_classes_under_root(spark):
    def make_page(page_id: int) -> str:
        items = "".join(
            f"<li><p>Item<div>{page_id}.{item}</div>" for item in range(page_id % 3 + 1)
        )
        return f"<h1>Shop</h1><ul>{items}</ul>" + "<div>Sale</div>" * (page_id % 2)

    rows = collect_dicts(
        infer_templates(
            table(
                spark,
                "host string, html string",
                [("a", make_page(n)) for n in range(8)],
            )
        )
    )
    (root,) = {row["class_id"] for row in rows if row["parent_class"] is None}
    class_sizes = Counter(
        (row["class_id"], row["parent_class"], row["pages"], row["most"])
        for row in rows
    )
    assert {(*key[1:], size) for key, size in class_sizes.items()} == {
        (None, 8, 1, 4),
        (root, 8, 3, 4),
        (root, 4, 1, 2),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_extracts_exact_article_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (
            f"https://{name.upper() if seed % 2 else name}.example:80/{seed}",
            *make_site_page(layout, seed),
        )
        for name, layout in (NAMED_LAYOUTS | ANONYMOUS_LAYOUTS).items()
        for seed in range(15)
    ]
    cases += [
        (url, *make_site_page(layout, 3))
        for layout in NAMED_LAYOUTS.values()
        for url in (None, "", "http://few.example")
    ]
    cases += [
        ("http://copies.example/", *make_site_page(NAMED_LAYOUTS["semantic"], 1))
    ] * 6
    cases += [
        ("http://semantic.example/", html, "") for html in (None, "", "<nav>menu</nav>")
    ]
    html_with_quote, article = make_site_page(
        ANONYMOUS_LAYOUTS["bare"].replace(
            "{body}", "{body}<blockquote>Quote</blockquote>"
        ),
        20,
    )
    cases += [("http://bare.example/again", html_with_quote, f"{article}\n\nQuote")] * 4
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    cases += [
        (
            "http://semantic.example/",
            "<main><article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        )
    ]
    rows = [
        *[(i, *case) for i, case in enumerate(cases)],
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, [row[:3] for row in rows]))
    )
    expected = Counter((page_id, url, text) for page_id, url, _, text in rows)
    assert (
        list(
            Counter(tuple(row.values()) for row in collect_dicts(result_df)) - expected
        )
        == []
    )
    assert result_df.count() == len(rows)


# Multi-section articles. Each {} is replaced with a new paragraph, and every h2 and th is part of the expected text.
COMPOSED_LAYOUTS = [
    """<article><h1>{}</h1><p>{}<p>{}<section id="social-impact"><p>{}</section><h2 id="market-share">Market</h2><p>{}
        <div class="related-work"><p>{}</div><div class="social-share"><p>[]</div></article>""",
    """<main><h1>{}</h1><div class=lead><p>{}</div><div class=body><p>{}<p>{}</div>
        <div class=conclusion><p>{}</div></main>""",
    "<div class=x><h1>{}</h1><div class=a><p>{}</div><div class=b><p>{}<p>{}</div><div class=c><p>{}</div></div><p>[]",
    """<article><h1>{}</h1><p>{}<p>{}<p>{}<h2>Ingredients</h2><ul><li>{}<li>{}</ul><section class=steps><header>
        <h2>Method</h2></header><ol><li>{}<li>{}</ol></section><table><tr><th>Tip<tr><td>{}</table>
        <div><h3>Your opinion</h3><form><p>[]</form></div><h3>More</h3></article>""",
]


def make_composed_page(layout: str, seed: int) -> tuple[str, str]:
    texts = (" ".join(prose(100 * seed + i, 25).split()) for i in range(100))
    html = re.sub("{}", lambda _: f"<b>{next(texts)}</b>", layout).replace(
        "[]", next(texts)
    )
    return f"<nav>Home</nav>{html}<footer>Ours</footer>", "\n\n".join(
        re.findall("<(?:b|h2|th)\\b[^>]*>([^<]+)", html)
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    htmls = [make_site_page(NAMED_LAYOUTS["semantic"], seed)[0] for seed in range(12)]
    counts = [Counter(ParsedPage(html).tokens) for html in htmls]
    tokens_by_vector = defaultdict(set)
    for token in {
        token for page_counts in counts for token in page_counts if token % 4 != END
    }:
        tokens_by_vector[tuple(page_counts[token] for page_counts in counts)].add(token)
    frequent_classes = [
        tokens
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 4
    ]
    actual = defaultdict(set)
    for row in collect_dicts(
        infer_templates(
            table(spark, "host string, html string", [("a", html) for html in htmls])
        )
    ):
        actual[row["class_id"]].add(row["token"])
    expected = [
        tokens
        for tokens in frequent_classes
        if any(token % 4 == START for token in tokens)
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_extracts_full_multi_section_articles_for_any_host_size(spark):
    cases = [
        (f"http://{layout_id}-{n_pages}.example/", *make_composed_page(layout, seed))
        for layout_id, layout in enumerate(COMPOSED_LAYOUTS)
        for n_pages in ((4, 20) if "More" in layout else (1, 4, 20))
        for seed in range(n_pages)
    ]
    actual = collect_dicts(
        extract_main_text(
            table(spark, PAGES_SCHEMA, [(i, *case[:2]) for i, case in enumerate(cases)])
        )
    )
    assert {row["page_id"]: row["text"] for row in actual} == {
        i: case[2] for i, case in enumerate(cases)
    }


def test_template_extracts_articles_without_boilerplate_keywords(spark, monkeypatch):
    monkeypatch.setattr(markup, "CHROME_WORDS", frozenset())
    layouts = (NAMED_LAYOUTS | ANONYMOUS_LAYOUTS).items()
    cases = [
        (f"http://{name}/", *make_site_page(layout, seed))
        for name, layout in layouts
        for seed in range(15)
    ]
    actual = collect_dicts(
        extract_main_text(
            table(spark, PAGES_SCHEMA, [(i, *case[:2]) for i, case in enumerate(cases)])
        )
    )
    assert {row["page_id"]: row["text"] for row in actual} == {
        i: case[2] for i, case in enumerate(cases)
    }
    assert (
        sum(
            "\n\n".join(extract_without_template(html)) == text
            for _, html, text in cases
        )
        < len(cases) / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(extract_main_text(table(spark, PAGES_SCHEMA, []))) == []
