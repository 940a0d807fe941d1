"""Tests for wrapper induction and main text extraction.

All pages and hosts are synthetic, and some are intentionally malformed.
"""

from functools import reduce

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from moodlake.llm import wrappers
from moodlake.llm.main_text import MAX_TERMS, extract_main_text, extract_page_text
from moodlake.llm.markup import read_page
from moodlake.operators import joins
from tests.builders import table
from tests.llm.corpus import collect_sorted, generate_text, with_conflicting_columns


def induce_wrapper(*pages: str) -> wrappers.Term:
    return reduce(
        wrappers.align, (read_page(page, with_blocks=False) for page in pages)
    )


@pytest.mark.parametrize(
    "pages, pattern",
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "<h1>#fixed</h1><p>#text</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (["<h2>x</h2><p>a", "<p>b"], "(<h2>#fixed</h2>)?<p>#text</p>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#text</dt><dd>#text</dd>)+"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeated_groups(pages, pattern):
    for wrapper in (induce_wrapper(*pages), induce_wrapper(*pages[::-1])):
        assert wrappers.to_pattern(wrapper) == pattern
        assert wrappers.from_json(wrappers.to_json(wrapper)) == wrapper


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a&amp;lt; &#233;&nbsp;<b>bo</b>ld\n<P title='>'>b<br>c",
            "a&lt; é bold\nb\nc",
        ),
        (
            '<script>var t="</p>";</script><!-- <p>no --><style>p{}</style><p>yes<script>x',
            "yes",
        ),
        (
            "<p>press <button>OK</button>here <svg><text>no</text></svg>now",
            "press here now",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        (
            "<header><h1>Site</h1><p>Motto</header><article><header><h1>Title</h1></header><p>Body"
            '<aside>tip</aside><div class="ad-2">buy</div><form>Mail</form><ul><li>Point</ul>'
            '<section id="comments"><article>First!</article></section></article>',
            "Title\nBody\nPoint",
        ),
        ('<form class="with-sidebar"><h1>Title</h1><p>Body</form>', "Title\nBody"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<p>again" * 30_000, "\n".join(["again"] * 30_000)),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page, None)
        == text
        == extract_page_text(page, induce_wrapper(page, page, page, page))
    )


_TAG_STRATEGY = st.sampled_from(
    ["<p>", "</p>", "<div>", "</div>", "<h2>", "</h2>", "<li>", "<br>"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(_TAG_STRATEGY, max_size=14), min_size=1, max_size=5),
    st.integers(1, 40),
)
@example([["<p>", "<div>", "<p>"], ["</p>", *["<p>"] * 9]], 28)
def test_any_wrapper_preserves_article_blocks_in_order(layouts, limit):
    pages = [
        "<article>" + "".join(f"{tag}{page_index}.{n}" for n, tag in enumerate(tags))
        for page_index, tags in enumerate(layouts)
    ]
    text = extract_page_text(pages[0], wrappers.prune(induce_wrapper(*pages), limit))
    assert text.split() == [f"0.{n}" for n in range(len(layouts[0]))]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removes_unmarked_boilerplate_by_comparing_host_pages(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    articles = [
        [f"Title {n}", *(generate_text(f"{n}.{k}", 30) for k in range(n % 4))]
        for n in range(12)
    ]
    pages = [
        f"<div>{generate_text('welcome', 200)}</div>"
        f"<ul><li><a href=/>Home</a><li><a href=/{n}>Page {n}</a></ul>"
        f"<div><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in body)}<h4>Thanks!</h4></div>"
        f"<div><h3>Weather</h3>{n} degrees</div>"
        for n, (title, *body) in enumerate(articles)
    ]
    rows = [
        (n, f"https://u@Blog.example:8{n}/{n}", page) for n, page in enumerate(pages)
    ]
    edge_cases = [
        (20, None, "<p>no address"),
        (21, "https://blog.example", None),
        (None, "?", ""),
    ] * 2
    df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows + edge_cases)
    )
    texts = [
        row.text
        for row in collect_sorted(extract_main_text(df.repartition(3)), "page_id")
    ]
    assert texts == [*map("\n".join, articles), *["no address"] * 2, *[""] * 4]


def test_extracts_only_article_from_large_template(spark):
    clause_numbers = range(MAX_TERMS // 2 + 50)
    links = "".join(f"<li><a href=/{n}>Section {n}</a>" for n in range(MAX_TERMS))
    clauses = "".join(f"<h6>Clause {n}</h6>" for n in clause_numbers)
    layouts = {
        "menu": f"<ul>{links}</ul><div class=date>{{}}</div><div><div><article><p>{{}}",
        "date": f"<div class=date>{{}}</div><ul>{links}</ul><div><div><article><p>{{}}",
        "terms": f"<div class=date>{{}}</div><div><p>{{}}</p>{clauses}</div>",
    }
    articles = [generate_text(n, 200) for n in range(300)]
    pages = [
        (f"https://{host}.example/{n}", layout.format(f"Published on day {n}", article))
        for host, layout in layouts.items()
        for n, article in enumerate(articles)
    ]
    rows = [(n, *page) for n, page in enumerate(pages)]
    result_df = extract_main_text(
        table(spark, "page_id long, url string, html string", rows)
    )
    assert [row.text for row in collect_sorted(result_df, "page_id")] == articles * len(
        layouts
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_prefers_article_missing_from_wrapper_over_short_line_on_every_page(tag):
    dates = [f"<div class=date>Day {n}</div>" for n in range(900)]
    article = generate_text(0, 100)
    assert (
        extract_page_text(f"{dates[0]}<{tag}><p>{article}", induce_wrapper(*dates))
        == article
    )


def test_prefers_article_element_over_long_block_on_single_page():
    pages = [f"<article><p>{generate_text(n, 50)}</article>" for n in range(100)]
    page = f"{pages[0]}<div>{generate_text('insert', 500)}</div>"
    assert extract_page_text(page, induce_wrapper(*pages)) == generate_text(0, 50)


def test_prune_drops_low_priority_terms_and_links_before_main_text():
    page = f"<aside>{generate_text(0, 99)}</aside><ul><li><a href=/>Home</a></ul><div><p>{generate_text(1, 50)}"
    wrapper = induce_wrapper("<h1>a", "<h1>b", f"<h1>c</h1>{page}")
    pruned = wrappers.prune(wrapper, 3, lambda term: term.label == "aside")
    assert wrappers.to_pattern(pruned) == "<h1>#text</h1>(<div><p>#fixed</p></div>)?"
