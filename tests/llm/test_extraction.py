"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st

from logloom.llm.extraction import (
    find_max_subarray,
    count_features,
    extract_main_text,
    feature_weight,
)
from logloom.llm.markup import tokenize_page
from logloom.llm.queries import page_texts
from tests.llm.support import generate_text, read_table_rows, with_conflicting_columns
from tests.support import sort_rows, rows

ONE = generate_text(1, 40)
TWO = generate_text(2, 30)
OTHER = generate_text(3, 25)
MENU = "<ul>" + '<li><a href="/x">Some page</a></li>' * 8 + "</ul>"
LAYOUTS = {
    f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Head  line</h1></header><p>{ONE}
        <aside>{OTHER}</aside><div class="ad-slot"><a href="#"><img src=x>Buy now</a></div><p>{TWO}
        <ul><li>first point<li>second point</ul><form><label>Mail</label><button>Join</button></form></article>
        <section><p>{OTHER}</p><p>{OTHER}</p></section></main><footer>{OTHER}</footer>""": (
        f"Head line\n{ONE}\n{TWO}\nfirst point\nsecond point"
    ),
    f"""<div id="cookieBar">{OTHER}</div><div class="page has-sidebar"><div class=post><p>{ONE}</p><p>{TWO}</p></div>
        <div class="sidebar">{OTHER}</div><div id='comments'><p>{OTHER * 9}</p></div></div>""": f"{ONE}\n{TWO}",
    f"<div>{MENU}</div><div><p>{ONE}<br>{TWO} <a href=x>more</a></div><div>{MENU}</div><div>All rights</div>": (
        f"{ONE}\n{TWO} more"
    ),
    f"<form><nav>{MENU}</nav><h1>Wrapped</h1><p>{ONE}</p><p hidden>{OTHER}</p></form>": f"Wrapped\n{ONE}",
    """<title>No</title><P title="a>b">1 &lt; 2 < 3 &amp;amp; caf&eacute;&#x1F600;<!-- <p>no --> un<b>bro</b>ken&nbsp;
        <SCRIPT>let a = "</p>";</SCRIPT><style>p {}</style>\t end""": "1 < 2 < 3 &amp; café😀 unbroken end",
    f"<nav>{MENU}</nav>": "",
    "no markup at all": "no markup at all",
    f"<p>&#{'9' * 5000}; cut <a href=": "� cut",
    "": "",
    None: "",
}


def make_pages_df(spark, pages):
    return spark.createDataFrame(list(pages), "html string, truth string")


def extract_expected_article(page):
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_articles_from_sample_pages(spark, sample_data):
    pages = read_table_rows(sample_data, "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            extract_expected_article(page),
            len(extract_expected_article(page)),
        )
        for page_id, url, page in pages
    ]
    assert rows(page_texts(spark, sample_data)) == sort_rows(expected)


def test_handles_varied_layouts_and_edge_case_pages(spark, sample_data):
    sample_pages = make_pages_df(
        spark,
        [(page, None) for (page,) in read_table_rows(sample_data, "pages", "html")],
    )
    pages = with_conflicting_columns(make_pages_df(spark, [*LAYOUTS.items()] * 2))
    for counts in ({}, count_features(sample_pages), count_features(pages)):
        extracted = extract_main_text(pages, counts).collect()
        assert [row.text for row in extracted] == [*LAYOUTS.values()] * 2
        assert all(
            (feature_weight(feature, counts) > 0) == feature.startswith("word")
            for feature in counts
        )


def test_supervised_training_handles_pages_without_semantic_markup(spark, sample_data):
    pages = [page for (page,) in read_table_rows(sample_data, "pages", "html")]
    semantic_tag_pattern = re.compile('(?<=[</])(article|nav|footer|div class="ad")>')
    examples = [
        (semantic_tag_pattern.sub("div>", page), extract_expected_article(page))
        for page in pages
    ]
    held_out = make_pages_df(spark, examples[100:])

    def exact_match_rate(counts):
        return extract_main_text(held_out, counts).filter("text = truth").count() / len(
            examples[100:]
        )

    assert exact_match_rate({}) < 0.5
    assert (
        exact_match_rate(count_features(make_pages_df(spark, examples[:100]), "truth"))
        > 0.98
    )


def test_very_long_and_deeply_nested_pages(spark):
    pages = [
        ("<div><b>" * 50_000 + "deep", "deep"),
        (f"<p>{ONE}" * 10_000, "\n".join([ONE] * 10_000)),
    ]
    df = make_pages_df(spark, pages)
    assert extract_main_text(df, count_features(df)).filter("text = truth").count() == 2


def test_empty_table(spark):
    pages = make_pages_df(spark, [])
    assert extract_main_text(pages, count_features(pages)).collect() == []


@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(weights):
    start, end = find_max_subarray(weights)
    assert sum(weights[start:end]) == max(
        sum(weights[a:b]) for b in range(len(weights) + 1) for a in range(b + 1)
    )


@given(
    st.lists(
        st.sampled_from("< > </ p li nav a <!-- = ' & ; x script".split() + [" "])
    ).map("".join)
)
def test_tokenizer_handles_malformed_markup(page):
    assert all(
        token.size == len(token.text.split())
        for token in tokenize_page(page)
        if token.text
    )
