import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import queries
from reelwise.llm.html_lines import extract_lines
from reelwise.llm.page_diff import extract_main_text, lcs_mask
from tests.llm.corpora import prose, stored, table
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def collect_main_texts(spark, pages):
    input_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, text in rows(
            extract_main_text(table(spark, input_rows, PAGES_SCHEMA)), "page_id", "text"
        )
    ]


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not (i and j):
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    subsequence = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]
    right_iter = iter(right)
    assert len(subsequence) == lcs_length(len(left), len(right)) and all(
        element in right_iter for element in subsequence
    )


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a <b>b\n c</b>d&amp;&#x65; &lt;p&gt;<p>next<br>line",
            ["a b cd&e <p>", "next", "line"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><li>1<li>2',
            ["1", "2"],
        ),
        (
            "<div hidden>no</div></b></p><![odd[ x ]>yes <span class=ad>no</span>1 < 2",
            ["yes 1 < 2"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;",
            ["A\ufffd\ufffd"],
            id="absurd references",
        ),
    ],
)
def test_extracts_text_lines_from_html(page, lines):
    assert [line.text for line in extract_lines(page)] == lines


def test_removes_unmarked_boilerplate_by_diffing_nearest_page(spark, tiny_tasks):
    pages = [
        (
            f"http://a.test/news/{n}",
            wrap_in_divs("Home", "News", f"story {n}", "Home", "Imprint"),
        )
        for n in range(30)
    ]
    pages += [
        (
            f"http://A.test/shop/{n}?q",
            wrap_in_divs("Home", "Cart", f"offer {n}", "News", "Imprint"),
        )
        for n in (1, 2)
    ]
    pages += [
        (
            "http://a.test/shop/3",
            wrap_in_divs("Home", "Cart", "offer 3", "Cart", "Imprint"),
        )
    ]
    pages += [("http://b.test/news/1", wrap_in_divs("Home", "alone"))]
    expected = [f"story {n}" for n in range(30)] + ["offer 1", "offer 2"]
    actual = collect_main_texts(spark, pages)
    assert actual[:32] == expected
    assert (
        sorted(actual[32].split("\n")) == ["Cart", "offer 3"]
        and actual[33] == "Home\nalone"
    )


def test_semantic_markup_takes_precedence_over_page_diff(spark):
    def make_page(n):
        return f"""<header>Site {n}</header><div class="cookie-notice">c{n}</div><form><main><article>
            <header><h1>Title {n}</h1></header><p>Quoted everywhere.</p><div>Tell a friend</div><div>Body {n}</div>
            <aside>more {n}</aside><form>f{n}</form><section id=comments><p>opinion {n}</p></section>
            </article></main>"""

    actual = collect_main_texts(
        spark, [(f"https://a.test/{n}", make_page(n)) for n in range(2)]
    )
    assert actual == [f"Title {n}\nQuoted everywhere.\nBody {n}" for n in range(2)]


def test_duplicate_pages_retain_main_text(spark):
    duplicate_html = wrap_in_divs("Menu", "story")
    pages = [
        ("http://a.test/x/1", duplicate_html),
        ("http://a.test/x/1/", duplicate_html),
        ("http://a.test/y", wrap_in_divs("Menu", "other")),
    ]
    assert collect_main_texts(spark, pages) == ["Menu\nstory", "story", "other"]


def test_extracts_articles_from_sample_pages(spark, medium_data):
    expected = []
    for page in stored(medium_data, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(
        queries.page_main_texts(spark, medium_data), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(400_000, 1)
    url = "http://a.test/"
    input_rows = [
        (None, None, "<p>x"),
        (1, url, None),
        (2, url, ""),
        (3, url, "<i>" * 5000 + long_text),
    ] + [(4, "?", "y")] * 2
    result_df = extract_main_text(
        table(spark, input_rows, PAGES_SCHEMA).selectExpr(
            "*", "1 AS text", "2 AS host", "3 AS row"
        )
    )
    expected = [(None, "x"), (1, ""), (2, ""), (3, long_text), (4, "y"), (4, "y")]
    assert rows(result_df, "page_id", "text", "host", "row") == [
        (*row, 2, 3) for row in expected
    ]
    assert collect_main_texts(spark, []) == []
