"""Test visible text extraction against hand-written layouts. The malformed HTML is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookwatch.llm.html_layout import render
from rookwatch.llm.html_text import extract_text
from rookwatch.llm.html_tree import parse_page
from rookwatch.llm.queries import page_texts
from tests.compare import collect_by_key, collect_dicts
from tests.llm.corpus import frame, read_rows

LAYOUT_CASES = [
    (
        "<h1>A</h1><p>b  <b>c</b>d\n e<p>f<div>g</div><div>h</div>",
        "A\n\nb cd e\n\nf\n\ng\nh",
    ),
    ("a<br>b<br><br>c</br>d<hr>e</p>f", "a\nb\n\nc\nd\n\ne\n\nf"),
    (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><li>f</ul>g",
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng",
    ),
    (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    (
        "<pre>\n a\n\n  b</pre><span style='white-space: pre'>c  d</span>",
        " a\n\n  b\n\nc  d",
    ),
    (
        "<table><th>name<th>n<tr><td>a<td align=right>1<tr><td>longer<td>100</table>",
        "name    n\na         1\nlonger  100",
    ),
    (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e</table>",
        "a  wide cell  b\n   c  d       e",
    ),
    (
        "<table><caption>cap</caption>stray<tr><td>a<br>b<td><table><td>c<td>d</table></table>e",
        "cap\nstray\na  c  d\nb\n\ne",
    ),
    ("<table><td>日本<td>a<tr><td>b<td>c</table>", "日本  a\nb     c"),
    (
        "<table><tr><td hidden>x<td>a<tr style='display:none'><td>x<tr><td>b</table>",
        "a\nb",
    ),
    (
        "<head><title>x</title><style>x</style><script>'</p>x'</script>a<!-- <p>x -->b",
        "ab",
    ),
    (
        "<p hidden>x<p>a<span style='DISPLAY : none'>x<b>x</b></span><template><p>x</template>",
        "a",
    ),
    ("a<i style='visibility:hidden'>x<b style='visibility:visible'>b</b></i>", "a b"),
    (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    (
        "<svg><title>x</title><path/></svg>a<select><option>b<option>c</select>",
        "a\nb\nc",
    ),
    (
        "<a title='>' href=x>1 < 2 &amp; 3&nbsp;&gt; 2 &#x263A;</a></div></b>",
        "1 < 2 & 3 > 2 ☺",
    ),
    ("a<p class='never closed>x", "a"),
    (f"&#{'9' * 5000};", "\ufffd"),
]


def extract_page_text(page: str) -> str:
    return render(parse_page(page)[0])


@pytest.mark.parametrize(
    ("page", "expected"), LAYOUT_CASES, ids=range(len(LAYOUT_CASES))
)
def test_layouts(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<p><button>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    text = extract_page_text(f"{opening}w " * 5000)
    assert text.count("w") == 5000
    assert len(text) < 5000 * 100


TAGS = "p div ul ol li table tr td th caption tbody b pre h1 dd br".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [
    "<td rowspan=3>",
    "<td colspan=2>",
    "<td rowspan=0 colspan=3>",
    *["w"] * 12,
]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=30, max_size=80))
def test_preserves_text_in_malformed_html(fragments):
    assert extract_page_text("".join(fragments)).count("w") == fragments.count("w")


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = [
        (1, None, None),
        (2, None, ""),
        *[(None, None, "<title> T &lt; </title>a")] * 2,
    ]
    extracted = extract_text(frame(spark, "pages", pages))
    results = [
        (row["page_id"], row["title"], row["text"], row["host"])
        for row in collect_dicts(extracted)
    ]
    assert results == [
        (1, None, "", "own"),
        (2, None, "", "own"),
        *[(None, "T <", "a", "own")] * 2,
    ]
    assert extract_text(frame(spark, "pages", [])).collect() == []


def test_preserves_visible_words_in_order_on_sample_data(spark, sample_folder):
    texts = collect_by_key(page_texts(spark, sample_folder), "page_id")
    for page in read_rows(sample_folder, "pages"):
        body = re.sub(
            r"(?s)<head>.*?(</head>|$)|<!--.*?-->|<[^>]*>?", " ", page["html"]
        )
        visible_text = re.sub(r"(?m)^\* ", "", texts[page["page_id"]]["text"])
        assert visible_text.split() == html.unescape(body).split()
