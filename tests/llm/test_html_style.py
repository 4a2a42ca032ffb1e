"""Test stylesheet handling and list numbering on synthetic pages."""

import time

import pytest

from rookwatch.llm.html_layout import render
from rookwatch.llm.html_tree import parse_page

BODY = '<b class="ad wide">a</b> <i id="note" class="ad">b <u>c</u></i> <b class="Ad">d</b>'


def extract_page_text(html: str) -> str:
    return render(parse_page(html)[0])


@pytest.mark.parametrize(
    ("css", "expected"),
    [
        (".ad { color: red; DISPLAY: None }", "d"),
        ("B.ad, U { display: none }", "b d"),
        (".ad.wide { display: none }", "b c d"),
        ("#note { display: inline } .ad { display: none }", "b c d"),
        ("#note { display: inline } .ad { display: none !important }", "d"),
        (".ad { display: none } .wide { display: block }", "a d"),
        ("i { visibility: hidden } u { visibility: visible }", "a c d"),
        (
            ".ad { display: none } body > i.ad:first-of-type { display: inline }",
            "b c d",
        ),
        (".ad { display: none } i:hover, .ad::after { display: block }", "d"),
        ("nav .ad, b[title], :not(b, i, u), b:hover { display: none }", "a b c d"),
        (
            "@media print { b { display: none } } @import 'x'; u { display: none",
            "a b d",
        ),
        ("/* b { display: none } */ i { content: '}'; display: none }", "a d"),
    ],
)
def test_css_cascade_determines_visibility(css, expected):
    assert extract_page_text(f"<style>{css}</style>{BODY}") == expected
    assert extract_page_text(f'{BODY}<STYLE media="screen">{css}</STYLE>') == expected


@pytest.mark.parametrize(
    "sheet",
    [
        "<!-- <style>{}</style> -->",
        "<noscript><style>{}</style></noscript>",
        "<script>write('<style>{}</style>')</script>",
        '<style media="print">{}</style>',
        '<style media="screen and (max-width: 9em)">{}</style>',
    ],
)
def test_ignores_inapplicable_stylesheets(sheet):
    assert extract_page_text(sheet.format("b { display: none }") + BODY) == "a b c d"


def test_inline_style_overrides_non_important_rules():
    sheet = "<style>b { display: none } i { display: none !important }</style>"
    assert (
        extract_page_text(
            f'{sheet}<b style="display: inline">a</b><i style="display: inline">b'
        )
        == "a"
    )


@pytest.mark.parametrize(
    "run", ["{", "}", "a", "/*", "(", ".a", "a,", "a{display:none}", "<!--"]
)
def test_malformed_stylesheets_parse_in_linear_time(run):
    start_time = time.process_time()
    assert (
        extract_page_text(f"kept<style>{run * 50_000}{{display:none}}</style>")
        == "kept"
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("attributes", "second", "expected"),
    [
        ("reversed", "", "3 2 1"),
        ("", "value=7", "1 7 8"),
        ("type=a start=26", "", "z aa ab"),
        ("type=A start=1 reversed", "", "A 0 -1"),
        ("type=I start=4", "value=3999", "IV MMMCMXCIX 4000"),
    ],
)
def test_list_numbering(attributes, second, expected):
    lines = extract_page_text(f"<ol {attributes}><li>x<li {second}>x<li>x</ol>").split(
        "\n"
    )
    assert lines == [f"{number}. x" for number in expected.split()]
