"""Extract visible text from web pages, formatted as a text browser would display it."""

import pyarrow as pa
from pyspark.sql import DataFrame

from rookwatch.llm.batches import to_python_strings, struct_array, make_text_udf
from rookwatch.llm.documents import with_struct_fields
from rookwatch.llm.html_layout import render
from rookwatch.llm.html_tree import parse_page


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `title` and visible `text` columns extracted from `html`. Requires no shuffle.

    Paragraphs and headings are separated by a blank line, list items are indented with bullets or
    numbers, and table cells are aligned in columns. Menus and footers are kept because they are
    visible. Scripts, comments and content hidden by an attribute, an inline style or a supported
    embedded CSS rule are dropped; external style sheets are not applied. Malformed markup is
    repaired as in a browser, with no limit on length or nesting depth.

    `text` is empty for a null or empty page, and `title` is null if the page has none. Returns one
    row per input row, overwriting any existing columns with the same names.
    """
    return with_struct_fields(
        pages, make_text_udf(_extract, "title string, text string")("html")
    )


def _extract(pages: pa.Array) -> pa.StructArray:
    titles, texts = [], []
    for html in to_python_strings(pages):
        body, title = parse_page(html)
        titles.append(title)
        texts.append(render(body))
    return struct_array(
        title=pa.array(titles, pa.string()), text=pa.array(texts, pa.string())
    )
