"""Extract visible text from web pages, preserving block spacing, lists and table alignment."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from spinrank.llm.common.frames import text_or_empty, unwrap_documents
from spinrank.llm.web.html_layout import render
from spinrank.llm.web.html_tree import Element, parse

_PAGE_TEXT_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


def extract_page_text(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if missing) and its visible text."""
    cleaned = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    root = parse(cleaned.removeprefix("\N{BYTE ORDER MARK}"))
    titles = (
        node
        for node in root.children
        if isinstance(node, Element) and node.tag == "title"
    )
    return next(
        (" ".join("".join(node.children).split()) for node in titles), None
    ), render(root)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and ``text`` columns extracted from ``html``, in one pass without a shuffle.

    All visible text is kept, including menus and footers. Visibility is determined by the markup,
    inline styles and embedded stylesheets; external stylesheets and scripts are not evaluated.
    Malformed markup is repaired and never raises. Null or empty html yields empty text and a null
    title. Rows are processed independently, so ids may be null or duplicated. Existing ``title``
    and ``text`` columns are overwritten.
    """

    def extract_batch(html_array: pa.Array) -> pa.Array:
        decoded_pages = (html.as_py().decode(errors="replace") for html in html_array)
        return pa.array(
            [extract_page_text(html) for html in decoded_pages], _PAGE_TEXT_TYPE
        )

    page_col = arrow_udf(extract_batch, "title string, text string")(
        text_or_empty("html").cast("binary")
    )
    extracted_df = pages.select(struct("*").alias("row"), page_col.alias("page"))
    return unwrap_documents(
        extracted_df, title=col("page.title"), text=col("page.text")
    )
