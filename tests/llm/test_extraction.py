"""Tests for HTML text extraction. Pages defined here are synthetic, many deliberately malformed."""

from collections import Counter
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinrank.llm import jobs, tables
from spinrank.llm.web.extraction import extract_text, extract_page_text
from tests import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    make_dataframe,
    with_conflicting_columns,
)

HTML_TO_TEXT_CASES = {
    "<h1> A  head </h1><p>One\n two<p>un<b>broken</b> <i>x</i>": "A head\n\nOne two\n\nunbroken x",
    "<div><div>a</div></div><div>b<br>c<br><br>d</br>e</div>f": "a\nb\nc\n\nd\ne\nf",
    "a</p>b<hr>c<p>d<div>e</div>": "a\n\nb\n\nc\n\nd\n\ne",
    "x<pre>\n a  b\n\n  c\n</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "1 < 2 &amp;&lt;b&gt; &eacute;&#233;&nbsp;&nbsp;&bogus;": "1 < 2 &<b> éé  &bogus;",
    '<a title="a > b" href=x>link</a><!-- <p>no --><?pi?><!DOCTYPE x><img alt=no>': "link",
    '<head><title>T</title><style>p{}</style><script>"</p>"</script>shown': "shown",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY : none'>no</span>": "yes",
    "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div>": "yes",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog>yes": "yes",
    "<details><summary>s</summary>no</details><details open>yes</details>": "s\nyes",
    "<svg><title/><text>drawn</text></svg><script>never closed": "drawn",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li hidden>no<li>e</ol><li>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said": "term\n  meaning\nnext\n\n  said",
    "<table><caption>c<tr><th>name<th>n<tr><td>日本語<td>12<tr><td><td>3</table>": (
        "c\nname    n\n日本語  12\n        3"
    ),
    "<table>stray<td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>wide one<tr><td>dd<td>e": (
        "stray\na   b   c\n    bb\n    wide one\ndd  e"
    ),
    "<table><tr><td>a<td><table><td>x<td>y<tr><td>zz</table><td>b</div></table>c": (
        "a  x   y  b\n   zz\n\nc"
    ),
    "<td>no</td><td>table</td><b unfinished": "no table",
    "<p class='x ad'>no<p class=Ad>yes<p id=n>no<style>@import x; .ad,P#n{display:none": "yes",
    "<style>.t.on{display:block} .t{display:none}</style><b class=t>no</b><b class='t on'>a</b>b": (
        "a\nb"
    ),
    "<style>i{display:none!important} #a,b{display:inline} b{display:none}</style>"
    "<i id=a>no</i><b>no</b><b style=display:inline>yes</b>": "yes",
    "<style>/* p{display:none} */ @media print{p{display:none}} div p,p:hover{display:none}</style>"
    "<style media=print>p{display:none}</style><p>yes": "yes",
    "<style>.open > .menu{display:block} .menu,.ad{display:none}</style>"
    "<div class=open><p class=menu>yes<p class=ad>no": "yes",
    "<style>div{display:inline-block}</style><div>Home</div><div>About</div>": "Home\nAbout",
    "<template><style>p{display:none}</style></template><style>b{visibility:hidden}</style>"
    "<p>yes<b>no</b>": "yes",
}


@pytest.mark.parametrize("html", HTML_TO_TEXT_CASES)
def test_renders_expected_text(html):
    assert extract_page_text(html)[1] == HTML_TO_TEXT_CASES[html]


@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.integers(0, 99)), max_size=60))
def test_malformed_html_does_not_drop_or_duplicate_words(tag_sequence):
    tags = "a b br dd div dt h1 h2 li ol option p pre select ul".split()
    tags += "caption table tbody td th tr".split()
    html = "".join(
        f"<{slash}{tags[tag_idx % len(tags)]}> w{n} "
        for n, (slash, tag_idx) in enumerate(tag_sequence)
    )
    words = [
        word for word in extract_page_text(html)[1].split() if word.startswith("w")
    ]
    assert sorted(words) == sorted(f"w{n}" for n in range(len(tag_sequence)))


@pytest.mark.parametrize(
    "markup",
    ["<div>", "<b>", "<ul><li>", "<blockquote>", "<table><td>", "<tr><td>", "</i>"],
)
def test_deep_nesting_preserves_all_text(markup):
    assert extract_page_text("<table>" + f"{markup}x " * 2000)[1].count("x") == 2000


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "<a b=c", "&", "&#" + "9" * 5000]
)
def test_handles_long_runs_of_malformed_markup(junk):
    assert extract_page_text("start " + junk * (300_000 // len(junk)))[1].startswith(
        "start"
    )


@pytest.mark.parametrize(
    "junk", ["{", "}", "/*", "; ", "a,", ".a", "p{display:block}", " "]
)
def test_handles_large_malformed_stylesheets(junk):
    stylesheet = f"<style>{junk * (300_000 // len(junk))}{{display:block}}</style>"
    assert extract_page_text(stylesheet + "<p>x" * 5000)[1].count("x") == 5000


def test_extracted_letters_match_stdlib_html_parser(spark, medium_dir):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.lasttag in ("script", "style", "title") else data

    text_by_page_id = {
        row.page_id: row.text for row in jobs.visible_text(spark, medium_dir).collect()
    }
    for page in brute_force.table(medium_dir, "pages"):
        parser = VisibleTextParser()
        parser.feed(page["html"])
        letter_counts = Counter(filter(str.isalpha, text_by_page_id[page["page_id"]]))
        assert letter_counts == Counter(filter(str.isalpha, parser.text))


def test_extract_text_handles_edge_case_rows(spark):
    pages = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<title> A\r\nB </title>\0b\r\nc")] * 2,
    ]
    result = extract_text(
        with_conflicting_columns(make_dataframe(spark, pages, tables.PAGES_SCHEMA))
    )
    assert collect_row_counts(result, "page_id", "title", "text", "page") == Counter(
        [
            (1, None, "", "mine"),
            (None, None, "", "mine"),
            *[(2, "A B", "b c", "mine")] * 2,
        ]
    )
