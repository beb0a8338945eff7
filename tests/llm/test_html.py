import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.html.extraction import extract_text
from tallyframe.llm.html.layout import visible_text
from tallyframe.llm.queries import page_texts
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import table_path
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, get_executed_plan

LAYOUT_CASES = {
    "block spacing": (
        "<h1>T</h1><p>a</p><div>b</div><div><div>c</div></div>d<br><br>e",
        "T\n\na\n\nb\nc\nd\n\ne",
    ),
    "white space": (
        " a \n\t<b> b</b><i>c </i> d&nbsp;&nbsp;e &amp; &#x41;",
        "a bc d\u00a0\u00a0e & A",
    ),
    "preformatted": ("<pre>\n a  b\n\n<b>c</b></pre>d  e", " a  b\n\nc\n\nd e"),
    "implied paragraph ends": ("<p>a<p>b<div>c</div></p>d", "a\n\nb\n\nc\n\nd"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li><li value=7>b<li>c</ol>",
        "4. a\n7. b\n6. c",
    ),
    "a list that opens a list": ("<ul><li><ul><li>a<li>b</ul></ul>", "- - a\n  - b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>C<tr><th>name<th>n<tr><td>x<td>100</table>",
        "C\nname  n\nx     100",
    ),
    "alignment": (
        "<table><td>日本<td align=right>1<tr><td>abcde<td>100</table>",
        "日本     1\nabcde  100",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>dddddd<tr><td>e<td><td>f",
        "a  b  c\n   dddddd\ne     f",
    ),
    "tall cells": (
        "<table><tr><td>a<br>bbb<td><table><td>c<td>d</table></table>",
        "a    c  d\nbbb",
    ),
    "footer last": ("<table><tfoot><td>z<tbody><td>y<thead><td>x</table>", "x\ny\nz"),
    "stray table content": ("<table>a<tr><td>b</td>c</table><td>d", "ac\n\nb\n\nd"),
    "never rendered": (
        "<title>t</title><script>'</p>x'</script><template><p>x</template><!-- x -->a<![if x]>",
        "a",
    ),
    "hidden": (
        "<p hidden>x<p style='DISPLAY: none'>x<p style='opacity:0.0'>x<p style='opacity:.5'>a",
        "a",
    ),
    "visibility": (
        "<p style='visibility:hidden'>x<b style='visibility:visible'>a</b>x",
        "a",
    ),
    "style sheet": (
        "<style>.x,i{display:none}#k{display:block}@media print{p{display:none}}</style>"
        "<p>a<i>x</i><p class='y x'>x<p class=x id=k>b<p class=x style='display:block'>c",
        "a\n\nb\n\nc",
    ),
    "details": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    "inputs": (
        "a<input type=hidden value=x><input type=submit value=b><button>c</button>",
        "a b c",
    ),
    "unclosed formatting": ("<p><b hidden>x<p>x</b>a", "a"),
    "misnested formatting": ("<b><p>a</b> b</p>c", "a b\n\nc"),
    "raw text": (
        "<textarea><b>&lt;</textarea><xmp><i>&lt;</xmp><script/>a",
        "<b><\n\n<i>&lt;\n\na",
    ),
    "quoted attributes": (
        "<a title='a>b' href=/x/ HIDDEN>x</a><A title=\"it's\">a</A>",
        "a",
    ),
    "a page that is cut off": ("a<!-->b<a href='x", "ab"),
    "an absurd character reference": ("&#" + "9" * 5000 + ";", "\ufffd"),
    "text after the end": ("<body>a</body></html> b < c", "a b < c"),
}

TAGS = "p div b span li ul ol table tr td th caption tbody h1 pre a select option dd br button".split()


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert visible_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["word"] * 12
        )
    )
)
@settings(max_examples=1500, deadline=None)
def test_malformed_html_never_drops_or_duplicates_words(parts):
    html = "".join(f"w{i};" if part == "word" else part for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+;", visible_text(html))) == sorted(
        re.findall(r"w\d+;", html)
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_handles_deeply_nested_tags(opening):
    assert visible_text(opening * 5000 + "deep").endswith("deep")


PATHOLOGICAL_INPUTS = {
    "open tags": "<a " * 50_000,
    "open comments": "<!--" * 50_000,
    "huge spans": "<table>"
    + "<td colspan=999999 rowspan=999>x" * 3000
    + "<tr><td>y" * 3000,
    "wide rows": "<table>"
    + f"<td>{'x' * 80}" * 999
    + "<tr><td colspan=999><td>y" * 5000,
    "many rules": f"<style>{'p{display:block}' * 20_000}</style>{'<p>x' * 20_000}",
    "tables in tables": "<table><td>x" * 20_000,
}


@pytest.mark.parametrize("html", PATHOLOGICAL_INPUTS.values(), ids=PATHOLOGICAL_INPUTS)
def test_runtime_and_output_size_are_bounded_for_pathological_input(html):
    start = time.process_time()
    assert len(visible_text(html)) < 20 * len(html)
    assert time.process_time() - start < 10


def test_extract_text_handles_edge_case_pages(spark):
    pages = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>long " * 100_000)]
    pages_df = with_conflicting_columns(
        create_inline_df(spark, pages, "page_id bigint, html string")
    )
    extracted_df = extract_text(pages_df.withColumn("text", pages_df.page_id))
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n\n".join(["long"] * 100_000)),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_preserves_paragraphs_and_strips_scripts_and_styles(spark, data_dir):
    pages_df = spark.read.parquet(table_path(data_dir, "pages"))
    for html, text in (
        pages_df.join(page_texts(spark, data_dir), "page_id", "full")
        .select("html", "text")
        .collect()
    ):
        assert "track(" not in text and "margin" not in text
        for paragraph in re.findall(r"<p>([^<&]+)</p>", html):
            assert " ".join(paragraph.split()) in text.split("\n")
