"""Tests for HTML-to-text rendering against hand-written expected layouts."""

import random
import re

import pytest

from tapewatch.llm.html_text import render, with_visible_text
from tapewatch.llm.queries import page_text
from tests.llm.corpus import read_rows
from tests.support import assert_rows_equal, make_dataframe

LAYOUT_CASES = {
    "inline": ("a <b> b</b>c\n\t<i>d </i> e", "a bc d e"),
    "blocks": ("x<div>a</div><div><p>b</p></div><h2>c</h2>d", "x\na\n\nb\n\nc\n\nd"),
    "unclosed paragraphs": ("<p><b>a<br><p>b<div>c</div>", "a\n\nb\n\nc"),
    "breaks": ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
    "unclosed head": (
        "<html><head><title>t</title><meta charset=x><p>a</body></html>b",
        "ab",
    ),
    "scripts": (
        '<script>var t="</p><p>x";</script>a<style>p{}</style><!-- <p>c -->b<noscript>n</noscript>',
        "ab",
    ),
    "references": (
        "1 < 2 &amp; 3&nbsp;&nbsp;&#x41; &copy &bogus;",
        "1 < 2 & 3  A © &bogus;",
    ),
    "bracket in attribute": ("<a title='x>y' href=/it's>a</a>", "a"),
    "cut tag": ("a<div class='x", "a"),
    "hidden": (
        'a<p hidden>x<p>b<span style="DISPLAY: none">y</span><template><p>z</template>',
        "a\n\nb",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b style="visibility: visible">a</b>y</div>',
        "a",
    ),
    "style sheet": (
        "<style>.off, #ad{display:none} @media print{.on{display:none}} p b{display:none}</style>"
        '<i class="x off">x</i><i id=ad>y</i><b class=on>a</b><i class=off style="display:inline">b</i>',
        "ab",
    ),
    "later rule": (
        '<style>.btn{display:inline} .off{display:none}</style><i class="off btn">x</i>a',
        "a",
    ),
    "more specific rule": (
        "<style>#m{display:inline} .tab.open{display:inline} I.tab{display:none}</style>"
        '<i class="tab open">a</i><i class=tab>x</i><i class=tab id=m>b</i><i class=Tab>c</i>',
        "abc",
    ),
    "important": (
        "<style>.off{display:none !important} .off, #m{display:inline}</style>"
        '<i class=off id=m style="display:inline">x</i><i class=off style="display:inline!important">a</i>',
        "a",
    ),
    "ancestors": (
        "<style>body .menu i i{display:none}</style><b class=menu><i>a<u><i>x</i></u></i></b><i><i>b</i></i>",
        "ab",
    ),
    "unknown selectors": (
        "<style>body, i:hover, b > i, [x]{display:none}</style><i>a</i>",
        "a",
    ),
    "numerals": (
        "<ol type=A start=26><li>a<li>b<li type=i value=49>c<li value=0>d</ol>",
        "Z. a\nAA. b\nxlix. c\n0. d",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "preformatted": ("a<pre>b  c\n  d</pre>e", "a\n\nb  c\n  d\n\ne"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "- a\n  9. b\n     c\n  10. d\n- e",
    ),
    "numbering": ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><th>name<th>n<tr><td>a<td>100<tr><td>日本<td align=right>5</table>",
        "name  n\na     100\n日本    5",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>f<td>g</table>",
        "a  b   c\n   dd  e\nf      g",
    ),
    "tall cells": (
        "<table><caption>t</caption><td>a<br>bbb<td>c</td></table>z",
        "t\n\na    c\nbbb\n\nz",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
    "stray end tags": (
        "<div hidden><table><td></div>x</table></div>a</span></td>b",
        "ab",
    ),
}


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    html, expected = LAYOUT_CASES[name]
    assert render(html) == expected


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p><td colspan=999999>"]
)
def test_deep_nesting_preserves_all_words(opening):
    words = [f"w{n}" for n in range(5000)]
    assert (
        re.findall(r"w\d+", render("".join(f"{opening}{word} " for word in words)))
        == words
    )


def test_malformed_html_preserves_all_words():
    rng = random.Random(0)
    tag_names = "p div b a ul ol li dl dd dt table tbody tr td th caption pre h1 br blockquote option svg".split()
    for _ in range(300):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}> w{n} "
            for n in range(60)
        )
        assert sorted(re.findall(r"w(\d+)", render(html)), key=int) == [
            str(n) for n in range(60)
        ]


def test_overlong_character_references_are_decoded_or_replaced():
    assert render(f"a&#{'9' * 5000};b&#{'0' * 5000}65;") == "a�bA"


def test_handles_null_empty_and_duplicate_pages(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "<p>a", 5), (None, "<p>a", 5)]
    result_df = with_visible_text(
        make_dataframe(spark, rows, "page_id bigint, html string, text int")
    ).select("page_id", "text")
    assert_rows_equal(result_df, [(1, ""), (2, ""), (None, "a"), (None, "a")])


def test_sample_pages_keep_menus_and_strip_markup(spark, sample_dir):
    texts = [row.text for row in page_text(spark, sample_dir).collect()]
    assert len(texts) == len(read_rows(sample_dir, "pages"))
    assert all(
        text.startswith("- ") and "track(" not in text and "<p>" not in text
        for text in texts
    )
