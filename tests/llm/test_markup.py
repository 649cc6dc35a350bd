"""Layout, implied tags and visibility of made-up pages."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.llm.markup import extract_text, visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>x</title><p>one<p>two <b>bold</b>\n text<div>three</div>four", "one\n\ntwo bold text\n\nthree\nfour"),
        ("<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>end", "- a\n- b\n  3. c\n  4. d\n\nend"),
        ("<table><tr><th>Name<th>N<tr><td>Ann<td>10<tr><td>Li</table>", "Name  N\nAnn   10\nLi"),
        ("a<br>b<br><br>c", "a\nb\n\nc"),
        ("<pre>x\n  y</pre>z", "x\n  y\n\nz"),
        ("<div style='color:red; display: none'>no</div><p hidden>no</p><span data-hidden=1>yes</span><script>if (a<b) '<p>'</script>!", "yes!"),
        ("<div>open <i>never closed", "open never closed"),
        ("1 < 2 <!-- no --> ok <a href='x>y'>link</a>", "1 < 2 ok link"),
        ("<textarea>typed</textarea></p></li></table>tail", "typedtail"),
        ("<table><form><tr><td>a</td><td>b</td></tr></form><tr><td>cc<td>d</table>", "a   b\ncc  d"),
        ("<div>x<td>a</td>y</div><tr><td>b</td><td>c</td></tr>", "x\na\ny\nb  c"),
        ("<table><tr>own <b>text</b><td>a</td></tr></table>", "a  own text"),
        ("<table><tr><caption><tr><td>a</td></tr></table>", "a"),
        ("<head><title>T</title><font size=2><p>text", "text"),
        ("<svg>no<title/><desc>no</desc><text>Jan</text><g><text><tspan>Feb</tspan><![CDATA[<5>]]></text></g><path/></svg>!", "Jan Feb<5> !"),
        ("<svg><foreignObject><div>in</div></foreignObject><metadata>no</metadata><path><p>after", "in\n\nafter"),
        ("so <math><semantics><mfrac><mn>1</mn><mi>x</mi></mfrac><annotation>no</annotation></semantics></math>", "so 1 x"),
        ("<p>see<xmp>\n<b>a</b>\n  &amp;</xmp>end <desc>yes</desc>", "see\n\n<b>a</b>\n  &amp;\n\nend yes"),
        ("<a title=\"our hidden gems\" href='/x'>Read</a> <b class='nav hidden md:block' data-x='style=display:none'>more</b>", "Read more"),
        ("<b class=x HIDDEN=''>no</b><b id='a'hidden>no</b><b style=display:none>no</b><b style='top:0;visibility: hidden'>no</b>yes", "yes"),
        ("<html><head>\n<meta charset=utf-8><title>T</title>\n<noscript><img src=x>no</noscript>\nfirst <b>words</b></html>", "first words"),
    ],
)
def test_layout(page, text):
    assert visible_text(page) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<li>", "<ul>", "</ul>", "<table>", "<tr>", "<td>", "</table>", "<", ">", "word", "<div", "'", '"', "<!--", "<script>", "</td>", "<head>", "<br>", " "]), max_size=25))
def test_any_markup_is_accepted(parts):
    assert isinstance(visible_text("".join(parts)), str)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([f"<{end}{tag}>" for tag in ("table", "tr", "td", "th", "tbody", "caption", "form", "div", "li", "b", "pre") for end in ("", "/")]), max_size=25))
def test_no_word_is_lost_in_misplaced_table_parts(tags):
    page = "".join(f"{tag} w{k} " for k, tag in enumerate(tags))
    assert sorted(visible_text(page).replace("- ", " ").split()) == sorted(f"w{k}" for k in range(len(tags)))


def test_deep_and_long_pages_take_bounded_time():
    began = time.process_time()
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert len(visible_text("<p>word</p>" * 50_000)) == 50_000 * 6 - 2
    visible_text("<a '" * 3_000)
    assert time.process_time() - began < 20


def test_pages_keep_their_ids(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (2, None, "y"), (1, "<p>a", "x")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
