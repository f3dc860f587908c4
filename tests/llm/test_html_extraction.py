"""Tests for main text extraction, using synthetic HTML pages whose expected output is easy to verify by hand."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.html_extraction import extract_main_text, main_text
from ledgerloom.llm.queries import main_texts, read_table
from tests.comparison import values
from tests.llm.made_up import LONG_TEXT, documents, generate_prose

ONE, TWO, THREE, NOISE = generate_prose(0).split("\n")
LINKS_HTML = "".join(f'<li><a href="/{n}">{NOISE}</a>' for n in range(5))
BODY_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<aside>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice">{NOISE}</div><div class="post has-sidebar">{BODY_HTML}<div class="ad-slot">{NOISE}'
    f'</div></div><div id="comments">{f"<p>{NOISE}</p>" * 9}</div>',
    "unnamed": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{BODY_HTML}</div></div><div>All rights reserved.</div>",
    "split": f'<div class="a"><p>{ONE}<p>{TWO}</div><div class="b"><ul>{LINKS_HTML}</ul></div><div class="a">{THREE}</div>',
    "wrapped": "".join(
        f"<div><div><div><p>{text}</p></div></div></div>" for text in (ONE, TWO, THREE)
    ),
    "sections": f"<article><section><p>{ONE}<p>{TWO}</section><section><div><p>{THREE}</div></section></article>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ONE}<br>{TWO}<br><br>{THREE}<tr><td>Imprint</table>",
    "framed": f'<form><div class="sidebar-layout"><main>{BODY_HTML}<form><p>{NOISE}</form></main></div></form>',
    "untitled frame": f'<form><div class="sidebar-layout"><div class="content">{BODY_HTML}</div></div></form>',
    "hidden": f"<article>{BODY_HTML}<p hidden>{NOISE}<p><span style='display: none'><span>a</span>b</span><button>Like"
    f"</button><svg><title>x</title><text>y</text></svg><ul>{LINKS_HTML}</ul></article>",
    "scripted": f'<title>a < b</title><script>s = "</p><p>{NOISE}"</SCRIPT ><!-- <p>{NOISE} --><style>p {{}}</style>'
    f'<DIV data-x="a > b">{BODY_HTML}</span></i></DIV><script>cut off',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == [ONE, TWO, THREE]


@pytest.mark.parametrize(
    "thread",
    [
        f"<h3>9 Comments</h3>{f'<p>{NOISE}</p>' * 9}",
        f"<h2>Kommentare (1)</h2><div>{NOISE}</div>",
        f'<div class="k"><a href="/u">Anyone</a><p>{NOISE}</p></div>' * 9,
        f"<div><b>Anyone</b> wrote:<p>{NOISE}</p></div>" * 2,
        f"<ol>{f'<li><p>{NOISE}</p><time>2024-03-01</time>' * 9}</ol>",
    ],
    ids=["headed", "headed in German", "linked authors", "named authors", "dated"],
)
def test_removes_comments_without_class_hints(thread):
    assert main_text(
        f'<div class="a">{BODY_HTML}</div><div class="b">{thread}</div>'
    ).split("\n") == [ONE, TWO, THREE]


@pytest.mark.parametrize(
    "frame",
    ["<div>{}</div>", f"<article><p>{NOISE}</p>{{}}</article>"],
    ids=["alone", "article"],
)
def test_keeps_user_posts_when_they_are_main_content(frame):
    posts = "".join(f"<div>Anyone said:<p>{text}</p></div>" for text in (ONE, TWO))
    assert main_text(frame.format(posts)).endswith(
        f"Anyone said:\n{ONE}\nAnyone said:\n{TWO}"
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<div><p>{NOISE}</p></div><div><h1>Title</h1>{BODY_HTML}</div>",
        f"<div><h1>Title</h1>{BODY_HTML}</div><div><p>{NOISE} <button>Agree</button></p></div>",
        f'<div class="post"><div class="entry-header"><h1>Title</h1>By Me</div><div class="text">{BODY_HTML}</div></div>',
    ],
    ids=["notice before the title", "notice with a button", "title in a named header"],
)
def test_extraction_starts_at_article_title(html):
    assert main_text(html).split("\n") == ["Title", ONE, TWO, THREE]


def test_preserves_article_content():
    html = """<article><header><h1> A &amp;amp; B </h1><p>By Anyone</header>
        <p>In<b>line</b>  <a href=x>link</a>,\n 1 < 2&nbsp;&#x1F9FE;<h2 id="related-work">Related</h2>
        <ul><li>a<li>b<ol><li>c</ol></ul><pre>x\n  y</pre><table><tr><th>d<td>e</table><p>a</article>"""
    expected = [
        "A &amp; B",
        "Inline link, 1 < 2 🧾",
        "Related",
        "a",
        "b",
        "c",
        "x y",
        "d",
        "e",
        "a",
    ]
    assert main_text(html).split("\n") == expected


def test_prefers_text_with_commas_at_equal_length():
    word_list = "word " * 40
    sentence = "so, " * 49 + "end."
    assert (
        main_text(
            f"<div><div><p>{word_list}</div>a</div><div><div><p>{sentence}</div>b</div>"
        )
        == sentence
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^<>]*>|[^<]{1,9}|<", "".join(LAYOUTS.values())))
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<p><b>", "<a b='", "<!--", "<script", "</x", "<ul><li>", "<svg>"],
)
def test_parses_deeply_nested_or_unclosed_markup_in_linear_time(piece):
    assert main_text(f"<p>{ONE}</p>" + piece * 50_000) == ONE


def test_decodes_character_references_of_any_length():
    zeros, nines = "0" * 5000, "9" * 5000
    text = main_text(f"<p>&#{zeros}65; &#{nines}; &#x{nines}; &#{zeros}; &#1114109;")
    assert text == "A \ufffd \ufffd \ufffd \U0010fffd"


def test_long_class_attribute_is_not_rescanned_per_child():
    class_names = "a b " * 20_000
    headings = "<h2>Part</h2>" * 20_000
    page = f"<article class='{class_names}'><header class='{class_names}'>{headings}</header>{'<header></header>' * 20_000}{BODY_HTML}"
    assert main_text(page).split("\n") == ["Part"] * 20_000 + [ONE, TWO, THREE]


def test_handles_edge_cases_and_empty_input(spark):
    long_html = "<p>" + LONG_TEXT.replace("\n", "<p>")
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "just words": "just words",
        long_html: LONG_TEXT,
    }
    pages = documents(spark, [(None, html) for html in expected] * 2).selectExpr(
        "text AS html", "'mine' AS text"
    )
    assert (
        list(map(tuple, extract_main_text(pages).collect())) == [*expected.items()] * 2
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_output_matches_article_elements(spark, sample):
    def extract_article(html: str) -> tuple[str, int]:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        return text, len(text)

    pages = values(read_table(spark, sample, "pages"))
    assert values(main_texts(spark, sample)) == [
        (page_id, url, *extract_article(html)) for page_id, url, html in pages
    ]
