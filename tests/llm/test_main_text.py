"""Test main-text extraction on synthetic HTML pages."""

import pytest

from gaugeflow.llm.html_blocks import parse_page
from gaugeflow.llm.main_text import extract_content_blocks, main_text
from tests.building import apply_column_function
from tests.llm.building import prose


def make_sentence(seed, n_words=60):
    return " ".join(prose(seed, n_words).split()) + "."


def make_link_list(n):
    return (
        "<ul>"
        + "".join(f'<li><a href="/{i}">{make_sentence(i, 3)}</a>' for i in range(n))
        + "</ul>"
    )


BLOCKS = [
    "Title",
    make_sentence(1),
    "Yes.",
    "Part two",
    "first",
    "second",
    make_sentence(2),
    "a link, too",
]
BODY = (
    "<p>{1}<p>{2}</p><h2>{3}</h2><ul><li>{4}<li>{5}</ul><blockquote><p>{6}</blockquote>"
    "<p>a <a href='/x?a>b'>link</a>, <b>t</b>oo</p>"
).format(*BLOCKS)
COMMENTS = "".join(
    f"<div><b>user</b><p>{make_sentence(10 + n, 90)}</p></div>" for n in range(9)
)
SHORT_COMMENTS = "".join(
    f"<div class=c{n}><p>{make_sentence(10 + n, 12)}</p></div>" for n in range(30)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{make_link_list(9)}</nav></header><main><article><header><h1>"
    f"Title</h1><p>By us, today.</p></header>{BODY}<footer>Tags: a, b.</footer></article><section "
    f"id=comments>{COMMENTS}</section></main><aside><p>{make_sentence(3, 300)}</aside><p>{make_sentence(4)}",
    "class names": f"<div class='cookieNotice'>{make_sentence(5)}</div><div class=post><h1>Title</h1>"
    f"<div class='ad-slot'>{make_sentence(6)}</div>{BODY}</div><div class=comment-list>{COMMENTS}</div>",
    "no hints": f"<div class=a>{make_link_list(30)}</div><div class=b><h1>Title</h1><div class=e>{BODY}"
    f"</div></div><div class=d>{SHORT_COMMENTS}</div><div class=f>(c) 2024. All rights reserved.</div>",
    "no names": f"<div><div><p>{make_sentence(4, 20)}</div><div><h1>Title</h1>{BODY}</div><div>"
    f"<p>{make_sentence(5, 15)}</p>{make_link_list(4)}</div><div>Imprint, terms.</div></div>",
    "a box per block": "<div class='c3ad9 has-comments'><h1>Title</h1>"
    + "".join(f"<div><p>{block}</div>" for block in BLOCKS[1:-2])
    + "<div><p>{}<p>{}</div></div><div class=c4><p>Imprint, terms.</div>".format(
        *BLOCKS[-2:]
    ),
    "teasers": f"<div><h1>Site</h1></div><main><article><h1>Title</h1>{BODY}<article><p>"
    f"{make_sentence(3, 90)}</article></article><article><p>{make_sentence(4, 200)}</article></main>",
    "long column": f"<div class=k1><h1>Title</h1>{BODY}</div><div class=k2><p>{make_sentence(3, 130)}",
    "wrapped": f"<form><div class='has-sidebar'><div><h1>Title</h1>{BODY}<div hidden>{make_sentence(7)}"
    f"</div><ol>{make_link_list(5)}</ol></div><div class=sidebar>{make_sentence(8, 20)}</div></div></form>",
    "table": f"<table><tr><td class=l>Menu{make_link_list(9)}<td class=m><h1>Title</h1>{BODY}"
    "<tr><td class=r>Imprint, terms.</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout):
    head = "<!DOCTYPE html><title>Tab</title><style>p{}</style><script>x='</p><p>no'</script>"
    assert (
        extract_content_blocks(
            parse_page(f"{head}<body>{LAYOUTS[layout]}<!-- <p>no -->")
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    "intruder",
    [
        "<span hidden>No, <span>not</span> this.</span>",
        "<SPAN STYLE='display: none'>No.</SPAN>",
        "<ins class=adsbygoogle>Buy now, cheap.</ins>",
        "<p><span class=ad>Never closed.</p>",
        "<cookie-banner><p>We use cookies, many.</p></cookie-banner>",
        "<div aria-label=Advertisement><p>Buy now, cheap.</p></div>",
        "<section id=comments-section><p>Nice, thanks.</p></section>",
        "<div itemprop=comment><p>Nice, thanks.</p></div>",
        "<label>Your address:</label><input hidden>",
    ],
)
def test_drops_boilerplate_inside_article(intruder):
    page = f"<article><h1>Title</h1>{intruder}{BODY}{intruder}</article>"
    assert extract_content_blocks(parse_page(page)) == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=content-sidebar-wrap><article><h2>Title</h2>{BODY}</article>"
        f"<div class=sidebar>{make_sentence(7, 20)}</div></div>",
        f"<div class='overflow-hidden print:hidden'><h2>Title</h2>{BODY}</div>",
        f"<article><h2 id=social-history>Title</h2><section id=side-effects>{BODY}</article>",
        f"<article><p title='a hidden gem'><span class=comment>Title</span></p>{BODY}</article>",
        f"<div itemprop=articleBody><h2>Title</h2>{BODY}</div><div><p>{make_sentence(8, 200)}</div>",
        f"<div><h1>Title</h1>{BODY}<h2>2 Comments</h2><p>{make_sentence(5)}<p>{make_sentence(6)}</div>",
        f"<div><h2>Title</h2>{BODY}</div><div id=comments><article>{COMMENTS}</article></div>",
    ],
    ids=[
        "wrapper",
        "styles",
        "anchors",
        "tooltip",
        "marked body",
        "heading",
        "long comments",
    ],
)
def test_misleading_markup_does_not_drop_or_add_blocks(page):
    assert extract_content_blocks(parse_page(page)) == BLOCKS


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>Only a frame.</footer>": "",
        "plain\n text: 1 < 2": "plain text: 1 < 2",
        "<P>&lt;b&gt; &amp;amp;&nbsp; &#x1F600;<br>x</i></div>": "<b> &amp; 😀 x",
        "<p>same</p><p>same</p><script>cut off": "same\n\nsame",
        "one, two.</p>three, four.": "one, two.\n\nthree, four.",
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 20_000 + "deep" + "<a " * 20_000: "deep",
        "<p>word, word." * 50_000: "\n\n".join(["word, word."] * 50_000),
    }
    assert (
        apply_column_function(spark, main_text, [*cases, *cases])
        == [*cases.values()] * 2
    )
