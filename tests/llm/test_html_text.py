import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seamline.llm import html_marks, html_text
from seamline.llm.html_text import extract_text, extract_main_text
from tests.comparison import get_physical_plan, rows
from tests.llm import plain_html
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

PARAGRAPHS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 70),
]
BODY = """<p>{}</p><h2>Part two</h2><p>{}<p>{}</p>
    <ul><li>first<li>second</ul><blockquote><p>Quoted</p></blockquote><p>{}</p>"""
ARTICLE = "<h1>The headline</h1>" + BODY.format(*PARAGRAPHS)
EXPECTED = "The headline\n{}\nPart two\n{}\n{}\nfirst\nsecond\nQuoted\n{}".format(
    *PARAGRAPHS
)

LINKS = "".join(
    f'<li><a href="/{number}">{generate_text(number, 6)}</a></li>'
    for number in range(12)
)
NOTICE = f"<p>{generate_text('notice', 22)}</p>"


def render_comments(open_tag: str, close_tag: str, n_words: int = 30) -> str:
    return "".join(
        f"{open_tag}<b>Reader</b><p>{generate_text(('comment', n), n_words)}</p>{close_tag}"
        for n in range(8)
    )


LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}
        <aside>{NOTICE}</aside><footer>Filed under news.</footer></article>
        <section id="comments">{render_comments("<article>", "</article>", 300)}</section></main>
        <form>{NOTICE}<button>Send</button></form><footer>{NOTICE}</footer>""",
    "class names": f"""<div class="cookieBanner">{NOTICE}</div><div class="post">{ARTICLE}
        <div class="ad-slot">{NOTICE}</div></div><div id="sidebar">{NOTICE * 9}</div>""",
    "meaningless names": f"""<div class="qa"><ul>{LINKS}</ul></div><div class="qb">{generate_text("advert", 15)}</div>
        <div class="qc"><div class="qd">{ARTICLE}</div><div class="qe"><h3>More</h3>{NOTICE}</div>
        <div class="qf">{render_comments('<div class="qg">', "</div>")}</div></div><div class="qh">{NOTICE}</div>""",
    "numbered names": f"""<div class="c1">{NOTICE}</div><div class="c2">{ARTICLE}</div>
        <div class="c3">{NOTICE}</div>""",
    "no names": f"<div><ul>{LINKS}</ul></div><div>{NOTICE}</div><div>{ARTICLE}</div><div>{NOTICE}</div>",
    "boxed paragraphs": f"""<div class="m">{ARTICLE.replace("<p>Short.", "<div><p>Short.</div>")}</div>
        <div>{NOTICE}</div>""",
    "table": f"""<table><tr><td class="l"><ul>{LINKS}</ul><td class="m">{ARTICLE}<td class="r">{NOTICE}</table>""",
    "misleading wrappers": f"""<form id="page"><div class="has-sidebar"><div class="text">{ARTICLE}</div>
        <div class="sidebar">{NOTICE}</div></div></form><div>All rights reserved.</div>""",
    "two headlines": f"""<div class="w"><div class="t"><h1>Site</h1></div>
        <div class="m">{ARTICLE}<div class="n">{generate_text("notice", 12)}</div></div></div>""",
    "headline apart": f"""<article><header><h1>The headline</h1></header>
        <div class="x"><div class="y">{BODY.format(*PARAGRAPHS)}</div></div><ul class="z">{LINKS}</ul></article>""",
    "lesser headline": f"""<div class="s"><h2>The headline</h2><div class="t">{BODY.format(*PARAGRAPHS)}</div></div>
        <div class="e"><h2>More</h2>{NOTICE}</div>""",
    "headline above": f"""<div class="t"><h1>The headline</h1></div><article>{BODY.format(*PARAGRAPHS)}</article>
        <div class="e">{NOTICE}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x = "</p><p>no"</script></head>'
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>no -->{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize("n_words", [60, 600])
def test_merges_headline_and_summary_with_sibling_body(n_words):
    summary = generate_text("summary", 25)
    text = generate_text("text", n_words)
    header = f'<div class="b"><h1>The headline</h1><p>{summary}</p></div>'
    html = f'<div class="a">{header}<div class="c"><p>{text}</p></div></div>'
    assert extract_main_text(html) == f"The headline\n{summary}\n{text}"


def test_prefers_short_article_over_longer_boilerplate_without_class_hints():
    text = generate_text("text", 12)
    html = f"""<div class="a">{NOTICE}</div><div class="b"><div class="c"><h1>The headline</h1><p>{text}</p></div>
        <div class="d">{NOTICE}<form></form></div></div><div class="e">{NOTICE}<ul>{LINKS}</ul></div>"""
    assert extract_main_text(html) == f"The headline\n{text}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_excludes_comment_after_short_article(tag):
    text = generate_text("text", 35)
    html = f'<div class="a"><{tag} class="b"><h1>The headline</h1><p>{text}</p></{tag}><div class="c">Nice one</div>'
    assert extract_main_text(html) == f"The headline\n{text}"


def test_keeps_article_paragraph_with_high_link_density():
    html = f'<article><div>{PARAGRAPHS[0]}</div><p>See <a href="/">the whole of this report</a></p></article>'
    assert extract_main_text(html) == f"{PARAGRAPHS[0]}\nSee the whole of this report"


TEN_PARAGRAPHS = [generate_text(("paragraph", number), 40) for number in range(10)]


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def wrap_in_boilerplate(content: str) -> str:
    return f"<nav><ul>{LINKS}</ul></nav>{content}<footer>{NOTICE}</footer>"


@pytest.mark.parametrize("n_paragraphs", [1, 10])
@pytest.mark.parametrize(
    "page",
    [
        wrap_in_boilerplate(
            '<main><article class="post tag-social-media">{}</article></main>'
        ),
        wrap_in_boilerplate('<div class="content no-sidebar">{}</div>'),
        wrap_in_boilerplate(
            '<div class="sidebar-layout"><div class="widget">{}</div></div>'
        ),
        f"<form>{wrap_in_boilerplate('<div>{}</div>')}</form>",
        f"<form>{wrap_in_boilerplate('<article>{}</article>')}</form>",
    ],
    ids=range(5),
)
def test_ratio_scores_override_boilerplate_hint_on_article(page, n_paragraphs):
    texts = TEN_PARAGRAPHS[:n_paragraphs]
    assert extract_main_text(
        page.format(f"<h2>The headline</h2>{render_paragraphs(texts)}")
    ) == "\n".join(["The headline", *texts])


@pytest.mark.parametrize("box", ['section class="comments"', "aside", "div hidden"])
def test_drops_long_boilerplate_inside_short_article(box):
    text = generate_text("text", 10)
    boilerplate = f"<{box}><h3>Readers write</h3>{render_paragraphs(TEN_PARAGRAPHS)}</{box.split()[0]}>"
    assert (
        extract_main_text(
            f"<article><h1>The headline</h1><p>{text}</p>{boilerplate}</article>"
        )
        == f"The headline\n{text}"
    )


@pytest.mark.parametrize("n_before", [2, 8])
@pytest.mark.parametrize("box", ["div id", "div class", "section id"])
@pytest.mark.parametrize("name", ["binary-search", "related-work", "side-effects"])
def test_keeps_content_section_with_boilerplate_like_name(name, box, n_before):
    section = f'<{box}="{name}"><h2>Part</h2>{render_paragraphs(TEN_PARAGRAPHS[n_before:])}</{box.split()[0]}>'
    page = wrap_in_boilerplate(
        f"<article><h1>The headline</h1>{render_paragraphs(TEN_PARAGRAPHS[:n_before])}{section}</article>"
    )
    assert extract_main_text(page) == "\n".join(
        ["The headline", *TEN_PARAGRAPHS[:n_before], "Part", *TEN_PARAGRAPHS[n_before:]]
    )


@pytest.mark.parametrize(
    ("box", "n_before"), [("article", 0), ("article", 5), ("article", 10), ("div", 5)]
)
@pytest.mark.parametrize(
    ("insert", "lines"),
    [
        (
            '<div class="x"><div class="y"><pre>a=1 <span class="comment"># a</span></pre></div></div>',
            ["a=1 # a"],
        ),
        ("<div><div><table><tr><th>Year<td>2025</table></div></div>", ["Year", "2025"]),
        ('<div class="formula">E = mc2</div>', ["E = mc2"]),
        (
            '<ul><li><a href="/a">First source</a><li><a href="/b">Second</a></ul>',
            ["First source", "Second"],
        ),
        (
            "<code-sample><p>Boxed <my-time>today</my-time>.</p></code-sample>",
            ["Boxed today."],
        ),
        (
            '<p>Before <span class="ad">Buy <span>it</span> now!</span> and after.</p>',
            ["Before and after."],
        ),
        ('<span class="ad">Buy now, pay later.</span>', []),
        (f'<ins class="advert">{NOTICE}</ins>', []),
        (
            f'<comment-list class="comments">{render_comments("<div>", "</div>")}</comment-list>',
            [],
        ),
        (f"<reader-comments>{render_paragraphs(TEN_PARAGRAPHS)}</reader-comments>", []),
        (f'<div class="related-posts"><h3>Related</h3><ul>{LINKS}</ul></div>', []),
    ],
    ids=range(11),
)
def test_keeps_embedded_content_and_drops_embedded_boilerplate(
    insert, lines, box, n_before
):
    before = TEN_PARAGRAPHS[:n_before]
    after = TEN_PARAGRAPHS[n_before:]
    page = wrap_in_boilerplate(
        f"<{box}><h1>The headline</h1>{render_paragraphs(before)}{insert}{render_paragraphs(after)}</{box}>"
    )
    assert extract_main_text(page) == "\n".join(
        ["The headline", *before, *lines, *after]
    )


def test_extracts_sample_pages_without_boilerplate_keywords(larger_folder, monkeypatch):
    monkeypatch.setattr(html_marks, "FURNITURE_WORDS", set())
    for page in pq.read_table(f"{larger_folder}/pages.parquet")["html"].to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        assert extract_main_text(page) == "\n".join(filter(None, lines))


@pytest.mark.parametrize(
    "layout", ["meaningless names", "numbered names", "no names", "table"]
)
def test_ratio_scores_find_article_without_markup_hints(layout, monkeypatch):
    monkeypatch.setattr(html_text, "BOOSTS", dict.fromkeys(html_text.BOOSTS, 1.0))
    monkeypatch.setattr(html_text, "MARK_WEIGHT", 1.0)
    page = LAYOUTS[layout].replace("h1>", "h2>")
    assert extract_main_text(page) == EXPECTED
    monkeypatch.setattr(html_text, "_fused_ratio", lambda *_: 1.0)
    assert extract_main_text(page) != EXPECTED


def test_scoring_matches_reference_implementation():
    extracted_fractions = []
    for seed in range(300):
        page = plain_html.generate_random_page(random.Random(seed))
        expected = plain_html.reference_main_text(page)
        assert extract_main_text(page) == expected
        extracted_fractions.append(len(expected) / len(re.sub("<.*?>", "", page)))
    assert sum(0.2 < fraction < 0.9 for fraction in extracted_fractions) > 100


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x41;&copy; <b>bo</b>ld </p>",
            "a&b <i> éA© bold",
        ),
        ("<p><b>one<br><p>two<br><br>three", "one\ntwo\nthree"),
        (
            '<p title="a > b">see <a href="/">this</a> page, <span hidden>not</span>now</p>',
            "see this page, now",
        ),
        (
            '<p>shown</p><div style="display: none"><p>not shown at all, ever</p></div>',
            "shown",
        ),
        ("plain text", "plain text"),
        ("<p>cut off <a title='in a quote", "cut off"),
        (f"<nav>{NOTICE}</nav><ul>{LINKS}</ul>", ""),
        ("<p>a" + "<article><p>a" * 999, "\n".join("a" * 999)),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
    ],
    ids=range(10),
)
def test_extracts_text_blocks(html, text):
    assert extract_main_text(html) == text


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<![|--|p|li|td|h1|svg|script|article|nav|a|&|#x|d800|;|'|x.| ".split(
                "|"
            )
        )
    )
)
def test_arbitrary_markup_yields_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert text.encode() == b"" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    data = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        *[(3, "u", "<p>b")] * 2,
        (4, "u", "<p>long" * 50_000),
    ]
    result = extract_text(
        with_conflicting_columns(spark.createDataFrame(data, PAGES_SCHEMA))
    )
    expected_short_rows = [
        (None, "u", "a"),
        (1, None, ""),
        (2, "u", ""),
        (3, "u", "b"),
        (3, "u", "b"),
    ]
    assert rows(result) == [
        *expected_short_rows,
        (4, "u", "\n".join(["long"] * 50_000)),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_empty_input(spark):
    assert extract_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
