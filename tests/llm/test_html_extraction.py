"""Tests for main-text extraction. The inline pages are synthetic, and some have deliberately malformed markup."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import html_extraction, queries
from grantloom.llm.html_extraction import extract_main_text, parse_main_text
from grantloom.llm.html_tree import parse_page
from grantloom.llm.tables import SCHEMAS
from tests.llm.support import with_clashing_columns
from tests.support import make_df, rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the mill and the road were under water."
SECOND_PARAGRAPH = "Nobody was hurt, the council said, although several families spent the night in the school hall."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOTH = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
COMMENT_HTML = (
    "<p>Well, I, for one, think, as ever, that this, too, is wrong, and I will say so at great length.</p>"
    * 9
)
POSTS = f"<div><span>ann, 3 May</span>{COMMENT_HTML}</div>" * 3
LINKS = "".join(
    f'<li><a href="/{n}">Another story that you may, or may not, like</a>'
    for n in range(9)
)


def test_query_extracts_each_sample_article(spark, corpus, corpus_duck):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        normalized = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, normalized))

    pages = sorted(corpus_duck.sql("SELECT page_id, url, html FROM pages").fetchall())
    assert rows(queries.page_texts(spark, corpus)) == [
        (n, url, extract_article(p), len(extract_article(p))) for n, url, p in pages
    ]


@pytest.mark.parametrize(
    "page",
    [
        STORY,
        f"<div><ul>{LINKS}</ul></div><div>{STORY}</div><div>Copyright 2025</div>",
        f"<header><h1>Site</h1><p>All the news, every day.</p></header><main>{STORY}</main><footer>{COMMENT_HTML}</footer>",
        f'<div class="post">{STORY}</div><div id="comments"><article>{COMMENT_HTML}</article></div>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy now!</div><aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}</article>',
        f"<article>{STORY}<ul>{LINKS}</ul><form><p>Your address, please.</p><button>Go</button></form></article>",
        f'<body class="sidebar"><div class="page has-sidebar"><div>{STORY}</div><div class="sideBar menu">{COMMENT_HTML}',
        f'<form><div class="sidebar-layout"><main>{STORY}</main></div></form>',
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div><div class="cookieNotice">OK?</div><div class="part">{SECOND_PARAGRAPH}</div>',
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<td>Log in</table>",
        f"<table><tr><td>The Daily Example<tr><td>{STORY}<tr><td>All rights, such as they are, reserved.</table>",
        f"<div><div>{STORY}</div><div>{POSTS}</div></div>",
        f"<article>{STORY}{POSTS}</article>",
        f"<article>{STORY}<ol>{f'<li><h4>ann wrote:</h4>{COMMENT_HTML}</li>' * 2}</ol></article>",
        f'<article><p>{FIRST_PARAGRAPH} <span class="ad">Buy now!</span><p>{SECOND_PARAGRAPH}<h2 id="comments">Comments</h2></article>',
        f'<main>{STORY}<section id="cookie-notice"><h2>Cookie notice</h2>{COMMENT_HTML}</section></main>',
        f"<main>{STORY}<section><h2>2 Comments</h2>{COMMENT_HTML}</section></main>",
        f"<p>We use cookies, as everyone does.</p><article>{STORY}</article><div><p>{SECOND_PARAGRAPH}</p></div>",
        f'<div id="content"><div>{STORY}</div><div><h3>About</h3><p>We are a small paper.</p></div></div>',
        f'<div hidden>{COMMENT_HTML}</div><div style="display: none">{COMMENT_HTML}</div><div role="dialog">x</div><div>{STORY}',
        f'<script>let a = "<p>{FIRST_PARAGRAPH}</p>"</script><!-- {STORY} --><div title="a > b">{STORY}</div></span><style>p{{',
        f'<div class="content-sidebar-wrap"><article>{STORY}</article><div class="sidebar">{COMMENT_HTML}</div></div>',
        f'<article class="post comments-open">{STORY}</article><div>Printed, bound, and sold by us, in town.</div>',
        f'<div class="story">{STORY}</div><article class="comment">{COMMENT_HTML}</article>',
        f"<form><nav>Home</nav><article>{STORY}</article></form><p>Made by us, with care, in town.</p>",
        f"<form><div>{STORY}</div></form>",
        f'<div class="fixed-header"><div>{STORY}</div></div>',
        f"<article>{STORY}</article><div>{COMMENT_HTML * 9}</div>",
        f"<main><article>{STORY}</article><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></main>",
        f'<div class="content">{STORY}</div><div><article><p>Also today: the fair.</p></article></div>',
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert parse_main_text(page) == BOTH


def test_prefers_prose_over_links_without_markup_hints():
    teasers = f'<p><a href="/a">{FIRST_PARAGRAPH}</a></p>' * 6
    assert parse_main_text(f"<div><div>{teasers}</div><div>{STORY}</div></div>") == BOTH


def test_preserves_order_of_all_article_block_types():
    page = f"""<article><header><h1>Flood <em>warning</em></h1><p>By the desk</p></header>
        <section><h2>Now</h2><p>{FIRST_PARAGRAPH}</p><ul><li>one<li>t<b>w</b>o</ul></section>
        <section><blockquote>a &amp;lt; b&#233;&#x1F600;\n\t c<br>d</blockquote><p><a href="/x">Source</a></p>
        <pre>  x  =  1 < 2 </pre></section><footer>Share</footer></article>"""
    expected = [
        "Flood warning",
        "Now",
        FIRST_PARAGRAPH,
        "one",
        "two",
        "a &lt; bé😀 c d",
        "Source",
        "x = 1 < 2",
    ]
    assert parse_main_text(page).split("\n\n") == expected


@pytest.mark.parametrize("after", ["", f"<p>{FIRST_PARAGRAPH}</p>"])
@pytest.mark.parametrize("container", ["article", 'div class="content"'])
@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        ("<section><h4>Roads</h4><p>Closed.</p></section>", ["Roads", "Closed."]),
        ("<div><h4>Roads</h4><p>Closed.</p></div>", ["Roads", "Closed."]),
        (
            "<ol><li><p>Step</p><p>Go.</p></li><li><p>Step</p><p>Go.</p></li></ol>",
            ["Step", "Go."] * 2,
        ),
        (
            '<div class="wide"><table><tr class="header"><th>Depth<tr><td>3</table></div>',
            ["Depth", "3"],
        ),
        (
            "<blockquote><p>Never again</p><footer>The miller</footer></blockquote>",
            ["Never again", "The miller"],
        ),
        (
            "<figure><pre>x = 1</pre><figcaption>Code</figcaption></figure>",
            ["x = 1", "Code"],
        ),
        ("<div><p>“Go.”</p><p>They left.</p></div>", ["“Go.”", "They left."]),
        (
            '<pre><code>x = 1 <span class="comment"># metres</span></code></pre>',
            ["x = 1 # metres"],
        ),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<section id="social-impact"><h2>Social impact</h2><p>Small.</p></section>',
            ["Social impact", "Small."],
        ),
        (
            "<section><h2>Responses</h2><p>Sandbags.</p></section>",
            ["Responses", "Sandbags."],
        ),
        ("<div><b>Roads</b><p>Closed.</p></div>", ["Roads", "Closed."]),
        (
            "<header><p>In short: wet.</p><p>A lead</p></header>",
            ["In short: wet.", "A lead"],
        ),
        (
            '<blockquote><a href="/a">Never</a> <a href="/b">again</a></blockquote>',
            ["Never again"],
        ),
        (
            '<table><tr><td><a href="/a">Mill</a><td><a href="/b">Road</a></table>',
            ["Mill", "Road"],
        ),
        (
            '<ul><li><a href="/a">A report</a>, p. 3<li><a href="/b">Map</a></ul>',
            ["A report, p. 3", "Map"],
        ),
        (
            '<p>See the <a class="popup" href="/map">map</a> for more.</p>',
            ["See the map for more."],
        ),
    ],
)
def test_keeps_article_content_that_resembles_comments_or_boilerplate(
    part, blocks, container, after
):
    page = f"<nav>Home</nav><{container}><h1>Flood</h1>{STORY}{part * 2}{after}"
    assert parse_main_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *blocks * 2,
        *[FIRST_PARAGRAPH] * bool(after),
    ]


@pytest.mark.parametrize("opening", ["<article>", "<form><div><h1>Help</h1>", "<div>"])
@pytest.mark.parametrize("length", [1, 79, 80])
def test_extraction_is_independent_of_introduction_length(opening, length):
    introduction = "x" * (length - 1) + "."
    page = f"{opening}<p>{introduction}</p><div><h4>Roads</h4><p>{FIRST_PARAGRAPH}</p></div><div><h4>Mill</h4><p>{SECOND_PARAGRAPH}</p>"
    assert parse_main_text(page).removeprefix("Help\n\n").split("\n\n") == [
        introduction,
        "Roads",
        FIRST_PARAGRAPH,
        "Mill",
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="ad">{COMMENT_HTML}</div>',
        "<form><p>Your address, please.</p></form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert parse_main_text(page) == ""


PARAGRAPHS = st.tuples(st.text("ab,", min_size=1, max_size=60), st.booleans())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.recursive(
            PARAGRAPHS, lambda children: st.lists(children, min_size=1, max_size=3)
        ),
        min_size=1,
    )
)
def test_scores_match_recursive_reference(layout):
    def collect_paragraphs(node, depth):
        if isinstance(node, tuple):
            return [(depth, *node)]
        return [
            paragraph
            for child in node
            for paragraph in collect_paragraphs(child, depth + 1)
        ]

    def compute_scores(node):
        if isinstance(node, tuple):
            return []
        descendants = collect_paragraphs(node, -1)
        weights = dict(enumerate(html_extraction.ANCESTOR_WEIGHTS))
        content_score = sum(
            weights.get(d, 0) * (len(t) / 100 + (1 + t.count(",")) * (len(t) >= 25))
            for d, t, _ in descendants
        )
        non_link_ratio = sum(
            len(t) for _, t, is_link in descendants if not is_link
        ) / sum(len(t) for _, t, _ in descendants)
        return [
            content_score * non_link_ratio,
            *(score for child in node for score in compute_scores(child)),
        ]

    def render_html(node):
        if isinstance(node, tuple):
            return f"<p><a href=x>{node[0]}</a></p>" if node[1] else f"<p>{node[0]}</p>"
        return f"<div>{''.join(map(render_html, node))}</div>"

    page = parse_page(render_html(layout))
    tree = html_extraction._ScoredTree(
        page.elements, html_extraction._paragraphs(page, set(), set())
    )
    assert [
        tree.scores.get(e, 0) for e in page.elements if e.tag == "div"
    ] == pytest.approx(compute_scores(layout))
    assert tree.scores[tree.winner()] == pytest.approx(max(compute_scores(layout)))


def test_dated_entries_within_prose_are_not_treated_as_comments():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><div>{'<div><b>May 1997</b><p>Flooded.</p></div>' * 3}</div><p>{SECOND_PARAGRAPH}</p></div>"
    assert parse_main_text(page).split("\n\n") == [
        FIRST_PARAGRAPH,
        *["May 1997", "Flooded."] * 3,
        SECOND_PARAGRAPH,
    ]


def test_keeps_content_siblings_of_top_scoring_container():
    page = f"<div><h1>Flood</h1><div>{STORY * 3}</div><p>More follows.</p><div><a href='/'>Home</a></div></div>"
    assert parse_main_text(page) == "\n\n".join(["Flood", *[BOTH] * 3, "More follows."])


def test_keeps_all_unmarked_sections_under_headline():
    page = f"<div>Menu</div><div><h1>Flood</h1><div><h2>A</h2>{STORY * 3}</div><div><h2>B</h2><p>End</p></div></div>"
    assert parse_main_text(page) == "\n\n".join(["Flood", "A", *[BOTH] * 3, "B", "End"])


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>",
        "<b></i>",
        "<a href=x>y",
        "<",
        "<!--",
        '<p a="',
        "<script ",
        "&#1",
        "1",
    ],
)
def test_adversarial_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_main_text("<p>&#" + piece * 50_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </a> <td> <main> </main> <h1> <br> <nav> < > & word, =' /".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = parse_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_edge_case_rows(spark, like_a_cluster):
    records = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Home</nav>"),
        (None, "u", "bare"),
        (5, "u", STORY * 5_000),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, SCHEMAS["pages"], [*records, records[3]]), "text"
    )
    expected = [
        (None, "bare"),
        (None, "bare"),
        (1, ""),
        (2, ""),
        (3, ""),
        (5, "\n\n".join([BOTH] * 5_000)),
    ]
    assert rows(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(make_df(spark, SCHEMAS["pages"])).collect() == []
