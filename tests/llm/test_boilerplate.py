"""Tests for boilerplate removal. All pages defined here are synthetic, some with deliberately malformed HTML."""

import html
import re
from collections import Counter

import pytest

from assaylake.llm.boilerplate import extract_main_text
from assaylake.llm.html_blocks import page_blocks
from assaylake.llm.queries import page_texts, read_corpus
from tests.comparison import assert_same_rows, read_stored_rows
from tests.conftest import configured
from tests.llm.texts import SMALL_LIMITS_CONF, documents, make_prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<P>one <B>t</B>wo\n  three<p>four", ["one two three", "four"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&unknown; 1 < 2",
            ["<p> &amp; é🙂 &unknown; 1 < 2"],
        ),
        (
            '<!DOCTYPE html><title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x -->text',
            ["text"],
        ),
        (
            "<p title='a > b' data-x=it's>text</p></b></div>more<script>never closed",
            ["text", "more"],
        ),
        (
            "<p>see <span class=ad><span>buy</span> now</span>this<button>click</button><a href='cut off",
            ["see this"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000}", ["\ufffdA\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [block.text for block in page_blocks(markup)] == texts


@pytest.mark.parametrize(
    "markup",
    [
        "<form id=page><nav>Menu</nav><article><p>Story<form>Search</form></article>Log in</form>",
        "<article>Story</article><form class=comments><article>Reply</article></form>",
        "<article>Story</article><aside><form><article>Teaser</article></form></aside>",
        "<article class='post category-social tag-cookies'>Story<div class=category-menu>Menu</div></article>",
        "<div class=sidebar-right><div role=main class=beside-sidebar>Story</div>Side</div>",
    ],
    ids=range(5),
)
def test_wrapper_or_topic_class_does_not_mark_article_as_boilerplate(markup):
    assert [block.text for block in page_blocks(markup) if not block.furniture] == [
        "Story"
    ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<form><nav>Menu</nav><div><h1>Title</h1><p>Story<form>Search</form></div><footer>Us",
            ["Title", "Story"],
        ),
        (
            "<header><h1>Site</h1></header><div class=content-sidebar-wrap><article><h1>Title</h1>Story"
            "<div class=share>Share</div></article><div class=sidebar>Side</div></div>",
            ["Title", "Story"],
        ),
        (
            "<nav>Menu</nav><form><h1>Log in</h1><p>Your name<button>Go</button></form>",
            [],
        ),
        ("<div class=header><h1>Site</h1><div class=menu>Menu</div></div>", []),
        ("<aside><article><h1>Teaser</h1></article></aside>", []),
        (
            "<p>Story</p><div class=related><article><h1>Teaser</h1></article></div>",
            ["Story"],
        ),
    ],
    ids=range(6),
)
def test_only_page_level_wrappers_are_exempt_from_boilerplate_rules(markup, texts):
    assert [block.text for block in page_blocks(markup) if not block.furniture] == texts


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build an HTML page without semantic layout tags or class names."""
    menu = "".join(f"<li>Section {name}</li>" for name in "ABC")
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=c1><ul>{menu}</ul></div><div class=c2>{make_prose(page_id % 3, 12)}</div>"
        f"<div class=c3>{article}<p>Sign up to hear from us every single week.</p></div><div class=c4>© Us</div>"
    )


@pytest.mark.parametrize("limits", [{}, SMALL_LIMITS_CONF])
def test_detects_boilerplate_from_repetition_alone(spark, limits):
    articles = [
        [make_prose(10 * page_id + part + 10, 25) for part in range(3)]
        for page_id in range(30)
    ]
    articles[1].append(articles[2][0])
    articles[4] = articles[3]
    rows = [
        (
            n,
            f"https://{'www.' * (n % 2)}News.example/{n}",
            make_non_semantic_page(n, text),
        )
        for n, text in enumerate(articles)
    ]
    expected = [
        (page_id, "\n\n".join(text), 0) for page_id, text in enumerate(articles)
    ]
    rows.append(
        (
            99,
            "http://other.example/",
            f"<h1>Title</h1><div>{make_prose(0, 12)}</div><section>{make_prose(999, 50)}",
        )
    )
    expected.append((99, f"Title\n\n{make_prose(0, 12)}\n\n{make_prose(999, 50)}", 0))
    with configured(spark, limits):
        assert_same_rows(
            extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
                "page_id", "text", "marked_chars"
            ),
            expected,
        )


SECTIONS = {
    "frames": [
        "<div class=news><article class='post-{n} tag-{topic}'>{body}</article></div><aside class={topic}>Ad</aside>",
        "<div class=sport><main>{body}</main></div>",
        "<div class=blog><div id=entry-{n}>{body}</div></div>",
    ],
    "neighbours": [
        f"<nav class={name}>Menu</nav><article>{{body}}</article>"
        for name in ("news", "sport", "blog")
    ],
}


@pytest.mark.parametrize(
    ("differing", "limits"),
    [("frames", {}), ("frames", SMALL_LIMITS_CONF), ("neighbours", SMALL_LIMITS_CONF)],
)
def test_removes_per_template_notices_and_keeps_quotations_on_large_host(
    spark, differing, limits
):
    notices = [
        f"Sign up for our {name} letter, which is sent every single week."
        for name in ("news", "sport", "blog")
    ]
    rows, expected = [], []
    for n in range(300):
        article = [make_prose(10 * n + part + 10, 25) for part in range(3)]
        if n % 10 == 0:
            article.insert(1, make_prose(1, 20))
        if n % 50 == 1:
            article.insert(1, notices[(n + 1) % 3])
        body = "".join(
            f"<p>{paragraph}</p>" for paragraph in (*article, notices[n % 3])
        )
        page = SECTIONS[differing][n % 3].format(n=n, topic="x" * (n + 1), body=body)
        rows.append((n, f"https://large.example/{n}", page))
        expected.append((n, "\n\n".join(article)))
    with configured(spark, limits):
        assert_same_rows(
            extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
                "page_id", "text"
            ),
            expected,
        )


def test_preserves_article_versions_with_dedicated_template(spark):
    articles = [
        [make_prose(1, 40), make_prose(2, 40)] * (n < 6) + [make_prose(10 + n, 25)]
        for n in range(30)
    ]
    rows = [
        (
            n,
            f"https://a.example/{n}",
            f"<article class={'live' if n < 6 else 'news'}><p>{'<p>'.join(text)}</article>",
        )
        for n, text in enumerate(articles)
    ]
    expected = [(n, "\n\n".join(text)) for n, text in enumerate(articles)]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_detects_boilerplate_from_markup_on_single_page(spark):
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">We use cookies.</div>
        <main><article><header><h1>Title</h1></header><p>First.<aside>Read also</aside><blockquote>Quoted.</blockquote>
        <form><input>Search</form><p hidden>Hidden<p>Last.<section class="comments"><p>{make_prose(1, 200)}</section>
        <article>A reader writes.</article></article><div>Teaser</div></main><div role="complementary">Side</div>"""
    assert extract_main_text(
        documents(spark, [(1, "http://a.example", page)], PAGE_SCHEMA)
    ).first().text == ("Title\n\nFirst.\n\nQuoted.\n\nLast.")


def test_handles_edge_case_rows(spark):
    paragraphs = [make_prose(seed, 30) for seed in range(3000)]
    duplicate = (
        2,
        "http://a.example/",
        f"<h1>{make_prose(1, 9)}</h1><div>{make_prose(2, 20)}</div>",
    )
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "::", "<nav>Only a menu</nav>"),
        (None, None, "bare text"),
        duplicate,
        duplicate,
        (3, "http://b.example", "<p>".join(paragraphs)),
    ]
    texts = [
        "",
        "",
        "",
        "bare text",
        *[f"{make_prose(1, 9)}\n\n{make_prose(2, 20)}"] * 2,
        "\n\n".join(paragraphs),
    ]
    actual = extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert_same_rows(actual, [(*row[:2], text) for row, text in zip(rows, texts)])
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).isEmpty()


def read_input_articles(data_dir: str) -> dict[int, str]:
    articles = {}
    for page in read_stored_rows(data_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        articles[page["page_id"]] = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
    return articles


def test_extracts_article_text_from_input_pages(spark, medium_data):
    expected = [
        (page_id, text, len(text))
        for page_id, text in read_input_articles(medium_data).items()
    ]
    assert_same_rows(
        page_texts(spark, medium_data).select("page_id", "text", "n_chars"), expected
    )


def test_suffix_array_alone_keeps_articles_and_removes_footers_repeated_within_host(
    spark, medium_data
):
    articles = read_input_articles(medium_data)
    footers = {
        page["page_id"]: " ".join(
            html.unescape(
                re.search("(?s)<footer>(.*)</footer>", page["html"])[1]
            ).split()
        )
        for page in read_stored_rows(medium_data, "pages")
    }
    # Each footer contains its host name, so these counts are per host.
    footer_counts = Counter(footers.values())
    for row in extract_main_text(
        read_corpus(spark, medium_data, "pages"), use_markup=False
    ).collect():
        assert articles[row.page_id] in row.text and row.marked_chars == 0
        assert row.text.endswith(footers[row.page_id]) == (
            footer_counts[footers[row.page_id]] == 1
        )
