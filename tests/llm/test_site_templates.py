"""Tests for main-text extraction. The pages built in these tests are synthetic."""

import html
import re
import time
from collections import Counter
from statistics import mode
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from movescore.llm import queries
from movescore.llm.html_tree import Page
from movescore.llm.site_templates import extract_main_text, extract_article
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import prose, read_rows
from tests.support import collect_by_key, records

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    texts = collect_by_key(
        extract_main_text(
            create_local_dataframe(spark, rows, PAGE_SCHEMA).repartition(3)
        ),
        "page_id",
    )
    return [texts[page_id]["text"] for page_id in range(len(pages))]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    return (
        f'<div class="k{page_id}"><p>Welcome to  our site</p></div><div>Offer number {page_id % 4}: buy now</div>'
        f"<div>{''.join(f'<p>{block}' for block in blocks)}<p>Thanks for reading</div><div>All rights\nreserved</div>"
    )


def extract_reference_article(sample_html: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", sample_html, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_sample_page_texts_match_reference_articles(spark, medium_dir):
    texts = collect_by_key(queries.page_texts(spark, medium_dir), "page_id")
    for page in read_rows(medium_dir, "pages"):
        text = extract_reference_article(page["html"])
        expected = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert texts.pop(page["page_id"]) == expected
    assert not texts


def test_extracts_articles_from_largest_sample_host_without_semantic_markup(
    spark, large_dir
):
    pages = read_rows(large_dir, "pages")
    largest_host = mode(urlsplit(page["url"]).hostname for page in pages)
    pages = [page for page in pages if urlsplit(page["url"]).hostname == largest_host]
    semantic_tag_pattern = re.compile(r"<(/?)(?:nav|div|article|footer|a)\b[^>]*>")
    non_semantic_pages = [
        (
            page["url"],
            semantic_tag_pattern.sub(r"<\1div>", page["html"]).replace("h1>", "h2>"),
        )
        for page in pages
    ]
    texts = extract_page_texts(spark, non_semantic_pages)
    boilerplate = [
        re.findall(r"<(nav|div|footer)(.*?)</\1>", page["html"], re.DOTALL)
        for page in pages
    ]
    element_counts = Counter(
        element for elements in boilerplate for element in elements
    )
    is_recurring = [
        min(map(element_counts.get, elements)) >= 3 for elements in boilerplate
    ]
    assert [
        text == extract_reference_article(page["html"])
        for text, page in zip(texts, pages)
    ] == is_recurring
    assert sum(is_recurring) > 0.8 * len(pages)


def test_removes_recurring_boilerplate_but_keeps_recurring_paragraph_in_article(spark):
    articles = [
        [
            f"Title {n}",
            prose(n, 30),
            "A much quoted line" if n % 2 else prose(-n - 1, 9),
        ]
        for n in range(12)
    ]
    template = "<article><h1>{}</h1><div>{}</div><div class=x>Offer {offer}</div><div>{}</div></article>"
    pages = [
        ("http://a.example/", template.format(*blocks, offer=n % 3))
        for n, blocks in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join(blocks) for blocks in articles
    ]


def test_removes_boilerplate_on_three_pages_regardless_of_host_size(spark):
    banners = ["Section offer"] * 3 + ["Only twice"] * 2 + [""] * 995
    template = "<article><h1>Title {}</h1><p>{}</p><div class=x>{}</div></article>"
    pages = [
        ("http://a.example/", template.format(n, prose(n, 9), banner))
        for n, banner in enumerate(banners)
    ]
    expected = [
        f"Title {n}\n{prose(n, 9)}" + "\nOnly twice" * (banner == "Only twice")
        for n, banner in enumerate(banners)
    ]
    assert extract_page_texts(spark, pages) == expected


@pytest.mark.parametrize("broadcast_values", [4_000_000, 0])
def test_recurring_subtree_removal_is_scoped_to_host(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr("movescore.operators.skew.BROADCAST_VALUES", broadcast_values)
    articles = [
        [prose(n, 30), "A much quoted line" if n % 2 else prose(-n - 1, 9)]
        for n in range(20)
    ]
    urls = ["https://News.example:8080/a", "http://user@news.example/b?x=1"] * 10
    pages = [
        (url, make_non_semantic_page(page_id, articles[page_id]))
        for page_id, url in enumerate(urls)
    ]
    *same_host_texts, other_host_text, null_host_text = extract_page_texts(
        spark, [*pages, ("http://other.example/", pages[0][1]), (None, pages[0][1])]
    )
    assert same_host_texts == ["\n".join(blocks) for blocks in articles]
    assert other_host_text == null_host_text and other_host_text.startswith(
        "Welcome to our site\nOffer number 0"
    )


def test_article_on_duplicate_pages_is_not_treated_as_template(spark):
    articles = [[prose(max(page_id, 11), 30)] for page_id in range(24)]
    pages = [
        (f"http://a.example/{n}", make_non_semantic_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    mirrored_pages = [
        (
            f"http://b.example/{n}",
            f"<div class=ad>ad {n}</div><article><p>Same</article>",
        )
        for n in range(9)
    ]
    assert (
        extract_page_texts(spark, pages + mirrored_pages)
        == [blocks[0] for blocks in articles] + ["Same"] * 9
    )


def test_returns_text_for_null_empty_duplicate_and_very_long_pages(spark):
    long_page = (3, "http://a.example/", "<p>many words" * 30_000)
    rows = [(None, None, None), (2, "no url", ""), long_page, long_page]
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS recurring"
    )
    actual = records(extract_main_text(pages_df, keep=["page_id", "host", "text"]))
    sizes = [(row["page_id"], row["host"], len(row["text"])) for row in actual]
    assert sizes == [(None, 2, 0), (2, 2, 0), (3, 2, 329_999), (3, 2, 329_999)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>caf&eacute; &#x41;&#66; &amp;lt; a&nbsp;b\n\t c </p><p> </p>tail",
            "café AB &lt; a b c\ntail",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<!-- no --> <a href=x>link</a> here",
            "unbroken line link here",
        ),
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><p hidden>no<p>yes<button>no</button>",
            "yes",
        ),
        ("<ul><li>one<ul><li>two</ul>rest<li>three</ul>", "one\ntwo\nrest\nthree"),
        ("<table><tr><td class=menu>a<td>b<tr><td>c", "b\nc"),
        (
            "<div>stray</div><h1>Title</h1><article><p>The body</p></article>",
            "Title\nThe body",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>Body<footer>f</footer>",
            "T\nBody",
        ),
        (
            "<div>stray</div><main><h1>Title</h1><article><p>The body</p></article></main>",
            "Title\nThe body",
        ),
        (
            "<article><h1>T</h1><p>B<div class='inline-ad'>x</div><aside>y</aside><form>z</form>E</article>",
            "T\nB\nE",
        ),
        (
            "<div class=post><p>Body</div><div id=userComments><article><p>A long reader comment</article></div>",
            "Body",
        ),
        (
            "<div>May</div><div><div><h1>T</h1></div><p>The long body</div><div>Nice!</div>",
            "T\nThe long body",
        ),
        (
            "<article><p>The whole long story</article><article><p>More</article>",
            "The whole long story",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>Body<div class=sidebar>s</div></div></form>",
            "T\nBody",
        ),
        (
            "<div><a href=1>Home</a> | <a href=2>About</a></div><div><h2><a href=3>Title</a></h2><p>Body",
            "Title\nBody",
        ),
        (
            "<article><pre><span class=comment># note</span> x = 1</pre><p><a href=1>link</a>",
            "# note x = 1\nlink",
        ),
        ("<nav><b>menu</nav><b><p>one</b> two</p></i></div>", "one two"),
        (
            "<P TITLE='a > b'>1 < 2 <!-- <p>no --> <!-->yes</P><DIV CLASS = \"x AD\">no</DIV>",
            "1 < 2 yes",
        ),
        (
            "<script src='a'/><p>one<svg/> two<SCRIPT>'</scripts>'</script ><div class=ad id=a/>no</div>",
            "one two",
        ),
        ("<p title='class=ad hidden'>shown<p>cut off<a href='x", "shown\ncut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_from_single_page(page, text):
    assert extract_article(Page(page)) == text


@pytest.mark.parametrize(
    "unclosed",
    ["<a ", "<a b='", "</", "<!--", "<![", "<?", "<script ", "<style></style "],
)
def test_repeated_unclosed_markup_parses_within_time_limit(unclosed):
    start_time = time.process_time()
    assert (
        extract_article(Page("<p>The article</p>" + unclosed * 200_000))
        == "The article"
    )
    assert time.process_time() - start_time < 5


HTML_TAGS = "p div li td tr a b article main h1 nav script svg br".split()
HTML_FRAGMENTS = [
    *(f"<{end}{tag}>" for tag in HTML_TAGS for end in ("", "/")),
    "<",
    "<![",
    "<!--",
    "<?",
    "&#",
    "&#xd800;",
    " x ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)))
def test_malformed_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_article(Page("".join(fragments)))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )
