"""Main text extraction from web pages by site template removal.

The first pass hashes every block-level subtree and counts the pages it appears on per host. The second pass removes
the recurring subtrees. Frequency counts cannot detect boilerplate that varies by page, such as reader comments, or the
template of a host with only one or two pages, so elements whose markup identifies them as boilerplate are also removed.
"""

from collections.abc import Container, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from movescore.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_text,
)
from movescore.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    hash_text,
)
from movescore.llm.tasks import map_rows
from movescore.operators.skew import deduplicate_by_key, join_lookup, join_summary
from movescore.runtime import scratch_table

URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that mark a header as part of the article.
ARTICLE_NAMES = set("article entry post story".split())
MENU_LINK_DENSITY = 2 / 3
MIN_ARTICLE_FRACTION = 1 / 4

_SUBTREE_TYPE = pa.struct({"subtree": pa.int64(), "is_box": pa.bool_()})


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of its host's template.

    A container must appear on `least_pages` distinct pages regardless of host size, since sites rotate menus and ads.
    Articles can also share content, so body text must additionally appear on `sitewide_share` of the host's pages.
    """

    least_pages: int = 3
    sitewide_share: float = 0.8

    def __post_init__(self) -> None:
        if not (self.least_pages >= 2 and self.sitewide_share > 0):
            raise ValueError(
                f"A template needs two pages and a share above zero: {self}"
            )


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns and the article `text` extracted from each row's full `html`, one line per block.

    Character references are decoded and whitespace is collapsed. The text is empty if the HTML is null or has no
    article. A page whose `url` is null or has no host has no template. Duplicate pages each get their text.
    """
    templates = scratch_table(detect_page_templates(pages, thresholds), "templates")
    value_count = (
        templates.agg(F.sum(size("recurring") + size("sitewide") + 2)).first()[0] or 0
    )
    keyed = pages.select(*alias_passthrough_columns(keep), *_page_key(), "html")

    def extract(
        htmls: pa.Array, recurring: pa.ListArray, sitewide: pa.ListArray
    ) -> list[pa.Array]:
        rows = zip(htmls.to_pylist(), recurring.to_pylist(), sitewide.to_pylist())
        texts = [
            extract_article(Page(html), set(containers or ()), set(subtrees or ()))
            for html, containers, subtrees in rows
        ]
        return [pa.array(texts, pa.string())]

    inputs = [sanitize_text("html"), col("recurring"), col("sitewide")]
    joined = join_lookup(keyed, templates, ["host", "page"], value_count)
    return map_rows(
        joined, inputs, extract, "text string", keyed.columns[: len(keep)]
    ).select(*restore_passthrough_columns(keep, ["text"]))


def detect_page_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the digests of `recurring` containers and `sitewide` subtrees for each `host` and `page` hash.

    Pages are deduplicated by article so that duplicates do not turn an article into a template. Each host's template
    stays a table with one row per subtree, so array sizes are bounded by the subtree count of a single page.
    """

    def build_outlines(htmls: pa.Array) -> list[pa.Array]:
        outlines = [
            (hash_text(extract_article(page)), list(page.subtrees()))
            for page in map(Page, htmls.to_pylist())
        ]
        article_hashes, subtrees = zip(*outlines)
        return [
            pa.array(article_hashes, pa.int64()),
            pa.array(subtrees, pa.list_(_SUBTREE_TYPE)),
        ]

    keyed = pages.select(*_page_key(), "html").filter("host <> ''")
    schema = "article long, subtrees array<struct<subtree long, is_box boolean>>"
    outlines = scratch_table(
        map_rows(
            keyed, [sanitize_text("html")], build_outlines, schema, ["host", "page"]
        ),
        "outlines",
    )
    deduped = scratch_table(
        deduplicate_by_key(outlines, ["host", "article"], xxhash64("subtrees")),
        "articles",
    )
    subtree_counts = (
        deduped.select("host", inline("subtrees"))
        .groupBy("host", "subtree", "is_box")
        .count()
    )
    page_counts = deduped.groupBy("host").agg(count("*").alias("pages"))
    frequent = join_summary(
        subtree_counts.filter(col("count") >= thresholds.least_pages),
        page_counts,
        ["host"],
    )
    is_sitewide = col("count") / col("pages") >= thresholds.sitewide_share
    template = frequent.filter(col("is_box") | is_sitewide).select(
        "host", "subtree", is_sitewide.alias("is_sitewide")
    )
    flagged = join_summary(
        outlines.select("host", "page", inline("subtrees")),
        template,
        ["host", "subtree"],
    )
    return (
        flagged.filter("is_sitewide IS NOT NULL")
        .groupBy("host", "page")
        .agg(
            collect_set(when(col("is_box"), col("subtree"))).alias("recurring"),
            collect_set(when(col("is_sitewide"), col("subtree"))).alias("sitewide"),
        )
    )


def extract_article(
    page: Page, recurring: Container[int] = (), sitewide: Container[int] = ()
) -> str:
    """Return a page's article text after removing its host's template and elements marked up as boilerplate."""
    template = _find_template_elements(page, recurring, sitewide)
    is_retained = {None: True}
    in_article = {None: False}
    for element in page.elements:
        in_article[element] = in_article[element.parent] or _has_article_markup(element)
        is_retained[element] = is_retained[element.parent] and not (
            element in template or _is_boilerplate(element, page, in_article[element])
        )
    text_lengths = {
        element: element.prose for element in page.elements if is_retained[element]
    }
    for element in reversed(page.elements):
        if element.parent in text_lengths:
            text_lengths[element.parent] -= element.prose - text_lengths.get(element, 0)

    article_elements = _find_article_elements(text_lengths) or {
        _find_title_container(text_lengths)
    }
    for element in text_lengths:
        if element.parent in article_elements:
            article_elements.add(element)
    return page.text(article_elements)


def _find_template_elements(
    page: Page, recurring: Container[int], sitewide: Container[int]
) -> set[Element]:
    """Return sitewide elements, plus recurring containers that neither hold the article nor resemble its paragraphs."""
    root = page.elements[0]
    containers = [
        element
        for element in page.elements
        if element.tag in CONTAINER_TAGS and not element.title_characters
    ]
    paragraph_signatures = {
        _element_signature(node)
        for node in containers
        if node.prose and not node.has_blocks and node.digest not in recurring
    }
    return {element for element in page.elements if element.digest in sitewide} | {
        node
        for node in containers
        if node.digest in recurring
        and _element_signature(node) not in paragraph_signatures
        and (root.title_characters or 2 * node.prose <= root.prose)
    }


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names, element.has_blocks


def _page_key() -> list[Column]:
    host = regexp_extract(lower(sanitize_text("url")), URL_HOST_PATTERN, 1)
    return [host.alias("host"), xxhash64(sanitize_text("html")).alias("page")]


def _has_article_markup(element: Element) -> bool:
    return element.tag in ("article", "main") or element.names in (
        {"main"},
        {"article"},
    )


def _is_boilerplate(element: Element, page: Page, in_article: bool) -> bool:
    tag, names = element.tag, element.names
    if (
        tag in ("", "html", "body", "main")
        or tag in HEADING_TAGS
        or element.parent.tag in ("pre", "code")
    ):
        return False
    has_most_text = 2 * element.prose > page.elements[0].prose
    if has_most_text and element.title_characters and tag != "header":
        return False
    if tag == "article":
        return bool(names & COMMENT_NAMES)
    if tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES:
        return True
    is_header = (tag == "header" or "header" in names) and not names & ARTICLE_NAMES
    is_menu = (
        tag in BLOCK_TAGS
        and element.linked_characters > MENU_LINK_DENSITY * element.characters
    )
    return not in_article and (
        is_header or is_menu and not (has_most_text or element.title_characters)
    )


def _find_article_elements(text_lengths: dict[Element, int]) -> set[Element]:
    """Return the elements marked up as the article, excluding teasers, plus the title even if it is outside them."""
    marked_up = list(filter(_has_article_markup, text_lengths))
    min_length = MIN_ARTICLE_FRACTION * max(text_lengths.values())
    titled = [element for element in marked_up if element.title_characters]
    candidates = titled or [
        element for element in marked_up if text_lengths[element] > min_length
    ]
    articles = {element for element in candidates if element.tag == "article"} or set(
        candidates
    )
    return (
        articles
        if titled or not articles
        else articles | {element for element in text_lengths if element.tag == "h1"}
    )


def _find_title_container(text_lengths: dict[Element, int]) -> Element:
    """Return the innermost element with the title and most of the remaining text, or the root if there is no title."""
    innermost = root = next(iter(text_lengths))
    half_body_length = max(text_lengths[root] - root.title_characters, 0) / 2
    for element, length in text_lengths.items():
        if (
            element.title_characters
            and length - element.title_characters > half_body_length
        ):
            innermost = element
    return innermost
