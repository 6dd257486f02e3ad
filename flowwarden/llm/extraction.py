"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized for links. The element with the highest sum of child
densities is the primary content root. The lowest density on its path to the body is the threshold for additional
content. Elements that the markup identifies as boilerplate are excluded first, since a long notice or comment can be
as dense as an article.
"""

import math
import re
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from flowwarden.llm.dom import BLOCK_TAGS, HEADING_TAGS, Page
from flowwarden.llm.words import apply_text_udf
from flowwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Tags, ARIA roles and class name tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing side sidebar signup social sponsor sponsored subscribe topbar "
    "widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as x3ad9f, and names that describe the article rather than the element's role.
_IGNORED_NAME = re.compile(
    r"\b(?=\w*\d[a-z])\w+|(?<!\S)(?:tag|category|has|no|with)-\S+"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT_HEADING = re.compile(
    r"[\d\s]*((reader )?comments?|replies|leave a (comment|reply)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# Block elements that are part of the text itself rather than containers.
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Additional subtrees need this fraction of the primary root's density sum, which excludes dense but short notices.
_MIN_RATIO = 1 / 3


class _SubtreeCounts:
    """Character, tag, link character and link tag counts for each subtree, excluding ``skipped`` elements."""

    def __init__(self, page: Page, skipped: list[bool]) -> None:
        size, in_link = len(page.tags), [False]
        for tag, attributes, parent in zip(
            page.tags[1:], page.attributes[1:], page.parents[1:], strict=True
        ):
            in_link.append(in_link[parent] or tag == "a" and "href" in attributes)
        self.chars, self.link_chars, self.tags, self.link_tags = (
            [0] * size for _ in range(4)
        )
        for element, _, text in page.runs:
            if not skipped[element]:
                self.chars[element] += (length := len(text.strip()))
                self.link_chars[element] += length * in_link[element]
        self.loose_chars = [
            chars - link_chars
            for chars, link_chars in zip(self.chars, self.link_chars, strict=True)
        ]
        for element in range(size - 1, 0, -1):
            if not skipped[element]:
                parent = page.parents[element]
                self.chars[parent] += self.chars[element]
                self.link_chars[parent] += self.link_chars[element]
                self.tags[parent] += self.tags[element] + 1
                self.link_tags[parent] += self.link_tags[element] + (
                    page.tags[element] == "a"
                )

    def density(
        self, chars: int, tags: int = 0, link_chars: int = 0, link_tags: int = 0
    ) -> float:
        """Compute composite text density, adding 1 to the log's argument and base to handle pages without links."""
        if not chars:
            return 0.0
        tags = max(tags, 1)
        expected_link_chars = self.link_chars[0] / self.chars[0] * chars
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + expected_link_chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(
                chars / max(link_chars, 1) * tags / max(link_tags, 1) + 1, base + 1
            )
        )

    def densities(self) -> list[float]:
        return list(
            map(self.density, self.chars, self.tags, self.link_chars, self.link_tags)
        )

    def is_link_list(self, element: int) -> bool:
        return (
            self.link_tags[element] >= 3
            and self.link_chars[element] >= 0.75 * self.chars[element]
        )


def _boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate markers found in an element's tag and attributes."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        names = _NAME_WORD.findall(
            _IGNORED_NAME.sub(" ", f"{attributes.get('class')} {attributes.get('id')}")
        )
        markers |= (
            _BOILERPLATE_NAMES.intersection(map(str.lower, names))
            | {attributes.get("role")} & _BOILERPLATE_ROLES
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE.search(attributes.get("style") or ""):
            markers.add("hidden")
    return markers


def _boilerplate_mask(page: Page) -> list[bool]:
    """Return whether each element is marked as boilerplate, directly or through an ancestor.

    An article's own header counts as content. So does a wrapper, such as a form or ``class="sidebar-left"``, that
    contains both the page's headline or main element and more than half of its non-link text.
    """
    size = len(page.tags)
    markers = list(map(_boilerplate_markers, page.tags, page.attributes))
    for element, _, text in page.runs:
        is_leading_heading = (
            page.tags[element] in HEADING_TAGS and page.parents[element] == element - 1
        )
        if is_leading_heading and len(text) < 40 and _COMMENT_HEADING.fullmatch(text):
            markers[element - 1].add("comments")

    landmarks: list[set[str]] = [set() for _ in range(size)]
    for element in range(size - 1, 0, -1):
        landmarks[element] |= {page.tags[element]} & {"article", "h1", "main"}
        landmarks[page.parents[element]] |= landmarks[element]

    counts = _SubtreeCounts(page, [False] * size)
    skipped = [False]
    in_article = [False]
    non_link_chars = [
        chars - link_chars
        for chars, link_chars in zip(counts.chars, counts.link_chars, strict=True)
    ]
    for element in range(1, size):
        parent = page.parents[element]
        in_article.append(
            in_article[parent] or page.tags[element] in ("article", "main")
        )
        reasons = (
            markers[element] - {"header"} if in_article[element] else markers[element]
        )
        content_tags = (
            landmarks[element] - {"article"}
            if reasons & (_COMMENT_NAMES | {"aside", "related"})
            else landmarks[element]
        )
        wraps_content = content_tags and 2 * non_link_chars[element] > non_link_chars[0]
        skipped.append(skipped[parent] or bool(reasons) and not wraps_content)
    return skipped


def _density_sums(
    page: Page, counts: _SubtreeCounts, densities: list[float]
) -> list[float]:
    """Sum the child densities of each container, treating its direct text as an additional child."""
    sums = [counts.density(chars) for chars in counts.loose_chars]
    in_text_block = [False]
    for tag, parent, density in zip(
        page.tags[1:], page.parents[1:], densities[1:], strict=True
    ):
        sums[parent] += density
        in_text_block.append(
            tag in _TEXT_BLOCK_TAGS or tag not in BLOCK_TAGS and in_text_block[parent]
        )
    return [
        0.0 if is_text else total
        for is_text, total in zip(in_text_block, sums, strict=True)
    ]


def _find_content_roots(page: Page, counts: _SubtreeCounts) -> set[int]:
    """Return the primary content root and the roots of any additional content subtrees."""
    densities = counts.densities()
    sums = _density_sums(page, counts, densities)
    best = list(range(len(densities)))
    for element in range(len(best) - 1, 0, -1):
        if sums[best[element]] >= max(
            sums[best[parent := page.parents[element]]], math.ulp(0)
        ):
            best[parent] = best[element]

    headlines = [
        element
        for element, tag in enumerate(page.tags)
        if tag == "h1" and densities[element]
    ]
    titled_articles = [
        node
        for headline in headlines
        for node in page.path(headline)
        if page.tags[node] == "article"
    ]
    primary_root = max(
        (best[article] for article in titled_articles),
        key=sums.__getitem__,
        default=best[0],
    )
    if sums[primary_root] < _MIN_RATIO * _MIN_RATIO * sums[best[0]]:
        primary_root = best[0]
    path = page.path(primary_root)
    threshold = min(densities[element] for element in path)
    dense_elements = {
        next((element for element in path if page.tags[element] == "main"), 0)
    }
    roots = {primary_root}
    selector = (page.tags[primary_root], page.attributes[primary_root].get("class"))
    for element in range(1, len(best)):
        tag, parent = page.tags[element], page.parents[element]
        if parent in dense_elements and densities[element] >= threshold:
            dense_elements.add(element)
            if sums[best[element]] >= _MIN_RATIO * sums[primary_root]:
                roots.add(best[element])
        matches_root = (tag, page.attributes[element].get("class")) == selector and (
            tag == "section" or selector[1]
        )
        if parent == page.parents[primary_root] and (tag == "h1" or matches_root):
            roots.add(element)
    return _restrict_to_articles(page, path, dense_elements, roots)


def _restrict_to_articles(
    page: Page, path: list[int], dense_elements: set[int], roots: set[int]
) -> set[int]:
    """Restrict the content roots to the region spanned by ``<article>`` elements, if the primary root is in one.

    The outermost article on the primary root's path is content, as are its dense siblings, even if each has its own
    wrapper. Other roots are kept only if they are inside the lowest common ancestor of these articles.
    """
    outermost = next(
        (element for element in reversed(path) if page.tags[element] == "article"), None
    )
    if outermost is None:
        return roots
    child_on_path = {page.parents[element]: element for element in path[:-1]}
    counterparts = {0: 0}
    for element in range(1, len(page.tags)):
        candidate = child_on_path.get(counterparts.get(page.parents[element]))
        if candidate and page.tags[candidate] == page.tags[element]:
            counterparts[element] = candidate
    articles = {outermost} | {
        element for element in dense_elements if counterparts.get(element) == outermost
    }
    lca = max(set(page.path(min(articles))).intersection(page.path(max(articles))))
    end = next(
        (
            element
            for element in range(lca + 1, len(page.tags))
            if page.parents[element] < lca
        ),
        math.inf,
    )
    return articles | {root for root in roots if lca <= root < end}


def _content_mask(page: Page) -> list[bool]:
    """Return whether each element's text belongs to the main content."""
    skipped = _boilerplate_mask(page)
    counts = _SubtreeCounts(page, skipped)
    roots = _find_content_roots(page, counts)
    included, excluded = [0 in roots], [False]
    for element in range(1, len(page.tags)):
        parent = page.parents[element]
        tag = page.tags[element]
        is_menu = tag in BLOCK_TAGS and tag != "p" and counts.is_link_list(element)
        included.append(included[parent] or element in roots)
        excluded.append(
            excluded[parent] or skipped[element] or included[element] and is_menu
        )
    return [
        is_included and not is_excluded
        for is_included, is_excluded in zip(included, excluded, strict=True)
    ]


def main_text(html: str) -> str:
    """Extract a page's main content, one block per line, with whitespace collapsed and character references decoded."""
    page = Page(html)
    is_content = _content_mask(page)
    blocks = groupby(
        (run for run in page.runs if is_content[run[0]]), key=itemgetter(1)
    )
    return "\n".join(
        filter(
            None,
            (" ".join("".join(run[2] for run in runs).split()) for _, runs in blocks),
        )
    )


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the ``main_text`` of each row's full ``html``.

    Null or empty HTML and boilerplate-only pages produce an empty string. Truncated and misnested markup is parsed on
    a best-effort basis. Density ties go to the first container. Rows are processed independently, without a shuffle.
    """
    return pages.withColumn(
        "text", apply_text_udf(_extract_main_texts, "string", "html")
    )
