"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Prose has many
characters per tag and few links. The element with the highest sum of child densities is the
content root. The minimum density on its path to the body is the threshold for any additional
content.
"""

import math
from collections import defaultdict
from collections.abc import Container
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from soundloom.llm.batches import Columns, per_text, text_bytes
from soundloom.llm.documents import with_struct_fields
from soundloom.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    PROSE_CHILD_TAGS,
    ARTICLE_TAGS,
    Element,
    ParsedPage,
)

# Fraction of link characters above which a group of links is treated as a menu.
_MENU_LINK_RATIO = 0.75


def extract_main_text(
    pages: DataFrame, html_col: str = "html", out: str = "text"
) -> DataFrame:
    """Add each page's main text, excluding menus, notices, ads, forms, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines in document order. A line break tag starts a new block.

    All rows are returned, including duplicates, without a shuffle. Pages that are null, empty or have
    no content yield an empty string. Malformed HTML is parsed leniently, and density sum ties go to
    the first element.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return {
            out: [
                extract_page_text(html.decode(errors="replace"))
                for html in batch["text"].to_pylist()
            ]
        }

    return with_struct_fields(
        pages, per_text(extract_batch, {out: "string"}, text_bytes(html_col))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = ParsedPage(html)
    body, *descendants = page.elements
    visible, boilerplate = {body: None}, []
    for element in descendants:
        if element.parent in visible and not element.unseen:
            if element.furniture and not _is_article_wrapper(element, body):
                boilerplate.append(element)
            else:
                visible[element] = None

    link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    density = {element: composite_density(element, link_ratio) for element in visible}
    content_mask = bytearray(len(page.pieces))
    for element in _find_content_subtrees(density):
        content_mask[element.start : element.stop] = b"\1" * (
            element.stop - element.start
        )
    for element in [*boilerplate, *filter(_is_menu, visible)]:
        content_mask[element.start : element.stop] = bytes(element.stop - element.start)

    fragments = (
        fragment
        for fragment, is_content in zip(page.pieces, content_mask)
        if is_content or fragment is None
    )
    blocks = (
        "".join(group).split()
        for is_separator, group in groupby(fragments, lambda fragment: fragment is None)
        if not is_separator
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def composite_density(element: Element, page_link_ratio: float) -> float:
    """Compute characters per tag, weighted to favor elements with few links and penalize link-heavy ones."""
    if not element.chars:
        return 0.0
    chars = element.chars
    link_chars = element.link_chars
    tags = max(element.tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    inverse_link_density = chars / max(link_chars, 1) * tags / max(element.links, 1)
    return chars / tags * math.log(inverse_link_density, base)


def _find_content_subtrees(density: dict[Element, float]) -> list[Element]:
    """Return the main content subtrees, given the densities of the visible elements in document order."""
    body, *descendants = density
    density_sums = defaultdict(float)
    for element in descendants:
        if element.tag in BLOCK_TAGS or element.tags > element.links:
            density_sums[element.parent] += density[element]
    content_root = max(density, key=density_sums.__getitem__)
    path = _path_to_body(content_root)
    threshold = min(map(density.get, path))

    best_in_subtree = {element: element for element in density}
    for element in reversed(descendants):
        if (
            density_sums[best_in_subtree[element]]
            > density_sums[best_in_subtree[element.parent]]
        ):
            best_in_subtree[element.parent] = best_in_subtree[element]
    dense_elements = {body: content_root}
    for element in descendants:
        if element.parent in dense_elements and density[element] >= threshold:
            dense_elements[element] = best_in_subtree[element]
    # Slogans and credits lack prose markup but can be denser than a link-heavy body, so they need a stricter threshold.
    unstructured = {
        subtree
        for subtree in dense_elements.values()
        if not (density_sums[subtree] or subtree.tag in PROSE_TAGS)
    }
    subtrees = {
        subtree
        for subtree in dense_elements.values()
        if subtree not in unstructured or density[subtree] >= density[content_root]
    }
    return _expand_to_article_bounds(
        content_root, subtrees, dense_elements, descendants
    ) or _expand_with_title(content_root, subtrees, descendants)


def _expand_to_article_bounds(
    content_root: Element,
    subtrees: set[Element],
    dense_elements: Container[Element],
    elements: list[Element],
) -> list[Element]:
    """Expand the content to the article boundaries in the markup, or return an empty list if there are none.

    Density locates the content but not its boundaries, since titles and short paragraphs score low.
    It also cannot distinguish an article from long comments next to it. The ``article`` and ``main``
    elements and the page's ``h1`` title resolve both cases.
    """
    path = _path_to_body(content_root)
    enclosing_article = next(
        (element for element in path if element.tag in ARTICLE_TAGS), None
    )
    scope = enclosing_article or content_root
    titled_elements = [
        element
        for element in elements
        if element.titles
        and (
            element in dense_elements
            or element in path
            or scope.start <= element.start < scope.stop
        )
    ]
    if articles := [element for element in titled_elements if element.tag == "article"]:
        return articles
    if enclosing_article:
        containers = {
            ancestor
            for subtree in subtrees
            for ancestor in _path_to_body(subtree)
            if ancestor.tag == enclosing_article.tag
        }
        return [
            container
            for container in containers
            if container.parent is enclosing_article.parent
        ]
    innermost = next(
        (element for element in reversed(titled_elements) if element.paragraphs > 2),
        None,
    )
    if not innermost or innermost in path[1:]:
        return []
    return _expand_with_title(
        innermost, subtrees - _find_comment_elements(elements), elements
    )


def _find_comment_elements(elements: list[Element]) -> set[Element]:
    """Find user comments (sibling blocks starting with a linked byline), plus their ancestors and descendants."""
    comments_by_parent = defaultdict(list)
    for block, first_child in {
        element.parent: element for element in reversed(elements) if element.chars
    }.items():
        if (
            block.paragraphs
            and first_child.link_chars
            and not (
                block.titles or first_child.paragraphs or first_child.tag in PROSE_TAGS
            )
        ):
            comments_by_parent[block.parent].append(block)
    comment_elements = set()
    for thread, blocks in comments_by_parent.items():
        if len(blocks) > 1:
            has_other_content = thread.titles or thread.paragraphs > sum(
                block.paragraphs for block in blocks
            )
            comment_elements.update(blocks if has_other_content else [thread])
    ancestors = set(comment_elements)
    for element in elements:
        if element.parent in comment_elements:
            comment_elements.add(element)
    for element in reversed(elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return comment_elements | ancestors


def _expand_with_title(
    content_root: Element, subtrees: set[Element], elements: list[Element]
) -> list[Element]:
    """Return the content root and subtrees, with prose expanded to its container and preceding titles added."""
    prose_tags = PROSE_TAGS | PROSE_CHILD_TAGS - {"td"}
    prose_containers = {}
    for element in elements:
        if element.tag in prose_tags:
            prose_containers[element] = prose_containers.get(
                element.parent, element.parent
            )
    content_root, subtrees = prose_containers.get(content_root, content_root), {
        prose_containers.get(subtree, subtree) for subtree in subtrees
    }
    # Ancestors of the content root also contain page layout, so keep only their direct prose children.
    wrappers = subtrees.intersection(_path_to_body(content_root)[1:])
    subtrees = {
        content_root,
        *(subtrees - wrappers),
        *(e for e in prose_containers if e.parent in wrappers),
    } - set(_path_to_body(content_root)[1:])
    titles = []
    for subtree in (
        content_root,
        min(subtrees, key=lambda subtree: (subtree.start, -subtree.stop)),
    ):
        if not (subtree.titles or subtree.tag == "h1"):
            preceding_headings = [
                e
                for e in elements
                if e.tag in HEADING_TAGS
                and e.start < subtree.start
                and e.link_chars < e.chars
            ]
            titles += [
                e
                for e in preceding_headings
                if e.tag == "h1" or e.parent is subtree.parent
            ][-1:]
    return [*subtrees, *titles]


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _is_article_wrapper(element: Element, body: Element) -> bool:
    """Return whether an element flagged as boilerplate is actually a form or layout wrapper around the article."""
    return (
        element.has_main
        or 0 < element.titles == body.titles
        and 2 * element.chars > body.chars
    )


def _is_menu(element: Element) -> bool:
    """Return whether an element is a group of links with no paragraphs, which is navigation in any position."""
    is_group = element.tag in ("div", "ol", "section", "ul") and not (
        element.paragraphs or element.titles
    )
    return (
        is_group
        and element.links > 1
        and element.link_chars > _MENU_LINK_RATIO * element.chars
    )
