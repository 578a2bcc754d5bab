"""Extract article text from web pages using text density.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Per-line
text-to-tag ratios are smoothed with a Gaussian kernel, and two-means clustering sets the density
threshold. The dense lines identify a contiguous region of the page, which is extracted as a whole
so that headings and one-word paragraphs stay with the surrounding text.

Link text and elements marked up as boilerplate (menus, ads, comments) have zero weight. Text in an
``article`` or ``main`` element is weighted higher, but still competes with the rest of the page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studytrail.llm.batches import split_batches
from studytrail.llm.html_lines import HEADINGS, PROSE_TAGS, Element, Line, parse_lines

# Lines above this link density are treated as links rather than prose containing links.
_MAX_LINK_DENSITY = 0.7

# Maximum distance in lines from the title to the dense region, allowing for a byline or lead.
_MAX_TITLE_DISTANCE = 3
_TITLE_BONUS = 5

# Weight multiplier for text inside article markup.
_ARTICLE_MARKUP_BONUS = 2


def extract_articles(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    ``text`` has one line per block, with character references decoded and whitespace collapsed.
    It is empty if the page is null, empty or all boilerplate. Malformed HTML is parsed on a
    best-effort basis. ``sigma`` is the smoothing width, in lines. Null ids, null URLs and duplicate
    rows are preserved, other columns are dropped, and no shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = (
                extract_article_text(html or "", sigma)
                for html in batch["html"].to_pylist()
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_expr = "make_valid_utf8(string(html)) AS html"
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", html_expr
    )
    return typed_pages.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_lines(html.removeprefix("\ufeff"))
    eligible = _non_boilerplate_mask(lines, elements)
    non_link_chars = eligible * np.array(
        [max(0, len(line.text) - line.link_characters) for line in lines]
    )
    if not non_link_chars.any():
        return ""
    weights = non_link_chars * np.where(
        [line.element.in_article for line in lines], _ARTICLE_MARKUP_BONUS, 1
    )
    ratios = weights / np.array([max(1, line.tags) for line in lines])
    density = smooth(np.log1p(ratios), sigma)
    dense_weights = weights * (
        density >= min(threshold(density), density[non_link_chars > 0].max())
    )
    title_indices = _find_titles(lines, eligible)
    core = _find_core_lines(lines, dense_weights, title_indices)
    region = _find_article_region(
        lines,
        dense_weights,
        core,
        max((i for i in title_indices if i <= core[-1]), default=None),
    )
    content_indices = [
        i for i in region if eligible[i] and not _is_navigation(lines, i)
    ]
    return "\n".join(
        lines[i].text for i in _with_title(lines, content_indices, region, eligible)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, padding with the edge values."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split.

    A zero is appended so that a text-only page still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    n_lower = np.arange(1, len(sorted_values))
    n_upper = len(sorted_values) - n_lower
    prefix_sums = np.cumsum(sorted_values)
    mean_diff = (prefix_sums[-1] - prefix_sums[:-1]) / n_upper - prefix_sums[
        :-1
    ] / n_lower
    return sorted_values[np.argmax(n_lower * n_upper * mean_diff**2) + 1]


def _non_boilerplate_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a boolean mask of the lines not marked up as boilerplate."""
    cum_chars = np.cumsum([0, *(len(line.text) for line in lines)])
    cum_titles = np.cumsum([0, *map(_is_title, lines)])
    cum_paragraphs = np.cumsum([0, *(line.element.tag == "p" for line in lines)])

    def is_page_wrapper(element: Element) -> bool:
        """Detect page wrappers that resemble boilerplate, e.g. a form or a layout named after its sidebar."""
        n_chars, n_titles, n_paragraphs = (
            sums[element.end] - sums[element.first]
            for sums in (cum_chars, cum_titles, cum_paragraphs)
        )
        has_wrapper_tag = element.tag in ("div", "form", "article", "section")
        return (
            has_wrapper_tag
            and n_titles > 0
            and n_paragraphs > 0
            and 2 * n_chars > cum_chars[-1]
        )

    depth_deltas = np.zeros(len(lines) + 1, int)
    for element in elements:
        is_article_header = element.tag == "header" and element.in_article
        if (
            element.is_furniture
            and not is_article_header
            and not is_page_wrapper(element)
        ):
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
    outside_boilerplate = np.cumsum(depth_deltas)[:-1] == 0
    in_article = np.array([line.element.in_article for line in lines], bool)
    return outside_boilerplate | in_article & (np.diff(cum_titles) > 0)


def _find_titles(lines: list[Line], eligible: np.ndarray) -> list[int]:
    """Return the indices of the last title inside article markup and the last one outside it."""
    title_indices = (i for i in np.flatnonzero(eligible) if _is_title(lines[i]))
    return list({lines[i].element.in_article: i for i in title_indices}.values())


def _get_container(line: Line) -> Element:
    return line.element.container or line.element


def _find_core_lines(
    lines: list[Line], dense_weights: np.ndarray, title_indices: list[int]
) -> list[int]:
    """Group dense lines by markup structure and return the indices of the top-scoring group.

    A group scores higher if it follows a title, and lower if it is spread over many containers,
    which is typical of comments and teasers.
    """
    groups = defaultdict(list)
    for i in np.flatnonzero(dense_weights):
        container = _get_container(lines[i])
        groups[container.kind, container is lines[i].element].append(i)

    def score_group(group: list[int]) -> float:
        follows_title = any(
            0 < i - title_idx <= _MAX_TITLE_DISTANCE
            for title_idx in title_indices
            for i in group
        )
        containers = {_get_container(lines[i]) for i in group}
        return (
            dense_weights[group].sum()
            * (_TITLE_BONUS if follows_title else 1)
            / len(containers) ** 0.5
        )

    return max(groups.values(), key=score_group)


def _find_article_region(
    lines: list[Line], dense_weights: np.ndarray, core: list[int], title_idx: int | None
) -> range:
    """Return the line range of the smallest element around ``core`` that can hold the full article."""
    root = _get_container(lines[core[0]])
    while root.end <= core[-1]:
        root = root.parent
    if title_idx is not None and _is_in_title_section(lines, title_idx, root):
        root = _get_container(lines[title_idx])
    # A main element may contain more than the article, in which case the title identifies it.
    has_title = (
        title_idx is not None
        and root.first <= title_idx < root.end
        and root.tag == "div"
    )
    article = root
    while article.in_article and not article.is_article:
        article = article.parent
    if article.tag == "article" or not has_title:
        # Expand the region only until it covers all dense lines in the article element.
        while root is not article and _sum_over_element(
            dense_weights, root
        ) < _sum_over_element(dense_weights, article):
            root = root.parent
    if root.tag in ("", "html", "body"):
        return _expand_to_prose(lines, core[0], core[-1] + 1)
    return range(root.first, root.end)


def _sum_over_element(values: np.ndarray, element: Element) -> int:
    return values[element.first : element.end].sum()


def _is_in_title_section(lines: list[Line], title_idx: int, element: Element) -> bool:
    """Check whether ``element`` (e.g. a table) is among paragraphs in the title's container."""
    container = _get_container(lines[title_idx])
    sibling_lines = (
        line
        for line in lines[title_idx : container.end]
        if _get_container(line) is container
    )
    contains_element = container.first <= element.first and element.end <= container.end
    return (
        contains_element and sum(line.element.tag == "p" for line in sibling_lines) > 1
    )


def _with_title(
    lines: list[Line], content_indices: list[int], region: range, eligible: np.ndarray
) -> list[int]:
    """Prepend a missing title found just before the region or in a separate header inside it."""
    if not content_indices or any(_is_title(lines[i]) for i in content_indices):
        return content_indices
    for i in range(
        content_indices[0] - 1, max(content_indices[0] - _MAX_TITLE_DISTANCE, 0) - 1, -1
    ):
        if _is_title(lines[i]) and (eligible[i] or i in region):
            lead_indices = (
                j
                for j in range(i + 1, content_indices[0])
                if eligible[j] and not _is_link(lines[j])
            )
            return [i, *lead_indices, *content_indices]
    return content_indices


def _expand_to_prose(lines: list[Line], start: int, end: int) -> range:
    """Expand a range over adjacent paragraphs and headings, for articles with no enclosing element."""

    def is_continuation(line: Line, neighbour: Line) -> bool:
        same_container = line.element.container is neighbour.element.container
        return same_container and line.element.tag in PROSE_TAGS and not _is_link(line)

    while start > 0 and is_continuation(lines[start - 1], lines[start]):
        start -= 1
    while end < len(lines) and is_continuation(lines[end], lines[end - 1]):
        end += 1
    return range(start, end)


def _is_title(line: Line) -> bool:
    return line.element.tag == "h1"


def _is_navigation(lines: list[Line], index: int) -> bool:
    """Check whether a line is a link, excluding isolated paragraph or list item links within text."""
    neighbours = lines[max(index - 1, 0) : index] + lines[index + 1 : index + 2]
    is_isolated = lines[index].element.tag in PROSE_TAGS and not any(
        map(_is_link, neighbours)
    )
    return _is_link(lines[index]) and not is_isolated


def _is_link(line: Line) -> bool:
    is_mostly_link = line.link_characters > _MAX_LINK_DENSITY * len(line.text)
    return is_mostly_link and line.element.tag not in HEADINGS
