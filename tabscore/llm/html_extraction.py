"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio. Per-line ratios are smoothed with a Gaussian kernel so that a
short line between paragraphs is classified with them, and two-means clustering finds the threshold
between content and boilerplate. Each region with content lines is then expanded to its element's
boundaries, which retains titles and short closing lines. Pages are processed independently, so
extraction needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabscore.cluster import spread
from tabscore.functions.runs import sizes_to_offsets
from tabscore.llm.expressions import null_to_empty
from tabscore.llm.html_lines import CONTAINER_TAGS, Block, Line, parse_page
from tabscore.operators.batches import Batches, map_batches

# Weight multiplier for lines in an article or main element, applied again in the title's container.
MARKUP_BONUS = 4.0

_ROOT_TAGS = ("html", "body")
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre".split())
_block_signature = attrgetter("container", "tag", "style_class")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row.

    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. ``sigma`` is the smoothing width in lines. Null pages and pages without
    content produce an empty string. Pages are parsed in full, even if long or malformed. Null ids
    and URLs are passed through, and duplicate rows are preserved. Other columns are ignored, and
    empty input returns an empty result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = [main_text(html.as_py(), sigma) for html in batch["html"]]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), null_to_empty("html")
    )
    return map_batches(
        spread(input_df), extract_batches, "page_id long, url string, text string"
    )


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines, blocks = parse_page(html)
    char_counts = np.array([len(line.text) for line in lines], np.int64)
    is_candidate = ~_boilerplate_mask(lines, blocks, char_counts)
    if not is_candidate.any():
        return ""
    non_link_chars = (
        np.maximum(char_counts - [line.link_chars for line in lines], 1) * is_candidate
    )
    weights = non_link_chars * _compute_markup_bonus(lines, blocks, is_candidate)
    ratios = weights / np.maximum([line.n_tags for line in lines], 1)
    smoothed = gaussian_smoothing(np.sqrt(ratios), sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[is_candidate].max())
    is_content = is_candidate & (smoothed >= threshold)

    is_selected = is_candidate & _content_region_mask(
        lines, weights * is_content, is_candidate
    )
    return "\n".join(lines[index].text for index in np.flatnonzero(is_selected))


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a normalized Gaussian kernel truncated at three ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal two-means split, with a zero appended."""
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    centered_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[1 + np.argmax(centered_cumsum**2 / (n_low * n_low[::-1]))]


def _block_coverage_mask(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    """Return a mask of the lines covered by any of the blocks."""
    deltas = np.zeros(n_lines + 1, np.int64)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _boilerplate_mask(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines in blocks that are marked as boilerplate or are mostly links with no prose.

    Boilerplate markers are ignored on wrappers that contain a title and most of the page's text,
    and for headings in an article's own header.
    """
    prefix_sums = [
        sizes_to_offsets(values).tolist()
        for values in (
            char_counts,
            [line.link_chars for line in lines],
            [line.n_links for line in lines],
            [line.block.tag == "h1" for line in lines],
            [line.block.tag == "p" and not line.link_chars for line in lines],
        )
    ]
    page_size = char_counts.sum()

    def is_boilerplate(block: Block) -> bool:
        size, link_size, n_links, n_titles, n_paragraphs = (
            sums[block.end] - sums[block.first] for sums in prefix_sums
        )
        if (
            block.tag in ("div", "section", "article", "form")
            and n_titles
            and 2 * size > page_size
        ):
            return False
        may_be_menu = not (n_titles or n_paragraphs) and block.tag not in (
            *_ROOT_TAGS,
            "main",
        )
        is_mostly_links = n_links > 1 and size - link_size < min(
            0.35 * size, 10 * n_links
        )
        return block.is_furniture or (may_be_menu and is_mostly_links)

    boilerplate = list(filter(is_boilerplate, blocks))
    headers = {
        b
        for b in boilerplate
        if b.tag == "header" and b.container.tag in ("article", "main")
    }
    is_heading = np.array([line.block.tag in ("h1", "h2") for line in lines], bool)
    in_other_boilerplate = _block_coverage_mask(
        (block for block in boilerplate if block not in headers), len(lines)
    )
    return in_other_boilerplate | (
        _block_coverage_mask(headers, len(lines)) & ~is_heading
    )


def _get_container(line: Line) -> Block:
    """Return a line's container, treating a single-line ``div`` as a paragraph."""
    block = line.block if line.block.tag in CONTAINER_TAGS else line.block.container
    if block is line.block and block.end - block.first == 1 and block.tag == "div":
        return block.container
    return block


def _compute_markup_bonus(
    lines: list[Line], blocks: list[Block], is_candidate: np.ndarray
) -> np.ndarray:
    title_blocks = {
        _get_container(line)
        for line, is_candidate_line in zip(lines, is_candidate)
        if is_candidate_line and line.block.tag == "h1"
    }
    title_blocks = {
        block.container if block.tag == "header" else block for block in title_blocks
    }
    # Sibling articles share the title bonus so the first part of a story does not outweigh the rest.
    signatures = {
        _block_signature(block) for block in title_blocks if block.tag == "article"
    }
    title_blocks.update(
        block
        for block in blocks
        if block.tag == "article" and _block_signature(block) in signatures
    )
    in_article = _block_coverage_mask(
        (block for block in blocks if block.tag in ("article", "main")), len(lines)
    )
    return MARKUP_BONUS ** (
        in_article.astype(int) + _block_coverage_mask(title_blocks, len(lines))
    )


def _content_region_mask(
    lines: list[Line], content_weights: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines with nonzero content weight and their containers' regions."""
    lines_by_container = defaultdict(list)
    by_signature = defaultdict(list)
    for index in np.flatnonzero(content_weights).tolist():
        lines_by_container[_get_container(lines[index])].append(index)
    for container in lines_by_container:
        by_signature[_block_signature(container)].append(container)
    is_selected = np.zeros(len(lines), bool)
    for container, line_indices in sorted(
        lines_by_container.items(), key=lambda item: -content_weights[item[1]].sum()
    ):
        # A wrapper around a higher-weight region adds only its own content lines, not its full span.
        if not is_selected[container.first : container.end].any():
            siblings = (
                by_signature[_block_signature(container)]
                if _are_similar_siblings(container, container)
                else [container]
            )
            first, end = _find_region_bounds(
                lines, container, line_indices, siblings, is_candidate
            )
            is_selected[first:end] = True
        is_selected[line_indices] = True
    return is_selected


def _find_region_bounds(
    lines: list[Line],
    container: Block,
    line_indices: list[int],
    siblings: list[Block],
    is_candidate: np.ndarray,
) -> tuple[int, int]:
    """Return the half-open line range of the region around ``container`` and its ``siblings``.

    ``line_indices`` identifies the container's own content lines.
    """
    article = container
    while article and article.tag != "article":
        article = article.container
    if article:
        return article.first, article.end

    if container.tag in _ROOT_TAGS:
        first, end, parent = line_indices[0], line_indices[-1] + 1, container
    else:
        first = min(sibling.first for sibling in siblings)
        end = max(sibling.end for sibling in siblings)
        parent = None if container.container.tag in _ROOT_TAGS else container.container

    def can_extend_to(index: int) -> bool:
        line = lines[index]
        is_prose = line.block.tag in _PROSE_TAGS and _get_container(line) is parent
        return (
            not is_candidate[index]
            or is_prose
            or _are_similar_siblings(_get_container(line), container)
        )

    def is_title(index: int) -> bool:
        return lines[index].block.tag == "h1"

    while (
        first > 0
        and not is_title(first)
        and (can_extend_to(first - 1) or is_title(first - 1))
    ):
        first -= 1
    while end < len(lines) and can_extend_to(end):
        end += 1
    return first, end


def _are_similar_siblings(block: Block, other: Block) -> bool:
    """Check whether two blocks share a container, tag and class. Only sections may lack a class."""
    if block.tag in _ROOT_TAGS or not (block.tag == "section" or block.style_class):
        return False
    return _block_signature(block) == _block_signature(other)
