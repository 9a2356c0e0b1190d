"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Stripping the markup produces one line per block, with blank lines inserted between layout
containers. Text density is the sum of text lengths over a sliding window of lines. It rises
sharply at the start of an article and drops to zero at the end, and the text between those points
is extracted. Density is computed over all lines; ``<main>`` and ``<article>`` are only used to
choose among the resulting regions.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.markup import Container, Line, strip_markup
from larder.llm.tasks import to_strings, with_computed_columns

WINDOW = 3
DENSITY_THRESHOLD = 86
HEADLINE_BONUS = 4


class TextRegion(NamedTuple):
    """A range of lines with nonzero text density, and its peak density."""

    start: int
    end: int
    peak: int


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    window: int = WINDOW,
    min_density: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Add a ``text`` column with each page's main text, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Each row is processed independently and in full, even if long or malformed.
    Null, empty and boilerplate-only pages produce an empty string. Ties between candidate regions
    go to the first.

    Args:
        window: number of consecutive lines in the sliding window.
        min_density: window sum, in characters, that a region must reach to count as an article.
            If a page never reaches it, the peak density is used instead.
    """

    def extract_batch(values: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [
                extract_page_text(page, window, min_density)
                for page in to_strings(values)
            ]
        }

    return with_computed_columns(pages, html, extract_batch, {"text": "string"})


def extract_page_text(
    page: str, window: int = WINDOW, min_density: int = DENSITY_THRESHOLD
) -> str:
    """Extract the main text of a single HTML page."""
    article_lines = _extract_article_lines(strip_markup(page), window, min_density)
    if not article_lines:
        # Retry ignoring class, id and role: a page-wide wrapper may have a class like "sidebar-left".
        fallback_lines = _extract_article_lines(
            strip_markup(page, trust_labels=False), window, min_density
        )
        article_lines = fallback_lines if _has_headline(fallback_lines) else []
    return "\n\n".join(line.text for line in article_lines)


def _extract_article_lines(
    stripped_lines: list[Line], window: int, min_density: int
) -> list[Line]:
    lines = _pad_between_containers(stripped_lines, window)
    regions = list(
        find_text_regions([line.length if line else 0 for line in lines], window)
    )
    if not regions:
        return []
    candidates = _filter_by_semantic_tags(regions, lines)
    threshold = min(min_density, max(region.peak for region in candidates))
    dense_regions = (region for region in candidates if region.peak >= threshold)
    best_region = max(
        dense_regions, key=lambda region: _score_lines(lines[region.start : region.end])
    )

    # A gallery or link list can drop the density to zero mid-article, splitting it into regions.
    container = lines[best_region.start].box
    parts = [
        region
        for region in candidates
        if _is_article_continuation(lines[region.start].box, container)
    ]
    first = regions.index(parts[0])
    last = regions.index(parts[-1])
    body = _get_region_lines(regions[first : last + 1], lines)
    return [*_find_headline_and_lead(lines[: parts[0].start], body), *body]


def _find_headline_and_lead(
    preceding_lines: list[Line | None], body: list[Line]
) -> list[Line]:
    """Return the headline and lead paragraphs that precede the body's container."""
    reversed_lines = [line for line in reversed(preceding_lines) if line]
    adjacent_lines = list(takewhile(lambda line: line.length, reversed_lines))
    body_has_headline = any(line.is_headline for line in body)
    if not body_has_headline:
        # Links may separate a headline from its article, but other text before them is not a lead.
        nearest_lines = (
            adjacent_lines or [line for line in reversed_lines if line.length][:1]
        )
        for distance, line in enumerate(nearest_lines):
            if line.is_headline:
                return nearest_lines[distance::-1]

    def is_lead(line: Line) -> bool:
        is_article_sibling = body[0].box.is_article and line.box is body[0].box.parent
        return (
            is_article_sibling
            and line.block == "p"
            and (line.in_main or not body_has_headline)
        )

    return list(takewhile(is_lead, adjacent_lines))[::-1]


def find_text_regions(lengths: Sequence[int], window: int) -> Iterator[TextRegion]:
    """Split lines into regions wherever the sum of ``window`` consecutive lengths is zero."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    densities = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    start = None
    for index, density in enumerate(densities):
        if start is None and density and lengths[index]:
            start = index
        elif start is not None and not density:
            yield TextRegion(start, index, max(densities[start:index]))
            start = None


def _filter_by_semantic_tags(
    regions: list[TextRegion], lines: list[Line | None]
) -> list[TextRegion]:
    """Narrow the regions to those in ``<main>``, then to those in ``<article>``, if there are any."""
    for is_inside in (lambda line: line.in_main, lambda line: line.box.is_article):
        tagged_regions = [
            region for region in regions if is_inside(lines[region.start])
        ]
        inside_lines = _get_region_lines(tagged_regions, lines)
        outside_lines = [
            line for line in _get_region_lines(regions, lines) if not is_inside(line)
        ]
        # Teasers for other pages are often marked as articles too, but have no main headline.
        only_teasers = not any(line.is_headline for line in inside_lines) and (
            HEADLINE_BONUS * _score_lines(inside_lines) < _score_lines(outside_lines)
        )
        if tagged_regions and not only_teasers:
            regions = tagged_regions
    return regions


def _get_region_lines(
    regions: list[TextRegion], lines: list[Line | None]
) -> list[Line]:
    return [line for region in regions for line in lines[region.start : region.end]]


def _pad_between_containers(lines: list[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blank lines (``None``) at each container boundary.

    A single-line container is treated as a plain block if it is a table cell or has no sibling
    paragraphs.
    """
    paragraph_containers = {line.box for line in lines if line.block == "p"}
    padded = []
    for line in lines:
        container = line.box
        while (
            container.parent
            and not container.is_article
            and container.end_line - container.first_line == 1
        ):
            container = container.parent
        container = (
            line.box
            if container in paragraph_containers and line.block != "td"
            else container
        )
        if padded and (
            padded[-1].box is not container or padded[-1].in_main != line.in_main
        ):
            padded += [None] * window
        padded.append(line._replace(box=container))
    return padded


def _score_lines(lines: list[Line]) -> int:
    return sum(line.length for line in lines) * (
        HEADLINE_BONUS if _has_headline(lines) else 1
    )


def _has_headline(lines: list[Line]) -> bool:
    """Return whether there is a headline followed by at least one more line."""
    return any(line.is_headline for line in lines[:-1])


def _is_article_continuation(container: Container, article: Container) -> bool:
    """Return whether a container is the article's own or a sibling with the same non-empty class."""
    is_matching_sibling = (
        container.parent is article.parent and container.style == article.style != ""
    )
    return container is article or is_matching_sibling
