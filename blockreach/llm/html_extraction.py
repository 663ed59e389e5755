"""Main-text extraction from web pages, using the line block distribution function.

Stripping the markup turns a page into a sequence of lines, with blank lines wherever a container
opened or closed. Summed over a sliding window of lines (a block), the text length rises sharply where
the article begins and drops to zero where it ends (Chen, "General web page content extraction based on
the line block distribution function", 2010).
"""

from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.llm.markup import IN_ARTICLE, Home, Line, extract_visible_lines
from blockreach.llm.words import make_text_udf

BLOCK_LINES = 3
SURGE_CHARS = 240


class _TextRegion(NamedTuple):
    lines: list[Line]
    peak: int

    def home(self) -> Home:
        return max(self.lines, key=lambda line: line.unlinked_chars).home

    def prominence(self) -> tuple[bool, int]:
        return any(line.headline for line in self.lines), sum(
            line.unlinked_chars for line in self.lines
        )


def _count_blank_lines(lines: list[Line], block_lines: int) -> list[int]:
    """Count the blank lines the markup leaves before each line. Two container boundaries produce an empty block."""
    blank_counts = [0]
    for i in range(1, len(lines)):
        prev_line, line = lines[i - 1], lines[i]
        ends_container = i + 1 == len(lines) or lines[i + 1].left > 0
        is_wrapped_paragraph = (
            prev_line.entered > 0 and line.left == line.entered == 1 and ends_container
        )
        if prev_line.headline:
            blank_counts.append(0)
        elif line.headline:
            blank_counts.append(block_lines)
        else:
            blank_counts.append(
                0
                if is_wrapped_paragraph
                else min(line.left + line.entered, 2) * (block_lines - 1)
            )
    return blank_counts


def _get_candidate_lines(lines: list[Line]) -> list[Line]:
    """Filter to the lines marked up as the article, if there is one, plus a headline directly above it."""
    best_region = max((line.region for line in lines if line.unlinked_chars), default=0)
    in_region = [line.region >= best_region for line in lines] + [False]
    return [
        line
        for i, line in enumerate(lines)
        if in_region[i] or (line.headline and in_region[i + 1])
    ]


def _following_siblings(lines: list[Line], container: Home) -> set[Home]:
    """Return the containers that follow ``container``, up to the end of its parent."""
    start = next(i for i, line in enumerate(lines) if line.home == container)
    siblings, depth = set(), 1
    for line in lines[start + 1 :]:
        if line.left > depth:
            break
        depth += line.entered - line.left
        siblings.add(line.home)
    return siblings - {container}


def _find_continuations(
    lines: list[Line], regions: list[_TextRegion], container: Home, threshold: float
) -> set[Home]:
    """Find the containers that continue an unmarked article: the body after a lead, and sections under subheadings."""
    container_lines = [line for line in lines if line.home == container]
    if container_lines[-1].region == IN_ARTICLE:
        return set()
    siblings = _following_siblings(lines, container)
    sibling_regions = [region for region in regions if region.home() in siblings]
    if not (
        dense_idx := [
            i for i, region in enumerate(sibling_regions) if region.peak >= threshold
        ]
    ):
        return set()
    continuations = [
        region
        for region in sibling_regions[: dense_idx[-1] + 1]
        if region.lines[0].subheading
    ]
    has_headline = any(
        line.headline
        for region in regions
        if region.home() == container
        for line in region.lines
    )
    # A byline or a date is too short to count as a paragraph.
    if (
        has_headline
        and sum(
            line.unlinked_chars >= threshold / 4
            for line in container_lines
            if not line.headline
        )
        <= 1
    ):
        continuations.append(sibling_regions[dense_idx[0]])
    return {region.home() for region in continuations}


def extract_page_text(
    page: str, block_lines: int = BLOCK_LINES, surge_chars: int = SURGE_CHARS
) -> str:
    """Extract the main text of a single HTML page; see ``extract_main_text``."""
    lines = _get_candidate_lines(extract_visible_lines(page))
    if not lines:
        return ""
    rows = list(
        accumulate(blanks + 1 for blanks in _count_blank_lines(lines, block_lines))
    )
    line_by_row = dict(zip(rows, lines))
    lengths = [
        line_by_row[row].unlinked_chars if row in line_by_row else 0
        for row in range(rows[-1] + 1)
    ]
    block_sums = [
        sum(lengths[max(row + 1 - block_lines, 0) : row + 1])
        for row in range(len(lengths))
    ]

    # A text region is a contiguous run of nonzero block sums.
    threshold = min(surge_chars, max(block_sums) / 2)
    runs = (
        list(run)
        for has_text, run in groupby(
            range(len(block_sums)), lambda row: block_sums[row] > 0
        )
        if has_text
    )
    regions = [
        _TextRegion(
            [*filter(None, map(line_by_row.get, run))],
            max(block_sums[row] for row in run),
        )
        for run in runs
    ]
    if not (
        dense_regions := [region for region in regions if region.peak >= threshold]
    ):
        return ""
    main_container = max(dense_regions, key=_TextRegion.prominence).home()
    containers = {
        main_container,
        *_find_continuations(lines, regions, main_container, threshold),
    }
    kinds = {container.kind for container in containers}
    selected = (
        region
        for region in regions
        if region.home() in containers
        or (region.home().kind in kinds and region.peak >= threshold)
    )
    return "\n".join(line.text for region in selected for line in region.lines)


def extract_main_text(
    pages: DataFrame, block_lines: int = BLOCK_LINES, surge_chars: int = SURGE_CHARS
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, one block per line, with character references decoded.

    A text region is dense if a window of ``block_lines`` lines has at least ``surge_chars`` non-link
    characters or, on a sparse page, half as many as the densest window. The article is the dense region
    under the headline, or else the longest one, plus the regions that continue it in the same kind of
    container. Without explicit article markup, it also includes sibling containers that start with a
    subheading, up to the last dense one, and the first dense sibling if the main container holds only a lead.

    Null, empty and textless pages produce an empty string, and duplicate rows are processed independently.
    No shuffle is required, and the time per page is linear in its length.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page or "", block_lines, surge_chars)
                for page in html.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(extract, "string")(F.make_valid_utf8("html"))
    )
