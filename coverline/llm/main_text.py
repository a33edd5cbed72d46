"""Extract the main text of web pages using tag ratios ("CETR", Weninger, Hsu and Han, 2010).

1. Split the page into lines using parser events. A line's tag ratio is its number of non-link characters per tag.
2. Smooth the ratios with a Gaussian kernel. Lines in the same container are close together, so a short line in an
   article scores higher because of the surrounding paragraphs, and a teaser surrounded by links scores lower.
3. Split the smoothed ratios into high-scoring and low-scoring lines with threshold clustering.
4. Group related high-scoring lines into regions. The article is the top-scoring region, plus the short lines that
   share its containers.

Boilerplate hints in the markup only weight the ratios. They are ignored on elements that wrap the page's high-scoring
lines.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coverline.llm.page_lines import (
    HEADINGS,
    Element,
    BoilerplateHint,
    Line,
    parse_visible_lines,
)
from coverline.llm.tables import make_batch_udf, to_valid_utf8

# Higher ratios are no stronger evidence of prose. The cap stops long comments pushing an article into the low cluster.
_MAX_TAG_RATIO = 200
# Multipliers for the tag ratio under an ambiguous name, the tag ratio in boilerplate, and a region's score per article
# signal (having a headline, being inside ``main``).
_DOUBTFUL, _FURNITURE, _SIGN = 0.5, 0.02, 5.0
# Weights of paragraphs inside boilerplate when selecting the element that wraps the article.
_HINT_WEIGHTS = {
    BoilerplateHint.IN_PASSING: 0.5,
    BoilerplateHint.LIKELY: 1e-9,
    BoilerplateHint.PLAIN: 0.0,
}
# The distance, in lines, added by each container boundary.
_BOUNDARY_DISTANCE = 2
# This many link lines after a headline indicate a menu, in which case the headline is the site name.
_MENU_LINES = 4
_COMMENT_WORDS_PATTERN = "(comments?|reply|replies|responses?|thoughts?)"
_COMMENTS_HEADING = re.compile(
    rf"(((all|readers?'?|user|your) )?(comments|replies)|(add|leave|post|write) (a|your) {_COMMENT_WORDS_PATTERN}"
    rf'|([\d,]+|no|one) {_COMMENT_WORDS_PATTERN}( (on|to) ["“].*)?|{_COMMENT_WORDS_PATTERN} \(\d+\))[\W\d]*',
    re.IGNORECASE,
)


def with_main_text(pages: DataFrame, smoothing_lines: float = 2.0) -> DataFrame:
    """Add or replace ``text`` with the article extracted from the full ``html``, one block per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block. The text is
    empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed on a best-effort basis. If two
    regions tie, the first is selected. Rows are processed independently, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html, smoothing_lines)
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        make_batch_udf(pages.sparkSession, extract_batch, "string")(
            expr(to_valid_utf8("html"))
        ),
    )


def extract_main_text(html: str, smoothing_lines: float = 2.0) -> str:
    """Extract the article text from one page. ``smoothing_lines`` is the standard deviation of the Gaussian kernel."""
    lines = parse_visible_lines(html)
    ratios = compute_tag_ratios(lines)
    if not ratios.any():
        return ""
    positions = np.cumsum([1 + _BOUNDARY_DISTANCE * line.walls for line in lines])

    def compute_high_scores(weighted_ratios: np.ndarray) -> np.ndarray:
        scores = gaussian_smooth(
            np.sqrt(weighted_ratios), positions, smoothing_lines
        ) * (weighted_ratios > 0)
        return scores * find_high_cluster(scores)

    wrappers = _find_article_wrappers(lines, compute_high_scores(ratios))
    is_boilerplate = [line.element.furniture not in wrappers for line in lines]
    scores = compute_high_scores(np.where(is_boilerplate, _FURNITURE * ratios, ratios))
    blocks = list(_group_into_blocks(lines, scores, is_boilerplate))
    region = max(_group_into_regions(blocks), key=_Region.richness, default=None)
    article_lines = (
        [line for line in _expand_region(region, blocks) if line.is_prose]
        if region
        else []
    )
    return "\n".join(line.text for line in _truncate_at_comments(article_lines))


def compute_tag_ratios(lines: Sequence[Line]) -> np.ndarray:
    """Compute the weighted, capped number of characters per tag for each line."""
    ratios = [
        line.chars / max(line.tags, 1) * (_DOUBTFUL if line.element.doubtful else 1)
        for line in lines
    ]
    return np.minimum(ratios, _MAX_TAG_RATIO)


def gaussian_smooth(
    values: np.ndarray, positions: np.ndarray, sigma: float
) -> np.ndarray:
    """Smooth values with a Gaussian kernel truncated at ``3 * sigma``. ``positions`` must be ascending integers."""
    totals = values.astype(float)
    weights = np.ones(len(values))
    for lag in range(1, min(int(3 * sigma) + 1, len(values))):
        distances = (positions[lag:] - positions[:-lag]) / sigma
        kernel = np.exp(-0.5 * distances**2) * (distances <= 3)
        for target, source in itertools.permutations((slice(lag, None), slice(-lag))):
            totals[target] += kernel * values[source]
            weights[target] += kernel
    return totals / weights


def find_high_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the high 2-means cluster. The low centroid is fixed at 0 so content-only pages are not split."""
    mask = values > 0
    while True:
        next_mask = mask & (values >= values[mask].mean() / 2)
        if next_mask.sum() == mask.sum():
            return mask
        mask = next_mask


def _find_article_wrappers(
    lines: Sequence[Line], scores: np.ndarray
) -> set[Element | None]:
    """Return the elements that look like boilerplate but wrap the article, plus ``None`` for the page itself.

    The article is located by its high-scoring paragraphs. The stronger an element's boilerplate hint, the more of them
    it needs, unless it contains the headline. Long boilerplate can push an entire short article into the low cluster,
    so low-scoring lines also count in containers marked as an article.
    """
    char_counts = Counter({None: 0})
    line_counts = Counter()
    weight_overrides = {None: 1.0}
    headline_containers = {line.element.box for line in lines if _is_headline(line)}
    for line, score in zip(lines, scores):
        wrapper, container = line.element.furniture, line.element.box
        line_counts[wrapper] += 1
        if line.element.block not in HEADINGS and (
            score
            or container in headline_containers
            or container.article
            or container.named_story
        ):
            char_counts[wrapper] += line.chars
        if wrapper and wrapper.tag != "header" and _is_headline(line):
            weight_overrides[wrapper] = (
                _SIGN if container.article else weight_overrides.get(wrapper, 1.0)
            )

    def score_wrapper(wrapper: Element | None) -> float:
        return char_counts[wrapper] * (
            weight_overrides.get(wrapper)
            or _HINT_WEIGHTS[wrapper.hint] * (line_counts[wrapper] > 1)
        )

    wrapper, wrappers = max(char_counts, key=score_wrapper), {None}
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.parent.furniture
    return wrappers


def _is_headline(line: Line) -> bool:
    return line.element.block == "h1" and line.chars > 0


@dataclass(eq=False)
class _Block:
    """Consecutive lines in the same container.

    ``mass`` is the sum of their high-cluster scores, and ``paragraphs`` counts the high-scoring non-heading lines.
    """

    number: int
    lines: Sequence[Line]
    box: Element
    is_furniture: bool
    mass: float
    paragraphs: int


def _group_into_blocks(
    lines: Sequence[Line], scores: np.ndarray, is_boilerplate: Sequence[bool]
) -> Iterator[_Block]:
    runs = itertools.groupby(
        zip(lines, scores, is_boilerplate),
        lambda entry: (entry[0].element.box, entry[2]),
    )
    for index, (key, entries) in enumerate(runs):
        block_lines, block_scores, _ = zip(*entries)
        n_paragraphs = sum(
            line.element.block not in HEADINGS
            for line in itertools.compress(block_lines, block_scores)
        )
        yield _Block(index, block_lines, *key, sum(block_scores), n_paragraphs)


@dataclass
class _Region:
    """A candidate article made of related high-scoring blocks."""

    blocks: list[_Block] = field(default_factory=list)
    boxes: set[Element] = field(default_factory=set)
    styles: set[int] = field(default_factory=set)
    paragraphs: Counter[Element] = field(default_factory=Counter)

    def add(self, block: _Block) -> None:
        self.blocks.append(block)
        self.boxes.add(block.box)
        self.styles |= {block.box.style} - {0}
        self.paragraphs.update([block.box] * block.paragraphs)

    def shares_a_box_with(self, block: _Block) -> bool:
        articles = self.blocks[0].box.article, self.blocks[-1].box.article
        in_article = block.box.article is not None and block.box.article in articles
        return (
            in_article or block.box in self.boxes or self.paragraphs[block.box.host] > 0
        )

    def goes_on_in(self, block: _Block, blocks: Sequence[_Block]) -> bool:
        """Return whether a later high-scoring block continues this region, ignoring any boilerplate in between."""
        last_container = self.blocks[-1].box
        gap_blocks = [
            other
            for other in blocks[self.blocks[-1].number + 1 : block.number]
            if not other.is_furniture
        ]
        n_link_lines = sum(
            not line.chars for other in gap_blocks for line in other.lines
        )
        if self.shares_a_box_with(block):
            return True
        if (
            any(map(_is_headline, block.lines))
            or block.box.article
            and last_container.article
        ):
            return False
        if not self.paragraphs:
            return n_link_lines < _MENU_LINES
        if any(_is_comments_heading(other.lines[0]) for other in (*gap_blocks, block)):
            return False
        if block.box.style in self.styles:
            return True
        if gap_blocks:
            # A caption, a quotation or a small table does not end an article, but a list of links does.
            return (
                block.box.parent is last_container.parent
                and block.paragraphs > 1
                and not n_link_lines
            )
        # Treat a single paragraph in an unnamed container as a user comment, unless the article spans such containers.
        spans_containers = (
            block.box.depth == last_container.depth and len(self.paragraphs) > 1
        )
        is_isolated = block.paragraphs < 2 and not (
            len(block.lines) > 1 and all(line.chars for line in block.lines)
        )
        return (
            not is_isolated
            or block.box.named_story
            or spans_containers
            or self.paragraphs.total() == 1
        )

    def richness(self) -> float:
        """Score the region using the L2 norm of its block scores, so one strong block outweighs many weak ones."""
        # A headline with a single paragraph in another container may just be the site name and a notice.
        is_multi_paragraph = self.paragraphs.total() > 1
        headline_candidates = (
            block
            for block in self.blocks
            if is_multi_paragraph or block.paragraphs or block.box.article
        )
        n_signals = (
            any(
                _is_headline(line)
                for block in headline_candidates
                for line in block.lines
            )
            + self.blocks[-1].box.in_main
        )
        base_score = math.hypot(*(block.mass for block in self.blocks))
        # An article with a headline and only low-scoring lines gets the score of one full paragraph.
        is_short_article = not base_score and any(
            block.box.article and len(block.lines) > 1 for block in self.blocks
        )
        return (
            math.sqrt(_MAX_TAG_RATIO) if is_short_article else base_score
        ) * _SIGN**n_signals


def _is_comments_heading(line: Line) -> bool:
    return line.element.block in HEADINGS and bool(
        _COMMENTS_HEADING.fullmatch(line.text)
    )


def _truncate_at_comments(lines: Sequence[Line]) -> Sequence[Line]:
    """Truncate the lines at a comments heading.

    If a regular heading of the same or a higher level follows, the section is part of the article and is kept.
    """
    end, highest_level = len(lines), "h7"
    for index in range(len(lines) - 1, 0, -1):
        tag = lines[index].element.block
        if _is_comments_heading(lines[index]):
            end = index if tag < highest_level else end
        elif tag in HEADINGS:
            highest_level = min(highest_level, tag)
    return lines[:end]


def _group_into_regions(blocks: Sequence[_Block]) -> list[_Region]:
    """Assign each high-scoring block to its container's region, a recent region or a new one.

    Headlines are included even if they are too short to reach the high cluster.
    """
    regions, region_by_container, recent_regions = [], {}, []
    for block in blocks:
        if not block.is_furniture and (
            block.mass or any(map(_is_headline, block.lines))
        ):
            region = region_by_container.get(block.box) or next(
                (r for r in recent_regions if r.goes_on_in(block, blocks)), None
            )
            if region is None:
                regions.append(region := _Region())
            region.add(block)
            region_by_container[block.box] = region
            # Only a single paragraph can interrupt the previous region without ending it.
            is_aside = len(region.blocks) == len(block.lines) == block.paragraphs == 1
            recent_regions = [*recent_regions[-1:], region] if is_aside else [region]
    return regions


def _expand_region(region: _Region, blocks: Sequence[_Block]) -> Iterator[Line]:
    """Yield the lines from the first to the last block sharing a container with the region, plus any leading heading.

    Boilerplate in that range is dropped, except for headlines.
    """
    indices = [block.number for block in blocks if region.shares_a_box_with(block)]
    previous_block = blocks[max(indices[0] - 1, 0)]
    # Treat a linked heading as the site name, unless its container has an article-like name.
    is_heading = not previous_block.is_furniture and all(
        line.element.block in HEADINGS
        and (line.chars or previous_block.box.named_story)
        for line in previous_block.lines
    )
    start = (
        previous_block.number
        if is_heading and blocks[indices[0]].lines[0].element.block != "h1"
        else indices[0]
    )
    for block in blocks[start : indices[-1] + 1]:
        if block.is_furniture:
            yield from filter(_is_headline, block.lines)
        elif block.mass or not block.box.doubtful or block.box in region.boxes:
            yield from block.lines
