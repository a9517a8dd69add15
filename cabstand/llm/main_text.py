"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Article text tends to be long, punctuated and concentrated on a few tag paths, while boilerplate such as menus and
notices is short and unpunctuated. Length and punctuation are summed per path, smoothed over nearby paths so that short
headings and lists inherit from the surrounding article, and combined into one score. Paths that score high enough
relative to the best are kept. Markup hints such as <nav>, class="advert" or <article> affect all descendant paths.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cabstand.llm.tag_paths import (
    CONTAINERS,
    HEADINGS,
    Page,
    TagPath,
    parse_page,
    unwrap_article,
)
from cabstand.llm.workers import map_texts

THRESHOLD = 0.1

# Decay factors: the fraction of a path's statistics that propagates across one tree edge.
_PROSE_STEP, _CONTAINER_STEP = 0.95, 0.2
_OUTSIDE_ARTICLE_WEIGHT = 0.02
_HEADING_WEIGHT = 3.0
_MAX_LINK_SHARE = 0.7
# Sentence punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")


@dataclass(slots=True)
class _Tally:
    nodes: float = 0.0
    length: float = 0.0
    punctuation: float = 0.0

    def blend(self, self_weight: float, other: "_Tally", other_weight: float) -> None:
        self.nodes = self_weight * self.nodes + other_weight * other.nodes
        self.length = self_weight * self.length + other_weight * other.length
        self.punctuation = (
            self_weight * self.punctuation + other_weight * other.punctuation
        )

    def fused(self) -> float:
        """Return the score: length times the geometric mean of length per node and (1 + punctuation per node)."""
        return self.length * math.sqrt(
            self.length / self.nodes * (1 + self.punctuation / self.nodes)
        )


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Extract the main text of each full page into `output_col`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null or empty pages and pages with no main content yield an empty string. Runtime is linear in page
    length, even for deeply nested or malformed HTML. Tied paths are kept or dropped together. Duplicate rows and other
    columns are preserved, including nulls, but `output_col` is overwritten. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(markup, threshold) for markup in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        output_col, map_texts(pages.sparkSession, html_col, extract_batch, "string")
    )


def main_text(markup: str, threshold: float = THRESHOLD) -> str:
    """Return the text of a page's nodes whose paths score at least `threshold` times the highest path score."""
    page = parse_page(markup.removeprefix("\ufeff"))
    selected = _select_content_blocks(page, threshold)
    if not selected and unwrap_article(page):
        selected = _select_content_blocks(page, threshold)
    lines = []
    for nodes in page.blocks:
        if words := "".join(
            text
            for path, text in nodes
            if path.block in selected and not path.furniture
        ).split():
            lines.append(" ".join(words))
    return "\n".join(lines)


def _select_content_blocks(page: Page, threshold: float) -> set[TagPath]:
    """Return the block paths with main content. Inline paths share their block's statistics and are kept with it."""
    stats, candidates = _aggregate_path_stats(page)
    _smooth_path_stats(page.paths, stats)
    outside_weight = (
        _OUTSIDE_ARTICLE_WEIGHT if any(path.in_article for path in candidates) else 1.0
    )
    scores = {
        path: stats[path].fused() * (1.0 if path.in_article else outside_weight)
        for path in candidates
    }
    max_score = max(scores.values(), default=0.0)
    max_article_score = max(
        (score for path, score in scores.items() if path.in_article), default=0.0
    )

    def get_cutoff(path: TagPath) -> float:
        ratio = threshold / _HEADING_WEIGHT if path.tag in HEADINGS else threshold
        return ratio * (max_article_score if path.in_article else max_score)

    return {path for path, score in scores.items() if score >= get_cutoff(path)}


def _aggregate_path_stats(page: Page) -> tuple[dict[TagPath, _Tally], list[TagPath]]:
    """Return per-path statistics and the non-empty block paths within the link density limit.

    Link text adds no length or punctuation to the statistics, except in article headings.
    """
    stats = {path: _Tally() for path in page.paths}
    lengths = defaultdict(int)
    link_lengths = defaultdict(int)
    for nodes in page.blocks:
        for path, text in nodes:
            if path.furniture or not (length := len(text.strip())):
                continue
            lengths[path.block] += length
            stats[path].nodes += 1
            if path.in_link and not (path.in_article and path.block.tag in HEADINGS):
                link_lengths[path.block] += length
            else:
                stats[path].length += length
                stats[path].punctuation += len(_PUNCTUATION.findall(text))
    return stats, [
        path
        for path, length in lengths.items()
        if link_lengths[path] <= _MAX_LINK_SHARE * length
    ]


def _smooth_path_stats(paths: list[TagPath], stats: dict[TagPath, _Tally]) -> None:
    """Add all other paths' statistics to each path, decayed per edge, in one bottom-up and one top-down pass."""
    edges = [(stats[path], stats[path.parent], _affinity(path)) for path in paths[1:]]
    for child, parent, affinity in reversed(edges):
        parent.blend(1.0, child, affinity)
    for child, parent, affinity in edges:
        child.blend(1.0 - affinity**2, parent, affinity)


def _affinity(path: TagPath) -> float:
    if path.block is not path:
        return 1.0
    return (
        _CONTAINER_STEP
        if path.tag in CONTAINERS and not path.parent.in_article
        else _PROSE_STEP
    )
