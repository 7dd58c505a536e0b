"""Main text extraction from web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios", 2013. An article's paragraphs share a tag
path with high text and punctuation counts, both in total and per node. These features are
aggregated per path, smoothed over the tree so that paragraphs boost the article's headings and
lists, combined into one score, and compared with a threshold.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feeledger.llm.arrays import to_struct_array
from feeledger.llm.corpus import readable, with_computed_columns
from feeledger.llm.html_blocks import HEADINGS, Page

_PUNCTUATION_PATTERN = re.compile("[,.;:!?،。，、；：！？]")

# Tags that divide a page into regions. Features decay when they propagate out of a region.
_REGION_TAGS = frozenset("article center div main section td".split())
_REGION_DECAY = 0.35

# Relative weight of text outside the article, on pages that explicitly mark one.
_OUTSIDE_WEIGHT = 0.02
# Paths above this link density are treated as menus.
_MAX_LINK_DENSITY = 0.7


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return blocks whose path scores at least ``threshold`` times the maximum, one per line."""
    page = Page(html)
    features, is_menu = _compute_path_features(page)
    smoothed = _smooth_features(page, features)
    scores = smoothed.prod(axis=1) ** (1 / smoothed.shape[1])
    min_score = threshold * scores.max()
    is_selected = (scores >= min_score) & ~is_menu
    title_ids = [path_id for path_id, path in enumerate(page.paths) if path.tag == "h1"]
    if not is_selected[title_ids].any():
        # Relax the threshold, since the title is often just outside the article body's region.
        is_selected[title_ids] = scores[title_ids] >= min_score * _REGION_DECAY
    return "\n".join(block.text for block in page.blocks if is_selected[block.path])


def with_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace ``text`` by applying ``extract_main_text`` to each full ``html`` page.

    Null pages and pages without an article produce an empty string. All rows are preserved,
    including duplicates. Paths tied for the top score are all kept. Empty input returns no rows.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        return to_struct_array(
            text=[extract_main_text(html, threshold) for html in column.to_pylist()]
        )

    return with_computed_columns(pages, extract_batch, "text string", readable("html"))


def _compute_path_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's text and punctuation features (total and per block) and a menu mask."""
    totals = np.zeros((len(page.paths), 4))
    for path_id, text, link_chars in page.blocks:
        totals[path_id] += (
            1,
            len(text),
            link_chars,
            1 + len(_PUNCTUATION_PATTERN.findall(text)),
        )
    blocks, chars, links, punctuation = totals.T
    is_prose = np.array(
        [path.tag == "p" or path.tag in HEADINGS for path in page.paths]
    )
    is_menu = (links > _MAX_LINK_DENSITY * chars) & ~is_prose
    weights = (
        np.where([path.in_article for path in page.paths], 1, _OUTSIDE_WEIGHT)
        * ~is_menu
    )
    weighted_counts = (
        np.column_stack([np.maximum(chars - links, blocks), punctuation])
        * weights[:, None]
    )
    return (
        np.hstack([weighted_counts, weighted_counts / np.maximum(blocks, 1)[:, None]]),
        is_menu,
    )


def _smooth_features(page: Page, features: np.ndarray) -> np.ndarray:
    """Propagate feature maxima up the tree, decaying at region boundaries, and then back down."""
    smoothed = features.copy()
    non_root_paths = list(enumerate(page.paths))[1:]
    for path_id, path in reversed(non_root_paths):
        exits_region = (
            path.tag in _REGION_TAGS and not page.paths[path.parent].in_article
        )
        decay = _REGION_DECAY if exits_region or path.tag == "article" else 1
        np.maximum(
            smoothed[path.parent], smoothed[path_id] * decay, out=smoothed[path.parent]
        )
    for path_id, path in non_root_paths:
        np.maximum(smoothed[path_id], smoothed[path.parent], out=smoothed[path_id])
    return smoothed
