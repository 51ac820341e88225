"""Extract the main content of a web page using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Blocks on the same root-to-leaf path tend to have the same role, and article paths contain long,
punctuated text. The ratios of each path are fused into one score, scores are smoothed across
nearby paths in the tree, and blocks on paths above a threshold are kept as content.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column

from gaugeflow.llm.batches import map_text_batches
from gaugeflow.llm.html_blocks import (
    COMMENT_NAMES,
    FLOW_TAGS,
    BOILERPLATE_NAMES,
    HEADING_TAGS,
    Block,
    Page,
    TagPath,
    parse_page,
)

CONTENT_THRESHOLD = 0.5
# Tags that mark the boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Headings that start a comment section. A bare "Comments" is excluded: it may be an article section.
_COMMENT_WORDS_PATTERN = "(?:comments?|replies|comentarios|commentaires|kommentare)"
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:(?:\d+|reader|user) {_COMMENT_WORDS_PATTERN}|{_COMMENT_WORDS_PATTERN} ?\(\d+\)|leave a (?:comment|reply)):?",
    re.I,
)
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。、，；：！？،؛؟।]")
_MAX_LINK_DENSITY = 0.7
# Decay factors for propagating a score into and out of a nested container.
_INWARD, _OUTWARD = 0.75, 0.45
# Score weights for paths in a marked-up article, near a headline or in <main>, and elsewhere.
_IN_ARTICLE = 1.0
_NEAR_HEADLINE = 0.25
_UNMARKED = 0.05
# A headline in a container with at most this many characters may be just the site name.
_TAGLINE_CHARS = 200


def main_text(page: Column | str, threshold: float = CONTENT_THRESHOLD) -> Column:
    """Return the content blocks of a full HTML page in document order, separated by blank lines.

    ``threshold`` is the minimum path score as a fraction of the page's best score. Markup is
    stripped, character references are decoded, and whitespace within a block is collapsed. A page
    that is null, empty or has no article returns an empty string, and plain text is passed through.
    Tied paths are kept or dropped together. Rows are processed independently, without a shuffle,
    so duplicate rows and other columns do not affect the result.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        blocks = (
            extract_content_blocks(parse_page(source), threshold)
            for source in pages.to_pylist()
        )
        return pa.array(map("\n\n".join, blocks), pa.string())

    return map_text_batches(page, extract_batch, "string")


def extract_content_blocks(
    page: Page, threshold: float = CONTENT_THRESHOLD
) -> list[str]:
    """Return the text of blocks whose smoothed path score reaches the relative ``threshold``."""
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    weights = _markup_weights(page, blocks_by_path)
    raw_scores = {
        path: weights[path] * _content_density_score(path, blocks)
        for path, blocks in blocks_by_path.items()
    }
    min_score = threshold * max(raw_scores.values(), default=0)
    smoothed_scores = _smooth_scores(page, raw_scores)
    content_paths = {
        path
        for path, score in raw_scores.items()
        if score and smoothed_scores[path] >= min_score
    }
    if not any(path.tag == "h1" for path in content_paths):
        # The headline may be one or two containers above the article body.
        headlines = [
            path for path, score in raw_scores.items() if score and path.tag == "h1"
        ]
        content_paths.update(
            [
                path
                for path in headlines
                if smoothed_scores[path] >= min_score * _OUTWARD**2
            ][-1:]
        )
    content_indices = [
        i for i, block in enumerate(page.blocks) if block.path in content_paths
    ]
    # Smooth in document order: keep short blocks within the content if their path shape matches.
    content_shapes = {path.shape for path in content_paths}
    candidates = (
        page.blocks[content_indices[0] : content_indices[-1] + 1]
        if content_indices
        else []
    )
    content = (
        block
        for block in candidates
        if block.path.shape in content_shapes and raw_scores[block.path] > 0
    )
    return [
        block.text
        for block in takewhile(lambda block: not _is_comments_heading(block), content)
    ]


def _is_comments_heading(block: Block) -> bool:
    is_subheading = block.path.tag in HEADING_TAGS and block.path.tag != "h1"
    return is_subheading and bool(_COMMENTS_HEADING_PATTERN.fullmatch(block.text))


def _content_density_score(path: TagPath, blocks: list[Block]) -> float:
    """Return a geometric mean of text and punctuation density per block and per container.

    Link lists score 0. The per-container density distinguishes an article from a sequence of
    comments or teasers of the same length.
    """
    n_chars = sum(len(block.text) for block in blocks)
    n_link_chars = sum(block.link_chars for block in blocks)
    if n_link_chars > _MAX_LINK_DENSITY * n_chars and path.tag != "h1":
        return 0.0
    n_punctuation = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    n_containers = (path.parent if path.tag in FLOW_TAGS else path).n_elements
    text_score = math.sqrt(max(n_chars - n_link_chars, 1) * n_punctuation)
    per_container = text_score / min(max(n_containers, 1), len(blocks))
    return per_container**0.75 * (text_score / len(blocks)) ** 0.25


def _smooth_scores(
    page: Page, raw_scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Raise each path's score to the best nearby score, decayed for each container in between.

    This lets headings, lists and quotations inherit the score of neighbouring paragraphs.
    """
    scores = defaultdict(float, raw_scores)
    # A table cell with nested blocks is a layout column, so its score decays toward its neighbours.
    layout_columns = {path.parent for path in page.paths[1:] if path.parent.tag == "td"}
    for path in reversed(page.paths[1:]):
        propagated = scores[path] * (
            1 if _is_flow(path) and path not in layout_columns else _OUTWARD
        )
        scores[path.parent] = max(scores[path.parent], propagated)
    for path in page.paths[1:]:
        scores[path] = max(
            scores[path], scores[path.parent] * (1 if _is_flow(path) else _INWARD)
        )
    return scores


def _is_flow(path: TagPath) -> bool:
    return path.tag in FLOW_TAGS or path.parent.tag == "article"


def _is_boilerplate(path: TagPath) -> bool:
    base_names = (name.rstrip(string.digits) for name in path.names)
    return path.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(base_names)


def _markup_weights(
    page: Page, blocks_by_path: dict[TagPath, list[Block]]
) -> dict[TagPath, float]:
    """Weight each path by its semantic markup, from 0 for boilerplate to 1 for the article."""
    n_chars = defaultdict(
        int, {p: sum(len(b.text) for b in bs) for p, bs in blocks_by_path.items()}
    )
    paths_with_headline = _with_ancestors(
        page, {p for p in page.paths if p.tag in ("h1", "main")}
    )
    for path in reversed(page.paths[1:]):
        n_chars[path.parent] += n_chars[path]
    # If an <article> contains the headline, treat the others as teasers or comments.
    articles = {path for path in page.paths if path.tag == "article"}
    main_articles = articles & paths_with_headline or articles
    paths_with_content = paths_with_headline or _with_ancestors(page, articles)

    root = page.paths[0]
    weights, headline_weights = {root: _UNMARKED}, {}
    for path in page.paths[1:]:
        weight = weights[path.parent]
        # A form or "sidebar-layout" element that wraps the whole page is not boilerplate.
        is_wrapper = (
            path.tag not in BOILERPLATE_TAGS - {"form"}
            and (path in paths_with_headline or COMMENT_NAMES.isdisjoint(path.names))
            and path in paths_with_content
            and 2 * n_chars[path] > n_chars[root]
        )
        if path.tag == "h1":
            weight = headline_weights.get(path.parent, weight)
        elif _is_boilerplate(path) and not is_wrapper:
            # Drop the article's own header but keep its headline.
            is_in_article = weight == _IN_ARTICLE or path.parent.tag == "main"
            if is_in_article and "header" in {path.tag, *path.names}:
                headline_weights[path] = weight
            weight = 0
        elif weight and path in articles:
            weight = _IN_ARTICLE * (path in main_articles)
        elif weight and {"article", "body"} <= path.names:
            weight = _IN_ARTICLE
        elif weight and path in paths_with_headline and n_chars[path] > _TAGLINE_CHARS:
            weight = max(weight, _NEAR_HEADLINE)
        weights[path] = weight
    return weights


def _with_ancestors(page: Page, paths: set[TagPath]) -> set[TagPath]:
    result = set(paths)
    for path in reversed(page.paths[1:]):
        if path in result:
            result.add(path.parent)
    return result
