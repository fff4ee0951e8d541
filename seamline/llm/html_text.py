"""Extract the main text of an HTML page using tag-path ratios.

An article's paragraphs share a few tag paths that contain long, punctuated text. Menus, notices and
comments use separate paths with little text per element. For each page:

1. Aggregate text length and punctuation counts per root-to-leaf tag path, counting link text separately.
2. Combine their ratios per block and per enclosing element into a single score.
3. Weight the scores by markup, within fixed bounds. The top-scoring path is the *lead*, and its ancestors are
   never treated as boilerplate, even if they are marked as such.
4. Smooth the scores over the path tree and in page order. This boosts headings, lists, tables and code
   between paragraphs, and connects the headline's container to the one where its text continues.
5. Keep the blocks whose paths reach a given fraction of the best score. A notice next to a short article
   would also reach it, so paths on the article's periphery need a higher fraction.

Pages are processed independently, so no shuffle is needed.
"""

import math
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.documents import whole_text
from seamline.llm.html_blocks import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Block,
    TagPath,
    PathStats,
    above,
    get_subtree_paths,
    is_prose,
    compute_path_stats,
    parse_blocks,
)
from seamline.llm.html_regions import Regions, find_regions
from seamline.llm.tasks import map_slices

THRESHOLD = 0.4

# Score multipliers for paths inside an article or main element, or next to the page's headline.
BOOSTS = {"article": 6.0, "main": 6.0, "headline": 3.0}

# Score multiplier inside an element marked as boilerplate. It replaces any boost inherited from ancestors.
# The weight is applied twice, except during lead selection if the element contains a heading.
MARK_WEIGHT = 0.25

# Minimum score (roughly 50 words) for a boilerplate-marked path without a heading to be the lead.
MIN_MARKED_LEAD = 2.0

# Layout-only tags, and the decay applied when a score propagates down into one. It is applied twice from the
# body, and into a named container of bare text, the usual markup for notices next to paragraphs. A wrapper
# around a single element has no decay.
LAYOUT_TAGS = {"center", "div", "fieldset", "header", "summary"}
LAYOUT_DECAY = 0.5

# Tags that group article content. Scores propagate up through them unchanged.
GROUPING_TAGS = {"blockquote", "dd", "dl", "li", "ol", "section", "tbody", "tr", "ul"}

# Score multiplier for paths on the periphery of the article.
OUTSKIRTS_DECAY = 0.4

Scores = dict[TagPath, float]


def extract_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row, applying ``extract_main_text`` to its ``html``.

    Null HTML is treated as empty, and null ids and URLs are preserved. Duplicate rows each get a result. Pages of
    any length and depth are parsed in full. Other columns are ignored, and empty input gives an empty result.
    """
    html_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), whole_text("html")
    )
    return map_slices(
        html_df,
        partial(_extract_batch, threshold),
        "page_id long, url string, text string",
        "html",
    )


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the article's blocks in page order, one per line, with entities decoded and whitespace collapsed.

    A ``<br>`` ends a block. Tied paths are all kept. A page with only boilerplate gives an empty string.
    """
    blocks, paths = parse_blocks(html)
    path_stats = compute_path_stats(blocks)
    scores = score_paths(blocks, paths, path_stats)
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if 0 < min_score <= scores.get(block.path, 0)
    )


def score_paths(
    blocks: list[Block], paths: list[TagPath], path_stats: dict[TagPath, PathStats]
) -> Scores:
    """Compute the weighted, smoothed score of each candidate content path."""
    base_scores = {
        path: _fused_ratio(path, stats) for path, stats in path_stats.items()
    }
    if (lead := _find_lead_path(base_scores, paths)) is None:
        return {}
    boilerplate = get_subtree_paths(
        {path for path in paths if path.marked} - above(lead), paths
    )
    regions = find_regions(
        [block for block in blocks if block.path not in boilerplate], paths, path_stats
    )
    weights = {
        path: MARK_WEIGHT**2 if path in boilerplate else 1.0 for path in path_stats
    }
    boosts = _compute_boosts(paths, boilerplate)
    boosts |= {path: boosts[path] * BOOSTS["headline"] for path in regions.sequel}
    weighted = {
        path: base_scores[path] * weights[path] * boosts[path] for path in path_stats
    }
    propagated = _propagate_scores(paths, path_stats, weighted, boilerplate)
    scores = _adjust_scores_by_region(
        {
            path: max(weighted[path], weights[path] * propagated[path])
            for path in path_stats
        },
        regions,
    )

    best = max(scores.values())
    enclosed = _find_enclosed_paths(
        blocks,
        {
            path
            for path in path_stats
            if scores[path] == best and is_prose(path, path_stats[path])
        },
    )
    scores |= {path: max(scores[path], weights[path] * best) for path in enclosed}
    # Treat links as navigation unless they are enclosed, a top-scoring paragraph, or in an article's lead container.
    container = _get_container(lead, path_stats[lead])
    content_paths = enclosed | get_subtree_paths(
        (
            {container}
            if any(path.tag == "article" for path in above(container))
            else set()
        ),
        paths,
    )
    return {
        path: score
        for path, score in scores.items()
        if is_prose(path, path_stats[path])
        or path in content_paths
        or path.tag == "p"
        and score == best
    }


def _extract_batch(threshold: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [extract_main_text(html, threshold) for html in batch["html"].to_pylist()]
    return batch.drop_columns("html").append_column(
        "text", pa.array(texts, pa.string())
    )


def _get_container(path: TagPath, stats: PathStats) -> TagPath:
    """Return the container of a path's blocks. A text container is its own, unless it acts as one of many paragraphs."""
    is_paragraph = (
        not path.children
        and stats.n_blocks <= path.n_elements
        and (path.anonymous or path.n_elements > 1)
    )
    is_container = (
        path.tag in ("article", "div", "main", "section", "td") and not is_paragraph
    )
    container = path if is_container or path.parent is None else path.parent
    is_wrapper = container.anonymous and len(container.children) == stats.n_blocks == 1
    return container.parent if is_wrapper else container


def _fused_ratio(path: TagPath, stats: PathStats) -> float:
    """Score text and punctuation density, favouring paragraphs in one container over separate ones, such as comments."""
    normalizer = stats.n_blocks**0.25 * _get_container(path, stats).n_elements ** 0.75
    text_ratio = (stats.n_chars - stats.n_link_chars) / normalizer
    punctuation_ratio = stats.n_marks / normalizer
    return math.sqrt(text_ratio * math.sqrt(1 + punctuation_ratio)) * is_prose(
        path, stats
    )


def _find_enclosed_paths(blocks: list[Block], best_paths: set[TagPath]) -> set[TagPath]:
    """Return the paths of blocks between two top-scoring blocks, and of the heading directly before the first."""
    indices = [
        i
        for i, block in enumerate(blocks)
        if block.path in best_paths and block.path.tag != "h1"
    ]
    first = min(indices, default=0)
    last = max(indices, default=0)
    has_heading = (
        first > 0
        and blocks[first - 1].path.tag in HEADING_TAGS
        and blocks[first].path.tag not in HEADING_TAGS
    )
    return {block.path for block in blocks[first - has_heading : last]}


def _compute_boosts(paths: list[TagPath], boilerplate: frozenset) -> Scores:
    landmarks = {None: set()}
    for path in paths:
        has_headline = path.parent and any(
            child.tag == "h1" for child in path.children.values()
        )
        inherited = (
            set() if path.marked and path in boilerplate else landmarks[path.parent]
        )
        landmarks[path] = inherited | (
            BOOSTS.keys() & {path.tag, "headline" if has_headline else None}
        )
    return {
        path: math.prod(BOOSTS[landmark] for landmark in landmarks[path])
        for path in paths
    }


def _find_lead_path(base_scores: Scores, paths: list[TagPath]) -> TagPath | None:
    """Return the most likely article path, or None if the page has only links and short boilerplate."""
    heading_ancestors = set()
    for path in reversed(paths):
        if (
            path in heading_ancestors
            or path.tag in HEADING_TAGS
            and path in base_scores
        ):
            heading_ancestors.add(path.parent)
    marked_roots = {path for path in paths if path.marked}
    marked = get_subtree_paths(marked_roots, paths)
    with_heading = get_subtree_paths(marked_roots & heading_ancestors, paths)
    boosts = _compute_boosts(paths, marked)
    candidates = {}
    for path, ratio in base_scores.items():
        n_penalties = (
            0
            if path not in marked
            else 1 if path in with_heading and path.tag not in HEADING_TAGS else 2
        )
        if (score := ratio * boosts[path] * MARK_WEIGHT**n_penalties) > (
            MIN_MARKED_LEAD if n_penalties == 2 else 0
        ):
            candidates[path] = score
    return max(candidates, key=candidates.get, default=None)


def _decay_factor(
    path: TagPath, path_stats: dict[TagPath, PathStats], in_article: bool
) -> float:
    """Return the fraction of a score that propagates from the parent into this path."""
    if path.tag not in LAYOUT_TAGS and path.tag in BLOCK_TAGS:
        return 1.0
    if path.parent.parent is None or not (
        path.children or path.anonymous or in_article
    ):
        return LAYOUT_DECAY**2
    is_wrapper = (
        path not in path_stats
        and sum(child.n_elements for child in path.children.values()) <= path.n_elements
    )
    return 1.0 if is_wrapper else LAYOUT_DECAY


def _propagate_scores(
    paths: list[TagPath],
    path_stats: dict[TagPath, PathStats],
    scores: Scores,
    boilerplate: frozenset,
) -> Scores:
    """Assign each score to its container, then propagate it to the container's descendants."""
    container_scores = defaultdict(float)
    for path, score in scores.items():
        container = _get_container(path, path_stats[path])
        container_scores[container] = max(container_scores[container], score)
    subtree_max = defaultdict(float)
    for path in reversed(paths):
        subtree_max[path] = max(subtree_max[path], container_scores[path])
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
        if path.tag == "article":
            container_scores[path] = subtree_max[path]
        if path.tag in GROUPING_TAGS and path.parent.parent:
            container_scores[path.parent] = max(
                container_scores[path.parent], container_scores[path]
            )

    nearby_max = defaultdict(float)
    article_paths = get_subtree_paths(
        {path for path in paths if path.tag == "article"}, paths
    )
    for path in paths[1:]:
        container_scores[path] = max(
            container_scores[path],
            container_scores[path.parent]
            * _decay_factor(path, path_stats, path in article_paths),
        )
        nearby_max[path] = max(subtree_max[path], nearby_max[path.parent])
    # A page's only headline is often next to the paragraphs' container rather than inside it.
    headlines = [
        path for path in scores if path.tag == "h1" and path not in boilerplate
    ]
    return {
        path: max(
            container_scores[path],
            nearby_max[path] * (headlines == [path] and scores[path] > 0),
        )
        for path in scores
    }


def _adjust_scores_by_region(scores: Scores, regions: Regions) -> Scores:
    """If the opening or its continuation has the best score, raise both to that level and penalize the periphery."""
    best = max(scores.values(), default=0)
    if all(scores.get(path) != best for path in regions.opening | regions.sequel):
        return scores
    adjusted = {
        path: score * OUTSKIRTS_DECAY ** (path in regions.outskirts)
        for path, score in scores.items()
    }
    if continuation_max := max(
        (scores.get(path, 0) for path in regions.sequel), default=0
    ):
        adjusted |= {
            path: best * (scores[path] / continuation_max)
            for path in regions.sequel & scores.keys()
        }
        adjusted |= dict.fromkeys(regions.opening & scores.keys(), best)
    return adjusted
