"""Locate a page's article from the position of its headline, regardless of container names."""

from collections import Counter
from dataclasses import dataclass

from seamline.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    TagPath,
    PathStats,
    above,
    get_subtree_paths,
    is_prose,
)

# The article continues past the headline's container only if that container's text is summary-length
# and the next container has at least this many times as much.
MAX_SUMMARY_CHARS = 300
MIN_CONTINUATION_RATIO = 2

# A container beside the article is a panel if more than this fraction of its text is in link lists.
PANEL_LINK_SHARE = 0.25

Region = frozenset[TagPath]


@dataclass(frozen=True)
class Regions:
    """Tag paths in the headline's container, in its continuation container, and in peripheral content."""

    opening: Region = frozenset()
    sequel: Region = frozenset()
    outskirts: Region = frozenset()


def find_regions(
    blocks: list[Block], paths: list[TagPath], path_stats: dict[TagPath, PathStats]
) -> Regions:
    """Identify the page regions from the non-boilerplate ``blocks``.

    All regions are empty unless there is exactly one headline, it has accompanying text, and its container has no
    menu (which would suggest a site title). Peripheral paths end before the headline, or are in a panel that is
    link-heavy or contains a form.
    """
    headline_indices = [
        index for index, block in enumerate(blocks) if block.path.tag == "h1"
    ]
    if len(headline_indices) != 1:
        return Regions()
    paths_from_headline = [block.path for block in blocks[headline_indices[0] :]]
    headline_region = get_subtree_paths({paths_from_headline[0].parent}, paths)
    intro_paths = {block.path for block in blocks} & headline_region
    n_summary_chars = sum(
        path_stats[path].n_chars for path in intro_paths if path.tag not in HEADING_TAGS
    )
    continuation = get_subtree_paths(
        _find_continuation_container(
            paths_from_headline, headline_region, stands_alone=not n_summary_chars
        ),
        paths,
    )
    n_continuation_chars = sum(
        path_stats[path].n_chars
        for path in continuation.intersection(paths_from_headline)
    )
    if n_summary_chars > min(
        MAX_SUMMARY_CHARS, n_continuation_chars / MIN_CONTINUATION_RATIO
    ):
        continuation = frozenset()
    if not (n_summary_chars or continuation) or not all(
        is_prose(path, path_stats[path]) for path in intro_paths
    ):
        return Regions()

    ancestors = above(paths_from_headline[0])
    peripheral_paths = get_subtree_paths(
        _find_panels(paths, path_stats) - ancestors, paths
    ) | (path_stats.keys() - paths_from_headline)
    article_paths = get_subtree_paths(
        {path for path in ancestors if path.tag == "article"}, paths
    )
    return Regions(
        headline_region,
        continuation,
        peripheral_paths - headline_region - continuation - article_paths,
    )


def _find_continuation_container(
    paths_from_headline: list[TagPath], headline_region: Region, stands_alone: bool
) -> set[TagPath]:
    """Find the container, if any, whose text follows the headline region with no heading or article end in between."""
    next_path = next(
        (path for path in paths_from_headline if path not in headline_region), None
    )
    if next_path is None or next_path.tag in HEADING_TAGS:
        return set()
    ancestors = above(paths_from_headline[0].parent)
    next_ancestors = above(next_path)
    exited = ancestors - next_ancestors
    entered = {path for path in next_ancestors - ancestors if path.parent in ancestors}
    if any(path.tag in ("article", "main") for path in exited):
        return set()
    shares_wrapper = len(exited) == 1 and len(ancestors) > 2
    return {
        container
        for container in entered
        if stands_alone or shares_wrapper and not _has_form(container)
    }


def _find_panels(
    paths: list[TagPath], path_stats: dict[TagPath, PathStats]
) -> set[TagPath]:
    n_chars = Counter({path: stats.n_chars for path, stats in path_stats.items()})
    n_link_chars = Counter(
        {
            path: stats.n_link_chars
            for path, stats in path_stats.items()
            if not is_prose(path, stats)
        }
    )
    for path in reversed(paths):
        n_chars[path.parent] += n_chars[path]
        n_link_chars[path.parent] += n_link_chars[path]
    return {
        path
        for path in paths
        if _has_form(path) or n_link_chars[path] > PANEL_LINK_SHARE * n_chars[path]
    }


def _has_form(container: TagPath) -> bool:
    return any(child.tag == "form" for child in container.children.values())
