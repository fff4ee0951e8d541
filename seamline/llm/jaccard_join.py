"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. ``prefixes`` sorts each set and selects its prefix. Identical sets are then deduplicated and counted.
2. Sets with the same anchor and consistent sketches form a *family*, so a thousand near-duplicates add one entry
   to a posting list instead of a thousand. Sets that only share a passage are inconsistent and stay separate.
3. If a family is too large for one task, the sets guaranteed to link to each other (see ``cliques``)
   are split off, as are those that cannot link to each other. Each group becomes a *resolved* family with a
   negative id, whose members are compared only with those of other families.
4. ``candidates`` counts shared prefix shingles in the posting lists. Only pairs of sets or families
   with the number of matches their prefixes require are kept.
5. Families are partitioned into cells of bounded size. ``tiles`` counts the prefix matches of each pair
   across two cells, verifies those with enough matches, and emits one row per set rather than per pair.
6. Connected components are computed from those rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.candidates import (
    find_consistent_anchors,
    find_candidate_family_pairs,
    assign_families,
)
from seamline.llm.cliques import build_clique_links, find_clique_members
from seamline.llm.components import connected_components
from seamline.llm.documents import row_key, with_copies
from seamline.llm.prefixes import BLOCK_BYTES, SimilarityConfig, build_shingle_profiles
from seamline.llm.shingle_counts import MAX_DIRECT_BLOCKS
from seamline.llm.tasks import SHUFFLE_CLEANUP_CONF
from seamline.llm.tiles import LINKS_SCHEMA, compare_tiles
from seamline.operators.joins import join_skewed, union_by_name
from seamline.scratch import release, stage, stage_with_metrics
from seamline.session import configured
from seamline.tasks import map_partitions


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much data a task holds at once. These affect performance, never the result."""

    block_bytes: int = BLOCK_BYTES
    cell_sets: int = 1024
    cell_shingles: int = 1 << 18
    list_postings: int = 512
    direct_blocks: int = MAX_DIRECT_BLOCKS

    def n_cells(self) -> Column:
        """Return an aggregate expression for the number of cells a group of sets needs."""
        by_shingles = (
            F.sum(F.least("n_shared", F.lit(self.cell_shingles))) / self.cell_shingles
        )
        return (
            F.ceil(F.greatest(F.count("*") / self.cell_sets, by_shingles))
            .cast("int")
            .alias("n_cells")
        )


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, optionally, ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of other rows
    linked directly. A large group of very similar documents takes linear time. If they differ enough that only
    some pairs link, counting links requires pairwise comparisons, distributed over tiles. Without counting, sets
    that are already connected are not compared.

    Words are compared with A to Z lowercased, and shingles as 64-bit hashes. A text shorter than the shingle
    size forms a single shingle. The similarity threshold is inclusive. Null texts and texts without words
    have no links, nor do rows with a null id, whose component is null. Duplicate rows link to
    each other; different texts with the same id may merge their components. Texts of any length are processed
    in full. Other columns are ignored, and empty input gives an empty result.
    """
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return _run_similarity_join(docs, similarity, sizes, count_links).drop(
            "row_key"
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Keep one copy of each component's lowest-id row and of each row with a null id, preserving all columns."""
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        compute_components = partial(
            _run_similarity_join, docs, similarity, sizes, count_links=False
        )
        return with_copies(
            docs,
            row_key(),
            compute_components,
            F.expr("max(int(doc_id <=> component_id))"),
        )


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes, count_links: bool
) -> DataFrame:
    profiles = build_shingle_profiles(
        docs, similarity, sizes.block_bytes, sizes.direct_blocks
    )
    consistent_anchors = stage(find_consistent_anchors(profiles.select("offer.*")))
    distinct_sets = (
        profiles.groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("doc_id").alias("copies"),
            F.first("offer", True).alias("offer"),
        )
        .where("offer IS NOT NULL")
        .selectExpr(
            "digest",
            "n_shingles",
            "node",
            "copies",
            "offer.*",
            "size(offer.shingles) AS n_shared",
        )
    )
    sets = stage(assign_families(distinct_sets, consistent_anchors))
    links = _find_links(
        sets,
        similarity,
        sizes,
        _resolve_cliques if count_links else _resolve_components,
    )
    roots = connected_components(links)
    set_results = (
        sets.join(roots, "node", "left")
        .join(
            links.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
            "digest",
            "left",
        )
        .selectExpr(
            "digest",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
    )
    row_results = join_skewed(
        profiles.drop("offer"), set_results, ["digest"], "left"
    ).selectExpr(
        "row_key",
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, nvl(root, doc_id)) AS component_id",
        "if(doc_id IS NULL, 0, nvl(n_links, 0)) AS n_links",
    )
    result = stage(row_results if count_links else row_results.drop("n_links"))
    release(profiles, consistent_anchors, sets, links, roots)
    return result


def _find_links(
    sets: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskSizes,
    settle: Callable | None,
) -> DataFrame:
    """Compute and stage all links. If any family is large, ``settle`` first splits off sets that need no comparison."""
    large, metrics = stage_with_metrics(
        sets.groupBy("family")
        .agg(sizes.n_cells(), F.count("*").alias("n_sets"))
        .where("n_cells > 1"),
        n="count(*)",
    )
    if settle and metrics["n"]:
        resolved_sets, resolved_links = settle(sets, large, similarity, sizes)
        labelled = sets.join(resolved_sets.select("digest", "label"), "digest", "left")
        # Two sets that can each link only to a smaller set cannot link to each other.
        family_sql = f"""CASE
            WHEN label IS NOT NULL THEN xxhash64(label) | shiftleft(1L, 63)
            WHEN {similarity.largest_partner_sql()} < n_shingles THEN ~family
            ELSE family
        END"""
        regrouped = stage(
            labelled.withColumn("family", F.expr(family_sql)).drop("label")
        )
        remaining_links = _find_links(regrouped, similarity, sizes, settle=None)
        links = stage(union_by_name(resolved_links, remaining_links))
        release(resolved_sets, resolved_links, regrouped, remaining_links)
    else:
        assigned_sets = _assign_cells(sets, large)
        pairs = find_candidate_family_pairs(
            assigned_sets, similarity, sizes.list_postings
        )
        links = stage(
            _compare_cells(
                assigned_sets,
                union_by_name(_intra_family_tiles(large), _cross_family_tiles(pairs)),
                similarity,
            )
        )
    release(large)
    return links


def _resolve_cliques(
    sets: DataFrame, large: DataFrame, similarity: SimilarityConfig, _: TaskSizes
) -> tuple[DataFrame, ...]:
    """Return the ``digest`` and clique ``label`` of each clique member, and the links within the cliques."""
    members = find_clique_members(sets, large, similarity)
    return members, stage(build_clique_links(members))


def _resolve_components(
    sets: DataFrame, large: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> tuple[DataFrame, ...]:
    """Like ``_resolve_cliques``, but for connected components found by comparing each cell with itself and the next."""
    assigned_sets = _assign_cells(sets, large).where("n_cells > 1")
    links = stage(
        _compare_cells(
            assigned_sets,
            _intra_family_tiles(large).withColumn("last_cell", F.col("first_cell")),
            similarity,
        )
    )
    roots = connected_components(links)
    labelled = assigned_sets.join(roots, "node", "left").selectExpr(
        "digest", "n_shared", "nvl(root, node) AS label"
    )
    large_components = (
        labelled.groupBy("label").agg(sizes.n_cells()).where("n_cells > 1")
    )
    members = stage(
        join_skewed(labelled, large_components, ["label"], "semi").drop("n_shared")
    )
    release(roots)
    return members, links


def _assign_cells(sets: DataFrame, large: DataFrame) -> DataFrame:
    with_cell_counts = join_skewed(sets, large, ["family"], "left").fillna(
        {"n_cells": 1}
    )
    return with_cell_counts.withColumn("cell", F.pmod(F.hash("digest"), "n_cells"))


def _intra_family_tiles(large: DataFrame) -> DataFrame:
    """Pair each cell with the subsequent cells in its family."""
    cells = large.where("family >= 0").selectExpr(
        "*", "explode(sequence(0, n_cells - 2)) AS cell"
    )
    return cells.selectExpr(
        "family",
        "cell",
        "family AS other",
        "cell + 1 AS first_cell",
        "n_cells - 1 AS last_cell",
    )


def _cross_family_tiles(pairs: DataFrame) -> DataFrame:
    """Pair each cell of a family with all cells of the other family."""
    cell_sql = "explode(sequence(0, n_cells - 1)) AS cell"
    return pairs.selectExpr(
        "family", cell_sql, "other", "0 AS first_cell", "other_cells - 1 AS last_cell"
    )


def _compare_cells(
    assigned_sets: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each unresolved cell with itself, and each cell in ``tiles`` with a range of ``other``'s cells."""
    member = F.struct("digest", "node", "copies", "n_shingles", "prefix", "shingles")
    cells = (
        assigned_sets.repartition("family", "cell")
        .groupBy("family", "cell")
        .agg(F.collect_list(member).alias("ours"))
    )
    cell_pairs = (
        tiles.join(cells, ["family", "cell"])
        .selectExpr(
            "ours",
            "other AS family",
            "explode(sequence(first_cell, last_cell)) AS cell",
        )
        .join(cells.withColumnRenamed("ours", "theirs"), ["family", "cell"])
    )
    work = union_by_name(
        cell_pairs, cells.where("family >= 0 AND size(ours) > 1")
    ).select("ours", "theirs")
    return _verify(work, similarity)


def _verify(work: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify candidate tiles. Pairs of single-set cells need no matrix and are filtered out early unless they link."""
    min_overlap_sql = similarity.needed_overlap_sql(
        "ours[0].n_shingles", "theirs[0].n_shingles"
    )
    is_linked_sql = f"size(array_intersect(ours[0].shingles, theirs[0].shingles)) >= {min_overlap_sql}"
    candidate_tiles = work.where(
        f"if(size(ours) = 1 AND size(theirs) = 1, {is_linked_sql}, true)"
    )
    return map_partitions(
        candidate_tiles, partial(compare_tiles, similarity), LINKS_SCHEMA
    )
