"""Clique detection in very large groups of near-duplicates, without pairwise comparison.

A family's *consensus* is the shingles found in most of its sets. Suppose a set is missing ``d`` of them
and has ``a`` others. The intersection of two such sets is at least the consensus minus both ``d``, and their union
is at most the consensus plus both ``a``. So all sets that use at most half of the slack allowed by the
similarity threshold are linked to one another, and their links can be counted in a single aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.prefixes import SimilarityConfig
from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage


def find_clique_members(
    sets: DataFrame, families: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``node``, ``copies`` and ``label`` for sets close to the consensus of one of ``families``.

    A near-duplicate that lacks its family's anchor ends up in a separate family, so each set is compared with the
    largest family whose consensus contains the set's anchor. The result is staged.
    """
    consensus = stage(
        join_skewed(sets, families, ["family"])
        .selectExpr("family AS label", "n_sets", "explode(shingles) AS shingle")
        .groupBy("label", "n_sets", "shingle")
        .count()
        .where("2 * count > n_sets")
        .selectExpr(
            "label",
            "n_sets",
            "shingle",
            "count(*) OVER (PARTITION BY label) AS n_agreed",
        )
    )
    family_by_anchor = stage(
        consensus.groupBy(F.shiftrightunsigned("shingle", 1).alias("anchor"))
        .agg(F.max(F.struct("n_sets", "label", "n_agreed")).alias("home"))
        .select("anchor", "home.label", "home.n_agreed")
    )
    member_columns = ["digest", "node", "copies", "label"]
    shingles = join_skewed(sets, family_by_anchor, ["anchor"]).withColumn(
        "shingle", F.explode("shingles")
    )
    matched_shingles = join_skewed(shingles, consensus, ["label", "shingle"], "semi")
    slack_used = (
        f"100 * (n_agreed - count) + {similarity.percent} * (n_shingles - count)"
    )
    members = stage(
        matched_shingles.groupBy(*member_columns, "n_shingles", "n_agreed")
        .count()
        .where(f"2 * ({slack_used}) <= {100 - similarity.percent} * n_agreed")
        .select(*member_columns)
    )
    release(consensus, family_by_anchor)
    return members


def build_clique_links(members: DataFrame) -> DataFrame:
    """Compute each clique member's root node and link count, matching the result of a full pairwise comparison."""
    totals = members.groupBy("label").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return join_skewed(members, totals, ["label"]).selectExpr(
        "digest", "node", "root", "total - copies AS n_links"
    )
