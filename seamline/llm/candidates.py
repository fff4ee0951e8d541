"""Candidate generation for shingle set comparison, by counting shared prefix shingles in posting lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.prefixes import SimilarityConfig
from seamline.llm.shingle_counts import LEVELS_PER_DOUBLING
from seamline.operators.joins import join_skewed

# Sets with the same anchor form a family if their mean pairwise sketch overlap exceeds this fraction.
MIN_AGREEMENT = 0.4

# Otherwise, sets are grouped by this many leading hashes of their sketches.
KIN_HASHES = 8

# Maximum number of partitions per posting list. Pairing them produces roughly 30,000 join keys.
MAX_LIST_PARTS = 256


def find_consistent_anchors(sketches: DataFrame) -> DataFrame:
    """Find anchors whose sets have similar sketches. Each holds the anchor's hash, so ``max(count)`` counts the sets."""
    hash_counts = (
        sketches.select("anchor", F.explode("sketch").alias("hash"))
        .groupBy("anchor", "hash")
        .count()
    )
    agreement_expr = f"sum(double(count) * (count - 1)) > {MIN_AGREEMENT}D * (max(count) - 1) * sum(count) AS agrees"
    return hash_counts.groupBy("anchor").agg(F.expr(agreement_expr)).where("agrees")


def assign_families(sets: DataFrame, consistent_anchors: DataFrame) -> DataFrame:
    """Assign each set a non-negative ``family`` ID. The grouping affects performance, but not which links are found.

    A family is indexed under all its members' prefixes, so dissimilar members would make it a candidate for all others.
    """
    family_expr = f"if(agrees, anchor, shiftrightunsigned(xxhash64(slice(sketch, 1, {KIN_HASHES})), 1)) AS family"
    return join_skewed(sets, consistent_anchors, ["anchor"], "left").selectExpr(
        "* EXCEPT (agrees, sketch)", family_expr
    )


def find_candidate_family_pairs(
    assigned_sets: DataFrame, similarity: SimilarityConfig, list_postings: int
) -> DataFrame:
    """Return the pairs ``family`` < ``other`` whose prefixes share enough shingles, with the cell counts of both.

    The prefixes of two linked sets share at least the smaller of their ``matches``, and at least the overlap their
    sizes require minus the longer suffix. A family uses the loosest bounds of its members. A posting list that may
    exceed ``list_postings`` entries is partitioned, and each pair of partitions gets its own join key.
    """
    min_overlap_expr = f"{similarity.needed_overlap_sql('a.least', 'b.least')} - greatest(a.remainder, b.remainder)"
    return (
        _meetings(_build_postings(assigned_sets, similarity, list_postings))
        .groupBy(
            "a.family",
            "a.n_cells",
            F.expr("b.family AS other"),
            F.expr("b.n_cells AS other_cells"),
        )
        .agg(
            F.expr(
                f"count(*) >= min(greatest(least(a.matches, b.matches), {min_overlap_expr})) AS enough"
            )
        )
        .where("enough")
        .drop("enough")
    )


def _build_postings(
    assigned_sets: DataFrame, similarity: SimilarityConfig, list_postings: int
) -> DataFrame:
    """Build partitioned posting lists. Shingle frequency bounds a list's length, so sizing needs no extra count."""
    prefix_expr = "inline(arrays_zip(slice(shingles, 1, prefix), prefix_levels)) AS (shingle, level)"
    n_parts_expr = f"least(ceil(pow(2, level / {LEVELS_PER_DOUBLING}) / {list_postings}), {MAX_LIST_PARTS}) AS n_parts"
    return (
        assigned_sets.selectExpr("*", prefix_expr)
        .groupBy("shingle", F.expr(n_parts_expr), "family", "n_cells")
        .agg(
            F.expr("min(matches) AS matches"),
            F.expr("max(n_shared - prefix) AS remainder"),
            F.expr("min(n_shingles) AS least"),
            F.expr(f"max({similarity.largest_partner_sql()}) AS reach"),
        )
        .selectExpr(
            "*",
            "pmod(hash(family), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS facing",
        )
        .selectExpr(
            "*", "least(part, facing) * n_parts + greatest(part, facing) AS both_parts"
        )
    )


def _meetings(postings: DataFrame) -> DataFrame:
    """Self-join the postings, returning one row per prefix shingle shared by two families of compatible set sizes."""
    # Both sides have the same join keys, so they reuse one shuffle. Within a key, each partition joins only the other.
    join_condition = "a.shingle = b.shingle AND a.both_parts = b.both_parts AND a.part - b.facing = 0"
    size_filter = "a.reach >= b.least AND b.reach >= a.least"
    # Avoid a broadcast join, where the task that reads a posting would have to process its entire posting list.
    right_postings = postings.hint("merge").alias("b")
    return postings.alias("a").join(
        right_postings,
        F.expr(f"{join_condition} AND a.family < b.family AND {size_filter}"),
    )
