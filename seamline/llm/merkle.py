"""Build a Merkle manifest of a dataset, with an inclusion proof for every row, using only Spark expressions.

Each row is a leaf. The leaves of a group are sorted by key and hashed in chunks of ``fanout`` (*runs*) until one
node remains, the group's *subroot*. The subroots are sorted by group and reduced to the *root* in the same way.
All hashes are SHA-256 in lowercase hex, and a parent node hashes the concatenated hex strings of its children.

Each level is one pivot: conditional aggregates place the children of each parent in ``fanout`` *slot* columns.
The parent is the hash of all slots, and a child's siblings are all slots except its own. Proofs are propagated
top-down, so the long upper part of a proof is shuffled once per run rather than once per leaf.
No task has to hold a whole group: leaves are numbered by range, and every later shuffle key covers a single run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import as_column
from seamline.llm.running_totals import with_running_total
from seamline.operators.joins import join_on, join_skewed
from seamline.scratch import stage, stage_and_clean_up, stage_with_metrics

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class TreeConfig:
    """Merkle tree settings. Each leaf hashes ``fields``, and each ``group`` value has a subtree sorted by ``key``."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2 or not self.fields:
            raise ValueError(f"unusable settings: {self}")

    @property
    def slots(self) -> list[str]:
        return [f"slot_{i}" for i in range(self.fanout)]

    def leaf(self) -> Column:
        """Return the leaf hash. To avoid ambiguity, each field is encoded as ``<bytes>:<text>``, or ``-`` if null."""
        string_cols = [as_column(name).cast("string") for name in self.fields]
        encoded_cols = [
            F.nvl2(col, F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        ]
        return F.sha2(F.concat(*encoded_cols), 256)


@dataclass(frozen=True)
class Manifest:
    """A table's Merkle tree. ``root`` commits to the whole table, and ``subroots`` maps ``group`` to ``subroot``.

    ``leaves`` holds each row's ``key``, ``group``, ``position`` and ``leaf``. ``runs`` holds the slots of every
    ``run`` of leaves, along with the ``proof`` of its parent.
    """

    shape: TreeConfig
    root: str | None
    subroots: DataFrame
    leaves: DataFrame
    runs: DataFrame

    def proofs(self) -> DataFrame:
        """Return the ``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row in the table.

        A proof has one step per hash from the leaf to the root, holding the ``left`` and ``right`` siblings.
        """
        return self._with_proofs(self.leaves).select(
            "key", "leaf", "subroot", "root", "proof"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row of ``df``, returning its key's ``proofs`` entry, ``folded_root`` and a ``verified`` flag.

        A row is verified if hashing it with the recorded siblings reproduces the root. If the table has
        duplicate keys, the row is checked against the leaf with the same hash if there is one, and otherwise
        the first. Key matching is null-safe. A row with an unknown key has no proof and fails verification.
        """
        row_hashes = stage(
            df.select(
                as_column(self.shape.key).alias("key"),
                self.shape.leaf().alias("presented"),
            )
        )
        first_entry = F.min(F.struct("group", "position", "leaf"))
        first_by_hash = self.leaves.groupBy(
            "key", F.col("leaf").alias("presented")
        ).agg(first_entry.alias("equal"))
        first_by_key = self.leaves.groupBy("key").agg(first_entry.alias("first"))
        with_exact_match = stage(
            join_skewed(row_hashes, first_by_hash, ["key", "presented"], "left")
        )
        with_fallback = join_skewed(with_exact_match, first_by_key, ["key"], "left")
        entries = with_fallback.withColumn("entry", F.nvl("equal", "first")).select(
            "key", "presented", "entry.*"
        )
        recomputed = self._with_proofs(entries).withColumn(
            "folded_root", compute_root_from_proof(F.col("presented"), F.col("proof"))
        )
        verified = F.expr("nvl(folded_root = root, false) AS verified")
        return recomputed.select(
            "key", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        # Salt rows missing from the tree with negative run ids, which never match and spread across tasks to avoid skew.
        salted_run_sql = "-1 - pmod(xxhash64(key, spark_partition_id()), 1000000007)"
        with_run = leaves.withColumn(
            "run", F.expr(f"nvl(position DIV {self.shape.fanout}, {salted_run_sql})")
        )
        joined = join_on(with_run, self.runs.hint("merge"), ["group", "run"], "left")
        return joined.withColumns(
            {
                "proof": _extend_proof(self.shape),
                "root": F.lit(self.root).cast("string"),
            }
        )


def build_manifest(df: DataFrame, config: TreeConfig = TreeConfig()) -> Manifest:
    """Build a manifest over every row of ``df``. The result is independent of row order and partitioning.

    The last run of a level is hashed even if it has one node, but a group's only leaf is its subroot, and a single
    subroot is the root. Any field may be null, and nulls differ from empty strings. Null groups and null keys sort
    first, and strings sort by their UTF-8 bytes. Ties on the key are broken by hash, and duplicate rows each
    get a leaf. Texts are never truncated, and other columns are ignored. An empty table has
    no leaves, and its root is ``None``.
    """
    leaf_cols = (
        as_column(config.key).alias("key"),
        as_column(config.group).alias("group"),
        config.leaf().alias("leaf"),
    )
    leaves = _assign_positions(df.select(*leaf_cols), ["key", "leaf"])
    lower_levels = _build_levels(leaves.withColumnRenamed("leaf", "node"), config)

    subroot_nodes = _compute_parents(lower_levels[-1], config).selectExpr(
        "group AS subtree", "0 AS group", "node"
    )
    subroots = _assign_positions(subroot_nodes, ["subtree"])
    upper_levels = _build_levels(subroots, config)
    root_df = _compute_parents(upper_levels[-1], config).withColumn(
        "proof", F.expr(_EMPTY_PROOF_SQL)
    )
    root = next((row.node for row in root_df.collect()), None)

    subroot_runs = _propagate_proofs(upper_levels, root_df.drop("node"), config)
    subroot_proofs = join_on(
        subroots.withColumn("run", F.expr(f"position DIV {config.fanout}")),
        subroot_runs,
        ["group", "run"],
    )
    subroot_proofs = subroot_proofs.withColumn("proof", _extend_proof(config))
    runs = _propagate_proofs(
        lower_levels,
        subroot_proofs.selectExpr(
            "subtree AS group", "0L AS position", "node AS subroot", "proof"
        ),
        config,
    )
    return Manifest(
        config,
        root,
        subroots.selectExpr("subtree AS group", "node AS subroot"),
        leaves,
        runs,
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the hash of all siblings in a proof, concatenated level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` within its ``group`` and stage the result."""

    def add_positions() -> DataFrame:
        numbered = with_running_total(
            stage(nodes).withColumn("one", F.lit(1)), ["group"], order_by, "one"
        )
        return numbered.select(
            *nodes.columns, (F.col("running_total") - 1).alias("position")
        )

    return stage_and_clean_up(add_positions)


def _build_levels(nodes: DataFrame, config: TreeConfig) -> list[DataFrame]:
    """Pivot and stage each tree level, bottom-up, until every group fits in a single run."""
    slot = F.col("position") % config.fanout
    slot_aggs = [
        F.max(F.when(slot == i, F.col("node"))).alias(name)
        for i, name in enumerate(config.slots)
    ]
    pivoted = nodes.groupBy(
        "group", F.expr(f"position DIV {config.fanout} AS run")
    ).agg(*slot_aggs)
    level, metrics = stage_with_metrics(pivoted, last_run="max(run)")
    return (
        [level, *_build_levels(_compute_parents(level, config), config)]
        if metrics["last_run"]
        else [level]
    )


def _is_subtree_root() -> Column:
    """Check whether a run holds its group's only node, which is promoted unhashed while deeper subtrees are built."""
    return F.expr("run = 0 AND slot_1 IS NULL")


def _compute_parents(level: DataFrame, config: TreeConfig) -> DataFrame:
    node = F.when(_is_subtree_root(), F.col("slot_0")).otherwise(
        F.sha2(F.concat_ws("", *config.slots), 256)
    )
    return level.select("group", F.col("run").alias("position"), node.alias("node"))


def _extend_proof(config: TreeConfig) -> Column:
    """Build the proof of the child at ``position`` from its run's slots and its parent's ``proof``."""
    child_slot = F.col("position") % config.fanout
    left = F.concat_ws(
        "",
        *(F.when(child_slot > i, F.col(name)) for i, name in enumerate(config.slots)),
    )
    right = F.concat_ws(
        "",
        *(F.when(child_slot < i, F.col(name)) for i, name in enumerate(config.slots)),
    )
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.when(_is_subtree_root(), F.col("proof")).otherwise(F.concat(step, "proof"))


def _propagate_proofs(
    levels: Sequence[DataFrame], parents: DataFrame, config: TreeConfig
) -> DataFrame:
    """Return the lowest level's runs with their parent proofs and any other columns inherited from ``parents``."""
    *lower_levels, level = levels
    runs = join_on(level, parents.hint("merge"), {"group": "group", "run": "position"})
    if not lower_levels:
        return runs
    start = F.col("run") * config.fanout
    n_children = F.size(F.array_compact(F.array(*config.slots)))
    children = runs.withColumn(
        "position", F.explode(F.sequence(start, start + n_children - 1))
    )
    return _propagate_proofs(
        lower_levels,
        children.withColumn("proof", _extend_proof(config)).select(*parents.columns),
        config,
    )
