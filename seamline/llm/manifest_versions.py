"""Persist Merkle manifests across Spark sessions and diff them without reading the source texts."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.errors import IntegrityError
from seamline.llm.merkle import Manifest, TreeConfig
from seamline.operators.joins import join_skewed
from seamline.scratch import stage, stage_and_clean_up
from seamline.sinks.editions import (
    OutputVersion,
    current_edition,
    new_edition,
    iter_committed_versions,
)

_TABLES = ("subroots", "leaves", "runs")


def publish_manifest(manifest: Manifest, location: str) -> Manifest:
    """Atomically write the manifest as the next version at ``location`` and return the stored manifest."""
    spark = manifest.leaves.sparkSession
    with new_edition(
        spark, location, root=manifest.root, shape=asdict(manifest.shape)
    ) as version:
        stored_tables = {
            name: version.write(name, getattr(manifest, name)) for name in _TABLES
        }
    return replace(manifest, **stored_tables)


def open_manifest(
    spark: SparkSession, location: str, trusted_root: str | None = None
) -> Manifest:
    """Load the latest manifest published at ``location``, or the latest one matching ``trusted_root`` if given.

    Anyone who can tamper with a dataset may also be able to modify its manifest. Pass a root stored elsewhere: rows
    are verified by hashing up to that root, so no change to the stored tables can make a modified row pass.
    """
    if trusted_root is None:
        return _read_manifest(current_edition(spark, location))
    for version in iter_committed_versions(spark, location):
        if version.note.get("root") == trusted_root:
            return _read_manifest(version)
    raise IntegrityError(f"no manifest in {location} has the root {trusted_root}")


def find_changed_keys(before: Manifest, after: Manifest) -> DataFrame:
    """Return each ``key`` whose rows differ, with its ``n_added`` and ``n_removed`` leaf counts and ``change`` type.

    The type is ``added``, ``removed``, or ``changed`` if leaves were both added and removed, as when a row is updated or
    moves to another group. Unlike ``Manifest.verify``, this also detects deleted rows and changes in a row's duplicate
    count. Null keys and groups are treated like any other value, and either manifest may be empty. Leaves are not
    compared for groups whose subroot is unchanged. The result is staged.
    """
    if (
        len(
            {
                replace(manifest.shape, fields=tuple(manifest.shape.fields))
                for manifest in (before, after)
            }
        )
        > 1
    ):
        raise ValueError(
            f"manifests of different shapes cannot be compared: {before.shape} and {after.shape}"
        )

    def compute_diff() -> DataFrame:
        changed_groups = stage(
            _compute_net_changes(
                _union_with_sign(before.subroots, after.subroots), "subroot"
            )
            .select("group")
            .distinct()
        )
        leaves = join_skewed(
            _union_with_sign(before.leaves, after.leaves),
            changed_groups,
            ["group"],
            "semi",
        )
        agg_exprs = (
            "sum(greatest(net, 0)) AS n_added",
            "sum(greatest(-net, 0)) AS n_removed",
        )
        change_sql = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END AS change"
        return (
            _compute_net_changes(leaves, "key", "leaf")
            .groupBy("key")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr("*", change_sql)
        )

    return stage_and_clean_up(compute_diff)


def _read_manifest(version: OutputVersion) -> Manifest:
    tree_config = TreeConfig(
        **version.note["shape"] | {"fields": tuple(version.note["shape"]["fields"])}
    )
    return Manifest(
        tree_config,
        version.note["root"],
        **{name: version.read(name) for name in _TABLES},
    )


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )


def _compute_net_changes(signed_df: DataFrame, *columns: str) -> DataFrame:
    return (
        signed_df.groupBy("group", *columns)
        .agg(F.sum("sign").alias("net"))
        .where("net != 0")
    )
