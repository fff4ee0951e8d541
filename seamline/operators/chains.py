"""Resolve transitive rename chains, in which a target may itself be renamed, to their final names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.columns import require_plain_names
from seamline.operators.joins import join_skewed, will_be_broadcast
from seamline.scratch import release, stage, stage_with_metrics

# A broadcast join needs no shuffle and is much cheaper than staging, so small tables run several jumps per pass.
JUMPS_PER_PASS_IF_BROADCAST = 3


def resolve_chains(
    edges: DataFrame, scope: Sequence[str], source: Sequence[str], target: Sequence[str]
) -> DataFrame:
    """Return one row per distinct scope and source, with the ``status`` of the chain that starts there.

    A chain is ``resolved`` at a name with no outgoing edge or with a self-loop. It is ``ambiguous`` if
    it reaches a name with multiple targets, ``incomplete`` if it reaches a target containing a null,
    and ``cycle`` if it never terminates. Resolved chains have their final name in the ``target``
    columns and their length in ``n_steps``.

    Uses pointer jumping: each active chain is extended by the chain starting at its current endpoint,
    so the number of passes is logarithmic in the length of the longest chain. Once a jump terminates
    no chain, the remaining active chains lead only into each other and are reported as cycles.
    """
    require_plain_names(*scope, *source, *target)
    chains = stage(_init_chains(edges, scope, source, target))
    while True:
        previous_chains = chains
        active_chains = chains.where("status IS NULL")
        for _ in range(
            JUMPS_PER_PASS_IF_BROADCAST
            if will_be_broadcast(_as_jump_lookup(chains))
            else 1
        ):
            active_chains = _extend_chains(active_chains, chains)
        chains, metrics = stage_with_metrics(
            chains.where("status IS NOT NULL")
            .withColumn("just_ended", F.lit(False))
            .unionByName(active_chains),
            still_open="count_if(status IS NULL)",
            just_ended="count_if(just_ended)",
        )
        release(previous_chains)
        if not (metrics["still_open"] and metrics["just_ended"]):
            break
    return chains.selectExpr(
        "start.*",
        "coalesce(status, 'cycle') AS status",
        *(
            f"if(status = 'resolved', reached.{name}, NULL) AS {column}"
            for name, column in zip(source, target)
        ),
        "if(status = 'resolved', int(n_steps), NULL) AS n_steps",
    )


def _init_chains(
    edges: DataFrame, scope: Sequence[str], source: Sequence[str], target: Sequence[str]
) -> DataFrame:
    """Initialize each chain with its ``start``, its first hop (``reached``) and its ``status`` (null while active)."""
    key_columns = [*scope, *source]
    target_fields_sql = ", ".join(
        f"{column} AS {name}" for column, name in zip([*scope, *target], key_columns)
    )
    status_sql = f"""CASE
        WHEN reached != other THEN 'ambiguous'
        WHEN {" OR ".join(f"reached.{name} IS NULL" for name in source)} THEN 'incomplete'
        WHEN reached = start THEN 'resolved'
    END AS status"""
    return (
        edges.selectExpr(
            f"struct({', '.join(key_columns)}) AS start",
            f"struct({target_fields_sql}) AS reached",
        )
        .groupBy("start")
        .agg(F.min("reached").alias("reached"), F.max("reached").alias("other"))
        .selectExpr(
            "start", "reached", status_sql, "if(reached = start, 0L, 1L) AS n_steps"
        )
    )


def _as_jump_lookup(chains: DataFrame) -> DataFrame:
    return chains.selectExpr(
        "start AS reached", "struct(reached, status, n_steps) AS ahead"
    )


def _extend_chains(active_chains: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each active chain by the chain that starts at its current endpoint."""
    step_sql = """CASE
        WHEN status IS NOT NULL THEN struct(reached, status, 0L AS n_steps)
        ELSE coalesce(ahead, struct(reached, 'resolved' AS status, 0L AS n_steps))
    END"""
    joined = join_skewed(
        active_chains, _as_jump_lookup(chains), ["reached"], "left"
    ).withColumn("step", F.expr(step_sql))
    return joined.selectExpr(
        "start",
        "step.reached",
        "step.status",
        "n_steps + step.n_steps AS n_steps",
        "status IS NULL AND step.status IS NOT NULL AS just_ended",
    )
