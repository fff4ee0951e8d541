"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated
per source and shifted by one random offset, and a document is emitted once for every integer that
falls in its interval of the running total. Documents are sorted by size, so all sizes are sampled
proportionally and the sampled word count misses the target by less than the source's largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.documents import with_row_keys, row_key, with_copies, words
from seamline.llm.running_totals import with_running_total
from seamline.operators.joins import join_on, join_skewed
from seamline.scratch import release, stage, stage_and_clean_up, stage_with_metrics

# A mapping of source to weight, or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame

# Decimal sums are exact, so the interval boundaries do not depend on how the rows are partitioned.
_EXPECTATION_TYPE = "decimal(20, 15)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. Sample ``budget`` times the corpus word count, using each source at most ``max_repeats`` times."""

    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per row.

    A source's shortfall is redistributed among the others by weight. Sources without a positive weight are
    not sampled, and null is treated as a regular source. A text that is null or has no words gets size 0 and
    no copies. Ties on size are broken by hash, so reruns are deterministic. Duplicate rows and null ids are
    sampled like any other row. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result. The result is staged.
    """
    return stage_and_clean_up(
        lambda: _build_plan(docs, weights, config).drop("row_key")
    )


def mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    return with_copies(
        docs,
        row_key(F.col("source")),
        lambda: _build_plan(docs, weights, config),
        F.sum("copies"),
    )


def cycling_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin from ``weight_cycle`` to the sources, sorted by code point with null last."""
    sources = stage(
        docs.selectExpr(
            "string(source) AS source", "source IS NULL AS unnamed", "1 AS one"
        ).distinct()
    )
    ranked = with_running_total(sources, [], ["unnamed", "source"], "one")
    release(sources)
    cycle_index = (F.col("running_total") - 1) % len(weight_cycle)
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def _build_plan(docs: DataFrame, weights: Weights, config: MixConfig) -> DataFrame:
    texts = with_row_keys(docs, source=F.col("source"))
    doc_sizes = stage(
        texts.withColumn("size", F.size(words(F.col("text"))).cast("long")).drop("text")
    )
    sampling_rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(config.max_repeats)),
    )
    expected_counts = join_skewed(
        doc_sizes, _compute_source_targets(doc_sizes, weights, config), ["source"]
    ).withColumns(
        {
            "expected": sampling_rate.otherwise(0).cast(_EXPECTATION_TYPE),
            "draw": F.xxhash64(F.lit(config.seed), "row_key"),
        }
    )
    cumulative = with_running_total(
        expected_counts, ["source"], ["size", "draw", "row_key"], "expected"
    )
    release(doc_sizes)

    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    ).cast(_EXPECTATION_TYPE)
    interval_end = F.col("running_total") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative.select(
        "row_key",
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute target word counts by water-filling, so uncapped sources cover the shortfall of capped ones."""
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = stage_with_metrics(
        join_on(source_sizes, source_weights, ["source"], "left").fillna({"weight": 0}),
        size="nvl(sum(source_size), 0)",
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (config.budget * metrics["size"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight
