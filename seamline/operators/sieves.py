"""Bloom filter pre-filtering to avoid shuffling most rows when only a few keys need it.

A Bloom filter of those keys splits the table without shuffling it. The candidate rows, including a few false
positives, are then grouped or joined exactly. The filter therefore affects shuffle volume but never the result:
exceeding its capacity only adds false positives. Inputs are scanned several times, so stage expensive ones.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import quoted
from seamline.operators import bloom
from seamline.operators.joins import (
    JoinKeys,
    join_on,
    join_skewed,
    normalize_join_keys,
    union_by_name,
    will_be_broadcast,
)
from seamline.scratch import stage, stage_and_clean_up


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and all other rows.

    ``keys_df`` must have a single column of the same type as ``key``.
    """
    bloom_filter = stage(
        bloom.build_bloom_filter(keys_df.toDF("_sought"), "_sought", bloom.MAX_WORDS)
    )
    probed = bloom.probe_bloom_filter(
        df.withColumn("_sought", key), bloom_filter, "_sought", bloom.MAX_WORDS
    )
    input_cols = list(map(quoted, df.columns))
    return probed.where("may_be_listed").select(*input_cols), probed.where(
        "NOT may_be_listed"
    ).select(*input_cols)


def split_duplicate_candidates(
    df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be duplicated and all other rows. Only the key is shuffled."""
    key = F.nvl(key, F.lit(0))
    return split_by_membership(
        df, key, df.groupBy(key).count().where("count > 1").drop("count")
    )


def deduplicate_with_counts(df: DataFrame, key: Column) -> DataFrame:
    """Deduplicate rows and count the occurrences of each in ``n_rows``.

    ``key`` is an integer that distinct rows rarely share, such as an ID.
    """
    candidates, unique = split_duplicate_candidates(df, key)
    counted = stage(
        candidates.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("n_rows"))
    )
    return unique.selectExpr("*", "1L AS n_rows").unionByName(counted)


def join_sparse(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Run a left ``join_skewed`` optimized for few matching left rows. Only join keys may share column names."""
    if will_be_broadcast(right):
        return join_on(left, right, on, "left")
    key_pairs = normalize_join_keys(on)
    left_types = dict(left.dtypes)

    def hash_keys(names: Iterable[str]) -> Column:
        return F.xxhash64(
            *(
                F.expr(f"try_cast({quoted(name)} AS {left_types[left_key]})")
                for name, left_key in zip(names, key_pairs)
            )
        )

    candidates, unmatched = split_by_membership(
        left, hash_keys(key_pairs), right.select(hash_keys(key_pairs.values()))
    )
    return union_by_name(
        unmatched,
        stage_and_clean_up(lambda: join_skewed(stage(candidates), right, on, "left")),
    )
