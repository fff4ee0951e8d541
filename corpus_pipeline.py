"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but
the last return rows from their input and preserve its columns, regardless of column names. Every stage
accepts nulls in any column and texts of any length, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import bpe
from seamline.llm.exact_dedup import drop_exact_duplicates
from seamline.llm.jaccard_join import drop_near_duplicates
from seamline.llm.mixing import cycling_weights, mix
from seamline.llm.quality_classifier import drop_low_quality
from seamline.llm.queries import (
    SITE,
    SOURCE_WEIGHTS,
    read_table,
    load_standard_vocabulary,
)
from seamline.scratch import release, stage_and_clean_up


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality classifier, are null or have no words. Duplicate rows get the same result."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), **SITE)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Null text is treated as empty, and null IDs sort last. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with no words or a null ID are retained."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, emitting each up to three times. Rows with no words are dropped.

    Duplicate rows are each sampled like any other row. Size ties are broken by row hash for determinism.
    """
    return mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ID, language, source and tokens of every row, including duplicates. Null text yields no tokens."""
    encoded_df = bpe.encode(
        docs, load_standard_vocabulary(), keep=["doc_id", "lang", "source"]
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_distinct),
    ("jaccard_join", keep_dissimilar),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    (_, first_stage), *remaining_stages = STAGES
    docs = stage_and_clean_up(
        partial(first_stage, spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage_fn in remaining_stages:
        output_df = stage_and_clean_up(partial(stage_fn, spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
