"""Queries that run each corpus operator with default settings, given a SparkSession and a folder of tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import bpe, pseudo_likelihood
from seamline.llm.byte_pairs import Vocabulary
from seamline.llm.clustering import cluster, quantize_embeddings
from seamline.llm.exact_dedup import find_exact_duplicates
from seamline.llm.html_text import extract_text
from seamline.llm.jaccard_join import similarity_join
from seamline.llm.license_scan import scan_licenses
from seamline.llm.merkle import build_manifest
from seamline.llm.mixing import cycling_weights, plan_mix
from seamline.llm.quality_classifier import classify
from seamline.llm.quality_rules import apply_rules
from seamline.llm.secret_scan import redact_findings, scan, train_forest
from seamline.llm.warc_archive import archive_pages, list_pages
from seamline.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_50k.tiktoken"
EMBEDDING_DIMENSIONS = 64

# The documents have no URL, so source and language are used as proxies for host and path.
SITE = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return similarity_join(read_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes after per-source boilerplate removal."""
    return apply_rules(read_table(spark, folder, "documents"), host="source").drop(
        "text"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a source-weighted mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    encoded_df = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(
    spark: SparkSession, folder: str, findings: DataFrame | None = None
) -> DataFrame:
    """Return a redacted report of candidate secrets, scored by a random forest trained on labelled ``findings``."""
    forest = train_forest(
        read_table(spark, folder, "findings") if findings is None else findings
    )
    return redact_findings(
        scan(read_table(spark, folder, "documents"), forest, path="source")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a deduplicated WARC archive and read back each page's record metadata."""
    archive_path = new_scratch_path(spark)
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    return list_pages(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site, and whether it is kept."""
    return classify(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        **SITE,
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its character count."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the whole corpus."""
    return pseudo_likelihood.train_and_score(
        read_table(spark, folder, "documents"), load_standard_vocabulary()
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licences and the positions of exact matches."""
    return scan_licenses(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's cluster assignment, with the cluster's inertia and centroid digest."""
    vectors = quantize_embeddings(
        read_table(spark, folder, "embeddings"), EMBEDDING_DIMENSIONS
    )
    result = cluster(vectors, EMBEDDING_DIMENSIONS)
    [inertia] = result.clusters.selectExpr(
        "if(count(inertia) = count(*), try_sum(inertia), NULL)"
    ).first()
    stats_df = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.members.join(F.broadcast(stats_df), "cluster").select(
        *result.members.columns, *stats_df.columns[1:]
    )


def membership_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle inclusion proof: its leaf and the sibling hashes on the path to the root."""
    return (
        build_manifest(read_table(spark, folder, "documents"))
        .proofs()
        .withColumnRenamed("key", "doc_id")
    )
