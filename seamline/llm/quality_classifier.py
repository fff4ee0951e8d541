"""Classify document quality by combining text features with a site-level prior.

A logistic regression maps each text to a likelihood ratio. This is multiplied by a prior from ``site_priors``,
an empirical Bayes estimate based on the labels and scores of the site's other documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, as_column
from seamline.llm.documents import with_row_keys, row_key, with_copies
from seamline.llm.quality_signals import N_SIGNALS, compute_text_signals
from seamline.llm.ragged import Ragged
from seamline.llm.site_priors import with_site_posteriors
from seamline.llm.tasks import map_slices
from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage, stage_and_clean_up, stage_with_metrics


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier settings. The regression is fitted on at most ``max_training_rows`` labelled rows, sampled by
    hash. All other steps use every document.
    """

    threshold: float = 0.5
    max_training_rows: int = 100_000
    ridge: float = 1.0


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    settings: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``document_score``, ``host_prior``, ``path_prior``, ``quality`` and ``kept`` per row.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 or 0. Other values are ignored, and multiple labels
    for a document are averaged. ``document_score`` is the probability of high quality given only the text, and
    ``quality`` is the posterior given the site as well. A document and its label are excluded from its own priors.

    The threshold is inclusive, and documents are kept if there are no labels at all. A text that is null or has
    no words scores 0 and is never kept. Null hosts are grouped as one host, and null paths as one path per host.
    A row with a null id is scored but cannot be labelled. Duplicate rows each count and each get a result.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    return stage_and_clean_up(
        lambda: _compute_quality_results(
            docs, labels, as_column(host), as_column(path), settings
        ).drop("row_key")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    settings: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Return the rows that ``classify`` marks as ``kept``, preserving all columns."""
    site_cols = as_column(host), as_column(path)
    return with_copies(
        docs,
        row_key(*site_cols),
        partial(_compute_quality_results, docs, labels, *site_cols, settings),
        F.count_if("kept"),
    )


def extract_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and first path segment for ``classify``. Both are null if it is malformed."""
    host, path = (
        F.try_parse_url(as_column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return F.lower(host), F.split_part(path, F.lit("/"), F.lit(2))


def _compute_quality_results(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: ClassifierConfig,
) -> DataFrame:
    schema = (
        "row_key string, doc_id long, host string, path string, signals array<float>"
    )
    features_df = stage(
        map_slices(with_row_keys(docs, host=host, path=path), _extract_signals, schema)
    )
    valid_labels = (
        labels.selectExpr("doc_id", "try_cast(quality AS double) AS label")
        .where("label IN (0, 1)")
        .dropna()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    labelled = stage(join_skewed(features_df, mean_labels, ["doc_id"], "left"))
    has_words = F.col("signals")[0] > 0
    signals, targets = _collect_training_sample(
        labelled.where(has_words), settings.max_training_rows
    )
    weights, intercept = _fit_logistic(signals, targets, settings.ridge)
    log_odds = sum(
        (F.col("signals")[i] * weight for i, weight in enumerate(weights)),
        F.lit(intercept),
    )

    scored = labelled.where(has_words).withColumn("log_odds", log_odds).drop("signals")
    posteriors = with_site_posteriors(
        scored, labelled_rate=(targets.sum() + 1) / (len(targets) + 2)
    )
    posteriors = posteriors.unionByName(
        features_df.where(~has_words).drop("signals"), allowMissingColumns=True
    )
    meets_threshold = F.nvl(F.col("quality") >= settings.threshold, F.lit(False)).alias(
        "kept"
    )
    results = posteriors.select(
        "row_key",
        "doc_id",
        "document_score",
        "host_prior",
        "path_prior",
        "quality",
        meets_threshold,
    )
    return results.fillna(0, ["document_score", "quality"])


def _extract_signals(batch: pa.RecordBatch) -> pa.RecordBatch:
    signals = Ragged.of(
        compute_text_signals(batch["text"]).astype(np.float32).ravel(),
        np.full(batch.num_rows, N_SIGNALS),
    )
    return batch.drop_columns("text").append_column("signals", signals.to_lists())


def _collect_training_sample(
    features_df: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    labelled = features_df.where("label IS NOT NULL")
    candidates = labelled.selectExpr(
        "signals",
        "label",
        "shiftrightunsigned(xxhash64(row_key), 11) / pow(2, 53) AS draw",
    )
    candidates, metrics = stage_with_metrics(candidates, n="count(*)")
    # Downsample first so the final limit, which runs in a single task, gets an input close to the sample size.
    downsampled = candidates.where(F.col("draw") * metrics["n"] < 2 * max_rows)
    sample = downsampled.orderBy("draw").limit(max_rows).toArrow()
    release(candidates)
    signals = (
        sample["signals"].combine_chunks().flatten().to_numpy().reshape(-1, N_SIGNALS)
    )
    return signals.astype(float), sample["label"].to_numpy()


def _fit_logistic(
    signals: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[list[float], float]:
    """Fit a ridge logistic regression using Newton's method, halving any step that would increase the loss.

    The fit is then shrunk towards the label base rate by the fraction of its loss reduction expected by chance.
    Otherwise, uninformative signals would add noise to every site's prior.
    """
    if not len(targets):
        return [0.0] * N_SIGNALS, 0.0
    mean = signals.mean(axis=0)
    scale = np.maximum(signals.std(axis=0), 0.05)
    design_matrix = np.column_stack([(signals - mean) / scale, np.ones(len(targets))])

    def loss(trial_coefs: np.ndarray) -> float:
        log_odds = design_matrix @ trial_coefs
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * trial_coefs @ trial_coefs / 2
        )

    coefs, step = np.zeros(N_SIGNALS + 1), np.ones(1)
    while np.abs(step).max() > 1e-6:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + ridge * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - ridge * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    baseline_coefs = np.append(
        np.zeros(N_SIGNALS),
        np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)),
    )
    effective_dof = N_SIGNALS - ridge * np.trace(np.linalg.inv(hessian))
    coefs += np.clip(
        effective_dof / max(2 * (loss(baseline_coefs) - loss(coefs)), 1e-9), 0, 1
    ) * (baseline_coefs - coefs)
    weights = coefs[:-1] / scale
    return weights.tolist(), float(coefs[-1] - weights @ mean)
