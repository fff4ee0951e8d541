"""Hierarchical empirical Bayes priors for document quality, by host and path.

A path's rate of good documents is shrunk towards the rate for the rest of its host, which in turn is shrunk towards
the corpus rate. Shrinkage strength is estimated from the between-group variance at each level, so sites have no
effect when they are uninformative.

A labelled document contributes its label with weight 1. An unlabelled document contributes its score with a
fractional weight: the ratio of score variance to label variance. When scores do not vary, a site's estimate
therefore depends only on its labels, no matter how many unlabelled documents it has.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage

# Minimum prior pseudo-count, regardless of between-site variance, so a single label cannot dominate a site's estimate.
MIN_PRIOR_STRENGTH = 3.0
MAX_PRIOR_STRENGTH = 1e9


def with_site_posteriors(scored_df: DataFrame, labelled_rate: float) -> DataFrame:
    """Add ``document_score``, ``host_prior``, ``path_prior`` and ``quality``.

    Expects ``host``, ``path``, ``log_odds`` and an optional ``label`` in [0, 1]. ``labelled_rate`` is the positive
    rate in the training data of the model that produced the log odds. Both priors are leave-one-out estimates.
    """
    scored_df = scored_df.withColumn("document_score", _sigmoid(F.col("log_odds")))
    weighted_df, corpus_rate = _with_evidence(scored_df)
    path_stats = stage(
        weighted_df.groupBy("host", "path").agg(
            F.sum("own_n").alias("n"), F.sum("own_good").alias("good")
        )
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    host_strength = _prior_strength(
        F.lit(_estimate_overdispersion(host_stats, corpus_rate, F.lit(0)))
    )

    # Uncertainty in a path's rate combines between-path variance with estimation error for the rest of its host.
    good_other_paths = F.expr("good_of_host - good")
    n_other_paths = F.expr("n_of_host - n")
    site_stats = stage(
        join_skewed(path_stats, host_stats, ["host"], suffixes=("", "_of_host"))
        .withColumn(
            "elsewhere",
            _shrink_to_prior(
                good_other_paths, n_other_paths, corpus_rate, host_strength
            ),
        )
        .withColumn("doubt", 1 / (host_strength + n_other_paths + 1))
    )
    release(path_stats, host_stats)
    path_strength = _prior_strength(
        F.col("doubt")
        + _estimate_overdispersion(site_stats, F.col("elsewhere"), F.col("doubt"))
    )

    host_prior = _shrink_to_prior(
        F.expr("good_of_host - own_good"),
        F.expr("n_of_host - own_n"),
        corpus_rate,
        host_strength,
    )
    path_prior = _shrink_to_prior(
        F.expr("good - own_good"),
        F.expr("n - own_n"),
        F.col("elsewhere"),
        path_strength,
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        labelled_rate / (1 - labelled_rate)
    )
    return (
        join_skewed(weighted_df, site_stats, ["host", "path"])
        .select(
            *scored_df.columns,
            host_prior.alias("host_prior"),
            path_prior.alias("path_prior")
        )
        .withColumn(
            "quality", _sigmoid(log_likelihood_ratio + _logit(F.col("path_prior")))
        )
    )


def _with_evidence(scored_df: DataFrame) -> tuple[DataFrame, Column]:
    """Add each row's effective label count ``own_n`` and positive count ``own_good``, and also return the corpus rate.

    A site's mean score deviates from the corpus mean by ``score_weight`` times the deviation of its true rate.
    """
    label = (
        F.col("label") if "label" in scored_df.columns else F.lit(None).cast("double")
    )
    score = F.col("document_score")
    corpus_stats = scored_df.agg(
        F.count("*"), F.sum(F.nvl(label, score)), F.avg(score), F.var_pop(score)
    )
    n, total, mean, variance = corpus_stats.first()
    score_weight = (
        min(variance / (mean * (1 - mean)), 1.0) if n and 0 < mean < 1 else 1.0
    )
    evidence = {
        "own_n": F.when(label.isNull(), score_weight).otherwise(1.0),
        "own_good": F.nvl(label, score - (1 - score_weight) * (mean or 0)),
    }
    return scored_df.withColumns(evidence), F.lit(((total or 0) + 1) / (n + 2))


def _estimate_overdispersion(
    group_stats: DataFrame, expected_rate: Column, uncertainty: Column
) -> float:
    """Estimate overdispersion around ``expected_rate``, net of its ``uncertainty``, by the method of moments.

    Returns the intraclass correlation ``r``: a group of size ``n`` has ``1 + (n - 1) r`` times the binomial
    variance. Groups are weighted equally so that one very large host cannot dominate the estimate.
    """
    n = F.col("n")
    bernoulli_var = expected_rate * (1 - expected_rate)
    excess_var = (
        _clamp_count(F.col("good"), n) / n - expected_rate
    ) ** 2 - bernoulli_var * (1 + (n - 1) * uncertainty) / n
    [correlation] = (
        group_stats.where(n > 1)
        .agg(F.try_divide(F.sum(excess_var), F.sum(bernoulli_var * (1 - 1 / n))))
        .first()
    )
    return max(correlation or 0.0, 1 / MAX_PRIOR_STRENGTH)


def _prior_strength(overdispersion: Column) -> Column:
    """Return the pseudo-count of a beta prior with the given overdispersion."""
    return F.greatest(1 / overdispersion - 1, F.lit(MIN_PRIOR_STRENGTH))


def _shrink_to_prior(
    n_positive: Column, n: Column, prior: Column, strength: Column
) -> Column:
    return (_clamp_count(n_positive, n) + strength * prior) / (n + strength)


def _clamp_count(n_positive: Column, n: Column) -> Column:
    """Clamp the count to ``[0, n]``, since score-based counts can fall slightly outside that range."""
    return F.greatest(F.least(n_positive, n), F.lit(0))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(
        F.greatest(probability, F.lit(1e-12))
        / F.greatest(1 - probability, F.lit(1e-12))
    )
