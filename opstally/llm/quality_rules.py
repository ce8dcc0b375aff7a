"""Quality filtering by outlier detection within peer groups, using only DataFrame functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline_outer,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from opstally.llm.corpus import null_safe_key, select_texts
from opstally.llm.robust_covariance import RobustCovariance, chi_square_quantile
from opstally.llm.text_statistics import text_statistics
from opstally.operators.joins import skew_join
from opstally.runtime import materialize, release_materialized

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Statistics that vary in all prose, transformed to be approximately normal. None depends on text
# length: a very long text is unusual, but not low quality.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "mark_rate": "sqrt(n_marks / word_chars)",
    "capital_rate": "sqrt(n_capitals / word_chars)",
    "reuse_rate": "sqrt(1 - n_fresh_words / n_words)",
}
# Quantize features to a power-of-two grid so that their sums do not depend on task order.
_GRID_RESOLUTION = 1024
# Fraction of a feature's corpus-wide scale; adds about 0.1% to the variance.
_RIDGE = 1 / 32
# A step that lowers the log-determinant by less than this changes each scale by about 1% at most.
_TOLERANCE = 0.1
_NORMAL_MAD = 0.6745


class _CorpusStats(NamedTuple):
    """Distinct text count, median word count, and the median and scale of each feature."""

    size: int
    typical_words: float
    medians: list[float]
    spreads: list[float]


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.5,
    prior_texts: float = 30,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, ``kept`` and diagnostics per row.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or with
    over 30% of their words in repeated passages. These are rejected and excluded from fitting.
    Any other text is kept unless its Mahalanobis ``distance`` from the minimum covariance
    determinant estimate of its ``peers``, squared, exceeds the chi-square quantile at
    ``confidence``. Rates are noisy for short texts, so for a text of n words the covariance is
    scaled by 1 + m / n, where m is the median word count.

    A peer group is always the texts with the same language and source, with null treated as a
    regular value. Each group uses its language's estimate as a prior, weighted as up to
    ``prior_texts`` texts, and each language likewise uses the corpus. Small sources therefore
    shrink toward the prior while large ones are barely affected. Texts are deduplicated within
    each group before fitting so that copies cannot dominate the estimate. Duplicate texts and rows
    still appear in the output, all with the same result.
    """
    if prior_texts <= 0:
        raise ValueError("The prior must have a positive weight")
    statistics = materialize(_compute_text_statistics(docs), "text-statistics")
    points = statistics.withColumns(
        {
            name: expr(
                f"IF(base_failed, NULL, rint({formula} * {_GRID_RESOLUTION}) / {_GRID_RESOLUTION})"
            )
            for name, formula in FEATURES.items()
        }
        | {"language": null_safe_key("lang"), "group": null_safe_key("lang", "source")}
    )
    valid_points = points.filter("NOT base_failed").select(
        "language", "group", "point_id", "n_words", *FEATURES
    )
    distinct_points = materialize(valid_points.distinct(), "points")
    corpus_stats = _summarize_corpus(distinct_points)
    ridges = {
        name: _RIDGE * scale for name, scale in zip(FEATURES, corpus_stats.spreads)
    }
    estimator = RobustCovariance(ridges, support, _TOLERANCE)
    estimates = _fit_peer_groups(distinct_points, estimator, corpus_stats, prior_texts)
    release_materialized(distinct_points)

    variance_scale = 1 + try_divide(lit(corpus_stats.typical_words), "n_words")
    squared_distance = col("squared_distance") / variance_scale
    is_inlier = squared_distance <= chi_square_quantile(confidence, len(FEATURES))
    return estimator.with_distance(points, estimates).select(
        *statistics.drop("lang", "source", "point_id").columns,
        (~col("base_failed") & is_inlier).alias("kept"),
        sqrt(squared_distance).alias("distance"),
        col("group").alias("peers"),
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows whose ``doc_id`` is marked ``kept`` in ``quality_results``."""
    return docs.join(
        quality_results.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    stat_columns = inline_outer(array(text_statistics(col("text"))))
    statistics = select_texts(docs, "lang", "source").select(
        "doc_id", "lang", "source", xxhash64("text").alias("point_id"), stat_columns
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return statistics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _summarize_corpus(points: DataFrame) -> _CorpusStats:
    """Compute corpus statistics. Scales use the MAD, or the mean absolute deviation if it is 0."""
    num_texts, median_words, *medians = points.selectExpr(
        "count(*)",
        f"coalesce(exp(median(rint(ln(n_words) * {_GRID_RESOLUTION})) / {_GRID_RESOLUTION}), 0D)",
        *[f"coalesce(median({name}), 0D)" for name in FEATURES],
    ).first()
    deviations = [f"abs({name} - {median}D)" for name, median in zip(FEATURES, medians)]
    scales = points.selectExpr(
        *[
            f"greatest(nvl(nullif(median({d}), 0), avg({d})), 1 / {_GRID_RESOLUTION})"
            for d in deviations
        ]
    ).first()
    return _CorpusStats(
        num_texts, median_words, medians, [s / _NORMAL_MAD for s in scales]
    )


def _fit_peer_groups(
    points: DataFrame,
    estimator: RobustCovariance,
    corpus_stats: _CorpusStats,
    prior_texts: float,
) -> DataFrame:
    """Fit each language with the corpus as its prior, then each source with its language."""

    def prior_weight(sample_size: str | int) -> str:
        # Cap the prior's weight at the number of texts it was fitted on.
        return f"1 / (1 / {prior_texts}D + 1 / greatest({sample_size}, 1))"

    peer_groups = materialize(
        points.select("language", "group").distinct(), "peer-groups"
    )
    corpus_prior = estimator.prior(
        prior_weight(corpus_stats.size), corpus_stats.medians, corpus_stats.spreads
    )
    priors = (
        peer_groups.selectExpr("language AS group")
        .distinct()
        .select("group", corpus_prior)
    )
    corpus_priors = materialize(priors, "priors")
    language_estimates = estimator.fit(
        points.withColumn("group", col("language")), corpus_priors
    )

    language_prior = estimator.fitted_prior(
        prior_weight(f"n + {prior_weight(corpus_stats.size)}")
    )
    priors = language_estimates.select(col("group").alias("language"), language_prior)
    language_priors = materialize(
        skew_join(peer_groups, priors, ["language"], spread=["group"]), "priors"
    )
    estimates = estimator.fit(points, language_priors)
    release_materialized(
        peer_groups, corpus_priors, language_estimates, language_priors
    )
    return estimates
