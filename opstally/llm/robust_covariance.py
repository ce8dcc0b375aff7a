"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

Follows Rousseeuw and Van Driessen (1999): from two deterministic initial estimates, concentration
steps (C-steps) refit each estimate to the fraction of rows nearest to it. A step is accepted only
if it lowers the determinant, which guarantees termination.

Each step scans all rows of the groups that have not converged. Moments are pre-aggregated by group
and by narrow distance bin (``shell``), so a group of any size shuffles only a few thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, least, lit, log1p

from opstally.operators.joins import skew_join
from opstally.runtime import materialize, release_materialized

_SHELLS_PER_LOG_UNIT = 100
_REWEIGHTING_LEVEL = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349
_FIT_KEYS = ["group", "start"]


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return math.fsum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(100 + int(value))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that covers ``probability`` of normal data."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high


class RobustCovariance:
    """Fits and applies MCD estimates over the feature columns named in ``ridges``.

    Each ridge is a small standard deviation that regularizes the covariance to keep it invertible.
    ``support`` is the fraction of a group that its estimate must cover, and a step is accepted
    only if it lowers the log-determinant by more than ``tolerance``.

    ``points`` DataFrames have non-null ``group``, ``point_id`` and feature columns. Initialization
    computes exact quartiles from per-value counts, so features should be quantized.

    A ``priors`` DataFrame assigns each ``group`` a ``prior``: pseudo-observations included in every
    subset, as in Boudt et al. (2020). They stabilize small groups and matter less in large ones.
    """

    def __init__(
        self, ridges: Mapping[str, float], support: float = 0.5, tolerance: float = 0.01
    ):
        if not 0.5 <= support < 1 or tolerance <= 0 or min(ridges.values()) <= 0:
            raise ValueError(
                "Support must lie in [0.5, 1); ridges and tolerance must be positive"
            )
        self._features = list(ridges)
        self._ridges = [ridge**2 for ridge in ridges.values()]
        self._axes = range(len(ridges))
        self._pairs = [(i, j) for j, i in combinations_with_replacement(self._axes, 2)]
        self._support = support
        self._tolerance = tolerance

    def fit(self, points: DataFrame, priors: DataFrame | None = None) -> DataFrame:
        """Return each group's reweighted estimate, refitted to the raw estimate's ``n`` inliers."""
        raw_estimates = self.fit_raw(points, priors)
        threshold = chi_square_quantile(_REWEIGHTING_LEVEL, len(self._axes))
        inlier_aggs = self._moments(f"squared_distance <= {threshold}D")
        moments = (
            self._distances(points, raw_estimates, "inner")
            .groupBy(_FIT_KEYS)
            .agg(*inlier_aggs)
        )
        reweighted = self._estimate(moments, _REWEIGHTING_LEVEL, priors)
        estimates = materialize(reweighted.drop("start"), "estimates")
        release_materialized(raw_estimates)
        return estimates

    def fit_raw(self, points: DataFrame, priors: DataFrame | None = None) -> DataFrame:
        """Return each group's raw ``mean_i``, Cholesky factor ``factor_i_j`` and ``log_det``."""
        initial = materialize(self._starts(points, priors), "estimates")
        # Always accept the first step: the initial estimate covers a different set of rows, so the
        # determinants are not comparable.
        estimates = materialize(self._concentrate(points, initial, priors), "estimates")
        release_materialized(initial)
        while not (unconverged := estimates.filter("moved")).isEmpty():
            previous = estimates
            candidates = self._concentrate(points, unconverged, priors)
            combined = previous.withColumn("moved", lit(False)).unionByName(candidates)
            penalized_log_det = expr(f"log_det + if(moved, {self._tolerance}D, 0)")
            estimates = materialize(
                _first(combined, _FIT_KEYS, penalized_log_det, "moved"), "estimates"
            )
            release_materialized(previous)
        best = materialize(
            _first(estimates, ["group"], "log_det", "start"), "estimates"
        )
        release_materialized(estimates)
        return best

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add ``squared_distance`` from the group's estimate; null if the group has none."""
        return self._distances(points, estimates, "left").select(
            *points.columns, "squared_distance"
        )

    def prior(
        self, weight_expr: str, means: Sequence[float], scales: Sequence[float]
    ) -> Column:
        """Build a prior with diagonal covariance, weighted by the SQL in ``weight_expr``."""
        covariances = [f"{scales[i] ** 2 if i == j else 0}D" for i, j in self._pairs]
        return self._as_prior(weight_expr, [f"{mean}D" for mean in means], covariances)

    def fitted_prior(self, weight_expr: str) -> Column:
        """Convert each row's fitted estimate to a prior weighted by ``weight_expr``."""
        covariances = [
            " + ".join(f"factor_{i}_{k} * factor_{j}_{k}" for k in range(j + 1))
            for i, j in self._pairs
        ]
        return self._as_prior(
            weight_expr, [f"mean_{i}" for i in self._axes], covariances
        )

    def _as_prior(
        self, weight_expr: str, means: Sequence[str], covariances: Sequence[str]
    ) -> Column:
        fields = ", ".join(self._named(means, covariances))
        return expr(f"struct(double({weight_expr}) AS n, {fields}) AS prior")

    def _named(self, means: Sequence[str], covariances: Sequence[str]) -> list[str]:
        return [f"{mean} AS mean_{i}" for i, mean in enumerate(means)] + [
            f"{covariance} AS cov_{i}_{j}"
            for (i, j), covariance in zip(self._pairs, covariances)
        ]

    def _distances(
        self, points: DataFrame, estimates: DataFrame, how: str
    ) -> DataFrame:
        df = skew_join(points, estimates, ["group"], spread=["point_id"], how=how)
        for i, feature in enumerate(self._features):
            solved_terms = "".join(f" - factor_{i}_{j} * white_{j}" for j in range(i))
            whitened = (
                f"({feature} - mean_{i}{solved_terms}) / factor_{i}_{i} AS white_{i}"
            )
            df = df.selectExpr("*", whitened)
        sum_of_squares = " + ".join(f"white_{i} * white_{i}" for i in self._axes)
        return df.selectExpr("*", f"{sum_of_squares} AS squared_distance")

    def _starts(self, points: DataFrame, priors: DataFrame | None) -> DataFrame:
        """Build two initial estimates per group: sample mean/covariance, and median/IQR."""
        summary = points.groupBy("group").agg(
            *self._moments(),
            *[
                expr(f"percentile({feature}, array(0.25, 0.5, 0.75)) AS quartiles_{i}")
                for i, feature in enumerate(self._features)
            ],
        )
        scales = [
            f"(quartiles_{i}[2] - quartiles_{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D"
            for i in self._axes
        ]
        median_fields = self._named(
            [f"quartiles_{i}[1]" for i in self._axes],
            [f"pow({scales[i]}, 2)" if i == j else "0D" for i, j in self._pairs],
        )
        initial_expr = f"""inline(array(
            struct('classical' AS start, {", ".join(self._mean_and_covariance(1.0))}),
            struct('medians' AS start, {", ".join(median_fields)})))"""
        return self._factorize(
            self._pooled(summary.selectExpr("group", "n", initial_expr), priors)
        )

    def _concentrate(
        self, points: DataFrame, estimates: DataFrame, priors: DataFrame | None
    ) -> DataFrame:
        """Run one C-step: refit to the nearest rows, weighting the boundary bin proportionally."""
        distance_bin = floor(log1p("squared_distance") * _SHELLS_PER_LOG_UNIT).alias(
            "shell"
        )
        distances = self._distances(points, estimates, "inner")
        bins = distances.groupBy(*_FIT_KEYS, distance_bin).agg(*self._moments())
        window = Window.partitionBy(_FIT_KEYS)
        n_total = F.sum("n").over(window)
        n_closer = F.sum("n").over(window.orderBy("shell")) - col("n")
        n_support = ceil(self._support * n_total)
        bin_weight = greatest(
            lit(0.0), least(lit(1.0), (n_support - n_closer) / col("n"))
        )
        support_moments = (
            bins.withColumn("share", bin_weight)
            .groupBy(_FIT_KEYS)
            .agg(*[expr(f"sum(share * {name}) AS {name}") for name in bins.columns[3:]])
        )
        return self._estimate(support_moments, self._support, priors).withColumn(
            "moved", lit(True)
        )

    def _moments(self, condition: str = "true") -> list[Column]:
        x = self._features
        terms = {
            "n": "1D",
            **{f"sum_{i}": x[i] for i in self._axes},
            **{f"sum_{i}_{j}": f"{x[i]} * {x[j]}" for i, j in self._pairs},
        }
        return [
            expr(f"sum(if({condition}, {term}, 0D)) AS {name}")
            for name, term in terms.items()
        ]

    def _estimate(
        self, moments: DataFrame, coverage: float, priors: DataFrame | None
    ) -> DataFrame:
        """Build an estimate from trimmed moments, with a consistency correction for normal data."""
        dof = len(self._axes)
        consistency_factor = coverage / chi_square_cdf(
            chi_square_quantile(coverage, dof), dof + 2
        )
        group_stats = moments.selectExpr(
            *_FIT_KEYS, "n", *self._mean_and_covariance(consistency_factor)
        )
        return self._factorize(self._pooled(group_stats, priors))

    def _mean_and_covariance(self, consistency_factor: float) -> list[str]:
        n = "greatest(n, 1)"
        scatter = [f"(sum_{i}_{j} - sum_{i} * sum_{j} / {n})" for i, j in self._pairs]
        means = [f"sum_{i} / {n}" for i in self._axes]
        return self._named(
            means, [f"{consistency_factor}D * {entry} / {n}" for entry in scatter]
        )

    def _pooled(self, group_stats: DataFrame, priors: DataFrame | None) -> DataFrame:
        """Pool each group's mean and covariance with those of its prior."""
        if priors is None:
            return group_stats
        delta = [f"(mean_{i} - prior.mean_{i})" for i in self._axes]
        pooled = self._named(
            [f"prior.mean_{i} + share * {delta[i]}" for i in self._axes],
            [
                f"""share * cov_{i}_{j}
                    + (1 - share) * (prior.cov_{i}_{j} + share * {delta[i]} * {delta[j]})"""
                for i, j in self._pairs
            ],
        )
        weighted = group_stats.join(priors, "group").selectExpr(
            "*", "n / (n + prior.n) AS share"
        )
        return weighted.selectExpr(*_FIT_KEYS, "n", *pooled)

    def _factorize(self, df: DataFrame) -> DataFrame:
        """Replace the covariance columns with the ridge-regularized matrix's Cholesky factor."""

        def residual(i: int, j: int) -> str:
            return f"cov_{i}_{j}" + "".join(
                f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
            )

        for j in self._axes:
            pivot = f"sqrt({residual(j, j)} + {self._ridges[j]}D)"
            off_diagonal = [
                f"({residual(i, j)}) / {pivot} AS factor_{i}_{j}"
                for i in self._axes[j + 1 :]
            ]
            df = df.selectExpr("*", f"{pivot} AS factor_{j}_{j}", *off_diagonal)
        return df.selectExpr(
            *_FIT_KEYS,
            "n",
            *[f"mean_{i}" for i in self._axes],
            *[f"factor_{i}_{j}" for i, j in self._pairs],
            f"2 * ({' + '.join(f'ln(factor_{i}_{i})' for i in self._axes)}) AS log_det",
        )


def _first(
    df: DataFrame, partition_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
