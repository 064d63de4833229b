"""Minimum covariance determinant (MCD) estimation for many groups of any size.

The MCD estimate is the mean and covariance of the half of a group with the smallest covariance
determinant. It is approximated with the concentration steps (C-steps) of Rousseeuw and Van Driessen
(1999), starting from the coordinate-wise median: select the closest half under the current
estimate, then refit. Each step is one aggregation over all points. Moments are summed in narrow
distance buckets (shells), so a group's points are never sorted or collected, and the shells are
then selected in order of increasing distance.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    rint,
)

from shipgauge.llm.documents import saved
from shipgauge.operators.joins import broadcast_or_salted_join

# A group has converged when a step reduces its log determinant by less than this.
TOLERANCE = 0.02
REWEIGHTING_LEVEL = 0.975

_BINS_PER_FLOOR = 4
_SHELLS_PER_LOG_UNIT = 32
_ESTIMATES_SCHEMA = (
    "model long, center array<double>, whitening array<double>, log_det double"
)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given ``center`` and ``whitening``."""
    rows = (
        [
            f"whitening[{row * n_features + i}] * (x[{i}] - center[{i}])"
            for i in range(row + 1)
        ]
        for row in range(n_features)
    )
    return expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in rows))


def fit_mcd(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Fit ``center`` and ``whitening`` for each ``model`` in ``points``; ``x`` must be finite.

    The squares of ``std_floors`` are added to the variances. This keeps the covariance invertible
    when most points are identical, and sets a minimum standard deviation for each feature. The raw
    estimate is reweighted once, and both are scaled for consistency under a normal distribution.
    """
    n_features = len(std_floors)
    active = saved(_initial_estimates(points, np.array(std_floors)))
    n_models = active.count()

    def weight_closest_half(distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        support_size = (counts.sum() + n_features + 1) // 2
        return np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)

    def weight_inliers(distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        is_inlier = distances <= chi_square_quantile(REWEIGHTING_LEVEL, n_features)
        return np.maximum(is_inlier, weight_closest_half(distances, counts))

    # The floors give the determinant a lower bound, so every group converges.
    converged = active.limit(0)
    while not active.isEmpty():
        updated = _update_estimates(
            points, active, n_models, std_floors, weight_closest_half, 0.5
        )
        has_improved = col("gain") >= TOLERANCE
        converged = converged.union(updated.where(~has_improved).drop("gain"))
        active = updated.where(has_improved).drop("gain")
    reweighted = _update_estimates(
        points, converged, n_models, std_floors, weight_inliers, REWEIGHTING_LEVEL
    )
    return reweighted.select("model", "center", "whitening")


def _initial_estimates(points: DataFrame, std_floors: np.ndarray) -> DataFrame:
    """Initialize estimates at histogram-based medians, using bins narrower than ``std_floors``."""
    bin_widths = std_floors / _BINS_PER_FLOOR

    def initialize_model(bins: pd.DataFrame) -> pd.DataFrame:
        counts = bins.sort_values("bin").groupby("axis")["count"]
        upper_bins = bins.loc[2 * counts.cumsum() >= counts.transform("sum")]
        center = upper_bins.groupby("axis")["bin"].min().to_numpy() * bin_widths
        return pd.DataFrame(
            [(bins["model"].iloc[0], center, np.diag(1 / std_floors).ravel(), np.inf)]
        )

    values = points.select("model", posexplode("x").alias("axis", "value"))
    bin_number = rint(col("value") / lit(bin_widths)[col("axis")]).alias("bin")
    bins = values.groupBy("model", "axis", bin_number).count()
    return bins.groupBy("model").applyInPandas(initialize_model, _ESTIMATES_SCHEMA)


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    n_models: int,
    std_floors: Sequence[float],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    coverage: float,
) -> DataFrame:
    """Refit on shells weighted by ``weight_fn``; ``gain`` is the decrease in log determinant."""
    n_features = len(std_floors)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    cutoff = chi_square_quantile(coverage, n_features) / (n_features + 2)
    consistency_factor = coverage / _wilson_hilferty_distribution(n_features + 2).cdf(
        cutoff ** (1 / 3)
    )

    def refit_model(shells: pd.DataFrame) -> pd.DataFrame:
        shells = shells.sort_values("shell")
        counts = shells["count"].to_numpy()
        weights = weight_fn(
            np.expm1(shells["shell"].to_numpy() / _SHELLS_PER_LOG_UNIT), counts
        )
        moments = weights @ np.stack(shells["sums"]) / (weights @ counts)
        center = moments[:n_features]
        second_moments = np.zeros((n_features, n_features))
        rows, columns = zip(*pairs)
        second_moments[rows, columns] = second_moments[columns, rows] = moments[
            n_features:
        ]
        covariance = consistency_factor * (second_moments - np.outer(center, center))
        cholesky_factor = np.linalg.cholesky(
            covariance + np.diag(np.square(std_floors))
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        model = shells["model"].iloc[0]
        gain = shells["log_det"].iloc[0] - log_det
        return pd.DataFrame(
            [(model, center, np.linalg.inv(cholesky_factor).ravel(), log_det, gain)]
        )

    terms = [f"x[{i}]" for i in range(n_features)] + [
        f"x[{i}] * x[{j}]" for i, j in pairs
    ]
    sums = array(*(expr(f"sum({term})") for term in terms)).alias("sums")
    shell = floor(log1p(squared_distance(n_features)) * _SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    shells = (
        broadcast_or_salted_join(
            points,
            estimates,
            ["model"],
            "inner",
            broadcast_row_equivalent(n_models, n_features),
        )
        .groupBy("model", shell)
        .agg(count("*").alias("count"), sums, F.min("log_det").alias("log_det"))
    )
    return saved(
        shells.groupBy("model").applyInPandas(
            refit_model, f"{_ESTIMATES_SCHEMA}, gain double"
        )
    )


def broadcast_row_equivalent(n_models: int, n_features: int) -> int:
    """Return the size of ``n_models`` estimates in narrow rows, for the broadcast join size check."""
    return n_models * n_features * (n_features + 1) // 4


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)
