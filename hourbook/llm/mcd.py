"""Robust Mahalanobis distances using the minimum covariance determinant (MCD), for any number and size of groups.

A group's estimate is the mean and covariance of the most concentrated half of its vectors. Starting from the medians,
concentration steps (Rousseeuw and Van Driessen, 1999) select the half nearest to the current estimate and refit until
the determinant stops decreasing. A final reweighting step refits on all inliers.

No step collects or sorts a group's vectors. Tasks aggregate moments into narrow distance bins (shells), and a group's
nearest half consists of its innermost shells, with the boundary shell weighted fractionally. Every step therefore uses
all vectors, without sampling.

The identity matrix is added to each covariance, as in the regularised estimator of Boudt et al. (2020), because a
feature is often constant in the clean half. Scale each feature so that one unit is its minimum assumed spread.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log2,
    percentile,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from hourbook.operators.lineage import materialise

log = logging.getLogger(__name__)

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975
_SHELLS_PER_DOUBLING = 8
_OUTERMOST_SHELL = 100
_MIN_GAIN = 0.02
_MAX_STEPS = 30
_GROUPS_PER_TASK = 2000
# `form` holds the quadratic-form coefficients of the squared distance, one per index pair in `_pairs`.
_ESTIMATE_SCHEMA = "centre array<double>, form array<double>, log_det double"


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    """Return the normal approximation to the cube root of a chi-square over its mean (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, math.sqrt(variance))


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate the squared distance within which a normally distributed vector lies with the given `probability`."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its innermost `fraction`."""
    cutoff = chi_square_quantile(fraction, dimensions)
    return fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _squared_distance(dimensions: int) -> Column:
    pairs = enumerate(_pairs(dimensions))
    return expr(
        " + ".join(
            f"form[{n}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
            for n, (i, j) in pairs
        )
    )


def _initial_estimates(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Compute initial estimates from medians and IQRs. Rounding keeps the exact percentile buffers small."""
    quartiles = [
        percentile(rint(col("x")[i] * 10) / 10, [0.25, 0.5, 0.75])
        for i in range(dimensions)
    ]
    group_stats = vectors.groupBy("group").agg(
        count("*").alias("size"), array(*quartiles).alias("quartiles")
    )
    variances = transform("quartiles", lambda q: F.pow((q[2] - q[0]) / 1.349, 2) + 1)
    return group_stats.select(
        "group",
        "size",
        transform("quartiles", lambda q: q[1]).alias("centre"),
        array(
            *(1 / variances[i] if i == j else lit(0.0) for i, j in _pairs(dimensions))
        ).alias("form"),
        lit(math.inf).alias("log_det"),
    )


def _estimate_from_shells(
    shells: np.ndarray, dimensions: int, support_fraction: float, correction: float
) -> dict:
    """Fit an estimate to a group's nearest `support_fraction`, given each shell's count, sums and sums of products."""
    counts = shells[:, 0]
    support_size = min(math.floor(support_fraction * counts.sum()) + 1, counts.sum())
    moments = (
        np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        @ shells[:, 1:]
        / support_size
    )
    centre = moments[:dimensions]
    upper = np.triu_indices(dimensions)
    products = np.empty((dimensions, dimensions))
    products[upper] = products.T[upper] = moments[dimensions:]
    covariance = correction * (products - np.outer(centre, centre)) + np.eye(dimensions)
    quadratic_form = (np.linalg.inv(covariance) * (2 - np.eye(dimensions)))[upper]
    return {
        "centre": centre,
        "form": quadratic_form,
        "log_det": np.linalg.slogdet(covariance).logabsdet,
    }


def _refit(
    df: DataFrame,
    dimensions: int,
    support_fraction: float,
    correction: float,
    num_partitions: int,
) -> DataFrame:
    """Refit from vectors joined to their previous estimates, adding `gain`, the decrease in log determinant."""
    moment_terms = [
        "1D",
        *(f"x[{i}]" for i in range(dimensions)),
        *(f"x[{i}] * x[{j}]" for i, j in _pairs(dimensions)),
    ]

    @arrow_udf(_ESTIMATE_SCHEMA)
    def estimate(groups: pa.Array) -> pa.Array:
        matrices = (
            shells.values.flatten().to_numpy().reshape(-1, len(moment_terms))
            for shells in groups
        )
        return pa.array(
            [
                _estimate_from_shells(shells, dimensions, support_fraction, correction)
                for shells in matrices
            ]
        )

    log_squared_distance = log2(_squared_distance(dimensions) + 0.01)
    shell = least(
        floor(log_squared_distance * _SHELLS_PER_DOUBLING), lit(_OUTERMOST_SHELL)
    )
    shells_by_group = (
        df.groupBy("group", "log_det", shell.alias("shell"))
        .agg(
            expr(f"array({', '.join(f'sum({term})' for term in moment_terms)})").alias(
                "moments"
            )
        )
        .groupBy("group", "log_det")
        .agg(sort_array(collect_list(struct("shell", "moments"))).alias("shells"))
        .coalesce(num_partitions)
    )
    refitted = shells_by_group.select(
        "group", "log_det", estimate(col("shells.moments")).alias("new")
    )
    return materialise(
        refitted.select(
            "group", "new.*", (col("log_det") - col("new.log_det")).alias("gain")
        )
    )


def fit_estimates(vectors: DataFrame, dimensions: int, min_size: int) -> DataFrame:
    """Fit an MCD estimate for each `group` with at least `min_size` distinct vectors `x`.

    Vectors are deduplicated first so that a heavily repeated vector cannot dominate its group's estimate.
    """
    vectors = materialise(vectors.select("group", "x").distinct())
    active = materialise(
        _initial_estimates(vectors, dimensions).filter(col("size") >= min_size)
    )
    num_partitions = active.count() // _GROUPS_PER_TASK + 1
    converged = []
    correction = _consistency_factor(_SUPPORT_FRACTION, dimensions)
    for _ in range(_MAX_STEPS):
        estimates = _refit(
            vectors.join(active, "group"),
            dimensions,
            _SUPPORT_FRACTION,
            correction,
            num_partitions,
        )
        converged.append(estimates.filter(col("gain") <= _MIN_GAIN))
        active = estimates.filter(col("gain") > _MIN_GAIN)
        if active.isEmpty():
            break
    else:
        log.warning(
            "%d groups had not settled after %d concentration steps.",
            active.count(),
            _MAX_STEPS,
        )
    joined = vectors.join(reduce(DataFrame.union, converged, active), "group")
    inliers = joined.filter(
        _squared_distance(dimensions)
        <= chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    )
    return _refit(
        inliers,
        dimensions,
        1.0,
        _consistency_factor(_REWEIGHTING_QUANTILE, dimensions),
        num_partitions,
    )


def _group_key(columns: Sequence[str]) -> Column:
    return xxhash64(lit(len(columns)), *columns, *map(isnull, columns))


def with_robust_distance(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[Column], min_size: int
) -> DataFrame:
    """Add `distance`, the robust Mahalanobis distance of each row's `features` from its group's estimate.

    Features must be finite. Nulls in grouping columns are treated as regular values. A group with fewer than `min_size`
    distinct vectors falls back to its parent group, which omits the last grouping column; if that is also too small,
    the distance is null. `df` is read twice, so persist it first.
    """
    dimensions = len(features)
    level_keys = [_group_key(group_cols), _group_key(group_cols[:-1])]
    keyed = df.drop("distance").select(
        struct("*").alias("row"),
        array(*features).alias("x"),
        array(*level_keys).alias("levels"),
    )
    estimates = fit_estimates(
        keyed.select(explode("levels").alias("group"), "x"), dimensions, min_size
    )
    scored = keyed.withColumn("distance", lit(None))
    for level in range(len(level_keys)):
        scored = (
            scored.withColumn("group", col("levels")[level])
            .join(estimates.select("group", "centre", "form"), "group", "left")
            .withColumn(
                "distance",
                coalesce("distance", sqrt(F.abs(_squared_distance(dimensions)))),
            )
            .drop("centre", "form")
        )
    return scored.select("row.*", "distance")
