"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using built-in Spark functions.

Each cohort is fitted on the subset of its points whose covariance has the smallest determinant, so outliers cannot
inflate the estimate. The subset is found with concentration steps (Rousseeuw and Van Driessen, 1999): fit, select the
points nearest to the fit, and refit. Models are stored as DataFrame rows, with matrices as row-major arrays.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
)

from tillroll.sources.scratch import materialize, release, stored_result

# Points are ranked by binned squared distance, with this many bins per natural-log unit.
_BINS_PER_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


@stored_result
def fit_robust_models(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Estimate the `centre` and `precision` of each `cohort` from its `point` vectors.

    `floors` holds one standard deviation per dimension, whose square is added to the variance. Without this
    regularisation, the determinant would be 0 whenever most points share a value in some dimension. `support` is the
    fraction of points to fit. Concentration steps run from two initialisations until no log determinant decreases by
    more than `tolerance`. The better model is then refitted on all points that it classifies as inliers.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0:
        raise ValueError(
            "support must lie from 0.5 up to 1, and floors must be positive"
        )
    models = materialize(_initialise_models(points, floors))
    for step in range(max_steps):
        models, previous_models = (
            materialize(_run_concentration_step(points, models, floors, support)),
            models,
        )
        release(previous_models)
        if (
            step
            and models.filter(
                col("earlier_log_det") - col("log_det") > tolerance
            ).isEmpty()
        ):
            break

    best_models = models.groupBy("cohort").agg(
        F.min(struct("log_det", "centre", "precision")).alias("best")
    )
    is_inlier = squared_distance(len(floors)) <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, len(floors)
    )
    inliers = points.join(
        materialize(best_models.select("cohort", "best.*")), "cohort"
    ).filter(is_inlier)
    moments = inliers.groupBy("cohort").agg(*_moment_aggregates(len(floors)))
    return _model_from_moments(moments, floors, _REWEIGHTING_QUANTILE).select(
        "cohort", "centre", "precision"
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point`, given `centre` and `precision`."""
    deviations = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    x = value / 2
    shapes = (degrees / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) for shape in shapes
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return SQL expressions for a point's contribution to the count, sums and sums of products."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    sums = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return {
        "n": "1D",
        **sums,
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _moment_aggregates(dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _initialise_models(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build two initial models per cohort: from its mean and covariance, and from its medians and IQRs."""
    axes = range(len(floors))
    quartiles = array(
        *(
            expr(f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 1000)")
            for i in axes
        )
    )
    summary = points.groupBy("cohort").agg(
        *_moment_aggregates(len(floors)), quartiles.alias("quartiles")
    )
    medians = [f"quartiles[{i}][1]" for i in axes]
    iqr_covariance = [
        (
            f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_INTERQUARTILE_RANGE}D, 2)"
            if i == j
            else "0D"
        )
        for i, j in product(axes, axes)
    ]
    mean_models = _model_from_moments(summary, floors, 1.0).withColumn(
        "start", lit("mean")
    )
    median_models = _with_model_parameters(
        summary, medians, iqr_covariance, floors
    ).withColumn("start", lit("median"))
    return mean_models.unionByName(median_models).select(
        "cohort", "start", "centre", "precision", "log_det"
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each model on its nearest points. Pre-aggregating by distance bin keeps raw points out of the window."""
    model_keys = ["cohort", "start", "earlier_log_det"]
    joined = points.join(
        models.drop("earlier_log_det").withColumnRenamed("log_det", "earlier_log_det"),
        "cohort",
    )
    distance_bin = floor(log(squared_distance(len(floors)) + 1e-6) * _BINS_PER_UNIT)
    bins = joined.groupBy(*model_keys, distance_bin.alias("bin")).agg(
        *_moment_aggregates(len(floors))
    )

    model_window = Window.partitionBy(*model_keys)
    n = col("n")
    n_remaining = ceil(support * F.sum(n).over(model_window)) - (
        F.sum(n).over(model_window.orderBy("bin")) - n
    )
    weighted = bins.withColumn(
        "share", greatest(lit(0.0), least(lit(1.0), n_remaining / n))
    )
    moments = weighted.groupBy(*model_keys).agg(
        *(expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(len(floors)))
    )
    return _model_from_moments(moments, floors, support).select(
        *model_keys, "centre", "precision", "log_det"
    )


def _model_from_moments(
    moments: DataFrame, floors: Sequence[float], fraction: float
) -> DataFrame:
    """Fit a normal distribution from the moments of its central `fraction`, correcting for the truncation."""
    n_dims = len(floors)
    correction = (
        fraction / chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)
        if fraction < 1
        else 1.0
    )
    covariance = [
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        for i, j in product(range(n_dims), repeat=2)
    ]
    return _with_model_parameters(
        moments, [f"sum_{i} / n" for i in range(n_dims)], covariance, floors
    )


def _with_model_parameters(
    df: DataFrame, centre: list[str], covariance: list[str], floors: Sequence[float]
) -> DataFrame:
    """Add the `centre`, `precision` and `log_det` columns.

    Applying the sweep operator (Goodnight, 1979) to every pivot yields the negated inverse of the covariance.
    """
    n_dims = len(floors)
    ridge = (floors[i] ** 2 * (i == j) for i, j in product(range(n_dims), repeat=2))
    matrix = ", ".join(
        f"{entry} + {ridge_term}D" for entry, ridge_term in zip(covariance, ridge)
    )
    row = f"int(at div {n_dims})"
    column = f"(at % {n_dims})"
    pivot = f"done.matrix[k * {n_dims + 1}]"
    swept = expr(f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('matrix', array({matrix}), 'log_det', 0D),
            (done, k) -> named_struct(
                'matrix', transform(done.matrix, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / entry
                    WHEN {row} = k OR {column} = k THEN entry / {pivot}
                    ELSE entry - done.matrix[{row} * {n_dims} + k] * done.matrix[k * {n_dims} + {column}] / {pivot}
                END),
                'log_det', done.log_det + ln({pivot})))
    """)
    model_columns = {
        "centre": expr(f"array({', '.join(centre)})"),
        "precision": expr("transform(swept.matrix, entry -> -entry)"),
        "log_det": col("swept.log_det"),
    }
    return df.withColumn("swept", swept).withColumns(model_columns)
