"""Z-score standardization and PCA, both fitted from a single aggregation.

MLlib's scaler uses the sample standard deviation, and its PCA neither centres the data nor
normalizes component signs. Both would change the meaning of a radius or a saved centre, so the
statistics are computed directly and applied as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from math import isfinite

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from perkline.functions.literals import double, identifier
from perkline.functions.numbers import ROUNDING_TOLERANCE
from perkline.runtime import create_local_dataframe

# Input features of the segmentation model, in order.
MODEL_INPUTS = (
    "avg_clicks",
    "total_flights",
    "cancellation_rate",
    "avg_flight_fare",
    "avg_hotel_price",
    "nights",
    "checked_bags",
)

PCA_COLUMNS = ("pca_x", "pca_y")

# Loadings whose magnitudes differ by at most this value are treated as tied.
_LOADING_TIE_TOLERANCE = 1e-9

# For numerical stability, each input is shifted by its median over this many rows.
_SHIFT_SAMPLE_SIZE = 101


@dataclass(frozen=True)
class Projection:
    """Maps rows to the feature space used for clustering.

    That space is the first ``n_components`` principal components of the inputs' z-scores, or the
    z-scores themselves if ``n_components`` is None. An input that is constant, up to rounding error,
    has a standard deviation and z-score of 0.
    """

    inputs: list[str]
    n_components: int | None
    n_rows: int
    means: list[float]
    deviations: list[float]
    correlations: list[list[float]]
    variances: list[float]
    loadings: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        n_components: int | None = 2,
    ) -> Projection:
        """Fit the projection on ``df``. All input values must be finite numbers."""
        if missing := [name for name in inputs if name not in df.columns]:
            raise ValueError(f"the table lacks the model inputs {', '.join(missing)}")
        if n_components is not None and not 1 <= n_components <= len(inputs):
            raise ValueError(
                f"n_components must be from 1 to {len(inputs)}, got {n_components}"
            )
        n_rows, means, covariances = _compute_moments(df, inputs)
        has_variance = np.diag(covariances) > np.square(ROUNDING_TOLERANCE * means)
        covariances = np.where(np.outer(has_variance, has_variance), covariances, 0.0)
        stddevs = np.sqrt(np.diag(covariances))
        scales = np.where(stddevs > 0, stddevs, 1.0)
        correlations = (covariances / np.outer(scales, scales)).clip(-1, 1)
        stats = (means, stddevs, correlations, *_compute_principal_axes(correlations))
        return cls(
            list(inputs), n_components, n_rows, *(array.tolist() for array in stats)
        )

    @property
    def z_columns(self) -> list[str]:
        return [f"{name}_z" for name in self.inputs]

    @property
    def coordinates(self) -> list[str]:
        """The columns that ``project`` adds."""
        if self.n_components is None:
            return self.z_columns
        extra_cols = (
            f"pca_{i}" for i in range(len(PCA_COLUMNS) + 1, self.n_components + 1)
        )
        return [*PCA_COLUMNS[: self.n_components], *extra_cols]

    @property
    def explained_variance(self) -> float | None:
        """The explained variance ratio of the retained components; None if the total variance is 0."""
        total = sum(self.variances)
        return sum(self.variances[: self.n_components]) / total if total else None

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add a z-score column for each input, named as in ``z_columns``."""
        exprs = [
            (
                f"({identifier(name)} - {double(mean)}) / {double(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(
                self.inputs, self.means, self.deviations, strict=True
            )
        ]
        return _add_columns(df, self.z_columns, exprs)

    def project(self, df: DataFrame) -> DataFrame:
        """Add the projected columns, named as in ``coordinates``."""
        if self.n_components is None:
            return self.standardize(df)
        z_scores = [identifier(name) for name in self.z_columns]
        exprs = [
            " + ".join(
                f"{z} * {double(weight)}"
                for z, weight in zip(z_scores, axis, strict=True)
            )
            for axis in self.loadings[: self.n_components]
        ]
        return _add_columns(self.standardize(df), self.coordinates, exprs).drop(
            *self.z_columns
        )

    def component_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its explained variance ratios and loadings."""
        total = sum(self.variances)
        rows = []
        for i, (variance, axis) in enumerate(
            zip(self.variances, self.loadings, strict=True), 1
        ):
            ratios = (
                (variance / total, sum(self.variances[:i]) / total)
                if total
                else (None, None)
            )
            rows.append((i, *ratios, *axis))
        loadings_ddl = ", ".join(
            f"{identifier(f'loading_{name}')} double" for name in self.inputs
        )
        schema = f"component int, variance_ratio double, cumulative_ratio double, {loadings_ddl}"
        return create_local_dataframe(spark, rows, schema)

    def correlation_table(self, spark: SparkSession) -> DataFrame:
        """Return the Pearson correlation of each pair of inputs; null if either is constant."""
        rows = []
        for a, b in combinations(range(len(self.inputs)), 2):
            pearson = (
                self.correlations[a][b]
                if self.deviations[a] and self.deviations[b]
                else None
            )
            rows.append((self.inputs[a], self.inputs[b], self.n_rows, pearson))
        schema = "feature_a string, feature_b string, n_users bigint, pearson double"
        return create_local_dataframe(spark, rows, schema)


def _add_columns(
    df: DataFrame, names: Sequence[str], exprs: Sequence[str]
) -> DataFrame:
    aliased = (
        f"{expr} AS {identifier(name)}" for name, expr in zip(names, exprs, strict=True)
    )
    return df.selectExpr("*", *aliased)


def _compute_moments(
    df: DataFrame, inputs: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and population covariance matrix.

    Plain sums are several times faster than ``covar_pop``. Values are first shifted by a sample
    median, which avoids precision loss and gives a constant column a variance of exactly 0.
    """
    n_inputs = len(inputs)
    exprs = [f"ifnull(double({identifier(name)}), double('nan'))" for name in inputs]
    first_rows = df.selectExpr(*exprs).head(_SHIFT_SAMPLE_SIZE)
    if not first_rows:
        return 0, np.zeros(n_inputs), np.zeros((n_inputs, n_inputs))
    medians = np.median(first_rows, axis=0)
    pairs = list(combinations_with_replacement(range(n_inputs), 2))
    [(n_rows, sums, products)] = (
        df.selectExpr(
            *(f"{exprs[i]} - {double(medians[i])} AS v{i}" for i in range(n_inputs))
        )
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'sum(v{i})' for i in range(n_inputs))})",
            f"array({', '.join(f'sum(v{a} * v{b})' for a, b in pairs)})",
        )
        .collect()
    )
    if invalid_cols := [
        name for name, total in zip(inputs, sums, strict=True) if not isfinite(total)
    ]:
        raise ValueError(f"missing or infinite values in {', '.join(invalid_cols)}")
    shifted_means = np.array(sums) / n_rows
    covariances = np.zeros((n_inputs, n_inputs))
    for (a, b), product in zip(pairs, products, strict=True):
        covariances[a, b] = covariances[b, a] = (
            product / n_rows - shifted_means[a] * shifted_means[b]
        )
    return n_rows, medians + shifted_means, covariances


def _compute_principal_axes(correlations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues, and eigenvectors whose first largest-magnitude entry is positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = eigenvectors.T[order]
    for axis in axes:
        max_abs_idx = np.argmax(
            np.abs(axis) >= np.abs(axis).max() - _LOADING_TIE_TOLERANCE
        )
        axis *= np.sign(axis[max_abs_idx])
    return eigenvalues[order].clip(min=0), axes
