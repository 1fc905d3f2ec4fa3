"""Leading principal component of each market's hourly returns, using a block eigensolver (LOBPCG; Knyazev, 2001).

The standardized returns and all vectors stay distributed: each series' row holds its entries of a small ``basis``
and of that basis' ``images`` under the Gram matrix, which is never materialized. Only the inner products of those
vectors, a fixed-size matrix per market, are collected to the driver. They yield the Ritz vectors of the basis,
whose residuals extend it in the next iteration. Closely spaced top eigenvalues do not slow convergence, because
the whole block converges together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.measures import bar_return
from wickmill.operators.joins import lookup_join
from wickmill.schemas import SERIES_KEY, SERIES_TIME_KEY
from wickmill.scratch import IterationCheckpointer, temporary_table

_BLOCK_SIZE = 24
_TOLERANCE = 1e-6
# Combinations of the normalized basis vectors with a squared norm below this are treated as linearly dependent.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-6
_ROTATED_SCHEMA = "market string, symbol string, basis array<double>, images array<double>, directions array<double>"


class _Step(NamedTuple):
    """One market's Rayleigh-Ritz result: the retained basis combinations (``kept``), best first, and top eigenvalues."""

    kept: np.ndarray
    values: np.ndarray
    converged: bool

    @classmethod
    def solve(cls, gram: np.ndarray, projected: np.ndarray) -> "_Step":
        """Solve the projected eigenproblem.

        The basis ends with the previous step's residuals; the norm of the first one determines convergence.
        """
        norms = np.sqrt(gram.diagonal())
        scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scales, scales))
        orthonormal = (
            scales[:, None]
            * gram_eigvecs[:, gram_eigvals > _LINEAR_DEPENDENCE_TOLERANCE]
            / np.sqrt(gram_eigvals[gram_eigvals > _LINEAR_DEPENDENCE_TOLERANCE])
        )
        eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
        eigvals = eigvals[::-1][:_BLOCK_SIZE]
        top_eigvecs = eigvecs[:, ::-1][:, :_BLOCK_SIZE]
        previous_eigvecs = orthonormal.T @ gram[:, :_BLOCK_SIZE]
        rotation = (
            orthonormal @ np.linalg.qr(np.hstack([top_eigvecs, previous_eigvecs])).Q
        )
        return cls(
            rotation,
            eigvals,
            len(gram) > _BLOCK_SIZE and norms[-_BLOCK_SIZE] <= _TOLERANCE * eigvals[0],
        )


def _standardized_returns(hourly_df: DataFrame, min_hours: int) -> DataFrame:
    """Center each series' returns and scale them to unit L2 norm."""
    value = F.col("value")
    returns_df = hourly_df.select(*SERIES_TIME_KEY, bar_return().alias("value"))
    stats_df = returns_df.groupBy(*SERIES_KEY).agg(
        F.avg(value).alias("mean"),
        F.sqrt(F.var_pop(value) * F.count("*")).alias("norm"),
        ((F.count("*") >= min_hours) & (F.min(value) < F.max(value))).alias("used"),
    )
    standardized = F.try_divide(value - F.col("mean"), "norm")
    return lookup_join(returns_df, stats_df.where("used"), SERIES_KEY).select(
        *SERIES_TIME_KEY, standardized.alias("value")
    )


def _weighted_sum(vector_col: str) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(value * {vector_col}[{index}])' for index in range(_BLOCK_SIZE))})"
    )


def _expand_basis(rotated_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Append ``directions`` to the basis and their Gram matrix products to ``images``, in one pass over the returns."""
    market_hour_key = ["market", "timestamp"]
    by_hour = lookup_join(
        returns_df, rotated_df.select(*SERIES_KEY, "directions"), SERIES_KEY
    ).groupBy(*market_hour_key)
    scores_df = by_hour.agg(_weighted_sum("directions").alias("scores"))
    products_df = (
        lookup_join(returns_df, scores_df, market_hour_key)
        .groupBy(*SERIES_KEY)
        .agg(_weighted_sum("scores").alias("products"))
    )
    return rotated_df.join(products_df, list(SERIES_KEY)).select(
        *SERIES_KEY,
        F.concat("basis", "directions").alias("basis"),
        F.concat("images", "products").alias("images"),
    )


def _iter_market_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray]]:
    for batch in batches:
        for market, rows in batch.groupby("market"):
            yield market, rows, np.stack(rows["basis"]), np.stack(rows["images"])


def _solve_next_steps(basis_df: DataFrame) -> dict[str, _Step]:
    def compute_inner_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for market, _, basis, images in _iter_market_batches(batches):
            products = np.ravel([basis.T @ basis, basis.T @ images])
            yield pd.DataFrame(
                {"market": market, "width": basis.shape[1], "product": products}
            ).reset_index()

    partial_sums_df = basis_df.mapInPandas(
        compute_inner_products, "index long, market string, width long, product double"
    )
    sums_pdf = (
        partial_sums_df.groupBy("market", "width", "index")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .to_pandas()
    )
    return {
        market: _Step.solve(*rows["product"].to_numpy().reshape(2, width, width))
        for (market, width), rows in sums_pdf.sort_values("index").groupby(
            ["market", "width"]
        )
    }


def _rotate_basis(basis_df: DataFrame, steps: dict[str, _Step]) -> DataFrame:
    """Rotate the basis onto the retained subspace and use the top Ritz vectors' residuals as the next ``directions``."""

    def rotate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for market, rows, basis, images in _iter_market_batches(batches):
            rotation, eigvals, _ = steps[market]
            basis = basis @ rotation
            images = images @ rotation
            residuals = images[:, : len(eigvals)] - basis[:, : len(eigvals)] * eigvals
            directions = np.pad(residuals, [(0, 0), (0, _BLOCK_SIZE - len(eigvals))])
            yield rows.assign(
                basis=list(basis), images=list(images), directions=list(directions)
            )

    return basis_df.mapInPandas(rotate_batches, _ROTATED_SCHEMA)


def fit_leading_factor(hourly_df: DataFrame, min_hours: int = 24) -> DataFrame:
    """Return each series' ``loading`` on its market's leading factor, and that factor's explained variance ratio.

    Missing bars are treated as the mean return. A market's loadings form a unit vector with a non-negative sum.
    Each iteration raises the eigenvalue estimate by at least roughly its squared residual, so the loop terminates.
    """
    checkpointer = IterationCheckpointer(hourly_df.sparkSession)
    empty_array = F.array().cast("array<double>")
    random_directions = F.expr(
        f"transform(sequence(1, {_BLOCK_SIZE}), column -> xxhash64(symbol, column) / {2.0**63}D)"
    )
    with temporary_table(_standardized_returns(hourly_df, min_hours)) as returns_df:
        rotated_df = (
            returns_df.select(*SERIES_KEY)
            .distinct()
            .withColumns(
                dict(
                    basis=empty_array, images=empty_array, directions=random_directions
                )
            )
        )
        while True:
            basis_df = checkpointer.advance(_expand_basis(rotated_df, returns_df))
            steps = _solve_next_steps(basis_df)
            rotated_df = _rotate_basis(basis_df, steps)
            if all(step.converged for step in steps.values()):
                loadings_df = rotated_df.selectExpr(
                    *SERIES_KEY, "basis[0] AS loading", "images[0] AS image"
                )
                return _normalize_loading_signs(checkpointer.advance(loadings_df))


def _normalize_loading_signs(loadings_df: DataFrame) -> DataFrame:
    market_stats_df = loadings_df.groupBy("market").agg(
        F.sum("loading").alias("tilt"),
        F.avg(F.col("loading") * F.col("image")).alias("explained_share"),
    )
    signed_loading = F.when(F.col("tilt") < 0, -F.col("loading")).otherwise(
        F.col("loading")
    )
    return lookup_join(loadings_df, market_stats_df, ["market"]).select(
        *SERIES_KEY, signed_loading.alias("loading"), "explained_share"
    )
