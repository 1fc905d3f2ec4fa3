"""GARCH(1,1) per series by maximum likelihood, with the long-run variance fixed at the mean squared return.

Given that mean ``m``, a bar's conditional variance is ``m + alpha * level``, where the level follows
``level = beta * level + (squared return - m)``. This is the linear recurrence in ``operators.decay``, so the
log-likelihood is a sum over blocks that are evaluated in parallel, and no task needs a whole series. Each pass
scores a parameter grid per series; the next pass refines the grid around the best candidate.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickmill.functions.measures import bar_return
from wickmill.operators.decay import level_after, running_levels, starting_levels
from wickmill.operators.joins import lookup_join
from wickmill.operators.ordered import collect_blocks, time_block_id
from wickmill.schemas import FIVE_MINUTES, SERIES_KEY
from wickmill.scratch import materialize

# Initial search grid, densest where fitted values usually lie.
ALPHAS = [0.0, 0.02, 0.05, 0.1, 0.17, 0.3, 0.5, 0.8]
BETAS = [0.0, 0.25, 0.5, 0.7, 0.78, 0.85, 0.89, 0.93, 0.97, 0.995]

_MAX_PERSISTENCE = 0.9999
_GRID_REFINEMENT_STEPS = 4


def _score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute each block's log-likelihood and the variance after its last bar, for every stationary candidate."""
    for batch in batches:
        scored_rows = []
        for block in batch.itertuples(index=False):
            levels = running_levels(
                block.values - block.mean_square, block.betas, block.levels
            )
            alpha_idx, beta_idx = np.nonzero(
                np.add.outer(block.alphas, block.betas) <= _MAX_PERSISTENCE
            )
            variances = (
                block.mean_square + block.alphas[alpha_idx, None] * levels[beta_idx]
            )
            bar_variances = variances[:, :-1]
            log_likelihoods = -0.5 * (
                np.log(2 * np.pi * bar_variances) + block.values / bar_variances
            ).sum(axis=1)
            candidates = (
                block.alphas[alpha_idx],
                block.betas[beta_idx],
                log_likelihoods,
                variances[:, -1].copy(),
            )
            scored_rows.append((block.market, block.symbol, block.block, *candidates))
        yield pd.DataFrame(
            scored_rows,
            columns=[*SERIES_KEY, "block", "alpha", "beta", "score", "variance"],
        )


def _grid_search(blocks_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Add a ``fit`` column with the maximum-likelihood candidate from each series' ``alphas`` and ``betas`` grid."""
    blocks_df = lookup_join(blocks_df, grids_df, SERIES_KEY)
    centered_squares = F.transform(
        "values", lambda squared_return: squared_return - F.col("mean_square")
    )
    summaries_df = blocks_df.withColumn("surprises", centered_squares).withColumns(
        {
            "length": F.array_size("surprises"),
            "decays": F.col("betas"),
            "adds": F.transform(
                "betas", lambda beta: level_after(F.col("surprises"), beta)
            ),
            "seeds": F.array_repeat(F.lit(0.0), F.array_size("betas")),
        }
    )
    result_cols = ["alpha", "beta", "score", "variance"]
    schema = "market string, symbol string, block long, " + ", ".join(
        f"{name} array<double>" for name in result_cols
    )
    # When alpha is zero every beta has the same likelihood, so break ties in favor of the smallest beta.
    tie_breaker = (-F.col("beta")).alias("simplicity")
    best_fit_df = (
        blocks_df.join(
            starting_levels(summaries_df, SERIES_KEY), [*SERIES_KEY, "block"]
        )
        .mapInPandas(_score_blocks, schema)
        .select(*SERIES_KEY, "block", F.inline(F.arrays_zip(*result_cols)))
        .groupBy(*SERIES_KEY, "alpha", "beta")
        .agg(
            F.sum("score").alias("log_likelihood"),
            F.sqrt(F.max_by("variance", "block")).alias("next_volatility"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(
                F.struct(
                    "log_likelihood", tie_breaker, "alpha", "beta", "next_volatility"
                )
            ).alias("fit")
        )
    )
    return grids_df.join(best_fit_df, list(SERIES_KEY))


def _refine_grid(grid_col: str, best: Column) -> Column:
    """Return a finer grid between the best value's lower and upper neighbors, including the best value itself."""
    lower = F.coalesce(
        F.array_max(F.filter(grid_col, lambda value: value < best)), best
    )
    upper = F.coalesce(
        F.array_min(F.filter(grid_col, lambda value: value > best)), best
    )
    fractions = F.lit(
        [
            step / _GRID_REFINEMENT_STEPS
            for step in range(-_GRID_REFINEMENT_STEPS, _GRID_REFINEMENT_STEPS + 1)
        ]
    )
    refined_grid = F.transform(
        fractions,
        lambda fraction: best
        + fraction * F.when(fraction < 0, best - lower).otherwise(upper - best),
    )
    return F.array_distinct(refined_grid)


def fit_garch(
    bars_df: DataFrame,
    min_bars: int = 30,
    refinements: int = 1,
    bar_interval: int = FIVE_MINUTES,
) -> DataFrame:
    """Return the fitted parameters, log-likelihood and next-bar volatility for each series.

    Series with fewer than ``min_bars`` bars or only zero returns are excluded. Each of the ``refinements`` adds
    one pass and makes the grid four times finer.
    """
    blocks_df = materialize(
        collect_blocks(
            bars_df, SERIES_KEY, time_block_id(bar_interval), bar_return() ** 2
        ).drop("timestamps")
    )
    bar_count = F.sum(F.array_size("values"))
    grids_df = (
        blocks_df.groupBy(*SERIES_KEY)
        .agg(
            bar_count.alias("bars"),
            (F.sum(level_after(F.col("values"), 1.0)) / bar_count).alias("mean_square"),
        )
        .where((F.col("bars") >= min_bars) & (F.col("mean_square") > 0))
        .withColumns({"alphas": F.lit(ALPHAS), "betas": F.lit(BETAS)})
    )
    alpha = F.col("fit.alpha")
    beta = F.col("fit.beta")
    for _ in range(refinements):
        refined_grids = {
            "alphas": _refine_grid("alphas", alpha),
            "betas": _refine_grid("betas", beta),
        }
        grids_df = materialize(
            _grid_search(blocks_df, grids_df).withColumns(refined_grids).drop("fit")
        )
    omega = F.col("mean_square") * (1 - alpha - beta)
    return _grid_search(blocks_df, grids_df).select(
        *SERIES_KEY,
        "bars",
        omega.alias("omega"),
        alpha,
        beta,
        "fit.log_likelihood",
        "fit.next_volatility",
    )
