"""Exact pairwise return correlations within each market, computed over each pair's overlapping hours.

The computation is quadratic in the number of series, but pairs are never materialized as rows. A market's series
are hashed into groups, and each pair of groups forms a tile. A task computes a tile with matrix products, one
time block at a time, so its memory depends only on the tile size, and it emits a few rows per series. Returns
are shuffled once per group, so the group count is only as high as memory limits or parallelism require.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickmill.functions.measures import bar_return
from wickmill.operators.components import find_component_roots
from wickmill.operators.joins import lookup_join, union_all
from wickmill.operators.ordered import collect_blocks, time_block_id
from wickmill.schemas import HOUR, SERIES_KEY
from wickmill.scratch import materialize

# A task holds about 20 tile-sized matrices, or 640 MB at this size. Increase it if tasks have more memory.
SERIES_PER_TILE = 2000
MIN_SHARED_HOURS = 24

# Tiles are not split below this size just to increase parallelism.
_SERIES_PER_SMALL_TILE = 100
# A variance below this fraction of the mean square has lost too much precision to cancellation.
_ILL_CONDITIONED = 1e-4


class _Tile(NamedTuple):
    """Correlations of ``symbols`` (rows) with ``peers`` (columns); NaN where a pair is not comparable."""

    market: str
    symbols: np.ndarray
    peers: np.ndarray
    shared_hours: np.ndarray
    correlation: np.ndarray

    def both_ways(self) -> list["_Tile"]:
        if np.array_equal(self.symbols, self.peers):
            return [self]
        return [
            self,
            _Tile(
                self.market,
                self.peers,
                self.symbols,
                self.shared_hours.T,
                self.correlation.T,
            ),
        ]


def _to_dense_matrices(
    blocks: list, symbol_index: dict[str, int], times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build series-by-time matrices of centred returns and presence flags, adding new symbols to ``symbol_index``."""
    rows = [
        symbol_index.setdefault(block.symbol, len(symbol_index)) for block in blocks
    ]
    returns, mask = np.zeros((2, len(symbol_index), len(times)))
    for row, block in zip(rows, blocks):
        columns = np.searchsorted(times, block.timestamps)
        returns[row, columns], mask[row, columns] = block.values - block.centre, 1
    return returns, mask


def _block_moments(
    x: np.ndarray, x_mask: np.ndarray, y: np.ndarray, y_mask: np.ndarray
) -> np.ndarray:
    """Compute each pair's count, two means and centred sums xx, yy and xy over its overlapping hours.

    Pairs with near-zero variance on either side are recomputed after subtracting the values at their first
    overlapping hour. The resulting variance is exactly 0 if and only if that side is constant.
    """
    moments = np.array(
        [
            x_mask @ y_mask.T,
            x @ y_mask.T,
            x_mask @ y.T,
            x**2 @ y_mask.T,
            x_mask @ (y**2).T,
            x @ y.T,
        ]
    )
    tolerance = _ILL_CONDITIONED * moments[3:5]
    _sums_to_moments(moments)
    ill_conditioned = (moments[3:5] < tolerance).any(axis=0)
    for row in np.flatnonzero(ill_conditioned.any(axis=1)):
        peers = np.flatnonzero(ill_conditioned[row])
        overlap = x_mask[row] * y_mask[peers]
        first_x = x[row, overlap.argmax(axis=1)]
        first_y = y[peers, overlap.argmax(axis=1)]
        dx, dy = (x[row] - first_x[:, None]) * overlap, (
            y[peers] - first_y[:, None]
        ) * overlap
        recomputed = np.array(
            [
                terms.sum(axis=1)
                for terms in (overlap, dx, dy, dx * dx, dy * dy, dx * dy)
            ]
        )
        _sums_to_moments(recomputed)
        recomputed[1:3] += first_x, first_y
        moments[:, row, peers] = recomputed
    return moments


def _sums_to_moments(sums: np.ndarray) -> None:
    """Convert the raw sums of 1, x, y, xx, yy and xy to moments in place."""
    sums[1:3] /= np.maximum(sums[0], 1)
    _add_products(sums, sums[1:3], -sums[0])


def _add_products(moments: np.ndarray, deltas: np.ndarray, weight: np.ndarray) -> None:
    for total, (left, right) in zip(moments[3:], [(0, 0), (1, 1), (0, 1)]):
        total += weight * deltas[left] * deltas[right]


def _merge_moments(moments: np.ndarray, block: np.ndarray) -> None:
    """Merge a block's moments into the running moments in place (Chan, Golub and LeVeque, 1979)."""
    block_weight = block[0] / np.maximum(moments[0] + block[0], 1)
    deltas = block[1:3] - moments[1:3]
    _add_products(moments, deltas, moments[0] * block_weight)
    moments[0] += block[0]
    moments[1:3] += deltas * block_weight
    moments[3:] += block[3:]


def _correlate_tile(
    market: str, low_group: int, high_group: int, tile_rows: Iterable
) -> _Tile:
    """Accumulate a tile's pairwise moments across its time blocks and convert them to correlations."""
    x_index, y_index = {}, {}
    moments = np.zeros((6, 0, 0))
    for _, block_rows in groupby(tile_rows, attrgetter("block")):
        blocks = list(block_rows)
        times = np.unique(np.concatenate([block.timestamps for block in blocks]))
        x, x_mask = _to_dense_matrices(
            [block for block in blocks if block.own == low_group], x_index, times
        )
        y, y_mask = _to_dense_matrices(
            [block for block in blocks if block.own == high_group], y_index, times
        )
        moments = np.pad(
            moments,
            [
                (0, 0),
                (0, len(x_index) - moments.shape[1]),
                (0, len(y_index) - moments.shape[2]),
            ],
        )
        _merge_moments(moments, _block_moments(x, x_mask, y, y_mask))

    symbols = np.array(list(x_index), dtype=object)
    peers = np.array(list(y_index), dtype=object)
    n, _, _, sxx, syy, sxy = moments
    comparable = (n >= MIN_SHARED_HOURS) & (sxx > 0) & (syy > 0)
    if low_group == high_group:
        np.fill_diagonal(comparable, False)
    correlation = sxy / np.sqrt(np.where(comparable, sxx * syy, np.nan))
    return _Tile(
        market, symbols, peers, n.astype(np.int64), np.clip(correlation, -1, 1)
    )


def _pack_returns(hourly: DataFrame) -> DataFrame:
    return materialize(
        collect_blocks(hourly, SERIES_KEY, time_block_id(HOUR), bar_return())
    )


def _map_tiles(
    return_blocks: DataFrame,
    reducer: Callable[[_Tile], Iterator[pd.DataFrame]],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Apply ``reducer`` to each tile of up to ``tile_size`` series per side, skipping series with too few hours."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sorted_blocks = (
            block for batch in batches for block in batch.itertuples(index=False)
        )
        for tile_key, blocks in groupby(
            sorted_blocks, attrgetter("market", "low", "high")
        ):
            yield from (
                pdf for pdf in reducer(_correlate_tile(*tile_key, blocks)) if len(pdf)
            )

    spark = return_blocks.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Centre on one of the series' own returns: unlike a floating-point sum, it is deterministic across task retries.
    centre = F.expr("min_by(sort_array(values)[size(values) DIV 2], block) AS centre")
    series_stats = return_blocks.groupBy(*SERIES_KEY).agg(
        F.sum(F.array_size("values")).alias("hours"), centre
    )
    eligible = series_stats.where(F.col("hours") >= MIN_SHARED_HOURS)
    min_groups = F.least(
        F.ceil(F.count("*") / _SERIES_PER_SMALL_TILE), F.lit(math.isqrt(2 * cores) + 1)
    )
    groups = eligible.groupBy("market").agg(
        F.greatest(F.ceil(F.count("*") / tile_size), min_groups).alias("groups")
    )
    # Set the partition count explicitly, because AQE would coalesce tiles by data size rather than compute cost.
    num_partitions = max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        lookup_join(
            return_blocks, lookup_join(eligible, groups, ["market"]), SERIES_KEY
        )
        .withColumn("own", F.pmod(F.xxhash64("symbol"), "groups"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .repartition(num_partitions, "market", "low", "high")
        .sortWithinPartitions("market", "low", "high", "block")
        .mapInPandas(process_partition, schema)
    )


def top_correlated_peers(
    hourly: DataFrame, top_n: int = 5, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Return each series' ``top_n`` most correlated peers. Ties at nine decimal places are broken by symbol."""

    def select_top_peers(tile: _Tile) -> Iterator[pd.DataFrame]:
        for view in tile.both_ways():
            score = view.correlation.round(9)
            peer_order = np.argsort(view.peers)
            columns = peer_order[
                np.argsort(-score[:, peer_order], axis=1, kind="stable")[:, :top_n]
            ]
            rows = np.indices(columns.shape)[0].ravel()
            columns = columns.ravel()
            top_peers = {
                "market": view.market,
                "symbol": view.symbols[rows],
                "peer_symbol": view.peers[columns],
                "shared_hours": view.shared_hours[rows, columns],
                "correlation": view.correlation[rows, columns],
                "score": score[rows, columns],
            }
            yield pd.DataFrame(top_peers).dropna()

    schema = "market string, symbol string, peer_symbol string, shared_hours long, correlation double, score double"
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("score"), "peer_symbol")
    )
    return (
        _map_tiles(_pack_returns(hourly), select_top_peers, schema, tile_series)
        .select(
            *SERIES_KEY,
            rank.alias("place"),
            "peer_symbol",
            "shared_hours",
            "correlation"
        )
        .where(F.col("place") <= top_n)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the smallest vertex in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def cluster_by_correlation(
    hourly: DataFrame, threshold: float = 0.7, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Cluster series into connected components, linking pairs whose correlation is at least ``threshold``.

    For each series, a tile emits only its degree and the smallest symbol reachable within the tile. This
    preserves connectivity while keeping the output linear in size, even for a fully connected market.
    """

    def build_star_edges(tile: _Tile) -> Iterator[pd.DataFrame]:
        nodes = np.union1d(tile.symbols, tile.peers)
        adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
        adjacency[
            np.ix_(nodes.searchsorted(tile.symbols), nodes.searchsorted(tile.peers))
        ] = (tile.correlation >= threshold)
        adjacency |= adjacency.T
        parents = nodes[_label_components(adjacency)]
        yield pd.DataFrame(
            {
                "market": tile.market,
                "node": nodes,
                "parent": parents,
                "links": adjacency.sum(axis=1),
            }
        )

    schema = "market string, node string, parent string, links long"
    return_blocks = _pack_returns(hourly)
    star_edges = materialize(
        _map_tiles(return_blocks, build_star_edges, schema, tile_series)
    )
    roots = find_component_roots(
        star_edges.where(F.col("node") != F.col("parent")), "market"
    )
    members = (
        union_all(
            [
                star_edges,
                return_blocks.selectExpr("market", "symbol AS node", "0L AS links"),
            ]
        )
        .groupBy("market", "node")
        .agg(F.sum("links").alias("links"))
        .join(roots, ["market", "node"], "left")
        .withColumn("parent", F.coalesce("parent", "node"))
    )
    return lookup_join(
        members, roots.groupBy("market", "parent").count(), ["market", "parent"], "left"
    ).select(
        "market",
        F.col("node").alias("symbol"),
        F.col("parent").alias("cluster_symbol"),
        (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size"),
        "links",
    )
