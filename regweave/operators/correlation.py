"""Correlations across a sample's cells, computed from sparse entries with implicit zeros.

A link is identified by a ``sample_id``, a ``predictor`` feature and a ``target`` feature.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize_narrowly
from regweave.operators.dense_blocks import (
    LINK_KEYS,
    compute_block_products,
    compute_link_products,
)
from regweave.operators.joins import with_sums
from regweave.operators.matrices import (
    CELL_KEYS,
    FEATURE_KEYS,
    CellMatrix,
    compute_feature_moments,
)
from regweave.operators.ordering import with_running_aggregates, with_group_aggregates
from regweave.operators.tiling import Axis, build_grid

CELLS_PER_BLOCK = 2048
TARGETS_PER_BATCH = 4096


def correlate_all(predictors: CellMatrix, targets: CellMatrix) -> DataFrame:
    """Compute Pearson's ``rho`` and ``n_cells`` for all predictor-target pairs except self-pairs.

    The sums of products come from one matrix multiplication per block of cells, which avoids
    exploding each cell's feature pairs into rows.
    """
    products = compute_block_products(
        predictors, targets, CELLS_PER_BLOCK, TARGETS_PER_BATCH
    )
    x, y = _compute_moments(predictors, targets)
    links = build_grid(Axis(x, ["predictor"]), Axis(y, ["target"]), ["sample_id"])
    return _with_rho(
        with_sums(links.where("predictor != target"), products, LINK_KEYS, "amount"),
        LINK_KEYS,
    )


def correlate_links(
    predictors: CellMatrix, targets: CellMatrix, links: DataFrame
) -> DataFrame:
    """Add ``n_cells`` and Pearson's ``rho`` to the given distinct links."""
    products = compute_link_products(predictors, targets, links)
    x, y = _compute_moments(predictors, targets)
    link_sums = with_sums(links, products, LINK_KEYS, "amount")
    link_stats = link_sums.join(x, ["sample_id", "predictor"]).join(
        y, ["sample_id", "target"]
    )
    return _with_rho(link_stats, links.columns)


def as_ranks(matrix: CellMatrix) -> CellMatrix:
    """Replace each feature's values with average ranks across cells, minus the rank of its zeros.

    The shift preserves correlations and keeps the matrix sparse, so the Pearson correlation of
    two ranked matrices equals the Spearman correlation of the originals.
    """
    max_group_size = matrix.most_stored
    level_counts = with_group_aggregates(
        matrix.levels, FEATURE_KEYS, max_group_size, n_stored="sum(tied)"
    )
    cumulative_counts = with_running_aggregates(
        level_counts.selectExpr("*", "value > 0 AS is_positive"),
        [*FEATURE_KEYS, "is_positive"],
        [expr("abs(value)")],
        max_group_size,
        nearer=("sum", "tied"),
    )
    rank_expr = "sign(value) * ((n_cells - n_stored + tied) / 2 + nearer) AS rank"
    ranks = materialize_narrowly(
        cumulative_counts.selectExpr(
            *FEATURE_KEYS, "n_cells", "value", "tied", rank_expr
        )
    )
    entries = matrix.entries.join(ranks, [*FEATURE_KEYS, "value"])
    levels = ranks.selectExpr(
        *FEATURE_KEYS, "rank AS value", "tied", "n_cells", "value AS original"
    )
    return replace(
        matrix,
        entries=entries.selectExpr(*CELL_KEYS, "feature", "rank AS value"),
        features=compute_feature_moments(levels),
        levels=levels,
        originals=matrix.entries,
    )


def _compute_moments(
    predictors: CellMatrix, targets: CellMatrix
) -> tuple[DataFrame, DataFrame]:
    x = predictors.features.selectExpr(
        "sample_id", "feature AS predictor", "total AS x_total", "spread AS x_spread"
    )
    y = targets.features.selectExpr(
        "sample_id",
        "feature AS target",
        "total AS y_total",
        "spread AS y_spread",
        "n_cells",
    )
    return x, y


def _with_rho(link_stats: DataFrame, columns: list[str]) -> DataFrame:
    rho = "(n_cells * amount - x_total * y_total) / (x_spread * y_spread)"
    return link_stats.selectExpr(*columns, "n_cells", f"round({rho}, 9) AS rho")
