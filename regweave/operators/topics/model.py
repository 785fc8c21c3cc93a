"""Latent Dirichlet allocation for all samples and model sizes in one job.

Cells are documents and open peaks are words. Models are fitted by expectation maximization on
smoothed counts (Asuncion et al. 2009). Each cell starts from a random mixture seeded by its
barcode, and every iteration uses the current counts of all cells.

A multi-block sample needs one communication round per iteration. Each small *group* of blocks,
identified by ``node``, runs in one task that pre-aggregates their counts before the shuffle. A
group sends counts and receives sample totals only for its own open peaks (see ``all_reduce``), so
shuffle size scales with the peaks per group rather than per sample. A single-block sample needs
no synchronization and runs all iterations in one task. Both paths use the same arithmetic, so the
weights differ only by rounding in 32-bit sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import (
    apply_to_cogroups,
    repartition_by_keys,
    materialize,
    register_pickle_by_value,
    estimate_task_count,
)
from regweave.figures import measure
from regweave.functions.numbers import double_literal
from regweave.functions.statistics import array_sum
from regweave.operators.arrays import repeat_key_columns, to_lists
from regweave.operators.ordering import with_row_number
from regweave.operators.rounds import (
    PARTIAL_COUNTS_SCHEMA,
    all_reduce,
    held_in_place,
    serialize_partial_counts,
)
from regweave.operators.topics.blocks import (
    BLOCK_KEYS,
    ITEM_KEYS,
    MAX_BLOCKS_EXPR,
    Block,
    explode_block_items,
)
from regweave.settings import TopicSettings

register_pickle_by_value(__name__)

MODEL_KEYS = ["sample_id", "n_topics"]
MODEL_ITEM_KEYS = [*MODEL_KEYS, "axis", "item"]
MODEL_BLOCK_KEYS = [*MODEL_KEYS, "block"]
COUNTS_SCHEMA = "sample_id bigint, n_topics int, axis string, item string, n_open bigint, counts array<double>"

NODE_KEYS = [*MODEL_KEYS, "node"]
# Groups are hash-partitioned, so extra tasks reduce collisions that would make them run serially.
TASKS_PER_NODE = 2

# Between rounds, a group's counts are shuffled in parts. Non-negative parts are ranges of peaks.
# Part -1 holds the topic totals; lower parts hold each group's cell counts, returned unchanged.
STATE_SCHEMA = f"sample_id bigint, n_topics int, part int, {PARTIAL_COUNTS_SCHEMA}"
TOTALS_PART = -1
PEAKS_PER_PART = 8192
ROUNDS_PER_CHECKPOINT = 5

# Counts are quantized to multiples of this step so their sums are bit-identical in any order.
COUNT_STEP = 2.0**-24

MIXTURE_TOLERANCE = 1e-10
ROUNDING_NOISE = 1e-13


class _Priors(NamedTuple):
    seed: int
    cell: float
    peak: float


def fit_models(
    blocks: DataFrame, sizes: Sequence[int], settings: TopicSettings
) -> DataFrame:
    """Fit a model per sample and size; return vector-form weights with ``n_topics`` and ``n_open``."""
    priors = _Priors(settings.seed, settings.cell_prior, settings.peak_prior)
    n_topics_expr = f"explode(array({', '.join(map(str, sizes))})) AS n_topics"
    single_block_inputs = repartition_by_keys(
        blocks.where("n_blocks = 1").selectExpr("*", n_topics_expr),
        *MODEL_BLOCK_KEYS,
        waves=3,
    )
    fit = partial(_fit_single_block, priors, settings.iterations)
    counts = materialize(
        single_block_inputs.groupBy(*MODEL_BLOCK_KEYS).applyInArrow(
            lambda row: fit(row), COUNTS_SCHEMA
        )
    )
    if (max_blocks := measure(blocks, MAX_BLOCKS_EXPR) or 0) > 1:
        group_expr = f"int(block DIV {settings.blocks_per_task}) AS node"
        multi_block_inputs = _with_peak_indices(
            blocks.where("n_blocks > 1")
        ).selectExpr("*", group_expr, n_topics_expr)
        max_groups = -(-max_blocks // settings.blocks_per_task)
        total_groups = (
            blocks.where("n_blocks > 1")
            .selectExpr("sample_id", group_expr)
            .distinct()
            .count()
        )
        # Cap the task count, since even empty tasks report to the driver in every round.
        tasks = min(
            estimate_task_count(multi_block_inputs),
            TASKS_PER_NODE * total_groups * len(sizes),
        )
        block_counts = _fit_distributed(
            multi_block_inputs, max_groups, tasks, priors, settings.iterations
        )
        counts = counts.unionByName(
            materialize(_item_totals(block_counts, max(sizes)), [block_counts])
        )
    return _weights(counts, max(sizes), settings)


def to_long_form(vectors: DataFrame) -> DataFrame:
    """Explode weight vectors into one row per item and 1-based ``topic``, with its ``weight``."""
    exploded = vectors.selectExpr(
        "* EXCEPT (weights)", "posexplode(weights) AS (topic, weight)"
    )
    return exploded.withColumn("topic", expr("topic + 1"))


def to_vector_form(weights: DataFrame) -> DataFrame:
    """Return one row per item with its sorted ``topics`` and their ``weights``."""
    pairs = weights.groupBy(*ITEM_KEYS).agg(
        expr("sort_array(collect_list(struct(topic, weight))) AS pairs")
    )
    return pairs.selectExpr(
        *ITEM_KEYS, "pairs.topic AS topics", "pairs.weight AS weights"
    )


def infer_mixtures(
    blocks: DataFrame, peak_weights: DataFrame, cell_prior: float
) -> DataFrame:
    """Infer each cell's ``weight`` per ``topic`` from fixed long-form peak weights.

    Cells are independent, so each block iterates to convergence in its own task. Near the
    solution, a step scales the error of a cell with m peaks by at most ``m / (m + prior)``, where
    ``prior`` is the per-topic prior. The last change therefore bounds the remaining error.
    """

    def infer_block(row: pa.Table, vectors: pa.Table) -> pa.Table:
        block = Block(row)
        topics = vectors["topics"][0].values
        peak_matrix = block.vectors(vectors, "peak", "weights", len(topics))
        n_open = np.bincount(block.cells)[:, None]
        prior = cell_prior / len(topics)
        tolerance = np.maximum(MIXTURE_TOLERANCE * prior / n_open, ROUNDING_NOISE)
        mixtures = np.full((len(n_open), len(topics)), 1 / len(topics))
        delta = np.inf
        while np.any(delta > tolerance):
            updated = (block.assign(mixtures, peak_matrix)[0] + prior) / (
                n_open + cell_prior
            )
            mixtures, delta = updated, np.abs(updated - mixtures)
        cell_indices, topic_indices = np.indices(mixtures.shape).reshape(2, -1)
        columns = {
            "barcode": block.names["cell"].take(cell_indices),
            "topic": topics.take(topic_indices),
        }
        keys = repeat_key_columns(row, ["sample_id"], mixtures.size)
        return pa.table(keys | columns | {"weight": mixtures.ravel()})

    vectors = to_vector_form(peak_weights)
    topic_type = peak_weights.schema["topic"].dataType.simpleString()
    return apply_to_cogroups(
        blocks.join(vectors, "sample_id", "left_semi"),
        explode_block_items(blocks).join(vectors, ITEM_KEYS),
        BLOCK_KEYS,
        infer_block,
        f"sample_id bigint, barcode string, topic {topic_type}, weight double",
    )


def _fit_single_block(priors: _Priors, iterations: int, row: pa.Table) -> pa.Table:
    block = Block(row)
    cells, peaks = _initialize_counts(block, row["n_topics"][0].as_py(), priors)
    for _ in range(iterations):
        topic_totals = peaks.sum(axis=0, dtype=float)
        cells, peaks = _update_counts(
            block, cells, peaks, topic_totals + priors.peak * len(peaks), priors
        )
    return _counts_table(row, block, cells, peaks)


def _with_peak_indices(blocks: DataFrame) -> DataFrame:
    """Add ``places``, the indices of each block's peaks among all ``n_peaks`` of its sample."""
    block_peaks = blocks.selectExpr(*BLOCK_KEYS, "explode(peaks) AS peak")
    distinct_peaks = materialize(block_peaks.select("sample_id", "peak").distinct())
    indexed_peaks = with_row_number(distinct_peaks, ["sample_id"], ["peak"], "place")
    peak_indices = block_peaks.join(indexed_peaks, ["sample_id", "peak"]).groupBy(
        *BLOCK_KEYS
    )
    peak_indices = peak_indices.agg(expr("sort_array(collect_list(place)) AS places"))
    peaks_per_sample = distinct_peaks.groupBy("sample_id").agg(
        expr("count(*) AS n_peaks")
    )
    return blocks.join(
        materialize(peak_indices.join(peaks_per_sample, "sample_id")).hint("merge"),
        BLOCK_KEYS,
    )


def _fit_distributed(
    blocks: DataFrame, max_groups: int, tasks: int, priors: _Priors, iterations: int
) -> DataFrame:
    """Fit multi-block samples and return each block's counts after the last iteration."""
    state = blocks.sparkSession.createDataFrame([], STATE_SCHEMA).limit(0)
    checkpoints = []
    with held_in_place(blocks, NODE_KEYS, tasks) as cogroup_with_blocks:
        for iteration in range(1, iterations + 1):
            partial_counts = cogroup_with_blocks(
                state, partial(_run_group_iteration, priors, False), STATE_SCHEMA
            )
            state = all_reduce(
                partial_counts,
                [*MODEL_KEYS, "part"],
                max_groups,
                -(-tasks // TASKS_PER_NODE),
            )
            if iteration % ROUNDS_PER_CHECKPOINT == 0:
                state = materialize(state, replacing=checkpoints)
                checkpoints = [state]
        return materialize(
            cogroup_with_blocks(
                state, partial(_run_group_iteration, priors, True), COUNTS_SCHEMA
            ),
            checkpoints,
        )


def _run_group_iteration(
    priors: _Priors, is_last: bool, rows: pa.Table, known: pa.Table
) -> pa.Table:
    """Run one iteration on a group's blocks, using the previous iteration's totals in ``known``."""
    rows, n_topics = rows.sort_by("block"), rows["n_topics"][0].as_py()
    block_peak_indices = [indices.values.to_numpy() for indices in rows["places"]]
    group_peak_indices = np.unique(np.concatenate(block_peak_indices))
    if len(known):
        parts = known.sort_by("part")["counts"].to_pylist()
        remaining_cells, (topic_totals,), *peak_ranges = (
            np.frombuffer(p, "f4").reshape(-1, n_topics) for p in parts
        )
        peak_totals = np.vstack(peak_ranges)
        smoothed_totals = (
            np.float64(topic_totals) + priors.peak * rows["n_peaks"][0].as_py()
        )
    results = []
    group_peak_counts = np.zeros((len(group_peak_indices), n_topics))
    for i, indices in enumerate(block_peak_indices):
        block, indices = Block(rows[i : i + 1]), np.searchsorted(
            group_peak_indices, indices
        )
        if len(known):
            cells, remaining_cells = np.split(remaining_cells, block.shape[:1])
            cells, peaks = _update_counts(
                block, cells, peak_totals[indices], smoothed_totals, priors
            )
        else:
            cells, peaks = _initialize_counts(block, n_topics, priors)
        results.append(_counts_table(rows, block, cells, peaks) if is_last else cells)
        group_peak_counts[indices] += _quantize_counts(peaks)
    if is_last:
        return pa.concat_tables(results)
    (key,) = rows[:1].select(NODE_KEYS).to_pylist()
    return pa.Table.from_pylist(
        _to_state_rows(key, np.vstack(results), group_peak_indices, group_peak_counts),
        known.schema,
    )


def _to_state_rows(
    key: dict, cells: np.ndarray, places: np.ndarray, peaks: np.ndarray
) -> list[dict]:
    """Serialize a group's counts as rows matching ``STATE_SCHEMA``."""
    part_ids, offsets = np.divmod(places, PEAKS_PER_PART)
    unique_part_ids, part_starts = np.unique(part_ids, return_index=True)
    parts = [
        (TOTALS_PART - 1 - key["node"], np.arange(len(cells)), cells),
        (TOTALS_PART, np.arange(1), peaks.sum(axis=0)),
        *zip(
            unique_part_ids.tolist(),
            np.split(offsets, part_starts[1:]),
            np.split(peaks, part_starts[1:]),
        ),
    ]
    return [
        key | {"part": part} | serialize_partial_counts(0, key["node"], *payload)
        for part, *payload in parts
    ]


def _initialize_counts(
    block: Block, size: int, priors: _Priors
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize cell and peak counts from random mixtures seeded by each cell's barcode."""
    seeds = (
        int.from_bytes(barcode.encode()) for barcode in block.names["cell"].to_pylist()
    )
    generators = (np.random.default_rng([priors.seed, size, seed]) for seed in seeds)
    draws = [generator.exponential(size=size) for generator in generators]
    return block.assign(np.float32(draws), np.ones((block.shape[1], size), np.float32))


def _update_counts(
    block: Block,
    cells: np.ndarray,
    peaks: np.ndarray,
    smoothed_totals: np.ndarray,
    priors: _Priors,
) -> tuple[np.ndarray, np.ndarray]:
    """Run an EM step from a block's cell counts, sample-wide peak counts and smoothed topic totals."""
    peak_weights = (peaks + np.float32(priors.peak)) / smoothed_totals.astype(
        np.float32
    )
    return block.assign(
        cells + np.float32(priors.cell / len(smoothed_totals)), peak_weights
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.round(counts / COUNT_STEP) * COUNT_STEP


def _counts_table(
    row: pa.Table, block: Block, cells: np.ndarray, peaks: np.ndarray
) -> pa.Table:
    columns = {
        "axis": pa.array(["cell", "peak"]).take(np.repeat([0, 1], block.shape)),
        "item": pa.concat_arrays(block.names.values()),
        "n_open": np.concatenate([np.bincount(block.cells), np.bincount(block.peaks)]),
        "counts": to_lists(_quantize_counts(np.vstack([cells, peaks], dtype=float))),
    }
    return pa.table(repeat_key_columns(row, MODEL_KEYS, sum(block.shape)) | columns)


def _item_totals(counts: DataFrame, max_topics: int) -> DataFrame:
    """Sum the counts of each cell and peak across all blocks."""
    return counts.groupBy(*MODEL_ITEM_KEYS).agg(
        expr("sum(n_open) AS n_open"), array_sum("counts", max_topics).alias("counts")
    )


def _topic_totals(item_totals: DataFrame, max_topics: int) -> DataFrame:
    """Return each model's number of peaks and its per-topic count ``totals``."""
    peaks = item_totals.where("axis = 'peak'").groupBy(*MODEL_KEYS)
    return peaks.agg(
        expr("count(*) AS n_peaks"), array_sum("counts", max_topics).alias("totals")
    )


def _weights(
    item_totals: DataFrame, max_topics: int, settings: TopicSettings
) -> DataFrame:
    cell_prior = double_literal(settings.cell_prior)
    peak_prior = double_literal(settings.peak_prior)
    fraction_expr = f"(n + {peak_prior}) / (total + {peak_prior} * n_peaks)"
    peak_weights_expr = f"zip_with(counts, totals, (n, total) -> {fraction_expr})"
    cell_weights_expr = (
        f"aggregate(counts, {cell_prior}, (mass, n) -> mass + n, "
        f"mass -> transform(counts, n -> (n + {cell_prior} / n_topics) / mass))"
    )
    return item_totals.join(
        _topic_totals(item_totals, max_topics), MODEL_KEYS
    ).selectExpr(
        *MODEL_ITEM_KEYS,
        "n_open",
        f"if(axis = 'peak', {peak_weights_expr}, {cell_weights_expr}) AS weights",
    )
