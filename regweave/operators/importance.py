"""Feature importance of each predictor for a target gene, from boosted or bagged regression trees.

There is one model per sample and gene, trained on all of the sample's cells. That is far too many
to fit individually with Spark ML, so a batch of genes is trained together (see ``trees``).

The predictors of each cell block are first encoded as one-byte bin codes, once for all genes.
A single-block sample needs no synchronization and trains all tree levels in one pass. Larger
samples therefore get smaller gene batches first, as batches are independent. Only samples that
are still too large are split into blocks and trained iteratively (see ``tree_rounds``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from regweave.execution import (
    apply_to_cogroups,
    materialize,
    coalesce_if_small,
    register_pickle_by_value,
)
from regweave.figures import get_known_row_count
from regweave.operators.arrays import (
    to_single_row_list,
    get_label_indices,
    repeat_key_columns,
    filter_equal,
    sorted_labels,
)
from regweave.operators.bundles import apply_cogrouped
from regweave.operators.dense_blocks import LINK_KEYS, TASK_KEYS, build_pair_mask
from regweave.operators.joins import Layout, with_sums
from regweave.operators.matrices import FEATURE_KEYS, CellMatrix
from regweave.operators.ordering import (
    repartition_if_groups_fit,
    with_running_aggregates,
    with_group_aggregates,
)
from regweave.operators.rounds import from_bytes, to_bytes
from regweave.operators.tree_rounds import LANE_KEYS, grow_in_rounds
from regweave.operators.trees import BinnedPredictors, Ensemble, TreeParams, fit
from regweave.settings import BoostingSettings, ForestSettings

register_pickle_by_value(__name__)

# Maximum genes per batch. Fitting genes together is only cheap if they share all predictors.
GENES_WITH_SHARED_PREDICTORS = 128
GENES_WITH_OWN_PREDICTORS = 8
BATCHES_PER_LANE = 4

# To stay within this limit, reduce the genes per batch first, and only then split cells into blocks.
VALUES_PER_BATCH = 2 << 20
MIN_GENES = 8

# Blocks are sized so that one gene's predictors stay within these bin code and stored entry limits.
CODES_PER_BLOCK = 32 << 20
ENTRIES_PER_BLOCK = 4 << 20

# Predictors are encoded in slices; this many slices add up to one task's capacity.
SLICES_PER_LOAD = 4
SLICE_KEYS = ["sample_id", "block", "slice"]
CODES_SCHEMA = (
    "sample_id bigint, block int, feature string, n_cuts bigint, codes binary"
)

# Cell counts vary widely between batches, so schedule several per core to balance the load.
WAVES = 4

# A panel is the predictor set of one batch, or of all batches if they share predictors.
PANEL_KEYS = ["sample_id", "block", "panel"]
INITIAL_MODEL_SCHEMA = (
    "sample_id bigint, block int, batch int, n_blocks int, predictors array<string>, "
    "targets array<string>, ensemble binary, y binary"
)
ENCODED_BLOCK_SCHEMA = (
    "sample_id bigint, block int, panel int, n_blocks int, n_batches int, "
    "predictors array<string>, outline binary, packed binary"
)

# Row types for the ``role`` column. Cells are identified by ``lot``, a hash of the barcode.
ENTRY, CUT, MEAN, DEVIATION, CANDIDATE_LINK = range(5)
BARCODE_HASH = "xxhash64(barcode) AS lot"

Planner = Callable[[DataFrame], DataFrame]


def with_importance(
    links: DataFrame,
    predictors: CellMatrix,
    targets: CellMatrix,
    settings: BoostingSettings | ForestSettings,
    seed: int,
    all_linked: bool = False,
) -> DataFrame:
    """Add each link's ``importance``: its share of the error reduction in its target's model.

    The type of ``settings`` selects the algorithm. Set ``all_linked`` if the distinct ``links``
    pair every predictor with every target but itself, which avoids sending them to the tasks.
    """
    hyperparams = {
        name: getattr(settings, name)
        for name in TreeParams._fields
        if hasattr(settings, name)
    }
    growth = TreeParams(**hyperparams, seed=seed)
    candidate_links = (
        None if all_linked else coalesce_if_small(links).select(*LINK_KEYS)
    )
    layout = _plan_layout(
        predictors, targets, candidate_links, settings.cells_per_block
    )

    def add_layout(rows: DataFrame) -> DataFrame:
        return layout.add_to(rows, struct(*rows.columns))

    def repartition_by_sample(rows: DataFrame) -> DataFrame:
        n_links = get_known_row_count(links)
        return (
            rows
            if n_links is None
            else repartition_if_groups_fit(rows, ["sample_id"], 2 * n_links)
        )

    encoded = _encode_blocks(
        predictors, candidate_links, add_layout, settings.splits_per_predictor
    )
    is_multi_block = layout.most("n_blocks") > 1
    encoded = materialize(encoded) if is_multi_block else encoded
    batch_expr = "explode(sequence(0, n_batches - 1))" if all_linked else "panel"
    payload_expr = "if(n_blocks = 1, packed, outline) AS packed"
    panels = encoded.selectExpr(
        "sample_id", "block", f"{batch_expr} AS batch", "predictors", payload_expr
    )
    target_rows = _build_target_rows(targets, candidate_links, add_layout)
    init_model = partial(_start, growth, all_linked)
    models = apply_to_cogroups(
        target_rows, panels, TASK_KEYS, init_model, INITIAL_MODEL_SCHEMA, WAVES
    )
    if is_multi_block:
        models = _finished(materialize(models), encoded, growth, all_linked)
    schema = "sample_id bigint, predictor string, target string, share double"
    scored_links = with_sums(
        links,
        models.mapInArrow(_compute_importances, schema),
        LINK_KEYS,
        "share",
        repartition_by_sample,
    )
    return scored_links.selectExpr(*links.columns, "round(share, 12) AS importance")


def compute_split_candidates(matrix: CellMatrix, max_bins: int) -> DataFrame:
    """Return each feature's candidate split thresholds in the ``value`` column.

    A split separates cells above the threshold from the rest. Zeros are separated from both
    negative and positive values. Nonzero values are divided into ``max_bins`` quantile bins over
    the whole sample, or one bin per distinct value if there are at most ``max_bins`` of them.
    """
    max_group_size = matrix.most_stored
    levels = with_group_aggregates(
        matrix.levels,
        FEATURE_KEYS,
        max_group_size,
        n_levels="count(*)",
        n="sum(tied)",
        last_negative="max(if(value < 0, value, NULL))",
    )
    cumulative = with_running_aggregates(
        levels, FEATURE_KEYS, ["value"], max_group_size, below=("sum", "tied")
    )
    at_quantile = f"(below + tied) * {max_bins} DIV n > below * {max_bins} DIV n"
    is_threshold = f"value = last_negative OR below + tied < n AND (n_levels <= {max_bins} OR {at_quantile})"
    thresholds_expr = f"array_compact(array(if({is_threshold}, value, NULL), if(below = 0, 0D, NULL)))"
    return cumulative.selectExpr(*FEATURE_KEYS, f"explode({thresholds_expr}) AS value")


def _plan_layout(
    predictors: CellMatrix,
    targets: CellMatrix,
    links: DataFrame | None,
    cells_per_block: int | None,
) -> Layout:
    """Compute ``n_blocks``, ``n_batches`` and ``n_slices`` for each sample.

    Without ``links``, genes share all predictors. ``load`` is the fraction of a task's capacity
    that one gene's predictors need over all cells; ``full_load`` is the same for all predictors.
    """
    if links is None:
        predictor_sets = predictors.features.groupBy("sample_id")
    else:
        predictor_sets = links.withColumnRenamed("predictor", "feature").join(
            predictors.features, FEATURE_KEYS
        )
        predictor_sets = predictor_sets.groupBy("sample_id", "target")
    load_expr = f"greatest(sum(n_cells) / {CODES_PER_BLOCK}, sum(n_stored) / {ENTRIES_PER_BLOCK})"
    combined = targets.features.unionByName(
        predictor_sets.agg(expr(load_expr).alias("load")), True
    )
    full_loads = predictors.features.groupBy("sample_id").agg(
        expr(load_expr).alias("full_load")
    )
    sample_stats = (
        combined.unionByName(full_loads, True)
        .groupBy("sample_id")
        .agg(
            expr("max(n_cells) AS n_cells"),
            expr("count(n_cells) AS n_genes"),
            expr("max(load) AS load"),
            expr("max(full_load) AS full_load"),
        )
    )
    max_cells = cells_per_block or VALUES_PER_BATCH // MIN_GENES
    n_blocks_expr = f"int(ceil(greatest(n_cells / {max_cells}, load))) AS n_blocks"
    gene_limits = f"{GENES_WITH_OWN_PREDICTORS}, n_blocks / load"
    gene_limits = GENES_WITH_SHARED_PREDICTORS if links is None else gene_limits
    batch_size_expr = f"greatest(1, floor(least({gene_limits}, n_blocks / n_cells * {VALUES_PER_BATCH})))"
    plan = sample_stats.where("n_genes > 0").selectExpr("*", n_blocks_expr)
    n_batches_expr = f"int(ceil(n_genes / {batch_size_expr})) AS n_batches"
    n_slices_expr = (
        f"int(greatest(1, ceil({SLICES_PER_LOAD} * full_load / n_blocks))) AS n_slices"
    )
    return Layout(
        plan.selectExpr("sample_id", "n_blocks", n_batches_expr, n_slices_expr),
        ["sample_id"],
    )


def _batch_id_expr(gene: str) -> str:
    return f"int(pmod(xxhash64({gene}), n_batches))"


def _union_by_role(dfs_by_role: Mapping[int, DataFrame]) -> DataFrame:
    tagged = (
        df.selectExpr("*", f"{role}Y AS role") for role, df in dfs_by_role.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Assign rows to blocks by cell hash (``lot``); replicate rows without one to every block."""
    blocks_expr = (
        "if(lot IS NULL, sequence(0, n_blocks - 1), array(int(pmod(lot, n_blocks))))"
    )
    return rows.selectExpr("*", f"explode({blocks_expr}) AS block")


def _encode_blocks(
    matrix: CellMatrix, links: DataFrame | None, add_layout: Planner, max_bins: int
) -> DataFrame:
    """Return the splittable ``predictors`` and their ``packed`` bin codes per block and panel."""
    # Add a null-hash row per sample so that even empty blocks get a cell list (``roster``).
    cells = matrix.cells.selectExpr("sample_id", BARCODE_HASH)
    cells = add_layout(cells.unionByName(cells.select("sample_id").distinct(), True))
    block_cells = _assign_blocks(cells).groupBy(
        "sample_id", "block", "n_blocks", "n_batches", "n_slices"
    )
    block_cells = block_cells.agg(collect_list("lot").alias("roster"))
    entries = matrix.entries.selectExpr(*FEATURE_KEYS, BARCODE_HASH, "value")
    inputs = _assign_blocks(
        add_layout(
            _union_by_role(
                {ENTRY: entries, CUT: compute_split_candidates(matrix, max_bins)}
            )
        )
    )
    slice_expr = "int(pmod(xxhash64(feature), n_slices)) AS slice"
    inputs = inputs.selectExpr(*entries.columns, "role", "block", slice_expr)
    slices = block_cells.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
    codes = apply_cogrouped(inputs, slices, SLICE_KEYS, _encode_slice, CODES_SCHEMA)
    if links is None:
        codes = codes.selectExpr("*", "0 AS panel")
        panels_expr = "array(0)"
    else:
        batch_predictors = add_layout(links).selectExpr(
            "sample_id", "predictor", _batch_id_expr("target")
        )
        codes = codes.join(
            batch_predictors.toDF(*FEATURE_KEYS, "panel").distinct(), FEATURE_KEYS
        )
        panels_expr = "sequence(0, n_batches - 1)"
    block_panels = block_cells.selectExpr("*", f"explode({panels_expr}) AS panel")
    return apply_to_cogroups(
        block_panels, codes, PANEL_KEYS, _build_panel, ENCODED_BLOCK_SCHEMA
    )


def _encode_slice(rows: pa.Table, block: pa.Table) -> pa.Table:
    """Return one row per predictor in the slice, with its bin ``codes`` ordered by cell hash."""
    splits = filter_equal(rows, "role", CUT).sort_by(
        [("feature", "ascending"), ("value", "ascending")]
    )
    feature_names = sorted_labels(splits["feature"])
    entries = filter_equal(rows, "role", ENTRY)
    cell_hashes = np.sort(pc.list_flatten(block["roster"]).to_numpy())
    n_cuts = np.bincount(get_label_indices(splits["feature"], feature_names))
    thresholds = np.full((len(feature_names), n_cuts.max(initial=0)), np.inf)
    thresholds[np.arange(thresholds.shape[1]) < n_cuts[:, None]] = splits[
        "value"
    ].to_numpy()
    codes = np.repeat(
        (thresholds < 0).sum(axis=1, dtype=np.uint8)[:, None], len(cell_hashes), axis=1
    )
    feature_idx = get_label_indices(entries["feature"], feature_names)
    values = entries["value"].to_numpy()
    cell_idx = np.searchsorted(cell_hashes, entries["lot"].to_numpy())
    codes[feature_idx, cell_idx] = sum(
        values > threshold[feature_idx] for threshold in thresholds.T
    )
    packed = pa.array([feature_codes.tobytes() for feature_codes in codes], pa.binary())
    columns = {"feature": feature_names, "n_cuts": n_cuts, "codes": packed}
    return pa.table(
        repeat_key_columns(block, ["sample_id", "block"], len(feature_names)) | columns
    )


def _build_panel(block: pa.Table, predictors: pa.Table) -> pa.Table:
    predictors = predictors.sort_by("feature")
    cell_hashes = np.sort(pc.list_flatten(block["roster"]).to_numpy())
    n_cuts = predictors["n_cuts"].to_numpy()
    code_bytes = b"".join(predictors["codes"].to_pylist())
    codes = np.frombuffer(code_bytes, np.uint8).reshape(
        len(predictors), len(cell_hashes)
    )
    columns = {
        "predictors": to_single_row_list(predictors["feature"].combine_chunks()),
        "outline": [to_bytes(lots=cell_hashes, n_cuts=n_cuts)],
        "packed": [to_bytes(lots=cell_hashes, n_cuts=n_cuts, codes=codes)],
    }
    return pa.table(
        repeat_key_columns(block, [*PANEL_KEYS, "n_blocks", "n_batches"], 1) | columns
    )


def _build_target_rows(
    targets: CellMatrix, links: DataFrame | None, add_layout: Planner
) -> DataFrame:
    """Build each task's target gene rows: entries, means, standard deviations and any links.

    The statistics are rounded because their low-order bits vary between runs.
    """
    nonconstant = targets.features.where("spread IS NOT NULL")
    stat_template = "double(format_string('%.7e', {} / n_cells)) AS value"
    dfs_by_role = {
        ENTRY: targets.entries.selectExpr(*FEATURE_KEYS, BARCODE_HASH, "value"),
        MEAN: nonconstant.selectExpr(*FEATURE_KEYS, stat_template.format("total")),
        DEVIATION: nonconstant.selectExpr(
            *FEATURE_KEYS, stat_template.format("spread")
        ),
    }
    if links is not None:
        dfs_by_role[CANDIDATE_LINK] = links.withColumnRenamed("target", "feature")
    block_rows = _assign_blocks(add_layout(_union_by_role(dfs_by_role)))
    return block_rows.selectExpr(
        "* EXCEPT (n_batches, n_slices)", f"{_batch_id_expr('feature')} AS batch"
    )


def _start(
    growth: TreeParams, all_linked: bool, rows: pa.Table, panel: pa.Table
) -> pa.Table:
    """Fit a single-block batch; otherwise return this block's ``y`` and, in block 0, an unfitted model."""
    encoded = from_bytes(panel["packed"][0])
    predictors = panel["predictors"][0].values
    means, stddevs = (
        filter_equal(rows, "role", role).sort_by("feature")
        for role in (MEAN, DEVIATION)
    )
    genes = sorted_labels(means["feature"])
    if all_linked:
        link_mask = ~build_pair_mask(predictors, predictors, predictors, genes)
    else:
        pairs = filter_equal(rows, "role", CANDIDATE_LINK)
        link_mask = build_pair_mask(
            pairs["predictor"], predictors, pairs["feature"], genes
        )
    packed = {"ensemble": None, "y": None}
    n_models = int(link_mask.any())
    if n_models:
        # Entries of constant genes go to an extra last row, which is then dropped.
        entries = filter_equal(rows, "role", ENTRY)
        y = np.zeros((len(genes) + 1, len(encoded["lots"])))
        cell_idx = np.searchsorted(encoded["lots"], entries["lot"].to_numpy())
        y[get_label_indices(entries["feature"], genes), cell_idx] = entries[
            "value"
        ].to_numpy()
        y = np.float32(
            (y[:-1].T - means["value"].to_numpy()) / stddevs["value"].to_numpy()
        ).T
        ensemble = Ensemble.unfitted(
            BinnedPredictors.owners_of(encoded["n_cuts"]), link_mask, growth
        )
        if "codes" in encoded:
            fit(
                ensemble,
                BinnedPredictors(encoded["codes"], encoded["n_cuts"]),
                y,
                encoded["lots"],
                growth,
            )
        else:
            packed["y"] = to_bytes(y=y)
        if rows["block"][0].as_py() == 0:
            packed["ensemble"] = to_bytes(**ensemble._asdict())
    row = {
        "predictors": to_single_row_list(predictors),
        "targets": to_single_row_list(genes),
    }
    row |= {name: pa.array([value], pa.binary()) for name, value in packed.items()}
    key_columns = repeat_key_columns(rows, [*TASK_KEYS, "n_blocks"], n_models)
    return pa.table(
        key_columns | {name: column[:n_models] for name, column in row.items()}
    )


def _finished(
    initial_models: DataFrame, encoded: DataFrame, growth: TreeParams, all_linked: bool
) -> DataFrame:
    """Train the multi-block models and union them with the already fitted single-block models."""
    batches_per_lane = BATCHES_PER_LANE if all_linked else 1
    multi_block = initial_models.where("n_blocks > 1").selectExpr(
        "*", f"int(batch DIV {batches_per_lane}) AS lane"
    )
    lane_expr = (
        f"explode(sequence(0, int((n_batches - 1) DIV {batches_per_lane})))"
        if all_linked
        else "panel"
    )
    codes = encoded.where("n_blocks > 1").selectExpr(
        "sample_id", "block", f"{lane_expr} lane", "packed"
    )
    blocks = multi_block.selectExpr(*LANE_KEYS, "batch", "y AS packed").unionByName(
        codes, True
    )
    fitted_models = grow_in_rounds(
        multi_block.where("block = 0").drop("y"), blocks, growth
    )
    return (
        initial_models.where("n_blocks = 1")
        .drop("y")
        .unionByName(fitted_models.drop("lane"))
    )


def _compute_importances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for model in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        reductions = Ensemble(**from_bytes(model["ensemble"][0])).reductions
        predictor_idx, target_idx = np.nonzero(reductions)
        columns = {
            "predictor": model["predictors"][0].values.take(predictor_idx),
            "target": model["targets"][0].values.take(target_idx),
            "share": reductions[predictor_idx, target_idx]
            / reductions.sum(axis=0)[target_idx],
        }
        yield pa.record_batch(
            repeat_key_columns(model, ["sample_id"], len(target_idx)) | columns
        )
