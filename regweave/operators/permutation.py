"""Permutation tests of module enrichment scores against random gene sets."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regweave.execution import apply_to_cogroups, register_pickle_by_value

register_pickle_by_value(__name__)

TF_KEYS = ["sample_id", "tf"]
PLACES_PER_STEP = 1 << 20
SCORE_DECIMALS = 9


def with_p_values(
    modules: DataFrame, rankings: DataFrame, n_permutations: int, seed: int
) -> DataFrame:
    """Add the empirical ``p_value`` of each module's ``es`` against random gene sets of equal size.

    A task processes one TF's gene ranking in one sample. Its equal-sized modules share random sets.
    """

    def run_permutation_test(tf_modules: pa.Table, genes: pa.Table) -> pa.Table:
        importances = genes.sort_by("place")["strength"].to_numpy()
        sizes = tf_modules["n_genes"].to_numpy()
        exceedances = np.ones(len(tf_modules))
        thresholds = tf_modules["es"].to_numpy() - 0.5 * 10.0**-SCORE_DECIMALS
        group_key = f"{genes['sample_id'][0]}|{genes['tf'][0]}"
        rng = np.random.default_rng([seed, zlib.crc32(group_key.encode())])
        batch_size = max(1, PLACES_PER_STEP // len(importances))
        for batch_start in range(
            0, n_permutations if len(tf_modules) else 0, batch_size
        ):
            ranks = np.tile(
                np.arange(len(importances), dtype=np.int32),
                (min(batch_size, n_permutations - batch_start), 1),
            )
            rng.permuted(ranks, axis=1, out=ranks)
            for size in np.unique(sizes):
                null_scores = compute_enrichment_scores(
                    importances, np.sort(ranks[:, :size], axis=1)
                )
                exceedances[sizes == size] += (
                    null_scores >= thresholds[sizes == size, None]
                ).sum(axis=1)
        return tf_modules.append_column(
            "p_value", pa.array(exceedances / (n_permutations + 1))
        )

    genes = rankings.select(*TF_KEYS, "place", "strength")
    schema = f"{modules.schema.toNullable().toDDL()}, p_value double"
    return apply_to_cogroups(modules, genes, TF_KEYS, run_permutation_test, schema)


def compute_enrichment_scores(
    importances: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Score each gene set, given as a row of ascending 0-based ``places`` in ``importances``."""
    n_sets, set_size = places.shape
    weights = importances[places]
    cumulative_weights = weights.cumsum(axis=1)
    total_weight = np.where(
        cumulative_weights[:, -1:] > 0, cumulative_weights[:, -1:], np.inf
    )
    miss_penalty = (places - np.arange(set_size)) / max(len(importances) - set_size, 1)
    running_scores = np.stack(
        [
            (cumulative_weights - weights) / total_weight - miss_penalty,
            cumulative_weights / total_weight - miss_penalty,
        ],
        axis=2,
    )
    running_scores = running_scores.reshape(n_sets, -1).round(SCORE_DECIMALS)
    max_deviations = running_scores[
        np.arange(n_sets), np.abs(running_scores).argmax(axis=1)
    ]
    return np.where(cumulative_weights[:, -1] > 0, max_deviations, 0.0)
