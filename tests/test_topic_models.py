from dataclasses import replace

import numpy as np
import pytest

from regweave.execution import materialize
from regweave.operators import rounds
from regweave.operators.topics import blocks, model, thresholds
from regweave.plans import sql
from regweave.settings import TopicSettings
from tests.support import collect_sorted

ENTRIES_SCHEMA = "sample_id bigint, barcode string, peak string"
SETTINGS = TopicSettings(cell_prior=3.0, iterations=90)
N_CELLS = 240


def make_synthetic_entries(n_peaks, seed=0):
    """Simulate three cell types, with about 25 open peaks per cell, 90% in its type's peak set."""
    is_marker = np.arange(N_CELLS)[:, None] % 3 == np.arange(n_peaks) % 3
    return (
        np.random.default_rng(seed).random(is_marker.shape)
        < np.where(is_marker, 67.5, 3.75) / n_peaks
    )


def entries_of(matrix, sample=1):
    return [
        (sample, f"c{cell:04d}", f"p{peak:04d}") for cell, peak in np.argwhere(matrix)
    ]


def fit(spark, entries, topic_counts, settings):
    blocks_df = materialize(
        blocks.build_cell_blocks(
            spark.createDataFrame(entries, ENTRIES_SCHEMA), settings.entries_per_block
        )
    )
    return blocks_df, materialize(model.fit_models(blocks_df, topic_counts, settings))


def collect_weights(vectors_df, axis):
    """Return the indices parsed from item names and their weights for the given axis."""
    items, weights = zip(
        *collect_sorted(vectors_df.where(f"axis = '{axis}'"), "item", "weights")
    )
    return np.array([int(item[1:]) for item in items]), np.array(weights)


@pytest.mark.parametrize("n_peaks", [150, 1200], ids=["dense", "sparse"])
def test_synthetic_topics_are_recovered(spark, n_peaks):
    matrix = make_synthetic_entries(n_peaks)
    _, vectors_df = fit(spark, entries_of(matrix), [3], SETTINGS)
    (cells, mixtures), (peaks, topic_weights) = (
        collect_weights(vectors_df, axis) for axis in ("cell", "peak")
    )
    assert mixtures.min() > 0 and topic_weights.min() > 0
    np.testing.assert_allclose(mixtures.sum(axis=1), 1)
    np.testing.assert_allclose(topic_weights.sum(axis=0), 1)
    assert len(set(zip(cells % 3, mixtures.argmax(axis=1)))) == 3

    held_out = make_synthetic_entries(n_peaks, seed=1)[np.ix_(cells, peaks)]
    baseline_probs = matrix.sum(axis=0)[peaks] / matrix.sum()
    assert np.log(mixtures @ topic_weights.T / baseline_probs)[held_out].mean() > 0.5


def test_weights_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(model, "PEAKS_PER_PART", 100)
    entries = [
        *entries_of(make_synthetic_entries(150)),
        *entries_of(make_synthetic_entries(1200), sample=2),
    ]
    configs = (
        replace(SETTINGS, iterations=150, entries_per_block=n) for n in (100_000, 700)
    )
    single_block, multi_block = (
        collect_sorted(fit(spark, entries, [3, 5], config)[1]) for config in configs
    )
    assert [row[:-1] for row in single_block] == [row[:-1] for row in multi_block]
    actual, expected = (
        np.concatenate([row[-1] for row in rows])
        for rows in (multi_block, single_block)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-3)


@pytest.mark.parametrize("fan_in", [2, 64], ids=["tree", "flat"])
def test_all_reduce_returns_totals_only_for_indices_each_node_sent(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(rounds, "FAN_IN", fan_in)
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 99, (2, 7, 40, 3)) * (rng.random((2, 7, 40, 1)) < 0.3)

    def serialize_counts(values):
        indices_by_sender = {
            sender: np.flatnonzero(counts[sender][:, 0]) for sender in np.ndindex(2, 7)
        }
        return [
            (
                key,
                *rounds.serialize_partial_counts(
                    0, node, indices, values[key, node, indices]
                ).values(),
            )
            for (key, node), indices in indices_by_sender.items()
        ]

    partials_df = spark.createDataFrame(
        serialize_counts(counts), f"key int, {rounds.PARTIAL_COUNTS_SCHEMA}"
    ).coalesce(1)
    totals = np.broadcast_to(counts.sum(axis=1, keepdims=True), counts.shape)
    assert collect_sorted(
        rounds.all_reduce(partials_df, ["key"], 7, tasks=2)
    ) == serialize_counts(totals)


def test_task_count_depends_on_block_groups_not_session_parallelism(spark, monkeypatch):
    task_counts = []

    def record_task_count(fits, keys, tasks):
        task_counts.append(tasks)
        return rounds.held_in_place(fits, keys, tasks)

    monkeypatch.setattr(model, "held_in_place", record_task_count)
    entries = [(1, f"c{n}", peak) for n in range(100) for peak in ("a", "b")]
    fit(spark, entries, [2], replace(SETTINGS, iterations=1, entries_per_block=25))
    assert task_counts == [4]


def test_each_task_shuffles_counts_only_for_its_open_peaks(spark, monkeypatch):
    partials = []

    def spy_all_reduce(partials_df, *args):
        partials.extend(partials_df.where("part >= 0").collect())
        return rounds.all_reduce(partials_df, *args)

    monkeypatch.setattr(model, "all_reduce", spy_all_reduce)
    # Each cell has two unique peaks and one peak shared by all cells.
    entries = [
        (1, f"c{n}", peak) for n in range(100) for peak in (f"a{n}", f"b{n}", "all")
    ]
    fit(spark, entries, [5], replace(SETTINGS, iterations=1, entries_per_block=25))
    assert [row.node for row in sorted(partials)] == [0, 1, 2]
    assert sum(len(row.counts) for row in partials) == (200 + 3) * 5 * 4


@pytest.mark.parametrize("n_peaks, width", [(150, 1), (1200, 2)])
def test_block_encodes_entries_with_smallest_integer_type(spark, n_peaks, width):
    entries = entries_of(make_synthetic_entries(n_peaks))
    row = blocks.build_cell_blocks(
        spark.createDataFrame(entries, ENTRIES_SCHEMA), 100_000
    ).toArrow()
    assert len(row["peak_numbers"][0].as_buffer()) == width * len(entries)
    block = blocks.Block(row)
    names = block.names["cell"].take(block.cells), block.names["peak"].take(block.peaks)
    assert list(zip(*(column.to_pylist() for column in names))) == [
        entry[1:] for entry in entries
    ]


def test_model_is_independent_of_other_samples_and_row_order(spark):
    settings = replace(
        SETTINGS, entries_per_block=2500, blocks_per_task=2, iterations=4
    )
    sample_entries = entries_of(make_synthetic_entries(150))
    other_entries = [
        *entries_of(make_synthetic_entries(90, seed=3), sample=2),
        (3, "c0000", "p0000"),
    ]
    _, isolated_df = fit(spark, sample_entries, [4], settings)
    _, combined_df = fit(spark, other_entries + sample_entries[::-1], [2, 4], settings)
    assert collect_sorted(
        combined_df.where("sample_id = 1 AND n_topics = 4")
    ) == collect_sorted(isolated_df)


def test_otsu_ties_resolve_to_lowest_threshold(spark):
    symmetric_rows = [
        (1, 1, f"p{n}", weight) for n, weight in enumerate([0.0, 0.5, 1.0] * 1000)
    ]
    constant_rows = [(1, 2, "p0", 0.5), (1, 2, "p1", 0.5)]
    weights_df = spark.createDataFrame(
        symmetric_rows + constant_rows,
        "sample_id long, topic int, item string, weight double",
    )
    selected_df = (
        thresholds.select_items_by_otsu(weights_df, bins=3)
        .select("topic", "weight")
        .distinct()
    )
    assert collect_sorted(selected_df) == [(1, 0.5), (1, 1.0)]
