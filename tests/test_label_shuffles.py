"""Test that topics derived from cell groups avoid redundant shuffles of the peak-topic table."""

import pytest

from regweave.execution import materialize
from regweave.operators.topics import labels
from tests.support import collect_sorted
from tests.test_bundles import shuffled_columns


@pytest.fixture
def entries(spark):
    rows = [(1, "a", "p"), (1, "a", "q"), (1, "b", "q"), (1, "unlabelled", "r")]
    return materialize(
        spark.createDataFrame(rows, "sample_id long, barcode string, peak string")
    )


@pytest.fixture
def peak_weights(entries):
    groups_df = entries.where("peak = 'q'").selectExpr(
        "sample_id", "barcode", "barcode AS cell_group"
    )
    return labels.compute_peak_weights(entries, groups_df, 1.0)


def test_distinct_peaks_are_computed_once(peak_weights, capsys):
    assert {"sample_id", "peak"} not in shuffled_columns(peak_weights, capsys)
    weights = [
        row[-1] for row in collect_sorted(peak_weights, "topic", "item", "weight")
    ]
    assert weights == pytest.approx([2 / 5, 2 / 5, 1 / 5, 1 / 4, 2 / 4, 1 / 4])


def test_peak_topic_proportions_use_one_shuffle(
    entries, peak_weights, monkeypatch, capsys
):
    captured_dfs = []
    peak_weights_df = materialize(peak_weights)
    monkeypatch.setattr(
        labels, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    cell_weights_df = labels.compute_cell_weights(entries, peak_weights_df, 2.0)
    assert len(shuffled_columns(captured_dfs[0], capsys)) == 1
    weights = [
        row[-1]
        for row in collect_sorted(
            cell_weights_df.where("item = 'b'"), "topic", "weight"
        )
    ]
    assert weights == pytest.approx([(4 / 9 + 1) / 3, (5 / 9 + 1) / 3])
