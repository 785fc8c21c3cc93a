"""Test that region set contrasts shuffle scores as arrays and are independent of partitioning."""

import numpy as np
import pytest

from regweave.execution import materialize
from regweave.operators import contrast
from regweave.operators.databases import ScoreDatabase
from regweave.operators.ordering import GROUP_LIMIT_SETTING
from tests.support import collect_sorted
from tests.test_bundles import shuffled_columns

# Set name -> (foreground region indices, background region indices).
REGION_SETS = {
    "a": ([0, 1, 2], [3, 4, 5, 6]),
    "b": ([3, 4], [0, 1, 2, 7]),
    "lone": ([5], []),
}
SCORES = {"m": [3, 0, 1, 1, 0, -2, 0, 5], "n": [0, 0, 0, 2, 2, 0, 1, 0]}


@pytest.fixture(params=[1000, 8], ids=["by folder", "by set"])
def contrasted(spark, request, monkeypatch):
    member_rows = [
        ("f", name, f"r{n}", is_fg)
        for name, groups in REGION_SETS.items()
        for is_fg, indices in zip((True, False), groups)
        for n in indices
    ]
    schema = "folder string, file_name string, target string, is_fg boolean"
    score_rows = [
        (motif, f"r{n}", float(x))
        for motif, scores in SCORES.items()
        for n, x in enumerate(scores)
        if x
    ]
    scores_df = spark.createDataFrame(
        score_rows, "feature string, target string, score float"
    )
    monkeypatch.setattr(contrast, "ROWS_PER_SORT", 5)
    spark.conf.set(GROUP_LIMIT_SETTING, str(request.param))
    yield spark.createDataFrame(member_rows, schema), ScoreDatabase.spanned_by(
        materialize(scores_df)
    )
    spark.conf.unset(GROUP_LIMIT_SETTING)


def assert_means(contrasts_df):
    assert collect_sorted(
        contrasts_df, "file_name", "feature", "mean_fg", "mean_bg"
    ) == [
        (
            name,
            motif,
            *(np.take(scores, indices).mean() for indices in REGION_SETS[name]),
        )
        for name in "ab"
        for motif, scores in SCORES.items()
    ]


def test_rank_sums_avoid_shuffling_one_row_per_set_and_score(contrasted, capsys):
    rank_sums_df = contrast.run_rank_sum_tests(*contrasted)
    shuffles = shuffled_columns(rank_sums_df, capsys)
    assert not any(
        {"file_name", "score"} <= columns and "uses" not in columns
        for columns in shuffles
    )
    assert any({"uses", "score"} <= columns for columns in shuffles)
    assert_means(rank_sums_df)


@pytest.mark.parametrize("sparse", [False, True])
def test_fold_changes_are_aggregated_within_folder_partitions(
    contrasted, capsys, sparse
):
    fold_changes_df = contrast.compute_fold_changes(*contrasted, sparse=sparse)
    assert any(
        {"uses", "score"} <= columns
        for columns in shuffled_columns(fold_changes_df, capsys)
    )
    assert_means(fold_changes_df)
