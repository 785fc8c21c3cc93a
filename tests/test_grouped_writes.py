"""Test that partitioned writes skip the shuffle when rows are already grouped by sample."""

import pytest

from regweave.plans import inference
from regweave.plans.products import matrices
from regweave.plans.run import Run
from regweave.sources.store import Store
from tests.support import data_folder, collect_sorted


@pytest.fixture
def reshuffled(monkeypatch):
    """Record the names of tables that are shuffled for a partitioned write."""
    table_names, original_write = set(), Store.write

    def spy_write(store, name, *args, **kwargs):
        if kwargs.get("partition_by") and not kwargs.get("grouped"):
            table_names.add(name)
        return original_write(store, name, *args, **kwargs)

    monkeypatch.setattr(Store, "write", spy_write)
    return table_names


def test_grouped_write_preserves_input_partitioning(spark, tmp_path):
    df = spark.range(0, 40, 1, 4).selectExpr("id DIV 20 AS sample_id", "id")
    output_table = Store(spark, tmp_path).write(
        "ids", df, partition_by=["sample_id"], grouped=True
    )
    assert len(output_table.read().inputFiles()) == 4
    assert sorted(collect_sorted(output_table.read())) == sorted(collect_sorted(df))


def test_matrices_are_partitioned_by_sample_without_a_shuffle(
    spark, tmp_path, reshuffled
):
    run = Run(spark, data_folder("sf0.001"), str(tmp_path)).split_all_by_sample()
    for matrix_df in run.together(
        matrices.paired_expression, matrices.paired_accessibility
    ):
        assert all("/sample_id=" in path for path in matrix_df.inputFiles())
    assert reshuffled == {"paired_cells"}


def test_activities_are_written_without_a_shuffle(
    spark, odd_data, odd_output, reshuffled
):
    activities_df = inference.regulon_activity_genes(
        spark, odd_data, output_dir=odd_output
    )
    assert activities_df.inputFiles() and not reshuffled


def test_result_bundles_are_written_without_shuffling_entries(
    spark, odd_data, tmp_path, reshuffled
):
    manifest_df = inference.result_bundle(spark, odd_data, output_dir=str(tmp_path))
    assert manifest_df.where("n_cells > 0").count() and not reshuffled
