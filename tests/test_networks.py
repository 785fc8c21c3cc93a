"""Tests for end-to-end jobs: invariants, failure handling, resuming and settings changes."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from regweave import PERMISSIVE
from regweave.errors import MissingInputError
from regweave.plans import inference, networks, sql
from regweave.plans.products.matrices import (
    accessibility,
    paired_cells,
    paired_expression,
)
from regweave.plans.run import Run
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    collect_sorted,
    run_sql,
    write_tables,
)

FEW_TOPICS = PERMISSIVE.updated(topics={"selected": 5, "sizes": (2, 5)})


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, sql.build_statement(name)).to_pandas()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("network")


@pytest.fixture(scope="module")
def network(spark, odd_data, output):
    return networks.sample_to_network(
        spark, odd_data, output_dir=output, settings=FEW_TOPICS
    )


def test_sample_network_is_independent_of_other_samples(
    spark, network, odd_data, tmp_path
):
    sample_id = (
        network.groupBy("sample_id").count().orderBy("count").tail(1)[0].sample_id
    )
    shutil.copytree(
        odd_data, tmp_path / "data", ignore=shutil.ignore_patterns("cell_annotations*")
    )
    for table in ("atac_counts.parquet", "rna_counts.parquet"):
        counts = pq.read_table(
            Path(odd_data) / table, filters=pc.field("sample_id") == sample_id
        )
        pq.write_table(counts, tmp_path / "data" / table)
    sample_network = networks.sample_to_network(
        spark, tmp_path / "data", settings=FEW_TOPICS
    )
    assert collect_sorted(sample_network) == collect_sorted(
        network.where(f"sample_id = {sample_id}")
    )


def test_sample_is_rebuilt_only_when_its_data_or_shared_inputs_change(spark, tmp_path):
    def build_accessibility(counts, blacklist=()):
        records = [("blacklist", "", "b.bed", "c", *span, None) for span in blacklist]
        data_dir = write_tables(
            tmp_path / "data", atac_counts=counts, bed_records=records
        )
        run = Run(spark, data_dir, tmp_path / "out").split_all_by_sample()
        rows = collect_sorted(accessibility(run), "sample_id", "fragments")
        return rows, sorted(run.built_samples)

    row1, row2, row3 = (
        (n, f"c:{n}0-{n}5", "a", "1", BASE_TIMESTAMP) for n in (1, 2, 3)
    )
    assert build_accessibility([row1, row2]) == ([(1, 1), (2, 1)], [1, 2])
    assert build_accessibility([row2, row1]) == ([(1, 1), (2, 1)], [])
    # Simulate partial output from an interrupted write.
    spark.range(1).write.parquet(
        str(tmp_path / "out/accessibility/v000009-0/sample_id=3")
    )
    assert build_accessibility([row1, (*row2[:3], "0", BASE_TIMESTAMP), row3]) == (
        [(1, 1), (3, 1)],
        [2, 3],
    )
    assert build_accessibility([row1, row3], blacklist=[(30, 31)]) == ([(1, 1)], [1, 3])


def test_required_step_cannot_be_disabled(spark, odd_data, tmp_path):
    assert networks.sample_to_network(
        spark, odd_data, ["expression"], output_dir=tmp_path
    ).isEmpty()
    with pytest.raises(MissingInputError, match="accessibility is needed"):
        networks.sample_to_network(spark, odd_data, ["pairing"], output_dir=tmp_path)


def test_output_built_from_stale_dependency_is_not_reused(spark, odd_data, tmp_path):
    def run_and_get_version(disabled_steps, seed):
        settings = PERMISSIVE.updated(seed=seed)
        run = Run(spark, odd_data, tmp_path, settings).switch_off(*disabled_steps)
        paired_expression(run)
        return run.store.latest("paired_expression").number

    runs = [([], 1), ([paired_cells], 2), ([], 2), ([], 2)]
    assert [run_and_get_version(*run) for run in runs] == [1, 2, 3, 3]


def test_fails_fast_and_lists_missing_inputs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", rna_counts=[], atac_counts=[], bed_records=[]
    )
    with pytest.raises(
        MissingInputError, match="gene_annotations, motif_annotations, motif_scores"
    ):
        networks.sample_to_network(spark, data_dir, output_dir=tmp_path / "output")
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    "job, correlations",
    [
        ("tf_to_gene", "tf_gene_correlation"),
        ("region_to_gene", "region_gene_correlation"),
    ],
)
def test_importances_are_normalized_over_correlated_links(
    spark, odd_data, odd_output, job, correlations
):
    result = getattr(inference, job)(spark, odd_data, output_dir=odd_output)
    expected = run_sql(odd_data, sql.build_statement(correlations)).drop_columns(
        "n_cells"
    )
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)
    assert result.where("importance < 0 OR rho IS NULL AND importance != 0").isEmpty()
    totals = result.toPandas().groupby(["sample_id", "gene"])["importance"].sum()
    assert set(totals.round(9)) == {0, 1}
