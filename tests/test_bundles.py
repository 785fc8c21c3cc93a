"""Test that shuffling dictionary-encoded bundles gives the same results as shuffling rows."""

import random
import re

import pytest

from regweave.execution import materialize
from regweave.operators import accessibility, bundles, differential, expression, pairing
from regweave.operators.joins import BROADCAST_LIMIT_SETTING
from regweave.operators.matrices import CELL_KEYS, PEAK_KEYS
from regweave.operators.topics.blocks import build_cell_blocks
from regweave.settings import DifferentialSettings
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def counts(spark):
    """Return unordered count rows with duplicates and with nulls in every column."""
    rng = random.Random(0)
    choices = (
        [1, 1, 1, 2, None],
        [*"abcdefg", "", None],
        [*"pqré", None],
        ["1", "2.5", "x", None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    schema = "sample_id long, barcode string, peak string, raw_value string"
    return spark.createDataFrame(rows, schema).coalesce(2).cache()


@pytest.fixture
def tiny_lots(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ENTRIES_PER_LOT", 20)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "200")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


def shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in exchange_inputs
    ]


def test_bucketing_preserves_entries_and_colocates_each_cell(counts, tiny_lots):
    bucketed_df = bundles.bucket_entries(counts)
    assert set(collect_sorted(bucketed_df, *counts.columns)) == set(
        collect_sorted(counts)
    )
    cells = collect_sorted(
        bucketed_df.select(*CELL_KEYS, bundles.BUCKET_COLUMN).distinct()
    )
    assert (
        len(cells)
        == len({cell[:2] for cell in cells})
        > len({cell[2] for cell in cells})
        > 3
    )


def test_counts_shuffle_is_dictionary_encoded(counts, capsys):
    (columns,) = shuffled_columns(accessibility.parse_counts(counts), capsys)
    assert "peak_codes" in columns


@pytest.mark.parametrize(
    "keys, how", [(CELL_KEYS, "left"), (CELL_KEYS, "left_semi"), (PEAK_KEYS, "inner")]
)
def test_bucketed_join_of_large_table_matches_plain_join(
    spark, counts, tiny_lots, keys, how
):
    names = "a", "a", "b", "p", "p", "é", "unknown", None
    rows = [
        (sample, name, [float(n)])
        for sample in (1, 3, None)
        for n, name in enumerate(names)
    ]
    lookup_df = spark.createDataFrame(
        rows, f"sample_id long, {keys[1]} string, more array<double>"
    )
    joined_df = bundles.join_entries(counts, lookup_df.coalesce(1), keys, "80", how)
    assert collect_sorted(joined_df) == collect_sorted(
        counts.join(lookup_df, keys, how)
    )


def test_expression_shuffle_is_dictionary_encoded(counts, capsys):
    select_exprs = (
        "ascii(peak) AS line_no",
        "peak AS gene",
        "try_cast(raw_value AS double) AS expr_value",
    )
    raw_df = counts.selectExpr(*CELL_KEYS, *select_exprs)
    renames_df = raw_df.selectExpr(
        "sample_id", "gene", "line_no", "gene AS unique_name"
    ).limit(0)
    matrix_df = expression.build_expression_matrix(raw_df, renames_df)
    assert all(
        "gene_codes" in columns for columns in shuffled_columns(matrix_df, capsys)
    )
    expected_df = (
        raw_df.drop("line_no").dropna(subset=["gene", "expr_value"]).distinct()
    )
    assert collect_sorted(matrix_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_bucketed_metacell_means_match_broadcast_results(
    spark, counts, tiny_lots, capsys
):
    entries_df = counts.dropna().selectExpr(
        *CELL_KEYS, "peak feature", "double(ascii(barcode)) value"
    )
    groups_df = entries_df.selectExpr(*CELL_KEYS, "'all' AS cell_group").distinct()
    means_df = pairing.build_metacells(entries_df, entries_df, groups_df, 3, 1)
    assert any(
        "feature_codes" in columns for columns in shuffled_columns(means_df, capsys)
    )
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert collect_sorted(means_df) == collect_sorted(
        pairing.build_metacells(entries_df, entries_df, groups_df, 3, 1)
    )


def test_bucketed_differential_tests_match_broadcast_results(
    spark, counts, tiny_lots, monkeypatch, capsys
):
    captured_dfs = []
    monkeypatch.setattr(
        differential,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    clean_df = (
        counts.dropna()
        .selectExpr(*CELL_KEYS, "peak", "ascii(barcode) + 1D fragments")
        .distinct()
    )
    groups_df = clean_df.selectExpr(
        *CELL_KEYS, "string(barcode < 'd') AS cell_group"
    ).distinct()
    rows = collect_sorted(
        differential.run_differential_tests(clean_df, groups_df, DifferentialSettings())
    )
    assert any(
        "peak_codes" in columns
        for df in captured_dfs
        for columns in shuffled_columns(df, capsys)
    )
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert rows and rows == collect_sorted(
        differential.run_differential_tests(clean_df, groups_df, DifferentialSettings())
    )


def test_cell_block_shuffle_is_dictionary_encoded(counts, capsys):
    blocks_df = build_cell_blocks(counts.dropna().drop("raw_value"), 1000, bound=300)
    (columns,) = shuffled_columns(blocks_df, capsys)
    assert "peak_codes" in columns


def test_python_udf_codes_are_compressed_and_can_exceed_16_bits(spark):
    entries_df = spark.range(0, 70_000, 1, 1).selectExpr(
        "0 AS lot", "id", "id * id % 7 AS value"
    )
    bundled_df = bundles._bundle_rows(entries_df, ["lot"], compressed=True)
    assert collect_sorted(
        bundled_df.selectExpr("length(id_codes) + length(value_codes) < 1000")
    ) == [(True,)]
    decoded_df = bundles.apply_grouped(
        entries_df, ["lot"], lambda group: group, entries_df.schema
    )
    assert collect_sorted(decoded_df) == collect_sorted(entries_df)
