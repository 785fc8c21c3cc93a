"""Test that dense rankings are fused from encoded bundles and sort parallelism scales with size."""

from pathlib import Path

import pyarrow.parquet as pq

from regweave.operators import ordering
from regweave.operators.rankings import fuse_rankings
from regweave.sources.store import Store
from tests.test_bundles import shuffled_columns


def test_rank_fusion_shuffle_is_dictionary_encoded(spark, capsys):
    select_exprs = (
        "string(id % 2) AS species",
        "'m' AS feature",
        "string(id DIV 2) AS target",
    )
    fused_df = fuse_rankings(
        spark.range(8).selectExpr(*select_exprs, "int(id DIV 2) AS rank")
    )
    rank_shuffles = [
        columns for columns in shuffled_columns(fused_df, capsys) if "rank" in columns
    ]
    assert rank_shuffles and all("target_codes" in columns for columns in rank_shuffles)


def test_large_sorted_write_uses_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 10)
    numbers_df = spark.range(200).selectExpr("id * 37 % 200 AS n")
    output_table = Store(spark, tmp_path).write(
        "numbers", numbers_df, sort_by=["n"], expected_rows=200
    )
    files = sorted(Path(output_table.path).glob("*.parquet"))
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [n for file in files for n in pq.read_table(file)["n"].to_pylist()] == list(
        range(200)
    )
