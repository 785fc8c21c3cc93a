"""Test that queries on wide Feather databases read only the data they need."""

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import feather

from regweave.errors import DataError
from regweave.functions.database_names import DatabaseType
from regweave.sources.feather import read_feather_ids, read_feather
from tests.support import collect_sorted

FILE_NAME = "db.motifs_vs_regions.scores.feather"
REGIONS = [f"c:{n}-999" for n in range(300)]
MOTIFS = ["m.1", "M.1", "with space", "é"]
ZSTD_MAGIC = bytes.fromhex("28b52ffd")


def make_wide_table(motifs=MOTIFS, id_column="regions"):
    scores = {
        motif: np.float32(np.arange(300) % 5 + n) for n, motif in enumerate(motifs)
    }
    return pa.table(scores | {id_column: REGIONS})


@pytest.fixture
def damaged(tmp_path):
    """Write a database with a deliberately corrupted first column, so reading that column fails."""
    feather.write_feather(make_wide_table(), tmp_path / FILE_NAME, compression="zstd")
    (tmp_path / FILE_NAME).write_bytes(
        (tmp_path / FILE_NAME).read_bytes().replace(ZSTD_MAGIC, b"oops", 1)
    )
    return str(tmp_path)


def test_motif_filter_prunes_columns(spark, damaged):
    motif_df = read_feather(spark, damaged, push_filters=True).where(
        "feature = 'with space'"
    )
    assert collect_sorted(motif_df, "target", "score") == sorted(
        zip(REGIONS, make_wide_table()["with space"].to_pylist())
    )
    subset_df = read_feather(
        spark, damaged, feature=["M.1", "é", "unknown"], target=["c:7-999"]
    )
    assert collect_sorted(subset_df, "feature", "score") == [("M.1", 3.0), ("é", 5.0)]
    assert read_feather(spark, damaged, prefix=["other"]).count() == 0
    with pytest.raises(Exception, match="(?i)zstd"):
        read_feather(spark, damaged).collect()


def test_reads_one_partition_per_column_block(spark, tmp_path):
    feather.write_feather(make_wide_table(), tmp_path / FILE_NAME, version=1)
    scores_df = read_feather(spark, str(tmp_path), values_per_partition=600)
    partition_counts_df = (
        scores_df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert collect_sorted(partition_counts_df) == [(0, 600), (1, 600)]
    union_df = (
        scores_df.where("feature = 'm.1'")
        .union(scores_df.where("feature = 'é'"))
        .union(scores_df)
    )
    assert union_df.count() == 300 + 300 + 1200


def test_ids_are_listed_across_shards_without_reading_values(spark, damaged, tmp_path):
    for shard_number, motifs in enumerate((MOTIFS[:1], MOTIFS[1:]), 1):
        name = f"old.part_000{shard_number}_of_0002.motifs_vs_regions.rankings.feather"
        feather.write_feather(
            make_wide_table(motifs, "features"), tmp_path / name, version=1
        )
    expected = [
        (
            name,
            f"motifs_vs_regions.{measure}",
            axis,
            item_id,
            position,
            axis == "motifs",
        )
        for name, measure in (("db", "scores"), ("old", "rankings"))
        for axis, ids in (("motifs", MOTIFS), ("regions", REGIONS))
        for position, item_id in enumerate(sorted(ids))
    ]
    assert collect_sorted(read_feather_ids(spark, damaged)) == expected


def test_database_type_must_be_in_file_name_or_passed_explicitly(spark, tmp_path):
    feather.write_feather(make_wide_table(), tmp_path / "plain.feather")
    with pytest.raises(DataError, match="must state a type"):
        read_feather_ids(spark, str(tmp_path))
    ids_df = read_feather_ids(
        spark, str(tmp_path), DatabaseType("scores", "tracks", "regions")
    )
    assert (
        collect_sorted(ids_df.where("is_column"), "db_name", "axis")
        == [("plain", "tracks")] * 4
    )
