import pyarrow as pa
import pytest

from regweave.errors import DataError
from regweave.functions.database_names import DatabaseType, Shard
from regweave.operators.arrays import merge_labels
from regweave.operators.databases import ScoreDatabase
from regweave.plans import sql
from regweave.sources import databases as stored
from regweave.sources.feather import read_feather, write_feather
from regweave.sources.store import Store
from tests.support import collect_sorted

SCORES_DB_TYPE = DatabaseType("scores", "motifs", "regions")
DB_NAME = SCORES_DB_TYPE.name("db")
ENTRIES = [(f"m.{m}", f"c:{r}-9", float(m * r % 4)) for m in range(5) for r in range(7)]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(ENTRIES, "feature string, target string, score float")


def write_shard(store, shard_number, n_shards, entries):
    stored.write_database(
        store, "db" + Shard(shard_number, n_shards).suffix, SCORES_DB_TYPE, entries
    )


@pytest.mark.parametrize("most_ids", [1000, 1], ids=["filter", "join"])
def test_fetch_by_ids_returns_only_requested_ids(
    spark, store, scores, monkeypatch, most_ids
):
    monkeypatch.setattr("regweave.operators.joins.MOST_IDS_IN_A_FILTER", most_ids)
    ids_df = spark.createDataFrame([("m.1",), ("m.1",), ("unknown",)], "feature string")
    result_df = stored.fetch_by_ids(
        stored.write_database(store, "db", SCORES_DB_TYPE, scores), ids_df
    )
    assert collect_sorted(result_df) == [
        entry for entry in ENTRIES if entry[0] == "m.1"
    ]


@pytest.mark.parametrize("compression", stored.COMPRESSIONS)
def test_wide_format_round_trip(store, scores, compression):
    database = ScoreDatabase.spanned_by(scores)
    wide_table = stored.write_wide(store, "wide", database, "regions", compression)
    assert wide_table.schema.names == ["m.0", "m.1", "m.2", "m.3", "m.4", "regions"]
    assert (
        collect_sorted(stored.read_wide(wide_table), "feature", "target", "score")
        == ENTRIES
    )


def test_wide_format_accepts_legacy_id_column_and_rejects_unknown(spark, store):
    def write_wide_table(id_column):
        return store.write(
            "wide", spark.createDataFrame([(1.5, "r")], f"m float, {id_column} string")
        )

    assert collect_sorted(stored.read_wide(write_wide_table("features"))) == [
        ("m", "r", 0, 1.5)
    ]
    with pytest.raises(DataError):
        stored.read_wide(write_wide_table("names"))


@pytest.mark.parametrize(
    "kind, options",
    [
        (SCORES_DB_TYPE, {"compression": "lz4"}),
        (SCORES_DB_TYPE.transposed(), {"values_per_file": 14}),
        (SCORES_DB_TYPE, {"version": 1, "compression": "none"}),
    ],
    ids=["one file", "transposed shards", "version 1"],
)
def test_feather_round_trip(spark, tmp_path, scores, kind, options):
    folder = str(tmp_path / "with space")
    files_df = write_feather(scores, folder, "db", kind, **options)
    assert files_df.count() == (3 if "values_per_file" in options else 1)
    assert (
        collect_sorted(read_feather(spark, folder), "feature", "target", "score")
        == ENTRIES
    )
    with pytest.raises(FileExistsError):
        write_feather(scores, folder, "db", kind, **options)


@pytest.mark.parametrize(
    "kind", [SCORES_DB_TYPE, SCORES_DB_TYPE.transposed()], ids=["by motif", "by region"]
)
def test_sparse_database_is_densified_and_sharded_by_target(
    spark, tmp_path, scores, kind
):
    axes = (scores.select(axis).distinct() for axis in ("feature", "target"))
    folder = str(tmp_path / "db")
    sparse_db = ScoreDatabase(scores.where("score != 0"), *axes)
    assert write_feather(sparse_db, folder, "db", kind, values_per_file=10).count() == 4
    result_df = read_feather(spark, folder)
    assert collect_sorted(result_df, "feature", "target", "score") == ENTRIES
    assert result_df.select("file_name", "target").distinct().count() == 7


def test_merge_labels_unifies_dictionary_encoded_batches():
    batches = [["b", "é", "b"], [None], ["a", None, "b", "B"]]
    labels, indices = merge_labels(
        [pa.array(batch, "string").dictionary_encode() for batch in batches]
    )
    assert labels.to_pylist() == ["B", "a", "b", "é"]
    assert [batch_indices.tolist() for batch_indices in indices] == [
        [2, 3, 2],
        [-1],
        [1, -1, 2, 0],
    ]
