"""Read and write wide Feather databases, which other tools use to exchange scores and rankings.

Each file has one column per id of one axis, possibly a million of them, plus an id column for the
other axis. Tasks read and write bounded blocks through Arrow, so the wide layout never becomes a
Spark schema. Paths must be accessible through ``pyarrow.fs`` on the executors.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from regweave import figures
from regweave.errors import raise_if_any_rows
from regweave.execution import (
    repartition_by_keys,
    materialize,
    register_pickle_by_value,
)
from regweave.filesystem import FileSystem
from regweave.functions.database_names import (
    MATRIX_LIMITS,
    MEASURES,
    SHARD_SUFFIX,
    DatabaseType,
    Shard,
    parse_file_name,
)
from regweave.operators.arrays import merge_labels
from regweave.operators.databases import (
    ENTRY_KEYS,
    ScoreDatabase,
    assign_shards,
    rank_bits,
)
from regweave.operators.ordering import with_row_number
from regweave.operators.tiling import Axis, build_grid
from regweave.settings import require_choice
from regweave.sources.databases import COMPRESSIONS, LEGACY_ID_COLUMN
from regweave.sources.feather_source import (
    FILTERED_COLUMNS,
    VALUES_PER_PARTITION,
    FeatherDatabaseSource,
    column_names,
    locate,
    read_columns,
)

register_pickle_by_value(__name__)

FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
VALUES_PER_FILE = 16_000_000
# Per-column overhead far exceeds the size of a few values, both in the file footer and in memory.
TARGETS_PER_FILE = 32_768
ZSTD_LEVEL = 6

_sessions_with_source: WeakSet[SparkSession] = WeakSet()


def read_feather(
    spark: SparkSession,
    folder: str,
    measure: str = "scores",
    name_pattern: str = ".*",
    *,
    push_filters: bool = False,
    values_per_partition: int = VALUES_PER_PARTITION,
    **filters: Sequence[str],
) -> DataFrame:
    """Read the databases in ``folder`` whose file names indicate ``measure``, one row per value.

    Returns ``file_name``, ``prefix``, ``written_at``, ``feature``, ``target`` and ``score`` or
    ``rank``. Supports both orientations and both Feather versions. ``name_pattern`` matches file
    names without their extension. Keyword filters such as ``feature=["m1"]`` select rows and
    avoid reading the rest (see ``feather_source``).

    ``push_filters`` enables ``FILTER_PUSHDOWN_CONF`` so that a ``where`` on the result is pushed
    down too. Use such a result only once: in Spark 4.1, all its scans share the last pushed filters.
    """
    require_choice("measure", measure, MEASURES)
    for column in filters:
        require_choice("a selected column", column, FILTERED_COLUMNS)
    if push_filters:
        spark.conf.set(FILTER_PUSHDOWN_CONF, "true")
    if spark not in _sessions_with_source:
        spark.dataSource.register(FeatherDatabaseSource)
        _sessions_with_source.add(spark)
    return spark.read.load(
        FileSystem(spark, folder).qualified(folder),
        FeatherDatabaseSource.name(),
        measure=measure,
        only=name_pattern,
        wanted=json.dumps(filters),
        push_filters=push_filters,
        values_per_partition=values_per_partition,
    )


def read_feather_ids(
    spark: SparkSession, folder: str, kind: DatabaseType | None = None
) -> DataFrame:
    """Recursively read database ids under ``folder``, scanning only footers and id columns.

    Returns ``db_name`` (the prefix without its shard suffix), ``db_type``, ``axis``, ``id``,
    ``position`` (in code-point order across all of the database's files) and ``is_column``.
    The type is inferred from the file name unless ``kind`` is given. Every file must be Feather
    and have exactly one id column, with either the row axis name or the legacy name.
    """
    listing_options = {"pathGlobFilter": "*.feather", "recursiveFileLookup": True}
    listing_df = spark.read.load(folder, "binaryFile", **listing_options)
    files_df = listing_df.selectExpr(
        "path", "substring_index(path, '/', -1) AS file_name"
    )
    files_df = files_df.select("*", *parse_file_name("file_name"))
    if kind is None:
        raise_if_any_rows(
            files_df.where("NOT is_valid").select("file_name"),
            "names must state a type",
        )
    else:
        stem = expr(
            "nvl(prefix, left(file_name, length(file_name) - length('.feather')))"
        )
        type_columns = {name: lit(value) for name, value in asdict(kind).items()}
        files_df = files_df.withColumns(type_columns | {"prefix": stem})

    def extract_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            names, id_names = column_names(file["path"]), (
                file["row_kind"],
                LEGACY_ID_COLUMN,
            )
            id_indices = [i for i, name in enumerate(names) if name in id_names]
            if len(id_indices) != 1:
                raise ValueError(f"{file['path']} must have exactly one id column")
            row_ids = (
                read_columns(file["path"], id_indices)[0]
                .cast(pa.string())
                .combine_chunks()
            )
            del names[id_indices[0]]
            for axis, ids in (
                ("column_kind", pa.array(names, pa.string())),
                ("row_kind", row_ids),
            ):
                labels = (
                    file["db_name"],
                    file["db_type"],
                    file[axis],
                    axis == "column_kind",
                )
                columns = [*(pa.repeat(label, len(ids)) for label in labels), ids]
                yield pa.record_batch(
                    columns, [*database_keys, "axis", "is_column", "id"]
                )

    database_keys = ["db_name", "db_type"]
    db_files_df = files_df.selectExpr(
        "*",
        f"regexp_replace(prefix, r'{SHARD_SUFFIX}(?:{MATRIX_LIMITS})?', '') AS db_name",
        "concat(column_kind, '_vs_', row_kind, '.', measure) AS db_type",
    )
    schema = "db_name string, db_type string, axis string, is_column boolean, id string"
    ids_df = materialize(
        repartition_by_keys(db_files_df, "path")
        .mapInArrow(extract_ids, schema)
        .distinct()
    )
    numbered_df = with_row_number(ids_df, [*database_keys, "axis"], ["id"], "position")
    return numbered_df.select(*database_keys, "axis", "id", "position", "is_column")


def write_feather(
    data: DataFrame | ScoreDatabase,
    folder: str,
    prefix: str,
    kind: DatabaseType,
    *,
    compression: str = "zstd",
    version: int = 2,
    values_per_file: int = VALUES_PER_FILE,
    id_column: str | None = None,
) -> DataFrame:
    """Write a dense database to a new ``folder`` and return the ``file_name`` of each file.

    A database too large for one file is sharded by feature, with a shard suffix in each file name.
    ``id_column`` defaults to the row axis name; override it for tools that need the legacy name.

    A ``ScoreDatabase`` stays sparse until each file is written. It is sharded by target instead,
    so that the ids of its long axis are written once rather than once per shard.
    """
    require_choice("version", version, (1, 2))
    require_choice(
        "compression", compression, COMPRESSIONS if version == 2 else ("none",)
    )
    is_sparse = isinstance(data, ScoreDatabase)
    file_system = FileSystem((data.entries if is_sparse else data).sparkSession, folder)
    file_system.make_empty_folder(folder)
    folder = file_system.qualified(folder)
    value_column = "score" if kind.measure == "scores" else "rank"
    if is_sparse:
        sharded_df, n_shards, n_targets = _shard_by_target(data, values_per_file)
    else:
        sharded_df, n_shards, n_targets = _shard_by_feature(
            data.select(*ENTRY_KEYS, value_column), values_per_file
        )
    suffixes = [
        Shard(n, n_shards).suffix if n_shards > 1 else ""
        for n in range(1, n_shards + 1)
    ]
    file_names = [f"{kind.name(prefix + suffix)}.feather" for suffix in suffixes]
    value_type = "float32" if kind.measure == "scores" else f"int{rank_bits(n_targets)}"
    column_axis, row_axis = ENTRY_KEYS if kind.by_feature else ENTRY_KEYS[::-1]
    id_column = id_column or kind.row_kind
    codec = {
        "compression": "uncompressed" if compression == "none" else compression,
        "compression_level": ZSTD_LEVEL if compression == "zstd" else None,
    }

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by target, so dictionary encoding stores roughly one copy of each axis.
        column_chunks = []
        row_chunks = []
        value_chunks = []
        for batch in batches:
            column_chunks.append(batch[column_axis].dictionary_encode())
            row_chunks.append(batch[row_axis].dictionary_encode())
            value_chunks.append(
                batch[value_column].to_numpy(zero_copy_only=False).astype(value_type)
            )
        (columns, row_ids), (ids, row_indices) = merge_labels(
            column_chunks
        ), merge_labels(row_chunks)
        # Placeholder rows with a null id map to an extra last row or column, which is dropped.
        matrix = np.zeros((len(columns) + 1, len(ids) + 1), value_type)
        for column, row, values in zip(row_ids, row_indices, value_chunks):
            matrix[column, row] = values
        table = pa.table([*matrix[:-1, :-1], ids], [*columns.to_pylist(), id_column])
        file_name = file_names[batch["shard"][0].as_py() - 1]
        arrow_fs, root = locate(folder)
        # Each task attempt writes its own temp file, so the final path never holds a partial file.
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with arrow_fs.open_output_stream(temp_path) as sink:
            feather.write_feather(
                table, sink, version=version, **(codec if version == 2 else {})
            )
        arrow_fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file_name": [file_name]})

    sharded_df = repartition_by_keys(sharded_df, "shard").sortWithinPartitions(
        "shard", "target"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(write_shard, "file_name string")
    )


def _shard_by_feature(
    df: DataFrame, values_per_file: int
) -> tuple[DataFrame, int, int]:
    """Return the dense ``df`` with a ``shard`` column, the shard count and the target count."""
    features_df = materialize(df.groupBy("feature").count(), observing=["max(count)"])
    n_features = figures.measure(features_df)
    n_targets = figures.measure(features_df, "max(count)") or 1
    n_shards = max(1, -(-n_features // max(1, values_per_file // n_targets)))
    shards_df = assign_shards(features_df.select("feature"), n_shards).select(
        "feature", "shard"
    )
    return df.join(shards_df, "feature"), n_shards, n_targets


def _shard_by_target(
    database: ScoreDatabase, values_per_file: int
) -> tuple[DataFrame, int, int]:
    """Return sharded entries with placeholder rows for all ids, and the shard and target counts."""
    targets_per_file = max(
        1, min(values_per_file // max(database.n_features, 1), TARGETS_PER_FILE)
    )
    n_shards = max(1, -(-database.n_targets // targets_per_file))
    shard_expr = f"int(pmod(xxhash64(target), {n_shards}) + 1) AS shard"
    shards_df = database.targets.sparkSession.range(n_shards).selectExpr(
        "int(id + 1) AS shard"
    )
    features_df = build_grid(
        database.feature_axis, Axis(shards_df, ["shard"], size=n_shards)
    )
    placeholders_df = features_df.unionByName(
        database.targets.selectExpr("target", shard_expr), True
    )
    entries_df = database.entries.selectExpr(*ENTRY_KEYS, "score", shard_expr)
    return entries_df.unionByName(placeholders_df, True), n_shards, database.n_targets
