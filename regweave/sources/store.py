"""Versioned storage for named datasets in an output folder.

Every write goes to a new folder ``<root>/<name>/v<number>-<token>`` and ends with a commit marker.
Readers use the latest committed version. A rerun therefore replaces a dataset atomically, partial
writes are never visible, and existing data is never overwritten or deleted.

A version partitioned by sample can reuse unchanged partitions from earlier versions. Its marker
then holds a manifest of sample locations, which is more compact than Spark's own file listing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from regweave.errors import MissingInputError
from regweave.execution import (
    DEFAULT_TASK_BYTES,
    repartition_by_keys,
    file_bytes,
    estimate_task_count,
)
from regweave.figures import N_ROWS, MetricsObserver, with_row_count
from regweave.filesystem import RAW_LOCAL_FS_CONF, FileSystem
from regweave.functions.text import from_path_segment, to_path_segment
from regweave.operators.ordering import sort_rows, split_off_large_groups
from regweave.sources.tables import filter_samples

COMMIT_MARKER = "_finished.json"
VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")

# A layout is a Spark format plus the read and write options needed for a lossless round trip.
PARQUET = {**RAW_LOCAL_FS_CONF, "format": "parquet"}
COMPACT_PARQUET = {**PARQUET, "compression": "zstd"}
TEXT = {**RAW_LOCAL_FS_CONF, "format": "text"}
TSV = {
    **RAW_LOCAL_FS_CONF,
    "format": "csv",
    "extension": "tsv",
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
BED = {**TSV, "extension": "bed", "header": "false"}


@dataclass(frozen=True)
class Version:
    """A committed version of a dataset. ``tag`` is free-form metadata set by the writer.

    ``samples`` maps each sample id to its state and the version folder that contains its rows.
    ``n_rows`` is set only if rows were counted on write and none are reused from other versions.
    """

    spark: SparkSession
    path: str
    number: int
    schema: StructType
    layout: Mapping[str, str]
    partition_by: Sequence[str]
    tag: str
    samples: Mapping[str, Sequence[str]] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    n_buckets: int = 0
    n_rows: int | None = None

    @property
    def sample_states(self) -> dict[int, str]:
        return {int(sample): state for sample, (state, _) in self.samples.items()}

    def read(self) -> DataFrame:
        if self.bucket_by:
            return self._read_buckets()
        parent, _, current_folder = self.path.rpartition("/")
        samples_by_folder = defaultdict(list)
        for sample, (_, folder) in self.samples.items():
            samples_by_folder[folder].append(sample)
        samples_by_folder.pop(current_folder, None)
        reused_dfs = (
            filter_samples(self._load(f"{parent}/{name}"), samples_by_folder[name])
            for name in sorted(samples_by_folder)
        )
        return with_row_count(
            reduce(DataFrame.union, reused_dfs, self._load(self.path)), self.n_rows
        )

    def _read_buckets(self) -> DataFrame:
        keys = ", ".join(self.bucket_by)
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS "
                f"LOCATION {_quote_sql_string(FileSystem(self.spark, self.path).qualified(self.path))}"
            )
            return self.spark.table(name)

    def _load(self, path: str) -> DataFrame:
        df = self.spark.read.load(path, schema=self.schema, **self.layout)
        if not self.partition_by:
            return df
        encoded_columns = _string_columns(self.schema, self.partition_by)
        columns = self.schema.names
        return df.select(
            *(
                from_path_segment(c).alias(c) if c in encoded_columns else c
                for c in columns
            )
        )


class Store:
    """Reads and writes versioned datasets under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: Mapping[str, str] = PARQUET,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        expected_rows: int = 0,
        one_file_each: bool = False,
        grouped: bool = False,
        bucket_by: Sequence[str] = (),
        number: int | None = None,
        tag: str = "",
        states: Mapping[int, str] | None = None,
        keeping: Version | None = None,
        counting: bool = False,
    ) -> Version:
        """Write a new version of ``name``, partitioned by ``partition_by``.

        A partition may span several part files; with ``one_file_each``, only if it is too large
        for one task. With ``sort_by``, rows are sorted across part files in file name order.
        Either option costs an extra scan of ``df``. ``bucket_by`` writes a bucketed table, so later
        joins on those columns need no shuffle or sort. ``grouped`` indicates that rows are already
        clustered by partition and can be written without repartitioning.

        ``expected_rows`` sizes the sort of a large dataset with enough tasks to avoid spilling.

        ``states`` are recorded per sample. Samples whose state is unchanged from the ``keeping``
        version are reused in place, and ``df`` must contain only the remaining samples.

        ``counting`` records the row count of an unsorted dataset, so that readers don't need
        extra jobs to compute it.
        """
        schema = df.schema
        if number is None:
            number = 1 + max(
                (existing for existing, _ in self._folders(name)), default=0
            )
        for column in _string_columns(schema, partition_by):
            df = df.withColumn(column, to_path_segment(column))
        sort_keys = [*partition_by, *sort_by]
        needs_repartition = partition_by and not grouped
        if one_file_each:
            small_groups_df, large_groups_df = split_off_large_groups(df, partition_by)
            df = repartition_by_keys(small_groups_df, *partition_by)
            if large_groups_df is not None:
                df = df.unionByName(large_groups_df.repartitionByRange(*sort_keys))
            df = df.sortWithinPartitions(*sort_keys)
        elif sort_by:
            df = sort_rows(df, sort_keys, expected_rows)
        elif (
            needs_repartition
            and states is not None
            and file_bytes(df) < DEFAULT_TASK_BYTES
        ):
            # Rebalancing a small dataset would make a single task write all of its small files.
            df = repartition_by_keys(df, *partition_by)
        elif needs_repartition:
            df = df.hint("rebalance", *partition_by)
        folder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{folder}"
        metadata = {
            "layout": dict(layout),
            "partition_by": list(partition_by),
            "tag": tag,
        }
        metadata["samples"] = _build_sample_manifest(states or {}, folder, keeping)
        if bucket_by:
            metadata |= {
                "bucket_by": list(bucket_by),
                "n_buckets": estimate_task_count(df),
            }
            _write_buckets(
                df, self._files.qualified(path), bucket_by, metadata["n_buckets"]
            )
        elif counting and not sort_by and not keeping:
            observer = MetricsObserver()
            observer.watch(df).write.save(
                path, partitionBy=list(partition_by) or None, **layout
            )
            metadata["n_rows"] = observer.values().get(N_ROWS)
        else:
            df.write.save(path, partitionBy=list(partition_by) or None, **layout)
        marker = json.dumps({"schema": schema.jsonValue(), **metadata})
        self._files.create_text(f"{path}/{COMMIT_MARKER}", marker)
        return Version(self.spark, path, number, schema, **metadata)

    def write_once(self, name: str, df: DataFrame, number: int) -> Version:
        """Write version ``number`` unless it is already committed, making replays idempotent."""
        latest = self.latest(name, up_to=number)
        if latest and latest.number == number:
            return latest
        return self.write(name, df, number=number)

    def history(self, name: str, up_to: int | None = None) -> Iterator[Version]:
        """Yield the committed versions of ``name``, newest first."""
        for number, path in sorted(self._folders(name), reverse=True):
            if (up_to is None or number <= up_to) and self._files.exists(
                f"{path}/{COMMIT_MARKER}"
            ):
                metadata = json.loads(self._files.read_text(f"{path}/{COMMIT_MARKER}"))
                schema = StructType.fromJson(metadata.pop("schema"))
                yield Version(self.spark, path, number, schema, **metadata)

    def latest(self, name: str, up_to: int | None = None) -> Version | None:
        return next(self.history(name, up_to), None)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of ``name``."""
        latest = self.latest(name)
        if latest is None:
            raise MissingInputError(f"{self.root} holds no finished {name}")
        return latest.read()

    def read_appended(
        self, name: str, version_numbers: Collection[int] | None = None
    ) -> DataFrame:
        """Read all or selected versions (one per batch) of an unpartitioned append-only dataset."""
        latest = self.latest(name)
        if latest is None:
            raise MissingInputError(f"{self.root} holds no finished {name}")
        committed = self._files.folders_with(f"{self.root}/{name}", COMMIT_MARKER)
        paths = [
            path
            for number, path in self._folders(name)
            if path.rpartition("/")[2] in committed
            and (version_numbers is None or number in version_numbers)
        ]
        return self.spark.read.load(paths, schema=latest.schema, **latest.layout)

    def unused_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for files written without the store's writer."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def names(self) -> list[str]:
        """List the names of all datasets with a committed version."""
        return [name for name in self._files.names(self.root) if self.latest(name)]

    def _folders(self, name: str) -> list[tuple[int, str]]:
        folder = f"{self.root}/{name}"
        matches = map(VERSION_FOLDER_PATTERN.fullmatch, self._files.names(folder))
        return [(int(match[1]), f"{folder}/{match[0]}") for match in matches if match]


def read_versions(versions: Sequence[Version]) -> DataFrame:
    """Union several versions, adding a ``version`` column with each row's version number."""
    if not versions:
        raise MissingInputError("nothing has been written yet")
    dfs = (
        version.read().withColumn("version", lit(version.number))
        for version in versions
    )
    return reduce(DataFrame.unionByName, dfs)


def _build_sample_manifest(
    states: Mapping[int, str], folder: str, keeping: Version | None
) -> dict:
    manifest = {str(sample): [state, folder] for sample, state in states.items()}
    previous = keeping.samples.items() if keeping else ()
    return manifest | {
        sample: entry
        for sample, entry in previous
        if entry[0] == states.get(int(sample))
    }


def _write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write one sorted file per bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(name, "parquet", path=path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog."""
    name = f"regweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _string_columns(schema: StructType, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if isinstance(schema[name].dataType, StringType)]
