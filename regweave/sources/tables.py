"""Input tables, each stored in the data folder as a Parquet file or folder ``<name>.parquet``."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from regweave.errors import MissingInputError
from regweave.execution import file_bytes
from regweave.filesystem import FileSystem

MIN_SPLITS = 4
ONE_SPLIT_BYTES = 1 << 20

SCHEMAS = {
    "atac_counts": (
        "sample_id bigint, peak string, barcode string, raw_value string, loaded_at timestamp"
    ),
    "rna_counts": (
        "sample_id bigint, line_no int, gene string, barcode string, expr_value double, "
        "loaded_at timestamp"
    ),
    "cell_annotations": "sample_id bigint, barcode string, cell_type string, cell_group string",
    "matrix_csv_lines": "file_path string, line_no int, line_text string, loaded_at timestamp",
    "genome_chunks": "chrom string, chunk_start bigint, bases string",
    "genome_fasta_lines": "file_path string, line_no bigint, line_text string",
    "gene_annotations": (
        "transcript_id bigint, gene string, seq_name string, tx_start bigint, tx_end bigint, "
        "strand int, biotype string"
    ),
    "bed_records": (
        "kind string, folder string, file_name string, chrom string, chrom_start bigint, "
        "chrom_end bigint, region_name string"
    ),
    "motif_files": "file_name string, motif_id string, content string",
    "motif_annotations": (
        "motif_id string, tf string, kind string, similarity_q double, orth_identity double"
    ),
    "motif_scores": (
        "file_name string, species string, motif_id string, region_id string, score float, "
        "written_at timestamp"
    ),
    "track_signal": (
        "track_id string, chrom string, run_start bigint, run_end bigint, signal_value float"
    ),
    "run_logs": (
        "log_dir string, file_name string, line_no int, line_text string, logged_at timestamp"
    ),
}

# Tables in which every row belongs to one sample. A sample exists if it has counts.
COUNT_TABLES = ("atac_counts", "rna_counts")
SAMPLE_TABLES = (*COUNT_TABLES, "cell_annotations")


def filter_samples(df: DataFrame, samples: Collection[int | str]) -> DataFrame:
    """Filter ``df`` to ``samples``. The predicate prunes partitions, files and row groups."""
    in_list = ", ".join(f"{sample}L" for sample in sorted(samples))
    return df.where(f"sample_id IN ({in_list})" if samples else "false")


class Tables:
    """Reads the input tables in ``data_dir`` with their declared schemas.

    ``given`` maps table names to DataFrames that override the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._files = FileSystem(spark, self.data_dir)
        self._given = dict(given or {})
        self._samples: Collection[int] | None = None

    def only(self, samples: Collection[int]) -> Tables:
        """Return a copy whose reads are filtered to ``samples``."""
        restricted = copy.copy(self)
        restricted._samples = samples
        return restricted

    def restrict(self, df: DataFrame) -> DataFrame:
        """Apply the sample filter, if one is set and ``df`` has a ``sample_id`` column."""
        if self._samples is None or "sample_id" not in df.columns:
            return df
        return filter_samples(df, self._samples)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str, repartition_by: Sequence[str] = ()) -> DataFrame:
        """Read a table with its declared schema.

        A table with few input splits is hash-partitioned by ``repartition_by`` to increase
        parallelism for expensive downstream work. Larger tables are not repartitioned.
        """
        self.require([name])
        if name in self._given:
            df = self.restrict(self._given[name].to(StructType.fromDDL(SCHEMAS[name])))
        else:
            df = self.restrict(
                self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
            )
        parallelism = self.spark.sparkContext.defaultParallelism
        if repartition_by and df.rdd.getNumPartitions() < min(parallelism, MIN_SPLITS):
            return df.repartition(parallelism, *repartition_by)
        return df

    def read_narrowly(self, name: str) -> DataFrame:
        """Read an annotation table, coalescing it if tiny to group and sort without a shuffle."""
        df = self.read(name)
        is_tiny = name not in self._given and file_bytes(df) <= ONE_SPLIT_BYTES
        return df.coalesce(1) if is_tiny else df

    def read_with_extras(self, name: str) -> DataFrame:
        """Read a table, including any columns that are not in its declared schema."""
        if name in self._given:
            return self.restrict(self._given[name])
        declared_schema = self.read(name).schema
        file_schema = self.spark.read.parquet(self.path(name)).schema
        extra_fields = [
            field for field in file_schema if field.name not in declared_schema.names
        ]
        reader = self.spark.read.schema(StructType([*declared_schema, *extra_fields]))
        return self.restrict(reader.parquet(self.path(name)))

    def has(self, name: str) -> bool:
        return name in self._given or self._files.exists(self.path(name))

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, or return an empty DataFrame if it doesn't exist."""
        if self.has(name):
            return self.read_narrowly(name)
        return self.spark.createDataFrame([], SCHEMAS[name])

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising ``MissingInputError`` with all missing names."""
        missing = sorted({name for name in names if not self.has(name)})
        if missing:
            raise MissingInputError(
                f"{self.data_dir} lacks the input {', '.join(missing)}"
            )

    def states(self) -> dict[str, tuple | None]:
        """Return a signature per table for detecting possible changes, without reading any data."""
        signatures = {name: self._files.signature(self.path(name)) for name in SCHEMAS}
        return signatures | {name: (uuid.uuid4().hex,) for name in self._given}

    def digests(self, name: str) -> dict[int | None, tuple[int, ...]]:
        """Return content checksums keyed by sample id, or by None for tables without samples.

        Checksums are sums of row hashes, so they are independent of row order and file layout.
        ``loaded_at`` is excluded. A single scan collects only a few bytes per sample.
        """
        if not self.has(name):
            return {}
        df = self.read_with_extras(name).drop("loaded_at")
        columns = [col(f"`{column}`") for column in df.columns]
        hashed_df = df.select(
            expr("sample_id" if name in SAMPLE_TABLES else "bigint(NULL)").alias(
                "owner"
            ),
            xxhash64(*columns, *(column.isNull() for column in columns)).alias("hash"),
        )
        agg_exprs = (
            "count(*)",
            "sum(shiftright(hash, 32))",
            "sum(shiftright(shiftleft(hash, 32), 32))",
        )
        digest_rows = hashed_df.groupBy("owner").agg(*map(expr, agg_exprs)).collect()
        return {sample_id: tuple(digest) for sample_id, *digest in digest_rows}
