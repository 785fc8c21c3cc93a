"""Line-by-line streaming ingestion of wide matrix files, with support for late headers.

Each micro-batch appends its entries, its rejected lines and its accepted and rejected line counts.
Lines with no header yet are appended once to a pending table and reread only by the batch that
contains their header. This data lives in stored tables rather than per-file state, so a large file
is distributed across all tasks. Every write is keyed by batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from regweave.execution import together
from regweave.operators import wide_csv
from regweave.operators.joins import filter_by_ids
from regweave.sources.keyed_table import KeyedTable
from regweave.sources.store import Store
from regweave.streaming.arrivals import start

HEADERS_TABLE = "matrix_headers"
PENDING_LINES_TABLE = "waiting_lines"
PENDING_BATCHES_TABLE = "waiting_places"
ENTRIES_TABLE = "ingested_entries"
LINE_COUNTS_TABLE = "line_counts"
QUARANTINE_TABLE = "quarantine/arriving_lines"


def ingest_matrices(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the non-zero values of incoming lines to the entries table exactly once."""
    new_lines_df = lines.select(*wide_csv.LINE_KEYS, "line_text").dropDuplicates(
        wide_csv.LINE_KEYS
    )
    return start(
        new_lines_df, store, ENTRIES_TABLE, partial(ingest_batch, store), every
    )


def ingest_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Validate and write a micro-batch, along with any pending lines whose headers it contains."""
    batch.persist().count()
    try:
        incoming_df = wide_csv.content_lines(batch)
        _headers_table(store).merge(wide_csv.extract_headers(incoming_df), batch_id)
        lines_df = _union_ready_pending_lines(store, incoming_df, batch_id)
        validated_df = wide_csv.validate_lines(lines_df, _headers_table(store).read())
        counts_df = validated_df.groupBy("file_path").agg(
            expr("count_if(reason IS NULL) AS n_accepted"),
            expr("count_if(reason = 'field_count') AS n_rejected"),
        )
        pending_df = validated_df.where("header IS NULL").select(*incoming_df.columns)
        outputs = {
            ENTRIES_TABLE: wide_csv.unpivot_entries(validated_df),
            QUARANTINE_TABLE: wide_csv.rejected_lines(
                validated_df.where("header IS NOT NULL")
            ),
            PENDING_LINES_TABLE: pending_df,
            LINE_COUNTS_TABLE: batch.select("file_path")
            .distinct()
            .join(counts_df, "file_path", "left"),
        }
        writes = (
            partial(store.write_once, name, df, batch_id)
            for name, df in outputs.items()
        )
        pending_batches_df = pending_df.select(
            "file_path", lit(batch_id).cast("long").alias("batch")
        ).distinct()
        together(
            store.spark,
            *writes,
            partial(_pending_batches_table(store).merge, pending_batches_df, batch_id),
        )
    finally:
        batch.unpersist()


def _union_ready_pending_lines(
    store: Store, incoming_df: DataFrame, batch_id: int
) -> DataFrame:
    if not store.latest(PENDING_BATCHES_TABLE):
        return incoming_df
    header_files_df = wide_csv.extract_headers(incoming_df).select("file_path")
    pending_batches_df = (
        _pending_batches_table(store)
        .read()
        .join(header_files_df, "file_path", "left_semi")
    )
    prior_batch_ids = {
        row.batch for row in pending_batches_df.select("batch").distinct().collect()
    } - {batch_id}
    if not prior_batch_ids:
        return incoming_df
    return incoming_df.unionByName(
        filter_by_ids(
            store.read_appended(PENDING_LINES_TABLE, prior_batch_ids), header_files_df
        )
    )


def read_ingested_entries(store: Store) -> DataFrame:
    return store.read_appended(ENTRIES_TABLE)


def ingestion_status(store: Store) -> DataFrame:
    """Return header presence, line counts by status, and entry count and sum for each file seen."""

    def aggregate_by_file(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("file_path").agg(*map(expr, agg_exprs))

    batch_counts_df = store.read_appended(LINE_COUNTS_TABLE)
    line_counts_df = aggregate_by_file(
        batch_counts_df,
        "sum(n_accepted) AS n_accepted",
        "sum(n_rejected) AS n_rejected",
    )
    ever_pending_df = aggregate_by_file(
        store.read_appended(PENDING_LINES_TABLE), "count(*) AS n_waiting"
    )
    still_pending_df = ever_pending_df.join(
        _headers_table(store).read(), "file_path", "left_anti"
    )
    entry_stats_df = aggregate_by_file(
        read_ingested_entries(store), "count(*) AS n_entries", "sum(value) AS value_sum"
    )
    header_files_df = (
        _headers_table(store).read().selectExpr("file_path", "true AS has_header")
    )
    return (
        header_files_df.join(line_counts_df, "file_path", "right")
        .join(still_pending_df, "file_path", "left")
        .join(entry_stats_df, "file_path", "left")
        .fillna(0)
        .fillna(False)
    )


def _headers_table(store: Store) -> KeyedTable:
    return KeyedTable(store, HEADERS_TABLE, ["file_path"])


def _pending_batches_table(store: Store) -> KeyedTable:
    """Return the table that records which batches appended pending lines for each file."""
    return KeyedTable(store, PENDING_BATCHES_TABLE, ["file_path", "batch"])
