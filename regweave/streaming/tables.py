"""Streaming upserts of cell coverage, step metrics and motif scores into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, lit, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from regweave.functions.numbers import parse_finite_number
from regweave.operators import resources
from regweave.operators.accessibility import MIN_OPEN_FRAGMENTS
from regweave.operators.matrices import CELL_KEYS
from regweave.sources.keyed_table import KeyedTable
from regweave.sources.store import Store
from regweave.streaming.arrivals import start


def cell_coverage_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "cell_coverage", CELL_KEYS)


def track_cell_coverage(
    counts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each cell's entry count, fragment total and open peak count, ignoring duplicates."""
    fragments = coalesce(parse_finite_number("raw_value"), lit(0.0))
    entry = struct("peak", fragments.alias("fragments"))
    # State is one serialized set per cell. Entries are deduplicated before the only shuffle.
    cell_values_df = counts.groupBy(*CELL_KEYS).agg(
        sort_array(collect_set(entry))["fragments"].alias("values"),
        expr("max(loaded_at) AS last_loaded_at"),
    )
    coverage_df = cell_values_df.selectExpr(
        *CELL_KEYS,
        "bigint(size(values)) AS n_entries",
        "aggregate(values, 0D, (total, value) -> total + value) AS raw_total",
        f"bigint(size(filter(values, value -> value >= {MIN_OPEN_FRAGMENTS}))) AS n_open",
        "raw_total > 0 AS is_covered",
        "last_loaded_at",
    )
    table = cell_coverage_table(store)
    return start(coverage_df, store, table.name, table.merge, every)


def step_metrics_table(store: Store) -> KeyedTable:
    """Return the step metrics table.

    A step's last file by name takes precedence, so a retry overwrites all of its metrics.
    """
    return KeyedTable(
        store, "step_metrics", resources.STEP_KEYS, precedence=["file_name"]
    )


def track_step_metrics(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each step's resource metrics. Streaming state is one row per log file."""
    table = step_metrics_table(store)
    return start(
        resources.parse_file_metrics(lines),
        store,
        table.name,
        table.merge_contenders,
        every,
    )


def motif_scores_table(store: Store) -> KeyedTable:
    """Return the table that keeps the latest score per key, regardless of arrival order."""
    keys = ["species", "motif_id", "region_id"]
    precedence = ["written_at", "score", "file_name"]
    return KeyedTable(store, "motif_scores", keys, precedence, is_bucketed=True)


def track_motif_scores(
    scores: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming shards and corrections into the score table, which is the only state."""
    table = motif_scores_table(store)
    updates_df = scores.select(*table.keys, "score", "written_at", "file_name")
    return start(updates_df, store, table.name, table.merge_contenders, every)
