"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per allowed epoch. An
entry's virtual finish time is its source's cumulative word count, including the entry, divided by
the source's target. Sorting all entries by that time interleaves the sources proportionally, and
the stream is truncated at the word budget. Both running sums are computed over range partitions,
so they scale to sources of any size, and neither shuffles the document text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    to_json,
    try_element_at,
    xxhash64,
)

from regweave.execution import materialize
from regweave.llm.corpus import WORD, doc_id, document_key, to_keyed_rows, text_or_empty
from regweave.operators.joins import broadcast_if_small, salted_join
from regweave.operators.ordering import with_row_number, with_running_aggregates


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` either maps source names to weights (0 for unlisted sources), or is a sequence
    assigned round-robin to the sources in code-point order, nulls last. The budget is
    ``budget_share`` times the total word count. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and an epoch"
            )


class MixPlan(NamedTuple):
    """Per-document sample counts and the schedule of a data mix.

    ``documents`` has one row per input row: doc_id, size, source_size, target, taken, repeats.
    ``schedule`` has one row per sampled copy: doc_id, epoch, finish time and ``offset``, the number
    of words before it in the mixed stream. Both include the document's ``key``.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Compute how many times to sample each row of ``docs`` (doc_id, text, source).

    Documents are never split, so a source may miss its target by about one document. Null is
    treated as a regular source. Text that is null or has no words has size 0 and is never sampled.
    Rows with null or duplicate ids are separate documents. Other columns are ignored. The result
    depends only on the rows and the seed, not on row order or partitioning. Texts may be of any
    length, and empty input produces empty output.
    """
    doc_sizes = materialize(
        _compute_document_sizes(docs).withColumn("row", monotonically_increasing_id())
    )
    targets, budget = _compute_source_targets(doc_sizes, config)
    rows = salted_join(
        doc_sizes, targets, "source", col("row"), "64 + octet_length(source)"
    )
    schedule = _build_schedule(rows.where("size > 0 AND target > 0"), budget, config)
    rows_with_counts = rows.join(schedule.groupBy("row").count(), "row", "left")
    documents = rows_with_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(count, 0) AS taken",
        "coalesce(count, 0) AS repeats",
        "key",
    )
    return MixPlan(
        documents, schedule.select("doc_id", "epoch", "finish", "offset", "size", "key")
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it."""
    sample_counts = plan_mix(docs, config).documents.groupBy("key")
    sample_counts = sample_counts.agg(
        expr("count(*) AS rows"), F.sum("repeats").alias("repeats")
    )
    sample_counts = materialize(sample_counts.where("repeats > 0"))
    rows = to_keyed_rows(docs, "source")
    evenly_sampled = rows.join(
        broadcast_if_small(sample_counts.where("repeats % rows = 0")), "key"
    )
    sampled = evenly_sampled.selectExpr("row", "repeats DIV rows AS copies")
    # If the budget cutoff falls within a group of duplicate rows, some of them get one extra copy.
    uneven_counts = sample_counts.where("repeats % rows > 0")
    if not uneven_counts.isEmpty():
        duplicates = materialize(rows.join(broadcast_if_small(uneven_counts), "key"))
        numbered = with_row_number(duplicates, ["key"], [to_json("row")], "place")
        copies_expr = "repeats DIV rows + int(place < repeats % rows) AS copies"
        sampled = sampled.unionByName(numbered.selectExpr("row", copies_expr))
    return sampled.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
        "row.*"
    )


def compute_reading_order(
    mixed_docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the fair queueing order of ``mix_documents`` output, regardless of storage order.

    Return doc_id, ``epoch`` and stream ``position`` for each row. Each source's queue follows the
    original sampling order and is weighted by the number of words it contributed.
    """
    sample_counts = materialize(
        _compute_document_sizes(mixed_docs)
        .groupBy("doc_id", "key", "source", "size")
        .count()
    )
    source_totals = sample_counts.groupBy("source").agg(
        expr("greatest(sum(size * count), 1) AS given")
    )
    entries = salted_join(
        sample_counts, source_totals, "source", col("key"), "64 + octet_length(source)"
    )
    entries = entries.selectExpr("*", "explode(sequence(0, count - 1)) AS epoch")
    queued = with_running_aggregates(
        entries, ["source"], ["epoch", *_shuffle_keys(config)], ahead=("sum", "size")
    )
    finish_times = queued.selectExpr(
        "doc_id", "key", "epoch", "(ahead + size) / given AS finish"
    )
    stream = with_row_number(
        finish_times, [], ["finish", "key", "epoch"], "position", math.inf
    )
    return stream.select("doc_id", "epoch", "position")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_id(),
        document_key("source"),
        expr("coalesce('0' || string(source), '1') AS source"),
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
    )


def _shuffle_keys(config: MixConfig) -> list[Column]:
    return [xxhash64(lit(config.seed), "key"), col("key")]


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        source_keys = ["1" if name is None else f"0{name}" for name in config.weights]
        weights = map_from_arrays(
            lit(source_keys), lit([*map(float, config.weights.values())])
        )
        return coalesce(try_element_at(weights, col("source")), lit(0.0))
    return lit([*map(float, config.weights)])[
        (col("place") % len(config.weights)).cast("int")
    ]


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's size and target word count, and the sum of the targets.

    Targets are allocated by water-filling: each is ``min(level * weight, cap)``. Each candidate
    level assumes that the first sources to saturate are capped and that the others split the
    remaining budget by weight. No candidate exceeds the true level, so the maximum is correct.
    """
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    n_sources = source_sizes.count()
    sources = with_row_number(
        source_sizes, [], ["source"], "place", n_sources
    ).withColumns(
        {
            "weight": _source_weight(config),
            "cap": col("source_size") * config.max_epochs,
        }
    )
    sources = materialize(sources)
    totals = sources.selectExpr(
        "sum(source_size)", "sum(if(weight > 0, cap, 0))"
    ).first()
    total_words, available_words = (total or 0 for total in totals)
    budget = float(min(config.budget_share * total_words, available_words))
    saturation_order_desc = [expr("cap / weight").desc(), "source"]
    running_sums = {"open_caps": ("sum", "cap"), "open_weight": ("sum", "weight")}
    candidates = with_running_aggregates(
        sources.where("weight > 0"),
        [],
        saturation_order_desc,
        n_sources,
        True,
        **running_sums,
    )
    candidate_level = (col("open_caps") + (budget - available_words)) / col(
        "open_weight"
    )
    level = candidates.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(col("weight") * level, col("cap").cast("double")).alias("target")
    return sources.select("source", "source_size", target), budget


def _build_schedule(rows: DataFrame, budget: float, config: MixConfig) -> DataFrame:
    """Return the queue entries with at least half of their words within the budget."""
    queued = with_running_aggregates(
        rows,
        ["source"],
        [*_shuffle_keys(config), "row"],
        math.inf,
        ahead=("sum", "size"),
    )
    entries = queued.selectExpr(
        "*", f"explode(sequence(0, {config.max_epochs - 1})) AS epoch"
    )
    finish_expr = "(epoch * source_size + ahead + size) / target AS finish"
    finish_times = entries.selectExpr(
        "doc_id", "key", "row", "size", "epoch", finish_expr
    )
    sort_keys = ["finish", "key", "row", "epoch"]
    stream = with_running_aggregates(
        finish_times, [], sort_keys, math.inf, offset=("sum", "size")
    )
    return stream.where(col("offset") + col("size") / 2 <= budget)
