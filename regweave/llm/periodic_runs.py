"""Find and collapse periodic runs of words, such as repetition loops in generated or scraped text.

Each text is compressed into a grammar (see ``repair_grammar``). Every run crosses the boundary of
the lowest derivation tree node that fully contains it. Runs crossing each rule's boundary are
therefore computed once, shifted to every occurrence of the rule, and merged. This finds all runs
of all periods. Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import (
    combine_hashes,
    dense_codes,
    run_starts,
    splitmix64,
    split_batches,
    split_words,
    expand_ranges,
    slice_by_size,
)
from regweave.llm.corpus import doc_id, text_or_empty
from regweave.llm.repair_grammar import Derivation, build_derivation

register_pickle_by_value(__name__)

RUN_SCHEMA = "struct<start: long, length: long, period: long>"
CANDIDATES_PER_BATCH = 1 << 18


class PeriodicRuns(NamedTuple):
    """Half-open spans from ``start`` to ``stop`` in which words ``period`` apart are identical."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def where(self, selector: np.ndarray) -> PeriodicRuns:
        return self._make(column[selector] for column in self)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return doc_id, ``runs`` and the ``collapsed`` text for each row of ``docs`` (doc_id, text).

    A run is a maximal span of at least ``min_words`` words that repeats its smallest ``period`` at
    least twice. ``runs`` lists each run's ``start`` word index, ``length`` and ``period``, sorted
    by start and then period. ``collapsed`` drops every word that lies past the first period of any
    run and joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. A null text has no words. Each text,
    however long, is loaded in full by one task. Ids are passed through, so nulls and duplicates are
    allowed. Empty input gives empty output, and other columns are ignored.
    """

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_collapse_batch(batch, min_words) for batch in split_batches(batches))

    schema = f"doc_id long, runs array<{RUN_SCHEMA}>, collapsed string"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(collapse_partition, schema)


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> PeriodicRuns:
    """Return all runs in the texts delimited by ``bounds``, sorted by start and period.

    See ``build_derivation`` for the format of ``words``.
    """
    nodes = build_derivation(words, bounds)
    nodes = nodes.where(nodes.stop - nodes.start >= min_words)
    nodes = nodes.where(np.argsort(nodes.rule, kind="stable"))
    rule_offsets = run_starts(nodes.rule)
    rule_indices, crossing_runs = _find_crossing_runs(
        words, nodes.where(rule_offsets), min_words
    )
    n_uses = np.diff(rule_offsets, append=len(nodes.rule))[rule_indices]
    uses = expand_ranges(rule_offsets[rule_indices], n_uses)
    run_indices = np.repeat(np.arange(len(rule_indices)), n_uses)
    shift = nodes.start[uses] - nodes.start[rule_offsets[rule_indices[run_indices]]]
    start, stop, period = crossing_runs.where(run_indices)
    return _merge_runs(PeriodicRuns(start + shift, stop + shift, period))


class _CommonExtensionIndex:
    """Longest common extension index, using fingerprints of all spans of 1, 2, 4, … words.

    Each fingerprint combines those of its two halves non-linearly, which avoids the systematic
    collisions that Thue-Morse sequences cause in polynomial hashes.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._levels = [splitmix64(words.astype(np.uint64) + np.uint64(1))]

    def reach(
        self, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return match lengths starting at (or ending before) ``a`` and ``b``, up to ``max_lengths``."""
        lengths = np.zeros(len(a), np.int64)

        def extend_matches(active: np.ndarray, level: int) -> np.ndarray:
            active = active[lengths[active] + (1 << level) <= max_lengths[active]]
            if len(active):
                offsets = (
                    -lengths[active] - (1 << level) if backwards else lengths[active]
                )
                fingerprints = self._level(level)
                active = active[
                    fingerprints[a[active] + offsets]
                    == fingerprints[b[active] + offsets]
                ]
                lengths[active] += 1 << level
            return active

        # Exponential search: double the stride while spans match, then halve it to refine.
        active_by_level = [np.arange(len(a))]
        while len(active_by_level[-1]):
            active_by_level.append(
                extend_matches(active_by_level[-1], len(active_by_level) - 1)
            )
        for level in reversed(range(len(active_by_level) - 2)):
            extend_matches(active_by_level[level + 1], level)
        return lengths

    def _level(self, level: int) -> np.ndarray:
        while len(self._levels) <= level:
            previous_level = self._levels[-1]
            half_width = 1 << (len(self._levels) - 1)
            self._levels.append(
                combine_hashes(
                    [previous_level[:-half_width], previous_level[half_width:]]
                )
            )
        return self._levels[level]


def _find_crossing_runs(
    words: np.ndarray, rules: Derivation, min_words: int
) -> tuple[np.ndarray, PeriodicRuns]:
    """Return rule indices and the runs crossing those rules' boundaries, clipped to each rule.

    A run spans at least two periods, so the word after the boundary recurs one period to its left
    or right. Only the distances to that word's other occurrences in the rule are tried as periods.
    """
    word_index = np.sort(words << 32 | np.arange(len(words)))
    extensions = _CommonExtensionIndex(words)
    anchors = words[rules.boundary] << 32
    lower, upper = (
        np.searchsorted(word_index, anchors | bound)
        for bound in (rules.start, rules.stop)
    )
    results = [np.zeros((4, 0), np.int64)]
    for chunk in slice_by_size(upper - lower, CANDIDATES_PER_BATCH):
        counts = upper[chunk] - lower[chunk]
        rule_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        positions = word_index[expand_ranges(lower[chunk], counts)] & 0xFFFFFFFF
        period = np.abs(positions - rules.boundary[rule_indices])
        is_valid = (period > 0) & (
            2 * period <= rules.stop[rule_indices] - rules.start[rule_indices]
        )
        rule_indices = rule_indices[is_valid]
        period = period[is_valid]
        nodes = rules.where(rule_indices)
        left = np.minimum(positions[is_valid], nodes.boundary)
        right = left + period
        start = left - extensions.reach(left, right, left - nodes.start, backwards=True)
        stop = right + extensions.reach(
            left, right, nodes.stop - right, backwards=False
        )
        is_run = (stop - start >= np.maximum(min_words, 2 * period)) & (
            start < nodes.boundary
        )
        results.append(
            _keep_smallest_periods(
                np.stack([rule_indices, start, stop, period])[:, is_run]
            )
        )
    rule_indices, *columns = np.hstack(results)
    return rule_indices, PeriodicRuns(*columns)


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate (rule, start, stop, period) columns, keeping each span's smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_runs(fragments: PeriodicRuns) -> PeriodicRuns:
    """Merge run fragments that have the same period and overlap by at least one period."""
    fragments = fragments.where(np.lexsort((fragments.start, fragments.period)))
    period_key = fragments.period << 32
    max_stop = np.maximum.accumulate(period_key | fragments.stop)
    group_starts = np.flatnonzero(
        period_key + fragments.start + fragments.period > np.append(-1, max_stop)[:-1]
    )
    runs = fragments.where(group_starts)._replace(
        stop=np.maximum.reduceat(fragments.stop, group_starts)
    )
    return runs.where(np.lexsort((runs.period, runs.start)))


def _collapse_batch(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    bounds = words.bounds(len(batch))
    runs = find_runs(dense_codes(words.owners << 32 | words.codes), bounds, min_words)
    fields = {
        "start": runs.start - bounds[words.owners[runs.start]],
        "length": runs.stop - runs.start,
        "period": runs.period,
    }
    drop_bounds = runs.start + runs.period, runs.stop
    start_counts, stop_counts = (
        np.bincount(bound, minlength=len(words.codes) + 1) for bound in drop_bounds
    )
    keep_indices = np.flatnonzero(np.cumsum(start_counts - stop_counts)[:-1] == 0)

    def group_by_text(positions: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, bounds).astype(np.int32), values
        )

    columns = {
        "doc_id": batch["doc_id"],
        "runs": group_by_text(runs.start, pa.record_batch(fields).to_struct_array()),
        "collapsed": pc.binary_join(
            group_by_text(
                keep_indices, words.vocabulary.take(words.codes[keep_indices])
            ),
            " ",
        ),
    }
    return pa.record_batch(columns)
