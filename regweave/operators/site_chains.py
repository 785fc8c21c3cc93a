"""Find the highest-scoring chain of non-overlapping motif sites in a sequence of any length.

The gap penalty per base is constant, so only one of the chains ending before a given position is
worth extending. Long sequences are therefore processed segment by segment, carrying over only
that chain, the best chain so far and the few that extend into the next segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regweave.execution import repartition_by_keys, register_pickle_by_value

register_pickle_by_value(__name__)

SITES_TYPE = "array<struct<start: bigint, end: bigint, score: double>>"
BEST_CHAIN_SCHEMA = "feature string, target string, score float, n_sites int, first_base bigint, end_base bigint"
FOLD_KEYS = ["target", "cut_from", "band"]


def find_best_chains(segments: DataFrame, gap: float, n_buckets: int = 1) -> DataFrame:
    """Return the best chain's ``score``, ``n_sites`` and bounds per ``feature`` and sequence.

    The stored ``segments`` have one row per feature and segment of a ``target``, with the ``sites``
    that start between its ``offset`` and the next. ``cut_from`` distinguishes a target's sequences,
    and is null for single-segment sequences. A link costs ``link_cost`` plus its length divided by
    ``gap``. The features of a long sequence are hashed into ``n_buckets`` independent groups.
    """

    def process_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = _Chains.of_sites(batch["sites"], np.arange(len(batch)))
            chains = _Chains.none().extended(sites, batch["link_cost"].to_numpy(), gap)
            yield chains.report(batch["feature"], batch["target"])

    def process_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (target, *_), group in groupby(_iter_segments(batches), itemgetter(0)):
            yield _fold_segments(target, map(itemgetter(1), group), gap)

    bucket = f"pmod(xxhash64(feature), {n_buckets}) AS band"
    split = segments.where("cut_from IS NOT NULL AND (offset = 0 OR size(sites) > 0)")
    split = repartition_by_keys(
        split.selectExpr("*", bucket), *FOLD_KEYS
    ).sortWithinPartitions(*FOLD_KEYS, "offset")
    unsplit = segments.where("cut_from IS NULL")
    return unsplit.mapInArrow(process_unsplit, BEST_CHAIN_SCHEMA).union(
        split.mapInArrow(process_split, BEST_CHAIN_SCHEMA)
    )


class _Chains(NamedTuple):
    """Columnar chains, each with a ``row`` index, its ``first`` base and its last site's ``end``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    n_sites: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls) -> _Chains:
        return cls(*np.zeros((4, 0), np.int64), np.zeros(0, np.int32), np.zeros(0))

    @classmethod
    def of_sites(cls, site_lists: pa.ListArray, rows: np.ndarray) -> _Chains:
        sites = site_lists.flatten()
        start, end, score = (
            sites.field(name).to_numpy() for name in ("start", "end", "score")
        )
        rows = np.repeat(rows, site_lists.value_lengths().to_numpy())
        return cls(rows, start, end, start, np.ones(len(rows), np.int32), score)

    def where(self, indexer: np.ndarray) -> _Chains:
        return self._make(column[indexer] for column in self)

    def extended(self, sites: _Chains, link_costs: np.ndarray, gap: float) -> _Chains:
        """Add the best chain ending at each of the subsequent ``sites``, vectorized across rows."""
        combined = self._make(map(np.concatenate, zip(self, sites)))
        order = np.lexsort((combined.score, combined.end, combined.start, combined.row))
        rows, starts, ends, first_bases, lengths, scores = chains = combined.where(
            order
        )
        is_new = order >= len(self.row)

        # Event indices below len(rows) are ends, which sort before starts at the same position.
        events = np.lexsort((np.append(ends, starts), np.tile(rows, 2)))
        event_ranks = np.arange(len(events)) - 2 * np.searchsorted(
            rows, np.repeat(rows, 2)
        )
        best_scores = np.full(len(link_costs), -np.inf)
        best_indices = np.zeros(len(link_costs), np.intp)
        for current in np.split(
            events[np.argsort(event_ranks)], np.cumsum(np.bincount(event_ranks))
        ):
            ending = current[current < len(rows)]
            starting = current[current >= len(rows)] - len(rows)
            adjusted_scores = scores[ending] + ends[ending] / gap
            is_better = adjusted_scores > best_scores[rows[ending]]
            ending = ending[is_better]
            best_scores[rows[ending]], best_indices[rows[ending]] = (
                adjusted_scores[is_better],
                ending,
            )
            gains = (
                best_scores[rows[starting]]
                - starts[starting] / gap
                - link_costs[rows[starting]]
            )
            should_link = (gains > 0) & is_new[starting]
            linked = starting[should_link]
            predecessors = best_indices[rows[linked]]
            scores[linked] += gains[should_link]
            lengths[linked], first_bases[linked] = (
                lengths[predecessors] + 1,
                first_bases[predecessors],
            )
        return chains

    def needed_from(self, position: int, gap: float) -> _Chains:
        """Prune chains that can't affect the result if no remaining site starts before ``position``."""
        is_needed = self.end > position
        ended = np.flatnonzero(~is_needed)
        adjusted_scores = self.score[ended] + self.end[ended] / gap
        is_needed[
            ended[
                _argmax_per_row(
                    self.row[ended], adjusted_scores, -self.end[ended], -ended
                )
            ]
        ] = True
        is_needed[_argmax_per_row(self.row, self.score)] = True
        return self.where(is_needed)

    def report(self, features: pa.Array, targets: pa.Array) -> pa.RecordBatch:
        """Return each row's best chain, breaking ties by the latest start of the last site."""
        best_indices = _argmax_per_row(self.row, self.score)
        index_by_row = np.full(len(features), -1)
        index_by_row[self.row[best_indices]] = best_indices
        take_indices = pa.array(index_by_row, mask=index_by_row < 0)
        columns = {
            "score": pa.array(self.score.astype(np.float32))
            .take(take_indices)
            .fill_null(0),
            "n_sites": pa.array(self.n_sites).take(take_indices).fill_null(0),
            "first_base": pa.array(self.first).take(take_indices),
            "end_base": pa.array(self.end).take(take_indices),
        }
        return pa.record_batch({"feature": features, "target": targets} | columns)


def _argmax_per_row(rows: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the last index of the lexicographic maximum of ``sort_keys`` for each distinct row."""
    order = np.lexsort((*reversed(sort_keys), rows))
    return order[np.diff(rows[order], append=-1) != 0]


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Yield the fold key and batch slice for each run of rows from the same segment."""
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in (*FOLD_KEYS, "offset")))
        row_offset = 0
        for (*fold_key, _), rows in groupby(keys):
            segment = batch.slice(row_offset, len(list(rows)))
            row_offset += len(segment)
            yield fold_key, segment


def _fold_segments(
    target: str, segments: Iterable[pa.RecordBatch], gap: float
) -> pa.RecordBatch:
    chains = _Chains.none()
    feature_index = {}
    link_costs = {}
    for segment in segments:
        features = segment["feature"].to_pylist()
        rows = np.array(
            [
                feature_index.setdefault(feature, len(feature_index))
                for feature in features
            ]
        )
        link_costs.update(zip(features, segment["link_cost"].to_pylist()))
        sites = _Chains.of_sites(segment["sites"], rows)
        costs = np.array(list(link_costs.values()))
        chains = chains.needed_from(segment["offset"][0].as_py(), gap).extended(
            sites, costs, gap
        )
    key_columns = list(feature_index), [target] * len(feature_index)
    return chains.report(*(pa.array(values, pa.string()) for values in key_columns))
