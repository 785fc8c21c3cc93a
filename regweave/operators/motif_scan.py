"""Score DNA sequences against motifs.

Sequences are split into pieces of bounded length, and pieces and motifs are batched into tiles,
so a broad peak is distributed across many tasks. Within a tile, NumPy scans all pieces with all
matrices of the same width at once, using 4-mer lookup tables.

``sequences`` have a ``target`` name and a ``sequence``, or are :class:`GenomeRegions`. ``motifs``
have a ``feature`` name and count ``matrices``. A site's score is the log-odds of its bases under a
matrix, or its reverse complement, against the background. Non-ACGT characters score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr

from regweave.execution import materialize, register_pickle_by_value
from regweave.figures import measure, with_metrics_from
from regweave.functions.statistics import array_sum
from regweave.functions.text import count_letters
from regweave.operators.sequences import with_sequence
from regweave.operators.site_chains import SITES_TYPE, find_best_chains
from regweave.operators.tiling import Axis, map_tiles

register_pickle_by_value(__name__)

BASES_PER_PIECE = 4096
PIECES_PER_TILE = 128
MOTIFS_PER_TILE = 512
SCORES_PER_STEP = 1 << 17
UNKNOWN_BASE_CODE = 4
KMER_LENGTH = 4

MAX_MATRIX_WIDTH_EXPR = "max(array_max(transform(matrices, matrix -> size(matrix))))"
SEQUENCE_BYTES_EXPR = r"binary(regexp_replace(sequence, r'[^\x00-\x7F]', 'N'))"


@dataclass(frozen=True)
class ScanOptions:
    """``padding`` bases at each end only affect the background; ``mask`` masks lowercase bases."""

    padding: int = 0
    mask: bool = False
    pseudocount: float = 0.375


class GenomeRegions(NamedTuple):
    """Regions read piece by piece from genome ``chunks``, without assembling full sequences.

    ``intervals`` are distinct and lie within their ``chrom_size``. Several may share a ``target``.
    """

    intervals: DataFrame
    chunks: DataFrame


Sequences = DataFrame | GenomeRegions


def score_best_sites(
    sequences: Sequences, motifs: DataFrame, options: ScanOptions
) -> DataFrame:
    """Return ``feature``, ``target`` and the best site ``score`` (at least 0) per sequence.

    The background is the base composition of the whole padded sequence. Scores are materialized.
    """
    pieces = _pieces(sequences, motifs, options, reach=None)
    piece_scores = materialize(
        _scan(pieces, motifs, partial(_score_tile_sites, options), "score float")
    )
    split_groups = piece_scores.where("cut_from IS NOT NULL").groupBy(
        "feature", "target", "cut_from"
    )
    merged_scores = materialize(split_groups.agg(expr("max(score) AS score")))
    return (
        piece_scores.where("cut_from IS NULL")
        .unionByName(merged_scores)
        .drop("cut_from")
    )


def score_best_clusters(
    sequences: Sequences,
    motifs: DataFrame,
    options: ScanOptions,
    gap: float,
    reach: int,
) -> DataFrame:
    """Find and materialize the best chain of non-overlapping sites per motif and sequence.

    Loosely following Frith, Li and Weng (2003), sites in a cluster are separated by exponential
    gaps with mean ``gap``, and each matches any of the motif's m matrices on either strand. The
    chain score is the sum of its site scores minus ``ln(2 * m * gap) + distance / gap`` per link.
    The background at a base is the composition within ``reach`` of it. ``first_base`` and
    ``end_base`` bound the chain within the unpadded sequence; they are null if ``n_sites`` is 0.
    """
    pieces = _pieces(sequences, motifs, options, reach)
    schema = f"offset bigint, link_cost double, sites {SITES_TYPE}"
    candidates = materialize(
        _scan(
            pieces, motifs, partial(_find_chain_candidates, options, gap, reach), schema
        )
    )
    n_bands = measure(motifs) // MOTIFS_PER_TILE + 1
    return materialize(
        find_best_chains(candidates, gap, n_bands), replacing=[candidates]
    )


def _pieces(
    sequences: Sequences, motifs: DataFrame, options: ScanOptions, reach: int | None
) -> DataFrame:
    """Split the unpadded sequences into pieces, with the data needed for their background.

    A piece covers ``n_own`` site start positions from its ``offset``, and has ``n_core`` bases to
    scan after ``n_before`` bases of context. ``cut_from`` is null if the sequence was not split.
    """
    overlap = (measure(motifs, MAX_MATRIX_WIDTH_EXPR) or 1) - 1
    context = reach or 0
    if isinstance(sequences, GenomeRegions):
        return _extract_genome_segments(sequences, options, overlap, context)
    encoded = sequences.select(
        "target",
        expr(f"{SEQUENCE_BYTES_EXPR} AS letters"),
        _count_bases("sequence", options),
        expr(f"greatest(length(sequence) - {2 * options.padding}, 0) AS n"),
    )
    context_start = f"greatest({options.padding} + offset - {context}, 0)"
    encoded = encoded.selectExpr(
        "*", f"if(n > {BASES_PER_PIECE}, xxhash64(letters), NULL) AS cut_from"
    )
    offsets = f"explode(sequence(0, greatest(n - 1, 0), {BASES_PER_PIECE})) AS offset"
    return encoded.selectExpr("*", offsets).selectExpr(
        "target",
        "cut_from",
        "offset",
        "base_counts",
        f"{BASES_PER_PIECE} AS n_own",
        f"least(n - offset, {BASES_PER_PIECE + overlap}) AS n_core",
        f"{options.padding} + offset - {context_start} AS n_before",
        f"substr(letters, {context_start} + 1, n_before + n_core + {context}) AS piece",
    )


def _extract_genome_segments(
    regions: GenomeRegions, options: ScanOptions, overlap: int, context: int
) -> DataFrame:
    """Extract pieces directly from the genome, so no row ever holds more than one piece.

    Each piece counts the bases in its own range; the first and last also count the adjacent
    padding. Only those four counts are aggregated per region.
    """
    padding = options.padding
    margin = max(options.padding, context)
    offsets = f"explode(sequence(0L, chrom_end - chrom_start - 1, {BASES_PER_PIECE}L)) AS offset"
    spans = regions.intervals.selectExpr(
        "*", "chrom_end - chrom_start AS n", offsets
    ).selectExpr(
        "*",
        f"if(n > {BASES_PER_PIECE}, xxhash64(chrom, chrom_start, chrom_end), NULL) AS cut_from",
        f"least(n - offset, {BASES_PER_PIECE + overlap}) AS n_core",
        f"least(offset + {padding}, if(offset = 0, {margin}, {context})) AS n_before",
        f"n - offset <= {BASES_PER_PIECE} AS is_last",
        f"least(n - offset - n_core + {padding}, if(is_last, {margin}, {context})) AS n_after",
    )
    piece_bounds = {
        "chrom_start": expr("chrom_start + offset - n_before"),
        "chrom_end": expr("chrom_start + offset + n_core + n_after"),
    }
    count_start = "if(offset = 0, 0, n_before)"
    count_end = f"if(is_last, length(sequence), n_before + {BASES_PER_PIECE})"
    extracted = with_sequence(spans.withColumns(piece_bounds), regions.chunks)
    extracted = extracted.selectExpr(
        "*",
        f"substr(sequence, {count_start} + 1, {count_end} - {count_start}) AS owned",
    ).select(
        *("target", "cut_from", "offset", "n_core", "n_before"),
        expr(f"{BASES_PER_PIECE} AS n_own"),
        expr(f"{SEQUENCE_BYTES_EXPR} AS piece"),
        _count_bases("owned", options),
    )
    pieces = materialize(extracted)
    region_keys = ["target", "cut_from"]
    totals = pieces.where("cut_from IS NOT NULL").groupBy(*region_keys)
    totals = totals.agg(
        array_sum("base_counts", 4).cast("array<bigint>").alias("totals")
    )
    counts = coalesce("totals", "base_counts")
    with_counts = pieces.join(totals, region_keys, "left").withColumn(
        "base_counts", counts
    )
    return with_metrics_from(pieces, with_counts.drop("totals"))


def _count_bases(column: str, options: ScanOptions) -> Column:
    bases = (base if options.mask else base + base.lower() for base in "ACGT")
    return array(*(count_letters(column, base) for base in bases)).alias("base_counts")


def _scan(
    pieces: DataFrame, motifs: DataFrame, score: partial, schema: str
) -> DataFrame:
    def score_tile(piece_rows: pa.Table, motif_rows: pa.Table) -> pa.Table:
        piece_rows = piece_rows.sort_by(
            [(c, "ascending") for c in ("target", "offset", "piece")]
        )
        matrices = [
            motif_matrices or []
            for motif_matrices in motif_rows["matrices"].to_pylist()
        ]
        results = score(piece_rows.to_pylist(), matrices)
        piece_indices, motif_indices = np.indices(
            (len(piece_rows), len(motif_rows))
        ).reshape(2, -1)
        key_columns = {
            name: piece_rows[name].take(piece_indices)
            for name in ("target", "cut_from")
        }
        return pa.table(
            {"feature": motif_rows["feature"].take(motif_indices)}
            | key_columns
            | results
        )

    return map_tiles(
        Axis(pieces, ["target", "offset", "piece"], PIECES_PER_TILE),
        Axis(motifs.select("feature", "matrices"), ["feature"], MOTIFS_PER_TILE),
        score_tile,
        f"feature string, target string, cut_from bigint, {schema}",
    )


class _ConcatenatedSegments:
    """A tile's pieces, concatenated without their flanking context."""

    def __init__(
        self, pieces: list[dict], options: ScanOptions, reach: int | None
    ) -> None:
        byte_to_code = np.full(256, UNKNOWN_BASE_CODE, np.intp)
        for bases in (b"ACGT",) if options.mask else (b"ACGT", b"acgt"):
            byte_to_code[list(bases)] = range(4)
        core_codes = [np.zeros(0, np.intp)]
        backgrounds = [np.zeros(1)]
        start_masks = [np.zeros(0, bool)]
        for piece in pieces:
            codes = byte_to_code[np.frombuffer(piece["piece"], np.uint8)]
            core_indices = piece["n_before"] + np.arange(piece["n_core"])
            core_codes.append(codes[core_indices])
            backgrounds.append(
                _log_background(codes, core_indices, piece["base_counts"], reach)
            )
            start_masks.append(np.arange(len(core_indices)) < piece["n_own"])
        self.is_own = np.concatenate(start_masks)
        self.pseudocount = options.pseudocount
        self.bounds = np.cumsum([len(core) for core in core_codes])
        self.owner = np.repeat(np.arange(len(pieces)), np.diff(self.bounds))
        self.background_before = np.cumsum(np.concatenate(backgrounds))
        codes = np.concatenate([*core_codes, np.full(KMER_LENGTH, UNKNOWN_BASE_CODE)])
        self.words = sum(
            codes[i : len(self.owner) + i] * 5 ** (KMER_LENGTH - 1 - i)
            for i in range(KMER_LENGTH)
        )

    def sites(
        self, motifs: list
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Yield best-strand ``(starts, width, motif_indices, scores[start, matrix])`` batches."""
        by_width = defaultdict(list)
        for motif_index, matrices in enumerate(motifs):
            for counts in matrices:
                by_width[len(counts)].append((motif_index, counts))
        max_widths = (
            self.bounds[1:][self.owner] - np.arange(len(self.owner))
        ) * self.is_own
        for width, group in by_width.items():
            motif_indices, counts = map(np.array, zip(*group))
            tables = _build_kmer_tables(counts, self.pseudocount)
            valid_starts = np.flatnonzero(max_widths >= width)
            batch_size = max(1, SCORES_PER_STEP // (2 * len(group)))
            for batch_start in range(0, len(valid_starts), batch_size):
                starts = valid_starts[batch_start : batch_start + batch_size]
                strand_scores = tables[0].take(self.words[starts], axis=0)
                for index in range(1, len(tables)):
                    strand_scores += tables[index].take(
                        self.words[starts + KMER_LENGTH * index], axis=0
                    )
                scores = np.maximum(
                    strand_scores[:, : len(group)], strand_scores[:, len(group) :]
                )
                background = (
                    self.background_before[starts + width]
                    - self.background_before[starts]
                )
                yield starts, width, motif_indices, scores - background[:, None]


def _log_background(
    codes: np.ndarray,
    core_indices: np.ndarray,
    base_counts: list[int],
    reach: int | None,
) -> np.ndarray:
    """Return the log of each core base's smoothed local or sequence-wide frequency."""
    core_codes = np.minimum(codes[core_indices], 3)
    if reach is None:
        counts = np.array(base_counts)
        log_freqs = np.log((counts + 1) / (counts.sum() + 4))[core_codes]
    else:
        cumulative_counts = np.cumsum(
            np.arange(4)[:, None] == np.append(UNKNOWN_BASE_CODE, codes), axis=1
        )
        low = np.maximum(core_indices - reach, 0)
        high = np.minimum(core_indices + reach + 1, len(codes))
        counts = cumulative_counts[:, high] - cumulative_counts[:, low]
        log_freqs = np.log(
            (counts[core_codes, np.arange(len(core_indices))] + 1)
            / (counts.sum(axis=0) + 4)
        )
    return np.where(codes[core_indices] == UNKNOWN_BASE_CODE, 0.0, log_freqs)


def _build_kmer_tables(counts: np.ndarray, pseudocount: float) -> np.ndarray:
    """Return log-probabilities ``[4-position block, k-mer, matrix]``, reverse complements last."""
    smoothed = counts + pseudocount
    forward = np.log(smoothed / smoothed.sum(axis=2, keepdims=True))
    both_strands = np.concatenate([forward, forward[:, ::-1, ::-1]])
    padded = np.pad(
        both_strands, [(0, 0), (0, -both_strands.shape[1] % KMER_LENGTH), (0, 1)]
    )
    blocks = padded.transpose(1, 2, 0).reshape(-1, KMER_LENGTH, 5, len(both_strands))
    kmer_bases = np.indices((5,) * KMER_LENGTH).reshape(KMER_LENGTH, -1)
    return np.ascontiguousarray(
        sum(blocks[:, i, kmer_bases[i]] for i in range(KMER_LENGTH))
    )


def _score_tile_sites(options: ScanOptions, pieces: list[dict], motifs: list) -> dict:
    segments = _ConcatenatedSegments(pieces, options, reach=None)
    best_scores = np.zeros((len(pieces), len(motifs)))
    for starts, _, motif_indices, scores in segments.sites(motifs):
        piece_indices, first_rows = np.unique(segments.owner[starts], return_index=True)
        np.maximum.at(
            best_scores,
            np.ix_(piece_indices, motif_indices),
            np.maximum.reduceat(scores, first_rows),
        )
    return {"score": best_scores.ravel().astype(np.float32)}


def _find_chain_candidates(
    options: ScanOptions, gap: float, reach: int, pieces: list, motifs: list
) -> dict:
    """Return the link cost and the candidate sites for the best chain, per piece and motif."""
    segments = _ConcatenatedSegments(pieces, options, reach)
    offsets = np.array([piece["offset"] for piece in pieces], np.int64)
    shifts = offsets - segments.bounds[:-1]
    link_costs = np.log([2 * max(len(matrices), 1) * gap for matrices in motifs])
    candidates = [np.zeros((4, 0))]
    for starts, width, motif_indices, scores in segments.sites(motifs):
        # Keep a site if its score can offset a link's cost, or if it may be the best single site.
        _, first_rows, row_groups = np.unique(
            segments.owner[starts], return_index=True, return_inverse=True
        )
        is_best = (scores == np.maximum.reduceat(scores, first_rows)[row_groups]) & (
            scores > 0
        )
        rows, columns = np.nonzero(
            is_best | (scores > link_costs[motif_indices] - width / gap)
        )
        piece_indices = segments.owner[starts[rows]]
        pair_indices = piece_indices * len(motifs) + motif_indices[columns]
        positions = starts[rows] + shifts[piece_indices]
        candidates.append(
            np.stack(
                [pair_indices, positions, positions + width, scores[rows, columns]]
            )
        )
    candidates = np.hstack(candidates)
    pair_indices, starts, ends, scores = candidates[:, np.argsort(candidates[0])]
    sites = {
        "start": starts.astype(np.int64),
        "end": ends.astype(np.int64),
        "score": scores,
    }
    bounds = np.searchsorted(
        pair_indices, np.arange(len(pieces) * len(motifs) + 1)
    ).astype(np.int32)
    return {
        "offset": np.repeat(offsets, len(motifs)),
        "link_cost": np.tile(link_costs, len(pieces)),
        "sites": pa.ListArray.from_arrays(
            bounds, pa.record_batch(sites).to_struct_array()
        ),
    }
