"""Tests that compare motif scores with a base-by-base reference implementation."""

import random
import shutil
from collections import Counter
from math import log

import pytest
from regweave.execution import materialize
from regweave.operators import motif_scan
from regweave.operators.motif_scan import ScanOptions
from regweave.operators.sequences import with_sequence
from regweave.plans import sql
from regweave.plans.run import Run
from tests.support import collect_sorted, write_tables


def all_sites(sequence, matrices, options, background_radius=None):
    """Yield ``(start, end, score)`` for every site on both strands within the unpadded region."""
    bases = sequence if options.mask else sequence.upper()
    total_counts = Counter(bases)

    def compute_log_odds(counts, pos):
        if bases[pos] not in "ACGT":
            return 0.0
        base_counts = (
            total_counts
            if background_radius is None
            else Counter(
                bases[max(pos - background_radius, 0) : pos + background_radius + 1]
            )
        )
        background = (base_counts[bases[pos]] + 1) / (
            sum(base_counts[base] for base in "ACGT") + 4
        )
        return log(
            (counts["ACGT".index(bases[pos])] + 0.375)
            / (sum(counts) + 1.5)
            / background
        )

    for forward in matrices:
        for matrix in (forward, [counts[::-1] for counts in forward[::-1]]):
            for start in range(len(bases) - 2 * options.padding - len(matrix) + 1):
                offset = options.padding + start
                score = sum(
                    compute_log_odds(counts, offset + i)
                    for i, counts in enumerate(matrix)
                )
                yield start, start + len(matrix), score


def best_site_score(sequence, matrices, options):
    return max(
        [0.0, *(score for _, _, score in all_sites(sequence, matrices, options))]
    )


def best_chain_score(sequence, matrices, options, gap, background_radius):
    chains = []
    for start, end, score in sorted(
        all_sites(sequence, matrices, options, background_radius)
    ):
        link_penalty = log(2 * len(matrices) * gap)
        prefix_scores = (
            total - link_penalty - (start - prev_end) / gap
            for prev_end, total in chains
            if prev_end <= start
        )
        chains.append((end, score + max([0.0, *prefix_scores])))
    return max([0.0, *(total for _, total in chains)])


def make_consensus_matrix(consensus):
    return [
        [50.0 if base == letter else 1.0 for base in "ACGT"] for letter in consensus
    ]


@pytest.fixture(scope="module")
def library():
    rng = random.Random(5)
    return {
        "three widths": [
            make_consensus_matrix(rng.choices("ACGT", k=width)) for width in (4, 5, 9)
        ],
        "soft": [[[rng.uniform(0, 9) for _ in "ACGT"] for _ in range(8)]],
        "one base": [[[0.0, 3.0, 0.0, 0.0]]],
        "planted": [make_consensus_matrix("TGACTCA")],
        "no matrix": None,
    }


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(6)
    seqs = [
        "".join(rng.choices("AACGTTacgtNRé", k=rng.randint(7, 90))) for _ in range(25)
    ]
    seqs += ["N" * 30, "ACGTAC", "A" * 40, "NNN" + "TGACTCAcc" * 3 + "TGAGTCA" + "NNN"]
    return {f"s{n:02d}": seq for n, seq in enumerate(seqs)}


@pytest.fixture(params=[1000, 11], ids=["whole", "in pieces"])
def frames(spark, sequences, library, monkeypatch, request):
    monkeypatch.setattr(motif_scan, "BASES_PER_PIECE", request.param)
    monkeypatch.setattr(motif_scan, "PIECES_PER_TILE", 2)
    monkeypatch.setattr(motif_scan, "MOTIFS_PER_TILE", 2)
    monkeypatch.setattr(motif_scan, "SCORES_PER_STEP", 50)
    return (
        spark.createDataFrame(sequences.items(), "target string, sequence string"),
        spark.createDataFrame(
            library.items(), "feature string, matrices array<array<array<double>>>"
        ),
    )


@pytest.mark.parametrize("options", [ScanOptions(padding=3), ScanOptions(mask=True)])
def test_best_site_scores_match_reference(frames, sequences, library, options):
    actual = collect_sorted(motif_scan.score_best_sites(*frames, options))
    assert [row[:2] for row in actual] == [
        (m, s) for m in sorted(library) for s in sequences
    ]
    for motif, name, score in actual:
        expected = best_site_score(sequences[name], library[motif] or [], options)
        assert score == pytest.approx(expected, abs=1e-5)


def test_best_cluster_scores_match_reference(frames, sequences, library):
    options = ScanOptions(padding=3)
    actual = motif_scan.score_best_clusters(
        *frames, options, gap=4.0, reach=20
    ).collect()
    assert len(actual) == len(sequences) * len(library)
    for row in actual:
        expected = best_chain_score(
            sequences[row.target], library[row.feature] or [], options, 4.0, 20
        )
        assert row.score == pytest.approx(expected, abs=1e-5)
        assert (row.n_sites == 0) == (row.first_base is None) == (row.score == 0)
    (planted,) = (
        row for row in actual if (row.feature, row.target) == ("planted", "s28")
    )
    assert (planted.n_sites, planted.first_base, planted.end_base) == (4, 0, 34)


def test_broad_peak_is_split_across_tiles(spark, library):
    sequence = "".join(random.Random(7).choices("ACGT", k=2_000_000))
    sequences = spark.createDataFrame(
        [("broad", sequence)], "target string, sequence string"
    )
    motifs = spark.createDataFrame([("m", library["planted"])], ["feature", "matrices"])
    segments = motif_scan._pieces(sequences, motifs, ScanOptions(), None)
    n_segments, max_length = segments.selectExpr(
        "count(*)", "max(length(piece))"
    ).first()
    assert (
        n_segments > 3 * motif_scan.PIECES_PER_TILE
        and max_length == motif_scan.BASES_PER_PIECE + 6
    )
    base_freqs = {
        base: (count + 1) / (len(sequence) + 4)
        for base, count in Counter(sequence).items()
    }
    strand_scores = (
        sum(log(50.375 / 54.5 / base_freqs[b]) for b in site)
        for site in ("TGACTCA", "TGAGTCA")
    )
    actual = collect_sorted(
        motif_scan.score_best_sites(sequences, motifs, ScanOptions())
    )
    assert actual == [("m", "broad", pytest.approx(max(strand_scores), abs=1e-5))]


def test_changed_motif_list_changes_run_fingerprint(spark, odd_data, tmp_path):
    data_dir = shutil.copytree(odd_data, tmp_path / "data")
    before = Run(spark, data_dir, tmp_path / "output").fingerprint()
    write_tables(data_dir, motif_files=[("motifs.lst", None, "")])
    assert Run(spark, data_dir, tmp_path / "output").fingerprint() != before


@pytest.mark.parametrize("reach", [None, 70])
def test_genome_segment_scores_match_full_sequence_scores(
    spark, frames, monkeypatch, reach
):
    monkeypatch.setattr(motif_scan, "BASES_PER_PIECE", 300)
    bases = "".join(random.Random(1).choices("AACGTacgtN", k=2500))
    chunks = [
        ("c", offset, bases[offset : offset + 1000]) for offset in (0, 1000, 2000)
    ]
    chunks = spark.createDataFrame(
        chunks, "chrom string, chunk_start long, bases string"
    )
    spans = [(5, 2490), (0, 301), (900, 1200), (1999, 2003)]
    gene_intervals = [
        ("gene", "c", start, start + 700, 2500) for start in (100, 400, 1500)
    ]
    intervals = spark.createDataFrame(
        [(str(span), "c", *span, 2500) for span in spans] + gene_intervals,
        "target string, chrom string, chrom_start long, chrom_end long, chrom_size long",
    )
    regions = motif_scan.GenomeRegions(materialize(intervals), materialize(chunks))
    options = ScanOptions(padding=40, mask=True)

    def collect_scores(sequences):
        if reach is None:
            return collect_sorted(
                motif_scan.score_best_sites(sequences, frames[1], options)
            )
        return collect_sorted(
            motif_scan.score_best_clusters(sequences, frames[1], options, 4.0, reach)
        )

    assert collect_scores(regions) == collect_scores(
        materialize(with_sequence(*regions, options.padding))
    )
    segments = motif_scan._pieces(regions, frames[1], options, reach)
    assert segments.selectExpr("max(length(piece))").first()[0] < 500
