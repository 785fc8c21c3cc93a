"""Tests that finding the best motif rank per TF and peak avoids extra rankings and shuffles."""

from regweave.operators.regulons import get_best_motif_ranks
from regweave.plans.products import databases
from regweave.plans.run import Run
from tests.support import collect_sorted
from tests.test_bundles import shuffled_columns


def test_ranks_are_not_shuffled_once_per_tf(spark, capsys):
    ranks = [
        ("m", "r", 4),
        ("m", "s", 2),
        ("n", "r", 3),
        ("n", "s", 5),
        ("n", "far", 0),
    ]
    links = [("m", "A", False), ("n", "A", False), ("n", "B", False), ("m", "B", True)]
    best_ranks = get_best_motif_ranks(
        spark.createDataFrame(ranks, "feature string, target string, rank int"),
        spark.createDataFrame(links, "feature string, tf string, is_extended boolean"),
        spark.createDataFrame(
            [("p", "r"), ("p", "s"), ("q", "r")], "peak string, target string"
        ),
    )
    assert not any(
        {"tf", "target"} <= columns for columns in shuffled_columns(best_ranks, capsys)
    )
    assert collect_sorted(best_ranks) == [
        ("A", "p", 2),
        ("A", "q", 3),
        ("B", "p", 3),
        ("B", "q", 3),
    ]


def test_motif_subset_rankings_match_full_rankings(spark, odd_data):
    run = Run(spark, odd_data)
    motifs = databases.home_motifs(run).orderBy("feature").limit(3)
    expected = databases.reference_species_rankings(run).join(motifs, "feature")
    assert (
        collect_sorted(databases.reference_species_rankings(run, motifs=motifs))
        == collect_sorted(expected)
        != []
    )
