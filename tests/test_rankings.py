import random
from fractions import Fraction
from itertools import product

import pytest

from regweave.errors import DataError
from regweave.functions.database_names import DatabaseType
from regweave.operators import rankings
from regweave.operators.databases import (
    ScoreDatabase,
    rank_bits,
    require_all_scored,
    estimate_score_cutoffs,
)
from regweave.plans import sql
from tests.support import collect_sorted

ENTRIES_SCHEMA = "feature string, target string, score float"


@pytest.fixture(scope="module")
def database(spark):
    """A score database whose features have dense, heavily tied, sparse and negative scores."""
    rng = random.Random(2)
    score_fns = {
        "dense": lambda: rng.expovariate(1),
        "tied": lambda: rng.choice([0.0, 1.0, 2.0]),
        "sparse": lambda: 5.0 if rng.random() < 0.003 else None,
        "negative": lambda: -rng.random() if rng.random() < 0.99 else None,
    }
    entries = [
        (name, f"t{n}", score_fn())
        for name, score_fn in score_fns.items()
        for n in range(3000)
    ]
    entries_df = spark.createDataFrame(entries, ENTRIES_SCHEMA).where(
        "score IS NOT NULL"
    )
    return ScoreDatabase.spanned_by(entries_df)


def test_each_ranking_is_a_permutation_sorted_by_score(database, either_plan):
    ranked = (
        rankings.compute_full_rankings(database, seed=1).toPandas().sort_values("rank")
    )
    for _, ranking in ranked.groupby("feature"):
        assert list(ranking["rank"]) == list(range(3000))
        assert ranking["score"].is_monotonic_decreasing


def test_seed_affects_only_tie_breaking(database):
    first, second = (rankings.compute_full_rankings(database, seed) for seed in (0, 1))
    changed_features = first.exceptAll(second).select("feature").distinct()
    assert collect_sorted(changed_features) == [("negative",), ("sparse",), ("tied",)]
    assert collect_sorted(first, "feature", "rank", "score") == collect_sorted(
        second, "feature", "rank", "score"
    )


@pytest.mark.parametrize("depth", [1, 60, 4000])
def test_top_rankings_match_truncated_full_rankings(database, depth):
    expected = rankings.compute_full_rankings(database, 7).where(f"rank < {depth}")
    assert collect_sorted(
        rankings.compute_top_rankings(database, depth, 7)
    ) == collect_sorted(expected)


def test_estimated_cutoffs_are_within_rank_tolerance(database):
    scores = (
        database.dense()
        .where("feature != 'negative'")
        .toPandas()
        .groupby("feature")["score"]
    )
    for row in (
        estimate_score_cutoffs(database, [1, 5, 50, 500])
        .where("feature != 'negative'")
        .collect()
    ):
        values = scores.get_group(row.feature)
        expected_rank = 3 * row.top_permille
        assert (values == row.cutoff).any()
        assert (values > row.cutoff).sum() <= expected_rank + 3
        assert (values >= row.cutoff).sum() >= expected_rank - 3


def exact_order_statistic(ranks, n_targets):
    """Return the fraction of all rank tuples that are elementwise <= ``ranks``, both sorted."""
    outcomes = list(product(range(n_targets), repeat=len(ranks)))
    n_as_extreme = sum(
        all(a <= b for a, b in zip(sorted(o), sorted(ranks))) for o in outcomes
    )
    return Fraction(n_as_extreme, len(outcomes))


def species_rankings(spark, ranks_by_species):
    rows = [
        (f"s{s}", "m", f"t{t}", r)
        for s, ranks in enumerate(ranks_by_species)
        for t, r in enumerate(ranks)
    ]
    return spark.createDataFrame(
        rows, "species string, feature string, target string, rank int"
    )


@pytest.mark.parametrize("n_species", [1, 2, 5])
def test_fusion_matches_brute_force_enumeration(spark, n_species, either_plan):
    ranks_by_species = [random.Random(s).sample(range(6), 6) for s in range(n_species)]
    fused = (
        rankings.fuse_rankings(species_rankings(spark, ranks_by_species))
        .toPandas()
        .sort_values("target")
    )
    expected = [
        float(exact_order_statistic(ranks, 6)) for ranks in zip(*ranks_by_species)
    ]
    assert list(fused["combined_ratio"]) == pytest.approx(expected, rel=1e-12)
    assert fused.sort_values("rank")["combined_ratio"].is_monotonic_increasing
    assert sorted(fused["rank"]) == list(range(6))


def test_order_statistics_match_known_values_for_eight_species(spark):
    # Ranks among 30 regions in eight species, with their known combined ratios.
    known = {
        (3, 17, 20, 6, 13, 0, 11, 22): 1.4714855349794225e-02,
        (16, 3, 17, 5, 28, 8, 28, 1): 5.167835571406806e-02,
        (9, 28, 0, 7, 24, 28, 23, 4): 6.632278021490627e-02,
    }
    cases = [
        (sorted((rank + 1) / 30 for rank in ranks), ratio)
        for ranks, ratio in known.items()
    ]
    df = spark.createDataFrame(cases, "ratios array<double>, expected double")
    for row in rankings.with_order_statistic(df, "ratios", 8, "found").collect():
        assert row.found == pytest.approx(row.expected, rel=1e-12)


def test_fusing_identical_rankings_preserves_ranks(spark):
    ranks = random.Random(4).sample(range(10), 10)
    fused = rankings.fuse_rankings(species_rankings(spark, [ranks] * 12))
    assert collect_sorted(fused, "target", "rank") == [
        (f"t{t}", rank) for t, rank in enumerate(ranks)
    ]


def test_fusion_rejects_species_with_mismatched_targets(spark):
    with pytest.raises(Exception, match="must be ranked once by all 2 species"):
        rankings.fuse_rankings(species_rankings(spark, [[0, 1, 2], [1, 0]])).collect()


def test_pack_unpack_round_trip(database):
    ranked = rankings.compute_full_rankings(database, 1).drop("score")
    index = rankings.build_feature_index(database.features)
    packed = rankings.pack(ranked, index, "rank", "ranks")
    assert collect_sorted(rankings.unpack(packed, index)) == collect_sorted(ranked)
    assert str(rankings.infer_type(packed, index)) == "genes_vs_tracks.rankings"
    with pytest.raises(DataError, match="must hold 3 ranks"):
        rankings.unpack(packed, index.where("feature_no > 0"))


def test_rejects_feature_with_missing_scores(database):
    require_all_scored(database.dense(), database.features, database.n_targets)
    with pytest.raises(DataError, match="sparse"):
        require_all_scored(database.entries, database.features, database.n_targets)


def test_ranks_require_32_bits_above_32768_targets():
    assert (rank_bits(32768), rank_bits(32769)) == (16, 32)
