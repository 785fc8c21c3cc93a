import random

import pytest

from regweave.operators import genes
from regweave.operators.intervals import overlap_join
from regweave.settings import SearchSettings
from tests.support import collect_sorted


def random_intervals(seed, count):
    """Generate random intervals from 1 to 2**61 bases long, plus some empty or inverted ones."""
    rng = random.Random(seed)
    intervals = []
    for n in range(count):
        start = rng.choice([rng.randint(-3000, 3000), 1024 * rng.randint(-200, 200)])
        length = rng.choice(
            [-5, 0, 1, 1024, 2**17, rng.randint(1, 2 ** rng.randint(1, 61))]
        )
        intervals.append(
            (n, rng.choice("ab"), rng.choice(["chr1", "Chr1"]), start, start + length)
        )
    return intervals


def make_intervals_df(spark, intervals, name):
    schema = (
        f"{name} int, {name}_key string, chrom string, chrom_start long, chrom_end long"
    )
    return spark.createDataFrame(intervals, schema)


@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_join_returns_each_overlap_exactly_once(spark, seed):
    left = random_intervals(seed, 200)
    right = random_intervals(seed + 10, 150)
    joined_df = overlap_join(
        make_intervals_df(spark, left, "a"), make_intervals_df(spark, right, "b")
    )
    candidate_pairs = (
        (a[0], b[0], min(a[4], b[4]) - max(a[3], b[3]))
        for a in left
        for b in right
        if a[2] == b[2]
    )
    assert collect_sorted(joined_df, "a", "b", "shared") == [
        pair for pair in candidate_pairs if pair[2] > 0
    ]


def test_overlap_join_matches_on_extra_join_keys(spark):
    left_df = make_intervals_df(spark, [(1, "x", "c", 0, 9), (2, "y", "c", 0, 9)], "a")
    right_df = make_intervals_df(
        spark, [(3, "x", "c", 8, 20), (4, "x", "c", 9, 20)], "b"
    )
    joined_df = overlap_join(
        left_df, right_df.withColumnRenamed("b_key", "a_key"), ["a_key"]
    )
    assert collect_sorted(joined_df, "a", "b") == [(1, 3)]


def test_overlap_join_with_empty_input_returns_no_rows(spark):
    left_df = make_intervals_df(spark, random_intervals(1, 5), "a")
    assert overlap_join(left_df, make_intervals_df(spark, [], "b")).isEmpty()


def test_search_windows_are_strand_aware(spark):
    transcripts_df = spark.createDataFrame(
        [
            (1, "plus", "c", 10_000, 10_100, "+", 10_000),
            (2, "minus", "d", 10_000, 10_100, "-", 10_099),
        ],
        "transcript_id long, gene string, chrom string, chrom_start long, chrom_end long, "
        "strand string, tss long",
    )
    chrom_sizes_df = spark.createDataFrame(
        [("c", 50_000), ("d", 50_000)], "chrom string, chrom_size long"
    )
    settings = SearchSettings(
        upstream=(0, 3000), downstream=(0, 200), around_tss=(50, 0)
    )
    windows_df = genes.build_search_windows(transcripts_df, chrom_sizes_df, settings)
    assert collect_sorted(windows_df, "gene", "window_start", "window_end") == [
        ("minus", 9_800, 13_150),
        ("plus", 6_950, 10_300),
    ]
