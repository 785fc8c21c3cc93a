"""Compare segment-wise site chaining with a reference implementation over the full sequence."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regweave.operators import site_chains
from tests.support import collect_sorted

GAP, LINK_COST = 4.0, 1.0
SITE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)

# Integer scores and a gap of 4 avoid rounding error, so equally good chains tie exactly.
site_lists = st.lists(
    st.tuples(st.integers(0, 59), st.integers(1, 14), st.integers(1, 5)).map(
        lambda site: (site[0], site[0] + site[1], float(site[2]))
    ),
    max_size=25,
)


def best_chain_score(sites):
    chains = []
    for start, end, score in sorted(sites):
        gains = (
            total - (start - prev_end) / GAP
            for prev_end, total in chains
            if prev_end <= start
        )
        chains.append((end, score + max([LINK_COST, *gains]) - LINK_COST))
    return max([0.0, *(total for _, total in chains)])


def sites_in_window(sites, offset, size):
    return [site for site in sites if offset <= site[0] < offset + size]


def folded(sites_by_feature, segment_size):
    batches = (
        pa.record_batch(
            {
                "feature": [str(feature)],
                "offset": [offset],
                "link_cost": [LINK_COST],
                "sites": pa.array(
                    [sites_in_window(sites, offset, segment_size)], pa.list_(SITE_TYPE)
                ),
            }
        )
        for offset in range(0, 60, segment_size)
        for feature, sites in enumerate(sites_by_feature)
    )
    return site_chains._fold_segments("t", batches, GAP).to_pylist()


@settings(deadline=None, max_examples=60)
@given(st.lists(site_lists, min_size=1, max_size=3), st.integers(3, 30))
def test_segment_size_does_not_affect_scores_or_tie_breaking(
    sites_by_feature, segment_size
):
    actual = folded(sites_by_feature, segment_size)
    assert [row["score"] for row in actual] == [
        best_chain_score(sites) for sites in sites_by_feature
    ]
    assert actual == folded(sites_by_feature, 60)


def test_chains_are_pruned_at_segment_boundary():
    site_array = pa.array(
        [[(pos, pos + 6, 5.0) for pos in range(1000)]], pa.list_(SITE_TYPE)
    )
    sites = site_chains._Chains.of_sites(site_array, np.arange(1))
    chains = site_chains._Chains.none().extended(sites, np.array([LINK_COST]), GAP)
    assert len(chains.needed_from(1000, GAP).row) <= 7


def test_sequences_of_same_target_are_chained_independently(spark):
    rng = random.Random(3)
    sequences = [
        [(pos, pos + 7, rng.randint(1, 9) / 2) for pos in range(40, n, 5)]
        for n in (70, 99)
    ]
    segments = [
        (
            "m",
            "t",
            sequence_index,
            offset,
            LINK_COST,
            sites_in_window(sites, offset, 20),
        )
        for sequence_index, sites in enumerate([*sequences, []])
        for offset in range(0, 300, 20)
    ]
    rng.shuffle(segments)
    base_schema = (
        "feature string, target string, cut_from long, offset long, link_cost double"
    )
    df = spark.createDataFrame(
        segments, f"{base_schema}, sites {site_chains.SITES_TYPE}"
    )
    expected = sorted((best_chain_score(sites),) for sites in [*sequences, []])
    assert collect_sorted(site_chains.find_best_chains(df, GAP), "score") == expected
