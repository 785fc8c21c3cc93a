import os
import random
import tracemalloc
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from regweave.llm.induced_sorting import (
    SymbolBuffer,
    _sort_suffixes,
    iter_suffixes_descending,
)
from regweave.llm.repeated_passages import ShardingConfig, remove_repeats
from regweave.llm.spilling import SpillingQueue, Workspace
from tests.llm.texts import documents, edge_case_rows, generate_prose
from tests.support import collect_sorted


def make_text(data, workspace):
    text = SymbolBuffer(len(data), np.uint8, workspace)
    text.symbols[:] = np.frombuffer(data, np.uint8)
    return text


def reference_remove_repeats(texts, width):
    """Return the removed spans and remaining bytes of each text, computed by brute force."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for pos in range(len(data) - width + 1):
            if data[pos : pos + width] in seen:
                removal_mask[pos : pos + width] = [True] * width
            seen.add(data[pos : pos + width])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def collect_results(df):
    return [
        ([*map(tuple, row.removed)], row.kept) for row in df.orderBy("doc_id").collect()
    ]


@given(
    st.lists(st.text("abc", max_size=6), max_size=6),
    st.randoms(),
    st.sampled_from([2, 7, 999]),
)
@settings(deadline=None, max_examples=150, database=None)
def test_induced_sort_computes_suffix_order_and_lcp(phrases, rng, block_size):
    data = "".join(rng.choices(phrases or [""], k=25)).encode()
    workspace = Workspace(block=block_size)
    blocks = iter_suffixes_descending(make_text(data, workspace), 40, workspace)
    actual = [pair for positions, lcp in blocks for pair in zip(positions, lcp)]
    order = sorted(range(len(data)), key=lambda pos: data[pos:], reverse=True)
    prefixes = (
        os.path.commonprefix([data[a:], data[b:]])
        for a, b in pairwise([len(data), *order])
    )
    assert actual == [
        (pos, min(len(prefix), 40)) for pos, prefix in zip(order, prefixes)
    ]


def test_lcp_is_mostly_induced_without_direct_comparison():
    data = generate_prose(1, 2000).encode() * 2
    workspace = Workspace()
    text = make_text(data, workspace)
    induced_total = sum(
        bounds.sum() for _, bounds in _sort_suffixes(text, len(data), workspace)
    )
    exact_blocks = iter_suffixes_descending(text, len(data), workspace)
    assert induced_total > 0.9 * sum(lcp.sum() for _, lcp in exact_blocks)


def test_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    workspace = Workspace(str(tmp_path), block=4096, resident_bytes=0)
    text = make_text(generate_prose(2, 80_000).encode(), workspace)
    tracemalloc.start()
    count = sum(
        len(positions)
        for positions, _ in iter_suffixes_descending(text, 100, workspace)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(text.symbols) and peak < 8 * count
    assert not list(tmp_path.iterdir())


def test_queue_spills_to_remote_filesystem(tmp_path):
    workspace = Workspace("remote", block=512, resident_bytes=9000)
    vars(workspace)["location"] = (
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        ".",
    )
    queue, popped = SpillingQueue(workspace), []
    for keys in np.split(np.random.default_rng(0).permutation(20_000), 100):
        queue.push(keys, -keys)
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) > 16 * 20_000 - 9000
    while queue:
        popped += zip(*queue.pop())
    assert popped == [(key, -key) for key in range(20_000)] and not list(
        tmp_path.iterdir()
    )


def test_tasks_spill_queues_and_deduplicate_passage_across_duplicate_ids(
    spark, tmp_path
):
    passage = generate_prose(1, 500)
    docs = documents(spark, [(1, f"A{passage}"), (1, f"B{passage}")])
    os.utime(tmp_path, (0, 0))
    # Only the queues (16 bytes per suffix) exceed this workspace's memory limit.
    sharding = ShardingConfig(
        workspace=Workspace(str(tmp_path), resident_bytes=10 * len(passage))
    )
    kept_lengths = sorted(
        len(row.kept) for row in remove_repeats(docs, sharding=sharding).collect()
    )
    assert kept_lengths == [1, len(passage.encode()) + 1]
    assert tmp_path.stat().st_mtime > 0 and not list(tmp_path.iterdir())


SMALL_SHARDS = ShardingConfig(500, 9, 1, Workspace(block=256, resident_bytes=0))


@pytest.mark.parametrize(
    "width, sharding", [(100, ShardingConfig()), (100, SMALL_SHARDS), (9, SMALL_SHARDS)]
)
def test_removal_matches_brute_force(spark, width, sharding, as_if_large):
    rng = random.Random(3)
    passages = [generate_prose(seed, 60) for seed in range(4)]

    def sample_excerpt():
        start = rng.randrange(200)
        return rng.choice(passages)[
            start : start + rng.choice([60, 90, 95, 100, 130, 300])
        ]

    texts = [
        "".join(sample_excerpt() + generate_prose(rng.random(), 3) for _ in range(3))
        for _ in range(40)
    ]
    halves = [
        "x" * 10 + generate_prose(70)[:60],
        generate_prose(70)[60:120],
        generate_prose(70)[:120],
    ]
    texts += [
        *halves,
        "a" * 100,
        "a" * 101,
        "b" * 99,
        "b" * 99,
        "né😀" * 60,
        texts[0],
        None,
        "",
    ]
    docs = documents(spark, rng.sample(list(enumerate(texts, -5)), len(texts)))
    assert collect_results(
        remove_repeats(docs, width, sharding)
    ) == reference_remove_repeats(texts, width)


def test_removes_only_previously_seen_passages_from_edge_case_rows(
    spark, odd_docs, no_docs
):
    long_text = edge_case_rows()[3][1]
    extra_rows = [
        *[(None, f"#{long_text}")] * 2,
        (7, "z" * 1_000_000),
        (8, "echo " * 200_000),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), True)
    expected = [(row[1] or "").encode() for row in edge_case_rows()] + [
        b"#",
        b"#",
        b"z",
        b"echo ",
    ]
    assert collect_sorted(remove_repeats(docs), "kept") == sorted(
        (kept,) for kept in expected
    )
    assert remove_repeats(no_docs).count() == 0
