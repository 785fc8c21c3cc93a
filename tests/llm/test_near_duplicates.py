import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regweave.llm.components import connected_components
from regweave.llm.corpus import read_table
from regweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from regweave.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bound,
    sketch_texts,
    is_within_edit_distance,
    word_bitmaps,
)
from tests.llm.texts import documents, edge_case_rows, words
from tests.support import data_folder, collect_sorted


def edit_distance(a, b):
    row = offsets = np.arange(len(b) + 1)
    b = np.array(b)
    for i, word in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def are_near_duplicates(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return sorted(roots.items())


def apply_random_edits(tokens, seed, n_edits):
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return tokens


@pytest.fixture(scope="module")
def family():
    """Return chains of edited texts above and below the edit threshold, plus unrelated texts."""
    texts = [words(0, 100)]
    for seed in range(1, 60):
        texts.append(
            apply_random_edits(
                random.Random(seed).choice(texts), seed, (3, 12, 30)[seed % 3]
            )
        )
    halves_swapped = texts[0][50:] + texts[0][:50]
    return [*texts, texts[7], halves_swapped, words(1, 100), words(2, 8), words(2, 9)]


@given(
    st.lists(st.integers(0, 2), max_size=14), st.lists(st.integers(0, 2), max_size=14)
)
@settings(deadline=None, max_examples=300, database=None)
def test_banded_alignment_matches_edit_distance(a, b):
    actual = [
        is_within_edit_distance(np.array(a), np.array(b), band) for band in range(15)
    ]
    assert actual == [band >= edit_distance(a, b) for band in range(15)]


def test_sketches_are_sensitive_to_order_and_repetition_but_not_case():
    text = words(0, 400)
    variants = [text, map(str.upper, text), text[200:] + text[:200], text * 3]
    keys, _ = sketch_texts(pa.array(map(" ".join, variants)), OrderMinHash())
    uppercase_matches, swapped_matches, tripled_matches = (keys[1:] == keys[0]).sum(
        axis=1
    )
    assert (
        uppercase_matches == 64 and 20 < swapped_matches < 44 and tripled_matches < 16
    )


@pytest.mark.parametrize(
    "edits, recall", [(15, 1.0), (30, 1.0), (45, 0.97), (60, 0.85)]
)
def test_sketch_recall_under_random_edits(edits, recall):
    originals = [words(seed, 300) for seed in range(200)]
    copies = [
        apply_random_edits(text, seed + 999, edits)
        for seed, text in enumerate(originals)
    ]
    keys, _ = sketch_texts(pa.array(map(" ".join, originals + copies)), OrderMinHash())
    assert (keys[:200] == keys[200:]).any(axis=1).mean() >= recall


@pytest.mark.parametrize("block_bytes", [1 << 20, 15_000])
def test_classes_match_brute_force(spark, family, block_bytes, as_if_large):
    pairs = combinations(range(len(family)), 2)
    expected = reference_connected_components(
        range(len(family)),
        [(a, b) for a, b in pairs if are_near_duplicates(family[a], family[b])],
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, family))))
    actual = collect_sorted(
        find_near_duplicate_classes(docs_df, block_bytes=block_bytes).drop("key")
    )
    assert actual == [(node, root, node == root) for node, root in expected]
    assert 5 < len({root for _, root in expected}) < 40


def test_hot_buckets_from_shared_passage_do_not_drop_matches(spark):
    passage, original = words(0, 60), words(1, 200)
    texts = [passage + words(k, (4, 12, 18, 90)[k % 4]) for k in range(10, 50)]
    texts += [apply_random_edits(text, 5, 8) for text in texts[:8]]
    texts += [original, *(apply_random_edits(original, k, 28) for k in range(15))]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if are_near_duplicates(texts[a], texts[b])]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    result_df = find_near_duplicate_classes(
        docs_df, OrderMinHash(crowd=4), block_bytes=20_000
    )
    assert collect_sorted(
        result_df, "doc_id", "class_id"
    ) == reference_connected_components(range(len(texts)), edges)


@pytest.fixture(scope="module")
def twins():
    """Build near-duplicate pairs whose only shared 5-grams are in a passage common to all texts.

    Return the document rows and the near-duplicate pairs that share a sketch.
    """
    passage, texts = words(0, 40), []
    for k in range(1, 41):
        body = words(k, 60)
        texts += [
            passage + body,
            passage + [w if n % 5 else f"x{k}x{n}" for n, w in enumerate(body)],
        ]
    keys, _ = sketch_texts(pa.array(map(" ".join, texts)), OrderMinHash())
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if any(keys[a] == keys[b]) and are_near_duplicates(texts[a], texts[b])
    ]
    assert len(edges) > 35
    return list(enumerate(map(" ".join, texts))), edges


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_matches_texts_that_share_only_hot_buckets(spark, twins, block_bytes):
    rows, edges = twins
    result_df = find_near_duplicate_classes(
        documents(spark, rows), OrderMinHash(crowd=1), block_bytes
    )
    assert collect_sorted(
        result_df, "doc_id", "class_id"
    ) == reference_connected_components(range(len(rows)), edges)


def test_bitmaps_lower_bound_edit_distance_and_prune_unrelated_texts(family):
    texts = [*family[:20], *family[-4:], family[0] + words(3, 30), family[0][:60] * 2]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    bounds = edit_distance_lower_bound(
        word_bitmaps(pa.array(map(" ".join, texts))).to_pylist(), pairs
    )
    distances = np.array([edit_distance(texts[a], texts[b]) for a, b in pairs])
    assert (bounds <= distances).all()
    assert bounds[pairs.tolist().index([0, texts.index(words(1, 100))])] > 20


def test_corpus_recall_against_exact_edit_distance(spark):
    docs_df = read_table(spark, data_folder("sf0.01"), "documents")
    id_by_text = {tuple(row.text.split()): row.doc_id for row in docs_df.collect()}
    bags = {
        text: {(w, k) for w, n in Counter(text).items() for k in range(n)}
        for text in id_by_text
    }
    by_length = sorted(bags.items(), key=lambda item: len(item[0]))
    expected_pairs = [
        (id_by_text[a], id_by_text[b])
        for (a, bag_a), (b, bag_b) in combinations(by_length, 2)
        if 5 * len(a) >= 4 * len(b)
        and 5 * len(bag_a & bag_b) >= 4 * len(b)
        and are_near_duplicates(a, b)
    ]
    classes = dict(
        collect_sorted(find_near_duplicate_classes(docs_df), "doc_id", "class_id")
    )
    assert (
        len(expected_pairs) > 50
        and np.mean([classes[a] == classes[b] for a, b in expected_pairs]) >= 0.98
    )


def test_deduplicates_edge_case_rows(spark, odd_docs, no_docs):
    long_copy = " ".join(apply_random_edits(edge_case_rows()[3][1].split(), 1, 300))
    docs_df = odd_docs.unionByName(
        documents(spark, [(None, long_copy), (9, long_copy)]), True
    )
    expected_df = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(expected_df)
    assert drop_near_duplicates(no_docs).count() == 0


def test_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 140))]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        actual = collect_sorted(connected_components(edges_df, edges_per_task=20))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("edges_per_task", [2, 5, 6])
def test_components_are_independent_of_edges_per_task(spark, edges_per_task):
    edges = [(4, 3), (2, 3), (2, 3), (1, 2), (1, 1), (7, 8), (9, 7), (5, 5)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    assert collect_sorted(result_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (7, 7),
        (8, 7),
        (9, 7),
    ]
