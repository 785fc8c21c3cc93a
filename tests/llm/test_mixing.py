from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, xxhash64

from regweave.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_reading_order,
)
from tests.llm.texts import documents, edge_case_rows, generate_prose
from tests.support import collect_sorted

SOURCE_SIZES = {"B": 40, "a": 150, "b": 60, "é": 10, None: 40}


def reference_water_filling(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if level * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return [
        (k, generate_prose(k, 5 + k % 20), "en", source)
        for k, source in enumerate(sources)
    ]


def test_sources_meet_targets_and_interleave_proportionally(
    spark, corpus, as_if_large, tiny_groups
):
    mix = plan_mix(documents(spark, corpus))
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in mix.documents.collect():
        _, text, _, source = corpus[row.doc_id]
        assert row.size == len(text.split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        targets[source] = row.target
    weights = dict(zip(SOURCE_SIZES, [5, 2, 1, 5, 2]))
    assert targets == pytest.approx(
        reference_water_filling(sizes, weights, 1.5 * sizes.total())
    )
    assert sampled_sizes == pytest.approx(targets, abs=25)

    schedule = mix.schedule.orderBy("offset").collect()
    assert [entry.offset for entry in schedule] == [
        0,
        *accumulate(e.size for e in schedule[:-1]),
    ]
    first_half = Counter()
    for entry in (
        entry for entry in schedule if entry.offset < sampled_sizes.total() / 2
    ):
        first_half[corpus[entry.doc_id][3]] += entry.size
    assert first_half == pytest.approx(
        {s: target / 2 for s, target in targets.items()}, abs=30
    )


def test_mix_repeats_rows_as_planned_regardless_of_input_order(spark, corpus):
    config = MixConfig({"a": 1, None: 1}, budget_share=0.6)
    planned = collect_sorted(
        plan_mix(documents(spark, corpus), config).documents, "doc_id", "repeats"
    )
    mixed = collect_sorted(
        mix_documents(documents(spark, corpus[::-1]).repartition(5), config)
    )
    assert mixed == [
        corpus[doc_id] for doc_id, repeats in planned for _ in range(repeats)
    ]
    assert {row[3] for row in mixed} == {"a", None}


def test_schedule_matches_weighted_fair_queueing(spark, corpus):
    docs_df = documents(spark, corpus)
    mix = plan_mix(docs_df)
    shuffled_rows = mix.documents.orderBy(xxhash64(lit(0), "key")).collect()
    queues = {
        source: [row for row in shuffled_rows if corpus[row.doc_id][3] == source] * 2
        for source in SOURCE_SIZES
    }
    served = Counter()
    expected = []
    budget = 1.5 * sum(row.size for row in shuffled_rows)

    def compute_finish_time(source):
        head = queues[source][0]
        return (served[source] + head.size) / head.target, head.key

    while True:
        source = min(
            (source for source in queues if queues[source]), key=compute_finish_time
        )
        row = queues[source].pop(0)
        if served.total() + row.size / 2 > budget:
            break
        served[source] += row.size
        expected.append(
            (row.doc_id, sum(doc_id == row.doc_id for doc_id, _ in expected))
        )
    assert [
        row[1:] for row in collect_sorted(mix.schedule, "offset", "doc_id", "epoch")
    ] == expected
    reading_order = collect_sorted(
        compute_reading_order(mix_documents(docs_df).repartition(3))
    )
    assert sorted(position for *_, position in reading_order) == list(
        range(len(expected))
    )
    assert max(abs(expected.index(row[:2]) - row[2]) for row in reading_order) <= 5


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    assert mix_documents(documents(spark, [(1, "two words")] * 10)).count() == 15


def test_mix_handles_edge_case_rows(spark, odd_docs, no_docs):
    assert plan_mix(odd_docs).documents.count() == len(edge_case_rows())
    non_blank_df = odd_docs.where("length(text) > 3")
    mixed_df = mix_documents(odd_docs, MixConfig(budget_share=5))
    assert collect_sorted(mixed_df) == collect_sorted(non_blank_df.union(non_blank_df))
    assert mix_documents(no_docs).count() == 0
    assert collect_sorted(
        plan_mix(documents(spark, [(1, None)])).documents, "target", "taken"
    ) == [(0.0, 0)]
