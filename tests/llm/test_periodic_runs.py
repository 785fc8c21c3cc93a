from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regweave.llm.periodic_runs import _collapse_batch, collapse_runs
from regweave.llm.queries import describe_runs
from regweave.llm.repair_grammar import build_derivation
from tests.llm.texts import documents, edge_case_rows, words
from tests.support import collect_sorted

PHRASE = st.tuples(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=7), st.integers(1, 6)
)
TEXT = st.lists(PHRASE, max_size=6).map(
    lambda parts: [w for phrase, n in parts for w in phrase * n]
)


def reference_periodic_runs(text, min_words=12):
    """Return the (start, length, period) runs and the collapsed text, computed by brute force."""
    period_by_span = {}
    for period in range(1, len(text) // 2 + 1):
        pos = 0
        for is_match, group in groupby(a == b for a, b in zip(text, text[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, 2 * period):
                period_by_span.setdefault((pos, count + period), period)
            pos += count
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        start + k for start, length, period in runs for k in range(period, length)
    }
    return runs, " ".join(word for pos, word in enumerate(text) if pos not in dropped)


def run_collapse(texts, min_words):
    batch = pa.record_batch(
        {"doc_id": [0] * len(texts), "text": list(map(" ".join, texts))}
    )
    rows = _collapse_batch(batch, min_words).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


@given(st.lists(TEXT, min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
@settings(deadline=None, max_examples=400, database=None)
def test_runs_match_brute_force_for_all_periods(texts, min_words):
    assert run_collapse(texts, min_words) == [
        reference_periodic_runs(text, min_words) for text in texts
    ]


@pytest.mark.parametrize(
    "rules", [{"a": "ab", "b": "a"}, {"a": "ab", "b": "ba"}, {"a": "aab"}]
)
def test_densely_nested_runs_match_brute_force(rules):
    text = "a"
    while len(text) < 1500:
        text = text.translate(str.maketrans(rules))
    expected = reference_periodic_runs(text)
    assert run_collapse([text], 12) == [expected] and len(expected[0]) > 100


@given(TEXT.filter(lambda text: len(text) > 2))
@settings(deadline=None, max_examples=200, database=None)
def test_grammar_has_one_expansion_per_rule_and_no_repeated_pairs(text):
    nodes = build_derivation(
        np.array(["abc".index(word) for word in text]), np.array([0, len(text)])
    )
    assert sorted(nodes.boundary) == list(range(1, len(text)))
    expansions = {(rule, *text[start:stop]) for rule, start, _, stop in zip(*nodes)}
    rule_counts = Counter(nodes.rule)
    assert len(expansions) == len(rule_counts)
    rule_by_span = {(start, stop): rule for rule, start, _, stop in zip(*nodes)}
    boundaries = sorted(
        pos for rule, pos in zip(nodes.rule, nodes.boundary) if rule_counts[rule] == 1
    )
    symbols = [
        rule_by_span.get(span, text[span[0]])
        for span in pairwise([0, *boundaries, len(text)])
    ]
    pairs = list(pairwise(symbols))
    assert not any(pair in pairs[i + 2 :] for i, pair in enumerate(pairs))


def test_returns_one_result_per_edge_case_row(spark, odd_docs, no_docs):
    phrase = words(7, 5000)
    extra_rows = [
        (7, "echo\t" * 300_000),
        (8, " ".join(["So", *phrase, *phrase, *phrase[:9]])),
    ]
    result = collapse_runs(odd_docs.unionByName(documents(spark, extra_rows), True))
    expected = [
        (row[0], [], " ".join((row[1] or "").split())) for row in edge_case_rows()
    ]
    expected += [
        (7, [(0, 300_000, 1)], "echo"),
        (8, [(1, 10_009, 5000)], " ".join(["So", *phrase])),
    ]
    actual = [
        (doc_id, list(map(tuple, runs)), text)
        for doc_id, runs, text in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert describe_runs(no_docs).count() == 0


def test_describe_runs_reports_earliest_longest_run(spark):
    text = "x " + "a b c " * 4 + "a y " + "d " * 13
    digests = [
        sha256(value.encode()).hexdigest()
        for value in ("1,13,3\n15,13,1\n", "x a b c y d", "")
    ]
    assert collect_sorted(describe_runs(documents(spark, [(1, text), (2, None)]))) == [
        (1, 2, 1, 13, 3, 4333, *digests[:2]),
        (2, 0, None, None, None, None, digests[2], digests[2]),
    ]
