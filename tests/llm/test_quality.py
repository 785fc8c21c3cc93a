import re
from collections import Counter

import numpy as np
import pytest

from regweave.llm.corpus import WORD, read_table
from regweave.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from regweave.llm.queries import quality_by_divergence
from tests.llm.texts import (
    COMMON_WORDS,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)
from tests.support import data_folder, collect_sorted

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    tokens = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def run_quality_checks(docs):
    return evaluate_quality(docs, build_language_references(docs))


def test_base_counts_match_brute_force(spark, odd_docs):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x y 😀 <#>\x1fz",
        "l\n \nl\r\n \nl\n\vl",
        "b c a b c",
    ]
    docs = documents(spark, list(enumerate(texts, 10))).unionByName(odd_docs, True)
    expected = sorted(
        reference_base_counts(text)
        for text in [*texts, *(row[1] for row in edge_case_rows())]
    )
    assert collect_sorted(run_quality_checks(docs), *BASE_COLUMNS) == expected


def test_distance_ranges_from_zero_for_identical_to_one_for_disjoint():
    actual = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([1, 1, 0])
    )
    assert actual == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_char_and_word_outliers_and_skips_distances_for_short_texts(spark):
    # Synthetic low-quality documents.
    outliers = {
        100: generate_prose(100).upper(),
        101: " | ".join(words(101, 120)),
        102: " ".join(
            word for word in generate_prose(102, 2000).split() if len(word) > 4
        ),
    }
    extra_rows = [
        (103, "Too short."),
        (104, generate_prose(104), None),
        (105, generate_prose(105), "unheard of"),
    ]
    clean = documents(spark, [(seed, generate_prose(seed, 300)) for seed in range(30)])
    docs = clean.union(documents(spark, [*outliers.items(), *extra_rows]))
    result = {
        row.doc_id: row
        for row in evaluate_quality(docs, build_language_references(clean)).collect()
    }
    assert {k for k, row in result.items() if not row.kept} == {*outliers, 103}
    assert not any(result[k].base_failed for k in outliers)
    assert result[102].char_distance < 0.2
    assert (result[103].char_distance, result[103].word_distance) == (None, None)


def test_mislabelled_text_is_scored_against_its_actual_language(spark):
    rows = [(k, generate_prose(k, 900)[:: (-1) ** k], "ab"[k % 2]) for k in range(10)]
    references = build_language_references(documents(spark, rows))
    mislabelled = documents(spark, [(1, generate_prose(20, 900), "b")])
    assert collect_sorted(evaluate_quality(mislabelled, references), "kept") == [
        (True,)
    ]
    assert collect_sorted(
        evaluate_quality(mislabelled, {"b": references["b"]}), "kept"
    ) == [(False,)]


def test_builds_reference_for_rarest_of_many_languages(spark):
    rows = [(k, generate_prose(k, 310), f"lang{k}") for k in range(1000)]
    rare_row = (
        1000,
        generate_prose(1000, 300).translate(str.maketrans("aeiot", "αειοτ")),
        "rare",
    )
    references = build_language_references(documents(spark, [*rows, rare_row]))
    assert collect_sorted(
        evaluate_quality(documents(spark, [rare_row]), references), "kept"
    ) == [(True,)]
    assert len(references) == 1001


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert run_quality_checks(no_docs).count() == 0
    assert collect_sorted(
        run_quality_checks(documents(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]


def test_predictions_match_quality_labels(spark):
    folder = data_folder("sf0.01")
    labels = read_table(spark, folder, "labels")
    result = quality_by_divergence(spark, folder).join(labels, "doc_id")
    pairs = collect_sorted(result.where("NOT base_failed"), "kept", "quality")
    assert np.mean([kept == bool(quality) for kept, quality in pairs]) > 0.98


def test_distances_match_reference_implementation(spark):
    def count_char_classes(text):
        char_classes = {" ": "space", ".": "pause"}
        return Counter(
            char_classes.get(character, character.isupper()) for character in text
        )

    def count_words(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter(word if word in COMMON_WORDS else "" for word in tokens)

    def js_divergence(left, right):
        probs = [
            (left[key] / left.total(), right[key] / right.total())
            for key in left | right
        ]
        return (
            sum(p * np.log2(2 * p / sum(pair)) for pair in probs for p in pair if p) / 2
        )

    texts = [generate_prose(k, 200) for k in range(12)]
    docs = documents(spark, list(enumerate(texts)))
    corpus = " ".join(texts)
    result = evaluate_quality(
        docs, build_language_references(docs, common_words=len(COMMON_WORDS))
    )
    actual = collect_sorted(result, "doc_id", "char_distance", "word_distance", "kept")
    references = {
        count_char_classes: sum(map(count_char_classes, texts), Counter()),
        count_words: count_words(corpus),
    }
    for text, (_, *distances, kept) in zip(texts, actual, strict=True):
        expected = [
            js_divergence(count_fn(text), reference) ** 0.5
            for count_fn, reference in references.items()
        ]
        assert kept and distances == pytest.approx(expected, abs=1e-6)
