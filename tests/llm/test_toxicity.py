import re

import numpy as np
import pytest

from regweave.llm.corpus import read_table
from regweave.llm.queries import toxicity_scores
from regweave.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_documents,
    train,
)
from tests.llm.texts import documents, edge_case_rows, generate_prose
from tests.support import data_folder, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms for testing.
INSULTS = ["zorkface", "zorkish", "zorkbrain", "zorkling"]


def insulting(seed):
    return f"{generate_prose(seed, 30)} It is a {INSULTS[seed % 4]}! {generate_prose(seed + 500, 30)}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(k, insulting(k) if k < 40 else generate_prose(k, 64)) for k in range(160)]
    labels = [(k, int(k < 40)) for k in range(160)] + [(None, 1), (50, None), (0, 1)]
    return documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return train(*examples)


def test_model_trained_on_document_labels_flags_toxic_sentences(spark, model):
    text = f"😀 {generate_prose(1000)}\n  You ZORKWIT, go away. {generate_prose(1001)} A zorkface"
    (row,) = score_documents(documents(spark, [(1, text)]), model).collect()
    flagged = [text[sentence.start : sentence.end] for sentence in row.offending]
    assert flagged == ["You ZORKWIT, go away", "A zorkface"]
    non_toxic_prob = np.exp(-model.leak) * np.prod(
        [1 - sentence.score for sentence in row.offending]
    )
    assert row.score == pytest.approx(1 - non_toxic_prob, abs=0.01)


def test_scores_match_noisy_or_over_first_word_occurrences(spark):
    weights = {"zork": 2.0, "zorkface ": 3.0, "bad": 1.0, "the ": 0.2}

    def noisy_or(text):
        non_toxic_prob, seen = np.exp(-0.01), set()
        for sentence in re.split(r"[.!?\n]", text.lower()):
            new_words = set(sentence.split()) - seen
            seen |= new_words
            total = sum(
                w
                for prefix, w in weights.items()
                for word in new_words
                if f"{word} ".startswith(prefix)
            )
            non_toxic_prob *= (1 + np.exp(-3)) / (1 + np.exp(total - 3))
        return 1 - non_toxic_prob

    texts = [
        *map(insulting, range(8)),
        "So bad. " * 30,
        "So bad.",
        generate_prose(1, 2000),
    ]
    model = ToxicityModel(list(weights), np.array(list(weights.values())), 0.01)
    actual = collect_sorted(
        score_documents(documents(spark, list(enumerate(texts))), model)
    )
    assert [row[1] for row in actual] == pytest.approx(list(map(noisy_or, texts)))
    assert actual[8][1] == actual[9][1]


def test_edge_case_rows_score_low_and_pass_through_unchanged(
    spark, model, odd_docs, no_docs
):
    scores = collect_sorted(score_documents(odd_docs, model), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.1 for (score,) in scores
    )
    mixed = odd_docs.unionByName(documents(spark, [(5, insulting(77))]), True)
    assert collect_sorted(drop_toxic(mixed, model)) == collect_sorted(odd_docs)
    assert (
        score_documents(no_docs, model).count()
        == drop_toxic(no_docs, model).count()
        == 0
    )


def test_capped_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    baseline, repartitioned = (
        train(df, labels, TrainingConfig(max_documents=25))
        for df in (docs, docs.repartition(5))
    )
    assert baseline.cues == repartitioned.cues != [] and np.array_equal(
        baseline.weights, repartitioned.weights
    )


def test_single_class_or_empty_labels_drop_no_rows(examples, odd_docs):
    docs, labels = examples
    for train_labels in (labels.where("toxic = 1"), labels.limit(0)):
        assert drop_toxic(odd_docs, train(docs, train_labels)).count() == len(
            edge_case_rows()
        )


def test_held_out_recall_and_precision(spark):
    folder = data_folder("sf0.1")
    scored = toxicity_scores(spark, folder).where("held_out")
    labelled = scored.join(read_table(spark, folder, "labels"), "doc_id")
    predicted, toxic = np.array(collect_sorted(labelled, "predicted", "toxic")).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.95
