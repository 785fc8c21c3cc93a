"""Toxicity scoring by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is a logistic function of its features (cues): words and word prefixes.
A document is toxic if any of its sentences is (noisy-or), with a small leak term for causes the
features miss. Fitting this to document labels teaches the model which sentences are toxic.
A sentence without features scores 0, and only a word's first occurrence in a document counts, in
both training and scoring. As a result, neither length nor repetition makes a text toxic.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, octet_length

from regweave.execution import (
    repartition_by_keys,
    materialize,
    register_pickle_by_value,
)
from regweave.llm.batches import (
    Words,
    get_bytes_and_offsets,
    run_starts,
    split_batches,
    split_words,
    slice_by_text_bytes,
)
from regweave.llm.corpus import doc_id, text_digest, text_or_empty

register_pickle_by_value(__name__)

THRESHOLD = 0.7
STEM_LENGTHS = range(3, 10)
SENTENCE_BIAS = -3.0

# Map sentence terminators to newlines and other punctuation to spaces, preserving all offsets.
_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(),
    "".join("\n" if char in ".!?" else " " for char in string.punctuation).encode(),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two fields limit the sample size for each class."""

    max_documents: int = 10_000
    max_bytes: int = 32 << 20
    # Minimum ratio of a feature's frequency in toxic documents to its frequency in clean ones.
    min_lift: float = 3.0
    # Cost of a false negative relative to a false positive.
    toxic_weight: float = 6.0
    # L1 penalty. Rare features fit noise more easily in a larger sample, so they get an extra
    # penalty that scales with sqrt(toxic documents) / (toxic documents containing the feature).
    sparsity: float = 0.2
    rarity_cost: float = 2.4
    steps: int = 400
    step_size: float = 0.15


class ToxicityModel(NamedTuple):
    """Features (whole words have a trailing space), their weights, and the leak term's hazard."""

    cues: list[str]
    weights: np.ndarray
    leak: float


class _Sentences(NamedTuple):
    texts: pa.Array
    documents: np.ndarray
    words: Words


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    Null ids and labels are ignored. Duplicate texts count once, as toxic if any label is toxic.
    If either class has no examples, the model has no features and rejects nothing.
    """
    sample, sample_counts, total_counts = _sample_training_docs(docs, labels, config)
    if not all(sample_counts):
        return ToxicityModel([], np.zeros(0), 0.0)
    features, lifts, support = _select_candidate_features(sample, sample_counts, config)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _featurize_documents(batch, features) for batch in split_batches(batches)
        )

    schema = "digest binary, toxic boolean, sentences array<int>, cues array<int>"
    examples = sample.mapInArrow(featurize_batches, schema).toArrow().sort_by("digest")
    sampling_weights = np.array(total_counts) / sample_counts
    class_weights = sampling_weights / sampling_weights.min() * [1, config.toxic_weight]
    l1_penalties = (
        config.sparsity + config.rarity_cost * np.sqrt(sample_counts[1]) / support
    )
    weights, leak = _fit(examples, class_weights, np.log(lifts), l1_penalties, config)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero_indices], weights[nonzero_indices], leak
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Null and empty texts get the leak's score."""

    def score(texts: pa.Array) -> pa.Array:
        hazards = np.full(len(texts), model.leak)
        for text_slice in slice_by_text_bytes(texts):
            sentences = _split_sentences(texts[text_slice])
            (sentence_hazards,) = _compute_sentence_hazards(
                sentences, model, sentences.documents
            )
            hazards[text_slice] += np.bincount(sentences.documents, sentence_hazards)
        return pa.array(-np.expm1(-hazards))

    return arrow_udf(score, "double")(text_or_empty())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Only ``text`` is scored."""
    return docs.where(toxicity_score(model) < threshold)


def score_documents(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return the doc_id, ``score`` and ``offending`` sentences for each row of ``docs``.

    Each offending sentence has its standalone score and its code point range [``start``, ``end``).
    Null text is treated as empty, and even a very long text is loaded whole in one task. Ids are
    only passed through, so they may be null or duplicated. Empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(batch, model, sentence_threshold)
            for batch in split_batches(batches)
        )

    sentence_type = "struct<start: long, end: long, score: double>"
    schema = f"doc_id long, score double, offending array<{sentence_type}>"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(score_batches, schema)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, list[int], list[int]]:
    """Return a deterministic sample of texts, with sampled and total counts as [clean, toxic]."""
    valid_labels = labels.where("toxic IS NOT NULL").select(
        doc_id(), expr("int(toxic) > 0 AS toxic")
    )
    doc_sizes = docs.select(
        doc_id(), text_digest(), octet_length(text_or_empty()).alias("size")
    )
    texts = doc_sizes.where(col("size") <= config.max_bytes).join(
        valid_labels, "doc_id"
    )
    texts = materialize(
        texts.groupBy("digest", "size").agg(F.max("toxic").alias("toxic"))
    )
    selected_rows = []
    sample_counts = []
    total_counts = []
    for toxic in (False, True):
        class_df = texts.where(col("toxic") == toxic)
        candidates = class_df.orderBy("digest").take(config.max_documents)
        n_sampled = sum(
            total <= config.max_bytes
            for total in accumulate(r.size for r in candidates)
        )
        selected_rows += [
            {"digest": row.digest, "toxic": toxic} for row in candidates[:n_sampled]
        ]
        sample_counts.append(n_sampled)
        total_counts.append(class_df.count())
    schema = pa.schema({"digest": pa.binary(), "toxic": pa.bool_()})
    selected_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_rows, schema)
    )
    sample = docs.select(text_digest(), text_or_empty()).join(
        broadcast(selected_df), "digest"
    )
    return (
        materialize(repartition_by_keys(sample.distinct(), "digest")),
        sample_counts,
        total_counts,
    )


def _select_candidate_features(
    sample: DataFrame, sample_counts: list[int], config: TrainingConfig
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Collect all toxicity-associated features, with their lifts and toxic document counts.

    The sample's size limit bounds how much is collected to the driver.
    """
    counts = sample.mapInArrow(
        _count_document_frequencies, "cue string, clean long, toxic long"
    ).groupBy("cue")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = (col("toxic") / sample_counts[1]) / (
        (col("clean") + 1) / (sample_counts[0] + 1)
    )
    candidates = counts.withColumn("lift", lift).where(
        f"toxic > 1 AND lift >= {config.min_lift}"
    )
    rows = sorted(candidates.collect())
    lifts, support = np.array([(row.lift, row.toxic) for row in rows]).reshape(-1, 2).T
    return [row.cue for row in rows], lifts, support


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each feature."""
    for batch in split_batches(batches):
        sentences = _split_sentences(batch["text"])
        word_doc_indices = sentences.documents[sentences.words.owners]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for features in _generate_word_features(sentences.words.vocabulary):
            encoded = features.dictionary_encode(null_encoding="encode")
            n_features = len(encoded.dictionary)
            pairs = np.sort(
                word_doc_indices * n_features
                + encoded.indices.to_numpy()[sentences.words.codes]
            )
            doc_indices, feature_indices = np.divmod(
                pairs[run_starts(pairs)], n_features
            )
            counts = np.bincount(
                feature_indices + n_features * is_toxic[doc_indices],
                minlength=2 * n_features,
            )
            columns = [encoded.dictionary, counts[:n_features], counts[n_features:]]
            yield pa.record_batch(columns, ["cue", "clean", "toxic"]).drop_null()


def _featurize_documents(batch: pa.RecordBatch, features: list[str]) -> pa.RecordBatch:
    """Return each document's feature indices and the indices of the sentences they occur in."""
    sentences = _split_sentences(batch["text"])
    word_features = _lookup_feature_indices(sentences.words.vocabulary, features)
    sentence_indices, feature_indices = _extract_features(
        sentences.words, word_features, sentences.documents
    )
    doc_indices = sentences.documents[sentence_indices]
    offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1)).astype(np.int32)
    indices_in_doc = (
        sentence_indices - run_starts(sentences.documents)[doc_indices]
    ).astype(np.int32)
    lists = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices_in_doc, feature_indices)
    ]
    names = ["digest", "toxic", "sentences", "cues"]
    return pa.record_batch([batch["digest"], batch["toxic"], *lists], names)


def _fit(
    examples: pa.Table,
    class_weights: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Maximize the labels' noisy-or likelihood over non-negative, sparse weights using Adam."""
    toxic = examples["toxic"].to_numpy()
    feature_indices = pc.list_flatten(examples["cues"]).to_numpy()
    parent_indices = np.repeat(
        np.arange(len(toxic)), pc.list_value_length(examples["cues"]).to_numpy()
    )
    sentence_keys = (
        parent_indices << 32 | pc.list_flatten(examples["sentences"]).to_numpy()
    )
    unique_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    doc_indices = unique_keys >> 32
    doc_weights = class_weights[toxic.astype(int)]

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        weight_sums = np.bincount(
            sentence_indices, weights[feature_indices], len(unique_keys)
        )
        hazard = leak + np.bincount(doc_indices, _hazard(weight_sums), len(toxic))
        doc_grad = doc_weights * np.where(
            toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0
        )
        sentence_grad = doc_grad[doc_indices] / (
            1 + np.exp(-SENTENCE_BIAS - weight_sums)
        )
        feature_grad = (
            np.bincount(feature_indices, sentence_grad[sentence_indices], len(weights))
            + l1_penalties
        )
        return np.append(feature_grad, doc_grad.sum() * leak)

    # The last parameter is log(leak), capped so that the leak alone never rejects a text.
    params = np.append(initial_weights, np.log(0.01))
    lower_bounds = np.append(np.zeros(len(initial_weights)), np.log(1e-4))
    upper_bounds = np.append(np.full(len(initial_weights), np.inf), np.log(0.5))
    moment1 = np.zeros(len(params))
    moment2 = np.zeros(len(params))
    for step in range(1, config.steps + 1):
        grad = compute_gradient(params[:-1], np.exp(params[-1]))
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
        )
        learning_rate = config.step_size * (1 - (step - 1) / config.steps)
        params = np.clip(params - learning_rate * direction, lower_bounds, upper_bounds)
    return params[:-1], float(np.exp(params[-1]))


def _split_sentences(texts: pa.Array) -> _Sentences:
    data, offsets = get_bytes_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_SEPARATORS)),
    ]
    lists = pc.split_pattern(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers), "\n"
    )
    sentences = lists.flatten().cast(pa.string())
    doc_indices = pc.list_parent_indices(lists).to_numpy()
    return _Sentences(sentences, doc_indices, split_words(sentences).folded())


def _generate_word_features(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield whole-word features, then the stems of each length (null if the word is too short)."""
    yield pc.binary_join_element_wise(vocabulary, " ", "")
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _lookup_feature_indices(vocabulary: pa.Array, features: list[str]) -> np.ndarray:
    """Return the index in ``features`` for each word and feature type, or -1 if absent."""
    value_set = pa.array(features, pa.string())
    indices = [
        pc.index_in(values, value_set).fill_null(-1).to_numpy()
        for values in _generate_word_features(vocabulary)
    ]
    return np.stack(indices, axis=1)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) for a sentence's probability p. Hazards are additive under noisy-or."""
    return np.logaddexp(0, SENTENCE_BIAS + weight_sums) - np.logaddexp(0, SENTENCE_BIAS)


def _extract_features(
    words: Words, word_features: np.ndarray, bag_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired sentence and feature indices, counting each word once per bag of sentences."""
    matched = np.flatnonzero((word_features >= 0).any(axis=1)[words.codes])
    dedup_keys = bag_ids[words.owners[matched]] << 32 | words.codes[matched]
    matched = np.sort(matched[np.unique(dedup_keys, return_index=True)[1]])
    indices = word_features[words.codes[matched]]
    return words.owners[matched][np.nonzero(indices >= 0)[0]], indices[indices >= 0]


def _compute_sentence_hazards(
    sentences: _Sentences, model: ToxicityModel, *groupings: np.ndarray
) -> list[np.ndarray]:
    """Compute the sentence hazards for each grouping of sentences into bags."""
    word_features = _lookup_feature_indices(sentences.words.vocabulary, model.cues)
    n_sentences = len(sentences.texts)
    features = (
        _extract_features(sentences.words, word_features, bag_ids)
        for bag_ids in groupings
    )
    return [
        _hazard(
            np.bincount(sentence_indices, model.weights[feature_indices], n_sentences)
        )
        for sentence_indices, feature_indices in features
    ]


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, threshold: float
) -> pa.RecordBatch:
    sentences = _split_sentences(batch["text"])
    doc_indices = sentences.documents
    hazards, standalone_hazards = _compute_sentence_hazards(
        sentences, model, doc_indices, np.arange(len(doc_indices))
    )
    sentence_scores = -np.expm1(-standalone_hazards)
    lengths = pc.utf8_length(sentences.texts).to_numpy()
    starts = np.cumsum(lengths + 1) - lengths - 1
    starts -= starts[run_starts(doc_indices)][doc_indices]
    flagged = np.flatnonzero(sentence_scores >= threshold)
    ends = (starts + lengths)[flagged]
    trimmed_lengths = pc.utf8_length(
        pc.ascii_ltrim_whitespace(sentences.texts.take(flagged))
    ).to_numpy()
    fields = {
        "start": ends - trimmed_lengths,
        "end": ends,
        "score": sentence_scores[flagged],
    }
    offsets = np.searchsorted(doc_indices[flagged], np.arange(len(batch) + 1)).astype(
        np.int32
    )
    offending = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    doc_scores = -np.expm1(-model.leak - np.bincount(doc_indices, hazards))
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "score": doc_scores, "offending": offending}
    )
