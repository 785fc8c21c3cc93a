"""Quality filters that check whether a document resembles typical text in its language.

Each language has two reference histograms: one of character classes, and one of its most common
words plus an out-of-vocabulary bin. All-caps text, symbol noise, tables and keyword lists have a
high Jensen-Shannon distance from these. The distance ranges from 0 (identical) to 1 (disjoint).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, row_number

from regweave.execution import materialize, register_pickle_by_value
from regweave.llm.batches import Words, dense_codes, split_batches, split_words
from regweave.llm.corpus import doc_id, text_or_empty

register_pickle_by_value(__name__)

# Characters are classified by explicit list, then by Unicode category. The first match is used.
LISTED_CLASSES = {
    "space": " \t\v\f\r",
    "newline": "\n",
    "symbol": "#*$%&|<>",
    "pause": ".,;:",
}
CATEGORY_CLASSES = {
    "upper": "Lu",
    "letter": ("L", "M"),
    "digit": "N",
    "mark": "P",
    "other": "",
}
CLASSES = [*LISTED_CLASSES, *CATEGORY_CLASSES]

REPEAT_WINDOW = 3

REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, "
    "char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    # Histograms of smaller samples are unreliable, so their distance check is skipped.
    min_chars_to_judge: int = 100
    min_words_to_judge: int = 50
    # Sampling noise inflates divergence in short texts. Allow this multiple of the expected noise.
    noise_allowance: float = 2.0

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive


class LanguageReference(NamedTuple):
    """A language's character class and word histograms. The last word bin is out-of-vocabulary."""

    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules(), common_words: int = 32
) -> dict[str, LanguageReference]:
    """Build a reference per language from the ``docs`` (text, lang) that pass the base rules.

    Documents without a language form a reference only if no document has one. The result holds
    ``common_words`` words per language, so its size depends on the number of languages rather
    than the number of documents.
    """
    schema = "lang string, class int, word string, n long"
    partial_counts = _select_lang_and_text(docs).mapInArrow(
        lambda batches: _count_items(batches, rules), schema
    )
    counts = materialize(
        partial_counts.groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    )
    class_sums = (expr(f"sum(if(class = {k}, n, 0))") for k in range(len(CLASSES)))
    totals = counts.groupBy("lang").agg(
        expr("sum(if(word IS NULL, 0, n)) AS n_words"),
        array(*class_sums).alias("classes"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    ranked = counts.where("word IS NOT NULL").withColumn("place", rank)
    top_words = ranked.where(col("place") <= common_words).groupBy("lang")
    languages = totals.join(
        top_words.agg(expr("collect_list(struct(word, n)) AS common")), "lang"
    )
    references = {}
    for row in languages.orderBy(desc("n_words"), "lang").collect():
        words, top_counts = zip(*sorted(row.common))
        word_counts = np.array([*top_counts, row.n_words - sum(top_counts)])
        references[row.lang] = LanguageReference(
            np.array(row.classes), list(words), word_counts
        )
    return {
        lang: reference for lang, reference in references.items() if lang
    } or references


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return counts, distances and filter results for each row of ``docs`` (doc_id, text, lang).

    ``base_failed`` flags texts that are too short or consist mostly of repeated word trigrams.
    ``kept`` also requires both distances to be within their thresholds. A distance is null, and
    passes, if the text is too short to evaluate or there are no references.

    Null text is treated as empty. A text whose language is null, unknown or a poor fit is compared
    with the nearest reference, with ties going to the first. Each text is loaded whole in a single
    task, however long it is. IDs are passed through, so nulls and duplicates are allowed. Empty
    input produces empty output, and other columns are ignored.
    """

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _evaluate_batch(batch, references, rules)
            for batch in split_batches(batches)
        )

    return _select_lang_and_text(docs, doc_id()).mapInArrow(
        evaluate_partition, REPORT_SCHEMA
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of ``counts`` to ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _select_lang_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(*extra_columns, text_or_empty("lang"), text_or_empty())


def _count_items(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield partial character class and word counts, one language at a time."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in split_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                words = split_words(chunk["text"])
                n_words = np.diff(words.bounds(len(chunk)))
                is_valid = ~rules.base_failed(
                    n_words, _count_repeated_words(words, len(chunk))
                )
                words = words.folded()
                codes = words.codes[is_valid[words.owners]]
                counts = np.bincount(codes, minlength=len(words.vocabulary))
                yield _counts(
                    lang, pa.nulls(len(counts), pa.int32()), words.vocabulary, counts
                )
                counts = _class_histograms(chunk["text"])[is_valid].sum(axis=0)
                classes = np.arange(len(counts), dtype=np.int32)
                yield _counts(lang, classes, pa.nulls(len(counts), pa.string()), counts)


def _counts(lang: pa.Scalar, classes, words, counts: np.ndarray) -> pa.RecordBatch:
    columns = {
        "lang": pa.repeat(lang, len(counts)),
        "class": classes,
        "word": words,
        "n": counts,
    }
    return pa.record_batch(columns).filter(counts > 0)


def _evaluate_batch(
    batch: pa.RecordBatch,
    references: Mapping[str, LanguageReference],
    rules: QualityRules,
) -> pa.RecordBatch:
    texts = batch["text"]
    words = split_words(texts)
    class_counts = _class_histograms(texts)
    counts_by_class = dict(zip(CLASSES, class_counts.T))
    n_words = np.diff(words.bounds(len(texts)))
    n_chars = class_counts.sum(axis=1)
    n_repeat_words = _count_repeated_words(words, len(texts))
    base_failed = rules.base_failed(n_words, n_repeat_words)
    reference_words = pa.array(
        {word for reference in references.values() for word in reference.words},
        pa.string(),
    )
    restricted_words = _restrict_vocabulary(words.folded(), reference_words)
    word_bins = max(
        (len(reference.words) for reference in references.values()), default=0
    )
    sample_sizes = np.stack([n_chars, n_words])
    degrees_of_freedom = np.array([[len(CLASSES) - 1], [word_bins]])
    has_min_samples = sample_sizes >= [
        [rules.min_chars_to_judge],
        [rules.min_words_to_judge],
    ]
    noise = (
        rules.noise_allowance
        * degrees_of_freedom
        / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )
    thresholds = np.sqrt(
        np.square([[rules.max_char_distance], [rules.max_word_distance]]) + noise
    )

    languages = pa.array(list(references), batch["lang"].type)
    lang_indices = pc.index_in(batch["lang"], languages).fill_null(-1).to_numpy()
    distances = _compute_reference_distances(
        lang_indices, class_counts, restricted_words, references
    )
    # A text that doesn't fit its language may be mislabelled, so use the nearest reference.
    is_outlier = (has_min_samples & (distances > thresholds)).any(axis=0) & ~base_failed
    distances = _compute_reference_distances(
        np.where(is_outlier, -1, lang_indices),
        class_counts,
        restricted_words,
        references,
    )
    char_distance, word_distance = distances = np.where(
        has_min_samples, distances, np.nan
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "word_chars": n_chars
            - counts_by_class["space"]
            - counts_by_class["newline"],
            "n_symbols": counts_by_class["symbol"],
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(base_failed | (distances > thresholds).any(axis=0)),
            "char_distance": pa.array(char_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
        }
    )


def _restrict_vocabulary(words: Words, allowed_words: pa.Array) -> Words:
    """Map every word outside ``allowed_words`` to a single null vocabulary entry."""
    code_map = (
        pc.index_in(words.vocabulary, allowed_words)
        .fill_null(len(allowed_words))
        .to_numpy()
    )
    vocabulary = pa.concat_arrays([allowed_words, pa.nulls(1, allowed_words.type)])
    return words._replace(codes=code_map[words.codes], vocabulary=vocabulary)


def _compute_reference_distances(
    lang_indices: np.ndarray,
    class_counts: np.ndarray,
    words: Words,
    references: Mapping[str, LanguageReference],
) -> np.ndarray:
    """Return each text's character and word distances from its language reference.

    An index of -1 in ``lang_indices`` selects the nearest reference.
    """
    best_distances = np.full((2, len(lang_indices)), np.nan)
    for index, reference in enumerate(references.values()):
        text_mask = (lang_indices == index) | (lang_indices < 0)
        if not text_mask.any():
            continue
        reference_words = pa.array(reference.words, words.vocabulary.type)
        bins = (
            pc.index_in(words.vocabulary, reference_words)
            .fill_null(len(reference_words))
            .to_numpy()
        )
        word_mask = text_mask[words.owners]
        word_counts = _histograms(
            words.owners[word_mask],
            bins[words.codes[word_mask]],
            len(lang_indices),
            len(reference_words) + 1,
        )
        char_distance = jensen_shannon_distance(class_counts, reference.class_counts)
        word_distance = jensen_shannon_distance(word_counts, reference.word_counts)
        is_closer = text_mask & ~(
            char_distance + word_distance >= best_distances.sum(axis=0)
        )
        best_distances[:, is_closer] = (
            char_distance[is_closer],
            word_distance[is_closer],
        )
    return best_distances


def _histograms(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(-1, n_bins)


def _class_histograms(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        _classify_character(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [np.bincount(classes, minlength=len(CLASSES)) for classes in classes_by_text]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    matches = [character in class_chars for class_chars in LISTED_CLASSES.values()]
    return [*matches, *map(category.startswith, CATEGORY_CLASSES.values())].index(True)


def _count_repeated_words(words: Words, n_texts: int) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = dense_codes(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_covered], minlength=n_texts)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    duplicate_counts = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        duplicate_counts.append(len(lines) - len(set(lines)))
    return np.array(duplicate_counts, np.int64)
