"""Extract the main text of web pages, detecting each host's boilerplate with a suffix array.

Boilerplate is identified by repetition. A host's pages are concatenated into one word stream, whose
suffix array and longest common prefixes give every repeated phrase and its distinct page count.
Blocks covered by frequent phrases are removed. Markup rules then filter out the remaining blocks
that vary between pages but are not main content (see ``html_blocks``).

Large hosts are split into shards, each reporting the phrases whose local page frequency is at least
half the threshold. Unreported occurrences add up to less than half the threshold, so a phrase is a
candidate only if its reported counts make up the other half. All shards then count these few
candidates exactly, so the result does not depend on how a host is sharded.

Outside marked articles, long passages use an absolute page count threshold, regardless of host
size. They cannot be pruned per shard, so all are counted across shards, and the repeated ones are
sent back to the shards that contain them. All four passes reuse a single shuffle of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, pmod, regexp_extract, xxhash64

from regweave.execution import (
    materialize,
    register_pickle_by_value,
    estimate_task_count,
)
from regweave.figures import measure
from regweave.llm.batches import run_starts, split_batches, split_words, window_hashes
from regweave.llm.corpus import text_or_empty
from regweave.llm.html_blocks import read_blocks
from regweave.llm.suffix_array import SuffixArray
from regweave.operators.arrays import repeat_key_columns
from regweave.operators.joins import salted_join

register_pickle_by_value(__name__)

HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
SHARD_KEYS = ["host", "shard"]
PHRASE_KEYS = ["host", "n_shards", "phrase"]
PHRASE_COUNTS_SCHEMA = (
    "host string, n_shards long, phrase long, holders long, pages long"
)
PASSAGES_SCHEMA = "host string, shard long, phrase long, holders long"

# In a shard with too few pages, every phrase would reach the local frequency threshold.
USEFUL_SHARD_PAGES = 64


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection. ``shard_bytes`` only limits task size."""

    phrase_words: int = 5
    min_pages: int = 3
    min_share: float = 0.1
    # Text marked as an article is removed only if it occurs on this fraction of the host's pages.
    min_share_in_article: float = 0.6
    # Minimum fraction of a block's words that repeated phrases must cover.
    min_cover: float = 0.7
    shard_bytes: int = 8 << 20
    # Passages of this many words are removed if found on this many pages without article markup,
    # regardless of ``min_share``.
    passage_words: int = 20
    min_passage_pages: int = 20


class _WordStream(NamedTuple):
    """A shard's pages as one word sequence, with the hash of the phrase starting at each position."""

    block_pages: np.ndarray
    owners: np.ndarray
    symbols: np.ndarray
    pages: np.ndarray
    phrases: np.ndarray
    within_page: np.ndarray


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Remove boilerplate from each row of ``pages`` (page_id, url, html).

    Return page_id, url, ``text`` and ``n_repeated_blocks``. The text has one line per block, with
    character references decoded and whitespace collapsed to single spaces. A page's least repeated
    blocks are always kept. So are repeats that make up most of its text, which indicate duplicate
    pages rather than boilerplate. Repeated passages are also kept if removing them would leave
    fewer than ``passage_words`` words.

    Null html produces empty text. Pages without a parsable url are grouped under one host.
    Duplicate rows count as one page, but each gets an output row. Even a very long page is loaded
    in full by a single task. Empty input produces empty output, and other columns are ignored.
    """
    n_tasks = estimate_task_count(pages)
    shards = _shard_pages(pages, rules.shard_bytes, n_tasks)

    def replicate_to_shards(phrases: DataFrame) -> DataFrame:
        replicated = phrases.selectExpr("*", "explode(sequence(0L, n_shards - 1))")
        return replicated.toDF(*phrases.columns, "shard")

    def apply_cogrouped(phrases: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = shards.groupBy(*SHARD_KEYS).cogroup(
            phrases.repartition(n_tasks, *SHARD_KEYS).groupBy(*SHARD_KEYS)
        )
        return cogrouped.applyInArrow(
            lambda shard, wanted: func(shard, wanted, rules), schema
        )

    local_counts = shards.groupBy(*SHARD_KEYS).applyInArrow(
        lambda shard: _find_frequent_phrases(shard, rules), PHRASE_COUNTS_SCHEMA
    )
    estimated_shares = local_counts.groupBy(*PHRASE_KEYS).agg(
        expr("sum(holders) / max(pages) AS share")
    )
    candidates = estimated_shares.where(col("share") >= rules.min_share / 2).drop(
        "share"
    )
    exact_counts = apply_cogrouped(
        replicate_to_shards(candidates), _count_phrase_pages, PHRASE_COUNTS_SCHEMA
    )
    totals = exact_counts.groupBy(*PHRASE_KEYS).agg(
        F.sum("holders").alias("holders"), expr("sum(holders) / sum(pages) AS share")
    )
    is_frequent = (col("holders") >= rules.min_pages) & (
        col("share") >= rules.min_share
    )
    phrases = replicate_to_shards(totals.where(is_frequent))
    repeats = phrases.unionByName(
        _find_repeated_passages(shards, rules), allowMissingColumns=True
    )
    schema = "page_id long, url string, text string, n_repeated_blocks long"
    return apply_cogrouped(repeats, _strip_boilerplate, schema)


def _shard_pages(pages: DataFrame, shard_bytes: int, n_tasks: int) -> DataFrame:
    """Parse pages into ``text`` with one block per line, partitioned by host and shard."""
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        regexp_extract(lower(text_or_empty("url")), HOST, 1).alias("host"),
        text_or_empty("html").alias("text"),
    )
    host_sizes = rows.groupBy("host").agg(
        expr("sum(octet_length(text) + 100) AS size"),
        expr("count(DISTINCT xxhash64(page_id, url)) AS pages"),
    )
    host_sizes = materialize(host_sizes, observing=["sum(size)"])
    # Use shards below the size limit if that spreads a large host across all tasks.
    target_bytes = (
        min(shard_bytes, (measure(host_sizes, "sum(size)") or 0) // n_tasks) // 4 + 1
    )
    target_shards = f"least(size / {target_bytes}, pages / {USEFUL_SHARD_PAGES})"
    n_shards = f"ceil(greatest({target_shards}, size / {shard_bytes})) AS n_shards"
    large_hosts = host_sizes.selectExpr("host", "pages", n_shards).where("n_shards > 1")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            blocks, allowed, in_article = zip(
                *map(read_blocks, batch["text"].to_pylist())
            )
            parsed = batch.set_column(
                3, "text", pa.array(map("\n".join, blocks), pa.string())
            )
            parsed = parsed.append_column(
                "allowed", pa.array([flags or [True] for flags in allowed])
            )
            yield parsed.append_column("in_article", [*in_article])

    markup_fields = "allowed array<boolean>, in_article boolean"
    schema = f"page_id long, url string, host string, text string, {markup_fields}"
    parsed = rows.mapInArrow(parse_batches, schema).withColumn(
        "page", xxhash64("page_id", "url", "text")
    )
    joined = salted_join(
        parsed, large_hosts, "host", col("page"), "64 + length(host)", "left"
    )
    with_defaults = joined.fillna(1, ["n_shards", "pages"])
    return with_defaults.withColumn("shard", pmod("page", "n_shards")).repartition(
        n_tasks, *SHARD_KEYS
    )


def _deduplicate_texts(shard: pa.Table) -> pa.Table:
    _, first_indices = np.unique(shard["page"].to_numpy(), return_index=True)
    return shard.select(["text", "allowed"]).take(first_indices)


def _blocks(texts: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each block's text, its page index, and whether it passes the markup filter."""
    lines = pc.split_pattern(texts["text"].combine_chunks(), "\n")
    allowed = pc.list_flatten(texts["allowed"]).to_numpy()
    return lines.flatten(), pc.list_parent_indices(lines).to_numpy(), allowed


def _build_word_stream(texts: pa.Table, phrase_words: int) -> _WordStream:
    """Tokenize pages into a single word stream and hash its phrases.

    Words in blocks rejected by the markup filter are encoded separately, so that a repeated teaser
    cannot cause the article it quotes to be flagged as boilerplate.
    """
    blocks, block_pages, allowed = _blocks(texts)
    words = split_words(blocks)
    pages = block_pages[words.owners]
    word_allowed = allowed[words.owners]
    phrases = window_hashes(words.hashes() + word_allowed, phrase_words).view(np.int64)
    within_page = np.zeros(len(pages), bool)
    within_page[: len(phrases)] = pages[: len(phrases)] == pages[phrase_words - 1 :]
    return _WordStream(
        block_pages,
        words.owners,
        2 * words.codes + word_allowed,
        pages,
        phrases,
        within_page,
    )


def _count_distinct_pages(
    groups: np.ndarray, pages: np.ndarray, n_groups: int
) -> np.ndarray:
    pairs = np.sort(groups << 32 | pages)
    return np.bincount(pairs[run_starts(pairs)] >> 32, minlength=n_groups)


def _find_phrases(
    stream: _WordStream, wanted: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each phrase match and its row index in ``wanted``."""
    phrase_indices = (
        pc.index_in(stream.phrases, wanted["phrase"]).fill_null(-1).to_numpy()
    )
    starts = np.flatnonzero(
        (phrase_indices >= 0) & stream.within_page[: len(phrase_indices)]
    )
    return starts, phrase_indices[starts].astype(np.int64)


def _find_frequent_phrases(shard: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Return locally frequent phrases, their page counts and a lower bound on the host's page count."""
    texts = _deduplicate_texts(shard)
    stream = _build_word_stream(texts, rules.phrase_words)
    starts, _, page_counts = SuffixArray(stream.symbols, stream.pages).repeats(
        rules.phrase_words
    )
    min_pages = rules.min_pages if shard["n_shards"][0].as_py() == 1 else 1
    is_frequent = (page_counts >= min_pages) & (
        page_counts / len(texts) >= rules.min_share / 2
    )
    columns = {
        "phrase": stream.phrases[starts[is_frequent]],
        "holders": page_counts[is_frequent],
    }
    return pa.table(
        repeat_key_columns(shard, ["host", "n_shards", "pages"], is_frequent.sum())
        | columns
    )


def _count_phrase_pages(
    shard: pa.Table, wanted: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Count the distinct pages in this shard that contain each phrase in ``wanted``."""
    texts = _deduplicate_texts(shard)
    page_counts = np.zeros(len(wanted), np.int64)
    if len(wanted) and len(texts):
        stream = _build_word_stream(texts, rules.phrase_words)
        starts, phrase_indices = _find_phrases(stream, wanted)
        page_counts = _count_distinct_pages(
            phrase_indices, stream.pages[starts], len(wanted)
        )
    phrase_counts = wanted.select(PHRASE_KEYS).append_column("holders", [page_counts])
    return phrase_counts.append_column("pages", [np.full(len(wanted), len(texts))])


def _find_repeated_passages(shards: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Find passages on at least ``min_passage_pages`` of a host's pages without article markup.

    Each passage is returned once per shard that contains it.
    """
    local_counts = shards.groupBy(*SHARD_KEYS).applyInArrow(
        lambda shard: _count_passage_pages(shard, rules), PASSAGES_SCHEMA
    )
    totals = local_counts.withColumn(
        "holders", F.sum("holders").over(Window.partitionBy("host", "phrase"))
    )
    return totals.where(col("holders") >= rules.min_passage_pages)


def _count_passage_pages(shard: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Count the pages in this shard that contain each passage, skipping those with article markup."""
    unmarked = shard.filter(pc.invert(shard["in_article"]))
    passages = page_counts = np.zeros(0, np.int64)
    if len(unmarked):
        stream = _build_word_stream(_deduplicate_texts(unmarked), rules.passage_words)
        matches = SuffixArray(stream.symbols, stream.pages).repeats(rules.passage_words)
        passages = stream.phrases[matches.start]
        page_counts = matches.holders
    is_candidate = page_counts >= (
        rules.min_passage_pages if shard["n_shards"][0].as_py() == 1 else 1
    )
    matches = {"phrase": passages[is_candidate], "holders": page_counts[is_candidate]}
    return pa.table(repeat_key_columns(shard, SHARD_KEYS, is_candidate.sum()) | matches)


def _strip_boilerplate(
    shard: pa.Table, repeats: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Remove the shard's boilerplate blocks. Rows of ``repeats`` with a null share are passages."""
    (blocks, pages, allowed), in_article = (
        _blocks(shard),
        shard["in_article"].to_numpy(),
    )
    drop_mask = np.zeros(len(blocks), bool)
    if len(repeats) and len(shard):
        phrases = repeats.filter(repeats["share"].is_valid())
        drop_mask = _flag_repeated_blocks(shard, phrases, allowed, in_article, rules)
        if len(passages := repeats.filter(repeats["share"].is_null())):
            drop_mask |= _flag_passage_blocks(
                shard, passages, allowed & ~drop_mask & ~in_article[pages], rules
            )
    keep_mask = allowed & ~drop_mask
    offsets = np.searchsorted(pages[keep_mask], np.arange(len(shard) + 1)).astype(
        np.int32
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, blocks.filter(keep_mask)), "\n"
    )
    columns = [
        shard["page_id"],
        shard["url"],
        texts,
        np.bincount(pages[drop_mask], None, len(shard)),
    ]
    return pa.table(columns, ["page_id", "url", "text", "n_repeated_blocks"])


def _flag_repeated_blocks(
    texts: pa.Table,
    phrases: pa.Table,
    allowed: np.ndarray,
    in_article: np.ndarray,
    rules: BoilerplateRules,
) -> np.ndarray:
    stream = _build_word_stream(texts, rules.phrase_words)
    starts, phrase_indices = _find_phrases(stream, phrases)
    block_ids = stream.owners
    pages = stream.block_pages
    phrase_shares = phrases["share"].to_numpy()[phrase_indices]
    word_shares = np.zeros(len(block_ids))
    for offset in range(rules.phrase_words):
        word_shares[starts + offset] = np.maximum(
            word_shares[starts + offset], phrase_shares
        )

    # A block's share is the highest page frequency reached by at least min_cover of its words.
    block_sizes = np.bincount(block_ids, minlength=len(pages))
    covered = np.flatnonzero(word_shares)
    covered = covered[np.lexsort((-word_shares[covered], block_ids[covered]))]
    ranks = np.arange(1, len(covered) + 1) - np.searchsorted(
        block_ids[covered], block_ids[covered]
    )
    cutoff_indices = covered[
        ranks == np.ceil(rules.min_cover * block_sizes[block_ids[covered]])
    ]
    block_shares = np.zeros(len(pages))
    block_shares[block_ids[cutoff_indices]] = word_shares[cutoff_indices]

    def has_more_words(mask: np.ndarray, other_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(pages, block_sizes * allowed * (1 * mask - 1 * other_mask)) > 0
        )[pages]

    page_min_shares = np.minimum.reduceat(
        np.where(allowed, block_shares, 1), run_starts(pages)
    )
    drop_mask = block_shares > np.where(allowed, page_min_shares[pages], 0)
    # Keep blocks below min_share_in_article if the page has article markup or less text of its own.
    is_low_share = drop_mask & (block_shares < rules.min_share_in_article)
    drop_mask &= ~(
        allowed
        & is_low_share
        & (in_article[pages] | has_more_words(is_low_share, ~drop_mask))
    )
    return drop_mask & ~(
        allowed & in_article[pages] & has_more_words(drop_mask, ~drop_mask)
    )


def _flag_passage_blocks(
    texts: pa.Table, passages: pa.Table, eligible: np.ndarray, rules: BoilerplateRules
) -> np.ndarray:
    """Flag ``eligible`` blocks covered by ``passages``, if enough text would remain on the page."""
    stream = _build_word_stream(texts, rules.passage_words)
    block_ids = stream.owners
    pages = stream.block_pages
    starts, _ = _find_phrases(stream, passages)
    covered = np.zeros(len(block_ids), bool)
    for offset in range(rules.passage_words):
        covered[starts + offset] = True
    block_sizes = np.bincount(block_ids, minlength=len(pages))
    covered_counts = np.bincount(block_ids[covered], minlength=len(pages))
    drop_mask = (
        eligible
        & (covered_counts > 0)
        & (covered_counts >= rules.min_cover * block_sizes)
    )
    remaining_words = np.bincount(pages, block_sizes * (eligible & ~drop_mask))
    return drop_mask & (remaining_words >= rules.passage_words)[pages]
