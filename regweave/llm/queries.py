"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from regweave.execution import new_shared_path
from regweave.llm.corpus import read_table
from regweave.llm.decontamination import flag_contaminated
from regweave.llm.main_text import extract_main_text
from regweave.llm.mixing import plan_mix
from regweave.llm.near_duplicates import find_near_duplicate_classes
from regweave.llm.packing import pack_documents
from regweave.llm.periodic_runs import collapse_runs
from regweave.llm.prefix_trie import build_prefix_trie, with_end_digests
from regweave.llm.quality import evaluate_quality, build_language_references
from regweave.llm.repeated_passages import remove_repeats
from regweave.llm.secret_scan import (
    BASE_KINDS,
    OwnershipConfig,
    scan_secrets,
    format_spans,
)
from regweave.llm.token_files import read_token_files, write_token_files
from regweave.llm.toxicity import THRESHOLD, ToxicityModel, score_documents, train

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"


def quality_by_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document against the corpus-wide histograms for its language."""
    docs = read_table(spark, sf_dir, "documents")
    return evaluate_quality(docs, build_language_references(docs))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every page's main text."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_repeated_blocks")


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for evaluation."""
    return expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return train(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and list offending sentences as ``start:end`` spans."""
    scored = score_documents(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    spans = transform(
        "offending", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        is_held_out(),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending"),
    )


def secrets_by_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a separate repository owned by its source."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = scan_secrets(
        docs, OwnershipConfig(owner="source", repository="doc_id"), with_names=True
    )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "example"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class."""
    return find_near_duplicate_classes(read_table(spark, sf_dir, "documents")).drop(
        "key"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and summarize the result per document."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources with weights 5, 2 and 1, and report each document's contribution."""
    return plan_mix(read_table(spark, sf_dir, "documents")).documents.drop("key")


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    return export_tokens(read_table(spark, sf_dir, "documents"))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back to get each document's offset, length and checksum.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``, and
    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or new_shared_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_file, END_OF_DOCUMENT)
    stored_tokens = read_token_files(docs.sparkSession, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return statistics per trie node, with a checksum of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    return with_end_digests(trie).drop("node", "parent", "turn_digest")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and checksums of its runs and collapsed text."""
    sort_keys = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    lines = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return (
        collapse_runs(docs)
        .withColumn("longest", expr(f"array_min({sort_keys}).run"))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
