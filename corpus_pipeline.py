"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous one. All but the last return input rows unmodified,
regardless of schema; see the operators' docstrings for edge cases. Empty input produces empty
output. Every stage loads each text fully into a single task, however long it is.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from regweave.execution import build_session, materialize, new_shared_path
from regweave.llm.corpus import read_table
from regweave.llm.decontamination import drop_contaminated
from regweave.llm.mixing import mix_documents, compute_reading_order
from regweave.llm.near_duplicates import drop_near_duplicates
from regweave.llm.queries import export_tokens, train_toxicity_model
from regweave.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, repeated rows or empty texts."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet per-source targets. Drop texts with no words."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the location and checksum of every row, including duplicates."""
    return write_mix(docs, new_shared_path(spark, "tokens"))


def write_mix(
    mixed_df: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files in doc_id order to ``output_dir``, plus a reading-order ``schedule``."""
    manifest_df = export_tokens(mixed_df, output_dir, tokenizer_dir)
    compute_reading_order(mixed_df).write.parquet(f"{output_dir}/schedule")
    return manifest_df


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), replacing=previous_dfs)
        previous_dfs = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, writing token files to the given directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="empty folder for the token files")
    parser.add_argument("--tokenizer-dir", help="by default $TOKENIZER_DIR")
    options = parser.parse_args(argv)
    mixed_df = _apply_stages(build_session(), options.data, STAGES[:-1])
    manifest_df = write_mix(mixed_df, options.tokens, options.tokenizer_dir)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
