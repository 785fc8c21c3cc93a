"""Command-line interface. Run with ``python -m regweave``, or ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from regweave.errors import DataError
from regweave.execution import build_session
from regweave.functions.database_names import Shard
from regweave.plans import catalog, stored_databases
from regweave.settings import PRESETS, Settings
from regweave.sources.raw_files import import_raw_files
from regweave.sources.store import Store
from regweave.streaming import matrix_ingest, tables
from regweave.streaming.arrivals import read_file_stream

FASTA_OPTIONS = ("fasta", "prefix", "original_fasta", "by_gene")
JOB_OPTIONS = (
    "steps",
    "stages",
    "shard",
    "compression",
    "by_coordinates",
    *FASTA_OPTIONS,
)
DATABASE_TOOLS = {
    "combine": stored_databases.combine_stored_shards,
    "rank": stored_databases.rank_stored_scores,
    "fuse": stored_databases.fuse_stored_rankings,
    "unpack": stored_databases.unpack_stored_rankings,
    "import-feather": stored_databases.import_feather,
    "feather-ids": stored_databases.list_feather_ids,
    "export-feather": stored_databases.export_feather,
}
STREAMS = {
    "atac_counts": tables.track_cell_coverage,
    "run_logs": tables.track_step_metrics,
    "motif_scores": tables.track_motif_scores,
    "matrix_csv_lines": matrix_ingest.ingest_matrices,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("regweave").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataError, ValueError, FileExistsError) as exc:
        print(f"regweave: {exc}", file=sys.stderr)
        return 1
    return 0


def read_settings(
    preset: str, settings_file: Path | None, overrides: Sequence[str]
) -> Settings:
    """Load a preset, then apply a TOML file followed by overrides like ``recovery.min_nes=2``."""
    settings = PRESETS[preset]
    if settings_file:
        settings = settings.updated(**tomllib.loads(settings_file.read_text()))
    for override in overrides:
        key_path, _, raw_value = override.partition("=")
        try:
            update = json.loads(raw_value)
        except json.JSONDecodeError:
            update = raw_value
        for key in reversed(key_path.split(".")):
            update = {key: update}
        settings = settings.updated(**update)
    return settings


def _list(_: argparse.Namespace) -> None:
    for name, job in catalog.discover_jobs().items():
        print(f"{name:33}{catalog.get_job_summary(job)}")


def _run(options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.job]
    kwargs = _given(options, job, *JOB_OPTIONS)
    settings = read_settings(options.preset, options.settings, options.set)
    result_df = job(
        _create_session(options),
        options.data,
        output_dir=options.output,
        settings=settings,
        **kwargs,
    )
    print(
        Store(result_df.sparkSession, options.output)
        .write(f"results/{options.job}", result_df)
        .path
    )


def _import(options: argparse.Namespace) -> None:
    print(
        *import_raw_files(_create_session(options), options.raw, options.data), sep="\n"
    )


def _database(options: argparse.Namespace) -> None:
    tool = DATABASE_TOOLS[options.tool]
    kwargs = _given(options, tool, "folder", "seed", "compression", "version")
    tool(Store(_create_session(options), options.output), options.name, **kwargs)


def _follow(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    stream_df = read_file_stream(
        spark, options.table, options.inbox, options.files_per_batch
    )
    STREAMS[options.table](
        stream_df, Store(spark, options.output), options.every
    ).awaitTermination()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )


def _given(options: argparse.Namespace, func: Callable, *names: str) -> dict:
    """Return the options in ``names`` that were set, validated against ``func``'s signature."""
    provided = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    parameters = inspect.signature(func).parameters
    for name in names:
        flag = "--" + name.replace("_", "-")
        is_required = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        if name in provided and name not in parameters:
            raise ValueError(f"{func.__name__} takes no {flag}")
        if is_required and name not in provided:
            raise ValueError(f"{func.__name__} needs {flag}")
    return provided


def _shard(text: str) -> Shard:
    number, _, total = text.partition("/")
    try:
        return Shard(int(number), int(total))
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"expected NUMBER/TOTAL: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="regweave", description="Regulatory networks on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit says"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "list the jobs")

    run_parser = add_command(
        "run", _run, "run a job and store its result under results/"
    )
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for products; finished ones are reused"
    )
    run_parser.add_argument("--preset", choices=PRESETS, default="permissive")
    run_parser.add_argument(
        "--settings", type=Path, help="TOML file of changed settings"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="SECTION.NAME=VALUE"
    )
    run_parser.add_argument(
        "--steps", nargs="+", help="steps of sample_to_network to run"
    )
    run_parser.add_argument(
        "--stages", nargs="+", help="stages of network_inference to run"
    )
    run_parser.add_argument(
        "--shard", type=_shard, metavar="NUMBER/TOTAL", help="score only this shard"
    )
    run_parser.add_argument("--compression", help="zstd, lz4 or none, for wide layouts")
    run_parser.add_argument(
        "--by-coordinates",
        action="store_true",
        default=None,
        help="ignore names in bed_to_fasta",
    )
    fasta_group = run_parser.add_argument_group("motif databases from FASTA")
    fasta_group.add_argument("--fasta", help="file or folder of the sequences to score")
    fasta_group.add_argument(
        "--prefix", help="start of the database's name, like regions.mm10"
    )
    fasta_group.add_argument(
        "--original-fasta", help="the same regions in the home species"
    )
    fasta_group.add_argument("--by-gene", action="store_true", default=None)

    import_parser = add_command(
        "import", _import, "make the input tables from raw files"
    )
    import_parser.add_argument(
        "--raw", required=True, help="folder of CSV, BED, FASTA, Feather and log files"
    )
    import_parser.add_argument(
        "--data", required=True, help="folder for the new tables"
    )

    database_parser = add_command(
        "database", _database, "work on a stored score or ranking database"
    )
    database_parser.add_argument("tool", choices=DATABASE_TOOLS)
    database_parser.add_argument(
        "name", help="like peaks.motifs_vs_regions.scores; a prefix for fuse, unpack"
    )
    database_parser.add_argument(
        "--output", required=True, help="folder that holds the databases"
    )
    database_parser.add_argument("--folder", help="folder of the Feather files")
    database_parser.add_argument("--seed", type=int)
    database_parser.add_argument("--compression", help="zstd, lz4 or none")
    database_parser.add_argument("--version", type=int, help="Feather version, 1 or 2")

    follow_parser = add_command(
        "follow", _follow, "keep a table current while Parquet files arrive"
    )
    follow_parser.add_argument(
        "table", choices=STREAMS, help="input table whose rows arrive"
    )
    follow_parser.add_argument("--inbox", required=True)
    follow_parser.add_argument("--output", required=True)
    follow_parser.add_argument(
        "--every", help="like '1 minute'; by default stop when all is read"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    return parser
