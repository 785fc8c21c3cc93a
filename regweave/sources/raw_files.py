"""Ingest the input tables from raw files in their standard formats.

A raw folder may contain any of these sub-folders::

    matrices/      wide CSV files, and samples.tsv: file_path, sample_id, modality (RNA or ATAC)
    cells/         *.tsv with the columns of cell_annotations
    genome/        *.fa and *.sizes
    assemblies/    *.fa of other genomes
    genes/         *.tsv with the columns of gene_annotations
    blacklist/  catalog/  gene_regions/      *.bed
    region_set/    <folder>/<set>.bed
    motifs/        *.cb, motifs.lst and, if files are named by MD5, names.tsv: MD5, motif id
    motif_tfs/     *.tsv with the columns of motif_annotations, or a published *.tbl table
    databases/     <name>.<species>[.part_...].motifs_vs_regions.scores.feather
    tracks/        *.bedGraph, and optionally tracks.lst to select a subset
    logs/          <run>/<step>.log
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from regweave.errors import MissingInputError, raise_if_any_rows
from regweave.filesystem import RAW_LOCAL_FS_CONF, FileSystem
from regweave.functions.database_names import SHARD_SUFFIX
from regweave.operators import wide_csv
from regweave.operators.motifs import MOTIF_LIST_FILE, parse_id_list
from regweave.settings import DIRECT, ORTHOLOGY, SIMILARITY, require_choice
from regweave.sources.bed import read_bed, read_bedgraph, read_chromosome_sizes
from regweave.sources.fasta import read_genome
from regweave.sources.feather import read_feather
from regweave.sources.tables import SCHEMAS, Tables
from regweave.sources.text import PARENT_DIR_EXPR, FILE_NAME_EXPR, read_lines, read_text

BED_KINDS = ("blacklist", "catalog", "gene_regions", "region_set")
ANNOTATION_TABLES = ("motif_annotations", "gene_annotations")
TSV_TABLES = {
    "cells": "cell_annotations",
    "genes": "gene_annotations",
}
FASTA_FILES = "*.{fa,fasta,fa.gz}"
TRACK_EXTENSIONS = ("bedGraph", "bedgraph", "bw", "bigWig", "bigwig")


def import_raw_files(spark: SparkSession, raw_dir: str, data_dir: str) -> list[str]:
    """Import ``raw_dir`` as Parquet tables and return their names. Fails if one already exists."""
    tables, written = Tables(spark, data_dir), []
    for name, df in raw_tables(spark, raw_dir):
        df.write.parquet(tables.path(name))
        written.append(name)
    if not written:
        raise MissingInputError(f"{raw_dir} has none of the known sub-folders")
    return written


def raw_tables(spark: SparkSession, raw_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and DataFrame of each input table with source files in ``raw_dir``."""
    folders = {
        name: f"{raw_dir}/{name}" for name in FileSystem(spark, raw_dir).names(raw_dir)
    }
    interval_dfs = [
        read_bed(spark, folders[kind], kind) for kind in BED_KINDS if kind in folders
    ]
    if "matrices" in folders:
        yield from read_matrices(spark, folders["matrices"]).items()
    if "genome" in folders:
        interval_dfs.append(read_chromosome_sizes(spark, folders["genome"]))
        yield "genome_chunks", read_genome(spark, folders["genome"], FASTA_FILES)
    if "assemblies" in folders:
        lines_df = read_lines(spark, folders["assemblies"], FASTA_FILES)
        yield "genome_fasta_lines", lines_df.drop("modified_at")
    if interval_dfs:
        yield "bed_records", reduce(DataFrame.unionByName, interval_dfs)
    for folder, table in TSV_TABLES.items():
        if folder in folders:
            yield table, read_tsv(spark, folders[folder], SCHEMAS[table])
    readers = {
        "motifs": ("motif_files", read_motif_folder),
        "motif_tfs": ("motif_annotations", read_motif_tfs),
        "databases": ("motif_scores", read_motif_scores),
        "tracks": ("track_signal", read_tracks),
        "logs": ("run_logs", read_run_logs),
    }
    for folder, (table, reader) in readers.items():
        if folder in folders:
            yield table, reader(spark, folders[folder])


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read TSV files with quoting disabled. The header must match the columns of ``schema``."""
    reader = spark.read.options(**RAW_LOCAL_FS_CONF, sep="\t", quote="")
    return reader.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")


def read_motif_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV mapping of ``motif_md5`` to ``motif_id``, skipping ``#`` comment lines."""
    reader = spark.read.options(**RAW_LOCAL_FS_CONF, sep="\t", quote="", comment="#")
    return reader.csv(path, "motif_md5 string, motif_id string")


def read_tabular_inputs(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Union the tab-separated input files into one typed table for inspection before a long run.

    ``folders`` maps each ``source`` to its files. Columns missing from a source are null.
    """
    readers = {
        "chromsizes": partial(read_chromosome_sizes, glob="*"),
        **{kind: partial(read_bed, kind=kind, glob="*") for kind in BED_KINDS},
        "signal": partial(read_bedgraph, glob="*"),
        "motif_map": read_motif_map,
        **{name: partial(read_tsv, schema=SCHEMAS[name]) for name in ANNOTATION_TABLES},
    }

    def read_source(source: str, folder: str) -> DataFrame:
        require_choice("source", source, tuple(readers))
        df = readers[source](spark, folder)
        if "folder" in df.columns:
            df = df.drop("kind", "folder", "file_name")
        renamed_df = df.withColumnsRenamed(
            {"run_start": "chrom_start", "run_end": "chrom_end"}
        )
        return renamed_df.select(lit(source).alias("source"), "*")

    source_dfs = (read_source(source, folder) for source, folder in folders.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )


def read_matrices(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the raw lines of all wide matrices and parse counts for those in the sample sheet."""
    lines_df = read_lines(spark, folder, "*.{csv,csv.gz}").selectExpr(
        "file_path", "int(line_no) AS line_no", "line_text", "modified_at AS loaded_at"
    )
    sample_sheet_df = read_tsv(
        spark,
        f"{folder}/samples.tsv",
        "file_path string, sample_id bigint, modality string",
    )
    files_df = sample_sheet_df.join(
        lines_df.where("line_no = 1").select("file_path", "loaded_at"),
        "file_path",
        "left",
    )
    raise_if_any_rows(
        files_df.where("loaded_at IS NULL"), "listed matrices are missing"
    )
    content_df = wide_csv.content_lines(
        lines_df.join(sample_sheet_df, "file_path", "left_semi")
    )
    validated_df = wide_csv.validate_lines(
        content_df, wide_csv.extract_headers(content_df)
    )
    raise_if_any_rows(
        wide_csv.rejected_lines(validated_df).drop("line_text"),
        "listed matrices have bad lines",
    )
    entries_df = wide_csv.unpivot_entries(validated_df, keep_lines=True).join(
        files_df, "file_path"
    )
    return {
        "matrix_csv_lines": lines_df,
        "rna_counts": entries_df.where("modality = 'RNA'").selectExpr(
            "sample_id",
            "line_no",
            "feature AS gene",
            "barcode",
            "value AS expr_value",
            "loaded_at",
        ),
        "atac_counts": entries_df.where("modality = 'ATAC'").selectExpr(
            "sample_id",
            "feature AS peak",
            "barcode",
            "string(value) AS raw_value",
            "loaded_at",
        ),
    }


def read_motif_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``motif_files``. Motif ids come from ``names.tsv`` if it exists, else the file stem."""
    files_df = read_text(
        spark, folder, f"{{*.cb,{MOTIF_LIST_FILE}}}", wholetext=True
    ).selectExpr(
        f"{FILE_NAME_EXPR} AS file_name",
        rf"nullif(regexp_extract({FILE_NAME_EXPR}, r'(.*)\.cb\z'), '') AS stem",
        "line_text AS content",
    )
    if not FileSystem(spark, folder).exists(f"{folder}/names.tsv"):
        return files_df.withColumnRenamed("stem", "motif_id")
    mapping_df = read_motif_map(spark, f"{folder}/names.tsv").withColumnRenamed(
        "motif_md5", "stem"
    )
    ids_df = mapping_df.groupBy("stem").agg(expr("min(motif_id) AS motif_id"))
    return files_df.join(ids_df, "stem", "left").select(
        "file_name", "motif_id", "content"
    )


def read_motif_tfs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``motif_annotations``. For ``.tbl`` files, derive ``kind`` from q-value and identity."""
    if not any(
        name.endswith(".tbl") for name in FileSystem(spark, folder).names(folder)
    ):
        return read_tsv(spark, folder, SCHEMAS["motif_annotations"])
    published_df = spark.read.csv(
        folder, sep="\t", quote="", header=True, pathGlobFilter="*.tbl"
    )
    q_value = "double(motif_similarity_qvalue)"
    identity = "double(orthologous_identity)"
    kind_expr = f"""CASE WHEN {q_value} > 0 THEN '{SIMILARITY}'
                    WHEN {identity} < 1 THEN '{ORTHOLOGY}' ELSE '{DIRECT}' END AS kind"""
    return published_df.selectExpr(
        "`#motif_id` AS motif_id",
        "gene_name AS tf",
        kind_expr,
        f"{q_value} AS similarity_q",
        f"{identity} AS orth_identity",
    )


def read_motif_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``motif_scores``. The species is the last prefix segment before any shard suffix."""
    species_expr = (
        f"substring_index(regexp_replace(prefix, r'{SHARD_SUFFIX}.*', ''), '.', -1)"
    )
    return read_feather(spark, folder).selectExpr(
        "file_name",
        f"{species_expr} AS species",
        "feature AS motif_id",
        "target AS region_id",
        "score",
        "written_at",
    )


def read_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``track_signal``, filtered by ``tracks.lst`` if present. Listed tracks must exist."""
    signal_df = read_bedgraph(spark, folder)
    if not FileSystem(spark, folder).exists(f"{folder}/tracks.lst"):
        return signal_df
    entries_df = parse_id_list(
        read_lines(spark, folder, "tracks.lst"), TRACK_EXTENSIONS
    )
    requested_df = entries_df.selectExpr("entry AS track_id")
    available_df = signal_df.select("track_id").distinct()
    raise_if_any_rows(
        requested_df.join(available_df, "track_id", "left_anti"),
        "listed tracks are missing",
    )
    return signal_df.join(requested_df, "track_id", "left_semi")


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``run_logs`` from one sub-folder per run."""
    return read_lines(spark, folder).selectExpr(
        f"{PARENT_DIR_EXPR} AS log_dir",
        f"{FILE_NAME_EXPR} AS file_name",
        "int(line_no) AS line_no",
        "line_text",
        "modified_at AS logged_at",
    )
