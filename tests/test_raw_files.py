"""Tests for importing raw files into tables, mostly via the CLI. All file contents are synthetic."""

import random
import textwrap

import pyarrow as pa
import pytest
from pyarrow import feather

from regweave import cli
from regweave.errors import DataError
from regweave.sources.raw_files import read_motif_tfs, read_tracks
from regweave.sources.tables import SCHEMAS, Tables
from regweave.sources.text import read_lines
from tests.support import collect_sorted

RAW_FILES = {
    "matrices/samples.tsv": (
        "file_path\tsample_id\tmodality\n" "lab 1/rna.csv\t1\tRNA\natac+.csv\t1\tATAC\n"
    ),
    "matrices/lab 1/rna.csv": '"","a","b"\r\ng,0,0\r\ng,0,2.5\r\n',
    "matrices/atac+.csv": ",a,b\nchr1:1-5,NA,3\n",
    "cells/cells.tsv": "sample_id\tbarcode\tcell_type\tcell_group\n1\tb\tliver\t\n",
    "genome/genome.fa": ">chr1 first\nACGT\nacg\n",
    "assemblies/other.fa": ">s\nTT\n",
    "genome/genome.sizes": "chr1\t7\n",
    "genes/genes.tsv": (
        "transcript_id\tgene\tseq_name\ttx_start\ttx_end\tstrand\tbiotype\n"
        "1\tg\t1\t2\t6\t-1\tcoding\n"
    ),
    "catalog/regions.bed": "# comment\ntrack name=x\nchr1\t0\t4\tr1\t9\n\n",
    "region_set/study/set 1.bed": "chr1\t2\t3\n",
    "motifs/abc.cb": ">m\n1 2 3 4\n",
    "motifs/motifs.lst": "abc.cb\n",
    "motifs/names.tsv": "# md5, id\nabc\tmotif.1\n",
    "motif_tfs/tfs.tsv": (
        "motif_id\ttf\tkind\tsimilarity_q\torth_identity\n"
        "motif.1\tg\tDirect_annot\t0\t1\n"
    ),
    "tracks/chip.rep1.bedGraph": "chr1\t0\t2\t-1.5\n",
    "tracks/unwanted.bedGraph": "chr1\t0\t2\t1\n",
    "tracks/tracks.lst": "# wanted\nchip.rep1.bw\n",
    "logs/run 1/Step 1: expression.log": "starting\n\tUser time (seconds): 4.50\n",
}


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    data_dir = tmp_path_factory.mktemp("data")
    (raw_dir / "databases").mkdir()
    scores = pa.table({"motif.1": [2.0], "regions": ["chr1:0-4"]})
    feather.write_feather(
        scores,
        raw_dir / "databases/db.v1.mouse.part_1_of_1.motifs_vs_regions.scores.feather",
    )
    assert (
        cli.main(
            [
                "import",
                "--raw",
                write_files(raw_dir, RAW_FILES),
                "--data",
                str(data_dir),
            ]
        )
        == 0
    )
    return Tables(spark, data_dir)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_table_is_imported(tables):
    actual = {
        name: collect_sorted(
            tables.read(name).drop("loaded_at", "logged_at", "written_at")
        )
        for name in SCHEMAS
    }
    assert len(actual.pop("matrix_csv_lines")) == 5
    assert actual == {
        "rna_counts": [(1, 2, "g", "a", 0), (1, 3, "g", "a", 0), (1, 3, "g", "b", 2.5)],
        "atac_counts": [(1, "chr1:1-5", "a", "0.0"), (1, "chr1:1-5", "b", "3.0")],
        "cell_annotations": [(1, "b", "liver", None)],
        "genome_chunks": [("chr1", 0, "ACGTacg")],
        "genome_fasta_lines": [("other.fa", 1, ">s"), ("other.fa", 2, "TT")],
        "gene_annotations": [(1, "g", "1", 2, 6, -1, "coding")],
        "bed_records": [
            ("catalog", "", "regions.bed", "chr1", 0, 4, "r1"),
            ("chromsizes", "", "genome.sizes", "chr1", 0, 7, None),
            ("region_set", "study", "set 1.bed", "chr1", 2, 3, None),
        ],
        "motif_files": [
            ("abc.cb", "motif.1", ">m\n1 2 3 4\n"),
            ("motifs.lst", None, "abc.cb\n"),
        ],
        "motif_annotations": [("motif.1", "g", "Direct_annot", 0, 1)],
        "motif_scores": [
            (
                "db.v1.mouse.part_1_of_1.motifs_vs_regions.scores.feather",
                "mouse",
                "motif.1",
                "chr1:0-4",
                2,
            )
        ],
        "track_signal": [("chip.rep1", "chr1", 0, 2, -1.5)],
        "run_logs": [
            ("run 1", "Step 1: expression.log", 1, "starting"),
            ("run 1", "Step 1: expression.log", 2, "\tUser time (seconds): 4.50"),
        ],
    }


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, tiny_splits):
    text = "".join(f"{n}\n" for n in range(1, 2001))
    lines_df = read_lines(
        spark, write_files(tmp_path, {"a.txt": text, "b/a.txt": text})
    )
    expected = [
        (path, n, str(n)) for path in ("a.txt", "b/a.txt") for n in range(1, 2001)
    ]
    assert collect_sorted(lines_df, "file_path", "line_no", "line_text") == expected


def test_missing_listed_track_raises(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.bedGraph": "c\t0\t1\t1\n", "tracks.lst": "a\nb.bigWig\n"}
    )
    with pytest.raises(DataError, match="listed tracks are missing"):
        read_tracks(spark, folder)


def test_annotation_kinds_are_inferred_from_published_table(spark, tmp_path):
    table_text = (
        "#motif_id\tnote\tgene_name\tmotif_similarity_qvalue\torthologous_identity\n"
        'm\t"odd\tA\t0\t1\n'
        "m\t\tB\t0\t0.8\n"
        "m\t\tC\t1e-5\t1\n"
    )
    result_df = read_motif_tfs(spark, write_files(tmp_path, {"motifs.tbl": table_text}))
    expected_kinds = ["Direct_annot", "Orthology_annot", "Motif_similarity_annot"]
    assert collect_sorted(result_df, "tf", "kind") == list(zip("ABC", expected_kinds))
