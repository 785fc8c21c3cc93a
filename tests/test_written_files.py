"""Read job side outputs back from disk and compare them with hand-written rows.

The input tables are synthetic and intentionally contain invalid records.
"""

from pathlib import Path

import pyarrow.dataset as ds
import pytest
from regweave.plans import inference
from tests.support import BASE_TIMESTAMP, collect_sorted, write_tables

SCORES_SUFFIX = "motifs_vs_regions.scores.feather"
TABLES = {
    "atac_counts": [
        *((1, "c:4-8", f"a{n}", "3", BASE_TIMESTAMP) for n in range(6)),
        *((1, "c:0-2", f"a{n}", "1", BASE_TIMESTAMP) for n in range(6)),
        *((1, "c:10-12", f"b{n}", "1", BASE_TIMESTAMP) for n in range(6)),
        (2, "nonsense", "x", "1", BASE_TIMESTAMP),
        (2, "c:11-99", "x", "1", BASE_TIMESTAMP),
        (2, "c:0-2", "empty", "0", BASE_TIMESTAMP),
    ],
    "rna_counts": [
        (1, 2, "G", "a0", 1.5, BASE_TIMESTAMP),
        (1, 3, "G", "a.1", None, BASE_TIMESTAMP),
    ],
    "cell_annotations": [
        (1, f"{group}{n}", "liver", group) for group in "ab" for n in range(6)
    ],
    "matrix_csv_lines": [
        ("m.csv", 1, ",x,y", BASE_TIMESTAMP),
        *[("m.csv", 2, "short,1", BASE_TIMESTAMP)] * 2,
        ("headless.csv", 2, "g,1", BASE_TIMESTAMP),
    ],
    "genome_chunks": [("c", 0, "ACGTacgtNNGG")],
    "genome_fasta_lines": [
        ("g.fa", n, line)
        for n, line in enumerate(["AA", ">c", "CC", ">", ">c x", "TT"], 1)
    ],
    "gene_annotations": [
        (1, "G", "1", 3, 9, -1, None),
        (2, "H", "patch", 1, 2, 1, None),
    ],
    "bed_records": [
        ("chromsizes", "", "g.sizes", "c", 0, 12, None),
        ("chromsizes", "", "g.sizes", "chr1", 0, 20, None),
        ("catalog", "db", "own.bed", "c", 1, 3, "first"),
        ("catalog", "db", "own.bed", "c", 10, 12, None),
        ("catalog", "db", "own.bed", "c", 5, 5, "empty"),
        ("gene_regions", "db", "genes.bed", "z", 0, 1, "G#1"),
    ],
    "motif_files": [
        ("m.cb", "m", ">good\n1 0 0 0\n>bad\n1 0 0"),
        ("motifs.lst", None, "m\nmissing"),
    ],
    "motif_scores": [
        (
            f"db.part_0001_of_0002.{SCORES_SUFFIX}",
            "velAur2",
            "m",
            "c:1-3",
            1.0,
            BASE_TIMESTAMP,
        ),
        (
            f"other.part_0001_of_0001.{SCORES_SUFFIX}",
            "other",
            "m",
            "c:7-9",
            2.0,
            BASE_TIMESTAMP,
        ),
        ("rescore", "other", "unheard of", "c:1-3", 3.0, BASE_TIMESTAMP),
    ],
    "track_signal": [("t", "c", 0, 12, 1.0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


def read_output_lines(folder, pattern):
    """Return lines in file order (for TSV, the header then sorted rows), with tabs as spaces."""
    paths = sorted(Path(folder).glob(pattern))
    files = [path.read_text().replace("\t", " ").splitlines() for path in paths]
    if not pattern.endswith(".tsv"):
        return [line for file in files for line in file]
    return [
        *{file[0] for file in files},
        *sorted(line for file in files for line in file[1:]),
    ]


def parquet(folder, name):
    return ds.dataset(max(Path(folder, name).iterdir()), partitioning="hive").to_table()


@pytest.mark.parametrize("name", ["search_space", "tf_to_gene", "region_to_gene"])
def test_link_tables_are_written_as_tsv_partitioned_by_sample(
    spark, odd_data, odd_output, name
):
    result_df = getattr(inference, name)(spark, odd_data, output_dir=odd_output)
    latest_dir = max(Path(odd_output, "tables", name).iterdir())
    for sample, count in collect_sorted(result_df.groupBy("sample_id").count()):
        header, *rows = read_output_lines(latest_dir, f"sample_id={sample}/*.tsv")
        assert (header.split(), len(rows)) == (
            result_df.drop("sample_id").columns,
            count,
        )


def test_cistromes_are_split_by_kind_and_tf_names_are_written(
    spark, odd_data, odd_output
):
    cistromes_pdf = inference.cistromes(
        spark, odd_data, output_dir=odd_output
    ).toPandas()
    for name, is_extended in (("direct", False), ("extended", True)):
        flags = parquet(odd_output, f"cistromes_{name}")["is_extended"].to_pylist()
        assert (
            flags == [is_extended] * (cistromes_pdf["is_extended"] == is_extended).sum()
        )
    latest_dir = max(Path(odd_output, "tf_names").iterdir())
    for sample, tfs in cistromes_pdf.groupby("sample_id")["tf"]:
        assert sorted(
            read_output_lines(latest_dir, f"sample_id={sample}/part-*")
        ) == sorted(set(tfs))
