"""Edge-case rows for every input table. All rows are synthetic and deliberately malformed."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import BASE_TIMESTAMP, make_arrow_table

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=400)
NAN, INFINITY = float("nan"), float("inf")
HUGE_INT = 999_999_999_999_999_999
POOLED_SAMPLE_ID = 5000000001
EDGE_CASE_VALUES = [
    "1e999",
    "0x10",
    "1d",
    "+.5e1",
    "2.",
    "\t2",
    "3\n",
    "-0",
    "NaN",
    "١",
    " 4 ",
    "1e-1",
]
EDGE_CASE_PEAKS = [
    f"chrOdd:0-{HUGE_INT}",
    f"chrOdd:0-{HUGE_INT}9",
    "chrOdd:5-5",
    "chrOdd:9-3",
    "chrOdd:007-0900",
    "chrOdd:1-2\n",
    "chrOdd:950-2400",
    "chrOdd:3400-3500",
    ":1-2",
    "a:b:1-2",
    "",
]
EDGE_CASE_GENES = [
    "A",
    "A",
    "A-1",
    "A",
    "A-3",
    "A-1",
    "A-02",
    "A",
    "a",
    "A-1-1",
    "",
    "",
    "-1",
    None,
]
FEATHER_SUFFIX = "motifs_vs_regions.scores.feather"

EDGE_CASE_ROWS = {
    "atac_counts": [
        *(
            (7, "chr1:5000-5400", f"v{n}", text, BASE_TIMESTAMP)
            for n, text in enumerate(EDGE_CASE_VALUES)
        ),
        *(
            (7, peak, cell, "2", BASE_TIMESTAMP)
            for peak in EDGE_CASE_PEAKS
            for cell in ("v3", "")
        ),
        *[(7, "chr1:5000-5400", "copied", "1", BASE_TIMESTAMP)] * 40,
        (7, "chr1:5000-5400", "cancelled", "2", BASE_TIMESTAMP),
        (7, "malformed", "cancelled", "-2", BASE_TIMESTAMP),
        (8, "chr1:5000-5400", "only", "1", BASE_TIMESTAMP),
        (9, "chr1:5000-5400", "empty", "0", BASE_TIMESTAMP),
        (-1, "chr1:5000-5400", "closed", "0.5", BASE_TIMESTAMP),
    ],
    "rna_counts": [
        *(
            (7, n, gene, "v3", n - 3.0, BASE_TIMESTAMP)
            for n, gene in enumerate(EDGE_CASE_GENES)
        ),
        *(
            (7, n, gene, "", -1.5, BASE_TIMESTAMP)
            for n, gene in enumerate(EDGE_CASE_GENES)
        ),
        (7, 0, "A", "v4", NAN, BASE_TIMESTAMP),
        (7, 1, "A", "v4", -INFINITY, BASE_TIMESTAMP),
        (7, 0, "A", "x.1", 1.0, BASE_TIMESTAMP),
        (7, 0, "A", "x-1", 1.0, BASE_TIMESTAMP),
        (7, 0, "A", "x.1\n", 1.0, BASE_TIMESTAMP),
        (8, 1, "A", "only", 1.0, BASE_TIMESTAMP),
    ],
    "cell_annotations": [
        (7, "v3", "", ""),
        (7, "", "type/with=signs", '50% \t"sure"/β'),
        (8, "only", "solo", "solo"),
        (POOLED_SAMPLE_ID, "no counts", " 0 a/b%", None),
    ],
    "matrix_csv_lines": [
        ("odd.csv", 1, '"",",b,"c",""d""\r', BASE_TIMESTAMP),
        ("odd.csv", 2, '"g","1", 2 ,-3e0,1e999\r', BASE_TIMESTAMP),
        ("odd.csv", 3, ",1,,0.0,5\r\r", BASE_TIMESTAMP),
        ("odd.csv", 4, "short,1", BASE_TIMESTAMP),
        ("odd.csv", 5, "\r", BASE_TIMESTAMP),
        ("blank header.csv", 1, "\r", BASE_TIMESTAMP),
        ("blank header.csv", 2, "g,1", BASE_TIMESTAMP),
        ("one column.csv", 1, "corner", BASE_TIMESTAMP),
        ("one column.csv", 2, "g", BASE_TIMESTAMP),
        ("nothing.csv", 7, "", BASE_TIMESTAMP),
    ],
    "genome_chunks": [
        ("chrOdd", 0, "ACGTacgtRy" * 90),
        ("chrOdd", 2000, "TTGACA" * 100),
        ("chrOdd", 3000, "G" * 1000),
    ],
    "genome_fasta_lines": [
        ("odd.fa", 1, "ACGT"),
        ("odd.fa", 2, "> \tchr😀 described\r"),
        *[("odd.fa", 3, "AC gt\tN\f😀" * 300)] * 2,
        ("odd.fa", 5000, " >not a header"),
        ("odd.fa", 20_000, "T" * 888),
        ("odd.fa", 20_001, ">empty"),
        ("odd.fa", 20_002, ">empty again"),
        ("odd.fa", 30_000, "AAAA"),
        ("odd.fa", 30_001, "> \r"),
        ("odd.fa", 30_002, "CCCC"),
        ("odd.fa", 30_003, ">EMPTY"),
        ("odd.fa", HUGE_INT, "G" * 2000),
    ],
    "gene_annotations": [
        (-5, "A", "Odd", 1, 1, -1, None),
        (-4, "A", "Odd", 3000, 3000, 1, None),
        (-3, "A-2", "Odd", 1, 2_000_000, 1, "long"),
        (-2, "", "Odd", 900_000, 900_100, -1, "beyond the end"),
        (-1, None, "M", 5, 50, 1, None),
    ],
    "bed_records": [
        ("chromsizes", "genome", "odd.sizes", "chrOdd", 0, 3500, None),
        ("chromsizes", "genome", "odd.sizes", "chrOdd", 0, 100, None),
        ("blacklist", "genome", "odd.bed", "chr1", 5200, 5200, None),
        ("blacklist", "genome", "odd.bed", "chr1", 5300, 5100, None),
        ("blacklist", "genome", "odd.bed", "chr2", -HUGE_INT, 5, None),
        ("catalog", "database", "odd.bed", "chrOdd", -5, HUGE_INT, "negative"),
        ("catalog", "database", "odd.bed", "chrOdd", 10, 20, ""),
        ("catalog", "database", "odd.bed", "chrOdd", 10, 3500, "whole | odd"),
        ("gene_regions", "database", "odd.bed", "chrOdd", 880, 2100, ">marked#1#2"),
        ("gene_regions", "database", "odd.bed", "chrOdd", 0, 120, "#7"),
        ("gene_regions", "database", "odd.bed", "chrOdd", 5, 8, "white space#1"),
        ("gene_regions", "database", "odd.bed", "chrOdd", 2000, 2050, "dim"),
        ("gene_regions", "database", "odd.bed", "chrOdd", 3300, 3350, "dim"),
        ("region_set", "", "007", 'ch"r\t1 ', 1, 2, None),
        ("region_set", "", "a=b%20+é/..", "chr1", 0, HUGE_INT, None),
        ("region_set", "", "_hidden", "chr2", -7, 9000, None),
        ("region_set", "", "_hidden", "#chr", 0, 9, None),
        ("region_set", "alone", "empty", "chr1", 500, 500, None),
        ("region_set", "alone", "one", "chr1", 0, 3000, None),
    ],
    "motif_files": [
        (
            "odd.cb",
            "Odd.1",
            "1 2 3\n>a\n 1\t2 3e0 .5 \r\n#\n \n>bad\n1 2 3 -4\n>\n>five\n1 2 3 4 5\n>z\n0 0 0 0",
        ),
        (
            "0 twin.cb",
            "cluster__ZQ5.1",
            ">\n9 0 0 0\n0 9 0 0\n0 0 0 9\n>\n1 1 1 1e999\n" * 3,
        ),
        ("notes.txt", "Notes", ">not a motif\n1 1 1 1"),
    ],
    "motif_annotations": [
        ("cluster__ZQ5.1", "A", "Direct_annot", 0.001, 0.0),
        ("cluster__ZQ5.1", "A-2", "Direct_annot", NAN, 1.0),
        ("cluster__ZQ5.1", "A-4", "Orthology_annot", 0.0, NAN),
        ("cluster__ZQ5.1", "", "Orthology_annot", -1.0, INFINITY),
    ],
    "motif_scores": [
        (
            f"x.part_1_of_2.part_01_of_3.min_1_to_max_9_motifs.{FEATHER_SUFFIX}",
            "velAur2",
            "CLUSTER__zq5.1",
            "not a region",
            99.0,
            BASE_TIMESTAMP,
        ),
        (
            f"x.part_1234567890_of_2.{FEATHER_SUFFIX}",
            "velAur2",
            "odd `name`, (1)",
            "chr1:9-9",
            0.0,
            BASE_TIMESTAMP,
        ),
        (
            ".Genes_VS_Tracks.RANKINGS.",
            "odd species/1",
            "unknown",
            "chr1:9-9",
            1.0,
            BASE_TIMESTAMP,
        ),
        (
            "a.motifs_vs_tracks.scores.x",
            "velAur2",
            "cluster__ZQ5.1",
            f"chrOdd:0-{HUGE_INT}",
            3e38,
            BASE_TIMESTAMP,
        ),
        ("rescore", "newcomer", "cluster__ZQ5.1", "chr1:9-9", 1e-40, LATER_TIMESTAMP),
        (
            "rescore 2",
            "velAur2",
            "CLUSTER__zq5.1",
            "not a region",
            0.0,
            LATER_TIMESTAMP,
        ),
    ],
    "track_signal": [
        ("odd track", "chrOdd", -HUGE_INT, 2100, -2.5),
        ("odd track", "chrOdd", 3400, HUGE_INT, -0.0),
        ("silent", "chrNowhere", 0, 10, 1.0),
    ],
    "run_logs": [
        ("odd", "STEP.log", 1, "\tUser time (seconds): 2.675", BASE_TIMESTAMP),
        ("odd", "STEP.log", 2, "System time: 1e3", BASE_TIMESTAMP),
        ("odd", "STEP.log", 3, "Percent of CPU: 0%", BASE_TIMESTAMP),
        ("odd", "STEP.log", 4, "wall clock (a): (b): 1:02:03.5 \r", LATER_TIMESTAMP),
        ("odd", "STEP.log", 5, "Maximum resident set size: 131072", BASE_TIMESTAMP),
        ("odd", ".step.log", 1, "wall clock (h:mm:ss): 1:2:3:4", BASE_TIMESTAMP),
        ("odd", "step2.log", 1, "User time: 5", LATER_TIMESTAMP),
        ("odd", "step2.retry.log", 1, "User time: 7", BASE_TIMESTAMP),
        ("odd", "step2.retry.log", 2, "User time was exceeded", BASE_TIMESTAMP),
        ("no steps", "setup.log", 1, "User time: 1", BASE_TIMESTAMP),
    ],
}


def copy_with_edge_cases(data_dir: str, output_dir: Path) -> str:
    """Copy the input tables from ``data_dir`` to ``output_dir``, appending the edge-case rows."""
    for table, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(table, rows)
        original = pq.read_table(f"{data_dir}/{table}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([original, edge_cases]), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
