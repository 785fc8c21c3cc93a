"""Parse motif files and motif lists.

A motif file holds one or more matrices. Each starts with a ``>`` line, followed by one line
per position with its counts of A, C, G and T.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, regexp_replace

MOTIF_LIST_FILE = "motifs.lst"
MATRIX_KEYS = ["file_name", "motif_id", "matrix_no"]

_COUNT_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
POSITION_LINE_PATTERN = (
    rf"\A[ \t\r]*{_COUNT_PATTERN}([ \t\r]+{_COUNT_PATTERN}){{3}}[ \t\r]*\z"
)
_SECTIONS = r"split(concat('\n', content), '\n>')"


def parse_id_list(lines: DataFrame, extensions: tuple[str, ...]) -> DataFrame:
    """Parse an id list into ``line_no`` and ``entry``, removing comments and file extensions."""
    trimmed = lines.selectExpr("line_no", r"rtrim(' \t\r', line_text) AS entry")
    return trimmed.where("entry != '' AND entry NOT LIKE '#%'").withColumn(
        "entry", regexp_replace("entry", rf"\.({'|'.join(extensions)})\z", "")
    )


def resolve_motif_list(files: DataFrame) -> DataFrame:
    """Match each entry of the folder's motif list to a file, by file name or else by motif id."""
    lines = (
        files.where(col("file_name") == MOTIF_LIST_FILE)
        .selectExpr(r"posexplode(split(content, '\n')) AS (position, line_text)")
        .selectExpr("position + 1 AS line_no", "line_text")
    )
    file_stem = (
        "if(file_name LIKE '%.cb', left(file_name, length(file_name) - 3), NULL)"
    )
    matches = (
        files.where("motif_id IS NOT NULL")
        .selectExpr(
            f"posexplode(array({file_stem}, motif_id)) AS (preference, entry)",
            "file_name",
            "motif_id",
            f"size({_SECTIONS}) - 1 AS n_matrices",
        )
        .groupBy("entry")
        .agg(expr("min(struct(preference, file_name, motif_id, n_matrices)) AS file"))
    )
    status = "CASE WHEN file IS NULL THEN 'unknown' WHEN file.n_matrices = 0 THEN 'empty' ELSE 'ok'"
    return (
        parse_id_list(lines, ("cb",))
        .join(matches, "entry", "left")
        .selectExpr(
            "line_no",
            "entry",
            "file.motif_id",
            "file.file_name",
            "file.n_matrices",
            f"{status} END AS status",
        )
    )


def select_listed_motifs(
    resolved: DataFrame, min_matrices: int = 1, max_matrices: int | None = None
) -> DataFrame:
    """Return ``feature`` and ``n_matrices`` for resolved motifs whose matrix count is in range."""
    motifs = (
        resolved.where("status = 'ok'")
        .groupBy(expr("motif_id AS feature"))
        .agg(expr("max(n_matrices) AS n_matrices"))
        .where(f"n_matrices >= {min_matrices}")
    )
    return (
        motifs
        if max_matrices is None
        else motifs.where(f"n_matrices <= {max_matrices}")
    )


def select_listed_files(
    resolved: DataFrame, min_matrices: int = 1, max_matrices: int | None = None
) -> DataFrame:
    """Like :func:`select_listed_motifs`, plus the last listed in-range ``file_name`` to score."""
    eligible = resolved.where(f"status = 'ok' AND n_matrices >= {min_matrices}")
    eligible = (
        eligible
        if max_matrices is None
        else eligible.where(f"n_matrices <= {max_matrices}")
    )
    last_listed = (
        max_by(name, "line_no").alias(name) for name in ("n_matrices", "file_name")
    )
    return eligible.groupBy(expr("motif_id AS feature")).agg(*last_listed)


def parse_matrices(files: DataFrame) -> DataFrame:
    """Return one row per matrix, with its position ``lines``, ``counts`` and ``is_valid`` flag.

    Each file is parsed within its own row, so no shuffle is needed.
    """
    is_position = r"number > 0 AND line NOT LIKE '#%' AND line RLIKE r'\S'"
    counts = r"transform(regexp_extract_all(line, r'(\S+)'), text -> try_cast(text AS double))"
    is_valid = (
        f"forall(lines, line -> line RLIKE r'{POSITION_LINE_PATTERN}') "
        "AND forall(flatten(counts), value -> value >= 0 AND value < double('inf'))"
    )
    return (
        files.where("file_name LIKE '%.cb' AND motif_id IS NOT NULL")
        .selectExpr(
            "file_name", "motif_id", f"posexplode({_SECTIONS}) AS (matrix_no, text)"
        )
        .where("matrix_no > 0")
        .selectExpr(
            *MATRIX_KEYS,
            rf"filter(split(text, '\n'), (line, number) -> {is_position}) AS lines",
        )
        .selectExpr("*", f"transform(lines, line -> {counts}) AS counts")
        .selectExpr("*", f"{is_valid} AS is_valid")
    )


def explode_matrix_positions(matrices: DataFrame) -> DataFrame:
    """Return one row per position of each valid matrix, with a count column per base."""
    positions = matrices.where("is_valid").selectExpr(
        *MATRIX_KEYS, "size(counts) AS width", "posexplode(counts) AS (offset, bases)"
    )
    return positions.selectExpr(
        "file_name",
        "matrix_no",
        "offset + 1 AS position",
        "motif_id",
        "width",
        *(f"bases[{index}] AS count_{base}" for index, base in enumerate("acgt")),
    )


def build_motif_library(matrices: DataFrame) -> DataFrame:
    """Return ``feature`` and count ``matrices`` for each motif with a valid, non-empty matrix."""
    valid_matrices = matrices.where("is_valid AND size(counts) > 0")
    return valid_matrices.groupBy(expr("motif_id AS feature")).agg(
        expr("sort_array(collect_list(counts)) AS matrices")
    )
