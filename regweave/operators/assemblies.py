"""Parse the numbered lines of genome FASTA files into sequence chunks.

A record may be a whole chromosome, so it is never collected in one place. Lines are processed in
buckets of consecutive line numbers (the ``band`` column). One small summary row per bucket is
enough to determine which record each bucket starts in and how many bases precede it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import materialize
from regweave.operators.joins import lookup_join
from regweave.operators.ordering import with_running_aggregates
from regweave.operators.sequences import CHUNK_SIZE

LINES_PER_BUCKET = 4096
BUCKET_KEYS = ["file_path", "band"]
_WHITESPACE = r" \t\r\n"


def validate_fasta_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line's ``chrom``, ``bases`` and ``start`` offset within its record.

    ``reason`` is null for valid lines. A line is rejected if it precedes the first header
    (``no_record``), or if its record's name is empty (``no_name``) or a duplicate
    (``repeated_name``).
    """
    bucket_expr = f"line_no DIV {LINES_PER_BUCKET} AS band"
    sequence_lines = lines.where("line_text NOT LIKE '>%'").selectExpr(
        "file_path",
        "line_no",
        bucket_expr,
        f"regexp_replace(line_text, '[{_WHITESPACE}]+', '') AS bases",
    )
    df = sequence_lines.distinct().unionByName(
        _parse_headers(lines).selectExpr("*", bucket_expr, "'' AS bases"),
        allowMissingColumns=True,
    )
    bucket_window = "OVER (PARTITION BY file_path, band ORDER BY line_no)"
    df = df.selectExpr(
        "*", f"sum(length(bases)) {bucket_window} - length(bases) AS offset"
    )
    latest_header = f"max(if(chrom IS NULL, NULL, struct(line_no, chrom, reason, offset))) {bucket_window}"
    df = materialize(
        df.selectExpr(
            *BUCKET_KEYS, "line_no", "bases", "offset", f"{latest_header} AS header"
        )
    )
    record_header = "coalesce(header, carried)"
    return df.join(_forward_fill_headers(df), BUCKET_KEYS).selectExpr(
        "file_path",
        "line_no",
        f"{record_header}.chrom AS chrom",
        f"offset - {record_header}.offset AS start",
        "bases",
        f"if({record_header} IS NULL, 'no_record', {record_header}.reason) AS reason",
    )


def chunks(validated_lines: DataFrame) -> DataFrame:
    """Regroup valid lines into chunks: ``file_path``, ``chrom``, ``chunk_start`` and ``bases``."""
    remaining_capacity = f"int({CHUNK_SIZE} - start % {CHUNK_SIZE})"
    overflow = f"regexp_extract_all(substr(bases, {remaining_capacity} + 1), '(?s).{{1,{CHUNK_SIZE}}}', 0)"
    segments = validated_lines.where("reason IS NULL AND bases != ''").selectExpr(
        "file_path",
        "chrom",
        "start",
        f"posexplode(array_prepend({overflow}, left(bases, {remaining_capacity})))",
    )
    chunk_start = expr(f"(start DIV {CHUNK_SIZE} + pos) * {CHUNK_SIZE} AS chunk_start")
    return segments.groupBy("file_path", "chrom", chunk_start).agg(
        expr(
            "array_join(sort_array(collect_list(struct(start, col))).col, '') AS bases"
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    chrom_expr = (
        f"regexp_extract(line_text, '>[{_WHITESPACE}]*([^{_WHITESPACE}]*)') AS chrom"
    )
    headers = (
        lines.where("line_text LIKE '>%'")
        .selectExpr("file_path", "line_no", chrom_expr)
        .distinct()
    )
    headers = materialize(
        headers.selectExpr("*", "to_json(array(file_path, chrom)) AS record")
    )
    first_occurrences = headers.groupBy("record").agg(
        expr("min(line_no) AS first_line")
    )
    reason_expr = "CASE WHEN chrom = '' THEN 'no_name' WHEN line_no > first_line THEN 'repeated_name'"
    return lookup_join(headers, first_occurrences, "record").selectExpr(
        "file_path", "line_no", "chrom", f"{reason_expr} END AS reason"
    )


def _forward_fill_headers(df: DataFrame) -> DataFrame:
    """Return the header in effect at each bucket's start, with its offset relative to that start."""

    def shift_offset(header: str, shift_expr: str) -> str:
        fields = ", ".join(
            f"{header}.{name}" for name in ("line_no", "chrom", "reason", "offset")
        )
        return f"if({header} IS NULL, NULL, struct({fields} {shift_expr} AS offset))"

    buckets = df.groupBy(*BUCKET_KEYS).agg(
        expr("sum(length(bases)) AS n"), expr("max(header) AS last")
    )
    with_offsets = with_running_aggregates(
        materialize(buckets), ["file_path"], ["band"], before=("sum", "n")
    )
    with_headers = with_running_aggregates(
        with_offsets,
        ["file_path"],
        ["band"],
        open=("max", shift_offset("last", "+ before")),
    )
    return with_headers.selectExpr(
        *BUCKET_KEYS, f"{shift_offset('open', '- before')} AS carried"
    )
