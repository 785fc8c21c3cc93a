"""Convert the numbered lines of wide feature-by-cell CSV files to a sparse long table.

Files with a column per cell are too wide to read with a schema. Instead, each line is a row that is
joined to its file's header, so even a single large file is distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from regweave.functions.numbers import parse_finite_number
from regweave.functions.text import strip_quotes
from regweave.operators.joins import salted_join

LINE_KEYS = ["file_path", "line_no"]


def content_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines, strip a trailing carriage return, and count the fields on each line."""
    text_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    comma_count_expr = "octet_length(line_text) - octet_length(replace(line_text, ','))"
    return lines.where(r"line_text NOT IN ('', '\r')").selectExpr(
        *LINE_KEYS, f"{text_expr} AS line_text", f"{comma_count_expr} + 1 AS n_fields"
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` as an array of fields."""
    return lines.where("line_no = 1").selectExpr(
        "file_path", "split(line_text, ',') AS header"
    )


def validate_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Join data lines to their ``header`` and add a rejection ``reason``, null for valid lines."""
    reason_expr = """CASE WHEN header IS NULL THEN 'no_header'
                     WHEN size(header) != n_fields THEN 'field_count' END AS reason"""
    data_lines = lines.where("line_no > 1")
    row_bytes = "100 + 16 * size(header) + octet_length(array_join(header, ''))"
    with_headers = salted_join(
        data_lines, file_headers, "file_path", col("line_no"), row_bytes, "left"
    )
    return with_headers.selectExpr("*", reason_expr)


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where("reason IS NOT NULL").drop("header")


def unpivot_entries(validated_lines: DataFrame, keep_lines: bool = False) -> DataFrame:
    """Unpivot valid lines to one row per non-zero value. Unparseable fields are treated as 0.

    ``keep_lines`` retains each line's first value even if it is 0, to preserve all-zero features.
    """
    keep_condition = "col_no = 1" if keep_lines else "false"
    fields = (
        validated_lines.where("reason IS NULL")
        .selectExpr(
            *LINE_KEYS,
            "header",
            "substring_index(line_text, ',', 1) AS name",
            "line_text",
        )
        .selectExpr(
            *LINE_KEYS,
            "header",
            "name",
            "posexplode(split(line_text, ',')) AS (col_no, field)",
        )
        .where(f"col_no > 0 AND (field != '0' OR {keep_condition})")
        .withColumn("field", strip_quotes("field"))
    )
    return fields.select(
        *LINE_KEYS,
        "col_no",
        strip_quotes("name").alias("feature"),
        strip_quotes("header[col_no]").alias("barcode"),
        coalesce(parse_finite_number("field"), lit(0.0)).alias("value"),
    ).where(f"value != 0 OR {keep_condition}")
