"""Column expressions for strings."""

from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, md5


def shuffle_key(seed: int, *cols: Column | str) -> Column:
    """Build a uniform pseudorandom sort key, deterministic across clusters and partitionings."""
    return md5(concat_ws("|", lit(str(seed)), *cols))


def strip_quotes(field: str) -> Column:
    """Remove one pair of surrounding double quotes from a field, if present."""
    return expr(
        f"""if({field} LIKE '"%"', substr({field}, 2, length({field}) - 2), {field})"""
    )


def count_letters(text_col: str, letters: str) -> Column:
    """Count occurrences of any of the ASCII ``letters`` in ``text_col``."""
    stripped_expr = text_col
    for letter in letters:
        stripped_expr = f"replace({stripped_expr}, '{letter}')"
    return expr(f"bigint(octet_length({text_col}) - octet_length({stripped_expr}))")


def to_path_segment(text_col: str) -> Column:
    """Encode text as a non-empty ASCII directory name, valid in any file system and locale."""
    return expr(f"if({text_col} = '', '~', replace(url_encode({text_col}), '%', '~'))")


def from_path_segment(segment_col: str) -> Column:
    """Decode a column encoded by :func:`to_path_segment`."""
    return expr(
        f"if({segment_col} = '~', '', url_decode(replace({segment_col}, '~', '%')))"
    )


def decode_path_segment(segment: str) -> str:
    """Decode a single directory name; the Python equivalent of :func:`from_path_segment`."""
    return "" if segment == "~" else unquote_plus(segment.replace("~", "%"))
