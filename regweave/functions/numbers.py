"""Reading numbers from untrusted text, and writing them into SQL."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def double_literal(value: float) -> str:
    """``value`` as a SQL literal of type double; a bare ``0.1`` would be a decimal."""
    return f"double('{float(value)!r}')"


def parse_finite_number(text: str) -> Column:
    """The finite decimal number in the column ``text``, else null.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation. Most counts
    are one digit, which needs neither the pattern nor the cast.
    """
    value = f"try_cast({text} AS double)"
    return expr(
        f"CASE WHEN octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9' "
        f"THEN double(ascii({text}) - ascii('0')) "
        f"WHEN {text} RLIKE r'{DECIMAL_NUMBER}' AND abs({value}) < double('inf') "
        f"THEN {value} END"
    )
