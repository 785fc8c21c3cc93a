"""Region names of the form ``chrom:start-end``, with 0-based, half-open coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

REGION_NAME = r"\A[^:]+:[0-9]{1,18}-[0-9]{1,18}\z"


def _bounds(name: str) -> tuple[str, str]:
    interval = f"substring_index({name}, ':', -1)"
    return tuple(
        f"try_cast(substring_index({interval}, '-', {side}) AS bigint)"
        for side in (1, -1)
    )


def is_well_formed(name: str) -> Column:
    """Check that the full, untrimmed name is a valid region covering at least one base."""
    start, end = _bounds(name)
    return expr(f"if({name} RLIKE r'{REGION_NAME}', {start} < {end}, false)")


def parse_coordinates(name: str) -> list[Column]:
    """Parse a column of well-formed names into ``chrom``, ``chrom_start`` and ``chrom_end``."""
    start, end = _bounds(name)
    return [
        expr(f"substring_index({name}, ':', 1) AS chrom"),
        expr(f"{start} AS chrom_start"),
        expr(f"{end} AS chrom_end"),
    ]


def region_name() -> Column:
    """Build a region name from the ``chrom``, ``chrom_start`` and ``chrom_end`` columns."""
    return expr("concat(chrom, ':', chrom_start, '-', chrom_end)")


def gene_of_region(name: str, pattern: str) -> Column:
    """Extract a region's gene by removing matches of ``pattern`` from the region name."""
    return regexp_replace(name, pattern, "")
