"""DNA sequence extraction for genomic intervals from a genome stored in chunks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import repartition_by_keys
from regweave.functions.text import count_letters

CHUNK_SIZE = 1000


def validate_interval_bounds(intervals: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Add ``chrom_size`` and a rejection ``reason`` for invalid or out-of-bounds intervals."""
    reason = """CASE WHEN chrom_start < 0 OR chrom_start >= chrom_end THEN 'bad_interval'
                     WHEN chrom_size IS NULL THEN 'unknown_chrom'
                     WHEN chrom_end > chrom_size THEN 'past_end' END AS reason"""
    return intervals.join(chrom_sizes, "chrom", "left").selectExpr("*", reason)


def pad_intervals(intervals: DataFrame, padding: int) -> DataFrame:
    """Pad intervals on both sides, clipped to the chromosome. Requires a ``chrom_size`` column.

    Adds ``padded_start`` and ``padded_end``, plus ``left_n`` and ``right_n`` for the amount of
    padding clipped on each side.
    """
    return intervals.selectExpr(
        "*",
        f"greatest(chrom_start - {padding}, 0) AS padded_start",
        f"least(chrom_end + {padding}, chrom_size) AS padded_end",
        f"int(greatest({padding} - chrom_start, 0)) AS left_n",
        f"int(greatest(chrom_end + {padding} - chrom_size, 0)) AS right_n",
    )


def with_sequence(
    intervals: DataFrame, chunks: DataFrame, padding: int = 0
) -> DataFrame:
    """Add the forward-strand ``sequence`` to distinct, non-empty intervals with a ``chrom_size``.

    The sequence has exactly ``padding`` extra bases on each side. Positions outside the chromosome
    or not covered by a chunk are ``N``. Each interval is joined only to the chunks it overlaps.
    """
    padded = pad_intervals(repartition_by_keys(intervals, *intervals.columns), padding)
    chunk_starts = f"sequence(padded_start - padded_start % {CHUNK_SIZE}, padded_end - 1, {CHUNK_SIZE})"
    start = "int(greatest(padded_start - chunk_start, 0))"
    end = f"int(least(padded_end - chunk_start, {CHUNK_SIZE}))"
    chunk_slice = f"substr(rpad(coalesce(bases, ''), {end}, 'N'), {start} + 1)"
    sorted_slices = (
        f"sort_array(collect_list(struct(chunk_start, {chunk_slice} AS piece))).piece"
    )
    sequence = f"concat(repeat('N', left_n), array_join({sorted_slices}, ''), repeat('N', right_n))"
    return (
        padded.selectExpr("*", f"explode({chunk_starts}) AS chunk_start")
        .join(chunks, ["chrom", "chunk_start"], "left")
        .groupBy(*intervals.columns, "left_n", "right_n")
        .agg(expr(f"{sequence} AS sequence"))
    )


def compute_base_composition(
    sequences: DataFrame, name: str, padding: int
) -> DataFrame:
    """Count the bases in each padded sequence and mask repeats (lowercase) in its unpadded core."""
    base_counts = sequences.select(
        name,
        *(
            count_letters("sequence", base + base.upper()).alias(f"n_{base}")
            for base in "acgt"
        ),
        expr("length(sequence) AS n_letters"),
        expr(
            f"substr(sequence, {padding + 1}, length(sequence) - {2 * padding}) AS core"
        ),
    )
    return base_counts.selectExpr(
        "* EXCEPT (n_letters, core)",
        "n_letters - (n_a + n_c + n_g + n_t) AS n_other",
        "try_divide(n_c + n_g, n_a + n_c + n_g + n_t) AS gc_share",
        "regexp_replace(core, '[a-z]', 'N') AS masked_core",
        "bigint(length(core) - length(regexp_replace(core, '[a-z]+', ''))) AS n_masked",
    )
