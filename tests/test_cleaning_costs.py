"""Test that the fast paths for deduplication and digit parsing match the general cleaning rules."""

import random
from itertools import groupby

from pyspark.sql.functions import col

from regweave.functions.numbers import parse_finite_number
from regweave.operators import bundles
from tests.support import collect_sorted


def test_bundling_deduplicates_rows_and_keeps_barcode_codes_contiguous(spark):
    rng = random.Random(0)
    choices = [0, 1], [*"abcdefg", None], [*map(str, range(300)), None]
    rows = [tuple(map(rng.choice, choices)) for _ in range(5000)]
    entries_df = spark.createDataFrame(
        rows, "lot int, barcode string, peak string"
    ).coalesce(1)
    bundled_rows = bundles._bundle_rows(entries_df, ["lot"], merging=True).collect()
    decoded_rows = [
        (bundle.lot, bundle.barcode[barcode_code], bundle.peak[peak_code])
        for bundle in bundled_rows
        for barcode_code, peak_code in zip(bundle.barcode_codes, bundle.peak_codes)
    ]
    assert len(decoded_rows) == len(set(rows)) and set(decoded_rows) == set(rows)
    assert [len(list(groupby(bundle.barcode_codes))) for bundle in bundled_rows] == [
        8,
        8,
    ]


def test_single_character_parsing_accepts_only_ascii_digits(spark):
    texts = [*map(chr, range(256)), "\N{ARABIC-INDIC DIGIT THREE}", "", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = df.withColumn("value", parse_finite_number("text")).where(
        col("value").isNotNull()
    )
    assert collect_sorted(parsed_df) == [
        (str(digit), float(digit)) for digit in range(10)
    ]
