"""Test that cells with negative counts are checked without reshuffling the full matrix."""

from regweave.operators import accessibility
from regweave.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import collect_sorted
from tests.test_bundles import shuffled_columns


def test_many_cells_with_negative_counts_do_not_trigger_full_shuffle(spark, capsys):
    cells = {
        f"safe{n}": [*((f"p{k}", "1") for k in range(20)), ("q", "-1")]
        for n in range(30)
    }
    cells |= {
        "even": [("p", "2"), ("q", "-2")],
        "copies": [*[("p", "1")] * 9, ("q", "-1")],
        "unreadable": [*((f"p{k}", "1d") for k in range(9)), ("q", "-1")],
        "junk": [("p", "-")],
        "barely": [("p", "0.6"), ("q", "-0.5"), ("q", "-0.5")],
        "unsigned": [("p", "0")],
    }
    rows = [
        (1, barcode, *entry) for barcode, entries in cells.items() for entry in entries
    ]
    schema = "sample_id long, barcode string, peak string, raw_value string"
    counts_df = spark.createDataFrame(rows, schema)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "800")
    try:
        flagged_df = accessibility.find_negative_total_cells(
            counts_df, accessibility.profile_counts(counts_df)
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert not any(
        "peak_codes" in columns for columns in shuffled_columns(flagged_df, capsys)
    )
    assert collect_sorted(flagged_df, "barcode") == [
        ("copies",),
        ("even",),
        ("junk",),
        ("unreadable",),
    ]
