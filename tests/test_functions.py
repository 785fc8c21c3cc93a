import math

import pytest
from pyspark.sql.functions import col

from regweave.functions import database_names as names
from regweave.functions.numbers import parse_finite_number
from regweave.functions.regions import (
    parse_coordinates,
    gene_of_region,
    is_well_formed,
    region_name,
)
from regweave.functions.statistics import benjamini_hochberg, two_sided_normal_p
from regweave.functions.text import from_path_segment, to_path_segment


def evaluate(spark, column, values, kind="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {kind}")
    return [row[1] for row in sorted(df.select("n", column).collect())]


def test_parses_only_finite_decimal_numbers(spark):
    valid_cases = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3, "1E-2": 0.01}
    invalid_inputs = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        ".",
    ]
    assert evaluate(spark, parse_finite_number("x"), list(valid_cases)) == list(
        valid_cases.values()
    )
    assert evaluate(spark, parse_finite_number("x"), invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_region_names_parse_and_format(spark):
    df = spark.createDataFrame([("chr-1 b:5-70",)], "x string").select(
        *parse_coordinates("x")
    )
    assert tuple(df.select("*", region_name()).first()) == (
        "chr-1 b",
        5,
        70,
        "chr-1 b:5-70",
    )
    malformed = [
        "c:5-5",
        "c:1-2 ",
        "c:1-2\n",
        ":1-2",
        "c:1,000-2,000",
        "c:1-" + "9" * 19,
        None,
    ]
    assert not any(evaluate(spark, is_well_formed("x"), malformed))


def test_gene_pattern_can_strip_prefix(spark):
    assert evaluate(spark, gene_of_region("x", "^.+@@"), ["r1@@geneA", "geneB"]) == [
        "geneA",
        "geneB",
    ]


def test_normal_p_values_are_accurate_in_extreme_tails(spark):
    z_scores = [0.0, 1e-9, -0.5, 1.96, 2.999999, 3.0, -5.0, 12.0, 36.9]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate(spark, two_sided_normal_p("x"), [*z_scores, 37.2, -1e6], "double")
    assert actual == pytest.approx([*expected, 0, 0], rel=1e-11, abs=0)


def test_adjusted_p_values_are_monotonic_and_preserve_ties(spark):
    rows = [("a", p) for p in (0.01, 0.04, 0.04, 0.045, 0.9)] + [("b", 0.2)]
    df = spark.createDataFrame(rows, "family string, p double")
    adjusted = sorted(df.withColumn("q", benjamini_hochberg("p", ["family"])).collect())
    assert [row.q for row in adjusted] == pytest.approx(
        [0.05, 0.05625, 0.05625, 0.05625, 0.9, 0.2]
    )


def test_path_segment_encoding_round_trips(spark):
    texts = ["", "~", "a b+c", "50%/β=", "Topic_1.bed", "~7E"]
    segments = evaluate(spark, to_path_segment("x"), texts)
    assert all(evaluate(spark, col("x").rlike(r"\A[\w.~+-]+\z"), segments))
    assert evaluate(spark, from_path_segment("x"), segments) == texts


@pytest.mark.parametrize("measure", names.MEASURES)
@pytest.mark.parametrize("axes", names.AXES)
def test_database_type_round_trips_through_name(measure, axes):
    db_type = names.DatabaseType(measure, *axes.split("_vs_"))
    assert names.DatabaseType.parse(db_type.name("db.v1")) == ("db.v1", db_type)
    assert names.DatabaseType.parse(db_type.name("db").upper()) == ("DB", db_type)
    assert db_type.transposed().transposed() == db_type
    assert db_type.transposed().by_feature != db_type.by_feature


@pytest.mark.parametrize(
    "name",
    ["motifs_vs_genes.scores", "a.motifs_vs_tracks.scores", "a.motifs.scores", "a.b.c"],
)
def test_rejects_malformed_database_names(name):
    with pytest.raises(ValueError):
        names.DatabaseType.parse(name)


@pytest.mark.parametrize("number, total", [(0, 3), (4, 3), (1, 0)])
def test_rejects_out_of_range_shard_numbers(number, total):
    with pytest.raises(ValueError):
        names.Shard(number, total)


def test_name_suffixes():
    assert names.Shard(2, 10).suffix == ".part_0002_of_0010"
    assert names.matrix_limits_suffix(2, None) == ".min_2_to_max_motifs"
    assert (
        names.cross_species_prefix(names.cross_species_prefix("db"))
        == "db.cross_species"
    )
