"""Tests for physical plan properties that determine whether jobs scale."""

import re

import pytest

from regweave.execution import materialize
from regweave.functions.database_names import Shard
from regweave.operators import accessibility, resources, tracks, wide_csv
from regweave.operators.databases import ScoreDatabase
from regweave.operators.intervals import filter_records_by_kind
from regweave.operators.joins import BROADCAST_LIMIT_SETTING
from regweave.operators.ordering import GROUP_LIMIT_SETTING
from regweave.operators.rankings import compute_full_rankings, fuse_rankings
from regweave.operators.tiling import Axis, build_grid
from regweave.plans.products.scoring import track_database
from regweave.plans.run import Run
from regweave.sources.tables import Tables
from tests.support import collect_sorted


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, odd_data):
    return Tables(spark, odd_data)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_interval_join_uses_equi_join_and_filter_pushdown(tables, plan_of):
    catalog = filter_records_by_kind(tables.read("bed_records"), "catalog")
    regions = catalog.withColumnRenamed("region_name", "target")
    plan = plan_of(tracks.region_statistics(tables.read("track_signal"), regions))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "EqualTo(kind,catalog)" in plan
    assert "file_name" not in plan


def test_grid_avoids_broadcast_join(spark, plan_of):
    plan = plan_of(
        build_grid(*(Axis(spark.range(3).toDF(name), [name]) for name in "ab"))
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rankings_shuffle_dense_matrix_once(spark, plan_of):
    entries = spark.createDataFrame(
        [("m", "r", 1.0)], "feature string, target string, score float"
    )
    plan = plan_of(compute_full_rankings(ScoreDatabase.spanned_by(entries), 1))
    assert plan[: plan.index("Generate")].count("Exchange") == 1


def test_rankings_do_not_shuffle_tiebreaker_hashes(spark, plan_of, either_plan):
    entries = spark.range(9).selectExpr(
        "'m' AS feature", "string(id) AS target", "1F AS score"
    )
    plan = plan_of(compute_full_rankings(ScoreDatabase.spanned_by(entries), 1))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    column_sets = [
        set(re.findall(r"(\w+)#", attrs)) - {"_digit"} for attrs in shuffle_inputs
    ]
    dense_shuffles = [cols for cols in column_sets if {"target", "score"} <= cols]
    assert dense_shuffles and all(
        cols == {"feature", "target", "score"} for cols in dense_shuffles
    )


@pytest.mark.parametrize("n_levels", [40, 2], ids=["spread", "crowded"])
def test_large_rankings_densify_once_and_avoid_range_partition_sampling(
    spark, plan_of, tiny_groups, n_levels
):
    score_expr = f"float((id % {n_levels} - 0.9) * pow(1.1, id % {n_levels}) + id % 7 / 999) AS score"
    columns = "string(id % 3) AS feature", "string(id) AS target", score_expr
    entries = spark.range(0, 40, 1, 1).selectExpr(*columns)
    database = ScoreDatabase.spanned_by(materialize(entries))
    ranked = compute_full_rankings(database, 1)
    actual = collect_sorted(ranked)
    plan = plan_of(ranked).partition("== Initial Plan ==")[0]
    dense_plan = plan_of(database.dense()).partition("\n\n")[0]
    assert "ReusedExchange" in plan and plan.count("Generate") == dense_plan.count(
        "Generate"
    )
    assert "rangepartitioning" not in plan_of(ranked)
    spark.conf.set(GROUP_LIMIT_SETTING, "1000")
    assert actual == collect_sorted(compute_full_rankings(database, 1))


def test_fusion_does_not_build_rank_arrays_before_shuffle(spark, plan_of):
    columns = (
        "string(id % 2) AS species",
        "'m' AS feature",
        "string(id DIV 2) AS target",
    )
    plan = plan_of(
        fuse_rankings(spark.range(8).selectExpr(*columns, "int(id DIV 2) AS rank"))
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("Exchange") < operators.index("ObjectHashAggregate")


def test_header_join_is_salted_above_broadcast_limit(spark, tables, plan_of):
    lines = wide_csv.content_lines(tables.read("matrix_csv_lines"))
    expected = collect_sorted(
        wide_csv.unpivot_entries(
            wide_csv.validate_lines(lines, wide_csv.extract_headers(lines))
        )
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    try:
        validated = wide_csv.validate_lines(lines, wide_csv.extract_headers(lines))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert re.search(r"hashpartitioning\(file_path#\d+, _salt", plan_of(validated))
    assert collect_sorted(wide_csv.unpivot_entries(validated)) == expected


def test_shard_track_filter_is_pushed_down(spark, odd_data, plan_of):
    plan = plan_of(track_database(Run(spark, odd_data), Shard(1, 4)).entries)
    assert re.search(r"PushedFilters: .*In\(track_id", plan)


def test_duplicate_entries_are_partially_aggregated_before_single_shuffle(
    tables, plan_of
):
    plan = plan_of(accessibility.parse_counts(tables.read("atac_counts")))
    assert count_shuffles(plan) == 1 and "partial_max" in plan
    assert "loaded_at" not in plan


def test_log_lines_are_partially_aggregated_before_shuffle(tables, plan_of):
    plan = plan_of(resources.parse_file_metrics(tables.read("run_logs")))
    assert count_shuffles(plan) == 1 and "partial_max" in plan
    assert "Window" not in plan
