"""Tests for the query plan properties that let the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from stepfree.functions import json_values
from stepfree.operators import ordering
from stepfree.operators.dedup import top_per_key
from stepfree.operators.joins import BROADCAST_BYTES_SETTING, prefilter
from stepfree.plans.layers.gold import rank_silver
from stepfree.plans.layers.silver import (
    materialize_area_lookup,
    build_silver,
    enrich_validations,
)
from stepfree.plans.priority import priority_ranking, compute_station_totals
from stepfree.plans.terms import (
    get_dated_validations,
    filter_by_file_year,
    join_area_ratings,
    cast_validations,
)
from stepfree.session import overridden
from stepfree.sources.archives import inspect_archives
from stepfree.sources.count_files import get_file_versions
from stepfree.sources.delimited import read_blocks
from stepfree.sources.tables import Tables
from tests.builders import make_df
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_totals_use_predicate_pushdown_column_pruning_and_partial_aggregation(tables):
    totals = compute_station_totals(
        cast_validations(filter_by_file_year(tables.validations, 2024))
    )
    assert "StringContains(source_file,2024)" in physical_plan(totals)
    assert "libelle_arret" not in physical_plan(totals)
    operators = [
        name
        for name in get_plan_operators(totals)
        if name not in ("Scan", "Filter", "Project", "AdaptiveSparkPlan")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"] * 2


def test_ranking_avoids_window_and_single_partition(spark, tables, monkeypatch):
    # Disable checkpointing so the plan includes the upstream operators.
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    ranking = priority_ranking(spark, tables.folder)
    assert "rangepartitioning" in physical_plan(ranking)
    assert "Window" not in get_plan_operators(ranking)
    assert "SinglePartition" not in physical_plan(ranking)


def test_gold_scans_silver_once(spark, tables, monkeypatch):
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    assert (
        get_plan_operators(rank_silver(build_silver(spark, tables.folder))).count(
            "Scan"
        )
        == 1
    )


def test_archive_payloads_are_not_shuffled_or_sorted(tables):
    downloads = tables.archive_downloads
    plan = physical_plan(
        read_blocks(downloads, get_file_versions(inspect_archives(downloads)))
    )
    sorts_and_exchanges = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) \w*(Sort|Exchange)", node)
    ]
    assert "payload" in plan and sorts_and_exchanges
    assert not any("payload" in node for node in sorts_and_exchanges)


def test_silver_does_not_shuffle_validations_when_area_lookup_is_small(spark, tables):
    rated_areas = join_area_ratings(tables.stop_areas, tables.accessibility)
    assert "Exchange" not in get_plan_operators(
        enrich_validations(tables.validations, materialize_area_lookup(rated_areas))
    )
    with overridden(
        spark,
        {BROADCAST_BYTES_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        salted_plan = physical_plan(
            enrich_validations(tables.validations, materialize_area_lookup(rated_areas))
        )
    assert re.search(r"hashpartitioning\(id_zdc#\w+, _salt#", salted_plan)


def test_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(spark):
    facts = spark.range(100)
    filter_keys = spark.range(10)
    assert prefilter(facts, filter_keys, ["id"]).count() == 10
    with overridden(spark, {BROADCAST_BYTES_SETTING: 100}):
        assert prefilter(facts, filter_keys, ["id"]) is facts


def test_date_is_parsed_once_regardless_of_filters(tables):
    december_df = get_dated_validations(tables.validations, [2024]).filter(
        F.month("traffic_day") == 12
    )
    assert physical_plan(december_df).count("concat_ws") == 1


def test_top_per_key_applies_group_limit_before_shuffle(tables):
    operators = get_plan_operators(
        top_per_key(tables.stop_areas, ["zdatown"], ["row_ord"], 3, "place")
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_python_fallback_only_receives_pages_spark_cannot_parse(spark, monkeypatch):
    monkeypatch.setattr(
        json_values, "read_page", lambda body: [{"seen": ("string", body)}]
    )
    pages = json_values.with_records(
        make_df(spark, "body string", [('[{"a": 1}]',), ("[{",), (None,)])
    )
    assert_same_rows(
        pages.select(F.col("records")[0]["seen"].text), [(None,), ("[{",), (None,)]
    )
