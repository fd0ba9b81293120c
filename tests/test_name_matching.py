"""Tests that fuzzy name matching never broadcasts a table that grows with the input. All names are synthetic."""

from pyspark.sql import functions as F

from stepfree.operators.fuzzy import find_candidate_pairs
from stepfree.operators.joins import BROADCAST_BYTES_SETTING, lookup_join
from stepfree.session import overridden
from tests.builders import make_df
from tests.support import assert_same_rows, physical_plan


def test_buckets_are_never_broadcast(spark):
    query_df = make_df(
        spark, "id bigint, text string", [(1, "GAREDUNORT"), (2, "AILLEURS")]
    )
    reference_df = make_df(
        spark, "id bigint, text string", [(7, "GAREDUNORD"), (8, "PORTEDELEST")]
    )
    pairs = find_candidate_pairs(query_df, reference_df)
    assert "BroadcastExchange" not in physical_plan(pairs)
    assert_same_rows(pairs, [(1, 7)])


def test_large_lookup_uses_sort_merge_join_when_planner_underestimates_size(spark):
    exploded = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(999))).alias("id")
    )
    with overridden(
        spark,
        {BROADCAST_BYTES_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": "1g"},
    ):
        joined = lookup_join(spark.range(998, 1002), exploded, ["id"])
        assert "SortMergeJoin" in physical_plan(joined)
        assert_same_rows(joined, [(998,), (999,)])
