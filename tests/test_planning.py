"""Tests comparing planning jobs that have no SQL equivalent with brute-force results, on sample and messy tables."""

import pytest

from stepfree.plans.ranking.geography import greedy_renovation_plan
from stepfree.plans.ranking.variants import priority_fronts
from stepfree.specs import sql_specs
from tests import brute_force
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows


@pytest.fixture(params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_non_null_station_rows(folder, *columns):
    return to_sorted_rows(
        run_duckdb_query(sql_specs()["station_worst_areas"], folder)
        .select(columns)
        .drop_null()
    )


def test_priority_fronts(spark, folder):
    stations = get_non_null_station_rows(
        folder, "id_zdc", "score_pmr", "total_validations"
    )
    assert_same_rows(
        priority_fronts(spark, folder), brute_force.compute_pareto_fronts(stations)
    )


def test_renovation_plan(spark, folder):
    stations = get_non_null_station_rows(
        folder, "id_zdc", "x_m", "y_m", "total_validations", "score_pmr"
    )
    expected = brute_force.greedy_plan(
        [station[:4] for station in stations if station[4] == 1], 1500, 20
    )
    assert len(expected) > 1
    assert_same_rows(greedy_renovation_plan(spark, folder), expected)
