"""Tests for tie-breaking and null handling in the reports, using hand-computed expected results."""

from datetime import date, timedelta

import pytest

from stepfree.catalog import JOBS
from tests.builders import (
    START,
    make_stop_area,
    make_page,
    rating,
    small_network,
    make_validation,
    write_tables,
)
from tests.support import assert_same_rows

LATER = START + timedelta(days=1)


@pytest.fixture
def run(spark, data_dir):
    def run_job(job_name, **tables):
        return JOBS[job_name](spark, write_tables(data_dir, **tables))

    return run_job


def build_rated_areas(levels_by_station):
    """Build one stop area and its accessibility rating for each station."""
    return {
        "stop_areas": [
            make_stop_area(str(station), str(station)) for station in levels_by_station
        ],
        "accessibility": [rating(*item) for item in levels_by_station.items()],
    }


def test_all_stop_rows_are_assigned_to_latest_valid_station(run):
    validations = [
        # Stop a: load time takes precedence over row_ord, and placeholder station IDs are never selected.
        make_validation(2, 10, stop="a", loaded_at=LATER),
        make_validation(1, 99, stop="a"),
        make_validation(0, 3, day="2024-01-02", stop="a", loaded_at=LATER),
        make_validation(None, 4, day=None, stop="a"),
        make_validation(1, 99, day=None, stop="a"),
        # Stop b: within one load, the highest row_ord breaks the tie.
        make_validation(1, "<5", stop="b"),
        make_validation(3, 99, stop="b"),
        # A row with a null stop keeps its own station, or is dropped if it has none.
        make_validation(1, 17, stop=None),
        make_validation(None, 99, stop=None),
    ]
    ranking_df = run(
        "ranking_full_history",
        validations=validations,
        **build_rated_areas({1: 2, 2: 2, 3: None})
    )
    assert_same_rows(
        ranking_df, [(1, 2, 17.0, 0, 1), (2, 2, 17.0, 4, 2), (3, None, 0.0, 1, 3)]
    )


def test_blocking_areas_match_station_score_and_share_next_limiting_level(run):
    areas = [
        make_stop_area("a", "1", "A first"),
        make_stop_area("a", "1", "A again"),
        make_stop_area("b", "1", "B"),
        make_stop_area("c", "1"),
        make_stop_area("d", "1"),
    ]
    areas += [
        make_stop_area("e", "2", "E"),
        make_stop_area("f", "2"),
        make_stop_area("g", "3"),
    ]
    area_levels = [
        ("a", 1),
        ("a", 2),
        ("b", None),
        ("b", 1),
        ("c", 6),
        ("c", 4),
        ("d", None),
        ("e", 3),
        ("f", None),
    ]
    blocking_areas_df = run(
        "blocking_areas",
        validations=[make_validation(station, 5) for station in (1, 2, 3)],
        stop_areas=areas,
        accessibility=[
            rating(*area_level) for area_level in [*area_levels, ("g", None)]
        ],
    )
    assert_same_rows(
        blocking_areas_df,
        [
            (1, "a", "A first", 1, 1, 2, 4),
            (1, "b", "B", 1, 1, 2, 4),
            (2, "e", "E", 3, 2, 1, None),
        ],
    )


def test_missing_station_is_imputed_by_nearest_date_then_earlier_date_then_row_order(
    run,
):
    validations = [
        make_validation(9, 1, day="2024-01-12"),
        make_validation(7, 1, day="08/01/2024"),
        make_validation(8, 1, day="2024-01-08"),
        make_validation(0, 1, day="2024-01-10"),
        make_validation(None, 1, day="2024-01-10"),
        make_validation(1.5, 1, day="2024-01-11"),
        make_validation(None, 1, day="2023-01-08"),
        make_validation(None, 1, day="2024-02-30"),
        make_validation(None, 1, stop="other"),
        make_validation(None, 1, stop=None),
        make_validation(6, 1, stop=None),
    ]
    unrecovered_rows = [(row_ord, None, None, None) for row_ord in (8, 9, 10)]
    recovered_df = run("recover_missing_stations", validations=validations)
    assert_same_rows(
        recovered_df, [(5, 7, 2, 2), (6, 9, 1, 1), (7, 7, 2, 365), *unrecovered_rows]
    )


def test_stop_area_changes_use_first_record_and_null_safe_equality(run):
    before = [
        make_stop_area("same", "7", town=None),
        make_stop_area("moved", "1", "Gare"),
        make_stop_area("gone", "2"),
        make_stop_area(None, "3"),
    ]
    after = [
        make_stop_area("same", "7.0", town=None),
        make_stop_area("same", "8"),
        make_stop_area("new", 4),
    ]
    after.append(make_stop_area("moved", "n.c.", "gare", kind=None))
    pages = [
        make_page(1, "stop_areas", before),
        make_page(2, "stop_areas", after, day=1),
        make_page(3, "stop_areas", "[{", day=1),
    ]
    assert_same_rows(
        run(
            "stop_area_changes",
            json_exports=[*pages, make_page(4, "accessibility", [], day=2)],
        ),
        [
            (LATER, "moved", "changed", 1, None, "station,zdaname,zdatype"),
            (LATER, "gone", "removed", 2, None, None),
            (LATER, "new", "added", None, 4, None),
        ],
    )


def test_fan_out_audit_counts_join_pairs_and_keeps_first_count_even_if_null(run):
    validations = [
        make_validation(1, "<5"),
        make_validation(1, 8),
        make_validation(1, 5, stop=None),
        make_validation(1, 2, stop=None),
    ]
    audit_df = run(
        "fan_out_audit",
        validations=[
            *validations,
            make_validation(1, 1, category=None),
            make_validation(2, None),
            make_validation(3, 9),
        ],
        stop_areas=[
            make_stop_area("a", "1"),
            make_stop_area("a", "1"),
            make_stop_area("b", "2"),
            make_stop_area("c", "3"),
        ],
        accessibility=[rating("a", 1), rating("a", None), rating("b", 1)],
    )
    assert_same_rows(
        audit_df, [(1, 4, 16.0, 64.0, 1.0, 6.0, 5.0), (2, 1, 0.0, 0.0, 0.0, 0.0, 0.0)]
    )


def test_lineage_reports_contributing_rows_and_non_contributing_files(
    spark, data_dir, lake
):
    network = small_network()
    first_file = "bronze/2024_S1_NB_FER.parquet"
    late_file = "late 2024"
    network["validations"] += [
        make_validation(7, 1, day="2024-10-01", source_file=late_file),
        make_validation(1.5, 1),
    ]
    input_dir = write_tables(data_dir, **network)
    for _ in range(2):
        lineage_df = JOBS["trace_gold_lineage"](spark, input_dir, lake_dir=lake.root)
    assert_same_rows(
        lineage_df,
        [
            (1, first_file, 3, 2, 110.0, 1, 3, 2, 2, 1),
            (2, first_file, 2, 2, 120.0, 4, 5, 3, 3, 1),
            (3, first_file, 1, 1, 0.0, 6, 6, 5, 5, 2),
            (6, first_file, 1, 1, 120.0, 11, 11, 8, 7, 1),
            (7, first_file, 2, 1, 900.0, 12, 12, 9, 8, 4),
            (7, late_file, 1, 0, 0.0, None, None, 9, 8, 4),
        ],
    )
    assert sorted(row.row_ord for row in lake.lineage(2024).read(spark).collect()) == [
        1,
        3,
        4,
        5,
        6,
        11,
        12,
    ]


def test_detects_traffic_break_in_raw_rows_despite_duplicates_and_placeholders(run):
    days = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(84)]

    def get_daily_count(station, day):
        return 250 if station in (0, 1) and day >= days[56] else 1000

    rows = [
        make_validation(s, get_daily_count(s, day), day=day.strftime("%d/%m/%Y"))
        for s in range(6)
        for day in days
    ]
    duplicate_rows = [
        make_validation(2, 5000, day=day.isoformat()) for day in days[42:]
    ]
    (traffic_break,) = run(
        "detect_traffic_breaks", validations=[*rows, *duplicate_rows]
    ).collect()
    assert traffic_break[:3] == (1, days[56], "drop")
    assert (traffic_break.change_pct, traffic_break.excess_traffic) == pytest.approx(
        (-75, -750 * 28), rel=0.01
    )


def test_disruption_day_counts_all_reporting_stations(run):
    strike_day = "2024-03-11"
    baseline_days = {
        1: ["2024-03-04", "2024-03-18"],
        2: ["2024-01-08", "2024-06-03"],
        3: ["2024-03-04", "2024-03-18"],
    }
    validations = [
        make_validation(station, 100, day=day)
        for station, days in baseline_days.items()
        for day in days
    ]
    validations += [
        make_validation(station, count, day=strike_day)
        for station, count in enumerate([10, 20, 90, 7, 7], 1)
    ]
    disruptions_df = run("network_disruption_days", validations=validations)
    assert_same_rows(disruptions_df, [(date(2024, 3, 11), 5, 2, 2, 180.0, 40.0)])


def test_approx_distinct_keys_returns_total_row_when_all_stations_are_null(run):
    assert_same_rows(
        run("approx_distinct_keys", validations=[make_validation(None, 1)]),
        [(None, 0, 0, 0)],
    )
