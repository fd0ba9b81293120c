"""Tests for the silver and gold layers and the reporting jobs, on a network small enough to verify by hand."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stepfree.errors import BadInputError
from stepfree.plans.layers import refresh
from stepfree.plans.layers.gold import build_gold, rank_silver, write_gold
from stepfree.plans.layers.refresh import read_run_log, refresh_all_layers
from stepfree.plans.layers.serving import register_ranking, serve_priority_ranking
from stepfree.plans.layers.silver import build_silver
from stepfree.plans.priority import STOP_GRAIN, priority_ranking
from stepfree.plans.quality.counts import count_boxplot, count_summary
from stepfree.plans.quality.profiles import profile_bronze
from stepfree.plans.quality.quarantine import (
    quarantine_validations,
    read_accepted,
    read_quarantined,
)
from stepfree.plans.quality.reports import store_quality_reports
from stepfree.plans.ranking.updates import ranking_after_new_ratings, ranking_by_year
from stepfree.sources.tables import Tables
from stepfree.storage.writers import replace_slice
from tests.builders import (
    make_archive,
    make_stop_area,
    count_file,
    make_download,
    listing,
    make_page,
    rating,
    small_network,
    make_validation,
    write_tables,
)
from tests.support import assert_same_rows, to_sorted_rows

EXPECTED_GOLD_ROWS = [
    (2, 1, "level 1", "Beta Ouest", "Ville B", "railStation", 120.0, 1),
    (6, 1, "level 1", "Zêta", "Ville E", "railStation", 120.0, 2),
    (1, 1, "level 1", "Alpha Sud", "Ville A", "railStation", 110.0, 3),
    (3, 2, "level 2", "Gamma", "Ville C", "liftStation", 0.0, 4),
    (7, 4, "level 4", "Eta", "Ville F", "railStation", 900.0, 5),
]


@pytest.fixture
def network(data_dir):
    return write_tables(data_dir, **small_network())


def test_gold_matches_expected_ranking(spark, network, lake):
    assert_same_rows(build_gold(spark, network, lake_dir=lake.root), EXPECTED_GOLD_ROWS)
    silver = lake.silver(2024).read(spark)
    assert silver.count() == 14
    stop_grain_rows = rank_silver(silver, STOP_GRAIN).orderBy("rank_priorite").collect()
    assert [row.id_zdc for row in stop_grain_rows] == [1, 2, 6, 3, 7]
    assert stop_grain_rows[0].total_validations == 150.0


def test_gold_can_be_rebuilt_from_stored_silver_only(spark, network, lake):
    with pytest.raises(FileNotFoundError, match="silver"):
        write_gold(spark, lake)
    build_silver(spark, network, lake_dir=lake.root)
    report = write_gold(spark, lake)
    assert (report.rows, report.columns) == (5, 8)
    assert_same_rows(
        build_gold(spark, "no such folder", lake_dir=lake.root, reuse_silver=True),
        EXPECTED_GOLD_ROWS,
    )


def test_additional_rated_area_does_not_change_station_total(spark, network, data_dir):
    write_tables(
        data_dir,
        stop_areas=[
            make_stop_area("999", "7", row_ord=50),
            make_stop_area("701", "7", row_ord=51),
        ],
    )
    assert build_gold(spark, network).filter("id_zdc = 7").select(
        "score_pmr", "total_validations"
    ).first() == (2, 900.0)


def test_station_with_null_score_is_ranked_last(spark, network, data_dir):
    write_tables(
        data_dir,
        accessibility=[
            {**rating(401, None), "row_ord": 50},
            {**rating(301, None), "row_ord": 0},
        ],
    )
    unscored_row = (4, None, "level None", "Delta", "Ville D", "metroStation", 500.0, 6)
    assert_same_rows(
        priority_ranking(spark, network), [*EXPECTED_GOLD_ROWS, unscored_row]
    )


@pytest.mark.parametrize(
    "dirt",
    [
        {"validations": [make_validation(1.5, 1, row_ord=50)]},
        {"stop_areas": [make_stop_area(None, "n.c.", row_ord=50)]},
    ],
)
def test_malformed_station_id_fails_and_preserves_existing_silver(
    spark, network, data_dir, lake, dirt
):
    build_silver(spark, network, lake_dir=lake.root)
    write_tables(data_dir, **dirt)
    with pytest.raises(BadInputError, match="in row 50"):
        build_silver(spark, network, lake_dir=lake.root)
    assert lake.silver(2024).read(spark).count() == 14


def test_silver_filters_by_year_and_type_and_ignores_excluded_invalid_rows(
    spark, network, data_dir
):
    source_2023 = {"source_file": "bronze/2023.parquet"}
    validations = [
        make_validation(5, 8, row_ord=50, **source_2023),
        make_validation(math.nan, 1, row_ord=51, **source_2023),
    ]
    stop_areas = [
        make_stop_area("x", "n.c.", row_ord=50),
        make_stop_area("y", " ", kind="bus", row_ord=51),
    ]
    write_tables(
        data_dir,
        validations=[*validations, make_validation(1.5, 1, row_ord=52)],
        stop_areas=stop_areas,
    )
    silver = build_silver(spark, network, year=2023, kept_types=["bus"])
    assert_same_rows(silver.select("zdaid", "nb_vald"), [("501", 8.0)])


def test_silver_preserves_extra_columns(spark, network, data_dir, lake):
    folder = data_dir / "validations.parquet"
    extended_table = (
        pq.read_table(folder).slice(0, 1).append_column("gate.no", pa.array([4]))
    )
    pq.write_table(
        extended_table.set_column(0, "row_ord", pa.array([50])),
        folder / "wider.parquet",
    )
    build_silver(spark, network, lake_dir=lake.root)
    assert_same_rows(
        lake.silver(2024).read(spark).select("`gate.no`").distinct(), [(4,), (None,)]
    )


def test_missing_table_fails_the_job(spark, data_dir):
    with pytest.raises(Exception, match="accessibility.parquet"):
        build_silver(spark, write_tables(data_dir, validations=[], stop_areas=[]))


def test_renamed_join_key_fails_the_job_instead_of_emptying_silver(
    spark, network, data_dir
):
    (file,) = (data_dir / "stop_areas.parquet").iterdir()
    pq.write_table(pq.read_table(file).rename_columns({"zdcid": "station"}), file)
    with pytest.raises(BadInputError, match="stop_areas lacks the columns zdcid"):
        build_silver(spark, network)


def test_failed_run_resumes_and_any_stage_can_be_rerun(
    spark, data_dir, lake, monkeypatch
):
    write_tables(
        data_dir,
        archive_manifest=[listing("a.zip")],
        archive_downloads=[
            make_download(
                1,
                "a.zip",
                make_archive(("2024_NB_FER.txt", count_file((1, 5), ("1.0", 6)))),
            )
        ],
        json_exports=[
            make_page(1, "stop_areas", [make_stop_area("a", "1")]),
            make_page(2, "accessibility", [rating("a", 1)]),
        ],
    )

    def run_refresh(**options):
        gold = refresh_all_layers(
            spark, str(data_dir), lake_dir=lake.root, run_id="night", **options
        )
        return to_sorted_rows(gold.select("score_pmr", "total_validations"))

    def get_completed_stages():
        log_rows = read_run_log(spark, lake, 2024, "night").orderBy("step").collect()
        return [(row.stage, row.row_count) for row in log_rows]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "bronze_export", lambda *_: 1 / 0)
        run_refresh()
    ingestion_stages = [("validations", 2), ("stop_areas", 1), ("accessibility", 1)]
    assert get_completed_stages() == ingestion_stages
    assert not lake.gold(2024).exists(spark)

    write_tables(
        data_dir, json_exports=[make_page(3, "accessibility", [rating("a", 4)], day=1)]
    )
    assert run_refresh() == run_refresh() == [(1, 11.0)]
    assert get_completed_stages() == [*ingestion_stages, ("silver", 2), ("gold", 1)]
    assert run_refresh(only="accessibility") == [(1, 11.0)]
    assert run_refresh() == [(4, 11.0)]
    assert get_completed_stages()[5:] == [
        ("accessibility", 1),
        ("silver", 2),
        ("gold", 1),
    ]


def test_external_table_reflects_gold_updates_and_drop_preserves_data(
    spark, network, lake
):
    serve_priority_ranking(spark, network, lake_dir=lake.root, table="served")
    assert_same_rows(spark.table("served"), EXPECTED_GOLD_ROWS)
    replace_slice(
        priority_ranking(spark, network, kept_types=["liftStation"]), lake.gold(2024)
    )
    score_summary = serve_priority_ranking(
        spark, network, lake_dir=lake.root, table="served"
    )
    assert_same_rows(score_summary, [(2, 1, 0.0, 1, 1, 3, "Gamma")])
    spark.sql("DROP TABLE served")
    assert lake.gold(2024).read(spark).count() == 1


def test_register_ranking_rejects_managed_table(spark, lake):
    spark.range(1).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="not an external table"):
        register_ranking(spark, lake.root, "owned")


def test_ranking_after_new_ratings_is_idempotent(spark, network, data_dir, lake):
    export = [rating(201, 1), rating(102, 1), rating(401, 2), rating(701, 5)]
    write_tables(
        data_dir,
        json_exports=[
            make_page(1, "accessibility", export),
            make_page(2, "accessibility", "<html>"),
        ],
    )
    first_report = ranking_after_new_ratings(spark, network, lake_dir=lake.root)
    gold = to_sorted_rows(lake.gold(2024).read(spark))
    expected_movements = {
        2: "same",
        1: "moved",
        4: "entered",
        7: "rescored",
        3: "left",
        6: "left",
    }
    assert_same_rows(
        first_report.select("id_zdc", "movement"), expected_movements.items()
    )
    retry_report = ranking_after_new_ratings(spark, network, lake_dir=lake.root)
    assert_same_rows(retry_report, first_report)
    assert_same_rows(lake.gold(2024).read(spark), gold)

    no_export_dir = write_tables(data_dir / "other", json_exports=[], **small_network())
    no_export_report = ranking_after_new_ratings(
        spark, no_export_dir, lake_dir=lake.root
    )
    assert_same_rows(no_export_report.select("movement").distinct(), [("same",)])
    assert_same_rows(lake.gold(2024).read(spark), gold)


def test_rerunning_a_year_replaces_only_that_year(spark, network, data_dir, lake):
    rows_2023 = [
        make_validation(7, 1, row_ord=50, source_file="2023"),
        make_validation(6, 1, row_ord=51, source_file="2023"),
    ]
    write_tables(data_dir, validations=rows_2023[:1])
    for job in (ranking_by_year, store_quality_reports):
        job(spark, network, lake_dir=lake.root, first_year=2023)
    write_tables(data_dir, validations=rows_2023[1:])

    rank_changes = ranking_by_year(spark, network, lake_dir=lake.root, first_year=2024)
    assert_same_rows(
        rank_changes.select("data_year", "id_zdc", "places_gained").dropna(),
        [(2024, 7, -4)],
    )
    assert_same_rows(lake.gold(2024).read(spark), EXPECTED_GOLD_ROWS)
    reports = store_quality_reports(spark, network, lake_dir=lake.root, first_year=2024)
    assert_same_rows(
        reports.filter("check_name = 'rows'").select("run_id", "row_count"),
        [("2023", 1), ("2024", 13)],
    )


def test_every_validation_is_accepted_or_quarantined(spark, network, data_dir, lake):
    rejected = quarantine_validations(spark, network, lake_dir=lake.root).select(
        "row_ord", "problems"
    )
    assert_same_rows(
        rejected, [(5, "no_count"), (6, "no_count"), (7, "no_station"), (13, "repeat")]
    )
    raw = Tables(spark, network).validations
    assert_same_rows(
        read_quarantined(spark, lake).drop("problems"),
        raw.join(rejected, "row_ord", "left_semi"),
    )
    accepted = read_accepted(spark, lake)
    assert accepted.count() == 9
    assert {
        ("id_zdc", "bigint"),
        ("nb_vald", "double"),
        ("traffic_day", "date"),
    } <= set(accepted.dtypes)

    valid_dir = write_tables(data_dir / "sound", validations=[make_validation(1, 1)])
    assert quarantine_validations(spark, valid_dir, lake_dir=lake.root).count() == 0
    assert read_accepted(spark, lake).count() == 1


def test_profile_matches_expected_statistics(spark, network, lake):
    profile_bronze(spark, network, lake_dir=lake.root)
    checks = {
        (table, check): value
        for table, check, value in lake.profile(2024).read(spark).collect()
    }
    assert checks["validations", "orphan_rows"] == 2
    assert checks["validations", "no_station_pct"] == pytest.approx(100 * 7 / 2787)
    assert checks["accessibility", "unmatched_rows"] == 1
    formatted = [row.formatted for row in count_summary(spark, network).collect()]
    assert formatted == ["11", "253", "348", "7", "35", "100", "310", "900"]
    assert_same_rows(
        count_boxplot(spark, network), [(11, 35.0, 100.0, 310.0, 7.0, 500.0, 0, 2)]
    )
