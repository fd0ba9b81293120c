"""Tests that the models outperform naive baselines on held-out data, without data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stepfree.catalog import JOBS
from stepfree.plans.models.breaks import detect_change_points
from stepfree.plans.models.clustering import cluster_profiles, cluster_station_profiles
from stepfree.plans.models.forecast import forecast_month, forecast_station_traffic
from stepfree.plans.models.imputation import (
    impute_missing_days,
    ranking_by_completed_year,
)
from stepfree.plans.models.scores import predict_unrated_levels
from stepfree.specs import sql_specs
from tests.builders import (
    make_stop_area,
    make_df,
    rating,
    make_validation,
    write_tables,
)
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows

DAILY_TRAFFIC_SCHEMA = "id_zdc bigint, traffic_day date, traffic double"
DATES_2024 = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]


@pytest.fixture(scope="module")
def usable(medium_dir):
    daily_pdf = run_duckdb_query(
        sql_specs()["station_daily_traffic"], medium_dir
    ).to_pandas()
    daily_pdf["day"] = pd.to_datetime(daily_pdf.traffic_day)
    return daily_pdf[
        (daily_pdf.day.dt.year == 2024)
        & (daily_pdf.traffic > 0)
        & (daily_pdf.id_zdc > 0)
    ]


def mean_absolute_log_error(predicted, actual):
    return (np.log1p(predicted) - np.log1p(actual)).abs().mean()


def assert_beats_baseline(result, column, training, held_out, max_error_ratio):
    scored = result.merge(held_out, on=["id_zdc", "traffic_day"])
    baseline = scored.id_zdc.map(training.groupby("id_zdc").traffic.mean())
    assert len(scored) == result.actual.count() >= 500
    assert (scored.actual == scored.traffic).all()
    assert (np.isfinite(result[column]) & (result[column] >= 0)).all()
    assert mean_absolute_log_error(
        scored[column], scored.actual
    ) <= max_error_ratio * mean_absolute_log_error(baseline, scored.actual)


def test_forecast_beats_the_station_mean(spark, medium_dir, usable):
    in_december = usable.day.dt.month == 12
    forecast = forecast_station_traffic(spark, medium_dir).toPandas()
    training_days = usable[~in_december].groupby("id_zdc").size()
    assert forecast.groupby("id_zdc").size().to_dict() == dict.fromkeys(
        training_days[training_days >= 90].index, 31
    )
    assert_beats_baseline(
        forecast, "predicted", usable[~in_december], usable[in_december], 0.5
    )


def test_forecast_adapts_to_level_shift_and_ignores_target_month(spark):
    def simulate_traffic(station, day):
        return (
            1e9
            if day.month == 12
            else (400.0 if station == 1 and day.month > 9 else 100.0)
            * (day.weekday() + 1)
        )

    daily_df = make_df(
        spark,
        DAILY_TRAFFIC_SCHEMA,
        [
            (station, day, simulate_traffic(station, day))
            for station in range(1, 6)
            for day in DATES_2024
        ],
    )
    monday_forecasts = (
        forecast_month(daily_df, 2024, 12)
        .where("traffic_day = '2024-12-02'")
        .orderBy("id_zdc")
        .collect()
    )
    assert [row.predicted for row in monday_forecasts] == pytest.approx(
        [400, 100, 100, 100, 100], rel=0.02
    )


def test_imputation_beats_the_station_mean(spark, medium_dir, usable):
    is_held_out = (usable.id_zdc + usable.day.dt.dayofyear) % 10 == 0
    imputed = impute_missing_days(spark, medium_dir).toPandas()
    training_days = usable[~is_held_out].groupby("id_zdc").size()
    assert (
        imputed.groupby("id_zdc").size().to_dict()
        == (366 - training_days[training_days >= 14]).to_dict()
    )
    assert_beats_baseline(
        imputed, "estimated", usable[~is_held_out], usable[is_held_out], 0.5
    )


def test_held_out_counts_do_not_leak_into_estimates(spark, data_dir):
    def run_imputation(subdir, held_out_count):
        rows = [
            make_validation(
                station,
                (
                    held_out_count
                    if (station + day_of_year) % 10 == 0
                    else 50 + day_of_year
                ),
                day=day.isoformat(),
            )
            for station in range(1, 5)
            for day_of_year, day in enumerate(DATES_2024[:60], start=1)
            if day.weekday() < 5
        ]
        return impute_missing_days(
            spark, write_tables(data_dir / subdir, validations=rows)
        ).drop("actual")

    estimates = run_imputation("low", 1)
    assert (
        estimates.where(F.isnull("estimated") | (F.col("estimated") < 40)).count() == 0
    )
    assert_same_rows(estimates, run_imputation("high", 1_000_000))


def test_station_with_only_low_season_data_is_ranked_on_imputed_annual_total(
    spark, data_dir
):
    def simulate_traffic(level, day):
        return (
            level * (0.5 if day.month == 8 else 1) * (0.4 if day.weekday() > 4 else 1)
        )

    august = [day for day in DATES_2024 if day.month == 8]
    series = {
        1: (1000, DATES_2024),
        2: (900, DATES_2024),
        3: (800, DATES_2024),
        4: (1200, august),
        5: (9000, august[:5]),
    }
    folder = write_tables(
        data_dir,
        validations=[
            make_validation(station, simulate_traffic(level, day), day=day.isoformat())
            for station, (level, days) in series.items()
            for day in days
        ],
        stop_areas=[make_stop_area(str(station), str(station)) for station in series],
        accessibility=[rating(station, 1) for station in series],
    )
    ranking = (
        ranking_by_completed_year(spark, folder).orderBy("rank_priorite").collect()
    )
    true_totals = [
        sum(simulate_traffic(level, day) for day in DATES_2024)
        for level in (9000, 1200, 1000, 900, 800)
    ]
    assert [row.id_zdc for row in ranking] == [5, 4, 1, 2, 3]
    assert [row.total_validations for row in ranking] == pytest.approx(
        true_totals, rel=0.01
    )
    assert all(row.total_validations >= row.counted_traffic for row in ranking)


def test_clusters_are_compact_and_numbered_by_weekend_share(spark, medium_dir, usable):
    medians = usable.pivot_table(
        "traffic", "id_zdc", usable.day.dt.weekday, aggfunc="median"
    ).dropna()
    result = (
        cluster_station_profiles(spark, medium_dir).toPandas().sort_values("id_zdc")
    )
    profiles = np.stack(result.profile)
    labels = result.cluster_no.to_numpy()
    np.testing.assert_allclose(profiles, medians.div(medians.sum(axis=1), axis=0))
    centroids = np.stack(
        [profiles[labels == cluster_no].mean(axis=0) for cluster_no in (1, 2, 3, 4)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == labels).mean() >= 0.99
    assert (
        sq_distances[range(len(labels)), labels - 1].sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert (np.diff(centroids[:, 5:].sum(axis=1)) > 0).all()


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    flat = [1 / 7] * 7
    weekend = [0.1] * 5 + [0.25] * 2
    profiles = make_df(
        spark,
        "id_zdc bigint, profile array<double>",
        [(1, weekend), (2, flat), (3, flat)],
    )
    assert_same_rows(
        cluster_profiles(profiles, 4).drop("profile"), [(1, 2), (2, 1), (3, 1)]
    )


def test_predicted_scores_beat_the_median(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = (
        run_duckdb_query(sql_specs()["station_worst_areas"], folder)
        .to_pandas()
        .dropna(subset="score_pmr")
    )
    training = scores[scores.id_zdc % 5 != 0]
    held_out = scores[scores.id_zdc % 5 == 0]
    predicted = predict_unrated_levels(spark, folder).toPandas()
    scored = predicted.merge(held_out, on="id_zdc")
    assert len(scored) == len(held_out) == predicted.actual_score.count() >= 200
    assert not predicted.id_zdc.isin(training.id_zdc).any()
    assert predicted.predicted_score.between(
        training.score_pmr.min(), training.score_pmr.max()
    ).all()
    baseline_mae = (scored.score_pmr - training.score_pmr.median()).abs().mean()
    assert (
        scored.predicted_score - scored.score_pmr
    ).abs().mean() <= 0.75 * baseline_mae


def test_held_out_ratings_do_not_leak_into_predictions(spark, data_dir):
    def predict_scores(subdir, levels):
        stop_areas = [
            make_stop_area(str(station), str(station), town=f"Ville {station % 2}")
            for station in range(1, 12)
        ]
        ratings = [rating(*item) for item in levels.items()]
        folder = write_tables(
            data_dir / subdir,
            validations=[],
            stop_areas=stop_areas,
            accessibility=ratings,
        )
        return predict_unrated_levels(spark, folder).drop("actual_score")

    training = {1: 1, 2: 4, 3: 1, 4: 5}
    predictions = predict_scores("low", training | {5: 1, 10: 1})
    assert_same_rows(predictions, predict_scores("high", training | {5: 5, 10: 5}))
    assert dict(to_sorted_rows(predictions))[7] < dict(to_sorted_rows(predictions))[8]
    assert {
        score for _, score in to_sorted_rows(predict_scores("untrained", {5: 3}))
    } == {None}


def test_detects_change_points_only_for_sustained_level_shifts(spark):
    rng = random.Random(5)
    level_shifts = {
        1: (0.5, 100, 366),
        2: (2.0, 150, 240),
        3: (0.05, 200, 205),
        4: (30.0, 50, 51),
        5: (1.1, 180, 366),
    }

    def simulate_traffic(station, offset):
        factor, start, stop = level_shifts.get(station, (1, 0, 0))
        seasonality = (0.4 if DATES_2024[offset].weekday() > 4 else 1) * (
            0.6 if DATES_2024[offset].month == 8 else 1
        )
        noise = math.exp(rng.gauss(0, 0.4 if station == 6 else 0.05))
        return 1000 * seasonality * noise * (factor if start <= offset < stop else 1)

    observed_days = [
        (station, offset)
        for station in range(1, 16)
        for offset in range(366)
        if (station + offset) % 17
    ]
    daily_df = make_df(
        spark,
        DAILY_TRAFFIC_SCHEMA,
        [
            (station, DATES_2024[offset], simulate_traffic(station, offset))
            for station, offset in observed_days
        ],
    )
    change_points = (
        detect_change_points(daily_df, min_days=14, min_ratio=1.25)
        .orderBy("id_zdc", "break_day")
        .collect()
    )
    assert [row[:3] for row in change_points] == [
        (1, DATES_2024[100], "drop"),
        (2, DATES_2024[150], "rise"),
        (2, DATES_2024[240], "drop"),
    ]
    assert [row.change_pct for row in change_points] == pytest.approx(
        [-50, 100, -50], rel=0.1
    )
    total_after_drop = daily_df.where(
        (F.col("id_zdc") == 1) & (F.col("traffic_day") >= DATES_2024[100])
    ).agg(F.sum("traffic"))
    assert change_points[0].excess_traffic == pytest.approx(
        -total_after_drop.first()[0], rel=0.1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if ".models." in job.__module__]
)
def test_models_return_finite_values_on_messy_tables(spark, messy_dir, name):
    values = [
        value
        for row in JOBS[name](spark, messy_dir).collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, values))
