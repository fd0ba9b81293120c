"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from stepfree.operators.sampling import sample_per_group
from stepfree.plans.quality.estimates import (
    approx_busiest_stations,
    approx_count_quantiles,
    approx_distinct_keys,
    stratified_audit_sample,
)
from stepfree.sources.tables import Tables
from tests import brute_force
from tests.builders import read_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return [
        {
            **row,
            "station": brute_force.station(row["id_zdc"]),
            "count": brute_force.number(row["nb_vald"]),
        }
        for row in read_rows(folder, "validations")
    ]


def test_quantiles_are_observed_values_within_rank_error(spark, folder, rows):
    counts_by_category = defaultdict(list)
    for row in rows:
        if row["count"] is not None:
            counts_by_category[row["categorie_titre"]].append(row["count"])
    estimates = approx_count_quantiles(spark, folder).collect()
    assert len(estimates) == 4 * len(counts_by_category)
    for category, percentile, size, estimate in estimates:
        counts = counts_by_category[category]
        min_rank = sum(count < estimate for count in counts) + 1
        max_rank = sum(count <= estimate for count in counts)
        assert size == len(counts)
        assert min_rank <= max_rank
        assert (
            min_rank - (size / 1000 + 1)
            <= size * percentile / 100
            <= max_rank + (size / 1000 + 1)
        )


def test_distinct_key_counts_are_within_five_percent(spark, folder, rows):
    keys_by_file = defaultdict(list)
    for row in rows:
        for file in (row["source_file"], None) if row["station"] is not None else ():
            keys_by_file[file].append(
                (row["station"], row["jour"], row["categorie_titre"])
            )
    estimates = approx_distinct_keys(spark, folder).collect()
    assert {row.source_file: row.row_count for row in estimates} == {
        file: len(keys) for file, keys in keys_by_file.items()
    }
    for file, _, station_count, key_count in estimates:
        assert station_count == pytest.approx(
            len({key[0] for key in keys_by_file[file]}), rel=0.05, abs=2
        )
        assert key_count == pytest.approx(len(set(keys_by_file[file])), rel=0.05, abs=2)


def test_busiest_stations(spark, folder, rows):
    traffic = Counter()
    for row in rows:
        if row["station"] is not None and (row["count"] or 0) > 0:
            traffic[row["station"]] += row["count"]
    network_total = traffic.total()
    expected = [
        (station, entries, network_total)
        for station, entries in traffic.items()
        if entries >= network_total / 1000
    ]
    assert_same_rows(approx_busiest_stations(spark, folder), expected)


def test_audit_sample_has_expected_size_and_distribution_per_file(spark, folder, rows):
    positions_by_file = defaultdict(dict)
    samples_by_file = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_ord"]):
        positions_by_file[row["source_file"]][row["row_ord"]] = len(
            positions_by_file[row["source_file"]]
        )
    for row in stratified_audit_sample(spark, folder).collect():
        samples_by_file[row.source_file].append(row)
    for file, positions in positions_by_file.items():
        sample_size = min(len(positions), 100)
        assert (
            len({row.row_ord for row in samples_by_file[file]})
            == len(samples_by_file[file])
            == sample_size
        )
        assert {row.weight for row in samples_by_file[file]} == {
            len(positions) / sample_size
        }
        assert (
            0.3
            < fmean(positions[row.row_ord] for row in samples_by_file[file])
            / len(positions)
            < 0.7
        )


@pytest.mark.usefixtures("as_if_large")
def test_sampling_is_order_independent_and_keeps_all_rows_of_small_groups(
    spark, messy_dir
):
    input_df = Tables(spark, messy_dir).validations.select("row_ord", "categorie_titre")
    reordered_df = input_df.repartition(5).sortWithinPartitions("row_ord")
    samples = [
        sample_per_group(df, "categorie_titre", "row_ord", 7)
        for df in (input_df, reordered_df)
    ]
    assert_same_rows(*samples)
    assert_same_rows(
        sample_per_group(input_df, "categorie_titre", "row_ord", 5000),
        input_df.selectExpr("*", "1D"),
    )
