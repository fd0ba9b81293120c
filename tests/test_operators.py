"""Tests comparing the generic operators with brute-force results, on data spread across many partitions."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepfree.operators import joins
from stepfree.operators.components import connected_components
from stepfree.operators.coverage import greedy_cover
from stepfree.operators.dedup import first_per_key, last_per_key, nulls_last
from stepfree.operators.fronts import pareto_fronts
from stepfree.operators.fuzzy import find_candidate_pairs, find_closest_matches
from stepfree.operators.grid import (
    find_pairs_within_radius,
    floor_divide,
    with_spatial_component,
)
from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import number_rows, number_rows_within, running_total
from stepfree.operators.pyramid import find_nearest_higher_grade, sum_within_radius
from stepfree.operators.quantiles import cumulative_frequencies, quartiles, with_fences
from stepfree.session import overridden
from tests import brute_force
from tests.builders import make_df
from tests.support import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

POINTS_SCHEMA = "id bigint, x_m bigint, y_m bigint, grade bigint, weight double"


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def points(draw):
    """Generate skewed points: a third in one dense cluster, some with duplicate coordinates, and a few outliers."""
    spreads = [12] * 200 + [400] * 100 + [9000] * 300 + [3_000_000] * 4
    return [
        (
            key,
            *draw.choices(range(-spread, spread + 1), k=2),
            draw.randint(1, 4),
            draw.randint(-9, 20) / 2,
        )
        for key, spread in zip(
            draw.sample(range(-50, 5000), len(spreads)), spreads, strict=True
        )
    ]


def apart(left, right):
    return (left[1] - right[1]) ** 2 + (left[2] - right[2]) ** 2


def collect_components(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return {frozenset(component) for component in components.values()}


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_deduplication_keeps_first_row_even_if_value_is_null(spark):
    df = make_df(
        spark,
        "key string, place int, value double",
        [(None, 2, 5.0), (None, 1, None), ("a", 3, 1.0)],
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["place"], ["value"]), [(None, None), ("a", 1.0)]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["place"], ["value"]), [(None, 5.0), ("a", 1.0)]
    )
    assert_same_rows(
        first_per_key(df, ["key"], nulls_last("value"), ["place"]),
        [(None, 2), ("a", 3)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, draw):
    rows = [
        (draw.choice(["hot", "hot", "b", None]), key)
        for key in draw.sample(range(9999), 500)
    ]
    df = make_df(spark, "team string, key int", rows)
    ordered = sorted(rows, key=lambda row: -row[1])
    assert_same_rows(
        number_rows(df, [F.desc("key")], "n"),
        [(*row, n) for n, row in enumerate(ordered, start=1)],
    )
    expected = [
        (
            team,
            key,
            sum(
                other_team == team and other_key <= key
                for other_team, other_key in rows
            ),
        )
        for team, key in rows
    ]
    assert_same_rows(number_rows_within(df, ["team"], ["key"], "n"), expected)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_accumulate_across_partitions(spark, draw, within):
    rows = [
        (draw.choice(["hot"] * 5 + ["a", "z", None]), key, draw.randint(-5, 9) / 2)
        for key in range(300)
    ]
    df = make_df(spark, "team string, key int, value double", rows)
    expected = []
    for team, key, value in rows:
        group = [row for row in rows if not within or row[0] == team]
        expected.append(
            (
                team,
                key,
                value,
                sum(row[2] for row in group if row[1] <= key),
                sum(row[2] for row in group),
            )
        )
    assert_same_rows(
        running_total(
            df, "value", ["key"], running="so_far", overall="all", within=within
        ),
        expected,
    )


def test_quartiles_interpolate_like_numpy(spark, draw):
    groups = {
        "hot": [draw.random() for _ in range(700)],
        "ties": [1.0] * 9 + [4.0],
        "one": [3.0],
    }
    groups[None] = [1.0, 2.0, 3.0, 10.0]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    actual = quartiles(
        cumulative_frequencies(
            make_df(spark, "name string, x double", rows), "x", ["name"]
        ),
        ["name"],
    )
    expected = [
        (name, *np.percentile(values, [25, 50, 75]).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(actual.select("name", "q1", "q2", "q3"), expected)


def test_outlier_fences_match_when_groups_exceed_window_limit(spark, draw):
    names = ["hot"] * 200 + [None] * 60 + ["small"] * 9
    rows = [(name, draw.choice([None, draw.random(), 3.0])) for name in names] + [
        ("uncounted", None)
    ] * 30
    df = make_df(spark, "name string, x double", rows)
    assert_same_rows(
        with_fences(df, "x", ["name"], window_rows=20), with_fences(df, "x", ["name"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(spark, draw, how):
    facts = make_df(
        spark,
        "key int, id int",
        [(draw.choice([1, 1, 1, 2, 3, 4, None]), i) for i in range(400)],
    )
    lookup = make_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (9, "d"), (None, "e")],
    )
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    ("hot_side", "broadcast_keys"), [("left", 10), ("right", 10), ("left", 0)]
)
def test_salting_spreads_a_hot_key_over_tasks(
    spark, monkeypatch, hot_side, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    sides = spark.range(4000).withColumn(
        "key", (F.col("id") < 10).cast("int")
    ), make_df(spark, "key int", [(0,), (1,)])
    joined = lookup_join(*(sides if hot_side == "left" else sides[::-1]), ["key"])
    with overridden(spark, {"spark.sql.shuffle.partitions": 8}):
        rows_per_task = [
            row_count
            for _, row_count in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) < 1000


def test_connected_components_on_long_path_star_and_small_graphs(spark, draw):
    edges = [
        *pairwise(draw.sample(range(1000), 1000)),
        *((-1, leaf) for leaf in range(2000, 2500)),
    ]
    edges += [tuple(draw.sample(range(3000, 3400), 2)) for _ in range(150)] + [
        (2**63 - 1, -(2**63))
    ] * 2
    actual = connected_components(
        make_df(spark, "src bigint, dst bigint", [*edges, (5000, 5000)])
    )
    assert collect_components(to_sorted_rows(actual)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_fuzzy_matching_matches_all_pairs_levenshtein(spark, draw):
    def mutate(text, num_edits):
        for _ in range(num_edits):
            pos = draw.randint(0, len(text))
            text = (
                text[:pos]
                + draw.choice(["", "A", "B"])
                + text[pos + draw.randint(0, 1) :]
            )
        return text

    references = {
        "".join(draw.choices("AB", k=length))
        for length in [*range(1, 25), 60, 2000]
        for _ in range(5)
    }
    references |= {
        mutate(base_text, 2)
        for base_text in ("ABBAB" * 3, "AABAB" * 14)
        for _ in range(60)
    }
    references |= {"BAA" * 22 + "".join(draw.choices("AB", k=6)) for _ in range(30)}
    queries = {
        mutate(text, num_edits) for text in sorted(references) for num_edits in range(4)
    }
    left = make_df(spark, "label string", [(text,) for text in queries])
    right = make_df(
        spark,
        "place bigint, known string",
        list(enumerate(draw.sample(sorted(references), len(references)))),
    )
    similar_length_pairs = [
        pair
        for pair in product(queries, references)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    ]
    pairs = make_df(spark, "label string, known string", similar_length_pairs).join(
        right, "known"
    )
    matches = pairs.withColumn("edits", F.levenshtein("label", "known", 2)).filter(
        "edits >= 0"
    )
    expected = first_per_key(
        matches, ["label"], ["edits", "place"], ["place", "known", "edits"]
    )
    assert_same_rows(
        find_closest_matches(left, "label", right, "known", "place"), expected
    )


def test_candidate_count_grows_linearly_for_names_with_common_prefix(spark, draw):
    def make_names_df(size):
        texts = {
            "GAREDESAINTMARTIN" + "".join(draw.choices("ABCDEFGH", k=4))
            for _ in range(size)
        }
        return make_df(spark, "id bigint, text string", list(enumerate(sorted(texts))))

    with overridden(spark, {joins.BROADCAST_BYTES_SETTING: joins.BROADCAST_BYTES}):
        small_count, large_count = (
            find_candidate_pairs(make_names_df(size // 10), make_names_df(size)).count()
            for size in (500, 2000)
        )
    assert large_count < 6 * small_count


@pytest.mark.parametrize(
    "grades", [[-3, 1, 1, 1, 2, 50], range(70)], ids=["few grades", "many grades"]
)
def test_pareto_fronts_match_brute_force(spark, draw, grades):
    rows = [
        (key, draw.choice(grades), float(draw.randint(-5, 60))) for key in range(250)
    ]
    df = make_df(spark, "id int, grade bigint, measure double", rows)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert_same_rows(
            pareto_fronts(df, "grade", "measure", "front"),
            brute_force.compute_pareto_fronts(rows),
        )


def test_floor_division_is_exact_for_any_bigint(spark):
    numbers = [0, 1, -1, 1999, 2000, -2000, -2001, 2**63 - 1, -(2**63)]
    actual = make_df(spark, "n bigint", [(n,) for n in numbers]).select(
        "n", floor_divide(F.col("n"), 2000)
    )
    assert_same_rows(actual, [(n, n // 2000) for n in numbers])


def test_pairs_within_radius_match_brute_force(spark, points):
    pairs = find_pairs_within_radius(
        make_df(spark, POINTS_SCHEMA, points), "id", 50, alike=["grade"]
    )
    expected = [
        (left[0], right[0], math.sqrt(apart(left, right)))
        for left, right in combinations(sorted(points), 2)
        if left[3] == right[3] and apart(left, right) <= 50**2
    ]
    assert_same_rows(
        pairs.select("id", F.col("other.id").alias("other"), "distance_m"), expected
    )


@pytest.mark.parametrize("radius", [2, 1000])
def test_spatial_components_match_brute_force(spark, points, radius):
    actual = with_spatial_component(
        make_df(spark, POINTS_SCHEMA, points), "id", radius
    ).select("id", "component")
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if apart(left, right) <= radius**2
    ]
    assert collect_components(to_sorted_rows(actual)) == find_connected_components(
        [point[0] for point in points], edges
    )


@pytest.mark.parametrize("radius", [5, 1500])
def test_sum_within_radius_matches_brute_force(spark, points, radius):
    sites = list({point[1:3]: point for point in points}.values())
    expected = [
        (
            *site[1:3],
            sum(other[4] for other in sites if apart(site, other) <= radius**2),
        )
        for site in sites
    ]
    assert_same_rows(
        sum_within_radius(make_df(spark, POINTS_SCHEMA, sites), radius, ["weight"]),
        expected,
    )


def test_finds_nearest_higher_grade_at_any_distance(spark, points):
    points = [*points, (9999, 40_000_000, -7, 5, 0.0)]
    expected = []
    for point in points:
        candidates = [
            (math.sqrt(apart(point, other)), other[0], other[3])
            for other in points
            if other[3] > point[3]
        ]
        expected.append((point[0], *min(candidates, default=(None, None, None))))
    actual = find_nearest_higher_grade(
        make_df(spark, POINTS_SCHEMA, points), "id", "grade"
    )
    assert_same_rows(
        actual.select("id", "distance_m", "nearest_key", "nearest_grade"), expected
    )


@pytest.mark.parametrize(("shortlist", "picks"), [(256, 20), (2, 3)])
def test_greedy_cover_matches_brute_force_for_any_shortlist_size(
    spark, points, shortlist, picks
):
    expected = brute_force.greedy_plan(
        [(key, x, y, weight) for key, x, y, _, weight in points], 1500, picks
    )
    assert_same_rows(
        greedy_cover(
            make_df(spark, POINTS_SCHEMA, points),
            "id",
            "weight",
            1500,
            picks,
            shortlist,
        ),
        expected,
    )


def test_greedy_cover_can_select_covered_point_and_stops_without_marginal_gain(spark):
    collinear_points = [
        (1, 0, 0, 1, 9.0),
        (2, 10, 0, 1, 9.0),
        (3, 20, 0, 1, 1.0),
        (4, 30, 0, 1, 2.0),
        (5, 40, 0, 1, -8.0),
    ]
    plan = greedy_cover(
        make_df(spark, POINTS_SCHEMA, collinear_points), "id", "weight", 10, picks=5
    )
    assert_same_rows(plan, [(1, 2, 3, 19.0, 19.0), (2, 3, 1, 2.0, 21.0)])
