"""Tests for the shuffle cost of maintaining weekly traffic aggregates."""

import re

from stepfree.storage import keyed
from stepfree.streaming.traffic import stream_weekly_traffic
from tests.builders import make_validation, write_tables
from tests.support import assert_same_rows, physical_plan


def test_validation_batch_is_shuffled_once(spark, data_dir, lake, monkeypatch):
    plans = []

    def capture_plans(func):
        def wrapper(df, *args, **kwargs):
            plans.append(physical_plan(df))
            return func(df, *args, **kwargs)

        return wrapper

    for func_name in ("measured", "replace_slice"):
        monkeypatch.setattr(keyed, func_name, capture_plans(getattr(keyed, func_name)))
    rows = [
        make_validation(1, 5),
        make_validation(1, 7),
        make_validation(1, 2, day="2024-01-02"),
    ]
    weekly_df = stream_weekly_traffic(
        spark, write_tables(data_dir, validations=rows), lake_dir=lake.root
    )
    assert_same_rows(weekly_df.drop("week_start"), [(1, 9.0, 2)])
    assert (
        len(
            re.findall(
                r"Arguments: \w+partitioning\(.*categorie_titre", "\n".join(plans)
            )
        )
        == 1
    )
