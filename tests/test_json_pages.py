"""JSON page parsing accepts arrays of objects of any size and rejects all other input. All pages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from stepfree.functions.json_pages import read_page
from stepfree.functions.json_values import (
    as_json,
    json_kind,
    json_text,
    json_whole_number,
    with_records,
)
from stepfree.plans.deliveries.exports import export_field_profile
from stepfree.plans.ingest.exports import ingest_accessibility, ingest_stop_areas
from tests.builders import make_df, make_page, rating, write_tables
from tests.messy import MALFORMED_BODIES
from tests.support import assert_same_rows

# Spark's parser rejects duplicate nested keys, so this field forces a page through the Python fallback parser.
DUPLICATE_KEY_FRAGMENT = ', "z": {"n": 1, "n": 2}'


def apply_to_pages(spark, func, bodies):
    pages = with_records(
        make_df(spark, "place int, body string", list(enumerate(bodies)))
    )
    return [
        result
        for _, result in sorted(pages.select("place", func(F.col("records"))).collect())
    ]


def test_only_valid_arrays_of_objects_yield_records(spark):
    extra_malformed = [
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1},]',
        '[{"a": 1}]]',
        '""',
        "7",
        '["{}"]',
        "[{}, 1, {}]",
    ]
    cases = {"[]": 0, " [{}]\n": 1, '[{"a": [1, {"b": "]"}]}, {}]': 2} | dict.fromkeys(
        MALFORMED_BODIES + extra_malformed
    )
    assert apply_to_pages(spark, F.array_size, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            json_text,
            {
                '"\\u00e9\\n"': "é\n",
                "-7": "-7",
                "1" * 25: "1" * 25,
                "2.0": None,
                "true": None,
                "[]": None,
            },
        ),
        (
            json_text,
            {
                '"first", "a": "last"': "last",
                '""': "",
                "null": None,
                "-0": "0",
                '"\\ud800"': "?",
            },
        ),
        (
            json_whole_number,
            {
                "2": 2,
                "2.0": 2,
                "1e2": 100,
                str(2**63 - 1): 2**63 - 1,
                "2.5": None,
                '"2"': None,
            },
        ),
        (
            json_whole_number,
            {"1e30": None, "1e-30": None, "true": None, "null": None, "{}": None},
        ),
        (
            json_kind,
            {
                '"1"': "string",
                "1.5": "number",
                "1": "number",
                "null": "null",
                "{}": "object",
                "[]": "array",
            },
        ),
        (
            as_json,
            {
                '"a\\"b"': '"a\\"b"',
                '[1, {"b": null}]': '[1,{"b":null}]',
                "null": "null",
                "1e999": "1e999",
            },
        ),
    ],
)
def test_json_types_are_preserved_by_both_parsers(spark, read, cases):
    bodies = [
        f'[{{"a": {value}{suffix}}}]'
        for suffix in ("", DUPLICATE_KEY_FRAGMENT)
        for value in cases
    ]
    assert (
        apply_to_pages(spark, lambda records: read(records[0]["a"]), bodies)
        == [*cases.values()] * 2
    )


def test_read_page_matches_json_loads_on_fuzzed_input():
    rng = random.Random(1)
    valid_body = (
        '[{"a": [1, -2.5e3, {"b": null}], "c": "x\\n", "d": {}}, {}, {"e": true}]'
    )
    for _ in range(20_000):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'[]{},:" 0e.\\'])
                + body[pos + rng.randint(0, 2) :]
            )
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = None
        is_page = isinstance(parsed, list) and all(
            isinstance(record, dict) for record in parsed
        )
        records = read_page(body)
        assert (records is not None) == is_page, body
        for record, expected in zip(records, parsed, strict=True) if is_page else ():
            values = {
                name: text if kind == "string" else json.loads(text)
                for name, (kind, text) in record.items()
            }
            assert values == expected


def test_pages_exceeding_spark_parser_limits_are_fully_ingested(spark, data_dir, lake):
    deep_array = "[" * 5000 + "]" * 5000
    bodies = [
        '[{"zdaid": "a", "g": {"n": 1, "n": 2}}, {"zdaid": "b"}]',
        json.dumps([{"zdaid": "c", "zdaname": "x" * 21_000_000}]),
        f'[{{"g": {deep_array}, "zdaid": "d"}}]',
        f'[{{"zdaid": {10**38}}}]',
    ]
    folder = write_tables(
        data_dir,
        json_exports=[
            make_page(i, "stop_areas", body) for i, body in enumerate(bodies)
        ],
    )
    stored = ingest_stop_areas(spark, folder, lake_dir=lake.root).select(
        "zdaid", F.length("zdaname")
    )
    assert_same_rows(
        stored,
        [("a", None), ("b", None), ("c", 21_000_000), ("d", None), (str(10**38), None)],
    )
    nested = lake.export("stop_areas").read(spark).select("other_fields.g").dropna()
    assert_same_rows(nested, [('{"n":1,"n":2}',), (deep_array,)])
    field_profile = export_field_profile(spark, folder).select(
        "field_name", "records", "json_kinds"
    )
    assert_same_rows(
        field_profile,
        [
            ("zdaid", 5, "number,string"),
            ("zdaname", 5, "string"),
            ("g", 5, "array,object"),
        ],
    )


def test_missing_snapshot_preserves_table_and_empty_snapshot_truncates_it(
    spark, data_dir, lake
):
    def ingest(subdir, *pages):
        folder = write_tables(data_dir / subdir, json_exports=pages)
        return ingest_accessibility(spark, folder, lake_dir=lake.root).count()

    assert ingest("first", make_page(1, "accessibility", [rating(1, 2)])) == 1
    assert ingest("none", make_page(2, "stop_areas", [])) == 1
    assert ingest("empty", make_page(3, "accessibility", [])) == 0
