"""Tests for the parsing cost of ingesting an export snapshot."""

from unittest.mock import Mock

import pytest

from stepfree.errors import BadInputError
from stepfree.plans.ingest.exports import ingest_accessibility
from stepfree.sources import exports
from tests.builders import make_page, rating, write_tables


def test_parses_valid_pages_once_and_reports_all_malformed_pages(
    spark, data_dir, lake, monkeypatch
):
    monkeypatch.setattr(
        exports, "with_records", parse_spy := Mock(wraps=exports.with_records)
    )
    input_dir = write_tables(
        data_dir,
        json_exports=[make_page(1, "accessibility", [rating(1, 2), rating(2, 3)])],
    )
    assert ingest_accessibility(spark, input_dir, lake_dir=lake.root).count() == 2
    assert parse_spy.call_count == 1

    write_tables(
        data_dir,
        json_exports=[
            make_page(2, "accessibility", None),
            make_page(3, "accessibility", "[{"),
        ],
    )
    with pytest.raises(BadInputError, match="accessibility.*: 2; 3$"):
        ingest_accessibility(spark, input_dir, lake_dir=lake.root)
    assert lake.export("accessibility").read(spark).count() == 2
