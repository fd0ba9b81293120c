"""Compare archive and Parquet jobs against pure-Python reference implementations on sample and messy tables."""

import io
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stepfree.plans.deliveries.archives import (
    archive_member_inventory,
    count_file_column_types,
    manifest_link_audit,
    redelivery_changes,
)
from stepfree.plans.deliveries.period_files import period_file_schemas
from stepfree.plans.ingest.archives import ingest_archives
from stepfree.plans.ingest.period_files import union_period_files
from stepfree.plans.layers.refresh import refresh_all_layers
from stepfree.specs import sql_specs
from stepfree.streaming.archives import ingest_archives_incrementally
from tests import brute_force
from tests.builders import (
    make_archive,
    make_download,
    listing,
    read_rows,
    make_validation,
    write_tables,
)
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_ingested_records(spark, folder):
    bronze_df = ingest_archives(spark, folder)
    expected = [
        (
            name,
            record_no,
            *(record.get(column.upper()) for column in bronze_df.columns[2:]),
        )
        for name, file in brute_force.count_files(
            *brute_force.latest_manifest_downloads(folder)
        ).items()
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert expected
    assert_same_rows(bronze_df, expected)


def test_incrementally_ingested_files(spark, folder):
    expected = [
        (
            name,
            file.download_id,
            len(file.records),
            len(file.records) - len(file.counts),
            math.fsum(file.counts),
        )
        for name, file in brute_force.count_files(
            *brute_force.downloads(folder)
        ).items()
    ]
    assert_same_rows(ingest_archives_incrementally(spark, folder), expected)


def test_full_refresh_matches_gold_built_from_reference_bronze(spark, folder, data_dir):
    specs = sql_specs()
    validations = [
        make_validation(
            brute_force.station(record.get("ID_ZDC")),
            record.get("NB_VALD"),
            day=record.get("JOUR"),
            category=record.get("CATEGORIE_TITRE"),
            source_file=name,
        )
        for name, file in sorted(
            brute_force.count_files(
                *brute_force.latest_manifest_downloads(folder)
            ).items()
        )
        for record in file.records
    ]
    sort_keys = [("page_id", "ascending"), ("record_no", "ascending")]
    exports = {
        dataset: run_duckdb_query(specs[f"ingest_{dataset}"], folder)
        .sort_by(sort_keys)
        .to_pylist()
        for dataset in ("stop_areas", "accessibility")
    }
    expected = run_duckdb_query(
        specs["build_gold"], write_tables(data_dir, validations=validations, **exports)
    )
    assert expected.num_rows
    assert_same_rows(refresh_all_layers(spark, folder), expected)


def test_link_audit(spark, folder):
    url_counts = Counter(brute_force.manifest_urls(folder))
    downloads = brute_force.downloads(folder)
    expected = []
    for url in {*url_counts, *(row["url"] for row in downloads)}:
        attempts = [row for row in downloads if row["url"] == url]
        unreadable = [brute_force.members(row) is None for row in attempts]
        status = "no_link" if url is None else "ok" if url_counts[url] else "unlisted"
        latest_id = attempts[-1]["download_id"] if attempts else None
        expected.append(
            (url, url_counts[url], len(attempts), sum(unreadable), latest_id, status)
        )
    assert_same_rows(manifest_link_audit(spark, folder), expected)


def test_link_audit_flags_broken_and_unfetched_links(spark, data_dir):
    downloads = [
        make_download(2, "a.zip", make_archive()),
        make_download(1, "a.zip", make_archive()[:-1], day=1),
    ]
    write_tables(
        data_dir,
        archive_manifest=[listing("a.zip"), listing("b.zip")],
        archive_downloads=downloads,
    )
    audit = manifest_link_audit(spark, str(data_dir)).drop("url")
    assert_same_rows(audit, [(1, 2, 1, 1, "broken"), (1, 0, 0, None, "never_fetched")])


def test_member_inventory(spark, folder):
    expected = []
    for row in brute_force.downloads(folder):
        for name, content in dict(brute_force.members(row) or []).items():
            key = brute_force.source_file(name)
            member_type = (
                "count_file"
                if key
                else "near_miss" if "nb_fer" in name.lower() else "other"
            )
            if not name.endswith("/"):
                expected.append(
                    (
                        row["download_id"],
                        name,
                        len(content),
                        brute_force.encoding(content),
                        member_type,
                        key,
                    )
                )
    assert_same_rows(archive_member_inventory(spark, folder), expected)


def test_inferred_column_types(spark, folder):
    def infer_type(values):
        if values and all(
            value and re.fullmatch(r"[+-]?[0-9]{1,18}", value.strip(" "))
            for value in values
        ):
            return "bigint"
        is_numeric = all(
            value is None or brute_force.number(value) is not None for value in values
        )
        return "double" if values and is_numeric else "string"

    expected = []
    for row in brute_force.downloads(folder):
        for name, file in brute_force.count_files(row).items():
            for position, column in enumerate(file.header, start=1):
                values = [record.get(column) for record in file.records]
                stats = len(values), values.count(None), infer_type(values)
                expected.append((file.download_id, name, position, column, *stats))
    assert_same_rows(count_file_column_types(spark, folder), expected)


def test_redelivery_changes(spark, folder):
    diff_columns = [
        "JOUR",
        "CODE_STIF_RES",
        "CODE_STIF_ARRET",
        "ID_ZDC",
        "CATEGORIE_TITRE",
        "NB_VALD",
    ]
    expected, previous_versions = [], {}
    for row in brute_force.downloads(folder):
        for name, new in brute_force.count_files(row).items():
            if old := previous_versions.get(name):
                old_rows, new_rows = (
                    Counter(
                        tuple(map(record.get, diff_columns)) for record in file.records
                    )
                    for file in (old, new)
                )
                diff_counts = (
                    (new_rows - old_rows).total(),
                    (old_rows - new_rows).total(),
                    (old_rows & new_rows).total(),
                )
                total_delta = math.fsum(new.counts) - math.fsum(old.counts)
                expected.append(
                    (name, new.download_id, old.download_id, *diff_counts, total_delta)
                )
            previous_versions[name] = new
    assert expected
    assert_same_rows(redelivery_changes(spark, folder), expected)


def read_valid_objects(data_dir):
    for row in read_rows(data_dir, "bronze_objects"):
        if row["object_key"].startswith("bronze/") and row["payload"].endswith(b"PAR1"):
            yield row["object_key"], pq.read_table(io.BytesIO(row["payload"]))


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def test_union_of_period_files(spark, folder):
    def to_string(value):
        return (
            None
            if is_missing(value)
            else value if isinstance(value, str) else str(int(value))
        )

    union_df = union_period_files(spark, folder)
    converters = defaultdict(
        lambda: to_string, id_zdc=brute_force.station, nb_vald=brute_force.number
    )
    expected = [
        (
            key,
            record_no,
            *(
                converters[name](record.get(name.upper()))
                for name in union_df.columns[2:]
            ),
        )
        for key, table in read_valid_objects(folder)
        if "2024" in key
        for record_no, record in enumerate(table.to_pylist(), start=1)
    ]
    assert_same_rows(union_df, expected)


def test_period_file_schemas(spark, folder):
    type_names = {pa.string(): "string", pa.int64(): "bigint", pa.float64(): "double"}
    columns, types_by_column = [], defaultdict(set)
    for key, table in read_valid_objects(folder):
        for position, field in enumerate(table.schema, start=1):
            data_type = type_names.get(
                getattr(field.type, "value_type", field.type), "other"
            )
            types_by_column[field.name].add(data_type)
            missing_count = sum(map(is_missing, table[field.name].to_pylist()))
            columns.append(
                (key, position, field.name, data_type, table.num_rows, missing_count)
            )
    assert_same_rows(
        period_file_schemas(spark, folder),
        [(*column, len(types_by_column[column[2]]) > 1) for column in columns],
    )
