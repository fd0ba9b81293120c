"""Tests for fetching URLs into the landing zone and loading them into bronze. All files and URLs are synthetic."""

import hashlib
import zipfile
from pathlib import Path

import pytest

from stepfree.errors import BadInputError
from stepfree.plans.ingest.archives import ingest_landed_archives, read_count_files
from stepfree.plans.ingest.exports import ingest_export
from stepfree.plans.ingest.landing import fetch_archives, fetch_exports
from tests.builders import (
    make_archive,
    make_stop_area,
    count_file,
    rating,
    write_tables,
)
from tests.support import assert_same_rows

FIRST, SECOND = "2024_S1_NB_FER", "2024_S2_NB_FER"


@pytest.fixture
def land(spark, data_dir, lake, publish):
    def fetch(*archives):
        urls = [
            publish(f"{index}.zip", content) for index, content in enumerate(archives)
        ]
        manifest = [
            {"annee": str(2020 + index), "reseau_ferre": {"url": url}}
            for index, url in enumerate(urls)
        ]
        fetch_archives(
            spark,
            write_tables(data_dir, archive_manifest=manifest),
            lake_dir=lake.root,
            schemes=["file"],
        )
        return urls

    return fetch


@pytest.fixture
def load(spark, lake):
    return lambda: ingest_landed_archives(
        spark, lake.landing, bronze_dir=lake.count_files
    )


def test_load_reports_all_file_versions_and_stores_the_latest(spark, lake, land, load):
    old_url, new_url = land(
        make_archive(
            (f"{FIRST}.txt", count_file((1, 5), (1, "<5"))),
            (f"{SECOND}.txt", count_file()),
        ),
        make_archive(
            (f"{FIRST}.txt", count_file((1, 7)) + b"\n01/01/2024\t1\t1\t1\tB\t2\nsoon"),
            ("notes.txt", b""),
        ),
    )
    s1_path = f"bronze/{FIRST}.parquet"
    s2_path = f"bronze/{SECOND}.parquet"
    assert_same_rows(
        load(),
        [
            (old_url, s1_path, False, 2, 1, 5.0, 2),
            (old_url, s2_path, True, 0, 0, 0.0, 0),
            (new_url, s1_path, True, 3, 1, 9.0, 1),
        ],
    )
    assert_same_rows(
        read_count_files(spark, lake.count_files).select("nb_vald").dropna(),
        [("7",), ("2",)],
    )


def test_extra_fields_fail_the_load_even_in_a_superseded_version(land, load):
    land(
        make_archive((f"{FIRST}.txt", count_file((1, "5\t")))),
        make_archive((f"{FIRST}.txt", count_file((1, 7)))),
    )
    with pytest.raises(BadInputError, match="Record 1 of .* has more fields"):
        load()


def test_truncated_archive_error_includes_file_name(lake, land, load):
    land(make_archive((f"{FIRST}.txt", count_file())))
    (archive_path,) = Path(lake.landing, "archives").iterdir()
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(BadInputError, match="0.zip - not an intact ZIP"):
        load()


def test_loads_archive_larger_than_2_gib(lake, land, load):
    land(make_archive())
    (archive_path,) = Path(lake.landing, "archives").iterdir()
    with archive_path.open("wb") as file:
        # The file is sparse, so the gap before the ZIP member uses no disk space.
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.writestr(f"{FIRST}.txt", count_file((1, 5)))
    assert_same_rows(load().select("records", "total_count"), [(1, 5.0)])


def test_export_fetch_is_idempotent_and_preserves_landed_data_on_failure(
    spark, lake, publish
):
    def fetch(area_urls, rating_urls=()):
        return fetch_exports(
            spark,
            lake.landing,
            stop_areas_urls=area_urls,
            accessibility_urls=rating_urls,
            schemes=["file"],
        )

    page_urls = [
        publish("1.json", [make_stop_area("a", "1"), make_stop_area("a", "1")]),
        publish("2.json", []),
    ]
    for _ in range(2):
        fetch_results = fetch(page_urls).orderBy("page_id").collect()
    assert [(row.page_id, row.records) for row in fetch_results] == [(1, 2), (2, 0)]
    assert (fetch_results[1].size_bytes, fetch_results[1].sha256) == (
        2,
        hashlib.sha256(b"[]").hexdigest(),
    )
    assert len(list(Path(lake.landing, "stop_areas").iterdir())) == 2

    publish("1.json", [make_stop_area("b", "2")])
    with pytest.raises(BadInputError, match="latin.json"):
        fetch(page_urls, [publish("latin.json", '[{"a": "é"}]'.encode("latin-1"))])
    with pytest.raises(Exception, match="Could not fetch .*gone"):
        fetch([*page_urls, f"{page_urls[0]}.gone"])
    fetch([], [publish("ratings.json", [rating("a", 1)])])
    stored = ingest_export(spark, lake.landing, dataset="stop_areas", landed=True)
    assert_same_rows(stored.select("record_no", "zdaid"), [(1, "a"), (2, "a")])
