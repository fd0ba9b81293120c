"""Tests for ingestion output, rerun behavior and failure handling. All files and URLs are synthetic."""

import hashlib
import io
import urllib.request
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from stepfree.errors import BadInputError
from stepfree.plans.ingest.archives import ingest_archives, read_count_files
from stepfree.plans.ingest.exports import ingest_stop_areas
from stepfree.plans.ingest.landing import fetch_archives, fetch_deliveries
from stepfree.plans.ingest.period_files import scan_period_folder, union_period_files
from stepfree.plans.ingest.rating_history import rating_history
from stepfree.plans.layers.bronze import build_bronze_tables
from stepfree.plans.layers.gold import build_gold
from stepfree.plans.priority import priority_ranking
from stepfree.plans.ranking.updates import ranking_by_year
from stepfree.sources.archives import inspect_archives
from stepfree.sources.count_files import get_file_versions
from stepfree.sources.delimited import read_blocks, split_records
from stepfree.sources.fetch import WEB_SCHEMES, read_chunks
from stepfree.sources.tables import Tables
from tests.builders import (
    START,
    make_archive,
    make_stop_area,
    count_file,
    make_download,
    listing,
    make_page,
    parquet_bytes,
    rating,
    write_tables,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

FIRST = "2024_S1_NB_FER.txt"
SECOND = "2023_S2_NB_FER.txt"


@pytest.fixture
def ingest(spark, data_dir, lake):
    def run_ingestion(*downloads):
        write_tables(
            data_dir,
            archive_manifest=[listing("a.zip")],
            archive_downloads=list(downloads),
        )
        return ingest_archives(spark, str(data_dir), lake_dir=lake.root)

    return run_ingestion


def test_count_file_is_written_as_one_snappy_file_preserving_columns_and_order(
    spark, ingest, lake
):
    text = "NB_VALD\tREMARQUE\tNB_VALD\n" + "".join(
        f"{count}\tvu\t0\n" for count in range(50, 0, -1)
    )
    ingest(
        make_download(
            1,
            "a.zip",
            make_archive((FIRST, text.encode()), (SECOND, count_file((1, 5)))),
        )
    )
    (output_file,) = Path(lake.count_files, "years=2024").glob("*/*.parquet")
    header, *records = pq.ParquetFile(output_file).read().to_pylist()
    assert pq.read_metadata(output_file).row_group(0).column(0).compression == "SNAPPY"
    assert header["header"] == ["NB_VALD", "REMARQUE", "NB_VALD"]
    assert [int(record["nb_vald"]) for record in records] == list(range(50, 0, -1))
    assert dict(records[0]["other_fields"]) == {"REMARQUE": "vu", "NB_VALD#3": "0"}
    single_year_df = read_count_files(spark, lake.count_files, 2024)
    assert (
        "Contains(years" in physical_plan(single_year_df).split("PartitionFilters")[1]
    )


def test_rerun_overwrites_only_redelivered_files_even_if_header_only(ingest):
    ingest(
        make_download(
            1,
            "a.zip",
            make_archive(
                (FIRST, count_file((1, 5), (1, 6))), (SECOND, count_file((2, 7)))
            ),
        )
    )
    bronze_df = ingest(
        make_download(2, "a.zip", make_archive((FIRST, count_file())), day=1)
    )
    assert_same_rows(
        bronze_df.select("source_file", "nb_vald"),
        [("bronze/2023_S2_NB_FER.parquet", "7")],
    )


@pytest.mark.parametrize(
    ("downloads", "reason"),
    [
        ([], "never fetched"),
        (
            [
                make_download(1, "a.zip", make_archive()),
                make_download(2, "a.zip", make_archive(), status=503),
            ],
            "HTTP status 503",
        ),
        (
            [make_download(1, "a.zip", make_archive((FIRST, count_file()))[:-9])],
            "not an intact ZIP",
        ),
    ],
)
def test_unreadable_archive_error_includes_name_and_reason(ingest, downloads, reason):
    with pytest.raises(BadInputError, match=f"a.zip - {reason}"):
        ingest(*downloads)


def test_extra_fields_fail_load_and_leave_bronze_unchanged(spark, ingest, lake):
    ingest(make_download(1, "a.zip", make_archive((FIRST, count_file((1, 5))))))
    with pytest.raises(
        Exception, match="Record 2 of bronze/2024_S1_NB_FER.parquet has more fields"
    ):
        ingest(
            make_download(
                2, "a.zip", make_archive((FIRST, count_file((1, 8), (1, "9\t")))), day=1
            )
        )
    assert_same_rows(
        read_count_files(spark, lake.count_files).select("nb_vald").dropna(), [("5",)]
    )


@pytest.mark.parametrize("block_chars", [1, 7, 1000])
def test_record_parsing_is_independent_of_block_boundaries(
    spark, data_dir, block_chars
):
    text = '\r\n"A"\tB\r\n"x\r\n\n""y"""\t"\t"\n\n5" wide\ta\rb\n""\n"closed" late\té\n"never\tclosed\n'
    downloads = [
        make_download(1, "a.zip", make_archive((FIRST, text.encode("utf-16"))))
    ]
    downloads_df = Tables(
        spark, write_tables(data_dir, archive_downloads=downloads)
    ).archive_downloads
    blocks = read_blocks(
        downloads_df, get_file_versions(inspect_archives(downloads_df)), block_chars
    )
    expected = [
        ["A", "B"],
        ['x\r\n\n"y"', "\t"],
        ['5" wide', "a\rb"],
        [""],
        ["closed late", "é"],
        ["never\tclosed\n"],
    ]
    assert_same_rows(
        split_records(blocks).select("record_no", "fields"), enumerate(expected)
    )


def test_long_field_with_escaped_quotes_is_not_truncated(ingest):
    content = 'LIBELLE_ARRET\tNB_VALD\n"' + 'a""\t' * 200_000 + '"\t5'
    bronze_df = ingest(
        make_download(1, "a.zip", make_archive((FIRST, content.encode())))
    )
    assert_same_rows(
        bronze_df.select("libelle_arret", "nb_vald"), [('a"\t' * 200_000, "5")]
    )


def test_encoding_detection_uses_entire_file(ingest):
    content = "LIBELLE_ARRET\né\n".encode() + b"x" * 3_000_000 + b"\n\xe9"
    bronze_df = ingest(make_download(1, "a.zip", make_archive((FIRST, content))))
    assert_same_rows(
        bronze_df.filter("record_no <> 2").select("libelle_arret"), [("Ã©",), ("é",)]
    )


def test_bom_is_stripped_from_non_unicode_file(ingest):
    bronze_df = ingest(
        make_download(
            1,
            "a.zip",
            make_archive((FIRST, b"\xef\xbb\xbfJOUR\tLIBELLE_ARRET\n2024-01-01\t\xe9")),
        )
    )
    assert_same_rows(bronze_df.select("jour", "libelle_arret"), [("2024-01-01", "é")])


def test_extra_fields_in_superseded_version_fail_load(spark, data_dir):
    counts = {"a.zip": "5\t", "b.zip": 6}
    downloads = [
        make_download(index, name, make_archive((FIRST, count_file((1, counts[name])))))
        for index, name in enumerate(counts)
    ]
    with pytest.raises(BadInputError, match="more fields"):
        ingest_archives(
            spark,
            write_tables(
                data_dir,
                archive_manifest=map(listing, counts),
                archive_downloads=downloads,
            ),
        )


def test_bronze_tables_partition_history_by_year_and_support_rebuilds(
    spark, data_dir, tmp_path
):
    tables_dir = str(tmp_path / "built")

    def build_bronze(name, *members):
        deliveries_dir = write_tables(
            data_dir / name,
            archive_manifest=[listing("a.zip")],
            archive_downloads=[make_download(1, "a.zip", make_archive(*members))],
            json_exports=[
                make_page(1, "stop_areas", [make_stop_area("a", "1")]),
                make_page(2, "accessibility", [rating("a", 1)]),
            ],
        )
        build_bronze_tables(spark, deliveries_dir, tables_dir=tables_dir)

    legacy_member = "2016_NB_FER.txt", count_file((1, 3)).replace(
        b"ID_ZDC", b"ID_REFA_LDA"
    )
    build_bronze("first", legacy_member, (SECOND, count_file((1, 4))))
    build_bronze(
        "second",
        legacy_member,
        (FIRST, b"JOUR\tID_ZDC\tID_REFA_LDA\tNB_VALD\nx\t1\t2\t5\ny\t\t1\t99"),
    )
    totals = ranking_by_year(spark, tables_dir).select("data_year", "total_validations")
    assert_same_rows(totals, [(2016, 3.0), (2024, 5.0)])

    for file in Path(tables_dir, "validations.parquet", "years=2016").glob("*.parquet"):
        file.write_bytes(b"never opened")
    assert_same_rows(
        build_gold(spark, tables_dir).select("id_zdc", "total_validations"), [(1, 5.0)]
    )


def test_stored_export_keeps_all_fields_and_is_unchanged_by_malformed_snapshot(
    spark, data_dir, lake
):
    record = {"zdaid": 7, "x_m": "far", "zdaname": None, "equipement": {"lift": True}}
    write_tables(
        data_dir,
        json_exports=[
            make_page(1, "stop_areas", "<html>"),
            make_page(2, "stop_areas", [record], day=1),
        ],
    )
    ingest_stop_areas(spark, str(data_dir), lake_dir=lake.root)
    write_tables(
        data_dir,
        json_exports=[
            make_page(3, "stop_areas", [{}], day=2),
            make_page(4, "stop_areas", "[{", day=2),
        ],
    )
    with pytest.raises(BadInputError, match="stop_areas.*: 4$"):
        ingest_stop_areas(spark, str(data_dir), lake_dir=lake.root)
    (stored_row,) = lake.export("stop_areas").read(spark).collect()
    assert (stored_row.zdaid, stored_row.x_m) == ("7", None)
    assert stored_row.other_fields == {"x_m": '"far"', "equipement": '{"lift":true}'}


def test_rating_history_merge_is_order_independent_and_idempotent(
    spark, data_dir, lake
):
    levels_by_day = {
        0: {1: 1, 2: 1, 3: None},
        1: {1: 1, 3: None},
        2: {1: 1, 2: 1},
        3: {1: 4, 2: 1},
    }

    def merge_snapshots(input_dir, *days):
        pages = [
            make_page(
                day,
                "accessibility",
                [rating(*item) for item in levels_by_day[day].items()],
                day,
            )
            for day in days
        ]
        return to_sorted_rows(
            rating_history(
                spark, write_tables(input_dir, json_exports=pages), lake_dir=lake.root
            )
        )

    timestamps = [START + timedelta(days=day) for day in range(4)]
    assert ("2", timestamps[0], None, 1) in merge_snapshots(data_dir, 0, 2)
    merge_snapshots(data_dir, 3)
    with pytest.raises(BadInputError, match="late snapshot"):
        merge_snapshots(data_dir / "alone", 1)
    history = merge_snapshots(data_dir, 1)
    periods = [
        ("1", 0, 3, 1),
        ("1", 3, None, 4),
        ("2", 0, 1, 1),
        ("2", 2, None, 1),
        ("3", 0, 2, None),
    ]
    assert history == to_sorted_rows(
        (area_id, timestamps[start], end and timestamps[end], level)
        for area_id, start, end, level in periods
    )
    assert merge_snapshots(data_dir, 3) == history


def test_rating_history_merges_late_pages_of_existing_snapshot(spark, data_dir, lake):
    for page_id, level in [(1, 3), (2, 1)]:
        input_dir = write_tables(
            data_dir,
            json_exports=[make_page(page_id, "accessibility", [rating(1, level)])],
        )
        assert_same_rows(
            rating_history(spark, input_dir, lake_dir=lake.root),
            [("1", START, None, level)],
        )


def test_invalid_parquet_error_includes_object_key(spark, data_dir):
    write_tables(
        data_dir,
        bronze_objects=[{"object_key": "bronze/2024.parquet", "payload": b"PAR1"}],
    )
    with pytest.raises(
        PythonException, match="bronze/2024.parquet is not a valid Parquet file"
    ):
        union_period_files(spark, str(data_dir)).collect()


def test_period_files_on_disk_are_filtered_by_relative_path(spark, tmp_path):
    root = tmp_path / "store 2024"
    contents = {
        "bronze/a+b 2024%/S1.parquet": parquet_bytes(NB_VALD=[5]),
        "bronze/2024_[T3].parquet": parquet_bytes(NB_VALD=["<5"]),
        "bronze/2023.parquet": b"never opened",
    }
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    union_df = scan_period_folder(spark, str(root)).select("object_key", "nb_vald")
    assert_same_rows(
        union_df,
        [("bronze/a+b 2024%/S1.parquet", 5.0), ("bronze/2024_[T3].parquet", None)],
    )
    assert not any(
        node in physical_plan(union_df) for node in ("Python", "Arrow", "binaryFile")
    )


def test_refetch_overwrites_existing_archive(spark, data_dir, lake, publish):
    url = publish("a.zip", b"old")
    write_tables(
        data_dir,
        archive_manifest=[{"reseau_ferre": {"url": url}}] * 2
        + [{"reseau_ferre": None}],
    )
    fetch_archives(spark, str(data_dir), lake_dir=lake.root, schemes=["file"])
    publish("a.zip", b"newer")
    fetch_results = fetch_archives(
        spark, str(data_dir), lake_dir=lake.root, schemes=["file"]
    )
    assert_same_rows(fetch_results, [(url, 5, hashlib.sha256(b"newer").hexdigest())])
    assert [file.read_bytes() for file in Path(lake.landing, "archives").iterdir()] == [
        b"newer"
    ]


@pytest.mark.parametrize(
    ("schemes", "reason"),
    [(["file"], "No such file"), (WEB_SCHEMES, "only http, https")],
)
def test_fetch_error_includes_broken_or_disallowed_url(
    spark, data_dir, lake, schemes, reason
):
    write_tables(
        data_dir,
        archive_manifest=[{"reseau_ferre": {"url": (data_dir / "gone.zip").as_uri()}}],
    )
    with pytest.raises(Exception, match=f"Could not fetch .*gone.zip: .*{reason}"):
        fetch_archives(spark, str(data_dir), lake_dir=lake.root, schemes=schemes)
    assert list(Path(lake.landing, "archives").iterdir()) == []


def test_truncated_http_response_raises_error(monkeypatch):
    class FakeResponse(io.BytesIO):
        length = 0

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda *_, **__: FakeResponse(b"abc")
    )
    assert b"".join(read_chunks("https://data.example/a.zip", WEB_SCHEMES)) == b"abc"
    FakeResponse.length = 4
    with pytest.raises(OSError, match="4 bytes early"):
        list(read_chunks("https://data.example/a.zip", WEB_SCHEMES))


def test_end_to_end_from_source_urls_to_ranking(spark, data_dir, publish):
    archive_urls = [
        publish("z.zip", make_archive((FIRST, count_file((1, 5), (2, 6))))),
        publish(
            "erratum.zip",
            make_archive((FIRST, count_file((1, 50), (2, 6), ("n.c.", 1)))),
        ),
    ]
    manifest = [{"reseau_ferre": {"url": url}} for url in archive_urls] + [
        {"reseau_ferre": None},
        {"reseau_ferre": {}},
    ]
    for level in (3, 1):
        fetch_deliveries(
            spark,
            str(data_dir),
            manifest_url=publish("manifest.json", manifest),
            stop_areas_urls=[
                publish("1.json", [make_stop_area("a", "1")]),
                publish("2.json", [make_stop_area("b", "2")]),
            ],
            accessibility_urls=[
                publish("ratings.json", [rating("a", 2), rating("b", level)])
            ],
            schemes=["file"],
        )
    validations = build_bronze_tables(spark, str(data_dir), tables_dir=str(data_dir))
    assert [row.id_zdc for row in validations.orderBy("row_ord").collect()] == [
        1.0,
        2.0,
        float("inf"),
    ]
    ranking = priority_ranking(spark, str(data_dir)).select(
        "rank_priorite", "id_zdc", "score_pmr", "total_validations"
    )
    assert_same_rows(ranking, [(1, 2, 1, 6.0), (2, 1, 2, 50.0)])
