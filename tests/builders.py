"""Builders for small test input tables. All rows, names and addresses are synthetic."""

import io
import json
import uuid
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepfree.sources.tables import SCHEMAS

START = datetime(2025, 3, 30, 2, 30)
HEADER = "JOUR\tCODE_STIF_RES\tCODE_STIF_ARRET\tID_ZDC\tCATEGORIE_TITRE\tNB_VALD"


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Rows without a ``row_ord`` are numbered in input order."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        numbered_rows = [
            {"row_ord": row_ord, **row} for row_ord, row in enumerate(rows, start=1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        # Reverse the rows to catch jobs that rely on physical row order.
        pq.write_table(
            pa.Table.from_pylist(numbered_rows[::-1], schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_validation(
    station, count, day="2024-01-01", stop="11", category="A", **columns
) -> dict:
    return {
        "source_file": "bronze/2024_S1_NB_FER.parquet",
        "loaded_at": START,
        "jour": day,
        "code_stif_res": "110",
        "code_stif_arret": stop,
        "id_zdc": station,
        "categorie_titre": category,
        "nb_vald": None if count is None else str(count),
        **columns,
    }


def make_stop_area(
    zdaid, station, name="Gare", town="Ville", kind="railStation", **columns
) -> dict:
    return {
        "zdaid": zdaid,
        "zdcid": station,
        "zdaname": name,
        "zdatown": town,
        "zdatype": kind,
        **columns,
    }


def rating(zdaid, level) -> dict:
    return {
        "stop_point_id": f"stop_point:X:place:{zdaid}",
        "accessibility_level_id": level,
        "accessibility_level_name": f"level {level}",
    }


def listing(name: str) -> dict:
    return {
        "annee": "2024",
        "reseau_ferre": {"url": f"https://data.example/{name}", "filename": name},
    }


def make_download(
    download_id: int,
    name: str,
    payload: bytes | None,
    day: int = 0,
    status: int | None = 200,
) -> dict:
    return {
        "download_id": download_id,
        "url": f"https://data.example/{name}",
        "fetched_at": START + timedelta(days=day),
        "http_status": status,
        "payload": payload,
    }


def make_page(
    page_id: int, dataset: str, body: list | str | None, day: int = 0
) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "dataset": dataset,
        "fetched_at": START + timedelta(days=day),
        "body": text,
    }


def count_file(*counts: tuple) -> bytes:
    """Build a count file with one record per ``(station, count)`` pair, on consecutive days."""
    records = [
        f"2024-01-{day:02}\t110\t11\t{station}\tA\t{count}"
        for day, (station, count) in enumerate(counts, 1)
    ]
    return "\n".join([HEADER, *records]).encode()


def make_archive(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def parquet_bytes(**columns: list | pa.Array) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=2)
    return buffer.getvalue()


def small_network() -> dict[str, list[dict]]:
    """Build input tables for nine stations, each of which exercises one ranking rule."""
    levels = {101: 3, 102: 1, 201: 1, 202: 1, 301: 2, 501: 1, 601: 1, 701: 4, 999: 2}
    return {
        "validations": [
            make_validation(1, 100),
            make_validation(1, 40, stop="12"),
            make_validation(1, 10, day="2024-01-02"),
            make_validation(2, 120, stop="21"),
            make_validation(2, "<5", stop="21", category="B"),
            make_validation(3, "<5", stop="31"),
            make_validation(None, 7, stop="99"),
            make_validation(9, 30, day="2024-07-01", stop="91"),
            make_validation(4, 500, day="2024-07-01", stop="41"),
            make_validation(5, 60, day="2024-07-01", stop="51"),
            make_validation(6, 120, day="2024-10-01", stop="61"),
            make_validation(7, 900, day="2024-10-01", stop="71"),
            make_validation(7, 900, day="2024-10-01", stop="71"),
        ],
        "stop_areas": [
            make_stop_area("101", "1", "Alpha Nord", "Ville A"),
            make_stop_area("102", "1", "Alpha Sud", "Ville A"),
            make_stop_area("201", "2", "Beta Ouest", "Ville B"),
            make_stop_area("202", "2", "Beta Est", "Ville B"),
            make_stop_area("301", "3", "Gamma", "Ville C", "liftStation"),
            make_stop_area("401", "4", "Delta", "Ville D", "metroStation"),
            make_stop_area("501", "5", "Delta", "Ville D", "bus"),
            make_stop_area("601", "6", "Zêta", "Ville E"),
            make_stop_area("701", "7", "Eta", "Ville F"),
            make_stop_area("801", "8", "Theta", "Ville G", None),
        ],
        "accessibility": [rating(zdaid, level) for zdaid, level in levels.items()],
    }
