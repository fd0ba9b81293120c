"""Pure-Python reference implementations of logic that SQL cannot express, used to verify the Spark jobs."""

import csv
import io
import math
import re
import zipfile
from dataclasses import dataclass

from tests.builders import read_rows

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
NULL_TOKENS = {"", "NA", "N/A", "NULL", "NaN", "None"}


@dataclass
class CountFile:
    download_id: int
    header: list[str]
    records: list[dict]

    @property
    def counts(self) -> list[float]:
        return [
            count
            for record in self.records
            if (count := number(record.get("NB_VALD"))) is not None
        ]


def number(value) -> float | None:
    if value is None or (
        isinstance(value, str) and not NUMBER.fullmatch(value.strip(" "))
    ):
        return None
    return float(value) if math.isfinite(float(value)) else None


def station(value) -> int | None:
    value = number(value)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2**53
        else None
    )


def downloads(data_dir: str) -> list[dict]:
    """Return the downloads, deduplicated by ID and sorted by fetch time."""
    downloads_by_id = {
        row["download_id"]: row for row in read_rows(data_dir, "archive_downloads")
    }
    return sorted(
        downloads_by_id.values(),
        key=lambda row: (row["fetched_at"], row["download_id"]),
    )


def manifest_urls(data_dir: str) -> list[str | None]:
    return [
        (row["reseau_ferre"] or {}).get("url")
        for row in read_rows(data_dir, "archive_manifest")
    ]


def latest_manifest_downloads(data_dir: str) -> list[dict]:
    """Return the latest download of each manifest URL, sorted by fetch time."""
    download_log = downloads(data_dir)
    listed_urls = manifest_urls(data_dir)
    latest_id_by_url = {row["url"]: row["download_id"] for row in download_log}
    return [
        row
        for row in download_log
        if row["url"] in listed_urls
        and latest_id_by_url[row["url"]] == row["download_id"]
    ]


def members(download: dict) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each archive member, or None if the download is unreadable."""
    if download["http_status"] != 200:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(download["payload"])) as archive:
            return [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return None


def encoding(content: bytes) -> str:
    if content.startswith(b"\xff\xfe"):
        return "UTF-16"
    return (
        "UTF-8" if content.decode("utf-8", "ignore").encode() == content else "Latin-1"
    )


def source_file(name: str) -> str | None:
    return (
        "bronze/" + name.replace(".txt", ".parquet") if "NB_FER.txt" in name else None
    )


def count_files(*download_log: dict) -> dict[str, CountFile]:
    """Return the last version of each count file in the given downloads."""
    files_by_path = {}
    for download in download_log:
        for name, content in members(download) or []:
            if source_file(name):
                text = content.decode(encoding(content)).removeprefix("\ufeff")
                reader = csv.reader(io.StringIO(text, newline=""), delimiter="\t")
                header, *rows = [row for row in reader if row] or [[]]
                values = [
                    [None if field in NULL_TOKENS else field for field in row]
                    for row in rows
                ]
                records = [dict(zip(header, row, strict=False)) for row in values]
                files_by_path[source_file(name)] = CountFile(
                    download["download_id"], header, records
                )
    return files_by_path


def compute_pareto_fronts(points: list[tuple]) -> list[tuple]:
    """Assign each ``(key, grade, measure)`` its Pareto front by repeatedly removing the non-dominated points."""
    ranked_points, remaining, front_no = [], {point[1:] for point in points}, 0
    while remaining:
        front = {
            p
            for p in remaining
            if not any(q != p and q[0] <= p[0] and q[1] >= p[1] for q in remaining)
        }
        remaining, front_no = remaining - front, front_no + 1
        ranked_points += [(*point, front_no) for point in points if point[1:] in front]
    return ranked_points


def greedy_plan(points: list[tuple], radius: int, max_picks: int) -> list[tuple]:
    """Compute greedy maximum coverage over ``(key, x, y, weight)`` points, evaluating every point at each step."""
    coverage = {
        point: [
            other for other in points if math.dist(point[1:3], other[1:3]) <= radius
        ]
        for point in points
    }
    plan, cumulative_gain = [], 0.0
    for pick_no in range(1, max_picks + 1):
        gains = {
            point: math.fsum(other[3] for other in coverage[point])
            for point in sorted(points)
        }
        best = max(gains, key=gains.get)
        if gains[best] <= 0:
            break
        covered, cumulative_gain = set(coverage[best]), cumulative_gain + gains[best]
        plan.append((pick_no, best[0], len(covered), gains[best], cumulative_gain))
        coverage = {
            point: [other for other in neighbors if other not in covered]
            for point, neighbors in coverage.items()
        }
    return plan
