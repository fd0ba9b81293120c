"""Generate synthetic tables of mostly dirty data, including deliberately corrupted text and archives.

Values are sampled from small pools to force duplicate keys, ties and combinations of edge cases.
"""

import json
import math
import random
import zipfile
from datetime import timedelta

import pyarrow as pa

from tests.builders import (
    START,
    make_archive,
    make_download,
    listing,
    make_page,
    parquet_bytes,
)

HUB_STATION_ID = 1
STATION_IDS = [*range(2, 40), 0, -1, 2**53 - 1]
SOURCE_FILES = [
    "bronze/a/2024_S1_NB_FER.parquet",
    "bronze/b/2024_T3_NB_FER.parquet",
    "bronze/reprise-2024/2023_S2_NB_FER.parquet",
    "bronze/2023_S1_NB_FER.parquet",
    "bronze/202021_NB_FER.parquet",
    "bronze/undated_NB_FER.parquet",
]
DAYS = [
    *(f"2024-01-{day:02}" for day in (1, 2, 3, 5, 7, 8, 15)),
    *[
        "01/01/2024",
        "02/01/2024",
        "2024-02-29",
        "2024-03-31",
        "2024-04-01",
        "2024-12-31",
        "31/12/2023",
        "2015-01-01",
    ],
    *[
        "1900-01-01",
        "2099-12-31",
        "1899-12-31",
        "2100-01-01",
        "2023-02-29",
        "31/04/2024",
        "2024-1-1",
        "2024-13-01",
    ],
    *[" 2024-01-01", "2024-01-01\n", "2024-01-01T00", "45321", "", None],
]
COUNTS = [
    *[
        "0",
        "1",
        "2",
        "3",
        "5",
        "5",
        "8",
        "10",
        "12",
        "12.0",
        " 12 ",
        "+7",
        "-3",
        "-0",
        ".5",
        "2.",
        "1e2",
        "25E-2",
    ],
    *[
        "007",
        "100000",
        "100001",
        "<5",
        "1 234",
        "1,5",
        "5d",
        "NaN",
        "inf",
        "1e999",
        "0x10",
    ],
    *["\t4", "4\n", "٣", "", None],
]
NAMES = [
    *[
        "Parc de Vélorune",
        "Parc de Ve\u0301lorune",
        "PARC DE VELORUNE",
        "Parc de Vélorune ",
        "Parc de Velorun",
    ],
    *[
        "Gare",
        "Garé",
        "Gares",
        "Mare",
        "A",
        "Cœur",
        "Cur",
        "---",
        "",
        None,
        "Longue " * 300,
        "Longue " * 299 + "Lnge",
    ],
    *["\U0001f686 Quai", "\uff21 Quai"],
]
CATEGORIES = ["A", "A", "B", "a", "", None]
AREA_IDS = [*map(str, range(1, 70)), "07", "7 ", "", None]
AREA_TYPES = ["railStation"] * 4 + [
    "metroStation",
    "liftStation",
    "bus",
    "railStation ",
    "",
    None,
]
ACCESSIBILITY_LEVELS = [1, 1, 1, 1, 2, 2, 3, 4, 4, 99, -1, None, None]
COORDINATES = [
    0,
    30,
    40,
    50,
    51,
    -1,
    -2000,
    -2001,
    900,
    1200,
    1500,
    1501,
    3000,
    4500,
    900_000,
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    '[{"zdaid": "1"',
    '{"zdaid": "1"}',
    "[1]",
    '[{}, "x"]',
    "[null]",
]
MALFORMED_BODIES += [
    '[{"zdaid": "1"}] x',
    "[[]]",
    "[],[]",
    "[{'zdaid': '1'}]",
    "null",
    '[{"zdaid": "1"}, []]',
    '[""]',
]


def generate_messy_tables(
    seed: int, malformed_ids: bool = True
) -> dict[str, list[dict]]:
    """Generate all seven tables. Set ``malformed_ids=False`` to get valid input for the silver build."""
    rng = random.Random(seed)
    downloads = _generate_downloads(rng)
    return {
        "validations": [
            _generate_validation(rng, 3 * index - 50, malformed_ids)
            for index in range(2500)
        ],
        "stop_areas": [_generate_area(rng, malformed_ids) for _ in range(130)],
        "accessibility": [_generate_rating(rng) for _ in range(90)],
        "archive_manifest": [
            *map(listing, ["a.zip", "a.zip", "b.zip", "c.zip"]),
            {"annee": "2018", "reseau_ferre": None},
            {"annee": None, "reseau_ferre": {"url": None, "filename": None}},
        ],
        "archive_downloads": downloads + downloads[:3],
        "json_exports": _generate_pages(rng),
        "bronze_objects": _generate_objects(),
    }


def _generate_validation(rng: random.Random, row_ord: int, malformed_ids: bool) -> dict:
    invalid_ids = [None, None, math.nan] + (
        [1.5, math.inf, float(2**53)] if malformed_ids else []
    )
    station = (
        HUB_STATION_ID
        if rng.random() < 1 / 3
        else rng.choice(STATION_IDS + invalid_ids + [50, 51, 52, 53, 54, 55])
    )
    stop_code = (
        str(station)
        if station in STATION_IDS[:-3]
        else rng.choice(["1", "01", "x", "2", "3"])
    )
    return {
        "row_ord": row_ord,
        "source_file": rng.choice(SOURCE_FILES),
        "loaded_at": START
        + timedelta(hours=rng.choice([0, 21, 22, -5784, -5808, -5832])),
        "jour": rng.choice(DAYS),
        "code_stif_res": rng.choice(["110"] * 6 + ["071", None]),
        "code_stif_arret": rng.choice(
            [stop_code] * 150 + [None] * 10 + [str(rng.randrange(40))]
        ),
        "libelle_arret": rng.choice(NAMES),
        "id_zdc": None if station is None else float(station),
        "categorie_titre": rng.choice(CATEGORIES),
        "nb_vald": "<5" if station in (5, 6) else rng.choice(COUNTS),
    }


def _generate_area(rng: random.Random, malformed_ids: bool) -> dict:
    station = rng.choice(
        [HUB_STATION_ID, HUB_STATION_ID, HUB_STATION_ID, 60, 61, *STATION_IDS]
    )
    id_variants = [str(station)] * 8 + [
        f"{station}.0",
        f" {station} ",
        f"{station:04}",
        "",
        "  ",
        None,
    ]
    return {
        "zdaid": rng.choice(AREA_IDS),
        "zdcid": rng.choice(id_variants + (["n.c.", "1.5"] if malformed_ids else [])),
        "zdaname": rng.choice(NAMES[1::2] + NAMES[:3]),
        "zdatown": rng.choice(["Ville"] * 4 + ["ville", "Bourg", None]),
        "zdatype": rng.choice(AREA_TYPES),
        "x_m": rng.choice(COORDINATES),
        "y_m": rng.choice(COORDINATES[:4] + COORDINATES),
    }


def _generate_rating(rng: random.Random) -> dict:
    zdaid = rng.choice(AREA_IDS + ["999"])
    return {
        "stop_point_id": zdaid
        and rng.choice([f"stop_point:X:place:{zdaid}"] * 6 + [zdaid, f"{zdaid}:"]),
        "accessibility_level_id": rng.choice(ACCESSIBILITY_LEVELS),
        "accessibility_level_name": rng.choice(["none", "aidé", 'with "help"\n', None]),
        "commentaire": rng.choice(NAMES),
    }


def _generate_pages(rng: random.Random) -> list[dict]:
    def perturb_record(record: dict) -> dict:
        field = rng.choice([*record, "extra", "ZDAID", "a.b"])
        mixed_type_values = [
            7,
            -7,
            2.0,
            2.5,
            1e2,
            True,
            None,
            "12",
            [1],
            {"nested": {"deep": [None]}},
        ]
        perturbed = (
            {**record, field: rng.choice(mixed_type_values)}
            if rng.random() < 0.4
            else record
        )
        return {key: value for key, value in perturbed.items() if rng.random() < 0.95}

    pages = []
    areas = [_generate_area(rng, False) for _ in range(80)]
    ratings = [_generate_rating(rng) for _ in range(80)]
    for dataset, records in [("stop_areas", areas), ("accessibility", ratings)]:
        for day in range(5):
            bodies = [
                [perturb_record(record) for record in rng.sample(records, 25)]
                for _ in range(3)
            ]
            texts = [
                json.dumps(
                    body, indent=rng.choice([None, 1]), ensure_ascii=day % 2 == 0
                )
                for body in bodies
            ]
            # One snapshot is entirely malformed, one is partly malformed, and the latest is valid.
            texts = {1: MALFORMED_BODIES, 3: texts + MALFORMED_BODIES}.get(
                day, [*texts, " [] ", "[{}]"]
            )
            pages += [
                make_page(rng.randrange(-(2**62), 2**62), dataset, text, day)
                for text in texts
            ]
    return pages + rng.sample(pages, 15)


def _generate_count_file(rng: random.Random, num_records: int) -> bytes:
    value_pools = {
        "JOUR": DAYS[:10] + ["NA"],
        "CODE_STIF_RES": ["110", "071", " 5 ", "+3"],
        "CODE_STIF_ARRET": ["1", "2", "NULL", "1234567890123456789"],
        "LIBELLE_ARRET": [
            "Église",
            "a\tb",
            'dit "le pont"',
            "deux\nlignes",
            "trois\r\n\r\nlignes",
            '"',
            "None",
        ],
        rng.choice(["ID_ZDC"] * 4 + ["ID_REFA_LDA"]): [
            *map(str, range(1, 30)),
            "3.0",
            " 4",
            "",
            "N/A",
            "NaN",
        ],
        "CATEGORIE_TITRE": ["A", "É", " NA"],
        "NB_VALD": [count for count in COUNTS if count is not None and count.isascii()],
        rng.choice(["CODE_EXPLOITANT", "REMARQUE"]): ["1", "2.5"],
    }
    header = rng.sample(list(value_pools), len(value_pools))

    def format_line(fields: list[str]) -> str:
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        skip_quoting = [
            not set(field) & set('"\t\n') and rng.random() < 0.8 for field in fields
        ]
        return "\t".join(
            field if skip else escaped
            for field, escaped, skip in zip(fields, quoted, skip_quoting, strict=True)
        )

    field_counts = rng.choice([[8], [8] * 8 + [3, 0]])
    lines = [
        format_line(
            [
                rng.choice(value_pools[name])
                for name in header[: rng.choice(field_counts)]
            ]
        )
        for _ in range(num_records)
    ]
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", newline])
        + newline.join([format_line(header), *lines])
        + rng.choice(["", newline, newline * 2])
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "utf-16", "latin-1"]))


def _generate_downloads(rng: random.Random) -> list[dict]:
    def generate_archive(*names: str, num_records: int = 60) -> bytes:
        return make_archive(
            *(
                (
                    name,
                    (
                        b""
                        if name.endswith("/")
                        else _generate_count_file(rng, num_records)
                    ),
                )
                for name in names
            )
        )

    first = "été/2024_S1_NB_FER.txt"
    second = "2024 %=T3_NB_FER.txt.old.txt"
    corrupted = bytearray(
        make_archive(
            ("notes", b"x" * 50), (first, b"JOUR\n1"), compression=zipfile.ZIP_STORED
        )
    )
    corrupted[40] ^= 1
    return [
        make_download(
            1,
            "a.zip",
            generate_archive(
                "été/", first, second, "2023_nb_fer.txt", "x" * 300 + "/2023_NB_FER.txt"
            ),
            day=5,
        ),
        make_download(2, "a.zip", generate_archive(first, "2022_NB_FER.txt"), day=1),
        make_download(3, "a.zip", generate_archive(first)[:-30], day=2),
        make_download(4, "b.zip", generate_archive(first, second), day=5, status=503),
        make_download(
            5,
            "b.zip",
            generate_archive(
                first, first, "NB_FER.txt.parquet", "NB_FER.txt.txt", "NB_FER.csv"
            ),
            day=5,
        ),
        make_download(
            6, "c.zip", generate_archive("2022_NB_FER.txt", num_records=0), day=3
        ),
        make_download(7, "c.zip", None, day=2, status=None),
        make_download(
            8,
            "unlisted.zip",
            make_archive(
                ("empty_NB_FER.txt", b""), (second, b"JOUR\tNB_VALD\n1\t2\t3\n")
            ),
            day=9,
        ),
        make_download(9, "damaged.zip", bytes(corrupted)),
        make_download(10, "nothing.zip", make_archive()),
        make_download(11, "missing.zip", None),
    ]


def _generate_objects() -> list[dict]:
    numeric_payload = parquet_bytes(
        NB_VALD=[1.5, math.nan, None, math.inf, 1e-7],
        CODE_STIF_RES=[310.0, math.nan, 1e17, -0.0, None],
        CODE_STIF_ARRET=[1, -2, None, 2**62, 5],
        ID_ZDC=[7.0, 1.5, math.nan, float(2**53), -1.0],
    )
    string_payload = parquet_bytes(
        JOUR=["2024-01-01", None, "NaN"],
        CODE_STIF_RES=pa.array(["071", "310.0", " 1"]).dictionary_encode(),
        ID_ZDC=["7.0", "n.c.", " 8"],
        NB_VALD=["<5", "1e2", "NaN"],
        CODE_EXPLOITANT=[1, 2, 3],
        VALIDE=[True, None, False],
    )
    zero_row_payload = parquet_bytes(JOUR=pa.array([], pa.string()))
    payloads_by_key = {
        "bronze/2024_S1.parquet": numeric_payload,
        "bronze/reprise-2024/2023.parquet": string_payload,
        "bronze/2024_empty.parquet": zero_row_payload,
        "bronze/2023_S1.parquet": string_payload,
        "bronze/2022_cut.parquet": string_payload[:-20],
        "trash/bronze/2024.parquet": b"not Parquet",
    }
    return [
        {"object_key": key, "payload": payload}
        for key, payload in payloads_by_key.items()
    ]
