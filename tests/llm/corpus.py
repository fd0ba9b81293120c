"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ko mi ru ze la pé tü sa ni ço ve gu di fa wo 語 xi".split()

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = "doc _doc key row line count sketch component first _removed _passages _earlier _stays rule".split()


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(7)
    duplicate_text = generate_random_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, generate_random_text(rng, 30_000)),
        (5, "x" * 70_000),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_random_text(rng, 60)),
        (7, generate_random_text(rng, 60)),
        (None, generate_random_text(rng, 60)),
        (None, None),
        (-(2**63), "\ufeff😀 \x00 İß\u0301"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal and output columns, all set to the sentinel "mine"."""
    return docs.withColumns(
        dict.fromkeys(
            [*INTERNAL_COLUMN_NAMES, "with.dot", *map(str.upper, output_columns)],
            F.lit("mine"),
        )
    )


def assert_input_preserved(result_df: DataFrame, rows: list) -> None:
    """Assert that the edge-case row count and extra columns are preserved, and that column names are unique."""
    assert len(rows) == len(edge_case_rows())
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        row[name] for row in rows for name in [*INTERNAL_COLUMN_NAMES, "with.dot"]
    } == {"mine"}
