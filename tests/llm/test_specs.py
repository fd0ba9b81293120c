"""Check that reports expressible in SQL match their reference queries run in DuckDB."""

import random

import duckdb
import pytest

from stepfree.llm.queries import contamination_report, quality_report, read_table
from stepfree.llm.specs import CONTAMINATION_SQL, QUALITY_SQL
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("report", "sql"),
    [(quality_report, QUALITY_SQL), (contamination_report, CONTAMINATION_SQL)],
    ids=["quality", "contamination"],
)
def test_report_matches_reference_sql(
    spark, sample_dir, sample_rows, tmp_path, report, sql
):
    rng = random.Random(1)
    fragments = ["ab ", "ab ", "É\t", "ab\n", "\n", " \r\n", "<#>\x0b", "x\u00a0y "]
    random_rows = [
        (1000 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)
    ]
    short_edge_cases = [row for row in edge_case_rows() if row[0] != 4]
    documents(spark, [*sample_rows, *short_edge_cases, *random_rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, sample_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{tmp_path}/{table_name}.parquet/*.parquet"
            ).create_view(table_name)
        assert_same_rows(
            report(spark, str(tmp_path)), connection.sql(sql).to_arrow_table()
        )
