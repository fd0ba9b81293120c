"""Tests that jobs with a SQL spec match its results and that jobs handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stepfree.catalog import JOBS, has_no_required_options
from stepfree.session import overridden
from stepfree.specs import sql_specs
from tests.builders import write_tables
from tests.messy import generate_messy_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_duckdb_query

SPECS = sql_specs()
JOBS_FAILING_ON_MALFORMED_IDS = {"build_silver", "build_gold"}
EXPECTED_ROWS_FOR_EMPTY_INPUT = {"approx_distinct_keys": [(None, 0, 0, 0)]}

SESSION_SETTINGS = {
    "sample": {
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    },
    "messy": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Europe/Paris"},
    "empty": {},
}
CASES = [
    *((dataset, job_name) for dataset in ("sample", "messy") for job_name in SPECS),
    *(
        ("empty", job_name)
        for job_name, job in JOBS.items()
        if has_no_required_options(job)
    ),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, messy_dir, empty_dir, tmp_path_factory):
    """Run the selected cases concurrently in separate sessions, since query planning dominates small jobs."""
    input_dirs = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}
    well_formed_dir = write_tables(
        tmp_path_factory.mktemp("well_formed"),
        **generate_messy_tables(seed=2, malformed_ids=False),
    )

    def check_case(dataset, job_name):
        input_dir = (
            well_formed_dir
            if dataset == "messy" and job_name in JOBS_FAILING_ON_MALFORMED_IDS
            else input_dirs[dataset]
        )
        options = (
            {"table": f"ranking_of_{dataset}"}
            if job_name == "serve_priority_ranking"
            else {}
        )
        expected = (
            run_duckdb_query(SPECS[job_name], input_dir)
            if job_name in SPECS
            else EXPECTED_ROWS_FOR_EMPTY_INPUT.get(job_name, [])
        )
        session = spark.newSession()
        with overridden(session, SESSION_SETTINGS[dataset]):
            assert_same_rows(JOBS[job_name](session, input_dir, **options), expected)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(check_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_returns_expected_rows(outcomes, case):
    outcomes[case].result()
