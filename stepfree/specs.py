"""Reference SQL queries that specify the jobs' expected output.

Each file in a ``sql`` folder is named after the corresponding job, and defines its result as directly as
possible, without optimizing for scale. The queries use DuckDB SQL over views named after the input tables. The tests
compare every job with its reference query; the jobs themselves never run it.
"""

from pathlib import Path

PACKAGE = Path(__file__).parent

# Common table expressions for the shared definitions; each query is appended to this WITH clause.
TERMS_SQL_PATH = PACKAGE / "plans" / "terms.sql"


def sql_specs() -> dict[str, str]:
    """Return the runnable reference query of each job that has one, keyed by job name."""
    shared_ctes = TERMS_SQL_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(PACKAGE.glob("**/sql/*.sql"))
    }
