"""DuckDB reference queries that the tests use to verify job results.

Each query is named after its job and stored in the `sql` directory next to the job's module. It reads the
input tables as views. Queries for catalog jobs can use the CTEs in `sql/common_tables.sql`.
"""

from importlib.resources import files

from dosemart.catalog import JOB_PACKAGES, Job


def with_ctes(statement: str) -> str:
    shared_ctes = (files("dosemart") / "sql" / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def crosscheck_sql(job: Job) -> str | None:
    """Return a job's self-contained reference query, or None if its result is random, approximate or model-based."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (query_path := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return None
    statement = query_path.read_text(encoding="utf-8")
    return with_ctes(statement) if package.startswith(JOB_PACKAGES) else statement
