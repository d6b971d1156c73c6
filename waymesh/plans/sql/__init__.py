"""Independent DuckDB SQL reference implementations of selected jobs, using views named after the tables.

The queries share the definitions in `shared_terms.sql`. They serve as tests and documentation;
no job runs them.
"""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return a self-contained reference query for the given job."""
    shared_sql, job_sql = (
        files(__name__).joinpath(f"{name}.sql").read_text()
        for name in ("shared_terms", job_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
