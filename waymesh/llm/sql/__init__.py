"""Equivalent DuckDB queries for some corpus reports, run against views named after the tables."""

from importlib.resources import files


def load_query(report: str) -> str:
    return files(__name__).joinpath(f"{report}.sql").read_text()
