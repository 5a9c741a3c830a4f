"""Reference SQL, in the DuckDB dialect, for some of the predefined reports."""

from importlib.resources import files


def get_report_sql(name: str) -> str:
    """Return the named report's SQL, which expects views named after the corpus tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
