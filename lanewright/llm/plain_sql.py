"""Naive DuckDB implementations of the corpus queries expressible in SQL, for small extracts."""

from pathlib import Path


def load_statement(name: str) -> str:
    """Load the named SQL statement, which expects a view for each corpus table."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
