"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in each package's ``sql`` directory. They define a job's output as directly as
possible, without optimizing for scale, and are used to validate the Spark code on small extracts.
A statement can include another with ``${name}``.
"""

import re
from pathlib import Path
from string import Template

from lanewright.sources.schemas import ALL_INPUT_SCHEMAS


def load_statement(name: str) -> str:
    """Load and render the named statement. The database must have a view for each input."""
    return render_sql(f"${{{name}}}")


def render_sql(sql: str) -> str:
    """Expand template placeholders and add CTEs that convert empty input strings to null."""
    body = _expand_template(sql)
    ctes = [
        _build_cleaning_cte(table)
        for table in ALL_INPUT_SCHEMAS
        if re.search(rf"\b{table}\b", body)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body}\n)"


def _expand_template(sql: str) -> str:
    template, substitutions = Template(sql), {}
    for name in template.get_identifiers():
        (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
        substitutions[name] = _expand_template(path.read_text(encoding="utf-8"))
    return template.substitute(substitutions)


def _build_cleaning_cte(table: str) -> str:
    columns = (
        (
            f'nullif("{column}", \'\') AS "{column}"'
            if data_type == "string"
            else f'"{column}"'
        )
        for column, data_type in ALL_INPUT_SCHEMAS[table].items()
    )
    return f"{table} AS (SELECT {', '.join(columns)} FROM main.{table})"
