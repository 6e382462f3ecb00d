"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each is stored next to its job as `<job>.sql` and written for clarity, not speed; the tests compare their results.
A first-line directive such as `-- uses: order_lines` declares other statements that it reads as tables. An entry
of the form `table=statement` aliases a statement, so it can shadow a source table in subsequent statements.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs, so that it requires only the source tables."""
    first_line, _, body = statement.partition("\n")
    if not first_line.startswith(USES_DIRECTIVE):
        return statement
    dependencies = [
        entry.split("=") for entry in first_line.removeprefix(USES_DIRECTIVE).split()
    ]
    ctes = ",\n".join(
        f"{names[0]} AS MATERIALIZED (\n{load_sql_definition(names[-1])})"
        for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


def load_sql_definition(name: str) -> str:
    """Load the SQL statement called `name` with its dependencies resolved."""
    return with_dependencies(SQL_FILES[name].read_text(encoding="utf-8"))
