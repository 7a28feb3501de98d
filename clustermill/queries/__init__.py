"""Predefined queries: each takes a session and a data folder (see ``sources.tables``) and returns a DataFrame.

Queries use the default study settings and write any output to a new folder under ``spark.checkpoint.dir``.
To customise the output path or the settings, call the function that the query wraps.
"""

from importlib import resources


def sql_statement(name: str) -> str:
    """Return the reference DuckDB SQL for the query ``name``, over views named after the tables.

    A ``-- uses: a, b`` line lists the shared CTEs in ``sql/shared`` that a statement depends on.
    """
    folder = resources.files(__name__) / "sql"
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    deps = [
        dep
        for line in sql.splitlines()
        if line.startswith("-- uses: ")
        for dep in line[9:].split(", ")
    ]
    ctes = ",\n".join(
        (folder / "shared" / f"{dep}.sql").read_text(encoding="utf-8").strip()
        for dep in deps
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{sql})" if deps else sql
