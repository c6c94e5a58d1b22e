"""Predefined plans. Each takes `(spark, data_dir)`, where `data_dir` holds the tables, and returns a DataFrame.

Plans never modify `data_dir`. A plan that runs a write job uses a working copy in the cluster's shared directory and
returns the result read back from it, which makes it a dry run of the job.

Where plain SQL can express a plan's result, `sql/<plan>.sql` holds a DuckDB reference query; the tests compare the two.
`sql/<plan>_without_<what>.sql` omits columns whose values are unspecified, such as generated ids.
"""

from importlib.resources import files

_SQL_FOLDER = files(__name__) / "sql"


def list_sql_names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )


def load_sql(name: str) -> str:
    """Load the named SQL file, replacing each `-- include: <part>` line with the CTEs in `sql/shared/<part>.sql`."""
    lines = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(
        (
            load_sql(f"shared/{line.split()[-1]}")
            if line.startswith("-- include:")
            else line
        )
        for line in lines
    )
