"""Reference DuckDB SQL for each exact query, used to validate the Spark results.

Each package stores one statement per query in its `sql` directory. The statements run against
the raw tables and may use the views in `shared_views.sql`.
"""

from importlib.resources import files


def load_expected_sql(package: str, query_name: str) -> str:
    """Load a query's reference SQL as a self-contained statement including the shared views."""
    views = files("wattlake").joinpath("shared_views.sql").read_text(encoding="utf-8")
    query = (
        files(package).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )
    return f"{views}SELECT * FROM (\n{query})"
