"""Reference implementations of each query in plain DuckDB SQL, not optimized for scale.

The statements are stored in a `sql` directory next to the query's code. They are a concise, exact
specification of each query's output, and the tests validate the Spark results against them.
"""

from importlib import resources


def prepend_shared_definitions(statement: str) -> str:
    """Prefix a statement with the shared SQL definitions that it may reference."""
    definitions = (
        resources.files(__package__) / "plain_sql_definitions.sql"
    ).read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"


def load_sql(*packages: str) -> dict[str, str]:
    """Load the SQL statements from the given packages, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): prepend_shared_definitions(
            file.read_text(encoding="utf-8")
        )
        for package in packages
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
